"""Encode sets of integer IDs as 64-bit bitmap words, so that adjacent IDs are shuffled as a single row."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    expr,
    shiftright,
)


def bitmap_word_index(column: str) -> Column:
    """Return the index of the bitmap word that contains an ID."""
    return shiftright(column, 6)


def bitmap_bit_mask(column: str) -> Column:
    """Return a 64-bit mask with only the ID's bit set."""
    return call_function(
        "shiftleft", expr("1L"), col(column).bitwiseAND(63).cast("int")
    )


def all_ids_distinct(column: str) -> Column:
    """Return an aggregate that checks whether every row in a ``bitmap_word_index`` group has a unique ID."""
    return count("*").eqNullSafe(bit_count(bit_or(bitmap_bit_mask(column))))
