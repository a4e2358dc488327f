"""Parse and serialize the JSON stored in the load state and the audit log."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    collect_list,
    concat,
    from_json,
    json_array_length,
    lit,
    map_from_entries,
    regexp_replace,
    replace,
    sort_array,
    struct,
    to_json,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Captures the text before the next JSON numeric value (group 1) and the number itself (group 2).
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)(?=\s*[,}\]])'


def parse_object(text: Column, data_type: str = "map<string, string>") -> Column:
    """Parse ``text`` as JSON, returning null unless it is exactly one object."""
    # Spark ignores content after the first value, so validate inside both an array and an object wrapper.
    # Trailing content could close the bracket or the brace, but not both.
    is_single_value = json_array_length(concat(lit("["), text, lit("]"))) == 1
    wrapped = from_json(
        concat(lit('{"value":'), text, lit("}")),
        f"value {data_type}",
        _STRICT_JSON_OPTIONS,
    )
    return when(is_single_value, wrapped["value"])


def quote_json_numbers(text: Column, marker: Column) -> Column:
    """Convert each JSON number to a string wrapped in ``marker``, so that parsing loses no precision."""
    return regexp_replace(
        text,
        lit(_NEXT_NUMBER_PATTERN),
        concat(lit('$1"'), marker, lit("$2"), marker, lit('"')),
    )


def unquote_json_numbers(value: Column, marker: Column) -> Column:
    """Undo ``quote_json_numbers`` in a value that was parsed as a string."""
    for delimiter in (concat(lit('"'), marker), concat(marker, lit('"')), marker):
        value = replace(value, delimiter)
    return value


def row_image(row: Column) -> Column:
    """Serialize a struct to compact JSON, including null fields."""
    return to_json(row, {"ignoreNullFields": "false"})


def json_object_agg(key_col: str, value_col: str) -> Column:
    """Aggregate rows with distinct keys into one JSON object, with keys sorted by code point."""
    return to_json(
        map_from_entries(sort_array(collect_list(struct(key_col, value_col))))
    )
