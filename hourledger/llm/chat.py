"""Format conversations for training using only built-in DataFrame functions.

A template defines the markup and a finite-state machine whose state is the previous turn's role. The state machine
validates turn order, and each turn is emitted as segments with a loss mask flag.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    inline,
    lag,
    length,
    lit,
    replace,
    row_number,
    shiftright,
    struct,
    substr,
    transform,
    when,
)

# Each window partition covers 2**SLICE_BITS consecutive turn numbers, so longer conversations are split across tasks.
SLICE_BITS = 10


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``turn_start``, role, ``text_start``, text, ``turn_end`` and ``separator``.

    A valid conversation starts with one of ``first_roles``, follows the transitions in ``next_roles`` and ends with
    one of ``last_roles``. The loss covers the text of ``trained_roles``, plus their ``turn_end`` if ``train_on_end``.

    Within roles and texts, the ``escape`` character and the three markers are each replaced by ``escape`` and a
    digit. This prevents marker injection and allows the original to be restored exactly.
    """

    turn_start: str = "<turn>"
    text_start: str = "<text>"
    turn_end: str = "</turn>"
    separator: str = "\n"
    escape: str = "\\"
    first_roles: tuple[str, ...] = ("system", "user")
    next_roles: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant", "tool"),
        }
    )
    last_roles: tuple[str, ...] = ("assistant",)
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_end: bool = False

    def __post_init__(self):
        markers = self.reserved[1:]
        if (
            len(self.escape) != 1
            or self.escape.isdigit()
            or len(set(markers)) < 3
            or not all(markers)
        ):
            raise ValueError(
                "escape must be one character but no digit, and the markers distinct and not empty"
            )
        if any(self.escape in marker or marker[0].isdigit() for marker in markers):
            raise ValueError(
                "A marker must not hold the escape character or begin with a digit."
            )
        if any(
            other.startswith(marker[i:])
            for marker in markers
            for other in markers
            for i in range(1, len(marker))
        ):
            raise ValueError(
                "No marker may begin as one ends, or part of it at the edge of a text would forge it."
            )

    @property
    def reserved(self) -> tuple[str, ...]:
        return self.escape, self.turn_start, self.text_start, self.turn_end

    def escaped(self, text: Column) -> Column:
        for code, token in enumerate(self.reserved):
            text = replace(text, lit(token), lit(f"{self.escape}{code}"))
        return text

    def unescaped(self, text: Column) -> Column:
        for code, token in reversed(list(enumerate(self.reserved))):
            text = replace(text, lit(f"{self.escape}{code}"), lit(token))
        return text

    def allows(self, is_first: Column, previous_role: Column, role: Column) -> Column:
        """Check whether ``role`` is a valid first role or, for later turns, may follow ``previous_role``."""
        is_allowed = when(is_first, role.isin(*self.first_roles))
        for from_role, to_roles in self.next_roles.items():
            is_allowed = is_allowed.when(
                previous_role == from_role, role.isin(*to_roles)
            )
        return coalesce(is_allowed, lit(False))

    def parsed(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array with the ``role`` and ``text`` of each turn."""

        def split(text: Column, marker: str) -> Column:
            return F.split(text, re.sub(r"(?a)(\W)", r"\\\1", marker))

        def parse_turn(turn_text: Column) -> Column:
            parts = split(
                substr(turn_text, lit(len(self.turn_start) + 1)), self.text_start
            )
            return struct(
                self.unescaped(parts[0]).alias("role"),
                self.unescaped(parts[1]).alias("text"),
            )

        return transform(
            array_remove(split(formatted, self.turn_end + self.separator), ""),
            parse_turn,
        )


def format_chats(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Apply ``template`` to ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``), one output row per segment.

    Concatenating segment ``text`` in order of ``position`` (the 1-based turn index) and ``part`` gives the formatted
    conversation. ``start`` is the segment's offset in that text, in code points, and ``loss`` is its loss mask flag.
    ``in_order`` indicates a valid transition to the turn's ``role``, and ``may_end`` that the conversation can end
    after the turn. Out-of-order turns are still formatted, and the state machine continues from their role.

    Null texts and roles are treated as empty strings, and a null role is never in order. Null turn numbers sort last,
    ties are broken by role and text, and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form
    one conversation. Other columns are ignored, and empty input produces no rows. Text is never truncated, and a
    conversation does not have to fit in a single task.
    """
    role = coalesce(col("role").cast("string"), lit(""))
    turn = col("turn").cast("bigint")
    turns = conversations.select(
        struct("conv_id").alias("chat"),
        coalesce(shiftright(turn, SLICE_BITS), lit(1 << 62)).alias("slice"),
        turn.alias("turn"),
        role.alias("role"),
        concat(
            lit(template.turn_start), template.escaped(role), lit(template.text_start)
        ).alias("header"),
        template.escaped(coalesce(col("text").cast("string"), lit(""))).alias("body"),
    )
    suffix_length = len(template.turn_end + template.separator)
    turns = _with_turn_state(
        turns.withColumn("size", length("header") + length("body") + suffix_length)
    )

    is_trained_role = col("role").isin(*template.trained_roles)
    end = col("start") + col("size")
    parts = [
        (col("start"), col("header"), lit(False)),
        (col("start") + length("header"), col("body"), is_trained_role),
        (
            end - suffix_length,
            lit(template.turn_end),
            is_trained_role & lit(template.train_on_end),
        ),
        (end - len(template.separator), lit(template.separator), lit(False)),
    ]
    segments = [
        struct(
            lit(part_index).alias("part"),
            start.alias("start"),
            text.alias("text"),
            loss.alias("loss"),
        )
        for part_index, (start, text, loss) in enumerate(parts)
    ]
    return turns.select(
        "chat.conv_id",
        "position",
        "role",
        template.allows(col("position") == 1, col("state"), col("role")).alias(
            "in_order"
        ),
        col("role").isin(*template.last_roles).alias("may_end"),
        inline(array(*segments)),
    )


def _with_turn_state(turns: DataFrame) -> DataFrame:
    """Add ``position``, ``start`` and ``state`` (the previous role), propagated through one summary row per slice."""
    slice_window = Window.partitionBy("chat").orderBy("slice")
    turn_window = Window.partitionBy("chat", "slice").orderBy("turn", "role", "body")

    def sum_preceding(column: str, window: Window) -> Column:
        return coalesce(
            F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            lit(0),
        )

    slice_summaries = turns.groupBy("chat", "slice").agg(
        count("*").alias("turns"),
        F.sum("size").alias("size"),
        F.max(struct("turn", "role"))["role"].alias("last"),
    )
    slice_offsets = slice_summaries.select(
        "chat",
        "slice",
        sum_preceding("turns", slice_window).alias("turns_before"),
        sum_preceding("size", slice_window).alias("size_before"),
        lag("last").over(slice_window).alias("state_before"),
    )
    return turns.join(slice_offsets, ["chat", "slice"]).select(
        *turns.columns,
        (col("turns_before") + row_number().over(turn_window)).alias("position"),
        (col("size_before") + sum_preceding("size", turn_window)).alias("start"),
        coalesce(lag("role").over(turn_window), "state_before").alias("state"),
    )
