"""Synthetic test texts and simple reference implementations for computing expected results."""

import random
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that collide with the operators' temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "document",
    "key",
    "rank",
    "spans",
    "cut",
    "root",
    "node",
    "path",
    "slot",
    "rest",
    "_word",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "One",
    "  two  spaces,\r\nline ends\n\n\nand a tab\t. ",
    "Ünïcödé 梦 😀 é ﬁ ΟΔΟΣ no break   wide ́accent",
    "it's 12,345 <|endoftext|> <s> <0x0A> \x00\x1f",
    "x" * 3000,
]


def generate_words(num_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: int) -> str:
    return " ".join(generate_words(num_words, seed))


def replace_words(text: str, positions: Iterable[int], prefix: str = "changed") -> str:
    words = text.split(" ")
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text) rows and add the conflicting columns."""
    return add_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(2)
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def compute_component_ids(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node_id: {node_id} for node_id in node_ids}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node_id: min(members) for node_id, members in components.items()}
