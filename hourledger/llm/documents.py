"""Helpers for document tables. Operators read ``doc_id`` and ``text``, both of which are nullable."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from hourledger.operators.joins import bloom_anti_join

ROW_KEY_DDL = "row struct<doc_id: bigint, text_hash: bigint>"


def sanitized_text() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 bytes as replacement characters."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def row_key() -> Column:
    """Return a key that distinguishes rows with duplicate or null ids and is deterministic across task retries."""
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only ``row`` and ``text``, so that other input columns cannot collide with internal ones."""
    return docs.select(row_key().alias("row"), sanitized_text().alias("text"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Return ``row`` and a ``document`` struct that nests all input columns to avoid name collisions."""
    return docs.select(row_key().alias("row"), struct("*").alias("document"))


def drop_rejected_rows(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the documents whose ``row`` key is in ``rejected``, preserving all columns."""
    return bloom_anti_join(
        pack_documents(docs), rejected.select("row"), ["row"]
    ).select("document.*")
