"""Column, unique key and foreign key constraints, implemented as queries that return violations."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, lit, when, xxhash64

from hourledger.functions.id_words import bitmap_bit_mask, bitmap_word_index
from hourledger.functions.values import blank_condition
from hourledger.operators.joins import bloom_prefilter
from hourledger.operators.keyed import union_all
from hourledger.session import fits_broadcast, materialize


@dataclass(frozen=True)
class ColumnRule:
    """Validation constraints for a single column.

    A blank value can only violate ``required``, and does so unless the column is ``optional`` or has a ``default``.
    A non-blank value violates ``too_long`` if it exceeds ``max_length`` code points, and ``range`` if it fails the
    SQL condition ``allowed``. With ``null_only``, empty strings and NaN are not considered blank.
    """

    column: str
    max_length: int | None = None
    allowed: str | None = None
    default: str | float | None = None
    optional: bool = False
    null_only: bool = False

    @property
    def required(self) -> bool:
        return self.default is None and not self.optional

    def blank(self, df: DataFrame) -> str:
        """Return the SQL condition that matches blank values."""
        if self.null_only:
            return f"`{self.column}` IS NULL"
        return blank_condition(
            self.column, df.schema[self.column].dataType.simpleString()
        )

    def limits(self) -> dict[str, str]:
        """Return the SQL conditions that non-blank values must satisfy, keyed by rule name."""
        checks = {}
        if self.max_length is not None:
            checks["too_long"] = f"length(`{self.column}`) <= {self.max_length}"
        if self.allowed is not None:
            checks["range"] = f"({self.allowed})"
        return checks


def satisfies_rules(df: DataFrame, rules: Sequence[ColumnRule]) -> Column:
    """Build a predicate for rows that pass all rules. It is never null and supports Parquet predicate pushdown."""
    conditions = []
    for rule in rules:
        is_blank = rule.blank(df)
        checks = rule.limits().values()
        conditions += (
            [f"NOT {is_blank}", *checks]
            if rule.required
            else [f"({is_blank} OR {check})" for check in checks]
        )
    return expr(" AND ".join(conditions))


def valid_rows(df: DataFrame, rules: Sequence[ColumnRule]) -> DataFrame:
    """Return the rows that pass all rules, with blank values replaced by their defaults."""
    filled_columns = {
        rule.column: when(expr(rule.blank(df)), rule.default).otherwise(
            col(rule.column)
        )
        for rule in rules
        if rule.default is not None
    }
    return df.filter(satisfies_rules(df, rules)).withColumns(filled_columns)


def invalid_rows(df: DataFrame, rules: Sequence[ColumnRule]) -> DataFrame:
    """Return the failing rows unchanged, plus a ``violations`` array of ``column_name`` and ``rule`` structs."""
    rule_results = []
    for rule in rules:
        cases = [
            f"WHEN {rule.blank(df)} THEN " + ("'required'" if rule.required else "NULL")
        ]
        cases += [
            f"WHEN NOT {check} THEN '{name}'" for name, check in rule.limits().items()
        ]
        rule_results.append(
            f"struct('{rule.column}' AS column_name, CASE {' '.join(cases)} END AS rule)"
        )
    violations = expr(
        f"filter(array({', '.join(rule_results)}), finding -> finding.rule IS NOT NULL)"
    )
    return df.filter(~satisfies_rules(df, rules)).withColumn("violations", violations)


def list_violations(
    df: DataFrame, rules: Sequence[ColumnRule], table_name: str
) -> DataFrame:
    """Return one row per violation: ``table_name``, ``row_id`` (the first column), ``column_name`` and ``rule``."""
    return invalid_rows(df, rules).select(
        lit(table_name).alias("table_name"),
        col(df.columns[0]).alias("row_id"),
        inline("violations"),
    )


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column. As in SQL, these are exempt from unique constraints."""
    return df.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))


def filter_duplicate_candidates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows whose key hash occurs more than once. As a prefilter, this avoids most of the shuffle for wide keys."""
    hash_counts = df.groupBy(xxhash64(*keys).alias("_hash")).count()
    duplicate_hashes = materialize(hash_counts.filter(col("count") > 1).select("_hash"))
    return df.join(duplicate_hashes, xxhash64(*keys) == col("_hash"), "left_semi")


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur in more than one row, with the row count in ``copies``."""
    return (
        drop_null_keys(df, keys)
        .groupBy(*keys)
        .agg(count("*").alias("copies"))
        .filter("copies > 1")
    )


def find_orphan_keys(child: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Find foreign keys in ``child`` with no parent row; ``parents`` maps each foreign key column to its parent table.

    Returns ``column_name``, ``missing_id``, the number of ``child_rows`` and the ``first_row_id`` among them.
    All foreign keys share one scan. A large child is compared with its parents using 64-bit id bitmaps, and rescanned
    only to count the rows with missing ids. As in SQL, null foreign keys are ignored.
    """
    ref_columns = ["column_name", "missing_id"]
    refs = (
        child.select(col(child.columns[0]).alias("row_id"), *parents)
        .unpivot("row_id", list(parents), *ref_columns)
        .dropna(subset="missing_id")
    )
    ref_counts = refs.groupBy(*ref_columns).agg(
        count("*").alias("child_rows"), F.min("row_id").alias("first_row_id")
    )
    word_index = bitmap_word_index("missing_id")
    bit_mask = bitmap_bit_mask("missing_id")

    def select_ids(df: DataFrame, column: str) -> DataFrame:
        return (
            df.select(lit(column), column)
            .toDF(*ref_columns)
            .withColumn("word", word_index)
        )

    parent_ids = union_all(
        bloom_prefilter(select_ids(df, column), select_ids(child, column), ["word"])
        for column, df in parents.items()
    )
    if fits_broadcast(child):
        return ref_counts.join(parent_ids, ref_columns, "left_anti")
    sides = refs.withColumns(
        {"word": word_index, "used": bit_mask}
    ), parent_ids.withColumn("known", bit_mask)
    by_word = union_all(sides, allow_missing=True).groupBy(
        col("column_name").alias("parent"), "word"
    )
    orphan_bitmaps = materialize(
        by_word.agg(expr("bit_or(used) & ~coalesce(bit_or(known), 0) AS gaps")).filter(
            "gaps != 0"
        )
    )
    same_word = (col("column_name") == col("parent")) & (word_index == col("word"))
    return ref_counts.join(
        orphan_bitmaps, same_word & (col("gaps").bitwiseAND(bit_mask) != 0), "left_semi"
    )
