"""Pre-publish validation of a run's changes, enforcing constraints that Parquet does not support.

Only the current run's changes are validated, so previously published violations never block a load.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, struct, when, xxhash64

from hourledger.functions.id_words import all_ids_distinct, bitmap_word_index
from hourledger.operators.constraints import invalid_rows
from hourledger.operators.joins import bloom_prefilter
from hourledger.operators.keyed import union_all
from hourledger.quality.mart import MART_RULES, TIERS
from hourledger.quality.stored import find_foreign_key_violations, column_rules
from hourledger.schemas import (
    DATES,
    FOREIGN_KEYS,
    RECENT_MART,
    STAR_TABLES,
    UNIQUE_KEYS,
    Table,
)
from hourledger.session import materialize
from hourledger.sources.warehouse import Warehouse

_VIOLATION_COLUMNS = ("table_name", "column_name", "rule")


class ConstraintViolation(Exception):
    """Raised when rows about to be published violate a warehouse constraint."""


def require_sound_changes(warehouse: Warehouse) -> None:
    """Raise ``ConstraintViolation`` if pending changes to the star schema or the mart violate a constraint."""
    _raise_on_violations(
        [
            *_find_star_violations(warehouse, warehouse.pending_changes(STAR_TABLES)),
            *_find_mart_violations(warehouse),
        ]
    )


def require_sound_star(
    warehouse: Warehouse, changes: Mapping[Table, DataFrame]
) -> None:
    """Raise ``ConstraintViolation`` if the given ``pending_changes`` violate a star schema constraint.

    Inserts are validated on all columns, and updates only on the changed columns.
    """
    _raise_on_violations(_find_star_violations(warehouse, changes))


def require_valid_mart(warehouse: Warehouse) -> None:
    """Raise ``ConstraintViolation`` if new mart rows violate a constraint."""
    _raise_on_violations(_find_mart_violations(warehouse))


def _raise_on_violations(violation_dfs: Sequence[DataFrame]) -> None:
    if violation_dfs and (
        counts := union_all(df.toDF(*_VIOLATION_COLUMNS) for df in violation_dfs)
        .groupBy(*_VIOLATION_COLUMNS)
        .count()
        .collect()
    ):
        raise ConstraintViolation(
            "; ".join(
                "{}.{} breaks {} ({} times)".format(*row) for row in sorted(counts)
            )
        )


def _is_changed(column: str) -> Column:
    return expr(f"OLD IS NULL OR NOT OLD.{column} <=> NEW.{column}")


def _find_star_violations(
    warehouse: Warehouse, changes: Mapping[Table, DataFrame]
) -> list[DataFrame]:
    upserts = {
        table: change_feed.filter("NEW IS NOT NULL")
        for table, change_feed in changes.items()
        if table in STAR_TABLES
    }
    violation_dfs, child_dfs = [], {}
    for table, change_feed in upserts.items():
        changed_cols = array(
            *(when(_is_changed(column), column) for column in table.columns)
        ).alias("changed")
        invalid_df = invalid_rows(
            change_feed.select("NEW.*", changed_cols), column_rules(table)
        )
        invalid_df = invalid_df.select(lit(table.name), inline("violations"), "changed")
        violation_dfs.append(
            invalid_df.filter("array_contains(changed, column_name)").drop("changed")
        )
        if table in FOREIGN_KEYS:
            foreign_keys = [parent.id_column for parent in FOREIGN_KEYS[table]]
            changed_foreign_keys = [
                when(_is_changed(column), col("NEW")[column]).alias(column)
                for column in foreign_keys
            ]
            child_dfs[table] = change_feed.select(
                table.id_column, *changed_foreign_keys
            )
    if child_dfs:
        violation_dfs.append(
            find_foreign_key_violations(warehouse, child_dfs).selectExpr(
                "child_table", "column_name", "'foreign_key'"
            )
        )
    if upserts:
        violation_dfs += _find_duplicate_keys(warehouse, upserts)
    return violation_dfs


def _find_duplicate_keys(
    warehouse: Warehouse, upserts: Mapping[Table, DataFrame]
) -> list[DataFrame]:
    """Find new unique key values that are duplicated in another row, whether existing or new.

    IDs are shuffled as bitmaps and other keys as hashes. Stored keys are prefiltered with a Bloom filter built
    from the new keys. Full key values are compared only where IDs or hashes collide.
    """

    def compute_key_digests(
        df: DataFrame, table: Table, key_cols: Sequence[str]
    ) -> DataFrame:
        digest = (
            col(table.id_column)
            if key_cols == (table.id_column,)
            else xxhash64(*key_cols)
        )
        return df.select(
            struct(*key_cols).alias("key"), digest.alias("digest")
        ).withColumn("word", bitmap_word_index("digest"))

    key_labels, new_key_dfs, all_key_dfs = [], [], []
    for table, change_feed in upserts.items():
        for key_cols in dict.fromkeys(
            [(table.id_column,), UNIQUE_KEYS.get(table, (table.id_column,))]
        ):
            key_labels.append((table.name, ",".join(key_cols)))
            new_key_dfs.append(
                compute_key_digests(
                    change_feed.filter(reduce(or_, map(_is_changed, key_cols))).select(
                        "NEW.*"
                    ),
                    table,
                    key_cols,
                )
            )
            all_key_dfs.append(
                compute_key_digests(warehouse.read(table), table, key_cols)
            )
    digests = union_all(
        bloom_prefilter(df, new_key_dfs[key_index], ["word"]).select(
            lit(key_index).alias("key_no"), "word", "digest"
        )
        for key_index, df in enumerate(all_key_dfs)
    )
    collisions = materialize(
        digests.groupBy("key_no", "word")
        .agg(all_ids_distinct("digest").alias("ok"))
        .filter("NOT ok")
    )

    def confirm_duplicates(key_index: int) -> DataFrame:
        collision_words = collisions.filter(col("key_no") == key_index)
        duplicates = (
            all_key_dfs[key_index]
            .join(collision_words, "word", "left_semi")
            .groupBy("key")
            .count()
            .filter("count > 1")
        )
        duplicates = duplicates.join(
            new_key_dfs[key_index].join(collision_words, "word", "left_semi"),
            "key",
            "left_semi",
        )
        return duplicates.select(*map(lit, (*key_labels[key_index], "unique")))

    return (
        []
        if collisions.isEmpty()
        else [
            confirm_duplicates(row[0])
            for row in collisions.select("key_no").distinct().collect()
        ]
    )


def _find_mart_violations(warehouse: Warehouse) -> list[DataFrame]:
    """Find constraint violations in new mart rows.

    Rows that only move between tiers are skipped, as are violations for years already in the published date dimension.
    """
    pending_folders = {tier: warehouse.pending_folders(tier) for tier in TIERS.values()}
    tier_dfs = [
        warehouse.read(tier, added_folders).withColumn("table_name", lit(tier.name))
        for tier, (_, added_folders) in pending_folders.items()
        if added_folders
    ]
    if not tier_dfs:
        return []
    invalid_df = invalid_rows(union_all(tier_dfs), MART_RULES)
    if removed_folders := [
        folder for folders, _ in pending_folders.values() for folder in folders
    ]:
        row_struct = struct(*RECENT_MART.columns)
        moved_df = invalid_rows(
            warehouse.read(RECENT_MART, removed_folders), MART_RULES
        ).select(row_struct.alias("moved"))
        invalid_df = invalid_df.join(moved_df, row_struct == col("moved"), "left_anti")
    published_years = warehouse.read(
        DATES, warehouse.folders(DATES, published=True)
    ).selectExpr("year(calendar_date) AS known")
    violations = invalid_df.select("table_name", "year", inline("violations"))
    return [
        violations.join(
            published_years, expr("year = known AND column_name = 'year'"), "left_anti"
        ).drop("year")
    ]
