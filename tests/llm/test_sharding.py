"""Tests for consistent-hash sharding with a lookup table."""

from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import lit

from hourledger.llm.sharding import (
    assign_shards,
    build_shard_lookup_table,
    write_shards,
)
from tests.comparing import assert_same_rows
from tests.llm.made_up import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, create_documents_df


def test_lookup_table_is_balanced_and_independent_of_shard_order():
    lookup_table = build_shard_lookup_table(range(50))
    assert len(lookup_table) == 65_537 and set(Counter(lookup_table).values()) == {
        1310,
        1311,
    }
    assert build_shard_lookup_table(range(49, -1, -1)) == lookup_table


def test_removing_shard_reassigns_few_slots_among_remaining_shards():
    before = build_shard_lookup_table(range(50))
    after = build_shard_lookup_table([shard for shard in range(50) if shard != 17])
    assert sum(old not in (17, new) for old, new in zip(before, after)) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(
    ("shards", "slots"), [(0, None), (3, 100), (8, 7), (3, 2**31 - 1)]
)
def test_rejects_invalid_shard_or_slot_counts(shards, slots):
    with pytest.raises(ValueError):
        build_shard_lookup_table(range(shards), slots)


def test_writes_each_row_to_its_assigned_shard(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 9),
        (3, "again"),
        (3, "again"),
        (-1, "z" * 2_000_000),
        (None, "no id"),
    ]
    lookup_table = build_shard_lookup_table([2, 5, 9], 101)

    def get_expected_shard(doc_id: int | None) -> int:
        digest = (
            42
            if doc_id is None
            else xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little", signed=True), 42)
        )
        return lookup_table[(digest - (digest >> 63 << 64)) % 101]

    docs_df = create_documents_df(spark, rows).withColumn("shard", lit("old"))
    actual = write_shards(docs_df, f"{tmp_path}/shards", [2, 5, 9], slots=101).collect()
    assert_same_rows(
        actual,
        [(*row, *CONFLICTING_COLUMNS, get_expected_shard(row[0])) for row in rows],
    )
    assert {path.name for path in tmp_path.glob("shards/shard=*")} == {
        "shard=2",
        "shard=5",
        "shard=9",
    }


def test_shard_assignment_avoids_shuffle_and_empty_input_returns_no_rows(
    spark, tmp_path
):
    plan = (
        assign_shards(spark.range(9), range(4), "id")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    assert (
        write_shards(
            create_documents_df(spark, []), f"{tmp_path}/shards", range(4)
        ).collect()
        == []
    )
