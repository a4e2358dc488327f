"""Test each operator against a brute-force Python implementation, using random data with one hot key."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from functools import cache
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_distinct,
    spark_partition_id,
)

from hourledger.operators.asof import SHORT_HISTORY_THRESHOLD, asof_join
from hourledger.operators.changes import diff_rows
from hourledger.operators.components import connected_components
from hourledger.operators.constraints import find_orphan_keys
from hourledger.operators.joins import (
    lookup_join,
    bloom_prefilter,
    sparse_lookup_join,
    bloom_anti_join,
)
from hourledger.operators.keyed import (
    assign_ids,
    latest_per_key,
    assign_stable_row_ids,
    upsert_by_key,
)
from hourledger.operators.ordering import (
    id_slice,
    with_sorted_row_numbers,
    with_lag,
    with_rank,
)
from hourledger.operators.quantiles import exact_quantiles
from hourledger.operators.scd2 import (
    Scd2Spec,
    merge_validity_intervals,
    merge_versions,
    with_version_numbers,
)
from hourledger.operators.similarity import (
    edit_distance_join,
    find_single_edit_edges,
    find_overlapping_sets,
    pairs_by_member,
)
from hourledger.operators.summaries import count_rows, with_share
from tests.building import day, create_df
from tests.comparing import assert_same_rows, collect_sorted_rows

START_DATE = day("2024-01-01")
FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture(params=["broadcast", "shuffled"])
def both_join_paths(request, configure):
    if request.param == "shuffled":
        configure(FORCE_SHUFFLE_CONF)


def generate_skewed_key(rng) -> str:
    return "hot" if rng.random() < 0.6 else rng.choice("abcdefg")


@cache
def edits(left: str, right: str) -> int:
    if not left or not right:
        return len(left + right)
    substitution_cost = edits(left[1:], right[1:]) + (left[0] != right[0])
    return min(
        substitution_cost, edits(left[1:], right) + 1, edits(left, right[1:]) + 1
    )


def compute_component_roots(edges) -> list[tuple]:
    components = {}
    for left, right in edges:
        merged = components.get(left, {left}) | components.get(right, {right})
        components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]


@pytest.mark.usefixtures("both_join_paths")
@pytest.mark.parametrize(
    ("version_count", "days"),
    [(40, 12), (5 * SHORT_HISTORY_THRESHOLD, 700)],
    ids=["short", "long"],
)
def test_asof_join_selects_latest_effective_version(spark, rng, version_count, days):
    versions = [
        (n, generate_skewed_key(rng), START_DATE + timedelta(rng.randrange(days)))
        for n in range(version_count)
    ]
    events = [
        (
            n,
            generate_skewed_key(rng),
            START_DATE + timedelta(rng.randrange(-3, days + 3)),
        )
        for n in range(400)
    ]
    events += [
        (400, None, START_DATE),
        (401, "hot", None),
        (402, "unknown", START_DATE),
    ]
    expected = []
    for event_id, key, event_date in events:
        candidates = [
            (start, n)
            for n, version_key, start in versions
            if version_key == key and event_date and start <= event_date
        ]
        expected.append((event_id, max(candidates)[1] if candidates else None))
    left_df = create_df(spark, "line int, key string, at date", events)
    right_df = create_df(spark, "version int, key string, active_from date", versions)
    for how, expected_rows in (
        ("left", expected),
        ("inner", [row for row in expected if row[1] is not None]),
    ):
        assert (
            collect_sorted_rows(
                asof_join(left_df, right_df, ["key"], "at", "version", how=how),
                "line",
                "version",
            )
            == expected_rows
        )


def test_lookup_join_distributes_hot_key_across_partitions(spark, configure):
    configure(FORCE_SHUFFLE_CONF)
    df = spark.range(30_000).selectExpr("id", "if(id < 20000, 0, id) AS key")
    lookup_df = spark.range(29_000).selectExpr("id AS key", "-id AS value")
    joined_rows = (
        lookup_join(df, lookup_df, ["key"], "left")
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted((row.id, row.value) for row in joined_rows) == [
        (n, 0 if n < 20_000 else -n if n < 29_000 else None) for n in range(30_000)
    ]
    assert max(Counter(row.task for row in joined_rows).values()) < 30_000 / 4


def test_lookup_join_salts_by_double_column(spark, configure):
    configure(FORCE_SHUFFLE_CONF)
    df = spark.range(30_000).selectExpr("id div 29000 AS key", "id / 7 AS amount")
    joined_df = lookup_join(df, spark.range(2).toDF("key"), ["key"], salt_by=["amount"])
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 30_000 / 4
    )


def test_bloom_prefilter_prunes_rows_for_small_and_large_key_sets(spark):
    df = spark.range(3_000_000)
    assert collect_sorted_rows(bloom_prefilter(df, spark.range(5, 7), ["id"])) == [
        (5,),
        (6,),
    ]
    filtered_df = bloom_prefilter(df, spark.range(2_000_000), ["id"])
    match_count, total_count = filtered_df.selectExpr(
        "count_if(id < 2000000)", "count(*)"
    ).first()
    assert match_count == 2_000_000 and total_count < 2_005_000


def test_anti_join_is_exact_when_bloom_filter_is_saturated(spark, configure):
    configure(
        {
            **FORCE_SHUFFLE_CONF,
            "spark.sql.optimizer.runtime.bloomFilter.maxNumBits": "1024",
        }
    )
    assert collect_sorted_rows(
        bloom_anti_join(spark.range(2000), spark.range(500), ["id"])
    ) == list(zip(range(500, 2000)))


def test_sparse_lookup_join_is_exact_when_bloom_filter_is_saturated(spark, configure):
    configure(
        {
            **FORCE_SHUFFLE_CONF,
            "spark.sql.optimizer.runtime.bloomFilter.maxNumBits": "1024",
        }
    )
    result_df = sparse_lookup_join(
        spark.range(2000), spark.range(500).selectExpr("id", "-id AS value"), ["id"]
    )
    assert collect_sorted_rows(result_df) == [
        (n, -n if n < 500 else None) for n in range(2000)
    ]


@pytest.mark.usefixtures("both_join_paths")
def test_orphan_keys_are_distinguished_from_adjacent_parent_ids(spark, rng):
    ids = [*range(-70, 140), -(2**63), 2**63 - 1]
    parent_ids = {column: rng.sample(ids, 150) for column in ("a", "b")}
    rows = [(n, rng.choice(ids), rng.choice([*ids, None])) for n in range(1000)]
    orphans = defaultdict(list)
    for row_id, *foreign_keys in rows:
        for column, foreign_key in zip(parent_ids, foreign_keys):
            if foreign_key not in (None, *parent_ids[column]):
                orphans[column, foreign_key].append(row_id)
    parent_dfs = {
        column: create_df(spark, f"{column} bigint", list(zip(keys)))
        for column, keys in parent_ids.items()
    }
    result_df = find_orphan_keys(
        create_df(spark, "id int, a bigint, b bigint", rows), parent_dfs
    )
    assert collect_sorted_rows(result_df) == sorted(
        (*key, len(row_ids), row_ids[0]) for key, row_ids in orphans.items()
    )


def test_rank_and_lag_continue_across_slice_boundaries(spark, rng):
    rows = [
        (generate_skewed_key(rng), n, rng.choice([None, 1, 2]))
        for n in rng.sample(range(-300_000, 300_000), 300)
    ]
    expected, last_by_key = [], {}
    for key, row_id, value in sorted(rows, key=lambda row: row[1]):
        rank, previous = last_by_key.get(key, (0, None))
        expected.append((row_id, rank + 1, previous))
        last_by_key[key] = rank + 1, value
    window_args = (["key"], [id_slice("id")], ["id"])
    ranked_df = with_rank(
        create_df(spark, "key string, id bigint, value int", rows), "rank", *window_args
    )
    assert (
        collect_sorted_rows(
            with_lag(ranked_df, "previous", col("value"), *window_args),
            "id",
            "rank",
            "previous",
        )
        == expected
    )


def test_row_numbers_follow_code_point_order_across_partitions(spark, rng, configure):
    configure(FORCE_SHUFFLE_CONF)
    rows = [
        (rng.randrange(2), rng.choice(["a", "a", "a", "B", "я", "ｚ", "😀", None]), n)
        for n in range(500)
    ]
    expected = []
    for group in (0, 1):
        sorted_rows = sorted(
            (text is None, text or "", n) for key, text, n in rows if key == group
        )
        expected += [
            (n, row_number) for row_number, (_, _, n) in enumerate(sorted_rows, 1)
        ]
    order_by = [asc_nulls_last("text"), "id"]
    numbered_df = with_sorted_row_numbers(
        create_df(spark, "key int, text string, id int", rows),
        "line",
        ["key"],
        order_by,
    )
    assert collect_sorted_rows(numbered_df, "id", "line") == sorted(expected)


def test_assigned_ids_are_unique_above_last_id_and_independent_of_partitioning(spark):
    df = spark.range(100_000).selectExpr("cast(id AS string) AS name")
    result_df = assign_ids(df, "id", 500, ["name"])
    assert result_df.agg(count_distinct("id"), F.min("id") > 500).first() == (
        100_000,
        True,
    )
    assert result_df.exceptAll(
        assign_ids(df.repartition(5), "id", 500, ["name"])
    ).isEmpty()


def test_stable_row_ids_offset_serial_keys(spark):
    df = create_df(spark, "id bigint", [(-1,), (0,), (63,), (200,)])
    assert collect_sorted_rows(assign_stable_row_ids(df, "number", ["id"])) == [
        (1, -1),
        (2, 0),
        (65, 63),
        (202, 200),
    ]


@pytest.mark.parametrize(
    "keys", [[5, 5, 6], [None, 1], [-(2**63), 2**63 - 1], []], ids=str
)
def test_stable_row_ids_are_unique_when_keys_cannot_be_offset(spark, keys):
    row_ids = collect_sorted_rows(
        assign_stable_row_ids(
            create_df(spark, "id bigint", list(zip(keys))), "number", ["id"]
        ),
        "number",
    )
    assert len(set(row_ids)) == len(keys) and all(
        0 < row_id < 2**40 for (row_id,) in row_ids
    )


def test_latest_per_key_treats_null_as_earliest_and_preserves_null_values(spark):
    df = create_df(
        spark,
        "key string, at date, id int, value string",
        [("a", None, 9, "x"), ("a", START_DATE, 1, None)],
    )
    assert collect_sorted_rows(latest_per_key(df, ["key"], ["at", "id"])) == [
        ("a", START_DATE, 1, None)
    ]


def test_upsert_updates_inserts_and_preserves_unmatched_rows(spark):
    target_df = create_df(spark, "key int, value string", [(1, "kept"), (2, "old")])
    updates_df = create_df(spark, "value string, key int", [("new", 2), ("added", 3)])
    assert collect_sorted_rows(upsert_by_key(target_df, updates_df, ["key"])) == [
        (1, "kept"),
        (2, "new"),
        (3, "added"),
    ]


def test_diff_rows_excludes_unchanged_rows(spark):
    before_df = create_df(
        spark, "id int, value string", [(1, None), (2, None), (3, "gone")]
    )
    after_df = create_df(
        spark, "id int, value string", [(1, None), (2, "set"), (4, None)]
    )
    changes = collect_sorted_rows(
        diff_rows(before_df, after_df, ["id"], ["value"]), "id", "action_name"
    )
    assert changes == [(2, "UPDATE"), (3, "DELETE"), (4, "INSERT")]


@pytest.mark.usefixtures("both_join_paths")
def test_scd2_merge_matches_applying_changes_sequentially(spark, rng):
    def random_date():
        return START_DATE + timedelta(rng.randrange(6))

    run_date = day("2024-06-01")
    watermark = START_DATE + timedelta(1)
    dimension_rows = [
        (
            n,
            rng.choice("abcxyz"),
            f"old {n}",
            random_date(),
            rng.choice([None, random_date()]),
        )
        for n in range(1, 25)
    ]
    snapshot_rows = [
        (n, generate_skewed_key(rng), f"new {n}", random_date())
        for n in rng.sample(range(90_000_000), 60)
    ]
    snapshot_rows.append((90_000_001, "x", "too old to be a change", START_DATE))

    history = defaultdict(list)
    for _, key, value, start, end in dimension_rows:
        in_snapshot = any(row[1] == key for row in snapshot_rows)
        history[key].append([value, start, end or (None if in_snapshot else run_date)])
    for _, key, value, change_date in sorted(
        snapshot_rows, key=lambda row: (row[3], row[0])
    ):
        if change_date > watermark:
            for version in history[key]:
                version[2] = version[2] or change_date
            history[key].append([value, change_date, None])
    expected = [
        (key, n, *version)
        for key, versions in history.items()
        for n, version in enumerate(versions, 1)
    ]

    spec = Scd2Spec("id", ("key",), ("value",), "line", "changed")
    dimension_df = create_df(
        spark,
        "id bigint, key string, value string, active_from date, active_to date",
        dimension_rows,
    )
    snapshot_df = create_df(
        spark, "line bigint, key string, value string, changed date", snapshot_rows
    )
    merged_df = merge_versions(
        dimension_df,
        snapshot_df,
        col("changed") > watermark,
        spec,
        run_date,
        last_id=24,
    )
    actual = with_version_numbers(merged_df, spec).select(
        "key", "version_no", "value", "active_from", "active_to", "id"
    )
    actual = actual.collect()
    assert_same_rows([row[:-1] for row in actual], expected)
    assert len({row.id for row in actual}) == len(actual)


def test_merged_validity_intervals_cover_same_days_as_versions(spark, rng):
    versions = []
    for _ in range(60):
        start = rng.randrange(100)
        versions.append(
            (
                generate_skewed_key(rng),
                start,
                None if rng.random() < 0.05 else start + rng.randrange(-2, 7),
            )
        )
    expected = []
    for key in {version[0] for version in versions}:
        days = {
            n
            for version_key, start, end in versions
            if version_key == key
            for n in range(start, 200 if end is None else end)
        }
        starts, ends = sorted(n for n in days if n - 1 not in days), sorted(
            n + 1 for n in days if n + 1 not in days
        )
        expected += [
            (key, start, None if end == 200 else end)
            for start, end in zip(starts, ends)
        ]

    def offsets_to_dates(rows):
        return [
            (key, *(None if n is None else START_DATE + timedelta(n) for n in interval))
            for key, *interval in rows
        ]

    intervals_df = merge_validity_intervals(
        create_df(
            spark,
            "key string, active_from date, active_to date",
            offsets_to_dates(versions),
        ),
        ["key"],
    )
    assert_same_rows(intervals_df.collect(), offsets_to_dates(expected))


def test_quantiles_are_exact(spark, rng):
    rows = [
        (
            generate_skewed_key(rng),
            rng.choice([0.0, 1.0, rng.uniform(-5, 5), rng.uniform(0, 1e9)]),
        )
        for _ in range(500)
    ]
    rows.append(("single", 4.0))
    probabilities = {"least": 0.0, "q1": 0.25, "p95": 0.95, "greatest": 1.0}
    expected = [
        (
            key,
            *np.quantile(
                [value for row_key, value in rows if row_key == key],
                list(probabilities.values()),
            ).tolist(),
        )
        for key in {row[0] for row in rows}
    ]
    result_df = exact_quantiles(
        create_df(spark, "key string, value double", rows),
        ["key"],
        "value",
        probabilities,
    )
    assert_same_rows(result_df.collect(), expected)


def test_connected_components_handles_long_chains_and_hubs(spark, rng):
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(900, 950)),
        (500, 500),
        (601, 600),
        (600, 601),
    ]
    assert_same_rows(
        connected_components(
            create_df(spark, "a int, b int", edges), "a", "b"
        ).collect(),
        compute_component_roots(edges),
    )


def test_single_edit_edges_yield_same_components_as_pairwise_comparison(spark, rng):
    texts = {
        "",
        *("".join(rng.choices("аб😀:1", k=rng.randrange(1, 7))) for _ in range(150)),
    }
    edges = find_single_edit_edges(
        create_df(spark, "word string", [(text,) for text in texts]), "word"
    ).collect()
    assert all(edits(*edge) <= 1 for edge in edges)
    assert_same_rows(
        compute_component_roots(edges),
        compute_component_roots(
            pair for pair in combinations(texts, 2) if edits(*pair) == 1
        ),
    )


def test_single_edit_edges_compare_long_strings_in_full(spark):
    # Storing the full string with each pattern would produce hundreds of gigabytes for these inputs.
    near_duplicates = ["я" * 100_000 + suffix for suffix in "ab"]
    texts = [*near_duplicates, "я" * 100_000 + "cde", "ю" * 500_000]
    assert compute_component_roots(
        find_single_edit_edges(
            create_df(spark, "word string", zip(texts)), "word"
        ).collect()
    ) == [(near_duplicates[1], near_duplicates[0])]


def test_edit_distance_join_finds_all_matching_pairs(spark, rng):
    def generate_rows():
        return [
            (rng.choice("xxy"), "".join(rng.choices("01з😀", k=rng.randrange(7))))
            for _ in range(60)
        ]

    left = [*generate_rows(), ("x", "0" * 40)]
    right = generate_rows()
    candidate_pairs = {
        (name, a, b, edits(a, b))
        for name, a in left
        for right_name, b in right
        if name == right_name
    }
    expected = [pair for pair in candidate_pairs if pair[-1] <= 2]
    input_dfs = create_df(spark, "name string, a string", left), create_df(
        spark, "name string, b string", right
    )
    assert_same_rows(
        edit_distance_join(*input_dfs, ["name"], "a", "b", 2).collect(), expected
    )


@pytest.mark.parametrize("min_shared", [1, 3])
def test_find_overlapping_sets_returns_all_matching_pairs(spark, rng, min_shared):
    sets = {
        group: {0, *rng.sample(range(1, 25), rng.randrange(9))} for group in range(50)
    }
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
        if len(sets[a] & sets[b]) >= min_shared
    ]
    members_df = create_df(
        spark,
        "topic int, person int",
        [(group, member) for group in sets for member in sets[group]],
    )
    assert_same_rows(
        find_overlapping_sets(members_df, "topic", "person", min_shared).collect(),
        expected,
    )


def test_two_members_shared_by_all_sets_do_not_cause_pair_explosion(spark):
    # Generating all pairs of these 100,000 sets would produce five billion rows.
    members_df = spark.range(100_000).selectExpr(
        "id AS topic", "explode(array(-1, -2, id div 2)) AS person"
    )
    assert find_overlapping_sets(members_df, "topic", "person", 3).count() == 50_000


def test_pairs_by_member_distributes_hot_key_across_partitions(spark):
    pairs_df = pairs_by_member(
        spark.range(2_001).selectExpr("id AS group", "id div 2000 AS member")
    )
    partition_sizes = [
        row["count"] for row in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 2_000 * 1_999 // 2
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_share_is_null_when_group_total_is_zero(spark):
    df = create_df(
        spark, "key string, hours double", [("a", 1.0), ("a", 3.0), ("b", 0.0)]
    )
    assert collect_sorted_rows(with_share(df, "hours", ["key"])) == [
        ("a", 1.0, 0.25),
        ("a", 3.0, 0.75),
        ("b", 0.0, None),
    ]


def test_count_rows_includes_empty_dataframes(spark):
    assert collect_sorted_rows(
        count_rows({"some": spark.range(3), "none": spark.range(0)}, "name")
    ) == [("none", 0), ("some", 3)]
