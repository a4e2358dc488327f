"""Test approximate aggregates and ML models for error bounds, holdout accuracy, data leakage and determinism."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import islice, product
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from hourledger.analytics import estimates, people, rate_card
from hourledger.analytics.equivalent_sql import EXACT_ACTIVE_STAFF
from hourledger.analytics.forecast import forecast_topic_hours
from hourledger.schemas import EMPLOYEES, FACTS, STAR_TABLES
from hourledger.sources.folder import FolderSource
from hourledger.sources.store import Store
from hourledger.sources.warehouse import Warehouse
from tests.building import copy_tables_with_overrides, day, write_tables
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def large_dir(samples) -> str:
    return str(samples / "sf0.1")


def test_staff_estimates_stay_within_tolerance_after_incremental_sketch_update(
    spark, large_dir, tmp_path
):
    first_half = {
        FACTS: "FROM fct_works WHERE fact_id < (SELECT median(fact_id) FROM fct_works)"
    }
    estimates.approx_active_staff(
        spark,
        copy_tables_with_overrides(large_dir, tmp_path / "half", first_half),
        str(tmp_path / "saved"),
    )
    updated_df = estimates.approx_active_staff(
        spark, large_dir, str(tmp_path / "saved")
    )
    estimated = {row[:3]: row[3:] for row in updated_df.collect()}
    exact = {row[:3]: row[3:] for row in run_sql(EXACT_ACTIVE_STAFF, large_dir)}
    assert estimated.keys() == exact.keys()
    for group, (entry_count, staff_count) in exact.items():
        assert (
            estimated[group][0] == entry_count
            and abs(estimated[group][1] - staff_count) <= 0.03 * staff_count
        )


def test_sketches_are_rebuilt_after_facts_are_rewritten(spark, awkward_dir, tmp_path):
    warehouse = Warehouse.cloned_from(FolderSource(spark, awkward_dir), STAR_TABLES)
    assert (
        estimates.approx_active_staff(spark, warehouse.location, str(tmp_path)).count()
        > 0
    )
    warehouse.clear(FACTS)
    warehouse.publish()
    assert estimates.approx_active_staff(
        spark, warehouse.location, str(tmp_path)
    ).isEmpty()


def test_small_staff_counts_are_exact_with_edge_case_service_numbers(
    spark, awkward_dir
):
    result_df = estimates.approx_active_staff(spark, awkward_dir)
    assert_same_rows(result_df.collect(), run_sql(EXACT_ACTIVE_STAFF, awkward_dir))


@pytest.mark.parametrize("data", ["large_dir", "awkward_dir"])
def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    sql = """SELECT position_name, date_trunc('month', calendar_date)::DATE,
                    list_sort(list(if(isnan(standard_hours), 'inf', standard_hours)))
             FROM fct_works JOIN dm_employees USING (emp_id) JOIN dm_dates USING (date_id) GROUP BY ALL"""
    hours_by_group = {
        (position, month): hours for position, month, hours in run_sql(sql, data_dir)
    }
    actual = estimates.approx_hours_quantiles(spark, data_dir).collect()
    assert {row[:3] for row in actual} == {
        (*group, len(hours)) for group, hours in hours_by_group.items()
    }
    for position, month, count, *quantiles in actual:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            hours, value, tolerance = (
                hours_by_group[position, month],
                math.inf if math.isnan(value) else value,
                0.005 * count + 1,
            )
            min_rank = bisect_left(hours, value) + 1
            max_rank = bisect_right(hours, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_standard_point_suggestions_meet_holdout_accuracy_threshold(spark, large_dir):
    scored_df = rate_card.suggest_standard_point(spark, large_dir)
    metrics = scored_df.selectExpr(
        "avg(int(logged_point = suggested_point))", "every(confidence BETWEEN 0 AND 1)"
    ).first()
    assert metrics[0] >= 0.75 and metrics[1]


def write_piecework_tables(
    tmp_path: Path, entries: list[tuple[str, str | None, str]]
) -> str:
    points = [
        (n, point, 1.0, "text", day("2020-01-01"), None)
        for n, point in enumerate(["0", "1.1", "1.10"])
    ]
    log_rows = [
        (n, "a.xlsx", n, day(received), "1", "Ann", None, 1.0, None, None, point, text)
        for n, (received, point, text) in enumerate(entries)
    ]
    return write_tables(tmp_path, dm_standard_points=points, work_log=log_rows)


def test_suggestions_use_full_text_and_are_case_insensitive(spark, tmp_path):
    train_date = "2025-05-14"
    holdout_date = "2025-05-15"
    training_rows = [
        (train_date, "1.1", "чертёж вала"),
        (train_date, "1.1", "чертёж оси"),
        (train_date, "1.10", "расчёт вала"),
    ]
    scoring_rows = [
        (holdout_date, "1.1", "РАСЧЁТ"),
        (train_date, "0", "расчёт"),
        (train_date, None, "ой " * 5000 + "расчёт"),
    ]
    scoring_rows.append((holdout_date, "9", "№ 1"))
    actual = collect_sorted_rows(
        rate_card.suggest_standard_point(
            spark, write_piecework_tables(tmp_path, training_rows + scoring_rows)
        )
    )
    assert [row[:3] for row in actual] == [
        (3, "1.1", "1.10"),
        (4, None, "1.10"),
        (5, None, "1.10"),
        (6, None, "1.1"),
    ]
    assert actual[0][3] == actual[1][3]


def test_rare_word_determines_suggestion_in_large_vocabulary(spark, tmp_path):
    common_words = " ".join(
        map("".join, islice(product("абвгдежзиклмнопр", repeat=4), 40_000))
    )
    training_rows = [("2025-05-01", "1.1", common_words)] * 3 + [
        ("2025-05-01", "1.10", "редкость")
    ] * 2
    result_df = rate_card.suggest_standard_point(
        spark,
        write_piecework_tables(
            tmp_path, [*training_rows, ("2025-06-01", None, "редкость")]
        ),
    )
    assert collect_sorted_rows(result_df, "suggested_point") == [("1.10",)]


def test_suggestion_is_null_without_training_data(spark, tmp_path):
    data_dir = write_piecework_tables(tmp_path, [("2025-06-01", "1.1", "чертёж")])
    assert collect_sorted_rows(rate_card.suggest_standard_point(spark, data_dir)) == [
        (0, "1.1", None, None)
    ]


def test_forecast_outperforms_naive_baseline(spark, large_dir):
    error_exprs = [
        "sum(abs(forecast_hours - actual_hours))",
        "sum(abs(baseline_hours - actual_hours))",
    ]
    forecast_error, baseline_error = (
        forecast_topic_hours(spark, large_dir).selectExpr(*error_exprs).first()
    )
    assert forecast_error < 0.95 * baseline_error


def test_constant_series_forecast_is_robust_to_scale_and_single_outlier(
    spark, tmp_path
):
    dates = [
        (month, day(f"2024-{month:02d}-05"), 2024, month, 5) for month in range(1, 10)
    ]
    hours = {1: [1000.0] * 9, 2: [8.0] * 8 + [80_000.0], 3: [50.0]}
    facts = [
        (10 * topic + n, 1, topic, n, 1, value)
        for topic in hours
        for n, value in enumerate(hours[topic], 1)
    ]
    topics = [(1, "large"), (2, "slip"), (3, "stopped")]
    result_df = forecast_topic_hours(
        spark, write_tables(tmp_path, dm_dates=dates, dm_topics=topics, fct_works=facts)
    )
    assert set(collect_sorted_rows(result_df, "topic", "forecast_hours")) == {
        ("large", 1000.0),
        ("slip", 8.0),
        ("stopped", 0.0),
    }


def test_forecast_is_finite_and_does_not_leak_future_facts(
    spark, awkward_dir, tmp_path
):
    expected_sql = """SELECT topic_name, month_start,
                       coalesce(sum(standard_hours) FILTER (date_trunc('month', calendar_date) = month_start), 0),
                       coalesce(sum(standard_hours) FILTER (date_trunc('month', calendar_date) = '2024-09-01'), 0)
                FROM fct_works JOIN dm_topics USING (topic_id) JOIN dm_dates USING (date_id),
                     unnest(['2024-10-01', '2024-11-01', '2024-12-01']::DATE[]) months(month_start)
                GROUP BY ALL HAVING min(calendar_date) < '2024-10-01'"""
    overrides = {
        FACTS: "FROM fct_works SEMI JOIN (FROM dm_dates WHERE calendar_date < '2024-10-01') USING (date_id)"
    }
    actual = collect_sorted_rows(forecast_topic_hours(spark, awkward_dir))
    without_future_facts = collect_sorted_rows(
        forecast_topic_hours(
            spark,
            copy_tables_with_overrides(awkward_dir, tmp_path / "earlier", overrides),
        )
    )
    assert_same_rows([row[:4] for row in actual], run_sql(expected_sql, awkward_dir))
    assert [row[4] for row in actual] == [row[4] for row in without_future_facts]
    assert all(0 <= row[4] < math.inf for row in actual)


def test_attrition_risk_meets_auc_threshold(spark, large_dir):
    scored = people.attrition_risk(spark, large_dir).collect()
    leavers, stayers = (
        np.array([row.risk for row in scored if row.has_left == label])
        for label in (True, False)
    )
    assert np.mean(np.sign(leavers[:, None] - stayers) + 1) / 2 >= 0.7


def test_attrition_scoring_works_after_session_uses_observation(spark, samples):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    risks = {
        row.risk
        for row in people.attrition_risk(spark, str(samples / "sf0.01")).collect()
    }
    assert len(risks) > people.NUM_FOLDS and all(0 <= risk <= 1 for risk in risks)


def test_attrition_risk_does_not_leak_own_label_or_future_facts(
    spark, awkward_dir, tmp_path
):
    expected_sql = """SELECT service_number, count(active_to) = count(*) FROM dm_employees GROUP BY ALL
                  HAVING bool_or(active_from <= '2024-07-01' AND coalesce(active_to > '2024-07-01', true))"""
    actual = collect_sorted_rows(people.attrition_risk(spark, awkward_dir))
    assert_same_rows([row[:2] for row in actual], run_sql(expected_sql, awkward_dir))
    assert all(0 <= risk <= 1 for *_, risk in actual)

    service_number, _, risk = next(
        row for row in actual if not row[1] and row[0].isdigit()
    )
    active_to_expr = f"if(service_number = '{service_number}', coalesce(active_to, '2025-12-31'), active_to) AS active_to"
    overrides = {
        EMPLOYEES: f"SELECT * REPLACE ({active_to_expr}) FROM dm_employees",
        FACTS: "FROM fct_works SEMI JOIN (FROM dm_dates WHERE calendar_date < '2024-07-01') USING (date_id)",
    }
    rescored_df = people.attrition_risk(
        spark, copy_tables_with_overrides(awkward_dir, tmp_path / "other", overrides)
    )
    assert (service_number, True, risk) in collect_sorted_rows(rescored_df)


def test_profile_clusters_are_compact_and_independent_of_partitioning(
    spark, samples, tmp_path, configure
):
    data_dir = str(samples / "sf0.01")
    sql = """SELECT service_number, split_part(standard_id, '.', 1), count(*) FROM fct_works
             JOIN dm_employees USING (emp_id) JOIN dm_works_info USING (work_id)
             JOIN dm_standard_points USING (standard_point_id) GROUP BY ALL"""
    counts = defaultdict(dict)
    for service_number, chapter, count in run_sql(sql, data_dir):
        counts[service_number][chapter] = count
    chapters = sorted(
        {chapter for chapter_counts in counts.values() for chapter in chapter_counts}
    )

    actual = collect_sorted_rows(
        people.work_profile_clusters(spark, data_dir, output_dir=str(tmp_path))
    )
    assert [row[:2] for row in actual] == sorted(
        (service_number, sum(chapter_counts.values()))
        for service_number, chapter_counts in counts.items()
    )
    profiles = np.array(
        [
            [counts[row[0]].get(chapter, 0) / row[1] for chapter in chapters]
            for row in actual
        ]
    )
    labels = np.array([row[2] for row in actual])
    distances = np.array([row[3] for row in actual])
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in labels])
    assert set(labels) <= set(range(6)) and np.allclose(
        distances, np.linalg.norm(profiles - centroids, axis=1)
    )
    assert np.sum(distances**2) <= np.sum((profiles - profiles.mean(axis=0)) ** 2) / 2
    assert Store(spark, str(tmp_path)).read(people.MEAN_PROFILES).count() == len(
        set(labels)
    )

    configure(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    )
    assert_same_rows(people.work_profile_clusters(spark, data_dir).collect(), actual)
