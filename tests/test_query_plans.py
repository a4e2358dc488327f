"""Test the physical plan properties that determine whether a job scales on a cluster."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, spark_partition_id

from hourledger.analytics.estimates import frequent_work_texts
from hourledger.audit.replay import audit_drift
from hourledger.plans.pricing import monthly_hours, position_on_work_date
from hourledger.quality.stored import check_references, work_outside_validity
from hourledger.quality.timesheets import missing_timesheets
from hourledger.reports import hours
from hourledger.session import materialize
from hourledger.star import Star
from tests.building import day


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})

    def explain(df: DataFrame) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def data_dir(samples) -> str:
    return str(samples / "sf0.01")


def test_small_dimensions_are_broadcast_and_work_log_columns_are_pruned(
    spark, data_dir, plan_of
):
    plan = plan_of(position_on_work_date(spark, data_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert (
        "ReadSchema: struct<log_id:bigint,service_number:string,work_date:date>" in plan
    )


def test_validation_predicates_are_pushed_down_to_scan(spark, data_dir, plan_of):
    assert "GreaterThanOrEqual(work_date,2001-01-01)" in plan_of(
        monthly_hours(spark, data_dir)
    )


def test_window_group_limit_is_applied_before_shuffle(spark, data_dir, plan_of):
    assert re.search(
        "WindowGroupLimit.*Partial",
        plan_of(hours.top_employees_per_topic(spark, data_dir)),
    )


def test_star_join_distributes_hot_employee_key_across_partitions(
    spark, data_dir, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    star = Star.at(spark, data_dir)
    skewed_star = Star(
        star.source, materialize(star.facts.withColumn("emp_id", lit(1).cast("bigint")))
    )
    partition_sizes = [
        row["count"]
        for row in skewed_star.joined(star.employees)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert (
        sum(partition_sizes) == star.facts.count()
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


def test_aqe_skew_join_splits_hot_key_remaining_after_aggregation(
    spark, samples, plan_of, configure
):
    # Scale Spark's size thresholds down to match the sample data.
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        }
    )
    monthly_sums_df = Star.at(spark, str(samples / "sf0.1")).monthly_sums()
    monthly_sums_df.collect()
    assert re.search(r"Join\(skew=true\) \[emp_id", plan_of(monthly_sums_df))
