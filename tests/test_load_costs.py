"""Test the execution cost of loads and reports using metrics from the Spark event log."""

import json
from collections.abc import Callable
from pathlib import Path

import pytest

from hourledger.plans.facts import REJECTED_WORK, keep_rejects, load_facts
from hourledger.plans.refresh import daily_refresh
from hourledger.schemas import EMPLOYEES, FACTS, STANDARD_POINTS, WORK_LOG, WORKS_INFO
from hourledger.sources.folder import FolderSource
from hourledger.sources.warehouse import Warehouse
from tests.building import copy_tables_with_overrides, day, write_tables
from tests.comparing import collect_sorted_rows


@pytest.fixture
def events_of(spark, tmp_path_factory) -> Callable:
    """Provide a function that runs a query on a data directory and returns its listener events of a given type."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm

    def capture_events(query: Callable, data_dir: str, event_type: str) -> list[dict]:
        log_dir: Path = tmp_path_factory.mktemp("events")
        conf = sc.getConf().set("spark.eventLog.compress", "false")
        conf.set("spark.eventLog.rolling.enabled", "false")
        log_uri = jvm.java.net.URI(log_dir.as_uri())
        attempt_id = jvm.scala.Option.empty()
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log", attempt_id, log_uri, conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            query(spark, data_dir).write.format("noop").mode("append").save()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        with open(log_dir / "log") as log_file:
            return [
                json.loads(line)
                for line in log_file
                if line.startswith(f'{{"Event":"SparkListener{event_type}"')
            ]

    return capture_events


@pytest.mark.parametrize("query", [load_facts])
def test_shuffle_bytes_do_not_scale_with_history_size(
    samples, tmp_path, configure, events_of, query
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    work_id_expr = "work_id + range * 100000000 AS work_id"
    oldest_date_sql = "(SELECT arg_min(date_id, calendar_date) FROM dm_dates)"
    overrides = {
        WORKS_INFO: f"SELECT w.* REPLACE ({work_id_expr}, work_text || repeat('.', range) AS work_text) "
        "FROM dm_works_info w, range(10)",
        FACTS: f"SELECT f.* REPLACE (fact_id - range * 100000000 AS fact_id, {work_id_expr}, "
        f"if(range = 0, date_id, {oldest_date_sql}) AS date_id) FROM fct_works f, range(10)",
    }

    def measure_shuffle_bytes(data_dir: str) -> int:
        task_metrics = (
            event.get("Task Metrics") for event in events_of(query, data_dir, "TaskEnd")
        )
        return sum(
            metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            for metrics in task_metrics
            if metrics
        )

    baseline_dir = str(samples / "sf0.01")
    assert measure_shuffle_bytes(
        copy_tables_with_overrides(baseline_dir, tmp_path / "tenfold", overrides)
    ) < 1.1 * measure_shuffle_bytes(baseline_dir)


@pytest.mark.parametrize(
    ("query", "most_jobs"), [(load_facts, 62), (daily_refresh, 150)]
)
def test_load_job_count_is_bounded(samples, events_of, query, most_jobs):
    jobs = events_of(query, str(samples / "sf0.01"), "JobStart")
    assert len(jobs) <= most_jobs


@pytest.mark.parametrize(
    ("query", "most_per_line"), [(load_facts, 1.5), (daily_refresh, 5)]
)
def test_load_shuffle_records_per_input_row_are_bounded(
    spark, samples, events_of, query, most_per_line
):
    source = FolderSource(spark, str(samples / "sf0.01"))
    task_metrics = (
        event.get("Task Metrics")
        for event in events_of(query, source.location, "TaskEnd")
    )
    shuffle_records = sum(
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        for metrics in task_metrics
        if metrics
    )
    assert shuffle_records < most_per_line * source.read(WORK_LOG).count()


def test_rejected_rows_are_evaluated_once(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    log_row = (
        1,
        "a.xlsx",
        2,
        day("2025-02-01"),
        "001",
        "Ann",
        day("2025-01-20"),
        0.0,
        8.0,
        "T1",
        "0",
        "drafting",
    )
    source = FolderSource(spark, write_tables(tmp_path, work_log=[log_row]))
    warehouse = Warehouse.cloned_from(source, [EMPLOYEES, STANDARD_POINTS])
    attempted_df = source.read(WORK_LOG)
    evaluation_count = spark.sparkContext.accumulator(0)

    def count_evaluation(row: tuple) -> tuple:
        evaluation_count.add(1)
        return row

    keep_rejects(
        warehouse,
        attempted_df.rdd.map(count_evaluation).toDF(attempted_df.schema),
        attempted_df,
    )
    assert collect_sorted_rows(
        warehouse.read(REJECTED_WORK).select("log_id", "outcome")
    ) == [(1, "unknown_employee")]
    assert evaluation_count.value == 1
