"""Distinct counts, quantiles and heavy hitters computed with bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from hourledger.functions.values import is_blank
from hourledger.operators.joins import hash_bucket, find_skewed_buckets
from hourledger.operators.summaries import explode_grains
from hourledger.schemas import FACTS, WORK_LOG, Table
from hourledger.sources.folder import Tables
from hourledger.sources.store import Store
from hourledger.sources.warehouse import open_tables, get_underlying_warehouse
from hourledger.star import Star

STAFF_SKETCHES = Table(
    "summaries",
    "active_staff",
    "topic string, month_start date, entries bigint, last_fact_id bigint, staff binary",
)
SKETCH_GRAINS = {
    "topic_month": ("topic", "month_start"),
    "topic": ("topic",),
    "month": ("month_start",),
    "total": (),
}
SKETCH_LG_CONFIG_K = 14  # at most 16 KiB per sketch, with a standard error below 1%
QUANTILE_ACCURACY = 2_000  # relative rank error is at most 1 / QUANTILE_ACCURACY


def update_staff_sketches(star: Star, store: Store) -> None:
    """Incrementally merge new facts into the stored HyperLogLog sketches, one per topic and month.

    The sketches are rebuilt if previously processed facts have been rewritten or deleted in the warehouse.
    """
    if warehouse := get_underlying_warehouse(star.source):
        if not set(store.notes.get("sketched_folders", ())) <= set(
            warehouse.folders(FACTS)
        ):
            store.clear(STAFF_SKETCHES)
        store.notes["sketched_folders"] = warehouse.folders(FACTS)
    stored_sketches = store.read(STAFF_SKETCHES)
    group_keys = ["topic", "month_start"]
    high_watermark = stored_sketches.agg(F.max("last_fact_id")).first()[0]
    new_facts = (
        star.facts
        if high_watermark is None
        else star.facts.filter(col("fact_id") > high_watermark)
    )
    aggs = [
        F.sum("entries").alias("entries"),
        F.max("last_fact_id").alias("last_fact_id"),
    ]
    new_sketches = (
        new_facts.join(star.dates, "date_id")
        .groupBy("emp_id", "topic_id", "month_start")
        .agg(count("*").alias("entries"), F.max("fact_id").alias("last_fact_id"))
        .join(star.employees, "emp_id")
        .join(star.topics, "topic_id")
        .groupBy(*group_keys)
        # Hash first because HLL sketches ignore empty strings.
        .agg(
            *aggs,
            hll_sketch_agg(xxhash64("service_number"), SKETCH_LG_CONFIG_K).alias(
                "staff"
            ),
        )
    )
    merged = (
        stored_sketches.unionByName(new_sketches)
        .groupBy(*group_keys)
        .agg(*aggs, hll_union_agg("staff").alias("staff"))
    )
    store.replace(STAFF_SKETCHES, merged)
    store.publish()


def approx_active_staff(
    spark: SparkSession, tables: Tables, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct active employees per topic, month and overall, using only the stored sketches.

    The sketches are updated first. When ``output_dir`` is reused, only new facts are processed.
    """
    store = Store.at(spark, output_dir)
    group_keys = ["topic", "month_start"]
    update_staff_sketches(Star.at(spark, tables), store)
    return (
        store.read(STAFF_SKETCHES)
        .select(explode_grains(SKETCH_GRAINS, group_keys), "entries", "staff")
        .groupBy("grain", *group_keys)
        .agg(
            F.sum("entries").alias("entries"),
            hll_sketch_estimate(hll_union_agg("staff")).alias("employees"),
        )
    )


def approx_hours_quantiles(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of hours per entry for each position and month."""
    star = Star.at(spark, tables)
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        "standard_hours", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        star.joined(star.dates, star.employees.select("emp_id", "position_name"))
        .groupBy("position_name", "month_start")
        .agg(
            count("*").alias("entries"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def frequent_work_texts(
    spark: SparkSession, tables: Tables, min_share: float = 0.005
) -> DataFrame:
    """Find descriptions used in at least ``min_share`` of hourly entries, as candidates for new rate-card points.

    Counts are exact. A first pass counts rows per hash bucket, so only texts in high-frequency buckets are shuffled.
    """
    is_hourly = is_blank("amount_sheets", "double") | (col("amount_sheets") == 0)
    texts = (
        open_tables(spark, tables)
        .read(WORK_LOG)
        .filter(is_hourly & ~is_blank("work_text"))
        .select("work_text")
    )
    bucket = hash_bucket(["work_text"], 1 << 16)
    frequent_buckets = broadcast(
        find_skewed_buckets(texts, bucket, min_share)
    )  # at most 1 / min_share rows
    return (
        texts.join(frequent_buckets, bucket == col("_bucket"))
        .groupBy("work_text")
        .agg(count("*").alias("entries"), F.max("_total").alias("total_entries"))
        .filter(col("entries") / col("total_entries") >= min_share)
    )
