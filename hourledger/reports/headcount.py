"""Reports on headcount by position over time, position transitions and retention."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_append,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    element_at,
    explode,
    expr,
    first,
    greatest,
    isnull,
    last_day,
    lead,
    least,
    lit,
    max_by,
    posexplode,
    sequence,
    struct,
    trunc,
    unix_date,
    when,
    year,
)

from hourledger.defaults import REPORT_DATE
from hourledger.functions.dates import month_offset
from hourledger.operators.keyed import latest_per_key
from hourledger.operators.ordering import day_slices, with_lag
from hourledger.operators.quantiles import exact_quantiles
from hourledger.operators.scd2 import (
    merge_validity_intervals,
    is_active_on,
    has_nonempty_interval,
)
from hourledger.schemas import EMPLOYEES
from hourledger.session import materialize
from hourledger.sources.folder import Tables
from hourledger.sources.warehouse import open_tables

EMPLOYEE_KEY = ["service_number"]


def monthly_headcount(
    spark: SparkSession, tables: Tables, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return headcount and mean days since first hire by position, at every month end before ``as_of``'s month.

    Each version is reduced to the range of month ends it covers, and identical ranges are pre-aggregated before
    being exploded into months. Only employees with overlapping ranges are deduplicated month by month.
    """
    current_month = lit(month_offset(as_of, 0))
    start = col("first_month")
    end = col("end_month")
    employee_window = Window.partitionBy(*EMPLOYEE_KEY)
    version = struct("active_from", "emp_id", "position_name")
    month_ranges = (
        open_tables(spark, tables)
        .read(EMPLOYEES)
        .groupBy(
            *EMPLOYEE_KEY,
            trunc("active_from", "month").alias("first_month"),
            least(trunc("active_to", "month"), current_month).alias("end_month"),
        )
        .agg(F.max(version).alias("version"), F.min("active_from").alias("hired"))
        .withColumn("hired", F.min("hired").over(employee_window))
        .filter(start < end)
        .withColumn(
            "overlaps",
            coalesce(
                end > lead(start).over(employee_window.orderBy(start)), lit(False)
            ),
        )
        .withColumn("overlaps", bool_or("overlaps").over(employee_window))
    )
    exploded_months = explode(
        sequence(start, add_months(end, -1), expr("INTERVAL 1 MONTH"))
    )
    overlapping = month_ranges.filter("overlaps").withColumn(
        "first_month", exploded_months
    )
    deduplicated = latest_per_key(
        overlapping, [*EMPLOYEE_KEY, "first_month"], ["version"]
    )
    month_end = unix_date("month_end").cast("bigint")
    return (
        month_ranges.filter("NOT overlaps")
        .unionByName(deduplicated.withColumn("end_month", add_months(start, 1)))
        .groupBy("version.position_name", "first_month", "end_month")
        .agg(count("*").alias("people"), F.sum(unix_date("hired")).alias("hire_days"))
        .withColumn("month", exploded_months)
        .groupBy(last_day("month").alias("month_end"), "position_name")
        .agg(F.sum("people").alias("headcount"), F.sum("hire_days").alias("hire_days"))
        .withColumn(
            "mean_service_days",
            (month_end * col("headcount") - col("hire_days")) / col("headcount"),
        )
        .drop("hire_days")
    )


def position_transitions(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count transitions between each pair of positions, with the median days spent in the previous position.

    Consecutive versions with the same position count as one tenure, even across a rehire.
    """
    lag_kwargs = {
        "keys": EMPLOYEE_KEY,
        "slices": day_slices("active_from", "emp_id"),
        "order": ["active_from", "emp_id"],
    }
    versions = (
        open_tables(spark, tables).read(EMPLOYEES).filter(has_nonempty_interval())
    )
    tenures = with_lag(versions, "position_from", col("position_name"), **lag_kwargs)
    tenures = materialize(
        tenures.filter(~col("position_name").eqNullSafe(col("position_from"))).select(
            *EMPLOYEE_KEY,
            "active_from",
            "emp_id",
            "position_from",
            col("position_name").alias("position_to"),
        )
    )
    pair_cols = ["position_from", "position_to"]
    transitions = materialize(
        with_lag(tenures, "held_since", col("active_from"), **lag_kwargs)
        .filter(col("position_from").isNotNull())
        .select(
            *EMPLOYEE_KEY,
            *pair_cols,
            datediff("active_from", "held_since").alias("days"),
        )
    )
    counts = transitions.groupBy(*pair_cols).agg(
        count("*").alias("moves"), count_distinct(*EMPLOYEE_KEY).alias("employees")
    )
    return counts.join(
        exact_quantiles(transitions, pair_cols, "days", {"median_days": 0.5}), pair_cols
    )


def cohort_retention(
    spark: SparkSession, tables: Tables, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return retention by hire year on each anniversary up to ``as_of``. Rehires count as retained again."""
    employees = open_tables(spark, tables).read(EMPLOYEES)
    hires = employees.groupBy(*EMPLOYEE_KEY).agg(F.min("active_from").alias("hired"))
    anniversary = add_months("hired", col("years_after") * 12)

    def count_by_anniversary(
        counts: DataFrame, condition: Column, output_col: str
    ) -> DataFrame:
        years = sequence(lit(1), greatest(as_of.year - year("hired"), lit(1)))
        matching = counts.withColumn("years_after", explode(years)).filter(
            (anniversary <= as_of) & condition
        )
        return matching.groupBy(year("hired").alias("hire_year"), "years_after").agg(
            F.sum("count").alias(output_col)
        )

    # An employee's merged intervals are disjoint, so at most one of them covers an anniversary.
    interval_counts = (
        merge_validity_intervals(employees, EMPLOYEE_KEY)
        .join(hires, EMPLOYEE_KEY)
        .groupBy("hired", "span_from", "span_to")
        .count()
    )
    is_employed = (anniversary >= col("span_from")) & (
        isnull("span_to") | (anniversary < col("span_to"))
    )
    return (
        count_by_anniversary(hires.groupBy("hired").count(), lit(True), "eligible")
        .join(
            count_by_anniversary(interval_counts, is_employed, "retained"),
            ["hire_year", "years_after"],
            "left",
        )
        .fillna(0, "retained")
        .withColumn("retention", col("retained") / col("eligible"))
    )


def headcount_projection(
    spark: SparkSession, tables: Tables, as_of: date = REPORT_DATE, years: int = 10
) -> DataFrame:
    """Project yearly headcount by position, assuming the past year's transitions, attrition and hiring continue.

    Each year multiplies the sparse transition matrix by the headcount vector, implemented as a join and a sum.
    """

    def get_position_on(day: Column) -> Column:
        return max_by(
            "position_name", when(is_active_on(day), struct("active_from", "emp_id"))
        )

    as_of_col = lit(as_of)
    flows = materialize(
        open_tables(spark, tables)
        .read(EMPLOYEES)
        .groupBy(*EMPLOYEE_KEY)
        .agg(
            get_position_on(add_months(as_of_col, -12)).alias("origin"),
            get_position_on(as_of_col).alias("position_name"),
        )
        .groupBy("origin", "position_name")
        .agg(count("*").cast("double").alias("people"))
    )
    prior_counts = flows.groupBy("origin").agg(F.sum("people").alias("before")).dropna()
    intake = F.sum(when(isnull("origin"), col("people"))).alias("intake")
    current_counts = (
        flows.dropna(subset="position_name")
        .groupBy("position_name")
        .agg(F.sum("people").alias("now"), intake)
    )
    positions = current_counts.join(
        prior_counts.withColumnRenamed("origin", "position_name"),
        "position_name",
        "full",
    ).fillna(0.0)

    # Add a self-transition per position to supply new hires and carry forward the headcounts of earlier years.
    self_transitions = positions.select(
        col("position_name").alias("origin"),
        "position_name",
        (col("before") == 0).cast("double").alias("share"),
        "intake",
        "now",
    )
    observed_rates = (
        flows.dropna()
        .join(prior_counts, "origin")
        .withColumn("share", col("people") / col("before"))
    )
    transition_matrix = materialize(
        self_transitions.unionByName(
            observed_rates.drop("people", "before"), allowMissingColumns=True
        )
    )

    series = transition_matrix.dropna(subset="now").select(
        "position_name", array("now").alias("headcounts")
    )
    history = first(when(col("now").isNotNull(), col("headcounts")), ignorenulls=True)
    next_headcount = F.sum(element_at("headcounts", -1) * col("share")) + F.sum(
        "intake"
    )
    for _ in range(years):
        inflows = transition_matrix.join(
            series.withColumnRenamed("position_name", "origin"), "origin"
        )
        series = inflows.groupBy("position_name").agg(
            array_append(history, next_headcount).alias("headcounts")
        )
    projected = series.select(
        "position_name", posexplode("headcounts").alias("years_ahead", "headcount")
    )
    return projected.select("years_ahead", "position_name", "headcount")
