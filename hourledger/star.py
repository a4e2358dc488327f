"""Read access to the star schema, shared by the mart, reports and analyses."""

from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, date_format, month, trunc, year

from hourledger.operators.joins import lookup_join, bloom_prefilter
from hourledger.schemas import (
    DATES,
    EMPLOYEES,
    FACTS,
    STANDARD_POINTS,
    TOPICS,
    WORKS_INFO,
)
from hourledger.sources.folder import Tables, TableSource
from hourledger.sources.warehouse import open_tables, get_underlying_warehouse

EMPLOYEE = ("service_number", "employee_name", "position_name")

_GROWING_DIMENSIONS = (EMPLOYEES.id_column, TOPICS.id_column, WORKS_INFO.id_column)


def work_month(date_column: str) -> Column:
    """Return the fact table's monthly partition value (``yyyy-MM``) for a date column."""
    return date_format(date_column, "yyyy-MM")


def partition_by_work_month(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Add the month partition column to the facts and rebalance on it to produce well-sized output files."""
    months = broadcast(
        dates.select("date_id", work_month("calendar_date").alias(FACTS.split_by))
    )
    return facts.join(months, "date_id", "left").hint("rebalance", FACTS.split_by)


class Star:
    """The fact and dimension tables of ``source``. Pass ``facts`` to use only those fact rows.

    The employee, topic and work attribute dimensions are broadcast only while their files are small. Otherwise,
    skewed keys, such as a shared contractor id, are salted or pre-aggregated before the join.
    """

    def __init__(self, source: TableSource, facts: DataFrame | None = None):
        self.source = source
        self.facts = source.read(FACTS) if facts is None else facts
        self._warehouse = get_underlying_warehouse(source) if facts is None else None

    @classmethod
    def at(cls, spark: SparkSession, tables: Tables) -> "Star":
        """Open the star schema from a warehouse or a directory of tables."""
        return cls(open_tables(spark, tables))

    @cached_property
    def employees(self) -> DataFrame:
        return self.source.read(EMPLOYEES).select("emp_id", *EMPLOYEE)

    @cached_property
    def topics(self) -> DataFrame:
        return self.source.read(TOPICS).withColumnRenamed("topic_name", "topic")

    @cached_property
    def dates(self) -> DataFrame:
        """The date dimension. Always broadcast, since one row per day stays small regardless of company size."""
        month_start = trunc("calendar_date", "month").alias("month_start")
        return broadcast(
            self.source.read(DATES).select("date_id", "calendar_date", month_start)
        )

    @cached_property
    def works(self) -> DataFrame:
        return self.source.read(WORKS_INFO)

    @cached_property
    def amounts(self) -> DataFrame:
        """The ``works`` dimension without the large ``work_text`` column."""
        return self.works.drop("work_text")

    @cached_property
    def points(self) -> DataFrame:
        return self.source.read(STANDARD_POINTS).select(
            "standard_point_id", "standard_id", "ratio"
        )

    def between(self, start_date: date, end_date: date) -> "Star":
        """Filter the facts to dates from ``start_date`` (inclusive) to ``end_date`` (exclusive).

        Warehouse reads are pruned to the matching month partitions. The date ids in the range, one per day, are
        pushed down to the scan as a filter.
        """
        calendar_date = col("calendar_date")
        dates_in_range = self.dates.filter(
            (calendar_date >= start_date) & (calendar_date < end_date)
        )
        month_by_id = dict(
            dates_in_range.select("date_id", work_month("calendar_date")).collect()
        )
        facts = self.facts
        if self._warehouse:
            facts = self._warehouse.read(
                FACTS, self._warehouse.folders_holding(FACTS, month_by_id.values())
            )
        return Star(self.source, facts.filter(col("date_id").isin(list(month_by_id))))

    def joined(self, *dimensions: DataFrame, how: str = "inner") -> DataFrame:
        """Join the facts to ``dimensions``, using each dimension's first column (its id) as the join key."""
        joined_df = self.facts
        for dimension in dimensions:
            join_keys = dimension.columns[:1]
            if join_keys[0] in _GROWING_DIMENSIONS:
                prefiltered = bloom_prefilter(dimension, self.facts, join_keys)
                joined_df = lookup_join(
                    joined_df,
                    prefiltered,
                    join_keys,
                    how,
                    salt_by=["fact_id"],
                    probe=self.facts,
                )
            else:
                joined_df = joined_df.join(dimension, join_keys, how)
        return joined_df

    def totals(self, *group_by: str) -> DataFrame:
        """Aggregate ``hours`` and ``entries`` by columns of the employee, topic and date dimensions.

        Facts with no match in a required dimension are dropped. Facts are pre-aggregated by id to reduce the
        input to the employee and topic joins, since those dimensions grow with company size.
        """
        date_columns = [column for column in group_by if column in self.dates.columns]
        large_dims = [
            dimension
            for dimension in (self.employees, self.topics)
            if set(group_by) & set(dimension.columns)
        ]
        facts = self.facts.join(self.dates, "date_id") if date_columns else self.facts
        subtotals = facts.groupBy(
            *date_columns, *(dimension.columns[0] for dimension in large_dims)
        ).agg(F.sum("standard_hours").alias("hours"), count("*").alias("entries"))
        for dimension in large_dims:
            subtotals = subtotals.join(dimension, dimension.columns[0])
        return subtotals.groupBy(*group_by).agg(
            F.sum("hours").alias("hours"), F.sum("entries").alias("entries")
        )

    def monthly_sums(self) -> DataFrame:
        """Aggregate the facts to the mart grain: hours per employee, topic, year and month."""
        return self.totals(*EMPLOYEE, "topic", "month_start").select(
            *EMPLOYEE,
            "topic",
            year("month_start").alias("year"),
            month("month_start").alias("month"),
            "hours"
        )
