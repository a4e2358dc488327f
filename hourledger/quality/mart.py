"""Constraints and validation for the monthly mart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit

from hourledger.operators.constraints import ColumnRule, invalid_rows, satisfies_rules
from hourledger.operators.keyed import union_all
from hourledger.schemas import HISTORY_MART, RECENT_MART, STORED_TIERS, Table
from hourledger.sources.folder import Tables, TableSource
from hourledger.sources.store import publish_table
from hourledger.sources.warehouse import open_tables, get_underlying_warehouse

TIERS = {"recent": RECENT_MART, "history": HISTORY_MART}

# Length and range constraints for both tiers. Every column must also be non-null.
MART_RULES = (
    ColumnRule("service_number", max_length=10, null_only=True),
    ColumnRule("employee_name", max_length=50, null_only=True),
    ColumnRule("position_name", max_length=50, null_only=True),
    ColumnRule("topic", max_length=50, null_only=True),
    ColumnRule("year", allowed="year >= 2000", null_only=True),
    ColumnRule("month", allowed="month BETWEEN 1 AND 12", null_only=True),
    ColumnRule("hours", allowed="hours >= 0", null_only=True),
)
MART_VIOLATIONS = Table(
    "quarantine",
    "mart_violations",
    "tier string, mart_row_id bigint, column_name string, rule string",
)

_STORED_NAMES = {"year": "work_year", "month": "work_month"}


def read_tier(source: TableSource, tier: Table) -> DataFrame:
    """Read a mart tier from a warehouse or a folder of stored tables. ``mart_row_id`` is null for a warehouse."""
    if get_underlying_warehouse(source):
        return source.read(tier).selectExpr("CAST(NULL AS bigint) AS mart_row_id", "*")
    return source.read(STORED_TIERS[tier]).toDF("mart_row_id", *tier.columns)


def get_valid_mart_rows(source: TableSource, tier: Table) -> DataFrame:
    """Return the rows of a tier that satisfy all constraints."""
    tier_df = read_tier(source, tier)
    return tier_df.filter(satisfies_rules(tier_df, MART_RULES))


def get_invalid_mart_rows(source: TableSource) -> DataFrame:
    """Return the rows of both tiers that violate a constraint, with ``tier`` and ``violations`` columns."""
    mart_df = union_all(
        read_tier(source, tier).withColumn("tier", lit(name))
        for name, tier in TIERS.items()
    )
    return invalid_rows(mart_df, MART_RULES)


def validate_mart(
    spark: SparkSession, tables: Tables, output_dir: str | None = None
) -> DataFrame:
    """Write and return all not-null, length and range violations in both mart tiers."""
    violations = get_invalid_mart_rows(open_tables(spark, tables)).select(
        "tier", "mart_row_id", inline("violations")
    )
    return publish_table(
        MART_VIOLATIONS,
        violations.replace(_STORED_NAMES, subset="column_name"),
        output_dir,
    )
