"""Test that every query with an exact result matches an independent SQL implementation."""

import pytest
from hourledger.audit import replay
from hourledger.plans import (
    dimensions,
    facts,
)
from hourledger.plans import equivalent_sql as plans_sql
from hourledger.quality import stored
from hourledger.quality.mart import validate_mart
from hourledger.streaming import records, totals
from tests.comparing import assert_matches_sql

STATEMENTS_WITHOUT_IDS = [
    (dimensions.load_topics, "topic_id", plans_sql.EXTENDED_TOPICS),
    (dimensions.load_dates, "date_id", plans_sql.EXTENDED_DATES),
    (dimensions.load_work_info, "work_id", plans_sql.NEW_WORK_INFO),
]


@pytest.mark.parametrize(
    ("query", "id_column", "sql"),
    STATEMENTS_WITHOUT_IDS,
    ids=["topics", "dates", "work_info"],
)
def test_insert_only_dimension_matches_sql_and_has_unique_ids(
    spark, awkward_dir, query, id_column, sql
):
    result_df = query(spark, awkward_dir)
    row_count = assert_matches_sql(result_df.drop(id_column), sql, awkward_dir)
    assert result_df.select(id_column).dropna().distinct().count() == row_count
