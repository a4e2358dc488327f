"""DuckDB reference SQL for testing the contents of a newly initialized warehouse, including its report views."""

from hourledger.plans.equivalent_sql import TRUNCATED_TABLES
from hourledger.reports.equivalent_sql import STAFF_EVENTS, WORK_DETAIL

_STORED_TABLES = ", ".join(
    f"('dds', '{table}', 'table', (SELECT count(*) FROM {table}))"
    for table in (*TRUNCATED_TABLES, "audit_log")
)

WAREHOUSE_OBJECTS = f"""
WITH detail AS MATERIALIZED ({WORK_DETAIL})
SELECT * FROM (VALUES
    ('stg', 'work_log', 'table', 0), ('stg', 'employees', 'table', 0), ('stg', 'standard', 'table', 0),
    {_STORED_TABLES},
    ('cdm', 'full_works_last_months', 'table', 0), ('cdm', 'full_works_history', 'table', 0),
    ('cdm', 'load_info', 'table', 0),
    ('cdm', 'position_statistic', 'view', (SELECT count(*) FROM ({STAFF_EVENTS}))),
    ('cdm', 'works_this_month', 'view', (SELECT count(*) FROM detail WHERE months_back = 0)),
    ('cdm', 'works_previous_month', 'view', (SELECT count(*) FROM detail WHERE months_back = 1)),
    ('cdm', 'works_month_before_previous', 'view', (SELECT count(*) FROM detail WHERE months_back = 2))
) objects(layer, object_name, kind, row_count)
"""
