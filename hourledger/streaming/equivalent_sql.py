"""DuckDB batch queries that compute the expected final state of the streaming jobs, for use in tests."""

from hourledger.plans.equivalent_sql import MONTHLY_HOURS, is_not_blank

HOURS_BY_TOPIC_AND_POSITION = f"""
SELECT topic, position_name, year, month, sum(hours) AS hours, sum(entries)::BIGINT AS entries
FROM ({MONTHLY_HOURS}) GROUP BY ALL
"""

PIECEWORK_TOTALS = f"""
SELECT standard_point, date_trunc('month', work_date)::DATE AS month_start, count(*) AS entries,
       count(*) - count(ratio) AS unpriced_entries, coalesce(sum(amount_sheets * ratio), 0) AS hours
FROM (
    SELECT * FROM work_log
    LEFT JOIN (FROM rate_snapshots WHERE isfinite(ratio) AND ratio > 0)
           ON standard_id = standard_point AND last_update_date <= work_date
    WHERE isfinite(amount_sheets) AND amount_sheets > 0 AND work_date IS NOT NULL AND {is_not_blank("standard_point")}
    QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY last_update_date DESC, rate_row_id DESC) = 1
) GROUP BY ALL
"""

DISTINCT_ENTRY_COUNTS = """
SELECT service_number, count(*) AS entries, count(DISTINCT work_date) AS work_days FROM (
    SELECT DISTINCT service_number, work_date, amount_sheets, amount_hours, topic, standard_point, work_text
    FROM work_log
) GROUP BY ALL
"""

WATERMARKS_AND_LINE_COUNTS = f"""
SELECT service_number, max(work_date) AS mark, count(*) FILTER (is_late IS NOT TRUE) AS accepted_rows,
       count(*) FILTER (is_late) AS skipped_rows
FROM (
    SELECT service_number, work_date, work_date <= max(work_date) OVER (
        PARTITION BY service_number ORDER BY received_on RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
    ) AS is_late
    FROM work_log WHERE work_date IS NOT NULL AND {is_not_blank("service_number")}
) GROUP BY ALL
"""

LATEST_STAFF_RECORDS = f"""
SELECT service_number, staff_row_id, snapshot_date, employee_name, position_name, last_update_date
FROM staff_snapshots WHERE last_update_date IS NOT NULL AND {is_not_blank("service_number")}
QUALIFY row_number() OVER (
    PARTITION BY service_number ORDER BY last_update_date DESC, snapshot_date DESC, staff_row_id DESC
) = 1
"""

DAILY_AUDIT_COUNTS = """
SELECT action_ts::DATE AS action_day, audited_table, action_name, count(*) AS entries,
       min(action_ts) AS first_ts, max(action_ts) AS last_ts
FROM audit_log GROUP BY ALL
"""
