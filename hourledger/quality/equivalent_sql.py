"""Independent DuckDB reference queries for testing the data quality checks with their default settings."""

from hourledger.plans import equivalent_sql as loads
from hourledger.plans.equivalent_sql import (
    RUN_DATE,
    STAGED_LINES,
    WORK_WATERMARKS,
    is_not_blank,
    saved_state_value,
    valid,
)
from hourledger.reports.equivalent_sql import is_active_on

INPUT_VIOLATIONS = loads.INPUT_VIOLATIONS

LOG_OUTCOMES = f"""
WITH staged AS ({STAGED_LINES}), marks AS ({WORK_WATERMARKS})
SELECT source_file, outcome, count(*) AS row_count, min(log_id) AS first_log_id FROM (
    SELECT l.source_file, l.log_id, CASE
        WHEN s.log_id IS NULL THEN 'invalid'
        WHEN s.work_date <= mark THEN 'behind_mark'
        WHEN s.service_number NOT IN (SELECT service_number FROM dm_employees) THEN 'unknown_employee'
        WHEN NOT EXISTS (FROM dm_employees e WHERE e.service_number = s.service_number AND active_from <= s.work_date)
            THEN 'before_hire'
        WHEN s.standard_point NOT IN (SELECT standard_id FROM dm_standard_points) THEN 'unknown_standard'
        WHEN NOT EXISTS (FROM dm_standard_points WHERE standard_id = s.standard_point AND active_from <= s.work_date)
            THEN 'before_standard'
        ELSE 'loaded'
    END AS outcome
    FROM work_log l LEFT JOIN staged s ON s.log_id = l.log_id LEFT JOIN marks m ON m.service_number = s.service_number
) GROUP BY ALL
"""

KEYS_TO_CLOSE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {key} AS natural_key, min(active_from) AS open_since
    FROM {table} d, (SELECT max(snapshot_date) AS newest FROM {snapshots} WHERE snapshot_date <= {RUN_DATE})
    WHERE active_to IS NULL AND newest IS NOT NULL
      AND NOT EXISTS (FROM {snapshots} s WHERE s.{key} = d.{key} AND snapshot_date = newest)
    GROUP BY {key}
    """
    for table, snapshots, key in [
        ("dm_employees", "staff_snapshots", "service_number"),
        ("dm_standard_points", "rate_snapshots", "standard_id"),
    ]
)

LOST_STAFF_CHANGES = f"""
WITH newest AS (
    SELECT * FROM {valid("staff_snapshots", "staff_row_id")}
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM staff_snapshots)
    QUALIFY row_number() OVER (PARTITION BY service_number ORDER BY last_update_date DESC, staff_row_id DESC) = 1
), open_versions AS (FROM dm_employees WHERE active_to IS NULL)
SELECT service_number, employee_name, position_name, last_update_date, CASE
    WHEN service_number IN (SELECT service_number FROM open_versions) THEN 'edit_missed'
    WHEN service_number IN (SELECT service_number FROM dm_employees) THEN 'not_reopened'
    ELSE 'never_loaded'
END AS reason
FROM newest ANTI JOIN open_versions USING (service_number, employee_name, position_name)
WHERE last_update_date <= {saved_state_value("employees_last_date", "last_date", "DATE")}
"""

SUGGESTED_EMPLOYEES = """
WITH typed AS (
    SELECT service_number, employee_name, count(*) AS entries
    FROM work_log ANTI JOIN dm_employees USING (service_number)
    WHERE service_number IS NOT NULL AND employee_name IS NOT NULL GROUP BY ALL
), pairs AS (
    SELECT DISTINCT t.service_number, t.employee_name, e.service_number AS candidate,
           t.service_number || e.service_number AS letters
    FROM typed t JOIN dm_employees e
      ON replace(lower(e.employee_name), ' ', '') = replace(lower(t.employee_name), ' ', '')
), near AS (
    -- levenshtein counts bytes, so the letters of each pair are first mapped to single bytes
    SELECT *, levenshtein(translate(service_number, letters, 'abcdefghijklmnopqrstuvwxyz'),
                          translate(candidate, letters, 'abcdefghijklmnopqrstuvwxyz'))::INT AS edits
    FROM pairs WHERE length(letters) <= 26 AND edits <= 2
)
SELECT service_number, employee_name, entries, first(candidate ORDER BY edits, candidate) AS suggested_number,
       min(edits) AS edits, count(candidate) AS candidates
FROM typed LEFT JOIN near USING (service_number, employee_name) GROUP BY ALL
"""

DUPLICATE_ENTRIES = """
SELECT min(log_id) AS first_log_id, max(log_id) AS last_log_id, service_number, work_date, count(*) AS copies,
       count(DISTINCT source_file) AS files
FROM work_log GROUP BY service_number, work_date, amount_sheets, amount_hours, topic, standard_point, work_text
HAVING count(*) > 1
"""

REPORTING_DELAYS = """
SELECT source_file, count(*) AS entries, count(*) FILTER (delay > 7) AS late_entries,
       count(*) FILTER (delay < 0) AS future_entries,
       quantile_cont(delay, 0.5) AS median_days, quantile_cont(delay, 0.95) AS p95_days
FROM (SELECT source_file, (received_on - work_date)::DOUBLE AS delay FROM work_log WHERE work_date IS NOT NULL)
GROUP BY ALL
"""

TIMESHEET_GAPS = """
WITH working_days AS (
    SELECT day::DATE AS day, row_number() OVER (ORDER BY day) AS number
    FROM generate_series(DATE '2025-01-15', DATE '2025-06-13', INTERVAL 1 DAY) days(day) WHERE isodow(day) <= 5
), continuing AS (
    SELECT service_number FROM dm_employees WHERE active_to IS NULL
    INTERSECT
    SELECT service_number FROM staff_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM staff_snapshots)
), missing AS (
    SELECT service_number, day, number - row_number() OVER (PARTITION BY service_number ORDER BY day) AS stretch
    FROM continuing c, working_days
    WHERE NOT EXISTS (FROM work_log l WHERE l.service_number = c.service_number AND work_date = day)
)
SELECT service_number, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS missing_days
FROM missing GROUP BY service_number, stretch HAVING count(*) >= 5
"""

OUTLIER_ENTRIES = f"""
SELECT log_id, standard_point, amount_sheets, q3 + 3 * greatest(q3 - q1, 1) AS upper_fence FROM (
    SELECT *, quantile_cont(amount_sheets, 0.25) OVER (PARTITION BY standard_point) AS q1,
           quantile_cont(amount_sheets, 0.75) OVER (PARTITION BY standard_point) AS q3
    FROM work_log WHERE isfinite(amount_sheets) AND amount_sheets > 0 AND {is_not_blank("standard_point")}
) WHERE amount_sheets > upper_fence
"""

STORED_ROW_VIOLATIONS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS checked_rows, count(*) FILTER (is_bad) AS invalid_rows,
           min({row_id}) FILTER (is_bad) AS first_row_id
    FROM (SELECT *, ({row_id} IS NOT NULL AND {condition}) IS NOT TRUE AS is_bad FROM {table})
    """
    for table, row_id, condition in [
        (
            "dm_employees",
            "emp_id",
            "length(service_number) <= 10 AND length(employee_name) <= 50 AND length(position_name) <= 50 "
            "AND year(active_from) >= 2000",
        ),
        (
            "dm_standard_points",
            "standard_point_id",
            "length(standard_id) <= 20 AND ratio > 0 AND standard_text IS NOT NULL "
            "AND year(active_from) >= 2000 AND coalesce(year(active_to), 2000) >= 2000",
        ),
        ("dm_topics", "topic_id", "length(topic_name) <= 50"),
        (
            "dm_dates",
            "date_id",
            "calendar_date IS NOT NULL AND cal_year > 2000 AND cal_month BETWEEN 1 AND 12 AND cal_day BETWEEN 1 AND 31",
        ),
        (
            "dm_works_info",
            "work_id",
            "amount_sheets >= 0 AND amount_hours >= 0 AND standard_point_id IS NOT NULL AND work_text IS NOT NULL",
        ),
        (
            "fct_works",
            "fact_id",
            "standard_hours >= 0 AND (emp_id | topic_id | date_id | work_id) IS NOT NULL",
        ),
    ]
)

MISSING_PARENTS = " UNION ALL ".join(
    f"""
    SELECT '{child}' AS child_table, '{column}' AS column_name, {column} AS missing_id, count(*) AS child_rows,
           min({row_id}) AS first_row_id
    FROM {child} ANTI JOIN {parent} USING ({column}) GROUP BY {column}
    """
    for child, row_id, column, parent in [
        ("fct_works", "fact_id", "emp_id", "dm_employees"),
        ("fct_works", "fact_id", "topic_id", "dm_topics"),
        ("fct_works", "fact_id", "date_id", "dm_dates"),
        ("fct_works", "fact_id", "work_id", "dm_works_info"),
        ("dm_works_info", "work_id", "standard_point_id", "dm_standard_points"),
    ]
)

DUPLICATE_KEY_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, coalesce(sum(copies), 0)::BIGINT AS checked_rows,
           count(*) FILTER (copies > 1) AS repeated_keys, coalesce(sum(copies - 1), 0)::BIGINT AS surplus_rows
    FROM (SELECT count(*) AS copies FROM (SELECT {key} FROM {table}) WHERE COLUMNS(*) IS NOT NULL GROUP BY {key})
    """
    for table, key in {
        "dm_topics": "topic_name",
        "dm_dates": "calendar_date",
        "dm_works_info": "amount_sheets, amount_hours, standard_point_id, work_text",
        "fct_works": "fact_id",
        "load_info": "state_key",
        "dm_employees": "service_number, active_from",
        "dm_standard_points": "standard_id, active_from",
        "staff_snapshots": "snapshot_date, service_number",
        "rate_snapshots": "snapshot_date, standard_id",
    }.items()
)

HISTORY_PROBLEMS = " UNION ALL ".join(
    f"""
    SELECT * FROM (
        SELECT '{table}' AS table_name, {version_id} AS version_id, unnest([
            if(active_to < active_from, 'reversed', NULL), if(active_to = active_from, 'empty', NULL),
            if(last_end < active_from, 'gap', NULL),
            if(place > 1 AND (last_end IS NULL OR last_end > active_from), 'overlap', NULL),
            if(last_end = active_from AND is_same, 'unchanged', NULL)
        ]) AS problem, {key} AS natural_key
        FROM (
            SELECT *, row_number() OVER history AS place, lag(active_to) OVER history AS last_end,
                   lag({attributes}) OVER history = {attributes} AS is_same
            FROM {table} WINDOW history AS (PARTITION BY {key} ORDER BY active_from, {version_id})
        )
    ) WHERE problem IS NOT NULL
    """
    for table, version_id, key, attributes in [
        (
            "dm_employees",
            "emp_id",
            "service_number",
            "row(employee_name, position_name)",
        ),
        (
            "dm_standard_points",
            "standard_point_id",
            "standard_id",
            "row(ratio, standard_text)",
        ),
    ]
)

WORK_OUTSIDE_VALIDITY = " UNION ALL ".join(
    f"""
    SELECT '{kind}' AS kind, natural_key, count(*) AS entries, sum(standard_hours) AS hours,
           min(calendar_date) AS first_date, max(calendar_date) AS last_date
    FROM (
        SELECT {key} AS natural_key, calendar_date, standard_hours FROM fct_works JOIN dm_dates USING (date_id) {joins}
    )
    WHERE NOT EXISTS (FROM {table} WHERE {key} = natural_key AND {is_active_on("calendar_date")}) GROUP BY natural_key
    """
    for kind, table, key, joins in [
        (
            "employee",
            "dm_employees",
            "service_number",
            "JOIN dm_employees USING (emp_id)",
        ),
        (
            "standard",
            "dm_standard_points",
            "standard_id",
            "JOIN dm_works_info USING (work_id) JOIN dm_standard_points USING (standard_point_id)",
        ),
    ]
)

MART_VIOLATIONS = f"""
SELECT * FROM (
    SELECT tier, mart_row_id,
           unnest(['service_number', 'employee_name', 'position_name', 'topic', 'work_year', 'work_month', 'hours'])
               AS column_name,
           CASE coalesce(unnest([
               length(service_number) > 10, length(employee_name) > 50, length(position_name) > 50, length(topic) > 50,
               work_year < 2000, work_month NOT BETWEEN 1 AND 12, hours < 0
           ])::INT, 2) WHEN 2 THEN 'required' WHEN 1 THEN if(unnest(range(7)) < 4, 'too_long', 'range') END AS rule
    FROM ({loads.STORED_MART})
) WHERE rule IS NOT NULL
"""
