"""Independent DuckDB SQL reference queries for the load results, run against views named after the tables.

The queries use the default dates and favour readability over performance. Tests compare the Spark jobs' output
against them. Implementation-dependent surrogate keys are omitted.
"""


def is_not_blank(column: str) -> str:
    """Build a predicate that checks that a text column is not blank."""
    return f"coalesce({column} NOT IN ('', 'NaN'), false)"


def saved_state_value(key: str, field: str, sql_type: str) -> str:
    """Build a scalar subquery that returns a value from the load state, or null."""
    return f"""(SELECT try_cast(state_value ->> '{field}' AS {sql_type})
                FROM load_info WHERE state_key = '{key}' AND json_valid(state_value))"""


def rule_violations_sql(table: str, row_id: str, rules: dict[str, str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, {row_id} AS row_id, '{column}' AS column_name, CASE {cases} END AS rule "
        f"FROM {table}"
        for column, cases in rules.items()
    )


def text_rule(
    column: str, max_length: int | None = None, if_blank: str = "'required'"
) -> dict[str, str]:
    length_check = (
        f"WHEN length({column}) > {max_length} THEN 'too_long'" if max_length else ""
    )
    return {column: f"WHEN NOT {is_not_blank(column)} THEN {if_blank} {length_check}"}


def date_rule(column: str, min_date: str) -> dict[str, str]:
    return {
        column: f"WHEN {column} IS NULL THEN 'required' WHEN {column} < DATE '{min_date}' THEN 'range'"
    }


def number_rule(column: str, below_min_check: str, if_blank: str) -> dict[str, str]:
    return {
        column: f"WHEN {column} IS NULL OR isnan({column}) THEN {if_blank} "
        f"WHEN {column} {below_min_check} OR isinf({column}) THEN 'range'"
    }


_LOG_RULES = (
    text_rule("service_number", 10)
    | text_rule("employee_name", 50)
    | text_rule("work_text")
    | text_rule("topic", 50, "NULL")
    | text_rule("standard_point", 20, "NULL")
    | date_rule("work_date", "2001-01-01")
    | number_rule("amount_sheets", "< 0", "NULL")
    | number_rule("amount_hours", "< 0", "NULL")
)
_STAFF_RULES = (
    text_rule("service_number", 10)
    | text_rule("employee_name", 50)
    | text_rule("position_name", 50)
    | date_rule("last_update_date", "2000-01-01")
)
_RATE_RULES = (
    text_rule("standard_id", 20)
    | text_rule("standard_text")
    | number_rule("ratio", "<= 0", "'required'")
    | date_rule("last_update_date", "2000-01-01")
)

INPUT_VIOLATIONS = f"""
SELECT * FROM (
    {rule_violations_sql("work_log", "log_id", _LOG_RULES)}
    UNION ALL {rule_violations_sql("staff_snapshots", "staff_row_id", _STAFF_RULES)}
    UNION ALL {rule_violations_sql("rate_snapshots", "rate_row_id", _RATE_RULES)}
) WHERE rule IS NOT NULL
"""


def valid(table: str, row_id: str) -> str:
    """Build a subquery for the input rows that pass all validation rules."""
    return f"""(SELECT * FROM {table}
                WHERE {row_id} NOT IN (SELECT row_id FROM ({INPUT_VIOLATIONS}) WHERE table_name = '{table}'))"""


STAGED_LINES = f"""
SELECT * FROM (
    SELECT * REPLACE (
        CASE WHEN amount_sheets IS NULL OR isnan(amount_sheets) THEN 0 ELSE amount_sheets END AS amount_sheets,
        CASE WHEN amount_hours IS NULL OR isnan(amount_hours) THEN 0 ELSE amount_hours END AS amount_hours,
        CASE WHEN {is_not_blank("topic")} THEN topic ELSE 'Вне темы' END AS topic,
        CASE WHEN {is_not_blank("standard_point")} THEN standard_point ELSE '0' END AS standard_point
    ) FROM work_log
)
WHERE {is_not_blank("service_number")} AND {is_not_blank("employee_name")} AND {is_not_blank("work_text")}
  AND length(service_number) <= 10 AND length(employee_name) <= 50
  AND length(topic) <= 50 AND length(standard_point) <= 20 AND work_date > DATE '2000-12-31'
  AND isfinite(amount_sheets) AND amount_sheets >= 0 AND isfinite(amount_hours) AND amount_hours >= 0
"""

WORK_WATERMARKS = r"""
SELECT entry.key AS service_number, max(try_cast(entry.value ->> '$' AS DATE)) AS mark
FROM (
    SELECT CASE WHEN json_valid(state_value) AND trim(state_value) LIKE '{%' THEN state_value ELSE '{}' END AS marks
    FROM load_info WHERE starts_with(state_key, 'works_last_dates')
), json_each(marks) entry
WHERE regexp_full_match(entry.value ->> '$', '\d{4}-\d{2}-\d{2}')
GROUP BY ALL HAVING mark IS NOT NULL
"""

TYPED_STATE = r"""
WITH state AS (
    SELECT state_key,
           CASE WHEN json_valid(state_value) AND trim(state_value) LIKE '{%' THEN state_value ELSE '{}' END AS fields
    FROM load_info
), marks AS (
    SELECT state_key, entry.key AS service_number, entry.value ->> '$' AS day
    FROM state, json_each(fields) entry WHERE starts_with(state_key, 'works_last_dates')
), texts AS (
    SELECT *, if(state_key IN ('employees_last_date', 'standard_last_date'), fields ->> 'last_date', day) AS text
    FROM state LEFT JOIN marks USING (state_key)
)
SELECT state_key, service_number,
       if(regexp_full_match(text, '\d{4}-\d{2}-\d{2}'), try_cast(text AS DATE), NULL) AS last_date,
       if(state_key = 'full_works_last_id', try_cast(fields ->> 'last_id' AS BIGINT), NULL) AS last_id
FROM texts
"""


def lines_after_watermarks_sql(lines_sql: str, watermarks_sql: str) -> str:
    return f"""SELECT l.* FROM ({lines_sql}) l LEFT JOIN ({watermarks_sql}) m USING (service_number)
               WHERE m.mark IS NULL OR l.work_date > m.mark"""


def priced_lines_sql(
    lines_sql: str,
    employees_table: str = "dm_employees",
    points_table: str = "dm_standard_points",
) -> str:
    """Build an inner as-of join to employee and rate versions, ranking all that start on or before the work date."""
    return f"""
    SELECT l.* REPLACE (e.employee_name AS employee_name), e.emp_id, e.position_name, p.standard_point_id, p.ratio,
           CASE WHEN amount_sheets = 0 THEN amount_hours ELSE amount_sheets * ratio END AS standard_hours
    FROM ({lines_sql}) l
    JOIN {employees_table} e ON e.service_number = l.service_number AND e.active_from <= l.work_date
    JOIN {points_table} p ON p.standard_id = l.standard_point AND p.active_from <= l.work_date
    QUALIFY row_number() OVER (
        PARTITION BY log_id ORDER BY e.active_from DESC, e.emp_id DESC, p.active_from DESC, p.standard_point_id DESC
    ) = 1
    """


NEW_LINES = lines_after_watermarks_sql(STAGED_LINES, WORK_WATERMARKS)

MONTHLY_HOURS = f"""
SELECT service_number, employee_name, position_name, topic, year(work_date)::INT AS year,
       month(work_date)::INT AS month, sum(standard_hours) AS hours, count(*) AS entries
FROM ({priced_lines_sql(STAGED_LINES)}) GROUP BY ALL
"""

POSITIONS_ON_WORK_DATES = """
SELECT log_id, emp_id, position_name, (work_date - active_from)::INT AS days_in_version,
       CASE WHEN emp_id IS NOT NULL THEN coalesce(active_to <= work_date, false) END AS after_end
FROM work_log l LEFT JOIN dm_employees e ON e.service_number = l.service_number AND active_from <= work_date
QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY active_from DESC, emp_id DESC) = 1
"""

NEW_FACTS = f"""
SELECT log_id, emp_id, standard_point_id, topic, work_date, amount_sheets, amount_hours, work_text, standard_hours
FROM ({priced_lines_sql(NEW_LINES)})
"""


def advanced_watermarks_sql(watermarks_sql: str, lines_sql: str, facts_sql: str) -> str:
    return f"""
    SELECT service_number, max(mark) AS mark FROM (
        SELECT * FROM ({watermarks_sql})
        UNION ALL SELECT service_number, work_date FROM ({lines_sql}) WHERE EXISTS ({facts_sql})
    ) GROUP BY ALL
    """


OLD_AND_NEW_WATERMARKS = f"""
SELECT service_number, o.mark AS old_mark, n.mark AS new_mark
FROM ({advanced_watermarks_sql(WORK_WATERMARKS, STAGED_LINES, NEW_FACTS)}) n LEFT JOIN ({WORK_WATERMARKS}) o USING (service_number)
"""

EXPORTED_STATE = f"""
SELECT 'works_last_dates/' || source_file AS state_key,
       '{{' || string_agg(to_json(service_number) || ':"' || mark || '"', ',' ORDER BY service_number) || '}}'
           AS state_value
FROM (SELECT source_file, service_number, max(work_date) AS mark FROM ({STAGED_LINES}) GROUP BY ALL)
GROUP BY source_file
UNION ALL
SELECT 'employees_last_date', '{{"last_date":"' || max(last_update_date) || '"}}'
FROM {valid("staff_snapshots", "staff_row_id")} HAVING count(*) > 0
UNION ALL
SELECT 'standard_last_date', '{{"last_date":"' || max(last_update_date) || '"}}'
FROM {valid("rate_snapshots", "rate_row_id")} HAVING count(*) > 0
"""

STRICT_LOAD_ATTEMPTS = f"""
WITH offered AS (
    SELECT 'work_log' AS table_name, log_id AS row_id FROM work_log
    UNION ALL SELECT 'staff_snapshots', staff_row_id FROM staff_snapshots
              WHERE snapshot_date = (SELECT max(snapshot_date) FROM staff_snapshots)
    UNION ALL SELECT 'rate_snapshots', rate_row_id FROM rate_snapshots
              WHERE snapshot_date = (SELECT max(snapshot_date) FROM rate_snapshots)
), counted AS (
    SELECT t.table_name, count(o.row_id) AS total, count(v.row_id) AS bad
    FROM (VALUES ('work_log'), ('staff_snapshots'), ('rate_snapshots')) t(table_name)
    LEFT JOIN offered o ON o.table_name = t.table_name
    LEFT JOIN (SELECT DISTINCT table_name, row_id FROM ({INPUT_VIOLATIONS})) v
           ON v.table_name = o.table_name AND v.row_id = o.row_id
    GROUP BY ALL
)
SELECT 1 AS attempt, table_name, total AS offered_rows, bad AS invalid_rows, sum(bad) OVER () = 0 AS published,
       CASE WHEN sum(bad) OVER () = 0 THEN total ELSE 0 END AS staged_rows
FROM counted
UNION ALL SELECT 2, table_name, total - bad, 0, true, total - bad FROM counted
"""

EXTENDED_TOPICS = f"""
SELECT topic_name, topic_id AS stored_id, false AS is_new FROM dm_topics
UNION SELECT topic, NULL, true FROM ({STAGED_LINES}) WHERE topic NOT IN (SELECT topic_name FROM dm_topics)
"""

EXTENDED_DATES = f"""
SELECT calendar_date, cal_year, cal_month, cal_day, false AS is_new FROM dm_dates
UNION SELECT work_date, year(work_date)::INT, month(work_date)::INT, day(work_date)::INT, true
FROM ({STAGED_LINES}) WHERE work_date NOT IN (SELECT calendar_date FROM dm_dates)
"""


def new_work_info(points_table: str) -> str:
    return f"""
    SELECT amount_sheets, amount_hours, standard_point_id, work_text
    FROM ({NEW_LINES}) JOIN {points_table} ON standard_id = standard_point AND active_from <= work_date
    QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY active_from DESC, standard_point_id DESC) = 1
    EXCEPT SELECT amount_sheets, amount_hours, standard_point_id, work_text FROM dm_works_info
    """


NEW_WORK_INFO = new_work_info("dm_standard_points")

_DIMENSIONS = {
    "employees": (
        "staff_snapshots",
        "staff_row_id",
        "emp_id",
        "service_number",
        "employee_name, position_name",
    ),
    "points": (
        "rate_snapshots",
        "rate_row_id",
        "standard_point_id",
        "standard_id",
        "ratio, standard_text",
    ),
}

STORED_STATE = f"""
employees_0 AS (FROM dm_employees), points_0 AS (FROM dm_standard_points), marks_0 AS ({WORK_WATERMARKS}),
employees_mark_0 AS (SELECT {saved_state_value("employees_last_date", "last_date", "DATE")}),
points_mark_0 AS (SELECT {saved_state_value("standard_last_date", "last_date", "DATE")})
"""


def merge(name: str, run: int, run_date: str) -> str:
    """Build the SCD2 merge CTEs that derive dimension ``<name>_<run>`` and its watermark from the previous run."""
    snapshots, row_id, version_id, key, attributes = _DIMENSIONS[name]
    previous_cte = f"{name}_{run - 1}"
    watermark_sql = f"(FROM {name}_mark_{run - 1})"
    changes_cte = f"{name}_changes_{run}"
    is_current = f"snapshot_date = (SELECT max(snapshot_date) FROM {snapshots} WHERE snapshot_date <= {run_date})"
    return f"""
    {name}_list_{run} AS MATERIALIZED (FROM {snapshots} WHERE {is_current}),
    {changes_cte} AS MATERIALIZED (
        FROM {valid(snapshots, row_id)} WHERE {is_current} AND coalesce(last_update_date > {watermark_sql}, true)
    ),
    {name}_mark_{run} AS MATERIALIZED (SELECT greatest(max(last_update_date), {watermark_sql}) FROM {changes_cte}),
    {name}_{run} AS MATERIALIZED (
        SELECT * REPLACE (CASE
            WHEN active_to IS NOT NULL OR NOT EXISTS (FROM {name}_list_{run}) THEN active_to
            WHEN NOT EXISTS (FROM {name}_list_{run} l WHERE l.{key} = d.{key}) THEN {run_date}
            ELSE (SELECT min(last_update_date) FROM {changes_cte} c WHERE c.{key} = d.{key})
        END AS active_to) FROM {previous_cte} d
        UNION ALL
        SELECT {run * 10**15} + row_number() OVER (ORDER BY last_update_date, {row_id}), {key}, {attributes},
               last_update_date,
               lead(last_update_date) OVER (PARTITION BY {key} ORDER BY last_update_date, {row_id})
        FROM {changes_cte}
    )
    """


RUN_DATE = "DATE '2025-06-15'"
MERGED_DIMENSIONS = f"""{STORED_STATE}, {merge("employees", 1, RUN_DATE)}, {merge("points", 1, RUN_DATE)}"""

MERGED_EMPLOYEES = f"""
WITH {MERGED_DIMENSIONS}
SELECT service_number, (row_number() OVER (PARTITION BY service_number ORDER BY emp_id))::INT AS version_no,
       employee_name, position_name, active_from, active_to
FROM employees_1
"""

MERGED_STANDARDS = f"""
WITH {MERGED_DIMENSIONS}
SELECT standard_id, (row_number() OVER (PARTITION BY standard_id ORDER BY standard_point_id))::INT AS version_no,
       ratio, standard_text, active_from, active_to
FROM points_1
"""

RECOVERED_LINES = f"""
WITH {MERGED_DIMENSIONS}
SELECT log_id, position_name, ratio, standard_hours FROM ({priced_lines_sql(NEW_LINES, "employees_1", "points_1")})
WHERE log_id NOT IN (SELECT log_id FROM ({NEW_FACTS}))
"""

ENRICHED_FACTS = """
SELECT fact_id, service_number, employee_name, position_name, topic_name AS topic, calendar_date, standard_hours
FROM fct_works JOIN dm_employees USING (emp_id) JOIN dm_topics USING (topic_id) JOIN dm_dates USING (date_id)
"""
CURSOR = (
    f"""coalesce({saved_state_value("full_works_last_id", "last_id", "BIGINT")}, 0)"""
)
FACTS_AFTER_CURSOR = f"{ENRICHED_FACTS} WHERE fact_id > {CURSOR}"


def mart_rows(facts_sql: str, cutoff_date: str) -> str:
    return f"""
    SELECT service_number, employee_name, position_name, topic, year(calendar_date)::INT AS year,
           month(calendar_date)::INT AS month, sum(standard_hours) AS hours,
           CASE WHEN calendar_date < DATE '{cutoff_date}' THEN 'history' ELSE 'recent' END AS tier
    FROM ({facts_sql}) GROUP BY ALL
    """


APPENDED_MART_ROWS = mart_rows(FACTS_AFTER_CURSOR, "2024-11-01")
FULL_MART = mart_rows(ENRICHED_FACTS, "2024-11-01")

PUBLISHED_MART = f"""
SELECT * EXCLUDE (tier),
       CASE tier WHEN 'recent' THEN 'full_works_last_months' ELSE 'full_works_history' END AS table_name
FROM ({FULL_MART})
"""

MART_MONTHS_BY_LOAD = f"""
WITH appended AS (
    SELECT 1 AS since, * FROM ({mart_rows(f"{ENRICHED_FACTS} WHERE fact_id <= {CURSOR}", "2024-10-01")})
    UNION ALL SELECT 2, * FROM ({APPENDED_MART_ROWS})
)
SELECT load_no, year, month, CASE WHEN make_date(year, month, 1) < cutoff THEN 'history' ELSE 'recent' END AS tier,
       count(*) AS mart_rows, sum(hours) AS hours
FROM (SELECT * EXCLUDE (tier) FROM appended)
JOIN (VALUES (1, DATE '2024-10-01'), (2, DATE '2024-11-01'), (3, DATE '2025-01-01')) loads(load_no, cutoff)
  ON since <= load_no
GROUP BY ALL
"""

REFRESHED_TABLES = f"""
{MERGED_DIMENSIONS},
new_facts AS MATERIALIZED (SELECT *, work_date AS calendar_date FROM ({priced_lines_sql(NEW_LINES, "employees_1", "points_1")})),
mart AS ({mart_rows(f"{FACTS_AFTER_CURSOR} UNION ALL BY NAME FROM new_facts", "2025-04-01")})
"""

REFRESHED_MART_ROWS = f"WITH {REFRESHED_TABLES} SELECT * FROM mart"

TOTALS_AFTER_RESTART = f"""
WITH {REFRESHED_TABLES}, totals AS (
    SELECT 'dm_employees' AS table_name, count(*) AS row_count, NULL::DOUBLE AS hours FROM employees_1
    UNION ALL SELECT 'dm_standard_points', count(*), NULL FROM points_1
    UNION ALL SELECT 'dm_topics', count(*), NULL FROM ({EXTENDED_TOPICS})
    UNION ALL SELECT 'dm_dates', count(*), NULL FROM ({EXTENDED_DATES})
    UNION ALL SELECT 'dm_works_info', count(*) + (SELECT count(*) FROM dm_works_info), NULL
              FROM ({new_work_info("points_1")})
    UNION ALL SELECT 'fct_works', count(*), coalesce(sum(standard_hours), 0)
              FROM (SELECT standard_hours FROM fct_works UNION ALL SELECT standard_hours FROM new_facts)
    UNION ALL SELECT 'mart', count(*), coalesce(sum(hours), 0) FROM mart
)
SELECT unnest(['retry', 'rerun']) AS phase, * FROM totals
"""


def catch_up_metrics_sql(runs: int) -> str:
    """Build the metrics query for the first ``runs`` catch-up runs, chaining CTEs as each depends on the previous."""
    ctes = [STORED_STATE]
    metric_queries = []
    for run in range(1, runs + 1):
        run_date = f"(SELECT DISTINCT snapshot_date FROM staff_snapshots ORDER BY 1 LIMIT 1 OFFSET {run - 1})"
        lines_sql = f"SELECT * FROM ({STAGED_LINES}) WHERE received_on <= {run_date}"
        watermarks_sql = f"FROM marks_{run - 1}"
        facts_sql = priced_lines_sql(
            lines_after_watermarks_sql(lines_sql, watermarks_sql),
            f"employees_{run}",
            f"points_{run}",
        )
        mart_input_sql = f"FROM facts_{run}" + (
            f" UNION ALL BY NAME {FACTS_AFTER_CURSOR}" if run == 1 else ""
        )
        previous_mart_union = f"UNION ALL FROM mart_{run - 1}" if run > 1 else ""
        is_recent = f"make_date(year, month, 1) >= date_trunc('month', {run_date}) - INTERVAL 2 MONTH"
        ctes += [
            merge("employees", run, run_date),
            merge("points", run, run_date),
            f"facts_{run} AS MATERIALIZED (SELECT *, work_date AS calendar_date FROM ({facts_sql}))",
            f"marks_{run} AS MATERIALIZED ({advanced_watermarks_sql(watermarks_sql, lines_sql, f'FROM facts_{run}')})",
            f"mart_{run} AS MATERIALIZED (SELECT year, month FROM ({mart_rows(mart_input_sql, '2001-01-01')}) {previous_mart_union})",
        ]
        metric_queries.append(f"""
            SELECT {run_date} AS run_date, (SELECT count(*) FROM employees_{run}) AS employee_versions,
                   (SELECT count(*) FROM employees_{run} WHERE active_to IS NULL) AS open_employees,
                   (SELECT count(*) FROM points_{run}) AS standard_versions,
                   (SELECT count(*) FROM facts_{run}) AS new_facts,
                   (SELECT coalesce(sum(standard_hours), 0) FROM facts_{run}) AS new_hours,
                   (SELECT count(*) FROM mart_{run} WHERE {is_recent}) AS recent_rows,
                   (SELECT count(*) FROM mart_{run} WHERE NOT ({is_recent})) AS history_rows
        """)
    return f"WITH {', '.join(ctes)} SELECT * FROM ({' UNION ALL '.join(metric_queries)}) WHERE run_date IS NOT NULL"


CATCH_UP_METRICS = catch_up_metrics_sql(runs=4)

RESTATED_FACTS = """
SELECT * FROM (
    SELECT fact_id, f.emp_id AS old_emp_id, e.emp_id AS new_emp_id, w.standard_point_id AS old_standard_point_id,
           p.standard_point_id AS new_standard_point_id, standard_hours AS old_hours,
           CASE WHEN amount_sheets = 0 THEN amount_hours ELSE amount_sheets * p.ratio END AS new_hours
    FROM fct_works f
    JOIN dm_dates USING (date_id)
    JOIN dm_works_info w USING (work_id)
    JOIN dm_employees old_e ON old_e.emp_id = f.emp_id
    JOIN dm_standard_points old_p ON old_p.standard_point_id = w.standard_point_id
    JOIN dm_employees e ON e.service_number = old_e.service_number AND e.active_from <= calendar_date
    JOIN dm_standard_points p ON p.standard_id = old_p.standard_id AND p.active_from <= calendar_date
    QUALIFY row_number() OVER (
        PARTITION BY fact_id ORDER BY e.active_from DESC, e.emp_id DESC, p.active_from DESC, p.standard_point_id DESC
    ) = 1
)
WHERE old_emp_id <> new_emp_id OR old_standard_point_id <> new_standard_point_id
   OR (old_hours <> new_hours AND abs(old_hours - new_hours) > 0.000001)
"""

TRUNCATED_TABLES = (
    "dm_employees",
    "dm_standard_points",
    "dm_topics",
    "dm_dates",
    "dm_works_info",
    "fct_works",
    "load_info",
)


def _reset_counts_sql(table: str, rows_after: str, new_entries: int) -> str:
    return f"""
    SELECT '{table}' AS table_name, count(*) AS rows_before, ({rows_after})::BIGINT AS rows_after,
           (SELECT count(*) + {new_entries} FROM audit_log
            WHERE action_name = 'TRUNCATE' AND audited_table = '{table}') AS truncate_entries
    FROM {table}
    """


RESET_ROW_COUNTS = " UNION ALL ".join(
    [
        *(_reset_counts_sql(table, "0", 1) for table in TRUNCATED_TABLES),
        *(
            _reset_counts_sql(table, "0", 0)
            for table in ("stored_mart_recent", "stored_mart_history")
        ),
        _reset_counts_sql("audit_log", "count(*) + 7", 0),
    ]
)

STORED_MART = """
SELECT *, 'recent' AS tier FROM stored_mart_recent UNION ALL SELECT *, 'history' FROM stored_mart_history
"""

VALID_MART_ROWS = f"""
SELECT * FROM ({STORED_MART})
WHERE length(service_number) <= 10 AND length(employee_name) <= 50 AND length(position_name) <= 50
  AND length(topic) <= 50 AND work_year >= 2000 AND work_month BETWEEN 1 AND 12 AND hours >= 0
"""

MART_DISCREPANCIES = f"""
SELECT service_number, employee_name, position_name, topic, year, month,
       CASE WHEN f.n IS NULL THEN 'only_in_mart' WHEN m.n IS NULL THEN 'only_in_facts' ELSE 'differs' END AS finding,
       coalesce(m.n, 0) AS mart_rows, coalesce(f.n, 0) AS fact_rows, m.hours AS mart_hours, f.hours AS fact_hours
FROM (
    SELECT service_number, employee_name, position_name, topic, work_year AS year, work_month AS month,
           count(*) AS n, sum(hours) AS hours
    FROM ({VALID_MART_ROWS}) GROUP BY ALL
) m FULL JOIN (
    SELECT service_number, employee_name, position_name, topic, year(calendar_date)::INT AS year,
           month(calendar_date)::INT AS month, count(*) AS n, sum(standard_hours) AS hours
    FROM ({ENRICHED_FACTS} WHERE fact_id <= {CURSOR}) GROUP BY ALL
) f USING (service_number, employee_name, position_name, topic, year, month)
WHERE m.n IS NULL OR f.n IS NULL OR isnan(m.hours) <> isnan(f.hours)
   OR (NOT isnan(m.hours - f.hours) AND abs(m.hours - f.hours) > 0.001)
"""
