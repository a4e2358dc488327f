"""Independent DuckDB reference queries used to test the reports with their default dates."""

from hourledger.plans.equivalent_sql import (
    ENRICHED_FACTS,
    REFRESHED_TABLES,
    VALID_MART_ROWS,
)

AS_OF = "DATE '2025-01-15'"
MONTHS_BACK = f"date_diff('month', date_trunc('month', calendar_date), date_trunc('month', {AS_OF}))::INT"
MONTH_START = "date_trunc('month', calendar_date)::DATE"


def is_active_on(day: str) -> str:
    return f"active_from <= {day} AND (active_to IS NULL OR active_to > {day})"


def hours_with_share(group_cols: str, partition_cols: str, extra_aggs: str = "") -> str:
    return f"""
    SELECT *, hours / nullif(sum(hours) OVER (PARTITION BY {partition_cols}), 0) AS share FROM (
        SELECT {MONTHS_BACK} AS months_back, {group_cols}, {extra_aggs} sum(standard_hours) AS hours
        FROM ({ENRICHED_FACTS}) WHERE {MONTHS_BACK} BETWEEN 0 AND 2 GROUP BY ALL
    )
    """


EMPLOYEE_HOURS = hours_with_share(
    "service_number, employee_name, position_name", "months_back"
)
TOPIC_HOURS = hours_with_share(
    "topic, service_number, employee_name, position_name", "months_back, topic"
)
MONTH_TOPICS = hours_with_share(
    "topic", "months_back", "count(DISTINCT service_number) AS employees,"
)


def format_plain_number(number: str) -> str:
    """Return SQL that formats a number without scientific notation or trailing zeros."""
    digits = f"CASE WHEN {number}::VARCHAR LIKE '%e%' THEN {number}::VARCHAR::DECIMAL(38, 18)::VARCHAR END"
    return rf"regexp_replace(coalesce({digits}, {number}::VARCHAR), '\.?0*$', '').replace('nan', 'NaN')"


WORK_DETAIL = f"""
SELECT fact_id, months_back,
       row_number() OVER (
           PARTITION BY months_back
           ORDER BY service_number, topic, employee_name, position_name, standard_hours, note, fact_id
       ) AS line_no,
       service_number, employee_name, position_name, topic, standard_hours, note
FROM (
    SELECT *, topic_name AS topic, {MONTHS_BACK} AS months_back,
           work_text || ': ' || CASE
               WHEN amount_sheets = 0 THEN {format_plain_number("amount_hours")} || ' час(а/ов)'
               ELSE {format_plain_number("amount_sheets")} || ' ед. (номер стандарта: ' || standard_id || ' - '
                    || {format_plain_number("ratio")} || ')'
           END AS note
    FROM fct_works JOIN dm_dates USING (date_id)
    LEFT JOIN dm_employees USING (emp_id) LEFT JOIN dm_topics USING (topic_id)
    LEFT JOIN dm_works_info USING (work_id) LEFT JOIN dm_standard_points USING (standard_point_id)
)
WHERE months_back BETWEEN 0 AND 2
"""

DASHBOARD_INDEX = f"""
SELECT months_back, report, topic, year({AS_OF} - to_months(months_back))::INT AS year,
       month({AS_OF} - to_months(months_back))::INT AS month, count(*) AS row_count, sum(hours) AS hours
FROM (
    SELECT months_back, 'employee_hours' AS report, NULL AS topic, hours FROM ({EMPLOYEE_HOURS})
    UNION ALL SELECT months_back, 'topic_hours', topic, hours FROM ({TOPIC_HOURS})
    UNION ALL SELECT months_back, 'work_detail', NULL, standard_hours FROM ({WORK_DETAIL})
) GROUP BY ALL
"""

CURRENT_STAFF = """
SELECT service_number, emp_id, employee_name, position_name, active_from FROM dm_employees WHERE active_to IS NULL
QUALIFY row_number() OVER (PARTITION BY service_number ORDER BY active_from DESC, emp_id DESC) = 1
"""

VERSION_FLAGS = """
SELECT * EXCLUDE (ends), ends AND NOT is_retire AS is_change FROM (
    SELECT v.emp_id, s.emp_id AS successor_id, v.service_number, v.position_name AS position_from,
           s.position_name AS position_to, v.active_to IS NOT NULL AS ends,
           NOT EXISTS (FROM dm_employees o
                       WHERE o.service_number = v.service_number AND o.active_from < v.active_from) AS is_hire,
           NOT EXISTS (FROM dm_employees o WHERE o.service_number = v.service_number
                       AND (o.active_to IS NULL OR o.active_to > v.active_to)) AS is_retire
    FROM dm_employees v
    LEFT JOIN dm_employees s ON s.service_number = v.service_number AND s.active_from = v.active_to
)
"""

ALL_STAFF_EVENTS = f"""
SELECT DISTINCT service_number, employee_name, event[1] AS position_name, event[2] AS date_update,
       event[3] AS change_info, event[4] AS note
FROM (
    SELECT f.service_number, employee_name, unnest([
        if(is_hire, (position_from, active_from, 'hire', format('На должность "{{}}"', position_from)), NULL),
        if(is_retire, (position_from, active_to, 'retire', format('С должности "{{}}"', position_from)), NULL),
        if(is_change,
           (position_to, active_to, 'change_position', format('С "{{}}" на "{{}}"', position_from, position_to)), NULL)
    ]) AS event
    FROM ({VERSION_FLAGS}) f JOIN dm_employees USING (emp_id)
)
"""

STAFF_EVENTS = (
    f"SELECT * FROM ({ALL_STAFF_EVENTS}) WHERE date_update > DATE '2024-01-15'"
)

STAFF_EVENT_COUNTS = f"""
SELECT change_info, count(*) AS amount, count(*) / sum(count(*)) OVER () AS share
FROM ({STAFF_EVENTS}) GROUP BY change_info
"""

LIFESPANS = f"""
WITH days AS (
    SELECT service_number, unnest(range(active_from, least(active_to, {AS_OF}), INTERVAL 1 DAY)) AS day
    FROM dm_employees
)
SELECT service_number, min(active_from) AS first_from, max(active_to) AS last_to, count(*) AS versions,
       count(active_to) < count(*) AS is_active,
       first(position_name ORDER BY active_from DESC, emp_id DESC) FILTER (active_to IS NULL) AS current_position,
       (SELECT count(DISTINCT day) FROM days WHERE days.service_number = e.service_number) AS days_employed
FROM dm_employees e GROUP BY service_number
"""

MONTHLY_HEADCOUNT = f"""
WITH month_ends AS (
    SELECT last_day(unnest(range(date_trunc('month', min(active_from)), DATE '2025-01-01', INTERVAL 1 MONTH)))
        AS month_end
    FROM dm_employees
), held AS (
    SELECT month_end, position_name, month_end - hired AS service_days
    FROM (SELECT *, min(active_from) OVER (PARTITION BY service_number) AS hired FROM dm_employees)
    JOIN month_ends ON {is_active_on("month_end")}
    QUALIFY row_number() OVER (PARTITION BY month_end, service_number ORDER BY active_from DESC, emp_id DESC) = 1
)
SELECT month_end, position_name, count(*) AS headcount, avg(service_days) AS mean_service_days
FROM held GROUP BY ALL
"""

POSITION_MOVES = """
WITH stays AS (
    SELECT * FROM dm_employees WHERE active_to IS NULL OR active_to > active_from
    QUALIFY position_name IS DISTINCT FROM
            lag(position_name) OVER (PARTITION BY service_number ORDER BY active_from, emp_id)
), moves AS (
    SELECT service_number, position_name AS position_from, lead(position_name) OVER career AS position_to,
           lead(active_from) OVER career - active_from AS days
    FROM stays WINDOW career AS (PARTITION BY service_number ORDER BY active_from, emp_id)
)
SELECT position_from, position_to, count(*) AS moves, count(DISTINCT service_number) AS employees,
       median(days)::DOUBLE AS median_days
FROM moves WHERE position_to IS NOT NULL GROUP BY ALL
"""

COHORT_RETENTION = f"""
WITH anniversaries AS (
    SELECT *, (hired + to_years(years_after))::DATE AS day FROM (
        SELECT service_number, min(active_from) AS hired, unnest(range(1, 30))::INT AS years_after
        FROM dm_employees GROUP BY service_number
    )
), checked AS (
    SELECT *, EXISTS (FROM dm_employees e WHERE e.service_number = a.service_number AND {is_active_on("day")}) AS stays
    FROM anniversaries a WHERE day <= {AS_OF}
)
SELECT year(hired)::INT AS hire_year, years_after, count(*) AS eligible, count(*) FILTER (stays) AS retained,
       avg(stays::INT) AS retention
FROM checked GROUP BY ALL
"""


def positions_on(day: str) -> str:
    return f"""SELECT service_number, position_name FROM dm_employees WHERE {is_active_on(day)}
               QUALIFY row_number() OVER (PARTITION BY service_number ORDER BY active_from DESC, emp_id DESC) = 1"""


def projected_year(year: int) -> str:
    return f"""
    year_{year} AS MATERIALIZED (
        SELECT {year} AS years_ahead, position_name, intake + (
            SELECT coalesce(sum(headcount * share), 0)
            FROM year_{year - 1} y JOIN moves ON origin = y.position_name WHERE target = p.position_name
        ) AS headcount FROM positions p
    )
    """


HEADCOUNT_PROJECTION = f"""
WITH people AS (
    SELECT a.position_name AS origin, b.position_name AS target
    FROM ({positions_on("DATE '2024-01-15'")}) a FULL JOIN ({positions_on(AS_OF)}) b USING (service_number)
), positions AS (
    SELECT position_name, (SELECT count(*) FROM people WHERE origin = position_name) AS earlier,
           (SELECT count(*) FROM people WHERE target = position_name) AS present,
           (SELECT count(*) FROM people WHERE target = position_name AND origin IS NULL) AS intake
    FROM (SELECT origin AS position_name FROM people UNION SELECT target FROM people) WHERE position_name IS NOT NULL
), moves AS (
    SELECT origin, target, count(*) / max(earlier) AS share
    FROM people JOIN positions ON origin = position_name GROUP BY ALL
    UNION ALL SELECT position_name, position_name, 1 FROM positions WHERE earlier = 0
), year_0 AS (SELECT 0 AS years_ahead, position_name, present::DOUBLE AS headcount FROM positions),
{", ".join(projected_year(year) for year in range(1, 11))}
{" UNION ALL ".join(f"SELECT * FROM year_{year}" for year in range(11))}
"""

HOURS_ROLLUP = f"""
SELECT CASE grouping(topic, position_name, month_start)
           WHEN 2 THEN 'topic_month' WHEN 4 THEN 'position_month' WHEN 3 THEN 'topic'
           WHEN 5 THEN 'position' WHEN 6 THEN 'month' ELSE 'total'
       END AS grain,
       topic, position_name, month_start, sum(standard_hours) AS hours, count(*) AS entries,
       count(DISTINCT service_number) AS employees
FROM (SELECT *, {MONTH_START} AS month_start FROM ({ENRICHED_FACTS}))
GROUP BY GROUPING SETS ((topic, month_start), (position_name, month_start), topic, position_name, month_start, ())
HAVING count(*) > 0
"""

TOP_EMPLOYEES = f"""
SELECT topic, month_start,
       (row_number() OVER (PARTITION BY topic, month_start ORDER BY round(hours, 6) DESC, service_number))::INT
           AS place,
       service_number, hours
FROM (
    SELECT topic, {MONTH_START} AS month_start, service_number, sum(standard_hours) AS hours
    FROM ({ENRICHED_FACTS}) GROUP BY ALL
) QUALIFY place <= 3
"""

DAILY_HOURS = """
SELECT service_number, calendar_date, sum(standard_hours) AS hours
FROM fct_works JOIN dm_employees USING (emp_id) JOIN dm_dates USING (date_id) GROUP BY ALL
"""

HOURS_TREND = f"""
WITH booked AS (
    SELECT service_number, {MONTH_START} AS month_start, sum(hours) AS hours FROM ({DAILY_HOURS}) GROUP BY ALL
), months AS (
    SELECT service_number,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM booked GROUP BY service_number
), series AS (
    SELECT service_number, month_start, coalesce(hours, 0) AS hours
    FROM months LEFT JOIN booked USING (service_number, month_start)
)
SELECT *, lag(hours) OVER (PARTITION BY service_number ORDER BY month_start) AS previous_hours,
       avg(hours) OVER (PARTITION BY service_number ORDER BY month_start ROWS 2 PRECEDING) AS mean_3_months,
       sum(hours) OVER (PARTITION BY service_number, year(month_start) ORDER BY month_start) AS year_to_date
FROM series
"""

OVERLOADED_DAYS = f"""
WITH daily AS ({DAILY_HOURS})
SELECT d.service_number, d.calendar_date, d.hours AS day_hours, sum(w.hours) AS week_hours,
       count(*)::INT AS days_worked
FROM daily d JOIN daily w ON w.service_number = d.service_number AND d.calendar_date - w.calendar_date BETWEEN 0 AND 6
GROUP BY ALL HAVING week_hours > 40.000001
"""

REPRICED_PIECEWORK = """
WITH card AS (
    SELECT standard_id, ratio AS new_ratio FROM rate_snapshots
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM rate_snapshots) AND isfinite(ratio) AND ratio > 0
    QUALIFY row_number() OVER (PARTITION BY standard_id ORDER BY last_update_date DESC NULLS LAST, rate_row_id DESC) = 1
)
SELECT topic_name AS topic, count(*) AS entries, count(*) - count(new_ratio) AS unpriced_entries,
       sum(standard_hours) AS booked_hours, sum(coalesce(amount_sheets * new_ratio, standard_hours)) AS repriced_hours
FROM fct_works JOIN dm_topics USING (topic_id) JOIN dm_works_info USING (work_id)
JOIN dm_standard_points USING (standard_point_id) LEFT JOIN card USING (standard_id)
WHERE amount_sheets <> 0 GROUP BY ALL
"""

MART_REPORTS = f"""
SELECT *,
       hours / nullif(sum(hours) OVER (PARTITION BY report, months_back, if(report = 'topics', '', topic)), 0) AS share
FROM (
    SELECT ['topic_employees', 'topics', 'employees'][grouping(topic, service_number) + 1] AS report,
           12 - work_month AS months_back, topic, service_number, employee_name, position_name, sum(hours) AS hours
    FROM ({VALID_MART_ROWS}) WHERE tier = 'recent' AND work_year = 2024 AND work_month >= 10
    GROUP BY work_month, GROUPING SETS (
        (topic), (service_number, employee_name, position_name), (topic, service_number, employee_name, position_name)
    )
)
"""

PUBLISHED_VIEWS = f"""
SELECT ['works_this_month', 'works_previous_month', 'works_month_before_previous'][months_back + 1] AS view_name,
       line_no, service_number, employee_name, position_name, topic,
       year({AS_OF} - to_months(months_back))::INT AS year, month({AS_OF} - to_months(months_back))::INT AS month,
       standard_hours, NULL::DATE AS date_update, NULL::VARCHAR AS change_info, note
FROM ({WORK_DETAIL})
UNION ALL BY NAME SELECT 'position_statistic' AS view_name, * FROM ({STAFF_EVENTS})
"""

DASHBOARD_ITEMS = f"""
WITH {REFRESHED_TABLES}, shown AS (
    SELECT *, 6 - month AS months_back FROM mart WHERE year = 2025 AND month BETWEEN 4 AND 6
), sums AS (
    SELECT if(grouping(topic) = 1, 'employee_hours', 'topic_hours') AS report, months_back, topic,
           coalesce(topic, service_number) AS item, sum(hours) AS total
    FROM shown GROUP BY months_back, service_number, employee_name, position_name, ROLLUP (topic)
), events AS (
    FROM (WITH dm_employees AS (FROM employees_1) {ALL_STAFF_EVENTS}) WHERE date_update > DATE '2024-06-15'
)
SELECT report, months_back, item, count(*) AS row_count, sum(total) AS total, sum(share) AS share FROM (
    SELECT report, months_back, item, total,
           total / nullif(sum(total) OVER (PARTITION BY months_back, topic), 0) AS share
    FROM sums
    UNION ALL SELECT 'work_detail', (6 - month(calendar_date))::INT, service_number, standard_hours, NULL FROM (
        FROM fct_works JOIN dm_dates USING (date_id) LEFT JOIN dm_employees USING (emp_id)
        UNION ALL BY NAME FROM new_facts
    ) WHERE calendar_date BETWEEN DATE '2025-04-01' AND DATE '2025-06-30'
    UNION ALL SELECT 'lifecycle_events', NULL, change_info, NULL, NULL FROM events
    UNION ALL SELECT 'lifecycle_event_counts', NULL, change_info, count(*), count(*) / sum(count(*)) OVER ()
              FROM events GROUP BY change_info
) GROUP BY ALL
"""
