"""Brute-force DuckDB reference SQL for testing the analytics queries that have exact results."""

from hourledger.plans.equivalent_sql import ENRICHED_FACTS, is_not_blank

_EMPLOYEE_TOPIC_COUNTS = """
SELECT service_number, topic_name AS topic, count(*) AS entries
FROM fct_works JOIN dm_employees USING (emp_id) JOIN dm_topics USING (topic_id) GROUP BY ALL
"""

WORK_TEAMS = f"""
WITH RECURSIVE booked AS ({_EMPLOYEE_TOPIC_COUNTS}), main AS (
    SELECT service_number, topic FROM booked
    QUALIFY 4 * entries >= sum(entries) OVER (PARTITION BY service_number) AND topic <> 'Вне темы'
), ties AS (
    SELECT DISTINCT a.topic, b.topic AS other FROM main a JOIN main b USING (service_number)
), reached(topic, member) AS (
    SELECT topic, min(service_number) FROM main GROUP BY topic
    UNION SELECT other, member FROM reached JOIN ties USING (topic)
), teams AS (
    SELECT service_number, coalesce(min(member), service_number) AS team
    FROM (SELECT DISTINCT service_number FROM booked)
    LEFT JOIN main USING (service_number) LEFT JOIN reached USING (topic) GROUP BY service_number
)
SELECT *, count(*) OVER (PARTITION BY team) AS team_size FROM teams
"""

SPELLING_GROUPS = f"""
WITH RECURSIVE spellings AS (
    SELECT topic, sum(entries)::BIGINT AS entries, replace(lower(topic), ' ', '') AS form
    FROM (SELECT topic, 1 AS entries FROM work_log UNION ALL SELECT topic_name, 0 FROM dm_topics)
    WHERE {is_not_blank("topic")} GROUP BY topic
), shortened AS (
    SELECT DISTINCT form, place, left(form, place - 1) || substr(form, place + 1) AS rest
    FROM (SELECT form, unnest(range(1, length(form) + 1)) AS place FROM spellings)
), links AS (
    SELECT a.form, b.form AS other FROM shortened a JOIN shortened b USING (place, rest)
    UNION SELECT form, rest FROM shortened WHERE rest IN (SELECT form FROM spellings)
    UNION SELECT rest, form FROM shortened WHERE rest IN (SELECT form FROM spellings)
), reached(origin, form) AS (
    SELECT DISTINCT form, form FROM spellings UNION SELECT origin, other FROM reached JOIN links USING (form)
)
SELECT s.topic, s.entries, first(o.topic ORDER BY o.entries DESC, o.topic) AS canonical_topic, count(*) AS group_size
FROM spellings s JOIN reached r ON r.origin = s.form JOIN spellings o ON o.form = r.form GROUP BY ALL
"""

TOPIC_OVERLAPS = f"""
WITH staff AS (SELECT *, count(*) OVER (PARTITION BY topic) AS size FROM ({_EMPLOYEE_TOPIC_COUNTS}))
SELECT a.topic AS topic_a, b.topic AS topic_b, count(*) AS shared_staff,
       count(*) / (max(a.size + b.size) - count(*)) AS overlap
FROM staff a JOIN staff b ON a.service_number = b.service_number AND a.topic < b.topic
GROUP BY ALL HAVING count(*) >= 3
"""

EXACT_ACTIVE_STAFF = f"""
SELECT ['topic_month', 'topic', 'month', 'total'][grouping(topic, month_start) + 1] AS grain, topic, month_start,
       count(*) AS entries, count(DISTINCT service_number) AS employees
FROM (SELECT *, date_trunc('month', calendar_date)::DATE AS month_start FROM ({ENRICHED_FACTS}))
GROUP BY CUBE (topic, month_start) HAVING count(*) > 0
"""

FREQUENT_TEXTS = f"""
SELECT work_text, count(*) AS entries, (sum(count(*)) OVER ())::BIGINT AS total_entries FROM work_log
WHERE (amount_sheets IS NULL OR isnan(amount_sheets) OR amount_sheets = 0) AND {is_not_blank("work_text")}
GROUP BY work_text QUALIFY 200 * entries >= total_entries
"""

FITTED_RATES = """
WITH card AS (
    SELECT standard_id, first(ratio ORDER BY active_from DESC, standard_point_id DESC) AS card_ratio
    FROM dm_standard_points WHERE standard_id <> '0' GROUP BY ALL
), timed AS (
    SELECT * FROM work_log JOIN card ON standard_id = standard_point
    WHERE isfinite(amount_sheets) AND amount_sheets > 0 AND isfinite(amount_hours) AND amount_hours > 0
)
SELECT standard_id, count(*) AS entries, fitted_ratio,
       avg(abs(amount_hours - fitted_ratio * amount_sheets)) AS mean_abs_error, card_ratio
FROM timed
JOIN (SELECT DISTINCT standard_id, amount_hours / amount_sheets AS fitted_ratio FROM timed) USING (standard_id)
GROUP BY standard_id, fitted_ratio, card_ratio
-- The error is convex, so it is least from where its slope, summed without rounding, is no longer negative.
HAVING count(*) >= 5
   AND sum(if(amount_hours / amount_sheets <= fitted_ratio, 1, -1) * amount_sheets::DECIMAL(30, 6)) >= 0
QUALIFY fitted_ratio = min(fitted_ratio) OVER (PARTITION BY standard_id)
"""
