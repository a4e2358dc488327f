"""Independent DuckDB reference SQL for testing the audit queries with their default dates."""

from hourledger.plans.equivalent_sql import MERGED_DIMENSIONS, is_not_blank

ATTRIBUTES = (
    "service_number",
    "employee_name",
    "position_name",
    "active_from",
    "active_to",
)


def build_change_json_sql(columns: tuple[str, ...]) -> str:
    new, old = (
        "json_object("
        + ", ".join(f"'{column}', {alias}.{column}" for column in columns)
        + ")"
        for alias in "no"
    )
    return (
        f"if(o.emp_id IS NULL, {new}, json_object('NEW', {new}, 'OLD', {old}))::VARCHAR"
    )


# The load assigns surrogate keys to new versions, so columns containing those keys are excluded.
EMPLOYEE_CHANGES = f"""
WITH {MERGED_DIMENSIONS}
SELECT n.service_number, version_no, if(o.emp_id IS NULL, 'INSERT', 'UPDATE') AS action_name,
       TIMESTAMP '2025-06-15 06:00:00' AS action_ts, {build_change_json_sql(ATTRIBUTES)} AS data_without_id
FROM (
    SELECT *, (row_number() OVER (PARTITION BY service_number ORDER BY emp_id))::INT AS version_no FROM employees_1
) n
LEFT JOIN dm_employees o ON o.emp_id = n.emp_id
WHERE o.emp_id IS NULL OR o.active_to IS DISTINCT FROM n.active_to
"""

PARSED_AUDIT_ENTRIES = "SELECT *, if(json_valid(row_data), row_data, NULL)::JSON AS document FROM audit_log"

FIELD_CHANGES = f"""
SELECT audit_id, field_name, audited_table, action_ts,
       old_row ->> pointer AS old_value, new_row ->> pointer AS new_value
FROM (
    SELECT *, '/' || replace(replace(field_name, '~', '~0'), '/', '~1') AS pointer FROM (
        SELECT *, unnest(list_distinct(json_keys(old_row) || json_keys(new_row))) AS field_name
        FROM (
            SELECT *, json_extract(document, 'OLD') AS old_row, json_extract(document, 'NEW') AS new_row
            FROM ({PARSED_AUDIT_ENTRIES}) WHERE action_name = 'UPDATE'
        ) WHERE json_type(old_row) = 'OBJECT' AND json_type(new_row) = 'OBJECT'
    )
) WHERE old_value IS DISTINCT FROM new_value
"""


def build_employee_replay_sql(before: str) -> str:
    return f"""
    WITH entries AS (
        SELECT action_name, if(action_name = 'UPDATE', json_extract(document, 'NEW'), document) AS image,
               row_number() OVER (ORDER BY action_ts, audit_id) AS step
        FROM ({PARSED_AUDIT_ENTRIES}) WHERE audited_table = 'dm_employees' AND action_ts < TIMESTAMP '{before}'
    )
    SELECT try_cast(image ->> 'emp_id' AS BIGINT) AS emp_id, image ->> 'service_number' AS service_number,
           image ->> 'employee_name' AS employee_name, image ->> 'position_name' AS position_name,
           try_cast(image ->> 'active_from' AS DATE) AS active_from,
           try_cast(image ->> 'active_to' AS DATE) AS active_to
    FROM entries
    WHERE action_name IN ('INSERT', 'UPDATE', 'DELETE') AND regexp_full_match(image ->> 'emp_id', '-?[0-9]+')
      AND step > (SELECT coalesce(max(step), 0) FROM entries WHERE action_name = 'TRUNCATE')
    QUALIFY step = max(step) OVER (PARTITION BY image ->> 'emp_id') AND action_name <> 'DELETE'
    """


EMPLOYEES_AT_MID_2024 = build_employee_replay_sql("2024-07-01")

EMPLOYEE_DRIFT = f"""
SELECT emp_id, finding, if(finding = 'differs', differences, NULL) AS differing_columns FROM (
    SELECT coalesce(t.emp_id, l.emp_id) AS emp_id,
           CASE WHEN l.emp_id IS NULL THEN 'only_in_table' WHEN t.emp_id IS NULL THEN 'only_in_log' ELSE 'differs' END
               AS finding,
           concat_ws(',', {", ".join(f"if(t.{name} IS DISTINCT FROM l.{name}, '{name}', NULL)" for name in ATTRIBUTES)})
               AS differences
    FROM dm_employees t FULL JOIN ({build_employee_replay_sql("infinity")}) l ON l.emp_id = t.emp_id
) WHERE finding <> 'differs' OR differences <> ''
"""

_STAFF_LISTS = f"""
lists AS (
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS list_no
    FROM staff_snapshots GROUP BY snapshot_date
), lines AS (
    SELECT * FROM staff_snapshots JOIN lists USING (snapshot_date) WHERE {is_not_blank("service_number")}
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_date, service_number ORDER BY last_update_date DESC NULLS LAST, staff_row_id DESC
    ) = 1
)
"""

STAFF_LIST_CHANGES = f"""
WITH {_STAFF_LISTS}
SELECT lists.snapshot_date, coalesce(n.service_number, o.service_number) AS service_number,
       CASE WHEN o.list_no IS NULL THEN 'INSERT' WHEN n.list_no IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS action_name,
       o.employee_name AS old_name, n.employee_name AS new_name,
       o.position_name AS old_position, n.position_name AS new_position,
       o.last_update_date AS old_update_date, n.last_update_date AS new_update_date
FROM lines o FULL JOIN lines n ON n.service_number = o.service_number AND n.list_no = o.list_no + 1
JOIN lists ON lists.list_no = coalesce(n.list_no, o.list_no + 1)
WHERE lists.list_no > 1 AND (
    action_name <> 'UPDATE' OR old_name IS DISTINCT FROM new_name OR old_position IS DISTINCT FROM new_position
    OR old_update_date IS DISTINCT FROM new_update_date
)
"""

STAFF_HISTORY = f"""
WITH {_STAFF_LISTS}, runs AS (
    SELECT service_number, employee_name, position_name, min(snapshot_date) AS valid_from, max(list_no) + 1 AS list_no
    FROM (
        SELECT *, list_no - row_number() OVER (
            PARTITION BY service_number, employee_name, position_name ORDER BY list_no
        ) AS run FROM lines
    ) GROUP BY service_number, employee_name, position_name, run
)
SELECT service_number, valid_from, snapshot_date AS valid_to, employee_name, position_name, CASE
    WHEN EXISTS (FROM lines l WHERE l.service_number = r.service_number AND l.list_no = r.list_no) THEN 'changed'
    WHEN snapshot_date IS NOT NULL THEN 'removed'
END AS end_reason
FROM runs r LEFT JOIN lists USING (list_no)
"""
