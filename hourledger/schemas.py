"""Definitions of the tables that the jobs read and write.

The warehouse has three layers: ``stg`` holds the latest delivery, ``dds`` the star schema with its load state
and audit log, and ``cdm`` the monthly mart. Rows rejected during a load go to ``quarantine``.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class Table:
    """A table's name and schema. Without ``ddl``, the schema comes from the DataFrame written to it.

    ``split_by`` names an optional partition column outside the table schema. If a DataFrame includes that column,
    it is written to one folder per value.
    """

    layer: str
    name: str
    ddl: str | None = None
    partition_by: tuple[str, ...] = ()
    split_by: str | None = None

    @property
    def path(self) -> str:
        return f"{self.layer}/{self.name}"

    @property
    def types(self) -> dict[str, str]:
        return dict(field.split() for field in self.ddl.split(",")) if self.ddl else {}

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def id_column(self) -> str:
        return self.columns[0]


WORK_LOG = Table(
    "input",
    "work_log",
    "log_id bigint, source_file string, source_row int, received_on date, service_number string, "
    "employee_name string, work_date date, amount_sheets double, amount_hours double, topic string, "
    "standard_point string, work_text string",
)
STAFF_SNAPSHOTS = Table(
    "input",
    "staff_snapshots",
    "staff_row_id bigint, snapshot_date date, service_number string, employee_name string, "
    "position_name string, last_update_date date",
)
RATE_SNAPSHOTS = Table(
    "input",
    "rate_snapshots",
    "rate_row_id bigint, snapshot_date date, standard_id string, ratio double, standard_text string, "
    "last_update_date date",
)
WORKBOOKS = Table(
    "input",
    "workbooks",
    "file_id bigint, folder string, file_name string, modified_at timestamp_ntz, file_bytes binary",
)
DROP_FILES = Table("input", "drop_files", WORKBOOKS.ddl)

STAGED_WORK_LOG = Table("stg", "work_log", WORK_LOG.ddl)
STAGED_STAFF = Table("stg", "employees", STAFF_SNAPSHOTS.ddl)
STAGED_RATES = Table("stg", "standard", RATE_SNAPSHOTS.ddl)

EMPLOYEES = Table(
    "dds",
    "dm_employees",
    "emp_id bigint, service_number string, employee_name string, position_name string, "
    "active_from date, active_to date",
)
STANDARD_POINTS = Table(
    "dds",
    "dm_standard_points",
    "standard_point_id bigint, standard_id string, ratio double, standard_text string, "
    "active_from date, active_to date",
)
TOPICS = Table("dds", "dm_topics", "topic_id bigint, topic_name string")
DATES = Table(
    "dds",
    "dm_dates",
    "date_id bigint, calendar_date date, cal_year int, cal_month int, cal_day int",
)
WORKS_INFO = Table(
    "dds",
    "dm_works_info",
    "work_id bigint, amount_sheets double, amount_hours double, standard_point_id bigint, work_text string",
)
FACTS = Table(
    "dds",
    "fct_works",
    "fact_id bigint, emp_id bigint, topic_id bigint, date_id bigint, work_id bigint, standard_hours double",
    split_by="work_month",
)
LOAD_INFO = Table(
    "dds", "load_info", "state_id bigint, state_key string, state_value string"
)
AUDIT_LOG = Table(
    "dds",
    "audit_log",
    "audit_id bigint, action_name string, audited_table string, action_ts timestamp_ntz, row_data string",
)

RECENT_MART = Table(
    "cdm",
    "full_works_last_months",
    "service_number string, employee_name string, position_name string, topic string, "
    "year int, month int, hours double",
)
HISTORY_MART = Table("cdm", "full_works_history", RECENT_MART.ddl)
MART_STATE = Table("cdm", "load_info", LOAD_INFO.ddl)

# The two mart tiers as they appear in a folder of stored tables.
STORED_RECENT_MART = Table(
    "cdm",
    "stored_mart_recent",
    "mart_row_id bigint, service_number string, employee_name string, position_name string, topic string, "
    "work_year int, work_month int, hours double",
)
STORED_HISTORY_MART = Table("cdm", "stored_mart_history", STORED_RECENT_MART.ddl)
STORED_TIERS = {RECENT_MART: STORED_RECENT_MART, HISTORY_MART: STORED_HISTORY_MART}

STAGING_TABLES = (STAGED_WORK_LOG, STAGED_STAFF, STAGED_RATES)
STAR_TABLES = (EMPLOYEES, STANDARD_POINTS, TOPICS, DATES, WORKS_INFO, FACTS)
AUDITED_TABLES = (*STAR_TABLES, LOAD_INFO)
DETAIL_TABLES = (*AUDITED_TABLES, AUDIT_LOG)
MART_TABLES = (RECENT_MART, HISTORY_MART, MART_STATE)
WAREHOUSE_TABLES = (*STAGING_TABLES, *DETAIL_TABLES, *MART_TABLES)

# Maps each child table to its parents. A foreign key column has the same name as the parent's id column.
FOREIGN_KEYS = {
    FACTS: (EMPLOYEES, TOPICS, DATES, WORKS_INFO),
    WORKS_INFO: (STANDARD_POINTS,),
}

UNIQUE_KEYS = {
    TOPICS: ("topic_name",),
    DATES: ("calendar_date",),
    WORKS_INFO: ("amount_sheets", "amount_hours", "standard_point_id", "work_text"),
    FACTS: ("fact_id",),
    LOAD_INFO: ("state_key",),
}
