"""Specifications for the three input forms: timesheets, the staff list and the rate card."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from hourledger.operators.constraints import (
    ColumnRule,
    invalid_rows,
    satisfies_rules,
    list_violations,
    valid_rows,
)
from hourledger.schemas import (
    RATE_SNAPSHOTS,
    STAFF_SNAPSHOTS,
    STAGED_RATES,
    STAGED_STAFF,
    STAGED_WORK_LOG,
    WORK_LOG,
    Table,
)

# Defaults for timesheet rows with no topic or rate-card point.
NO_TOPIC = "Вне темы"
HOURLY_POINT = "0"

# Timesheet rows that match on these columns are duplicates, regardless of who entered them or where they appear.
ENTRY = (
    "service_number",
    "work_date",
    "amount_sheets",
    "amount_hours",
    "topic",
    "standard_point",
    "work_text",
)


@dataclass(frozen=True, eq=False)
class InputSpec:
    """The raw and staging tables, column-to-header mapping and validation rules for one input type."""

    kind: str
    table: Table
    staged: Table
    headers: Mapping[str, str]
    rules: tuple[ColumnRule, ...]

    def is_valid(self, df: DataFrame) -> Column:
        return satisfies_rules(df, self.rules)

    def valid(self, df: DataFrame) -> DataFrame:
        return valid_rows(df, self.rules)

    def invalid(self, df: DataFrame) -> DataFrame:
        return invalid_rows(df, self.rules)

    def violations(self, df: DataFrame) -> DataFrame:
        return list_violations(df, self.rules, self.table.name)


# Headers exactly as they appear in row 1 of each form, and the constraints on their target columns.
TIMESHEET = InputSpec(
    kind="work_log",
    table=WORK_LOG,
    staged=STAGED_WORK_LOG,
    headers={
        "service_number": "Табельный номер",
        "employee_name": "Имя",
        "work_date": "Дата",
        "amount_sheets": "Количество листов А4",
        "amount_hours": "Количество часов",
        "topic": "Тема",
        "standard_point": "Пункт норматива",
        "work_text": "Описание работы",
    },
    rules=(
        ColumnRule("service_number", max_length=10),
        ColumnRule("employee_name", max_length=50),
        ColumnRule("work_date", allowed="work_date >= DATE '2001-01-01'"),
        ColumnRule(
            "amount_sheets",
            allowed="amount_sheets >= 0 AND amount_sheets < double('inf')",
            default=0.0,
        ),
        ColumnRule(
            "amount_hours",
            allowed="amount_hours >= 0 AND amount_hours < double('inf')",
            default=0.0,
        ),
        ColumnRule("topic", max_length=50, default=NO_TOPIC),
        ColumnRule("standard_point", max_length=20, default=HOURLY_POINT),
        ColumnRule("work_text"),
    ),
)

STAFF_LIST = InputSpec(
    kind="staff",
    table=STAFF_SNAPSHOTS,
    staged=STAGED_STAFF,
    headers={
        "service_number": "Табельный номер",
        "employee_name": "Имя",
        "position_name": "Должность",
        "last_update_date": "Дата изменения",
    },
    rules=(
        ColumnRule("service_number", max_length=10),
        ColumnRule("employee_name", max_length=50),
        ColumnRule("position_name", max_length=50),
        ColumnRule("last_update_date", allowed="last_update_date >= DATE '2000-01-01'"),
    ),
)

RATE_CARD = InputSpec(
    kind="rates",
    table=RATE_SNAPSHOTS,
    staged=STAGED_RATES,
    headers={
        "standard_id": "Пункт стандарта",
        "ratio": "Количество н/ч за единицу",
        "standard_text": "Текст пункта",
        "last_update_date": "Дата обновления",
    },
    rules=(
        ColumnRule("standard_id", max_length=20),
        ColumnRule("ratio", allowed="ratio > 0 AND ratio < double('inf')"),
        ColumnRule("standard_text"),
        ColumnRule("last_update_date", allowed="last_update_date >= DATE '2000-01-01'"),
    ),
)

FORMS = (TIMESHEET, STAFF_LIST, RATE_CARD)
