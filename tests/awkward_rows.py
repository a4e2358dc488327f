"""Generate random rows from small pools of edge-case values, so that ties, duplicates and blanks are common.

All values, including the malformed JSON, are synthetic test data.
"""

import json
import random
from datetime import date, datetime, timedelta
from itertools import product
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.building import ALL_TABLES, create_arrow_table, day

FIRST_ID = 5_000_000

NUMBERS = [
    "7",
    "007",
    "7 ",
    " ",
    "ё😀",
    'a"b\\',
    "9000",
    "😀" * 10,
    "1234567890",
    "long",
]
NAMES = ["Ann Lee", "ann  LEE", "Бо", "O'Neil", "я" * 50]
POSITIONS = ["lead", "Lead", 'the "boss"', "стажёр"]
TOPICS = [
    "O'Neil",
    "o'neil ",
    "ONeil",
    "ab",
    "ac",
    "bc",
    "b",
    " ",
    "й",
    "й",
    "😀" * 50,
    "%_\t",
]
POINTS = ["0", "1.1", "1.10", "X", "X.y.z", "п" * 20]
EDGE_CASE_TEXTS = ["draft", "Draft", " ", 'two\nlines "quoted" 😀', "review " * 700]
MISSING_VALUES = [None, "", "NaN"]
AMOUNTS = [0.0, 0.0, 1.0, 1.0, 2.0, 2.0, 2.5, 3.0, 80.0, 0.0001, 10_000_000.0]
INVALID_AMOUNTS = [None, None, nan, inf, -inf, -1.0]
STORED_DATES = [
    day(text)
    for text in ("2016-02-29", "2023-12-31", "2024-01-15", "2024-01-16", "2024-06-30")
]
STORED_DATES += [
    day(text)
    for text in ("2024-07-01", "2024-11-30", "2024-12-01", "2025-01-15", "2025-03-01")
]
NEW_DATES = [
    day("2025-01-13") + timedelta(days)
    for days in (0, 1, 2, 3, 5, 19, 47, 48, 90, 151, 153, 400)
]
INVALID_DATES = [
    None,
    day("1999-12-31"),
    day("2000-01-01"),
    day("2000-12-31"),
    day("2001-01-01"),
]
SNAPSHOT_DATES = [day("2025-02-15"), day("2025-04-15"), day("2025-06-15")]
MALFORMED_JSON = [
    '{"7": "2030-01-01"',
    '[{"7": "2030-01-01"}]',
    '{"7": "2030-01-01"} x',
    "{'7': '2030-01-01'}",
]
MALFORMED_JSON += ["", "5"]


def generate_edge_case_rows(seed: int) -> dict[str, list[tuple]]:
    """Generate rows, without ids, for every table except the workbooks table."""
    rng = random.Random(seed)

    def pick(common: list, rare: list = ()):
        return rng.choice(rare if rare and rng.random() < 0.08 else common)

    def pick_interval() -> tuple[date, date | None]:
        return pick(STORED_DATES), pick([*STORED_DATES, None, None])

    def pick_fk(parent_rows: list) -> int:
        return FIRST_ID + rng.randrange(
            len(parent_rows) + 1
        )  # One past the last id gives an orphaned foreign key.

    def make_row_image() -> dict:
        return {
            "emp_id": pick(
                [FIRST_ID + offset for offset in range(12)], [None, "x", 1.5]
            ),
            "service_number": pick(NUMBERS, [7, None]),
            "position_name": pick(POSITIONS),
            "active_from": pick([str(start) for start in STORED_DATES], ["soon"]),
            pick(["employee_name"], ["a.b/c", "tags"]): pick(
                NAMES, [[1, "two"], {"z": True, "a": None}]
            ),
        }

    def make_audit_row() -> tuple:
        action = pick(["INSERT", "UPDATE", "UPDATE", "DELETE"], ["insert", "MERGE"])
        payload = (
            {
                "NEW": pick([make_row_image()], ["{}", None]),
                "OLD": pick([make_row_image()], [[]]),
            }
            if action == "UPDATE"
            else make_row_image()
        )
        action_ts = datetime(2024, 7, 1) + timedelta(microseconds=pick([-2, -1, 0]))
        return (
            action,
            pick(["dm_employees"], ["dm_dates"]),
            action_ts,
            pick([json.dumps(payload)], [None, *MALFORMED_JSON]),
        )

    def make_work_log_row(source_row: int) -> tuple:
        return (
            pick(["a.xlsx", "b 'x'.ods"]),
            source_row,
            pick(NEW_DATES[3:-1]),
            pick(
                [*NUMBERS, "new", "70", "е😀"],
                [*MISSING_VALUES, "12345678901", "x" * 300],
            ),
            pick(NAMES, [*MISSING_VALUES, "я" * 51]),
            pick(NEW_DATES + STORED_DATES, INVALID_DATES),
            pick(AMOUNTS, INVALID_AMOUNTS),
            pick(AMOUNTS, INVALID_AMOUNTS),
            pick([*TOPICS, "fresh", "abc"], [*MISSING_VALUES, "т" * 51]),
            pick([*POINTS, "new"], [*MISSING_VALUES, "п" * 21]),
            pick(EDGE_CASE_TEXTS, MISSING_VALUES),
        )

    def make_snapshot_row(keys: list, first_pools: tuple, second_pools: tuple) -> tuple:
        return (
            pick(SNAPSHOT_DATES),
            pick([*keys, "new"], MISSING_VALUES),
            pick(*first_pools),
            pick(*second_pools),
            pick(NEW_DATES, INVALID_DATES),
        )

    def make_mart_row() -> tuple:
        texts = [
            pick(pool[:3], [*MISSING_VALUES, "😀" * 11, "я" * 51])
            for pool in (NUMBERS, NAMES, POSITIONS, TOPICS)
        ]
        return (
            *texts,
            pick([2024], [None, 1999, 2000]),
            pick([9, 10, 12], [None, 0, 13]),
            pick(AMOUNTS, INVALID_AMOUNTS),
        )

    employees = [
        (
            pick(NUMBERS, ["", "NaN"]),
            pick(NAMES, [""]),
            pick(POSITIONS),
            *pick_interval(),
        )
        for _ in range(45)
    ]
    start_dates = [day("2023-06-01") + timedelta(5 * step) for step in range(130)]
    employees += [
        ("long", "Бо", pick(POSITIONS), start, start + timedelta(pick([5], [0, 3, 70])))
        for start in start_dates
    ]
    points = [
        (pick(POINTS), pick([0.1, 0.75, 2.0]), pick(EDGE_CASE_TEXTS), *pick_interval())
        for _ in range(16)
    ]
    points.append(("X.y.z", nan, "unset", day("2025-03-01"), None))
    topics = [(topic,) for topic in TOPICS]
    calendar_dates = [
        day(text)
        for text in (
            "2015-01-01",
            "2023-10-31",
            "2023-12-31",
            "2025-01-15",
            "2025-01-31",
            "2025-02-01",
        )
    ]
    dates = [(d, d.year, d.month, d.day) for d in calendar_dates]
    attributes = product(
        sorted(set(AMOUNTS)),
        [0.0, 2.5, 80.0],
        range(FIRST_ID, FIRST_ID + len(points) + 1),
        EDGE_CASE_TEXTS,
    )
    works = rng.sample(list(attributes), 60)
    facts = [
        (
            pick_fk(employees[:50]),
            pick_fk(topics),
            pick([pick_fk(dates), rng.randint(1, 380)]),
            pick_fk(works),
            hours,
        )
        for hours in [nan, *rng.choices(AMOUNTS, k=250)]
    ]
    facts.append((FIRST_ID + len(employees), *facts[1][1:]))
    watermarks = [
        {pick(NUMBERS): pick([str(d) for d in NEW_DATES[:7]]) for _ in range(4)}
        for _ in range(2)
    ]
    watermarks.append(
        {
            "7": "2030-1-1",
            "007": "2030-02-30",
            "new": 20300101,
            "70": None,
            "long": "2030-01-01 00:00",
        }
    )
    load_state = [
        (f"works_last_dates{n}", value)
        for n, value in enumerate([*map(json.dumps, watermarks), *MALFORMED_JSON])
    ]
    work_log = [make_work_log_row(source_row) for source_row in range(2, 900)]
    return {
        "work_log": work_log
        + [(row[0], row[1] + 1000, *row[2:]) for row in work_log[:40]],
        "staff_snapshots": [
            make_snapshot_row(
                NUMBERS[2:], (NAMES, MISSING_VALUES), (POSITIONS, MISSING_VALUES)
            )
            for _ in range(70)
        ],
        "rate_snapshots": [
            make_snapshot_row(
                POINTS[:4],
                (AMOUNTS, INVALID_AMOUNTS),
                (EDGE_CASE_TEXTS, MISSING_VALUES),
            )
            for _ in range(45)
        ],
        "dm_employees": employees,
        "dm_standard_points": points,
        "dm_topics": topics,
        "dm_dates": dates,
        "dm_works_info": works,
        "fct_works": facts + facts[1:20],
        "load_info": [*load_state, ("other_works_last_dates", '{"7": "2030-01-01"}')],
        "audit_log": [make_audit_row() for _ in range(120)],
        "stored_mart_recent": [make_mart_row() for _ in range(200)],
        "stored_mart_history": [make_mart_row() for _ in range(100)],
    }


def write_with_edge_case_rows(sample_dir: Path, output_dir: Path, seed: int = 1) -> str:
    """Copy the tables in ``sample_dir`` with edge-case rows added, shuffled and split into multiple row groups."""
    edge_case_rows = generate_edge_case_rows(seed)
    for table in ALL_TABLES:
        new_rows = create_arrow_table(
            table,
            [
                (FIRST_ID + n, *row)
                for n, row in enumerate(edge_case_rows.get(table.name, []))
            ],
        )
        rows = pa.concat_tables(
            [
                pq.read_table(sample_dir / f"{table.name}.parquet").cast(
                    new_rows.schema
                ),
                new_rows,
            ]
        )
        shuffled_indices = pa.array(
            random.Random(seed).sample(range(len(rows)), len(rows)), pa.int64()
        )
        pq.write_table(
            rows.take(shuffled_indices),
            output_dir / f"{table.name}.parquet",
            row_group_size=1000,
        )
    return str(output_dir)
