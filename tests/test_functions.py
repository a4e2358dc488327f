import random
from decimal import Decimal
from math import inf, nan

import pytest
from pyspark.sql.functions import col, struct

from hourledger.functions.dates import (
    before_month,
    in_trailing_year,
    month_offset,
    parse_iso_date,
    retention_cutoff,
)
from hourledger.functions.json_values import json_object_agg, parse_object, row_image
from hourledger.functions.values import is_blank, is_positive, number_to_text
from tests.building import day, create_df


def evaluate(spark, expression, dtype, values):
    return [
        row[0]
        for row in create_df(spark, f"x {dtype}", [(value,) for value in values])
        .select(expression)
        .collect()
    ]


def test_number_to_text_omits_exponent_and_trailing_zeros(spark):
    actual = evaluate(
        spark,
        number_to_text(col("x")),
        "double",
        [8.0, 80.0, 2.5, 1e7, 1e-4, -0.0, 2e23, None],
    )
    assert actual == ["8", "80", "2.5", "10000000", "0.0001", "0", "2" + "0" * 23, None]


def test_number_to_text_uses_shortest_round_trip_representation(spark):
    rng = random.Random(1)
    numbers = [
        float(f"{rng.uniform(-10, 10):.{rng.randint(0, 14)}f}e{rng.randint(-30, 30)}")
        for _ in range(3000)
    ]
    numbers += [rng.uniform(0, 1000) for _ in range(1000)]
    expected = [
        format(Decimal(repr(number + 0.0)).normalize(), "f") for number in numbers
    ]
    assert evaluate(spark, number_to_text(col("x")), "double", numbers) == expected


def test_only_null_empty_and_nan_are_blank(spark):
    assert (
        evaluate(spark, is_blank("x"), "string", [None, "", "NaN", " ", "nan"])
        == [True] * 3 + [False] * 2
    )
    assert evaluate(
        spark, is_blank("x", "double"), "double", [None, nan, 0.0, inf]
    ) == [True, True, False, False]


def test_is_positive_requires_finite_value(spark):
    assert (
        evaluate(spark, is_positive("x"), "double", [1e-9, 0.0, -1.0, inf, nan])
        == [True] + [False] * 4
    )


@pytest.mark.parametrize(
    ("as_of", "cutoff"),
    [
        ("2025-01-15", "2024-11-01"),
        ("2025-02-28", "2024-12-01"),
        ("2025-03-31", "2025-01-01"),
    ],
)
def test_retention_cutoff_keeps_three_months_across_year_boundary(as_of, cutoff):
    assert retention_cutoff(day(as_of)) == day(cutoff)
    assert month_offset(day(cutoff), 2) == day(as_of).replace(day=1)


def test_before_month_compares_year_first(spark):
    months_df = create_df(
        spark, "year int, month int", [(2023, 12), (2024, 10), (2024, 11), (2025, 1)]
    )
    assert list(
        map(tuple, months_df.filter(before_month(day("2024-11-01"))).collect())
    ) == [(2023, 12), (2024, 10)]


def test_trailing_year_has_exclusive_lower_bound_and_no_upper_bound(spark):
    dates = [day("2023-02-28"), day("2023-03-01"), day("2030-01-01")]
    assert evaluate(spark, in_trailing_year("x", day("2024-02-29")), "date", dates) == [
        False,
        True,
        True,
    ]


def test_parse_iso_date_accepts_only_strict_iso_dates(spark):
    inputs = [
        "2024-02-29",
        "2023-02-29",
        "2024-1-1",
        "2024",
        "2024-01-01 ",
        "2024-01-01\n",
        "0000-01-01",
        None,
    ]
    assert (
        evaluate(spark, parse_iso_date(col("x")), "string", inputs)
        == [day("2024-02-29")] + [None] * 7
    )


def test_parse_object_accepts_only_a_single_json_object(spark):
    # The malformed JSON strings are synthetic test data.
    inputs = [
        ' {"a": "b"} ',
        '{"a": "b"} x',
        '{"a": "b"}, {}',
        '[{"a": "b"}]',
        "{'a': 'b'}",
        '{"a": "b", "c"',
        "",
        None,
    ]
    inputs.append('{"a": "b", "c": NaN}')
    assert (
        evaluate(spark, parse_object(col("x")), "string", inputs)
        == [{"a": "b"}] + [None] * 8
    )


def test_json_is_compact_ordered_and_keeps_nulls(spark):
    watermarks_df = create_df(
        spark,
        "key string, mark date",
        [("😀", None), ('б"', day("2025-01-02")), ("ｚ", day("2025-01-03"))],
    )
    assert (
        watermarks_df.dropna().agg(json_object_agg("key", "mark")).first()[0]
        == '{"б\\"":"2025-01-02","ｚ":"2025-01-03"}'
    )
    assert (
        watermarks_df.select(row_image(struct("*"))).first()[0]
        == '{"key":"😀","mark":null}'
    )
