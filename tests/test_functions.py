"""Tests for the column functions that parse and normalize dirty values and route files."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from musterbook.config import DEFAULT_ROUTES
from musterbook.functions.parsing import (
    contract_date,
    employee_number,
    utc_timestamp_lit,
)
from musterbook.functions.routing import file_format, header_row, route_to_table
from musterbook.functions.text import decimal_text, folded


def apply_column_function(spark, func, values, data_type: str = "string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(func(F.col("value"))).collect()]


@pytest.fixture(params=["true", "false"])
def any_ansi_mode(settings, request):
    settings({"spark.sql.ansi.enabled": request.param})


def test_parses_employee_numbers(spark, any_ansi_mode):
    valid = {
        "12": 12,
        "012": 12,
        "12.0": 12,
        "12.7": 12,
        "12.": 12,
        "+12": 12,
        "-12.9": -12,
        "-0.5": 0,
        " \t12\r\n\x0b\x0c": 12,
        "0" * 40 + "12": 12,
        "2147483647.9": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    invalid = [
        None,
        "",
        ".5",
        "1e3",
        "1,2",
        "1 2",
        "12 .0",
        "1.2.3",
        "+-1",
        "2147483648",
        "12\xa0",
        "12\x85",
        "12\x1f",
        "١٢",
    ]
    expected = [*valid.values(), *[None] * len(invalid)]
    assert apply_column_function(spark, employee_number, [*valid, *invalid]) == expected


def test_parses_contract_dates(spark, any_ansi_mode):
    valid = [
        "2024-03-04",
        "2024-3-4",
        "2024-03-04 25:61",
        "2024-3-4T",
        "2024-3-4 a\nb",
        "3/4/2024",
        "03/04/2024",
    ]
    invalid = [
        None,
        "",
        "2024",
        "2024-03",
        "2023-02-29",
        "2/30/2024",
        "13/1/2024",
        "3/4/24",
        "3/4/2024 10:00",
        "3/4/2024\n",
        "2024-03-04\t",
        "\t2024-03-04",
        "2024-03-04x",
        "0000-01-01",
        "1/1/0000",
        "+2024-03-04",
        "15-Jun-2024",
    ]
    expected = [dt.date(2024, 3, 4)] * len(valid) + [None] * len(invalid)
    assert apply_column_function(spark, contract_date, valid + invalid) == expected


def test_parses_custom_date_formats(spark, any_ansi_mode):
    dates = apply_column_function(
        spark,
        lambda col: contract_date(col, ["d-MMM-yyyy", "M/d/yy"]),
        ["4-Mar-2024", "3/4/24", "TBD"],
    )
    assert dates == [dt.date(2024, 3, 4), dt.date(2024, 3, 4), None]


def test_formats_doubles_as_shortest_plain_decimal(spark):
    rng = random.Random(3)
    numbers = [
        0.0,
        12345678.0,
        -12.5,
        1e-7,
        0.1 + 0.2,
        2.0**53,
        1e16,
        1e22,
        1e23,
        -2e23,
        1.5e300,
        1.2345678901234567e19,
    ]
    numbers += [round(rng.uniform(-1e9, 1e9), rng.randrange(9)) for _ in range(300)]
    expected = [format(Decimal(repr(number)).normalize(), "f") for number in numbers]
    assert apply_column_function(spark, decimal_text, numbers, "double") == expected
    assert (
        apply_column_function(
            spark,
            decimal_text,
            [None, float("nan"), float("inf"), -float("inf")],
            "double",
        )
        == [None] * 4
    )


def test_case_folding_trims_only_spaces(spark):
    assert apply_column_function(spark, folded, [" Ab ", "ÉB\t", "  ", None]) == [
        "ab",
        "éb\t",
        None,
        None,
    ]


def test_routing_uses_first_matching_rule_regardless_of_substring_position(spark):
    names = [
        "contract roster of WEST applicant status export",
        "Contract  Roster",
        "xContract Rosterx",
    ]
    assert apply_column_function(
        spark, lambda name: route_to_table(name, DEFAULT_ROUTES), names
    ) == ["badges_west", None, "contract_roster"]
    assert apply_column_function(
        spark, lambda name: route_to_table(name, [("a.*%", "t")]), ["abc", "A.*%"]
    ) == [None, "t"]


def test_file_extension_determines_format_and_header_row(spark):
    names = ["a.CSV", "a.xlsx", "a.XLS", "a.txt", "a.xls.bak"]
    assert apply_column_function(spark, file_format, names) == [
        "csv",
        "workbook",
        "workbook",
        "csv",
        "csv",
    ]
    assert apply_column_function(spark, header_row, names) == [0, 0, 1, 0, 0]


def test_timestamp_literals_ignore_session_time_zone(spark):
    dst_gap_timestamp = dt.datetime(2024, 3, 10, 2, 30, 0, 1)
    tz_aware_timestamp = dt.datetime(
        2024, 3, 10, 4, 30, 0, 1, dt.timezone(dt.timedelta(hours=2))
    )
    row = (
        spark.range(1)
        .select(
            utc_timestamp_lit(dst_gap_timestamp), utc_timestamp_lit(tz_aware_timestamp)
        )
        .first()
    )
    assert tuple(row) == (dst_gap_timestamp, dst_gap_timestamp)
