"""Tests comparing column expressions with Python's date, CSV and time zone handling."""

import csv
import random
import re
from datetime import date, datetime, timedelta
from itertools import product
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql.functions import col

from blotter.functions import csv_fields
from blotter.functions.calendar import CALENDAR_FEATURES, epoch_seconds
from blotter.operators.prepare import with_calendar_columns, with_timestamp
from blotter.sources.export import split_fields
from blotter.workspace import create_local_dataframe
from tests.odd_rows import VALID_TIMESTAMPS, INVALID_TIMESTAMPS
from tests.support import settings, tuples


def texts(spark, values, column_name="date_text"):
    return create_local_dataframe(
        spark, [(value,) for value in values], f"{column_name} string"
    ).repartition(2)


def parse_time_reference(text):
    if not re.fullmatch(
        r"\d\d/\d\d/\d{4} \d\d:\d\d:[0-5]\d [AP]M", text, re.ASCII | re.IGNORECASE
    ):
        return None
    try:
        return datetime.strptime(text, "%m/%d/%Y %I:%M:%S %p")
    except ValueError:
        return None


@pytest.mark.parametrize(
    ("zone", "ansi"),
    [("UTC", "true"), ("America/Denver", "true"), ("Asia/Kathmandu", "false")],
)
def test_timestamp_parsing_is_independent_of_session_config(spark, zone, ansi):
    expected = VALID_TIMESTAMPS | dict.fromkeys(INVALID_TIMESTAMPS)
    with settings(
        spark, {"spark.sql.session.timeZone": zone, "spark.sql.ansi.enabled": ansi}
    ):
        assert dict(tuples(with_timestamp(texts(spark, expected)))) == expected


def test_timestamp_parsing_matches_python_for_single_character_edits(spark):
    # Synthetic timestamps, deliberately corrupted for this test.
    originals = [
        "02/29/2004 12:59:59 AM",
        "10/10/1582 01:00:00 PM",
        "01/31/0001 10:30:05 am",
    ]
    mutations = {
        text[:index] + character + text[index + skip :]
        for text, index, skip, character in product(
            originals, range(23), (0, 1), [*"0123456789 +-./:\tAPmé", ""]
        )
    }
    assert dict(tuples(with_timestamp(texts(spark, mutations)))) == {
        text: parse_time_reference(text) for text in mutations
    }


def test_calendar_columns(spark):
    rng = random.Random(1)
    timestamps = [datetime(1, 1, 1), datetime(9999, 12, 31, 23, 59, 59)]
    timestamps += [
        datetime(1990, 1, 1) + timedelta(seconds=rng.randrange(10**9))
        for _ in range(500)
    ]
    input_df = texts(
        spark, [f"{ts:%m/%d}/{ts.year:04} {ts:%I:%M:%S %p}" for ts in timestamps]
    )
    calendar_df = with_calendar_columns(input_df).select(
        "date_time", "year_start", "year_label", *CALENDAR_FEATURES
    )

    def make_expected_row(ts):
        day_number = (ts.date() - date(2001, 1, 1)).days
        features = (ts.hour, ts.isoweekday() % 7 + 1, ts.month, ts.day, day_number)
        return (ts, date(ts.year, 1, 1), f"{ts.year:04}", *features)

    assert sorted(tuples(calendar_df)) == sorted(map(make_expected_row, timestamps))


@pytest.mark.parametrize("zone", ["UTC", "America/Denver"])
def test_epoch_seconds_uses_offset_before_dst_transition(spark, zone):
    epoch_df = with_timestamp(texts(spark, VALID_TIMESTAMPS)).select(
        "date_time", epoch_seconds(col("date_time"), zone)
    )
    expected = {
        ts: ts.replace(tzinfo=ZoneInfo(zone)).timestamp()
        for ts in VALID_TIMESTAMPS.values()
    }
    assert dict(tuples(epoch_df)) == expected


@pytest.mark.parametrize("skip_spaces", [False, True])
def test_split_fields_matches_python_csv_for_all_short_lines(spark, skip_spaces):
    lines = [
        "".join(line)
        for length in range(1, 8)
        for line in product('",a ', repeat=length)
    ]
    unquote_expr = (
        f"transform(fields, field -> {csv_fields.unquote_field('field', skip_spaces)})"
    )
    actual_df = split_fields(texts(spark, lines, "line"), "line").selectExpr(
        "line", unquote_expr
    )

    def split_line_reference(line):
        if re.fullmatch(r'(("([^"]|"")*"|[^",]*),)*', line + ","):
            return next(csv.reader([line], skipinitialspace=skip_spaces))
        return None

    assert dict(tuples(actual_df)) == {
        line: split_line_reference(line) for line in lines
    }


@pytest.mark.parametrize(
    ("data_type", "readable", "junk"),
    [
        (
            "int",
            {"7": 7, "007": 7, " -7.00 ": -7, "+7": 7},
            ["7.5", "7.", "1e3", "\t7", "7\n", "2147483648"],
        ),
        ("bigint", {"2147483648": 2**31}, ["9223372036854775808", "?"]),
        (
            "double",
            {"7": 7.0, " -0.25": -0.25},
            [".5", "5.", "1e3", "7d", "NaN", "Infinity", "9" * 400],
        ),
        ("boolean", {"true": True, " FALSE ": False}, ["t", "1", "yes", "true\t"]),
    ],
)
def test_parse_value_casts_valid_fields_and_nulls_invalid_ones(
    spark, data_type, readable, junk
):
    expected = readable | dict.fromkeys([*junk, "", " ", None])
    parsed_df = texts(spark, expected, "text").selectExpr(
        "text", csv_fields.parse_value("text", data_type)
    )
    assert dict(tuples(parsed_df)) == expected
