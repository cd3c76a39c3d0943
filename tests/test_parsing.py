"""Tests for the strict date, timestamp and number parsers."""

from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import configured, evaluate_expression
from thriftwatt.functions import parsing

OFFSETS = st.integers(-14 * 60, 14 * 60).map(
    lambda minutes: timezone(timedelta(minutes=minutes))
)
WHOLE_HOUR_OFFSETS = st.integers(-12, 14).map(
    lambda hours: timezone(timedelta(hours=hours))
)
TIMESTAMPS = st.datetimes(
    datetime(1000, 1, 2), datetime(9999, 12, 30), timezones=OFFSETS | WHOLE_HOUR_OFFSETS
)


def assert_parses(spark, parser, cases: dict) -> None:
    assert (
        dict(zip(cases, evaluate_expression(spark, parser, cases), strict=True))
        == cases
    )


@pytest.mark.parametrize("session_zone", ["UTC", "Europe/Paris", "America/St_Johns"])
def test_timestamps_parse_to_utc_regardless_of_session_time_zone(spark, session_zone):
    cases = {
        "2023-01-08T22:00:00+01:00": datetime(2023, 1, 8, 21),
        "2023-01-08T21:00:00Z": datetime(2023, 1, 8, 21),
        "2023-01-08 21:00:00": datetime(2023, 1, 8, 21),
        "2023-01-08": datetime(2023, 1, 8),
        "2023-01-01T00:30:00+02:00": datetime(2022, 12, 31, 22, 30),
        "2023-01-08T23:45-00:30": datetime(2023, 1, 9, 0, 15),
        "2023-01-08T10:00:00.25+0530": datetime(2023, 1, 8, 4, 30, 0, 250_000),
        "2023-03-26 02:30:00": datetime(2023, 3, 26, 2, 30),
        "2024-02-29T12:00:00-03": datetime(2024, 2, 29, 15),
    }
    with configured(spark, {"spark.sql.session.timeZone": session_zone}):
        assert_parses(spark, parsing.utc_time, cases)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_invalid_iso_timestamps_parse_to_null(spark, ansi):
    invalid_inputs = [
        None,
        "",
        "inconnue",
        "now",
        "2023",
        "2023-1-8",
        "08/01/2023 10:00",
        "2023-02-29",
        "2023-02-30T10:00:00+01:00",
        "2023-01-08T24:00:00Z",
        "2023-01-08T10:60:00Z",
        "2023-01-08T10:00:00+25:00",
        "2023-01-08T10:00:00 Europe/Paris",
        "2023-01-08T10:00:00Z\n",
        "0000-01-01",
    ]
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_parses(spark, parsing.utc_time, dict.fromkeys(invalid_inputs))


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            TIMESTAMPS, st.sampled_from("T "), st.sampled_from(["auto", "seconds"])
        ),
        min_size=30,
    )
)
def test_timestamp_parsing_matches_standard_library(spark, samples):
    iso_strings = [
        timestamp.isoformat(sep, precision) for timestamp, sep, precision in samples
    ]
    expected = [
        datetime.fromisoformat(text).astimezone(UTC).replace(tzinfo=None)
        for text in iso_strings
    ]
    assert evaluate_expression(spark, parsing.utc_time, iso_strings) == expected


def test_dates_must_be_complete_and_valid(spark):
    invalid_cases = dict.fromkeys(
        [
            "2023-02-29",
            "2023-1-8",
            "2023-01",
            "2023-01-08 00:00",
            "08/01/2023",
            "",
            None,
        ]
    )
    assert_parses(
        spark, parsing.iso_date, {"2024-02-29": date(2024, 2, 29), **invalid_cases}
    )


def test_integer_parsers_reject_non_integers_and_overflow(spark):
    invalid_cases = dict.fromkeys(["1.0", "S4", "1e2", " 1", "", None])
    assert_parses(
        spark,
        parsing.integer,
        {
            "007": 7,
            "+3": 3,
            "-2147483648": -(2**31),
            "2147483648": None,
            **invalid_cases,
        },
    )
    assert_parses(
        spark,
        parsing.long_integer,
        {"2147483648": 2**31, str(2**63): None, **invalid_cases},
    )


def test_decimal_parser_accepts_point_or_comma_but_rejects_thousands_separators(spark):
    valid_cases = {
        "12.5": 12.5,
        "12,5": 12.5,
        "-0,25": -0.25,
        "7": 7.0,
        "7.": 7.0,
        ",5": 0.5,
        "2,5e2": 250.0,
    }
    invalid_inputs = [
        "1 234,5",
        "1.234,5",
        "1.2.3",
        "-",
        ",",
        "n/d",
        "NaN",
        "Infinity",
        "1e999",
        "9" * 400,
        "1d",
        "",
        None,
    ]
    assert_parses(
        spark, parsing.decimal_number, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_non_empty_text_is_preserved(spark):
    assert_parses(
        spark,
        parsing.plain_text,
        {" Entreprises ": " Entreprises ", " ": " ", "": None, None: None},
    )
