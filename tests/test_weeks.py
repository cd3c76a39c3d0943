"""Tests for week-ending dates, week labels and period partition labels."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from tests.support import evaluate_expression, make_df
from thriftwatt.functions import weeks

DAYS = [date(2019, 12, 20) + timedelta(days=n) for n in range(2200)]


def test_week_end_returns_sunday_on_or_after_date(spark):
    assert evaluate_expression(spark, weeks.week_end, DAYS, "date") == [
        day + timedelta(days=6 - day.weekday()) for day in DAYS
    ]


def test_iso_week_label_matches_isocalendar(spark):
    labels = evaluate_expression(
        spark, lambda day: F.struct(*weeks.week_label(day, iso=True)), DAYS, "date"
    )
    assert labels == [day.isocalendar()[:2] for day in DAYS]


def test_non_iso_week_label_pairs_calendar_year_with_iso_week(spark):
    days = [date(2021, 1, 1), date(2024, 1, 2), date(2024, 12, 30)]
    labels = evaluate_expression(
        spark, lambda day: F.struct(*weeks.week_label(day, iso=False)), days, "date"
    )
    assert labels == [(2021, 53), (2024, 1), (2024, 1)]


def test_heating_season_spans_october_to_march(spark):
    days = [
        date(2022, 9, 30),
        date(2022, 10, 1),
        date(2023, 3, 31),
        date(2023, 4, 1),
        None,
    ]
    assert evaluate_expression(spark, weeks.heating_season, days, "date") == [
        None,
        2022,
        2022,
        None,
        None,
    ]


def test_quarter_label_maps_out_of_range_and_null_dates_to_other(spark):
    days = [date(2023, 3, 31), date(2023, 4, 1), date(23, 1, 1), date(9999, 1, 1), None]
    assert evaluate_expression(spark, weeks.quarter_label, days, "date") == [
        "2023-q1",
        "2023-q2",
        "other",
        "other",
        "other",
    ]


def test_week_block_label_clamps_week_numbers_to_four_blocks(spark):
    df = make_df(
        spark,
        "annee int, week int",
        [(2023, -5), (2023, 13), (2023, 14), (2023, 2**31 - 1), (23, 1)],
    )
    labels = [
        row[0] for row in df.select(weeks.week_block_label("annee", "week")).collect()
    ]
    assert labels == ["2023-q1", "2023-q1", "2023-q2", "2023-q4", "other"]
