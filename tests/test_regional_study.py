"""Tests for the regional study's weather join and weekly aggregation."""

from datetime import UTC, date, datetime

import pytest

from tests.support import assert_rows_equal, configured, make_df
from thriftwatt.operators import regional, weather

RECEIVED_AT = datetime(2025, 1, 9)
RESULT = [
    ("Bretagne", 2024, 1, "Entreprises", 10.5, 6.0),
    ("Bretagne", 2024, 2, "Entreprises", None, None),
]


def make_regional_weeks_df(spark, *rows):
    return make_df(
        spark,
        "regional_weeks",
        [(1, *key, "Entreprises", 1.0, RECEIVED_AT) for key in rows],
    )


def readings(spark, *rows):
    return make_df(spark, "weather_obs", [(1, *row, None, RECEIVED_AT) for row in rows])


@pytest.mark.parametrize(
    ("iso", "temperatures"), [(False, [6.0, None]), (True, [4.0, 8.0])]
)
def test_late_december_week_depends_on_iso_or_calendar_year(spark, iso, temperatures):
    consumption_df = make_regional_weeks_df(
        spark, ("Bretagne", 2024, 1), ("Bretagne", 2025, 1)
    )
    readings_df = readings(
        spark, ("2024-01-02", "Bretagne", 4.0), ("2024-12-30", "Bretagne", 8.0)
    )
    report_df = regional.build_regional_report(
        consumption_df, readings_df, "Bretagne", ["Entreprises"], iso=iso
    )
    assert [
        row.temp_moy for row in report_df.orderBy("annee").collect()
    ] == temperatures


def test_null_weeks_do_not_match_unparseable_dates(spark):
    null_weeks_df = make_regional_weeks_df(
        spark, ("Bretagne", None, None), ("Bretagne", None, None)
    )
    report_df = regional.build_regional_report(
        null_weeks_df,
        readings(spark, ("nope", "Bretagne", 4.0)),
        "Bretagne",
        ["Entreprises"],
    )
    assert [row.temp_moy for row in report_df.collect()] == [None, None]


@pytest.mark.parametrize(
    ("kind", "moment"),
    [
        ("string", "2023-01-09T00:30:00+01:00"),
        ("date", date(2023, 1, 8)),
        ("timestamp_ntz", datetime(2023, 1, 8, 23, 30)),
        ("timestamp", datetime(2023, 1, 8, 23, 30, tzinfo=UTC)),
    ],
)
def test_weekly_means_support_arbitrary_column_names_and_time_types(
    spark, kind, moment
):
    rows = [(moment, 53, "Bretagne", text) for text in ("12,5", "7.5", "n/d")]
    raw_df = make_df(spark, f"a {kind}, b int, c string, d string", rows).toDF(
        "obs.time", "region", "`name`", "T (°C)"
    )
    with configured(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        weekly_df = weather.aggregate_by_week_label(
            weather.standardize_columns(raw_df, "obs.time", "`name`", "T (°C)"),
            iso=False,
        )
        assert_rows_equal(
            weekly_df.select("region", "annee", "week", "temp_moy"),
            [("Bretagne", 2023, 1, 10.0)],
        )
