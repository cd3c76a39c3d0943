"""Tests for the weather analyses, using examples small enough to verify by hand."""

from datetime import date, datetime

import pytest

from tests.support import assert_rows_equal, configured, make_df
from thriftwatt.limits import LARGE_INPUT_BYTES_KEY
from thriftwatt.operators import stations, weather


def readings(spark, *rows):
    """Build a DataFrame of one region's readings from `(station_id, date_obs, temperature)` tuples."""
    received_at = datetime(2025, 1, 9)
    return make_df(
        spark,
        "weather_obs",
        [
            (station, observed_at, "R", float(t), None, received_at)
            for station, observed_at, t in rows
        ],
    )


def make_january_temperatures(spark, *temperatures):
    """Build daily temperatures starting on Monday 2 January 2023; `None` skips a day."""
    days = [
        (1, f"2023-01-{day:02}", t)
        for day, t in enumerate(temperatures, start=2)
        if t is not None
    ]
    return weather.aggregate_by_day(readings(spark, *days))


def test_warm_and_missing_days_add_no_degree_days(spark):
    assert_rows_equal(
        weather.degree_days(make_january_temperatures(spark, 10, 25, None, 17.5)),
        [("R", 2023, 1, 3, 8.5)],
    )


def test_cold_spell_ends_on_missing_day_or_threshold_temperature(spark):
    spells = weather.cold_spells(
        make_january_temperatures(spark, 1, -2, 4.9, 5, 0, 0, None, 0)
    )
    assert_rows_equal(spells, [("R", date(2023, 1, 2), date(2023, 1, 4), 3, -2.0)])


def test_gaps_are_filled_by_linear_interpolation(spark):
    weeks = weather.aggregate_by_week_end(
        readings(spark, (1, "2022-12-20", 3), (1, "2023-01-15", 9))
    )
    expected = [(3.0, False), (5.0, True), (7.0, True), (9.0, False)]
    assert (
        weather.fill_gaps(weeks)
        .orderBy("week_end")
        .select("temp_moy", "is_filled")
        .collect()
        == expected
    )


def test_week_is_excluded_from_its_own_temperature_normal(spark):
    df = readings(
        spark,
        (1, "2021-02-03", 1),
        (1, "2022-02-02", 3),
        (1, "2023-02-01", 8),
        (1, "2023-07-01", 20),
    )
    anomalies = weather.with_temperature_anomaly(
        weather.aggregate_by_week_end(df)
    ).select("temp_moy", "temp_normal", "anomaly")
    assert_rows_equal(
        anomalies,
        [(1.0, 5.5, -4.5), (3.0, 4.5, -1.5), (8.0, 2.0, 6.0), (20.0, None, None)],
    )


def test_year_end_audit_reports_both_labels_when_calendar_and_iso_years_differ(spark):
    days = weather.aggregate_by_day(
        readings(
            spark, (1, "2024-01-02", 4), (1, "2024-12-30", 8), (1, "2024-06-01", 20)
        )
    )
    assert_rows_equal(
        weather.audit_year_end_weeks(days),
        [("R", 2024, 1, 2, 6.0, 1, 4.0), ("R", 2025, 1, 0, None, 1, 8.0)],
    )


def test_stations_are_weighted_equally_regardless_of_reading_count(spark):
    df = readings(
        spark, *[(1, "2023-01-02", 10)] * 8, (1, "2023-01-03", 20), (2, "2023-01-02", 5)
    )
    assert_rows_equal(
        stations.compute_balanced_weekly_means(stations.station_days(df)),
        [("R", 2023, 1, 2, 10.0, 10.5, 0.9)],
    )


@pytest.mark.parametrize(
    "settings", [{}, {LARGE_INPUT_BYTES_KEY: 0}], ids=["small", "large"]
)
def test_station_days_preserves_duplicates_null_stations_and_iso_week_across_new_year(
    spark, settings
):
    # These readings, including their invalid values, are synthetic.
    monday = (1, "2024-12-30", "R", 2.0)
    sunday = (1, "2025-01-06T00:30:00+01:00", "R", 9.0)
    valid_rows = [
        monday,
        monday,
        (1, "2024-12-30 10:00:00", "R", 5.0),
        sunday,
        (1, "2025-01-06", "R", 0.0),
    ]
    invalid_rows = [
        (1, None, "R", 1.0),
        (1, "", "R", 1.0),
        (1, "2025-01-02", None, 1.0),
        (2, "2025-01-02", "R", None),
    ]
    schema = (
        "station_id bigint, date_obs string, region_name string, temperature_c double"
    )
    df = make_df(
        spark,
        schema,
        [
            *valid_rows,
            *invalid_rows,
            (None, "2025-01-01", "R", -4.0),
            (3, "2025-01-02", "R", -99.9),
        ],
    )
    with configured(spark, settings):
        days = stations.station_days(df)
        for rows in (invalid_rows, []):
            assert (
                stations.compute_balanced_weekly_means(
                    stations.station_days(make_df(spark, schema, rows))
                ).collect()
                == []
            )
    expected = [
        (1, "R", date(2024, 12, 30), 3, 3.0, 2025, 1),
        (None, "R", date(2025, 1, 1), 1, -4.0, 2025, 1),
        (1, "R", date(2025, 1, 5), 1, 9.0, 2025, 1),
        (1, "R", date(2025, 1, 6), 1, 0.0, 2025, 2),
    ]
    assert_rows_equal(days, expected)
    expected_weeks = [
        ("R", 2025, 1, 2, 1.0, 2.8, 0.8),
        ("R", 2025, 2, 1, 0.0, 0.0, 1.0),
    ]
    assert_rows_equal(stations.compute_balanced_weekly_means(days), expected_weeks)
    assert_rows_equal(
        stations.compute_balanced_weekly_means(days.drop("annee", "week")),
        expected_weeks,
    )


def test_gap_of_exactly_two_days_is_not_an_outage(spark):
    timestamps = [
        "2023-01-01",
        "2023-01-03T01:00:00+01:00",
        "2023-01-03T00:00:00Z",
        "2023-01-05 00:30:00",
    ]
    outages = stations.detect_outages(
        readings(spark, *((1, timestamp, 5) for timestamp in timestamps))
    )
    assert_rows_equal(
        outages, [(1, datetime(2023, 1, 3), datetime(2023, 1, 5, 0, 30), 48.5)]
    )


def test_outliers_are_detected_only_on_days_with_enough_readings(spark):
    eligible_rows = [(1, "2023-01-02", t) for t in (-99.9, -99.9, 6.1, 6.1, 16.1, 16.2)]
    outliers = stations.detect_outliers(
        readings(spark, *eligible_rows, (1, "2023-01-03", 0), (1, "2023-01-03", 280))
    )
    assert_rows_equal(
        outliers.select("temperature_c", "day_median"),
        [(-99.9, 6.1), (-99.9, 6.1), (16.2, 6.1)],
    )


def test_lapse_rate_is_not_biased_by_station_reporting_periods(spark):
    df = readings(
        spark,
        (1, "2023-01-02", 5),
        (2, "2023-01-02", -1),
        (1, "2023-07-01", 25),
        (1, "2023-07-02", 25),
    )
    altitudes = make_df(spark, "station_id bigint, altitude_m int", [(1, 0), (2, 1000)])
    assert_rows_equal(
        stations.estimate_lapse_rates(stations.station_days(df), altitudes),
        [("R", 1, -0.6)],
    )


def test_local_temperature_falls_back_to_region_without_valid_station_readings(spark):
    readings_df = readings(
        spark,
        (1, "2023-01-02", 3),
        (2, "2023-01-02", 9),
        (1, "2023-01-09", -99.9),
        (2, "2023-01-09", 7),
    )
    weeks = make_df(
        spark,
        "zone_id bigint, week_end date",
        [(5, date(2023, 1, day)) for day in (8, 15, 22)],
    )
    sites = make_df(
        spark, "zone_id bigint, station_id bigint, region string", [(5, 1, "R")]
    )
    local_temperatures = (
        stations.with_local_temperature(weeks, sites, readings_df)
        .orderBy("week_end")
        .select("temp_local", "source")
    )
    assert local_temperatures.collect() == [
        (3.0, "station"),
        (7.0, "region"),
        (None, None),
    ]
