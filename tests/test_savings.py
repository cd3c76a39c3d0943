"""Tests for the savings analyses, using examples small enough to verify by hand."""

from datetime import date, datetime, timedelta

import pytest

from tests.support import (
    LARGE_SCALE_CONF,
    assert_rows_equal,
    configured,
    make_df,
    write_tables,
)
from thriftwatt.operators import savings, series, zones
from thriftwatt.plans.savings import winter_peak_weeks

SEGMENT = "Entreprises"
FIRST_SUNDAY = date(2022, 12, 18)


def sunday(n_weeks):
    return FIRST_SUNDAY + timedelta(weeks=n_weeks)


def figures(spark, rows):
    """Build a consumption DataFrame from `(zone_id, date_fin, actual)` tuples, with normal consumption set to 10."""
    schema = "zone_id bigint, segment string, date_fin date, conso_tr double, conso_tn double"
    return make_df(
        spark,
        schema,
        [(zone_id, SEGMENT, day, float(actual), 10.0) for zone_id, day, actual in rows],
    )


def weekly(spark, *actuals):
    """Build one zone's consumption for consecutive weeks; `None` skips a week."""
    return figures(
        spark,
        [
            (1, sunday(n), actual)
            for n, actual in enumerate(actuals)
            if actual is not None
        ],
    )


def make_single_region_zones_df(spark, n_zones):
    return make_df(
        spark,
        "supply_zones",
        [(zone_id, "name", "Bretagne", 0, 0) for zone_id in range(1, n_zones + 1)],
    )


def test_streak_spans_new_year_but_ends_at_gap_or_zero_savings(spark):
    streaks = series.sober_streaks(weekly(spark, 9, 8, 9, 9, None, 7, 10, 9)).drop(
        "zone_id", "segment"
    )
    expected = [
        (sunday(0), sunday(3), 4, 5.0),
        (sunday(5), sunday(5), 1, 3.0),
        (sunday(7), sunday(7), 1, 1.0),
    ]
    assert_rows_equal(streaks, expected)


def test_rolling_ratio_does_not_extend_window_for_missing_weeks(spark):
    ratios = series.compute_rolling_ratio(weekly(spark, 20, 10, None, None, 6)).select(
        "date_fin", "n_weeks", "ratio"
    )
    assert_rows_equal(
        ratios, [(sunday(0), 1, 2.0), (sunday(1), 2, 1.5), (sunday(4), 2, 0.8)]
    )


def test_zone_that_stops_reporting_is_not_counted_as_savings(spark):
    df = figures(
        spark,
        [
            (1, sunday(0), 10),
            (1, sunday(52), 8),
            (2, sunday(0), 30),
            (3, sunday(52), 5),
        ],
    )
    assert_rows_equal(
        series.build_change_bridge(df),
        [(SEGMENT, sunday(52), 40.0, 5.0, -30.0, 0.0, -2.0, 13.0)],
    )


def test_outlier_week_is_not_detected_as_change_point(spark):
    change_points = series.detect_change_points(
        weekly(spark, *[10] * 14, 1000, *[10] * 15, *[7] * 20)
    )
    assert_rows_equal(
        change_points, [(1, SEGMENT, 50, sunday(30), (29 + 1.5) / 30, 0.7)]
    )


def test_change_point_is_earliest_for_constant_series_and_absent_for_short_series(
    spark,
):
    assert_rows_equal(
        series.detect_change_points(weekly(spark, *[9] * 40)).select("onset_date"),
        [(sunday(13),)],
    )
    assert series.detect_change_points(weekly(spark, *[9] * 25)).isEmpty()


def test_only_zones_present_in_both_years_are_compared(spark):
    rows = [
        (1, sunday(0), 8),
        (1, sunday(52), 6),
        (2, sunday(52), 99),
        (3, sunday(1), 99),
        (3, sunday(52), 99),
    ]
    assert_rows_equal(
        series.compare_year_over_year(figures(spark, rows)),
        [(SEGMENT, sunday(52), 1, 1, 6.0, 8.0, 0.75)],
    )


def test_data_entry_errors_are_classified_and_repaired(spark):
    errors = series.detect_data_entry_errors(
        weekly(spark, 9, 9, -8, 9, 9, 110, 9, 9, 0, 9, 9, 35, 9, 9, 20, 9)
    )
    expected = [
        (-8.0, "sign", 8.0),
        (110.0, "tenfold", 11.0),
        (0.0, "zero", 9.0),
        (35.0, "unexplained", 9.0),
    ]
    assert_rows_equal(errors.select("value", "fault", "repaired"), expected)


def test_week_is_prorated_across_months_by_day_count(spark):
    totals = savings.aggregate_by_region(
        figures(spark, [(1, date(2023, 1, 1), 3)]),
        make_single_region_zones_df(spark, 1),
    )
    months = savings.prorate_by_month(totals).select("month_start", "n_days", "saved")
    assert_rows_equal(months, [(date(2022, 12, 1), 6, 6.0), (date(2023, 1, 1), 1, 1.0)])


def test_rollup_distinguishes_unmatched_zone_from_subtotal(spark):
    report = savings.rollup(
        figures(spark, [(1, FIRST_SUNDAY, 7), (2, FIRST_SUNDAY, 11)]),
        make_single_region_zones_df(spark, 1),
    )
    subtotals = [(depth, None, 0.5, 2.0) for depth in (0, 1, 2)]
    expected = [(3, "Bretagne", 1.0, 3.0), (3, None, 0.0, -1.0), *subtotals]
    assert_rows_equal(
        report.select("depth", "region", "sober_share", "saved"), expected
    )


def test_ranking_breaks_ties_by_lowest_zone_id(spark):
    df = figures(
        spark, [(3, FIRST_SUNDAY, 5), (2, FIRST_SUNDAY, 12), (1, FIRST_SUNDAY, 12)]
    )
    ranked = zones.get_top_zones(df, make_single_region_zones_df(spark, 2), n_zones=2)
    assert_rows_equal(
        ranked.select("rank_no", "zone_id", "region", "saved"),
        [(1, 3, None, 5.0), (2, 1, "Bretagne", -2.0)],
    )


def test_concentration_counts_only_zones_with_positive_savings(spark):
    df = figures(
        spark,
        [
            (zone_id, FIRST_SUNDAY, 10 - saved)
            for zone_id, saved in enumerate([1, 5, 3, 1, 0, -9])
        ],
    )
    assert_rows_equal(
        zones.compute_concentration(df), [(SEGMENT, 2022, 4, 10.0, 1, 3, 0.35)]
    )


def test_tied_peers_have_same_percentile(spark):
    df = figures(
        spark,
        [
            (1, FIRST_SUNDAY, 12),
            (2, FIRST_SUNDAY, 9),
            (3, FIRST_SUNDAY, 9),
            (4, FIRST_SUNDAY, 5),
        ],
    )
    ranks = zones.compute_peer_ranks(df, make_single_region_zones_df(spark, 4)).select(
        "zone_id", "saving_rate", "percentile"
    )
    assert_rows_equal(
        ranks, [(1, -0.2, 0.125), (2, 0.1, 0.5), (3, 0.1, 0.5), (4, 0.5, 0.875)]
    )


@pytest.mark.parametrize(("settings", "n_zones"), [({}, 2), (LARGE_SCALE_CONF, 400)])
def test_extreme_rates_are_not_clipped_and_get_distinct_ranks(spark, settings, n_zones):
    df = figures(
        spark,
        [
            (1, FIRST_SUNDAY, 90),
            (2, FIRST_SUNDAY, 25),
            *((n, FIRST_SUNDAY, n / 100) for n in range(3, n_zones + 1)),
        ],
    )
    with configured(spark, settings):
        ranks = zones.compute_peer_ranks(
            df, make_single_region_zones_df(spark, n_zones)
        ).where("zone_id <= 2")
        assert_rows_equal(
            ranks.select("saving_rate", "percentile"),
            [(-8.0, 0.5 / n_zones), (-1.5, 1.5 / n_zones)],
        )


@pytest.mark.parametrize("n_zones", [3, 5000])
def test_top_zones_ranking_is_consistent_for_small_and_large_limits(spark, n_zones):
    df = figures(
        spark, [(1, FIRST_SUNDAY, 9), (2, FIRST_SUNDAY, 5), (3, FIRST_SUNDAY, 9)]
    )
    ranked = zones.get_top_zones(df, make_single_region_zones_df(spark, 3), n_zones)
    assert_rows_equal(ranked.select("rank_no", "zone_id"), [(1, 2), (2, 1), (3, 3)])


def test_persistence_compares_only_consecutive_winters(spark):
    first = date(2021, 11, 7)
    second = date(2023, 2, 5)
    third = date(2023, 12, 3)
    rows = [
        (1, first, 9),
        (1, second, 9),
        (2, first, 9),
        (2, second, 11),
        (3, first, 9),
        (3, third, 9),
    ]
    assert_rows_equal(
        zones.compute_persistence(figures(spark, rows), min_weeks=1),
        [(SEGMENT, 2022, 1, 1, 0, 0, 0.5)],
    )


def test_cold_spell_includes_all_overlapping_weeks(spark):
    spell = ("Bretagne", sunday(1), sunday(1) + timedelta(days=2), -3.0)
    spells = make_df(
        spark, "region string, first_day date, last_day date, temp_min double", [spell]
    )
    totals = savings.aggregate_by_region(
        weekly(spark, 99, 9, 15, 99), make_single_region_zones_df(spark, 1)
    )
    assert_rows_equal(
        savings.aggregate_by_cold_spell(totals, spells),
        [(*spell, SEGMENT, 2, 1, 24.0, 20.0, 1.2)],
    )


def test_gap_is_interpolated_from_last_record_of_previous_week(spark):
    rows = [
        (1, sunday(0) - timedelta(days=1), 99),
        (1, sunday(0), 6),
        (1, sunday(3), 12),
    ]
    filled_df = (
        series.fill_missing_weeks(figures(spark, rows))
        .orderBy("week_end")
        .select("conso_tr", "is_filled")
    )
    assert filled_df.collect() == [
        (6.0, False),
        (8.0, True),
        (10.0, True),
        (12.0, False),
    ]


def test_bulletin_resets_each_iso_year_and_winter_peak_includes_weather(spark):
    totals = savings.aggregate_by_region(
        weekly(spark, 9, 12, 7, 8), make_single_region_zones_df(spark, 1)
    )
    cold_week = [("Bretagne", sunday(1), -1.0, -6.0)]
    weather = make_df(
        spark,
        "region string, week_end date, temp_moy double, anomaly double",
        cold_week,
    )
    bulletin = savings.build_bulletin(totals, weather).select(
        "week_end", "four_week_rate", "saved_this_year", "temp_anomaly"
    )
    expected = [
        (0.1, 1.0, None),
        (-0.05, -1.0, -6.0),
        (2 / 30, 2.0, None),
        (0.1, 2.0, None),
    ]
    assert_rows_equal(bulletin, [(sunday(n), *row) for n, row in enumerate(expected)])
    peaks = savings.find_winter_peaks(
        series.repair_data_entry_errors(weekly(spark, 9, 12, 7, 8)),
        make_single_region_zones_df(spark, 1),
        weather,
    )
    assert_rows_equal(peaks, [("Bretagne", 2022, sunday(1), 12.0, 10.0, 1.2, -1.0, 0)])


def test_winter_peak_is_unaffected_by_tenfold_errors_and_off_by_one_dates(
    spark, tmp_path
):
    measures = [
        (7.0, 10.0),
        (9.0, 10.0),
        (70.0, 10.0),
        (8.0, 100.0),
        (7.0, 10.0),
        (6.0, 10.0),
    ]
    dated_measures = [(sunday(n), *pair) for n, pair in enumerate(measures)]
    dated_measures += [
        (sunday(4) + timedelta(days=offset), 7.0, 10.0) for offset in (-1, 1)
    ]
    rows = [
        (1, day, 1, SEGMENT, actual, normal, datetime(2023, 3, 1))
        for day, actual, normal in dated_measures
    ]
    tables = write_tables(
        tmp_path, segment_weeks=rows, supply_zones=[(1, "name", "Bretagne", 0, 0)]
    )
    assert_rows_equal(
        winter_peak_weeks(spark, tables),
        [("Bretagne", 2022, sunday(1), 9.0, 10.0, 0.9, None, 2)],
    )


def test_savings_per_customer_uses_latest_positive_count_as_of_record_date(spark):
    counts = [
        (SEGMENT, sunday(1), 10),
        (SEGMENT, sunday(1), 20),
        (SEGMENT, sunday(2), 0),
        (SEGMENT, sunday(3), 60),
    ]
    details = make_df(
        spark, "zone_details", [(1, 0, [*counts, ("Other", sunday(0), 5)])]
    )
    per_customer = savings.compute_savings_per_customer(
        weekly(spark, 0, 9, 9, 8), make_single_region_zones_df(spark, 1), details
    )
    assert_rows_equal(
        per_customer.drop("region", "segment"),
        [(2022, 3, 2, 40, 50.0), (2023, 1, 1, 60, 2000 / 60)],
    )


def test_hotspots_aggregate_zones_across_adjacent_cells(spark):
    sites = make_df(
        spark,
        "zone_id bigint, x_m int, y_m int",
        [(1, -1, 0), (2, 0, -1), (3, 500, 0), (4, 509, 9)],
    )
    df = figures(
        spark,
        [
            (1, FIRST_SUNDAY, 8),
            (2, FIRST_SUNDAY, 8),
            (3, FIRST_SUNDAY, 10),
            (4, FIRST_SUNDAY, 10),
        ],
    )
    expected = [
        (-1, 0, 1, 2, 0.2, 3**0.5),
        (0, -1, 1, 2, 0.2, 3**0.5),
        (50, 0, 2, 2, 0.0, -(3**0.5)),
    ]
    assert_rows_equal(
        zones.detect_hotspots(df, sites, cell_m=10).drop("annee"), expected
    )
