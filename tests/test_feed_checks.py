"""Tests for feed validation and cleaning, using examples small enough to verify by hand."""

from datetime import date, datetime

from tests.support import assert_rows_equal, make_df
from thriftwatt.operators import quality, regional, revisions, series, stations
from thriftwatt.sources.deliveries import Deliveries
from thriftwatt.sources.inference import detect_schema_drift

SUNDAY = date(2023, 1, 8)
SEGMENT = "Entreprises"


def january(day):
    return datetime(2023, 1, day)


def make_publications_df(spark, *rows):
    """Build one week's publications from `(zone_id, actual, day of January)` tuples, with normal consumption of 10."""
    full_rows = [
        (zone_id, SUNDAY, 1, SEGMENT, actual, 10.0, january(day))
        for zone_id, actual, day in rows
    ]
    return make_df(spark, "segment_weeks", full_rows)


def test_revision_history_adds_version_only_when_measures_change(spark):
    feed_df = make_publications_df(
        spark,
        (1, 9.0, 12),
        (1, 9.0, 13),
        (1, None, 14),
        (1, None, 15),
        (1, 8.0, 16),
        (1, 9.0, 16),
    )
    expected = [
        (1, 9.0, january(12), january(14), True, False),
        (2, None, january(14), january(16), False, True),
        (3, 9.0, january(16), None, True, True),
    ]
    assert_rows_equal(
        revisions.build_revision_history(feed_df).drop(
            "zone_id", "segment", "date_fin", "conso_tn"
        ),
        expected,
    )


def test_late_and_revised_records_can_reverse_first_estimate(spark):
    feed_df = make_publications_df(
        spark, (1, 7.0, 15), (1, 9.0, 20), (2, 14.0, 16), (2, 14.0, 16)
    )
    assert_rows_equal(
        revisions.compare_first_estimates(feed_df),
        [(SEGMENT, SUNDAY, 1, 3.0, 2, -3.0, True)],
    )
    assert_rows_equal(
        revisions.compute_publication_delays(feed_df),
        [(SEGMENT, date(2023, 1, 1), 2, 1, 1, 7.5, 7.99, 8)],
    )


def test_reconciliation_uses_latest_records_and_null_safe_equality(spark):
    segment_df = make_publications_df(
        spark, (1, 5.0, 12), (1, 6.0, 13), (2, None, 12), (3, None, 12), (4, None, 12)
    )
    values = [(1, 6.0), (2, None), (3, 1.0), (5, None)]
    regional_df = make_df(
        spark,
        "regional_weeks",
        [(zone, "R", 2023, 1, SEGMENT, v, january(12)) for zone, v in values],
    )
    mismatches_df = quality.find_feed_mismatches(segment_df, regional_df).select(
        "zone_id", "status"
    )
    assert_rows_equal(
        mismatches_df, [(3, "different"), (4, "segment_only"), (5, "regional_only")]
    )


def test_record_dated_one_day_early_is_not_reported_as_missing_week(spark):
    rows = [
        (1, date(2023, 1, day), 1, SEGMENT, actual, 1.0, january(30))
        for day, actual in [(7, 1.0), (22, None)]
    ]
    gaps_df = series.find_missing_weeks(make_df(spark, "segment_weeks", rows)).select(
        "week_end", "reason"
    )
    assert_rows_equal(
        gaps_df, [(date(2023, 1, 15), "absent"), (date(2023, 1, 22), "null_measure")]
    )


def test_station_audit_assigns_first_matching_status(spark):
    labels = [(1, "A"), (1, "a "), (2, "B"), (4, "A"), (5, "A")]
    readings_df = make_df(spark, "station_id bigint, region_name string", labels)
    registry_df = make_df(
        spark,
        "station_id bigint, region_name string",
        [(1, "A"), (2, "A"), (3, "A"), (4, None)],
    )
    audit_df = stations.audit_registry(
        readings_df,
        registry_df,
        make_df(spark, "study_regions", [("A", "1"), ("B", "2")]),
    )
    expected = [
        (1, "A", 2, 0, 1, "consistent"),
        (2, "A", 1, 1, 0, "conflicting"),
        (3, "A", 0, 0, 0, "silent"),
        (4, None, 1, 0, 0, "no_region"),
        (5, None, 1, 0, 0, "unregistered"),
    ]
    assert_rows_equal(audit_df, expected)


def test_cleaning_assigns_misspelt_and_misdated_rows_to_correct_week(spark):
    facts = [
        (1, "Bretagne", 2022, 52, SEGMENT, 99.0, january(5)),
        (1, "Bretagne", 2022, 52, SEGMENT, 1.0, january(6)),
        (1, "Bretagne", 2022, 52, SEGMENT, -1.0, january(7)),
        (2, "BRETAGNE ", 2023, 52, SEGMENT, 2.0, january(5)),
    ]
    readings = [
        ("2022-12-20", "bretagne", 2.0),
        ("2022-12-28", "Bretagne", 280.0),
        ("2023-01-04", "Bretagne", 6.0),
    ]
    cleaned_df = regional.build_cleaned_report(
        make_df(spark, "regional_weeks", facts),
        make_df(
            spark, "date_obs string, region_name string, temperature_c double", readings
        ),
        make_df(spark, "study_regions", [("Bretagne", "1")]),
    )
    assert_rows_equal(cleaned_df, [("Bretagne", SEGMENT, 2022, 52, 2, 3.0, 4.0, True)])


def test_schema_drift_flags_non_numeric_values_but_ignores_decimal_separators_and_empty_columns(
    spark,
):
    files = {
        1: "a;b 1,5;x",
        2: "a;b 2,5;x",
        3: "a,b 2.5,7",
        4: "a;b ;",
        5: "a;b n/d;x 1;x",
        6: "a;c 1;1",
    }
    lines = [
        (file_id, line_no, line)
        for file_id, text in files.items()
        for line_no, line in enumerate(text.split(), 1)
    ]
    drift_df = detect_schema_drift(
        Deliveries.in_archive(make_df(spark, "segment_csv", lines)),
        {"a": "double", "b": "string"},
    )
    expected = [
        (5, "a", "double", "string", 2, 1, "retyped"),
        (6, "b", "string", None, None, None, "missing"),
        (6, "c", None, "int", 1, 0, "unexpected"),
    ]
    assert_rows_equal(drift_df, expected)
