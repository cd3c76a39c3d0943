"""Tests that large inputs increase task count rather than task size, with or without key skew."""

from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, configured, make_df
from thriftwatt.limits import (
    GATHERED_ROWS_PER_TASK_KEY,
    LARGE_INPUT_BYTES_KEY,
    ROWS_PER_TASK_KEY,
)
from thriftwatt.models.forecast import aggregate_weekly_points
from thriftwatt.models.normal import combine_weekly_feeds, rebuild_normals
from thriftwatt.operators import series, sobriety
from thriftwatt.operators.skew import gathered
from thriftwatt.storage import merged_table
from thriftwatt.streaming.weather import CurrentReadingsStream

ZONES = range(400)


@pytest.fixture
def narrow(spark):
    """Yield a session with two default shuffle partitions, each of which would hold half of the zones."""
    settings = {
        LARGE_INPUT_BYTES_KEY: 0,
        GATHERED_ROWS_PER_TASK_KEY: 50,
        ROWS_PER_TASK_KEY: 100,
        "spark.sql.shuffle.partitions": 2,
    }
    with configured(spark, settings):
        yield spark


@pytest.fixture(params=[0, 200], ids=["even", "crowded"])
def zones(request):
    """Return the zone ID of each input row, optionally repeating the first zone to create a hot key."""
    return [*ZONES, *[0] * request.param]


def assert_small_tasks(result, expected):
    rows = result.withColumn("task", F.spark_partition_id()).collect()
    assert_rows_equal([row[:-1] for row in rows], expected)
    assert max(Counter(row.task for row in rows).values()) <= 75


def test_forecast_weeks_are_aggregated_in_small_tasks(narrow, zones):
    schema = "zone_id bigint, categorie string, annee int, week int, valeur double, heating double"
    points = make_df(
        narrow, schema, [(zone, "Entreprises", 2023, 1, 5.0, 2.0) for zone in zones]
    )
    expected = [
        (zone, "Entreprises", 2023, 1, n_points, 5.0, 2.0)
        for zone, n_points in Counter(zones).items()
    ]
    assert_small_tasks(aggregate_weekly_points(points), expected)


def figure(zone, day=date(2023, 1, 8), actual=5.0):
    return zone, day, 1, "Entreprises", actual, 6.0, datetime(2024, 2, 1)


def test_change_bridge_input_is_deduplicated_in_small_tasks(narrow, zones):
    one_year_later = date(2024, 1, 7)
    latest_df = sobriety.get_latest_figures(
        make_df(
            narrow,
            "segment_weeks",
            [*map(figure, zones), figure(0, one_year_later, 4.0)],
        )
    )
    assert_small_tasks(
        latest_df.select("zone_id", "conso_tr"),
        [*((zone, 5.0) for zone in ZONES), (0, 4.0)],
    )
    assert_rows_equal(
        series.build_change_bridge(latest_df),
        [("Entreprises", one_year_later, 2000.0, 0.0, -1995.0, 0.0, -1.0, 4.0)],
    )


def test_normals_are_rebuilt_in_small_tasks(narrow, zones):
    actuals = [
        (zone, "Bretagne", 2023, 1, "Entreprises", 5.0, datetime(2024, 2, 1))
        for zone in zones
    ]
    weeks = combine_weekly_feeds(
        make_df(narrow, "regional_weeks", actuals),
        make_df(narrow, "segment_weeks", map(figure, zones)),
    )
    weather_df = make_df(
        narrow,
        "region string, annee int, week int, cold double",
        [("Bretagne", 2023, 1, 0.0)],
    )
    assert_small_tasks(
        rebuild_normals(weeks, weather_df).select("zone_id", "conso_tn"),
        [(zone, 6.0) for zone in ZONES],
    )


def test_missing_weeks_are_found_in_small_tasks(narrow, zones):
    df = make_df(
        narrow,
        "segment_weeks",
        [figure(zone, date(2023, 1, day)) for zone in zones for day in (8, 22)],
    )
    expected = [(zone, "Entreprises", date(2023, 1, 15), "absent") for zone in ZONES]
    assert_small_tasks(series.find_missing_weeks(df), expected)


def test_readings_batch_is_merged_in_small_tasks(narrow, zones, tmp_path):
    table = CurrentReadingsStream(narrow, str(tmp_path)).readings
    noon = datetime(2023, 1, 4, 12)
    readings = [(station, noon, noon, 2.0, "Bretagne") for station in zones]
    batch_df = make_df(narrow, CurrentReadingsStream._SCHEMA, readings)
    assert_small_tasks(table._combine(batch_df), set(readings))
    table.merge(batch_df)
    table.merge(batch_df)
    assert_rows_equal(table.read(), set(readings))


def make_readings_df(spark, stations):
    noon = datetime(2023, 1, 4, 12)
    return make_df(
        spark,
        CurrentReadingsStream._SCHEMA,
        [(station, noon, noon, 2.0, "Bretagne") for station in stations],
    )


def track_row_reads(df, accumulator):
    """Return the rows of `df` unchanged, counting them in `accumulator` each time they are read."""

    def count_rows(batches):
        for batch in batches:
            accumulator.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def track_stored_row_reads(table, monkeypatch):
    original_scan = table.stored.scan
    accumulator = table.stored.spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        table.stored,
        "scan",
        lambda folders: track_row_reads(original_scan(folders), accumulator),
    )
    return accumulator


def test_merge_counts_batch_once_and_reads_stored_rows_once(
    narrow, zones, tmp_path, monkeypatch
):
    table = CurrentReadingsStream(narrow, str(tmp_path)).readings
    table.merge(make_readings_df(narrow, ZONES))
    stored_rows_read = track_stored_row_reads(table, monkeypatch)
    batch_rows_read = narrow.sparkContext.accumulator(0)
    table.merge(track_row_reads(make_readings_df(narrow, zones), batch_rows_read))
    assert stored_rows_read.value == len(ZONES)
    # The batch is scanned once to count and once to merge; a hot key requires a third scan.
    assert batch_rows_read.value == len(zones) * (2 if len(zones) == len(ZONES) else 3)


def test_uncompacted_late_rows_are_merged_with_partition_in_one_scan(
    narrow, tmp_path, monkeypatch
):
    table = CurrentReadingsStream(narrow, str(tmp_path)).readings
    table.merge(make_readings_df(narrow, range(1000)))
    table.merge(make_readings_df(narrow, [0, 1000]))
    stored_rows_read = track_stored_row_reads(table, monkeypatch)
    assert_small_tasks(table.read(), make_readings_df(narrow, range(1001)))
    assert stored_rows_read.value == 1002
    table.settle()
    assert stored_rows_read.value == 2 * 1002


@pytest.mark.parametrize(
    ("method", "options"),
    [("merge", {}), ("merge", {"rows_by_part": {"2023-q1": 600}}), ("replace", {})],
)
def test_hot_key_is_pre_aggregated_before_repartitioning(
    narrow, tmp_path, monkeypatch, method, options
):
    table = CurrentReadingsStream(narrow, str(tmp_path)).readings
    deduplicated_df = make_readings_df(narrow, ZONES)
    captured_dfs = []

    def capture_and_repartition(df, *args, **kwargs):
        captured_dfs.extend([df, gathered(df, *args, **kwargs)])
        return captured_dfs[-1]

    monkeypatch.setattr(merged_table, "gathered", capture_and_repartition)
    getattr(table, method)(make_readings_df(narrow, [*ZONES, *[0] * 200]), **options)
    shuffle_input_df, shuffle_output_df = captured_dfs
    assert_rows_equal(shuffle_input_df, deduplicated_df)
    assert_small_tasks(shuffle_output_df, deduplicated_df)
    assert_rows_equal(table.read(), deduplicated_df)
