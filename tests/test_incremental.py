"""Tests for incremental loads with late, duplicate and interrupted batches."""

import os
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    make_df,
    stopping_at,
    write_files,
)
from thriftwatt.jobs.incremental import RegionalStore, SegmentStore, WeeklyWeatherStore
from thriftwatt.jobs.screening import ACCEPTED, QUARANTINE
from thriftwatt.plans.quality import (
    harmonize_region_labels,
    validate_segment_weeks,
    validate_weather_obs,
)
from thriftwatt.sources.tables import read_table
from thriftwatt.storage.stored_table import StoredTable

SUNDAY = date(2021, 12, 19)
FEED = [
    (1, SUNDAY, 50, "Entreprises", 9.0, 9.0, datetime(2021, 12, 23)),
    (2, SUNDAY, 50, "Entreprises", 5.0, 9.0, datetime(2021, 12, 23)),
    (3, None, 50, "Entreprises", 1.0, 1.0, datetime(2021, 12, 23)),
    (3, None, 50, "Entreprises", 1.0, 1.0, datetime(2021, 12, 23)),
    (1, SUNDAY, 50, "Entreprises", None, 9.0, datetime(2022, 1, 6)),
    (4, SUNDAY, 50, None, 1.0, 1.0, datetime(2022, 1, 6)),
]
HEADER = "region;Code zone;annee;week;categorie;valeur\n"


def merge_segments(spark, path, rows):
    store = SegmentStore(spark, str(path))
    store.merge(make_df(spark, "segment_weeks", rows))
    return store


def assert_store_matches_feed(store):
    assert_rows_equal(
        store.figures.read().select("zone_id", "conso_lissee_tr_ref"),
        [(1, None), (2, 5.0)],
    )
    assert_rows_equal(store.quarantine.read().select("zone_id"), [(3,), (3,), (4,)])


def test_segment_merge_is_order_independent_and_idempotent(spark, tmp_path):
    merge_segments(spark, tmp_path, FEED[4:])
    version = merge_segments(spark, tmp_path, FEED[:4]).figures.stored.version
    store = merge_segments(spark, tmp_path, FEED)
    assert store.figures.stored.version == version
    assert_store_matches_feed(store)


@pytest.mark.parametrize("stop", ["quarantine/versions", "figures/versions"])
def test_batch_is_merged_exactly_once_after_interruption(spark, tmp_path, stop):
    merge_segments(spark, tmp_path, FEED[4:])
    with stopping_at(stop):
        merge_segments(spark, tmp_path, FEED[:4])
    assert_store_matches_feed(merge_segments(spark, tmp_path, FEED))


@pytest.mark.parametrize("step", [1, -1])
def test_batches_for_same_year_are_merged_regardless_of_size_or_order(
    spark, tmp_path, step
):
    def make_row(zone_id, actual, normal=9.0, day=SUNDAY):
        return zone_id, day, 50, "Entreprises", actual, normal, datetime(2021, 12, 23)

    batches = [
        [make_row(1, None, 2.0), make_row(7, 1.0, day=None)],
        [make_row(1, 2.0, None), make_row(7, 1.0, day=None)],
        [make_row(2, 3.0)],
        [make_row(3, 4.0), make_row(4, 5.0), make_row(8, 1.0, day=None)],
    ]
    for rows in batches[::step]:
        store = merge_segments(spark, tmp_path, rows)
    versions = store.figures.stored.version, store.quarantine.version
    merge_segments(spark, tmp_path, batches[0][::-1])
    assert (store.figures.stored.version, store.quarantine.version) == versions
    assert_rows_equal(
        store.figures.read().select("zone_id", "conso_lissee_tr_ref"),
        [(1, 2.0), (2, 3.0), (3, 4.0), (4, 5.0)],
    )
    assert_rows_equal(store.quarantine.read().select("zone_id"), [(7,), (8,)])


def test_year_with_new_rows_is_merged_again(spark, tmp_path):
    merge_segments(spark, tmp_path, FEED[::2])
    assert_store_matches_feed(merge_segments(spark, tmp_path, FEED))


def test_interrupted_merge_leaves_store_readable_and_resumes_from_unfinished_year(
    spark, tmp_path, log
):
    with stopping_at("figures/versions/00000002"):
        merge_segments(spark, tmp_path, FEED)
    partial_df = SegmentStore(spark, str(tmp_path)).figures.read()
    assert_rows_equal(
        partial_df.select("zone_id", "conso_lissee_tr_ref"), [(1, 9.0), (2, 5.0)]
    )
    assert_store_matches_feed(merge_segments(spark, tmp_path, FEED))
    assert log.text.count("Merged the year 2021") == 1


@pytest.mark.parametrize(
    "stop", ["quarantine/versions", "figures/versions", "ledger/versions"]
)
def test_regional_files_are_merged_exactly_once_after_interruption(
    spark, tmp_path, stop
):
    input_dir = write_files(
        tmp_path / "inbox",
        {"[late] 20.csv": f"{HEADER}new;1;2023;1;E;1\nnew;;2023;1;E;1\n"},
    )
    store = RegionalStore(spark, str(tmp_path / "store"))
    with stopping_at(stop):
        store.merge_new_files(input_dir)
    write_files(
        tmp_path / "inbox",
        {
            "3.csv": f"{HEADER}old;1;2023;1;E;9\nold;2;2023;1;E;\n",
            "30.csv": "Indisponible",
        },
    )
    assert store.merge_new_files(input_dir, files_per_batch=2) == 3
    assert store.merge_new_files(input_dir) == 0
    assert_rows_equal(
        store.figures.read().select("zone_id", "region", "valeur"),
        [(1, "new", 1.0), (2, "old", None)],
    )
    assert_rows_equal(
        store.ledger.read().select("file_id", "status"),
        [(3, "merged"), (20, "merged"), (30, "skipped")],
    )
    assert_rows_equal(
        store.quarantine.read().select("file_id", "zone_id"), [(20, None)]
    )


def write_readings(path, *temperatures, received=(datetime(2023, 12, 27),)):
    path.parent.mkdir(exist_ok=True)
    rows = [
        (1, "2023-12-27", "Bretagne", temp_c, None, received_at)
        for temp_c in temperatures
        for received_at in received
    ]
    pq.write_table(make_arrow_table("weather_obs", rows), path)


def test_refresh_resumes_partially_processed_file_without_double_counting(
    spark, tmp_path
):
    feed_dir = tmp_path / "feed"
    store = WeeklyWeatherStore(spark, str(tmp_path / "store"))
    cutoff = datetime(2024, 1, 1)
    write_readings(
        feed_dir / "1.parquet", 2.0, received=[datetime(2023, 12, 27), cutoff, cutoff]
    )
    store.refresh(str(feed_dir), received_before=cutoff)
    assert_rows_equal(store.read().select("n_obs"), [(1,)])
    with stopping_at("store/versions"):
        store.refresh(str(feed_dir))
    for received_before in (datetime.max, cutoff, datetime.max):
        store.refresh(str(feed_dir), received_before)
    assert_rows_equal(store.read().select("n_obs"), [(3,)])


def test_refresh_reads_only_new_files_regardless_of_reading_age(spark, tmp_path):
    feed_dir = tmp_path / "feed"
    store = WeeklyWeatherStore(spark, str(tmp_path / "store"))
    write_readings(feed_dir / "1.parquet", 0.0)
    store.refresh(str(feed_dir))
    # Corrupt the file but preserve its size and mtime, so any attempt to reread it fails.
    original_stat = (feed_dir / "1.parquet").stat()
    (feed_dir / "1.parquet").write_bytes(bytes(original_stat.st_size))
    os.utime(
        feed_dir / "1.parquet",
        ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns),
    )
    write_readings(feed_dir / "0.parquet", 10.0)
    write_readings(feed_dir / "[2].parquet", 5.0, received=[datetime(2020, 1, 1)])
    store.refresh(str(feed_dir), files_per_batch=1)
    assert_rows_equal(store.read().select("n_obs", "temp_moy"), [(3, 5.0)])


def test_modified_or_deleted_file_triggers_rebuild(spark, tmp_path):
    feed_dir = tmp_path / "feed"
    store = WeeklyWeatherStore(spark, str(tmp_path / "store"))
    write_readings(feed_dir / "1.parquet", 0.0)
    write_readings(feed_dir / "2.parquet", 2.0)
    store.refresh(str(feed_dir))
    write_readings(feed_dir / "1.parquet", 0.0, 10.0)
    store.refresh(str(feed_dir))
    assert_rows_equal(store.read().select("n_obs", "temp_moy"), [(3, 4.0)])
    (feed_dir / "1.parquet").unlink()
    store.refresh(str(feed_dir))
    assert_rows_equal(store.read().select("n_obs", "temp_moy"), [(1, 2.0)])


@pytest.mark.parametrize(
    ("validate", "feed"),
    [(validate_segment_weeks, "segment_weeks"), (validate_weather_obs, "weather_obs")],
)
def test_validation_rerun_overwrites_output_with_latest_input(
    spark, small_tables, awkward_tables, tmp_path, validate, feed
):
    for tables in (small_tables, awkward_tables):
        validate(spark, tables, output_dir=str(tmp_path))
    output_table = StoredTable(spark, str(tmp_path))
    input_df = read_table(spark, awkward_tables, feed)
    assert_rows_equal(output_table.read().select(input_df.columns), input_df)
    assert output_table.read([ACCEPTED]).where("reason IS NOT NULL").isEmpty()
    assert output_table.read([QUARANTINE]).where("reason IS NULL").isEmpty()


def test_harmonized_feeds_preserve_all_rows_and_original_labels(
    spark, awkward_tables, tmp_path
):
    harmonize_region_labels(spark, awkward_tables, output_dir=str(tmp_path))
    stored_df = StoredTable(spark, str(tmp_path / "regional_weeks")).read()
    assert_rows_equal(
        stored_df.drop("matched_region"),
        read_table(spark, awkward_tables, "regional_weeks"),
    )
    matches = dict(stored_df.select("region", "matched_region").distinct().collect())
    assert (
        matches["cote d aubreve"] == "Côte-d'Aubrève"
        and matches["Haut-Bas"] == "Haut-Bas"
    )
    assert matches["HAUT BAS"] is None and matches["?"] is None
