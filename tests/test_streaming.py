"""Tests for streaming jobs: state between batches, failure recovery and out-of-order data."""

import uuid
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    configured,
    stopping_at,
    write_files,
)
from thriftwatt.errors import SettingError
from thriftwatt.limits import (
    MAX_BATCH_BYTES_KEY,
    LARGE_INPUT_BYTES_KEY,
    ROWS_PER_TASK_KEY,
)
from thriftwatt.plans import streams, streams_sql
from thriftwatt.sources.tables import stream_table
from thriftwatt.streaming.consumption import NationalTotalsStream, SoberWeeksStream
from thriftwatt.streaming.regional import RegionalWeatherStream
from thriftwatt.streaming.running import wait_for
from thriftwatt.streaming.weather import (
    CurrentReadingsStream,
    WeatherFilesStream,
    WeeklyWeatherStream,
)

SUNDAY = date(2023, 1, 8)
EARLY = datetime(2023, 1, 12)
LATE = datetime(2023, 6, 1)


class StreamInputDir:
    """Input directory for one table's streaming file source."""

    def __init__(self, spark, base_dir, table):
        self._spark = spark
        self._folder = base_dir / table
        self._table = table
        self._folder.mkdir()

    def receive(self, *rows):
        """Write the rows, if any, to one Parquet file and return a streaming DataFrame over the directory."""
        if rows:
            pq.write_table(
                make_arrow_table(self._table, rows), self._folder / ".incomplete"
            )
            (self._folder / ".incomplete").rename(
                self._folder / f"{uuid.uuid4()}.parquet"
            )
        return stream_table(self._spark, str(self._folder), self._table)


def make_segment_row(zone_id, actual, published=EARLY):
    return zone_id, SUNDAY, 1, "Entreprises", actual, 10.0, published


def make_weather_row(observed_at, temperature, received_at=EARLY):
    return 1, observed_at, "Bretagne", temperature, None, received_at


@pytest.mark.parametrize(
    ("kind", "tables"),
    [
        (SoberWeeksStream, ["segment_weeks"]),
        (NationalTotalsStream, ["segment_weeks"]),
        (WeeklyWeatherStream, ["weather_obs"]),
        (CurrentReadingsStream, ["weather_obs"]),
        (RegionalWeatherStream, ["regional_weeks", "weather_obs"]),
    ],
)
def test_job_output_is_readable_before_any_input_arrives(spark, tmp_path, kind, tables):
    job = kind(spark, str(tmp_path / "job"))
    wait_for(
        job.start(
            *(StreamInputDir(spark, tmp_path, table).receive() for table in tables)
        )
    )
    assert job.read().collect() == []


def test_running_stream_emits_rows_incrementally(spark, tmp_path):
    source = StreamInputDir(spark, tmp_path, "segment_weeks")
    job = SoberWeeksStream(spark, str(tmp_path / "job"))
    (query,) = job.start(
        source.receive(make_segment_row(1, 5.0), make_segment_row(2, 10.0)),
        every="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        assert_rows_equal(job.read().select("zone_id"), [(1,)])
        source.receive(make_segment_row(1, 5.0), make_segment_row(1, 20.0, LATE))
        query.processAllAvailable()
        assert_rows_equal(job.read().select("zone_id"), [(1,), (1,)])
    finally:
        query.stop()


@pytest.mark.parametrize("stop", ["figures/versions", "totals/versions"])
def test_totals_apply_newer_revision_and_ignore_stale_revision(spark, tmp_path, stop):
    source = StreamInputDir(spark, tmp_path, "segment_weeks")
    job = NationalTotalsStream(spark, str(tmp_path / "job"))
    wait_for(
        job.start(
            source.receive(make_segment_row(1, 1e300), make_segment_row(2, 12.0, LATE))
        )
    )
    assert_rows_equal(job.read().select("n_zones", "n_sober"), [(2, 0)])
    with stopping_at(stop):
        wait_for(
            job.start(
                source.receive(make_segment_row(1, 7.0, LATE), make_segment_row(2, 1.0))
            )
        )
    wait_for(job.start(source.receive()))
    assert_rows_equal(job.read(), [("Entreprises", SUNDAY, 2, 1, 19.0, 20.0, LATE)])


def test_late_revision_preserves_totals_for_other_weeks_in_quarter(spark, tmp_path):
    source = StreamInputDir(spark, tmp_path, "segment_weeks")
    job = NationalTotalsStream(spark, str(tmp_path / "job"))
    previous_week = date(2023, 1, 1)
    next_week = date(2023, 1, 15)
    wait_for(
        job.start(
            source.receive(
                *(
                    (1, day, *make_segment_row(1, 5.0)[2:])
                    for day in (previous_week, SUNDAY, next_week)
                )
            )
        )
    )
    wait_for(job.start(source.receive(make_segment_row(1, 7.0, LATE))))
    wait_for(job.start(source.receive(make_segment_row(1, None, LATE))))
    assert_rows_equal(
        job.read().select("date_fin", "conso_tr"),
        [(previous_week, 5.0), (SUNDAY, 7.0), (next_week, 5.0)],
    )


def test_replayed_batch_is_not_double_counted_in_weekly_sums(spark, tmp_path):
    source = StreamInputDir(spark, tmp_path, "weather_obs")
    job = WeeklyWeatherStream(spark, str(tmp_path / "job"))
    wait_for(job.start(source.receive(make_weather_row("2023-01-04", 2.0))))
    wait_for(job.start(source.receive(make_weather_row("2023-01-05", 6.0, LATE))))
    # Simulate a crash after the second batch is written but before Spark commits it to the checkpoint.
    for commit_file in ("1", ".1.crc"):
        (tmp_path / "job/checkpoint/commits" / commit_file).unlink()
    (query,) = job.start(source.receive())
    wait_for([query])
    assert [batch["numInputRows"] for batch in query.recentProgress] == [1]
    assert_rows_equal(job.read(), [("Bretagne", 2023, 1, 2, 4.0, LATE)])


def test_stream_with_existing_output_fails_to_start_without_checkpoint(spark, tmp_path):
    (tmp_path / "job/weeks").mkdir(parents=True)
    with pytest.raises(SettingError, match="no checkpoint"):
        WeeklyWeatherStream(spark, str(tmp_path / "job")).start(
            StreamInputDir(spark, tmp_path, "weather_obs").receive()
        )


def test_keeps_latest_reading_per_timestamp_and_quarantines_invalid_dates_once(
    spark, tmp_path
):
    source = StreamInputDir(spark, tmp_path, "weather_obs")
    job = CurrentReadingsStream(spark, str(tmp_path / "job"))
    with stopping_at("readings/versions"):
        wait_for(
            job.start(
                source.receive(
                    make_weather_row("2023-01-01T00:00:00+01:00", None, LATE),
                    make_weather_row("inconnue", 1.0),
                )
            )
        )
    wait_for(job.start(source.receive()))
    wait_for(job.start(source.receive(make_weather_row("2022-12-31 23:00:00", 3.0))))
    assert_rows_equal(
        job.read(), [(1, datetime(2022, 12, 31, 23), "Bretagne", None, LATE)]
    )
    assert_rows_equal(job.quarantine.read(), [make_weather_row("inconnue", 1.0)])


@pytest.mark.parametrize(
    "settings",
    [{}, {LARGE_INPUT_BYTES_KEY: 0, ROWS_PER_TASK_KEY: 10}],
    ids=["small", "crowded"],
)
def test_merge_handles_null_keys_duplicates_and_batch_without_timestamps(
    spark, tmp_path, settings
):
    # These readings, including their invalid dates, are synthetic.
    null_key_row = (None, "2023-01-04", None, None, None, EARLY)
    missing_timestamp_rows = [
        make_weather_row(None, 1.0),
        make_weather_row("", 1.0),
    ] * 2
    first_batch = [null_key_row] * 30 + [
        make_weather_row("2023-01-04", 2.0),
        make_weather_row("0023-01-04", 3.0),
    ]
    source = StreamInputDir(spark, tmp_path, "weather_obs")
    job = CurrentReadingsStream(spark, str(tmp_path / "job"))
    with configured(spark, settings):
        for batch in (
            first_batch,
            missing_timestamp_rows,
            [
                null_key_row,
                *[make_weather_row("2023-01-04T00:00:00Z", None, LATE)] * 30,
            ],
        ):
            wait_for(job.start(source.receive(*batch)))
    day = datetime(2023, 1, 4)
    mistyped_day = datetime(23, 1, 4)
    expected = [
        (None, day, None, None, EARLY),
        (1, day, "Bretagne", None, LATE),
        (1, mistyped_day, "Bretagne", 3.0, EARLY),
    ]
    assert_rows_equal(job.read(), expected)
    assert_rows_equal(job.quarantine.read(), missing_timestamp_rows)


def test_late_weather_updates_existing_output_rows(spark, tmp_path):
    fact_source = StreamInputDir(spark, tmp_path, "regional_weeks")
    weather_source = StreamInputDir(spark, tmp_path, "weather_obs")
    job = RegionalWeatherStream(spark, str(tmp_path / "job"))
    fact = (1, "Bretagne", 2023, 1, "Entreprises", 9.0, EARLY)

    def run_and_get_temperatures(new_facts, new_readings):
        wait_for(
            job.start(
                fact_source.receive(*new_facts), weather_source.receive(*new_readings)
            )
        )
        return [row.temp_moy for row in job.read().collect()]

    assert run_and_get_temperatures([fact], []) == [None]
    assert run_and_get_temperatures([], [make_weather_row("2023-01-04", 2.0)]) == [2.0]
    with stopping_at("weeks/versions"):
        run_and_get_temperatures([fact], [make_weather_row("2023-01-05", 6.0, LATE)])
    assert not spark.streams.active
    assert run_and_get_temperatures([], []) == [4.0, 4.0]


def test_each_file_is_loaded_once_and_invalid_file_does_not_stop_stream(
    spark, tmp_path, log
):
    header = "Date;region (name);Température (°C)"
    job = WeatherFilesStream(spark, str(tmp_path / "job"))
    initial_files = {
        "météo {1}.csv": f"{header}\n2023-01-04;A;1,5",
        "2.csv": "Indisponible\n!",
    }
    input_dir = write_files(tmp_path / "inbox", initial_files)
    wait_for(job.start(input_dir, files_per_batch=1))
    write_files(
        tmp_path / "inbox", {"3.csv": f"{header.replace(';', ',')}\n2023-01-05,B,2.5"}
    )
    with stopping_at("readings/versions"):
        wait_for(job.start(input_dir))
    wait_for(job.start(input_dir))
    assert_rows_equal(
        job.read(),
        [(1, datetime(2023, 1, 4), "A", 1.5), (3, datetime(2023, 1, 5), "B", 2.5)],
    )
    assert log.text.count("2.csv: no column") == 1


def test_stream_records_all_skipped_files(spark, tmp_path):
    job = WeatherFilesStream(spark, str(tmp_path / "job"))
    wait_for(
        job.start(
            write_files(
                tmp_path / "inbox",
                {f"{file_id}.csv": "Indisponible" for file_id in range(150)},
            )
        )
    )
    assert_rows_equal(
        job.skipped.read().select("file_id"), [(file_id,) for file_id in range(150)]
    )


@pytest.mark.parametrize(
    ("kind", "table", "row"),
    [
        (CurrentReadingsStream, "weather_obs", make_weather_row("2023-01-04", 2.0)),
        (NationalTotalsStream, "segment_weeks", make_segment_row(1, 5.0)),
    ],
)
def test_batch_is_limited_by_bytes_and_read_once(spark, tmp_path, kind, table, row):
    source = StreamInputDir(spark, tmp_path, table)
    source.receive(row, row)
    with configured(spark, {MAX_BATCH_BYTES_KEY: 1}):
        (query,) = kind(spark, str(tmp_path / "job")).start(source.receive(row, row))
    wait_for([query])
    assert [batch["numInputRows"] for batch in query.recentProgress] == [2, 2]


@pytest.mark.parametrize("n_files", [1, 5])
def test_each_replay_run_receives_rows_regardless_of_file_count(
    spark, tmp_path, monkeypatch, n_files
):
    rows = [
        make_weather_row("2023-01-04", float(day), datetime(2023, 1, day))
        for day in range(5, 20)
    ]
    (tmp_path / "weather_obs.parquet").mkdir()
    for file_index in range(n_files):
        file = tmp_path / "weather_obs.parquet" / f"{file_index}.parquet"
        pq.write_table(make_arrow_table("weather_obs", rows[file_index::n_files]), file)
    original_paths = sorted(tmp_path.rglob("*"))
    started_queries = []
    monkeypatch.setattr(
        streams,
        "wait_for",
        lambda queries: wait_for(queries) or started_queries.extend(queries),
    )
    result = streams.stream_weather_weekly(spark, str(tmp_path))
    assert_matches_sql(result, str(tmp_path), streams_sql.STREAM_WEATHER_WEEKLY)
    assert [query.lastProgress["numInputRows"] for query in started_queries] == [
        5,
        5,
        5,
    ]
    assert sorted(tmp_path.rglob("*")) == original_paths


def test_replay_uses_concurrent_file_writers_instead_of_sorting_input(
    spark, tmp_path, monkeypatch
):
    rows = [
        make_weather_row("2023-01-04", 1.0, datetime(2023, 1, day))
        for day in range(5, 20)
    ]
    pq.write_table(
        make_arrow_table("weather_obs", rows), tmp_path / "weather_obs.parquet"
    )
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_write = DataFrameWriter.parquet
    writer_limits = []

    def record_limit_and_write(writer, location):
        writer_limits.append(int(spark.conf.get(conf_key)))
        original_write(writer, location)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_limit_and_write)
    result = streams.stream_weather_weekly(spark, str(tmp_path), n_waves=2)
    assert_matches_sql(result, str(tmp_path), streams_sql.STREAM_WEATHER_WEEKLY)
    staging_limit, *later_limits = writer_limits
    assert staging_limit > 2 and set(later_limits) == {0}
