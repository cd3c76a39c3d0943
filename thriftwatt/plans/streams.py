"""Queries that replay the stored feeds through the streaming jobs and return their final output.

A table is split in a single pass into `n_waves` waves (chunks in arrival order), which are moved into
a watched folder one at a time. For each wave the job starts, processes the available data in
micro-batches of at most `spark.thriftwatt.maxBatchBytes`, and stops, so every wave after the first
resumes from the checkpoint. Late rows are never dropped, and results do not depend on batch boundaries.
To stream a folder in place, use the `stream` command.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from thriftwatt.domain import DEFAULT_CATEGORY, DEFAULT_REGION
from thriftwatt.settings import DEFAULT_SETTINGS, Settings
from thriftwatt.sources.archive import restore_files
from thriftwatt.sources.tables import read_table, stream_table
from thriftwatt.storage.files import SharedPath
from thriftwatt.storage.workspace import create_unique_folder, scratch_folder
from thriftwatt.streaming.consumption import NationalTotalsStream, SoberWeeksStream
from thriftwatt.streaming.regional import RegionalWeatherStream
from thriftwatt.streaming.running import wait_for, split_into_waves, write_waves
from thriftwatt.streaming.weather import (
    CurrentReadingsStream,
    WeatherFilesStream,
    WeeklyWeatherStream,
    summarise_files,
)

_ARRIVAL = {
    "segment_weeks": "published_at",
    "regional_weeks": "published_at",
    "weather_obs": "received_at",
}


def stream_sober_weeks(
    spark: SparkSession, data_dir: str, *, n_waves: int = 3
) -> DataFrame:
    """Emit each sober week as soon as it is published.

    One row per sober row of the three segments, with its `published_at`. The output is append-only:
    duplicates and revisions are emitted too, and no row is retracted.
    """
    job = SoberWeeksStream(spark, create_unique_folder(spark, "sober-stream"))
    _replay_feeds(spark, data_dir, job.start, n_waves, "segment_weeks")
    return job.read()


def stream_national_sobriety(
    spark: SparkSession, data_dir: str, *, n_waves: int = 3
) -> DataFrame:
    """Incrementally update the national totals, counting only each zone's latest revision.

    Returns the totals of `national_weekly_sobriety` per segment and date, with the latest publication
    time they include. An older publication that arrives out of order never overwrites a newer one.
    """
    job = NationalTotalsStream(spark, create_unique_folder(spark, "national-stream"))
    _replay_feeds(spark, data_dir, job.start, n_waves, "segment_weeks")
    return job.read()


def stream_weather_weekly(
    spark: SparkSession, data_dir: str, *, n_waves: int = 3
) -> DataFrame:
    """Incrementally update the weekly temperatures, applying late readings to past weeks.

    One row per raw region name, calendar year and ISO week: the count and mean of all its
    temperatures, and the time the latest one was received.
    """
    job = WeeklyWeatherStream(spark, create_unique_folder(spark, "weekly-stream"))
    _replay_feeds(spark, data_dir, job.start, n_waves, "weather_obs")
    return job.read()


def stream_weather_dedup(
    spark: SparkSession, data_dir: str, *, n_waves: int = 3
) -> DataFrame:
    """Maintain a deduplicated table of readings, upserting corrections.

    One row per station and UTC timestamp, regardless of input format. Keeps the latest received reading,
    breaking ties by highest temperature. Readings without a parseable timestamp are quarantined.
    """
    job = CurrentReadingsStream(spark, create_unique_folder(spark, "readings-stream"))
    _replay_feeds(spark, data_dir, job.start, n_waves, "weather_obs")
    return job.read()


def stream_regional_weather(
    spark: SparkSession,
    data_dir: str,
    *,
    region: str = DEFAULT_REGION,
    category: str = DEFAULT_CATEGORY,
    n_waves: int = 3,
) -> DataFrame:
    """Incrementally join regional consumption to weather as the two feeds arrive independently.

    Returns the rows of `regional_weather`, plus `zone_id`. The result is the same whether a consumption
    row arrives before or after the readings for its week.
    """
    job = RegionalWeatherStream(
        spark, create_unique_folder(spark, "regional-stream"), region, category
    )
    _replay_feeds(spark, data_dir, job.start, n_waves, "regional_weeks", "weather_obs")
    return job.read()


def stream_weather_files(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    n_waves: int = 3,
) -> DataFrame:
    """Ingest weather files exactly once as they land in a watched folder, and summarize them.

    One row per `file_id` with stored rows: the row count, the count with a timestamp, region and
    temperature, and the first and last timestamps. Files with missing columns are recorded in a table
    and do not fail the stream.
    """
    job = WeatherFilesStream(
        spark, create_unique_folder(spark, "files-stream"), settings
    )
    with scratch_folder(spark, "inbox") as landing_dir:
        for wave_df in split_into_waves(
            read_table(spark, data_dir, "weather_csv"), "file_id", n_waves
        ):
            restore_files(wave_df, landing_dir)
            wait_for(job.start(landing_dir))
    return summarise_files(job.read())


def _replay_feeds(
    spark: SparkSession,
    data_dir: str,
    start: Callable[..., list[StreamingQuery]],
    n_waves: int,
    *feeds: str,
) -> None:
    with scratch_folder(spark, "replay") as folder:
        wave_iterators = [
            _deliver_waves(spark, data_dir, feed, SharedPath(spark, folder), n_waves)
            for feed in feeds
        ]
        for streams in zip(*wave_iterators, strict=True):
            wait_for(start(*streams))


def _deliver_waves(
    spark: SparkSession, data_dir: str, feed: str, folder: SharedPath, n_waves: int
) -> Iterator[DataFrame]:
    """Move a feed into its landing directory one wave at a time, yielding a streaming DataFrame after each."""
    feed_df = read_table(spark, data_dir, feed)
    staging_dir = f"{folder}/{feed}"
    landing_dir = folder.new_subfolder("inbox")
    write_waves(feed_df, _ARRIVAL[feed], n_waves, staging_dir)
    for wave_index in range(n_waves):
        if (
            wave_path := SharedPath(spark, f"{staging_dir}/wave={wave_index}")
        ).exists():
            wave_path.move_into(landing_dir)
        yield stream_table(spark, landing_dir, feed)
