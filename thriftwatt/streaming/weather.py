"""Streaming jobs for the weather feed, consuming either typed readings or raw files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thriftwatt.concurrency import run_concurrently
from thriftwatt.errors import require_text
from thriftwatt.functions.weeks import quarter_label
from thriftwatt.jobs.incremental import WeeklyWeatherStore
from thriftwatt.operators.sequences import greatest_per_key
from thriftwatt.operators.weather import with_observation_time
from thriftwatt.settings import DEFAULT_SETTINGS, Settings
from thriftwatt.sources.deliveries import SKIPPED_FILES_SCHEMA, FileReader
from thriftwatt.sources.feeds import build_weather_fields
from thriftwatt.sources.tables import UNLIMITED_FILE_AGE, SCHEMAS
from thriftwatt.storage.files import escape_glob
from thriftwatt.storage.merged_table import MergedTable
from thriftwatt.storage.stored_table import Progress, StoredTable
from thriftwatt.storage.workspace import cached
from thriftwatt.streaming import running


class WeeklyWeatherStream:
    """Maintains each region's weekly mean temperature, including arbitrarily late readings."""

    def __init__(self, spark: SparkSession, location: str):
        self._location = location
        self._weeks = WeeklyWeatherStore(spark, f"{location}/weeks")

    def start(
        self, readings_df: DataFrame, *, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start or resume processing a stream of readings."""
        projected_df = readings_df.select(
            "region_name", "date_obs", "temperature_c", "received_at"
        )
        return [
            running.start_foreach_batch(
                projected_df, self._weeks.add, self._location, every
            )
        ]

    def read(self) -> DataFrame:
        """Return the weekly aggregates as of the last committed batch."""
        return self._weeks.read().select(
            "region", "annee", "week", "n_obs", "temp_moy", "last_received"
        )


class CurrentReadingsStream:
    """Upserts the latest reading per station and observation time, and quarantines readings with no timestamp.

    The table is partitioned by quarter and shuffled by station and observation time, so a high-volume
    relay does not cause skew.
    """

    _KEY = ("station_id", "observed_at")
    _PRECEDENCE = ("received_at", "temperature_c", "region_name")
    _SCHEMA = (
        "station_id bigint, observed_at timestamp_ntz, received_at timestamp_ntz, temperature_c double, "
        "region_name string"
    )

    def __init__(self, spark: SparkSession, location: str):
        deduplicate = partial(
            greatest_per_key, keys=self._KEY, precedence=self._PRECEDENCE
        )
        quarter = quarter_label("observed_at")
        self._location = location
        self.readings = MergedTable(
            spark,
            f"{location}/readings",
            self._SCHEMA,
            part=quarter,
            combine=deduplicate,
            gather_by=self._KEY,
        )
        self.quarantine = StoredTable(
            spark, f"{location}/quarantine", SCHEMAS["weather_obs"]
        )

    def start(
        self, readings_df: DataFrame, *, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start or resume processing a stream of readings."""
        return [
            running.start_foreach_batch(
                with_observation_time(readings_df).drop("day"),
                self._take_in,
                self._location,
                every,
            )
        ]

    def read(self) -> DataFrame:
        """Return the latest readings as of the last committed batch."""
        return self.readings.read().select(
            *self._KEY, "region_name", "temperature_c", "received_at"
        )

    def _take_in(self, batch_df: DataFrame, progress: Progress) -> None:
        """Upsert valid readings and quarantine the rest.

        Each table tracks its own progress, so the two writes can commit in either order.
        """
        with cached(batch_df):
            invalid_df = batch_df.where("observed_at IS NULL").drop("observed_at")
            valid_df = batch_df.where("observed_at IS NOT NULL").select(
                *self._KEY, *self._PRECEDENCE
            )
            writes = [
                partial(
                    self.readings.merge,
                    valid_df,
                    progress=progress,
                    rows_by_part=self.readings.rows_by_part(valid_df),
                ),
                partial(self.quarantine.append, invalid_df, progress=progress),
            ]
            run_concurrently(batch_df.sparkSession, writes)


class WeatherFilesStream:
    """Watches a folder for weather files of any layout and ingests each file exactly once.

    The stream contains only the paths of new files, at most `files_per_batch` per batch. Their content
    is loaded by the batch reader, which splits large files across tasks. The `skipped` table lists
    files that are missing a required column.
    """

    _SCHEMA = (
        "file_id bigint, observed_at timestamp_ntz, region string, temperature double"
    )

    def __init__(
        self, spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
    ):
        self._spark = spark
        self._location = location
        self._fields = build_weather_fields(settings)
        self.readings = StoredTable(spark, f"{location}/readings", self._SCHEMA)
        self.skipped = StoredTable(spark, f"{location}/skipped", SKIPPED_FILES_SCHEMA)

    def start(
        self,
        input_folder: str,
        *,
        every: str | None = None,
        files_per_batch: int = 10_000,
    ) -> list[StreamingQuery]:
        """Start or resume watching `input_folder`. Files must be placed there atomically."""
        new_files_df = (
            self._spark.readStream.format("binaryFile")
            .schema(
                "path string, modificationTime timestamp, length bigint, content binary"
            )
            .options(
                recursiveFileLookup=True,
                maxFilesPerTrigger=files_per_batch,
                maxFileAge=UNLIMITED_FILE_AGE,
            )
            .load(require_text(input_folder, "the watched folder"))
            .select("path")
        )
        return [
            running.start_foreach_batch(
                new_files_df, self._take_in, self._location, every
            )
        ]

    def read(self) -> DataFrame:
        """Return the typed readings from all files ingested so far."""
        return self.readings.read()

    def _take_in(self, new_files_df: DataFrame, progress: Progress) -> None:
        paths = [escape_glob(file.path) for file in new_files_df.collect()]
        reader = FileReader.at(self._spark, paths, self._fields)
        if not self.skipped.holds(progress):
            reader.report_skipped(self.skipped.location)
            self.skipped.append(reader.skipped(), progress=progress)
        self.readings.append(reader.rows(), progress=progress)


def summarise_files(readings_df: DataFrame) -> DataFrame:
    """Return the row count, complete row count and observation time range for each `file_id`."""
    is_complete = F.expr(
        "observed_at IS NOT NULL AND region IS NOT NULL AND temperature IS NOT NULL"
    )
    return readings_df.groupBy("file_id").agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_complete).alias("n_complete"),
        F.min("observed_at").alias("first_obs"),
        F.max("observed_at").alias("last_obs"),
    )
