"""Helpers to start and await streaming queries, and to replay a static table as streaming input."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import TimestampNTZType

from thriftwatt.errors import SettingError, require_positive, require_text
from thriftwatt.functions.parsing import utc_literal
from thriftwatt.storage.files import SharedPath
from thriftwatt.storage.stored_table import Progress

_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def start_appending(
    stream_df: DataFrame, location: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start or resume appending `stream_df` as Parquet, using Spark's exactly-once file sink.

    The query polls for new input every `trigger_interval`, such as `"5 minutes"`. Without an interval,
    it processes the available data and then stops.
    """
    writer = stream_df.writeStream.format("parquet").option("path", f"{location}/rows")
    return _start_query(stream_df.sparkSession, writer, location, trigger_interval)


def read_appended(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read the batches committed by `start_appending`."""
    return spark.read.schema(schema).parquet(f"{location}/rows")


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, Progress], None],
    location: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start or resume a query that calls `process_batch` with each micro-batch and the progress to commit."""
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_df, {"stream": batch_id})
    )
    return _start_query(stream_df.sparkSession, writer, location, trigger_interval)


def wait_for(queries: Sequence[StreamingQuery]) -> None:
    """Block until all `queries` terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def wave_number(df: DataFrame, arrival_col: str, n_waves: int) -> Column:
    """Return each row's zero-based wave index, splitting `arrival_col` into `n_waves` equal-width buckets.

    `arrival_col` must be a non-null timestamp or numeric column.
    """
    require_positive(n_waves=n_waves)
    arrival = F.col(arrival_col)
    if isinstance(df.schema[arrival_col].dataType, TimestampNTZType):
        arrival = F.timestamp_diff("SECOND", utc_literal(datetime(1970, 1, 1)), arrival)
    min_arrival, max_arrival = (
        bound or 0 for bound in df.agg(F.min(arrival), F.max(arrival)).first()
    )
    boundaries = [
        min_arrival + (max_arrival - min_arrival + 1) * wave // n_waves
        for wave in range(1, n_waves)
    ]
    return sum(((arrival >= boundary).cast("int") for boundary in boundaries), F.lit(0))


def split_into_waves(df: DataFrame, arrival_col: str, n_waves: int) -> list[DataFrame]:
    """Split `df` into one DataFrame per `wave_number`."""
    wave_index = wave_number(df, arrival_col, n_waves)
    return [df.where(wave_index == wave) for wave in range(n_waves)]


def write_waves(df: DataFrame, arrival_col: str, n_waves: int, location: str) -> None:
    """Write `df` in a single pass, partitioned by `wave_number` into `wave=<n>` folders.

    Spark sorts each task's rows by partition unless the concurrent writer limit exceeds the number of
    output partitions. The limit can only be set on the session, so it is raised for the duration of the write.
    """
    waves_df = df.withColumn("wave", wave_number(df, arrival_col, n_waves))
    conf = df.sparkSession.conf
    original_limit = conf.get(_OPEN_FILES)
    conf.set(_OPEN_FILES, n_waves + 1)
    try:
        waves_df.write.partitionBy("wave").parquet(location)
    finally:
        conf.set(_OPEN_FILES, original_limit)


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    location: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    existing_entries = SharedPath(
        spark, require_text(location, "the output location")
    ).children()
    if existing_entries and "checkpoint" not in existing_entries:
        # Batch IDs would restart at 0, so new batches would be mistaken for already committed ones.
        raise SettingError(
            f"{location} holds data but no checkpoint; give the stream an empty folder"
        )
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{location}/checkpoint")
        .trigger(**trigger)
        .start()
    )
