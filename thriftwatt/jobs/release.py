"""Build the public release of weekly sobriety and temperature per region from the source files."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thriftwatt.concurrency import run_concurrently
from thriftwatt.domain import VALID_TEMPERATURE_RANGE, SEGMENTS
from thriftwatt.functions.names import safe_name, map_label
from thriftwatt.functions.weeks import week_end
from thriftwatt.operators.savings import aggregate_by_region
from thriftwatt.operators.sequences import greatest_per_key
from thriftwatt.operators.skew import join_lookup
from thriftwatt.operators.sobriety import FIGURE_KEY, is_sober, rename_segment_columns
from thriftwatt.settings import DEFAULT_SETTINGS, Settings
from thriftwatt.sources.deliveries import FileReader
from thriftwatt.sources.feeds import SEGMENT_FIELDS, ZONE_FIELD, build_weather_fields
from thriftwatt.storage.release import Release

SCHEMA = (
    "region string, segment string, date_fin date, n_zones bigint, conso_tr double, conso_tn double, "
    "is_sober boolean, temp_moy double"
)

_CONSUMPTION_FIELDS = (
    ZONE_FIELD,
    *(field for field in SEGMENT_FIELDS if field.name != "week"),
)


def publish_release(
    zones_df: DataFrame,
    consumption_path: str,
    weather_path: str,
    location: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> Release:
    """Build a release from the consumption and weather files and publish it at `location`, partitioned by segment.

    The release also lists every input file with its delimiter and any missing required columns.
    """
    spark = zones_df.sparkSession
    release = Release(spark, location, SCHEMA)
    feeds = (
        ([consumption_path], _CONSUMPTION_FIELDS),
        ([weather_path], build_weather_fields(settings)),
    )
    consumption_reader, weather_reader = readers = run_concurrently(
        spark, [partial(FileReader.at, spark, *feed) for feed in feeds]
    )
    release_df = regional_weeks(
        consumption_reader.complete_rows(), weather_reader.complete_rows(), zones_df
    )
    files_df = _list_input_files(consumption_reader, "consumption").union(
        _list_input_files(weather_reader, "weather")
    )
    partition = map_label(
        F.col("segment"), {segment: safe_name(segment) for segment in SEGMENTS}
    )
    file_list_path = release.publish(release_df, partition, files_df)
    for reader in readers:
        reader.report_skipped(file_list_path)
    return release


def regional_weeks(
    consumption_df: DataFrame, readings_df: DataFrame, zones_df: DataFrame
) -> DataFrame:
    """Sum each zone's latest records by non-null region, segment and date, and join the weekly mean temperature."""
    segments_df = rename_segment_columns(consumption_df).where(
        F.col("segment").isin(*SEGMENTS)
    )
    latest_df = greatest_per_key(
        segments_df, FIGURE_KEY, ["file_id", "conso_tr", "conso_tn"]
    )
    totals_df = aggregate_by_region(latest_df, zones_df).dropna(subset="region")
    weekly_weather_df = (
        readings_df.where(F.col("temperature").between(*VALID_TEMPERATURE_RANGE))
        .groupBy("region", week_end(F.to_date("observed_at")).alias("week_end"))
        .agg(F.avg("temperature").alias("temp_moy"))
    )
    measures = [F.round(name, 3).alias(name) for name in ("conso_tr", "conso_tn")]
    return (
        join_lookup(totals_df, weekly_weather_df, ["region", "week_end"], "left")
        .select(
            "region",
            "segment",
            "date_fin",
            F.col("n_weeks").alias("n_zones"),
            *measures,
            "temp_moy"
        )
        .withColumn("is_sober", is_sober())
        .select(
            "region",
            "segment",
            "date_fin",
            "n_zones",
            "conso_tr",
            "conso_tn",
            "is_sober",
            "temp_moy",
        )
    )


def _list_input_files(reader: FileReader, feed: str) -> DataFrame:
    validation_cols = (F.size("missing") > 0).alias("lacks_column"), F.array_join(
        "missing", "|"
    ).alias("missing")
    id_cols = F.lit(feed).alias("feed"), "file", "file_id"
    return reader.files().select(
        *id_cols, F.col("sep").alias("delimiter"), *validation_cols
    )
