"""Queries that find and publish sober weeks.

A row is sober when its actual consumption `conso_tr` is strictly below its weather-normal consumption
`conso_tn` and neither is null. Segment labels must match exactly, including accents and case.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from thriftwatt.domain import RAW_WEATHER_VIEW, SEGMENTS
from thriftwatt.jobs import reports
from thriftwatt.operators import labels, sobriety
from thriftwatt.sources.tables import read_table, read_tables
from thriftwatt.storage import views
from thriftwatt.storage.stored_table import StoredTable
from thriftwatt.storage.workspace import resolve_output_folder
from thriftwatt.stored_queries import SEGMENT_KEYS, programmed_view


def sober_weeks(
    spark: SparkSession, data_dir: str, *, segment: str = "Résidentiels"
) -> DataFrame:
    """Return one segment's sober weeks in date order and publish them as `result_api_<segment>`.

    The feed is not deduplicated, so every sober row appears, including duplicates and revisions.
    Null dates sort first.
    """
    return reports.report_sober_weeks(
        read_table(spark, data_dir, "segment_weeks"), segment
    )


def sober_weeks_all_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    segments: Collection[str] = SEGMENTS,
    output_dir: str | None = None
) -> DataFrame:
    """Find the sober weeks of several segments in a single scan and write them partitioned by segment.

    Returns the stored table: the rows of `sober_weeks` for each segment, plus `zone_id`. Rerunning
    with the same `output_dir` overwrites them.
    """
    table = StoredTable(spark, resolve_output_folder(spark, output_dir, "sober-weeks"))
    reports.store_by_segment(
        read_table(spark, data_dir, "segment_weeks"), segments, table
    )
    return table.read()


def national_weekly_sobriety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute national weekly sobriety from the latest figure for each zone.

    One row per segment and `date_fin`: `n_zones`, the number of sober zones, total actual and normal
    consumption, and `is_sober`, which is true if the rounded total saving is at least one kWh.
    """
    return sobriety.compute_national_sobriety(
        sobriety.get_latest_figures(read_table(spark, data_dir, "segment_weeks"))
    )


def approx_sober_zone_counts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct count of zones with a sober week per period, without rescanning the feed.

    One row per segment and `period` (`2023-01`, `2023` or `all`): the exact sober row count and the
    estimate `n_zones`. Results are merged from one sketch per segment and month, stored at `output_dir`.
    """
    sketch_table = StoredTable(
        spark, resolve_output_folder(spark, output_dir, "zone-sketches")
    )
    sketch_table.replace(
        sobriety.build_monthly_zone_sketches(
            sobriety.filter_sober_rows(read_table(spark, data_dir, "segment_weeks"))
        )
    )
    return sobriety.estimate_distinct_zones(sketch_table.read())


def segment_query_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each segment label in the feed to its stored query and count its rows.

    One row per label, including null, with its `n_rows`. `query_key` and `view_name` are null unless
    the label exactly matches a known segment.
    """
    return labels.resolve_query_routes(
        read_table(spark, data_dir, "segment_weeks"), SEGMENT_KEYS
    )


def safe_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanitize every segment, zone and station label into a view name and report collisions.

    One row per distinct `raw_name`. Its `safe_name` contains only a-z, digits and `_`, and starts with a
    letter. `n_sharing` above 1 means that views named after these labels would overwrite each other.
    """
    segments_df, zones_df, stations_df = read_tables(
        spark, data_dir, "segment_weeks", "supply_zones", "weather_stations"
    )
    names_df = (
        segments_df.select("segment_client")
        .union(zones_df.select("zone_name"))
        .union(stations_df.select("station_name"))
    )
    return labels.sanitize_names(names_df.toDF("raw_name"))


def published_views_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish views of the raw weather and each segment's sober weeks, and return their catalog metadata.

    One row per view and column, with the column's position and type and the view's row count.
    """
    segment_weeks_df, readings_df = read_tables(
        spark, data_dir, "segment_weeks", "weather_obs"
    )
    views.publish(readings_df, RAW_WEATHER_VIEW)
    for segment in SEGMENTS:
        reports.publish_sober_weeks(segment_weeks_df, segment)
    return views.describe_views(
        spark, [RAW_WEATHER_VIEW, *map(programmed_view, SEGMENTS)]
    )
