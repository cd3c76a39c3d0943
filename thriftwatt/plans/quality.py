"""Data quality checks on the typed feeds, so that data errors are not mistaken for findings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thriftwatt.jobs.screening import QUARANTINE, write_validated_rows
from thriftwatt.operators import labels, quality, revisions, series, sobriety, stations
from thriftwatt.sources.tables import read_table, read_tables
from thriftwatt.storage.stored_table import StoredTable
from thriftwatt.storage.workspace import resolve_output_folder


def validate_segment_weeks(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate the segment feed, write accepted and quarantined rows to `output_dir`, and return the latter.

    Quarantined rows are unchanged except for `reason`, the first failed check: `date` (not a Sunday),
    `week` (does not match the date), `segment` (not one of the three) or `measure` (null or negative).
    A rerun overwrites both outputs.
    """
    validated = quality.validate_segment_rows(
        read_table(spark, data_dir, "segment_weeks")
    )
    return write_validated_rows(
        validated, resolve_output_folder(spark, output_dir, "screened-segments")
    ).read([QUARANTINE])


def validate_weather_obs(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate readings, write accepted and quarantined rows to `output_dir`, and summarize by station.

    One row per station, with readings counted by first failed check: unparseable date, unknown region,
    missing or implausible temperature, or none. `n_late` counts accepted readings delayed by over a day.
    """
    validated = quality.validate_readings(
        *read_tables(spark, data_dir, "weather_obs", "study_regions")
    )
    table = write_validated_rows(
        validated, resolve_output_folder(spark, output_dir, "screened-readings")
    )
    return quality.summarize_station_quality(table.read())


def harmonize_region_labels(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Match misspelt region labels to known regions, ignoring case, accents, spaces and punctuation.

    One row per `feed` and `raw_label`, with `n_rows` and the matched `region`, or null if the label is
    unmatched or ambiguous. Both feeds are written under `output_dir` with a `matched_region` column.
    """
    regions = read_table(spark, data_dir, "study_regions")
    output_path = resolve_output_folder(spark, output_dir, "harmonized")

    def harmonize_feed(table_name: str, label_col: str) -> DataFrame:
        feed = read_table(spark, data_dir, table_name)
        region_lookup = labels.build_region_lookup(feed, label_col, regions)
        StoredTable(spark, f"{output_path}/{table_name}").replace(
            labels.with_matched_region(feed, label_col, region_lookup)
        )
        return region_lookup.rows.select(F.lit(table_name).alias("feed"), "*")

    return harmonize_feed("regional_weeks", "region").unionByName(
        harmonize_feed("weather_obs", "region_name")
    )


def station_registry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the weather feed with the station registry to keep the registry up to date.

    One row per station in either source. Of its `n_rows` readings, `n_elsewhere` have a known region other
    than its registered `region`, and `n_unplaced` have no known region. `status` is the first match among
    `unregistered`, `silent`, `no_region`, `conflicting` and `consistent`.
    """
    return stations.audit_registry(
        *read_tables(
            spark, data_dir, "weather_obs", "weather_stations", "study_regions"
        )
    )


def reconcile_consumption_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the two consumption feeds, using the latest publication of each record.

    One row per zone, segment, ISO year and week with the segment feed's `conso_tr`, the regional feed's
    `valeur`, and a `status` of `segment_only`, `regional_only` or `different`.
    """
    return quality.find_feed_mismatches(
        *read_tables(spark, data_dir, "segment_weeks", "regional_weeks")
    )


def consumption_anomalies(
    spark: SparkSession, data_dir: str, *, reach_weeks: int = 4
) -> DataFrame:
    """Detect likely data entry errors in the latest figures and suggest corrections.

    One row per zone, segment, date and `measure` whose `value` is not within a factor of three of the
    rolling median, `typical`. `fault` is `zero`, `sign`, `tenfold` or `unexplained`. `repaired` corrects
    a sign or decimal point error, and otherwise falls back to `typical`.
    """
    return series.detect_data_entry_errors(
        sobriety.get_latest_figures(read_table(spark, data_dir, "segment_weeks")),
        reach_weeks,
    )


def missing_segment_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the time series of each zone and segment, where savings cannot be determined.

    One row per `week_end` between the series' first and last week that has no rows (`absent`) or only
    rows with a null measure (`null_measure`).
    """
    return series.find_missing_weeks(read_table(spark, data_dir, "segment_weeks"))


def publication_delays(
    spark: SparkSession, data_dir: str, *, due_days: int = 7
) -> DataFrame:
    """Measure the publication delay of consumption data to determine when a month can be closed.

    One row per segment and month of `date_fin`. Of its `n_figures`, `n_late` were first published complete
    more than `due_days` after their date, and `n_republished` were published more than once. The median,
    99th percentile and maximum summarize the delay in days to the first complete publication.
    """
    return revisions.compute_publication_delays(
        read_table(spark, data_dir, "segment_weeks"), due_days
    )


def first_estimate_accuracy(
    spark: SparkSession, data_dir: str, *, due_days: int = 7
) -> DataFrame:
    """Compare the weekly estimates available after `due_days` with the final figures.

    One row per segment and `date_fin`, with the `first` and `final` zone counts and energy savings.
    `overturned` flags whether late or revised figures changed whether national savings were positive;
    it is null, like `saved_first`, if nothing was published on time.
    """
    return revisions.compare_first_estimates(
        read_table(spark, data_dir, "segment_weeks"), due_days
    )


def week_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a weekly calendar dimension for aligning both feeds, including weeks with no data.

    One row per week from the segment feed's first to its last, with a zero-based `id`, the Sunday
    `week_end`, that day's ISO `week`, `iso_year` and calendar year `annee`, and the feed's `n_rows`.
    """
    return quality.build_week_calendar(read_table(spark, data_dir, "segment_weeks"))
