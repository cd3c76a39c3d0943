"""Queries on the delivered files, which are archived line by line in the `*_csv` tables.

Queries that load files first restore the archive to the shared folder, then run the same jobs
that a team would run on its own delivery folders.

Each file is parsed using its own header: the delimiter is `;` if the header has more semicolons than commas,
otherwise `,`, and columns are matched by exact name in any order. Quoting follows RFC 4180. Byte-order
marks, trailing carriage returns and blank lines are ignored. Files missing a required column are
skipped and reported. A missing, empty or unparseable field becomes null without affecting other fields.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thriftwatt.concurrency import run_concurrently
from thriftwatt.domain import CONSUMPTION_VIEW, DEFAULT_CATEGORY, DEFAULT_REGION
from thriftwatt.jobs import loading, regional_study, release, reports
from thriftwatt.settings import DEFAULT_SETTINGS, Settings
from thriftwatt.sources import inference, inspection
from thriftwatt.sources.archive import restore_files, restored
from thriftwatt.sources.deliveries import Deliveries
from thriftwatt.sources.feeds import (
    DECLARED_COLUMNS,
    SEGMENT_FIELDS,
    build_weather_fields,
)
from thriftwatt.sources.tables import read_table, read_tables
from thriftwatt.storage.stored_table import StoredTable
from thriftwatt.storage.workspace import resolve_output_folder, scratch_folder
from thriftwatt.stored_queries import LOTS_KEY, build_lots_sql


def load_segment_files(
    spark: SparkSession, data_dir: str, *, view: str = CONSUMPTION_VIEW
) -> DataFrame:
    """Load the consumption files into one typed table and register it as the temporary view `view`.

    Returns one row per data line, including duplicates: `file_id`, `date_fin`, `week`, the raw
    `segment_client`, and the actual and normal consumption, parsed with a decimal point or comma.
    """
    with restored(read_table(spark, data_dir, "segment_csv")) as location:
        return loading.load_files(spark, location, view, SEGMENT_FIELDS)


def load_weather_files(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load the weather files into one typed table and register it as the raw weather view.

    Returns one row per data line: `file_id`, `observed_at` in UTC, the raw `region` and `temperature`,
    which is not range-checked. The `meteo.col.*` settings name the three source columns.
    """
    view = settings.require("meteo.view.raw")
    fields = build_weather_fields(settings)
    with restored(read_table(spark, data_dir, "weather_csv")) as location:
        return loading.load_files(spark, location, view, fields)


def load_inferred_files(
    spark: SparkSession, data_dir: str, *, view: str = "conso_all_columns"
) -> DataFrame:
    """Load the consumption files, including columns that are not in the declared schema.

    Returns the rows and columns of `load_segment_files`, followed by every extra column of any loaded file,
    with a sanitized name and the narrowest type that fits all its values. An extra column is null for
    files that lack it.
    """
    with restored(read_table(spark, data_dir, "segment_csv")) as location:
        return loading.load_all_columns(
            spark, location, view, SEGMENT_FIELDS, safe_names=True
        )


def named_sobriety_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    keys: Sequence[str] = reports.DEFAULT_KEYS,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the stored queries named by `keys` on the consumption files and register each result as a view.

    The default queries select each segment's below-normal rows. Returns the ten earliest rows per
    `query_key`, numbered by `row_no`, with the `view_name` and `total_rows` of the full result.
    """
    with restored(read_table(spark, data_dir, "segment_csv")) as location:
        return reports.run_named_reports(spark, location, keys, settings)


def sobriety_parity_check(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check that each segment's stored query, which analysts may edit, matches the DataFrame implementation.

    Returns one row per segment: the row counts from SQL (`n_sql`) and from the DataFrame API (`n_api`,
    with the rows registered as `api_view`), and `n_different`, the number of rows in only one result.
    """
    with restored(read_table(spark, data_dir, "segment_csv")) as location:
        return reports.check_parity(spark, location, settings)


def regional_weather_from_files(
    spark: SparkSession,
    data_dir: str,
    *,
    region: str = DEFAULT_REGION,
    category: str = DEFAULT_CATEGORY,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the regional study end to end: load both feeds' files, join them, and export the result.

    Returns the same rows as `regional_weather` does for the typed tables. They are exported if
    `jdbc.url` is set; a failed export is logged, and the result is still returned.
    """
    with _temporary_feed_files(spark, data_dir, "regional_csv", "weather_csv") as (
        consumption_dir,
        weather_dir,
    ):
        job_settings = settings.updated(
            {"conso.url": consumption_dir, "meteo.url": weather_dir}
        )
        return regional_study.study_files(spark, job_settings, region, category)


def stored_query_any_column(
    spark: SparkSession,
    data_dir: str,
    *,
    key: str = LOTS_KEY,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run a custom stored query, which may reference columns that no built-in report uses.

    Its input view has every column of the loaded consumption files under its original name, null for
    files that lack it. Unless overridden in the settings, the query counts the rows, zones, below-normal
    rows and comments of each delivered `lot`, grouping provisional figures separately.
    """
    settings = settings.updated(
        {LOTS_KEY: settings.get(LOTS_KEY) or build_lots_sql(settings)}
    )
    with restored(read_table(spark, data_dir, "segment_csv")) as location:
        return reports.run_on_all_columns(spark, location, key, settings)


def publish_study_release(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish each region's weekly sobriety and temperature as CSV files with a manifest, and read them back.

    Returns one row per region, segment and date, summed over the `n_zones` zones with a complete record,
    using each zone's latest delivery. `temp_moy` is the mean of the week's plausible readings.
    A rerun on the same `output_dir` replaces the release, or leaves it intact if interrupted.
    """
    zones = read_table(spark, data_dir, "supply_zones")
    release_dir = resolve_output_folder(spark, output_dir, "release")
    with _temporary_feed_files(spark, data_dir, "segment_csv", "weather_csv") as (
        consumption_dir,
        weather_dir,
    ):
        return release.publish_release(
            zones, consumption_dir, weather_dir, release_dir, settings
        ).read()


def detect_delimiters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the delimiter of each archived file.

    Returns one row per `feed` and `file_id`: the semicolon and comma counts of the first line, and the
    resulting `sep`. Ties default to a comma.
    """
    return _union_feed_results(
        spark, data_dir, lambda _, lines: inspection.delimiters(lines)
    )


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each archived file's schema, using the narrowest type that fits all values in a column.

    Returns one row per `feed`, `file_id` and `col_no`. `data_type` is int, bigint, decimal, double, date,
    timestamp, boolean or string. Empty columns and numbers with a decimal comma are inferred as string.
    """
    return _union_feed_results(
        spark,
        data_dir,
        lambda _, lines: inference.file_schemas(Deliveries.in_archive(lines)),
    )


def file_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report files that drift from their feed's declared schema, for follow-up with the data provider.

    Returns one row per `feed`, `file_id` and `col_name` with an `issue`: `missing`, `unexpected`, or `retyped`
    when `n_unreadable` of its `n_values` fail to parse as the `declared_type`. `data_type` is the inferred
    type. Decimal commas and empty columns do not count as drift.
    """
    return _union_feed_results(
        spark,
        data_dir,
        lambda feed, lines: inference.detect_schema_drift(
            Deliveries.in_archive(lines), DECLARED_COLUMNS[feed]
        ),
    )


def file_reject_report(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the consumption lines that a load would silently null or skip, and count them per file.

    Returns one row per file: whether its header has the required columns and, if so, how many of its
    `n_lines` have the wrong field count, have an unparseable value, or are valid. The quarantine table at
    `output_dir` stores each rejected line's raw text with its file, line number and reason.
    """
    deliveries = Deliveries.in_archive(read_table(spark, data_dir, "segment_csv"))
    validator = inspection.FileValidator(deliveries, SEGMENT_FIELDS)
    quarantine = StoredTable(
        spark, resolve_output_folder(spark, output_dir, "rejected-lines")
    )
    quarantine.replace(validator.rejected_lines())
    return validator.summary(quarantine.read())


def _union_feed_results(
    spark: SparkSession, data_dir: str, examine: Callable[[str, DataFrame], DataFrame]
) -> DataFrame:
    results = {
        feed: examine(feed, read_table(spark, data_dir, feed))
        for feed in DECLARED_COLUMNS
    }
    labelled_dfs = (
        df.select(F.lit(feed).alias("feed"), "*") for feed, df in results.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


@contextmanager
def _temporary_feed_files(
    spark: SparkSession, data_dir: str, *feeds: str
) -> Iterator[list[str]]:
    archives = read_tables(spark, data_dir, *feeds)
    with scratch_folder(spark, "deliveries") as temp_dir:
        locations = [f"{temp_dir}/{feed}" for feed in feeds]
        run_concurrently(
            spark,
            [
                partial(restore_files, *args)
                for args in zip(archives, locations, strict=True)
            ],
        )
        yield locations
