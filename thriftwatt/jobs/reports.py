"""Energy sobriety reports via stored SQL queries and the DataFrame API, with a parity check between them."""

from collections.abc import Collection, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thriftwatt.concurrency import run_concurrently
from thriftwatt.errors import SettingError
from thriftwatt.functions.names import to_folder_name, quote_identifier, map_label
from thriftwatt.jobs.loading import load_query_view
from thriftwatt.operators import sobriety
from thriftwatt.operators.quality import compare_results
from thriftwatt.operators.sequences import get_top_n_rows
from thriftwatt.settings import DEFAULT_SETTINGS, Settings
from thriftwatt.sources.feeds import SEGMENT_FIELDS
from thriftwatt.storage import views
from thriftwatt.storage.stored_table import StoredTable
from thriftwatt.storage.workspace import checkpoint
from thriftwatt.stored_queries import (
    SEGMENT_KEYS,
    programmed_view,
    get_query_sql,
    get_result_view_name,
    get_result_view_names,
    run_stored_query,
)

DEFAULT_KEYS = tuple(SEGMENT_KEYS.values())

_PREVIEW_ROWS = 20


def publish_sober_weeks(segment_weeks: DataFrame, segment: str) -> DataFrame:
    """Publish a segment's sober weeks, sorted by date, as `result_api_<segment>`."""
    weeks = sobriety.sober_weeks(segment_weeks, segment)
    return views.publish(sobriety.sort_by_date(weeks), programmed_view(segment))


def report_sober_weeks(segment_weeks: DataFrame, segment: str) -> DataFrame:
    """Run `publish_sober_weeks`, then log the row count and the first 20 rows."""
    weeks = publish_sober_weeks(segment_weeks, segment)
    _report(weeks, programmed_view(segment))
    return weeks


def store_by_segment(
    segment_weeks: DataFrame, segments: Collection[str], table: StoredTable
) -> None:
    """Overwrite `table` with the sober weeks of all `segments` in a single scan, partitioned by segment."""
    partition_col = map_label(
        F.col("segment"), {segment: to_folder_name(segment) for segment in segments}
    )
    sober_df = sobriety.filter_sober_rows(segment_weeks, segments)
    table.replace(
        sober_df.select(
            "zone_id", "date_fin", "week", "segment", "conso_tr", "conso_tn"
        ),
        part=partition_col,
    )


def run_named_reports(
    spark: SparkSession,
    location: str,
    keys: Sequence[str] = DEFAULT_KEYS,
    settings: Settings = DEFAULT_SETTINGS,
    n_earliest: int = 10,
) -> DataFrame:
    """Run stored queries over the consumption files and publish each full result as `result_<key>`.

    Returns the earliest rows of each result with its total row count. Ties on `date_fin` are broken by
    the remaining columns from left to right. An unknown key fails before any file is read.
    """
    view_names = get_result_view_names(keys)
    for key in view_names:
        get_query_sql(settings, key)
    load_query_view(
        spark, location, settings.require("conso.view"), SEGMENT_FIELDS, settings
    )
    # Publish in order, since a query may read the result of an earlier one.
    results = {
        key: views.publish(run_stored_query(spark, settings, key), view)
        for key, view in view_names.items()
    }
    reports = run_concurrently(
        spark,
        [
            partial(_summarize_earliest_rows, results[key], key, n_earliest)
            for key in view_names
        ],
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), reports
    )


def run_on_all_columns(
    spark: SparkSession, location: str, key: str, settings: Settings
) -> DataFrame:
    """Run one stored query over every column of the consumption files, and publish it as `result_<key>`.

    An unknown key fails before any file is read. If a column is missing from all loaded files, the error names it.
    """
    get_query_sql(settings, key)
    settings, view = settings.updated({"files.all_columns": "true"}), settings.require(
        "conso.view"
    )
    load_query_view(spark, location, view, SEGMENT_FIELDS, settings)
    views.report_preview(
        spark.table(quote_identifier(f"{view}_files")).orderBy("file"),
        f"{view}_files",
        100,
    )
    result = views.publish(
        run_stored_query(spark, settings, key), get_result_view_name(key)
    )
    _report(result, get_result_view_name(key))
    return result


def check_parity(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each segment's sober weeks with both stored SQL and the DataFrame API, and compare them row by row.

    Raises `SettingError` if a stored query is missing any of the five columns in the DataFrame API result.
    """
    segment_weeks = load_query_view(
        spark, location, settings.require("conso.view"), SEGMENT_FIELDS, settings
    )
    comparisons, results = [], {}
    for segment, key in SEGMENT_KEYS.items():
        sql_df, api_df = run_stored_query(spark, settings, key), sobriety.sober_weeks(
            segment_weeks, segment
        )
        if missing_columns := [
            name for name in api_df.columns if name not in sql_df.columns
        ]:
            raise SettingError(
                f"the query under {key} cannot be compared: it lacks {', '.join(missing_columns)}"
            )
        views.publish(sql_df, get_result_view_name(key))
        publish_sober_weeks(segment_weeks, segment)
        results |= {get_result_view_name(key): sql_df, programmed_view(segment): api_df}
        counts = compare_results(sql_df.select(api_df.columns), api_df).toDF(
            "n_sql", "n_api", "n_different"
        )
        label_cols = F.lit(segment).alias("segment"), F.lit(
            programmed_view(segment)
        ).alias("api_view")
        comparisons.append(counts.select(*label_cols, "*"))
    run_concurrently(
        spark,
        [
            partial(views.report_preview, df, view, _PREVIEW_ROWS)
            for view, df in results.items()
        ],
    )
    return reduce(DataFrame.unionByName, comparisons)


def _summarize_earliest_rows(result: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Return the earliest rows with the total row count. The preview reuses these rows to avoid another scan."""
    view = get_result_view_name(key)
    earliest_df = checkpoint(
        get_top_n_rows(result, "date_fin", max(n_rows, _PREVIEW_ROWS))
    )
    views.report_preview(earliest_df.drop("row_no"), view, _PREVIEW_ROWS)
    total_rows = (
        F.lit(views.report_count(result, view)).cast("bigint").alias("total_rows")
    )
    label_cols = F.lit(key).alias("query_key"), F.lit(view).alias("view_name")
    return earliest_df.where(F.col("row_no") <= n_rows).select(
        *label_cols, "*", total_rows
    )


def _report(result: DataFrame, view: str) -> None:
    actions = [
        partial(views.report_preview, result, view, _PREVIEW_ROWS),
        partial(views.report_count, result, view),
    ]
    run_concurrently(result.sparkSession, actions)
