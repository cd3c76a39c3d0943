"""Queries that keep stored tables up to date and return their updated contents."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thriftwatt.functions.parsing import utc_literal
from thriftwatt.jobs.incremental import (
    REGIONAL_KEY,
    SEGMENT_KEY,
    RegionalStore,
    SegmentStore,
    WeeklyWeatherStore,
)
from thriftwatt.operators import revisions
from thriftwatt.sources.archive import restore_files
from thriftwatt.sources.tables import read_table, table_location
from thriftwatt.storage.stored_table import StoredTable
from thriftwatt.storage.workspace import (
    create_unique_folder,
    resolve_output_folder,
    scratch_folder,
)
from thriftwatt.streaming.running import split_into_waves


def upsert_segment_weeks(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the current weekly consumption table, one publication year at a time.

    Returns the latest publication per `zone_id`, `segment_client` and `date_fin`, even if its measures
    are null. Rows with a null key are quarantined. A rerun merges the years that have unprocessed rows.
    """
    store = SegmentStore(
        spark, resolve_output_folder(spark, output_dir, "current-segments")
    )
    store.merge(read_table(spark, data_dir, "segment_weeks"))
    current_df = store.figures.read()
    return current_df.select(
        *SEGMENT_KEY,
        "week",
        "conso_lissee_tr_ref",
        "conso_lissee_tn_ref",
        "published_at"
    )


def merge_regional_files(
    spark: SparkSession, data_dir: str, *, n_runs: int = 2
) -> DataFrame:
    """Replay the archived regional files through the incremental merge job in `n_runs` batches.

    Returns one row per zone, year, week and category, deduplicated by highest `file_id` and then by
    highest `valeur`. Lines with a null key are quarantined, and each file is recorded in a ledger.
    """
    store = RegionalStore(spark, create_unique_folder(spark, "current-regional"))
    with scratch_folder(spark, "inbox") as landing_dir:
        for batch in split_into_waves(
            read_table(spark, data_dir, "regional_csv"), "file_id", n_runs
        ):
            restore_files(batch, landing_dir)
            store.merge_new_files(landing_dir)
    return store.figures.read().select(*REGIONAL_KEY, "region", "valeur", "file_id")


def revision_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Store the SCD Type 2 history of each weekly figure so that past reports can be reproduced.

    Returns one row per zone, segment, date and `version_no`; a publication creates a version only if it
    changes a measure. A version applies from `valid_from` until `valid_to`, which is null for the current
    version. `overturned` marks a version whose `is_sober` flag differs from the previous one.
    """
    history = StoredTable(spark, resolve_output_folder(spark, output_dir, "revisions"))
    history.replace(
        revisions.build_revision_history(read_table(spark, data_dir, "segment_weeks"))
    )
    return history.read()


def refresh_weather_weekly(
    spark: SparkSession,
    data_dir: str,
    *,
    cut: datetime = datetime(2024, 1, 1),
    output_dir: str | None = None
) -> DataFrame:
    """Build the weekly weather table from readings received before `cut`, then merge later ones incrementally.

    Returns one row per region, calendar year and ISO week, with the same `n_obs` and `temp_moy` as a full
    rebuild. `status` indicates whether the incremental refresh `kept`, `added` or `updated` the week.
    """
    readings_path = table_location(data_dir, "weather_obs")
    store = WeeklyWeatherStore(
        spark, resolve_output_folder(spark, output_dir, "weekly-weather")
    )
    store.refresh(readings_path, received_before=cut)
    store.refresh(readings_path)
    status = (
        F.when(F.col("last_received") < utc_literal(cut), "kept")
        .when(F.col("first_received") >= utc_literal(cut), "added")
        .otherwise("updated")
    )
    return store.read().select(
        "region", "annee", "week", "n_obs", "temp_moy", status.alias("status")
    )
