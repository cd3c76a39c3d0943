"""Load source files into a typed table and publish it as a session view."""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from thriftwatt.concurrency import run_concurrently
from thriftwatt.errors import require_text
from thriftwatt.functions.names import named
from thriftwatt.settings import Settings
from thriftwatt.sources.deliveries import Deliveries, Field, FileReader
from thriftwatt.sources.inference import with_inferred_fields
from thriftwatt.storage import views
from thriftwatt.storage.workspace import materialize_as_parquet, create_unique_folder

log = logging.getLogger(__name__)


def load_files(
    spark: SparkSession, location: str, view: str, fields: Sequence[Field]
) -> DataFrame:
    """Load `fields` from the files at `location`, publish them as `view` and report the schema and a preview.

    Rows are materialized as Parquet in the shared folder, so later queries do not reread or reparse
    the files. Files missing a required column are skipped. The `<view>_files` view, also saved as
    Parquet, lists every file with its delimiter and missing columns.
    """
    require_text(view, "the view name")
    return _load(spark, FileReader.at(spark, [location], fields), view)


def load_all_columns(
    spark: SparkSession,
    location: str,
    view: str,
    known: Sequence[Field] = (),
    *,
    safe_names: bool = False,
) -> DataFrame:
    """Like `load_files`, but load the `known` fields plus all other columns. Schema inference costs an extra scan."""
    require_text(view, "the view name")
    deliveries = Deliveries.at(spark, location)
    return _load(
        spark,
        FileReader(
            deliveries, with_inferred_fields(deliveries, known, safe_names=safe_names)
        ),
        view,
    )


def load_query_view(
    spark: SparkSession,
    location: str,
    view: str,
    fields: Sequence[Field],
    settings: Settings,
) -> DataFrame:
    """Publish a view for stored queries, which reference columns by their source header names.

    The view contains only `fields`, or all columns if the `files.all_columns` setting is true. The
    returned DataFrame uses the field names instead of the header names.
    """
    loader = load_all_columns if settings.flag("files.all_columns") else load_files
    df = loader(
        spark, location, view, [replace(field, name=field.header) for field in fields]
    )
    return df.select(
        "file_id", *(named(field.header).alias(field.name) for field in fields)
    )


def _load(spark: SparkSession, reader: FileReader, view: str) -> DataFrame:
    write_actions = [
        lambda: materialize_as_parquet(reader.rows(), "loaded"),
        lambda: _list_files(spark, reader, view),
    ]
    df, _ = run_concurrently(spark, write_actions)
    views.publish(df, view)
    views.log_schema(df, view)
    views.log_views(spark)
    views.report_preview(df, view, 10)
    return df


def _list_files(spark: SparkSession, reader: FileReader, view: str) -> None:
    files_df = reader.files().drop("bad_header")
    location = f"{create_unique_folder(spark, 'loaded')}/files"
    views.publish(files_df, f"{view}_files").write.parquet(location)
    log.info("The files of %s and their delimiters are listed at %s", view, location)
    reader.report_skipped(location)
