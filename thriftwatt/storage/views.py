"""Helpers for registering temporary views and reporting their schemas and contents."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thriftwatt.errors import require_text
from thriftwatt.functions.names import quote_identifier

log = logging.getLogger(__name__)


def publish(rows: DataFrame, view_name: str) -> DataFrame:
    """Create or replace the temporary view `view_name` from `rows`, and return `rows`."""
    rows.createOrReplaceTempView(
        quote_identifier(require_text(view_name, "the view name"))
    )
    return rows


def log_schema(rows: DataFrame, name: str) -> None:
    """Log the columns and their types."""
    log.info("Schema of %s:\n%s", name, rows.schema.treeString())


def report_preview(rows: DataFrame, name: str, n_rows: int) -> None:
    """Log the first `n_rows` rows, untruncated."""
    log.info("First %d rows of %s:\n%s", n_rows, name, format_preview(rows, n_rows))


def format_preview(rows: DataFrame, n_rows: int) -> str:
    """Format the first `n_rows` rows as an aligned text table, without truncating values."""
    preview_df = rows.toDF(
        *(f"column_{index}" for index in range(len(rows.columns)))
    ).limit(n_rows)
    string_df = preview_df.select(
        *(
            F.coalesce(F.col(name).cast("string"), F.lit("NULL"))
            for name in preview_df.columns
        )
    )
    lines = [rows.columns, *string_df.collect()]
    widths = [max(map(len, column)) for column in zip(*lines, strict=True)]
    return "\n".join(
        " | ".join(map(str.ljust, line, widths)).rstrip() for line in lines
    )


def report_count(rows: DataFrame, name: str) -> int:
    """Log and return the row count."""
    n_rows = rows.count()
    log.info("%s holds %d rows", name, n_rows)
    return n_rows


def log_views(spark: SparkSession) -> None:
    """Log the names of the session's views."""
    log.info(
        "Views of the session: %s",
        ", ".join(row.viewName for row in spark.sql("SHOW VIEWS").collect()),
    )


def describe_views(spark: SparkSession, view_names: Sequence[str]) -> DataFrame:
    """Return one row per column of the given views, with its data type and the view's row count."""
    return reduce(
        DataFrame.unionByName,
        (_describe_view(spark, view_name) for view_name in view_names),
    )


def _describe_view(spark: SparkSession, view_name: str) -> DataFrame:
    catalog_entry = spark.catalog.getTable(quote_identifier(view_name))
    df = spark.table(quote_identifier(view_name))
    column_structs = [
        F.struct(
            F.lit(position).alias("col_no"),
            F.lit(name).alias("col_name"),
            F.lit(data_type).alias("data_type"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(F.count("*").alias("n_rows")).select(
        F.lit(catalog_entry.name).alias("view_name"),
        F.inline(F.array(*column_structs)),
        F.lit(catalog_entry.isTemporary).alias("is_temporary"),
        "n_rows",
    )
