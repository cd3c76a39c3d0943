"""Free-text label handling: view name sanitization, query routing and region matching.

Labels are deduplicated first, so string functions run once per distinct label instead of once per row.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thriftwatt.functions.names import folded, safe_identifier, map_label
from thriftwatt.operators.skew import Lookup, join_lookup
from thriftwatt.storage.workspace import checkpoint


def sanitize_names(labels: DataFrame) -> DataFrame:
    """Return each distinct `raw_name` with its `safe_name` and the number of labels sharing that name."""
    names = checkpoint(
        labels.select("raw_name")
        .dropna()
        .distinct()
        .withColumn("safe_name", safe_identifier(F.col("raw_name")))
    )
    collisions = (
        names.groupBy("safe_name")
        .agg(F.count("*").alias("n_sharing"))
        .where("n_sharing > 1")
    )
    return join_lookup(names, collisions, ["safe_name"], "left").selectExpr(
        "raw_name", "safe_name", "coalesce(n_sharing, 1) AS n_sharing"
    )


def resolve_query_routes(
    segment_weeks: DataFrame, query_keys: Mapping[str, str]
) -> DataFrame:
    """Return each segment label's row count, stored query key and view name (both null if unmapped)."""
    return (
        segment_weeks.groupBy(F.col("segment_client").alias("segment"))
        .agg(F.count("*").alias("n_rows"))
        .withColumn("query_key", map_label(F.col("segment"), query_keys))
        .withColumn(
            "view_name", F.concat(F.lit("result_"), F.translate("query_key", ".", "_"))
        )
    )


def resolve_regions(summary: DataFrame, regions: DataFrame) -> DataFrame:
    """Add the canonical `region` for each `raw_label`, or null if there is no match.

    An exact match takes precedence. Otherwise labels are matched on normalized text, unless that
    is ambiguous. `summary` is expected to have few rows per `raw_label`.
    """
    exact_lookup = regions.select(
        F.col("region").alias("raw_label"), F.col("region").alias("exact")
    )
    normalized_lookup = (
        regions.groupBy(folded(F.col("region")).alias("fold"))
        .agg(F.when(F.count("*") == 1, F.min("region")).alias("similar"))
        .where(F.col("fold") != "")
    )
    return (
        summary.withColumn("fold", folded(F.col("raw_label")))
        .join(exact_lookup, "raw_label", "left")
        .join(normalized_lookup, "fold", "left")
        .select(*summary.columns, F.coalesce("exact", "similar").alias("region"))
    )


def build_region_lookup(feed: DataFrame, label_col: str, regions: DataFrame) -> Lookup:
    """Build a lookup from each distinct `label_col` value (`raw_label`) to its canonical `region` and `n_rows`."""
    label_counts = feed.groupBy(F.col(label_col).alias("raw_label")).agg(
        F.count("*").alias("n_rows")
    )
    return Lookup.of(
        resolve_regions(label_counts, regions).select("raw_label", "region", "n_rows")
    )


def with_matched_region(
    feed: DataFrame, label_col: str, region_lookup: Lookup
) -> DataFrame:
    """Add `matched_region` to the feed, leaving the original label column unchanged."""
    matches = region_lookup.select("raw_label", F.col("region").alias("matched_region"))
    labelled = feed.withColumn("raw_label", F.col(label_col))
    return join_lookup(labelled, matches, ["raw_label"], "left").select(
        *feed.columns, "matched_region"
    )
