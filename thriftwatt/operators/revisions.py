"""Revision history and publication delays for the segment feed's figures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thriftwatt.operators.sequences import (
    greatest_per_key,
    with_range_bucket,
    with_lag_and_lead,
)
from thriftwatt.operators.skew import compute_salt_factors
from thriftwatt.operators.sobriety import (
    FIGURE_KEY,
    FIGURE_PRECEDENCE,
    is_sober,
    rename_segment_columns,
    filter_valid_figures,
)

_MEASURES = ("conso_tr", "conso_tn")


def build_revision_history(segment_weeks: DataFrame) -> DataFrame:
    """Return each figure's versions with their validity intervals (SCD type 2).

    Republishing unchanged values does not create a version. Publications per figure are unbounded,
    so skewed keys are detected by count and sorted separately in range buckets. All other keys
    need only one shuffle.
    """
    publications = (
        rename_segment_columns(segment_weeks)
        .select(*FIGURE_KEY, *FIGURE_PRECEDENCE)
        .dropna(subset=FIGURE_KEY)
    )
    salt_factor = compute_salt_factors(publications, FIGURE_KEY)
    non_skewed = (
        publications if salt_factor is None else publications.where(salt_factor == 1)
    )
    versions = _build_versions(
        _deduplicate_publications(non_skewed.repartition(*FIGURE_KEY))
    )
    if salt_factor is None:
        return versions
    skewed = with_range_bucket(
        _deduplicate_publications(publications.where(salt_factor > 1)),
        FIGURE_KEY,
        ["published_at"],
    )
    return versions.unionByName(_build_versions(skewed))


def compute_publication_delays(
    segment_weeks: DataFrame, due_days: int = 7
) -> DataFrame:
    """Summarize days to first publication and count late and republished figures, per segment and month.

    The percentiles are exact. They are computed over whole days, so the aggregation state stays small.
    """
    by_figure = filter_valid_figures(segment_weeks).groupBy(*FIGURE_KEY)
    return (
        by_figure.agg(
            F.min("published_at").alias("first"), F.max("published_at").alias("last")
        )
        .withColumn("days", F.datediff("first", "date_fin"))
        .groupBy("segment", F.trunc("date_fin", "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_figures"),
            F.count_if(F.col("days") > due_days).alias("n_late"),
            F.count_if(F.col("last") > F.col("first")).alias("n_republished"),
            F.percentile("days", 0.5).alias("median_days"),
            F.percentile("days", 0.99).alias("p99_days"),
            F.max("days").alias("max_days"),
        )
    )


def compare_first_estimates(segment_weeks: DataFrame, due_days: int = 7) -> DataFrame:
    """Compare territory-wide savings as known after `due_days` with the latest values, per segment and date.

    A single aggregation selects each figure's latest on-time publication and its latest overall.
    """
    publication = F.struct(*FIGURE_PRECEDENCE)
    on_time_publication = F.when(
        F.datediff("published_at", "date_fin") <= due_days, publication
    )
    return (
        filter_valid_figures(segment_weeks)
        .groupBy(*FIGURE_KEY)
        .agg(
            F.max(on_time_publication).alias("first"), F.max(publication).alias("final")
        )
        .groupBy("segment", "date_fin")
        .agg(*_estimate_aggregates("first"), *_estimate_aggregates("final"))
        .withColumn(
            "overturned", (F.col("saved_first") > 0) != (F.col("saved_final") > 0)
        )
    )


def _estimate_aggregates(stage: str) -> list[Column]:
    total_savings = F.sum(F.col(f"{stage}.conso_tn") - F.col(f"{stage}.conso_tr"))
    return [
        F.count(stage).alias(f"n_zones_{stage}"),
        F.round(total_savings, 3).alias(f"saved_{stage}"),
    ]


def _deduplicate_publications(publications: DataFrame) -> DataFrame:
    return greatest_per_key(publications, [*FIGURE_KEY, "published_at"], _MEASURES)


def _build_versions(publications: DataFrame) -> DataFrame:
    changes = (
        with_lag_and_lead(publications, FIGURE_KEY, "published_at", _MEASURES)
        .where(
            "position = 1 OR NOT (conso_tr <=> previous.conso_tr AND conso_tn <=> previous.conso_tn)"
        )
        .select(*publications.columns)
    )
    current_is_sober = F.coalesce(is_sober(), F.lit(False))
    previous_is_sober = F.expr("coalesce(previous.conso_tr < previous.conso_tn, false)")
    return with_lag_and_lead(changes, FIGURE_KEY, "published_at", _MEASURES).select(
        *FIGURE_KEY,
        F.col("position").alias("version_no"),
        *_MEASURES,
        F.col("published_at").alias("valid_from"),
        F.col("following.published_at").alias("valid_to"),
        current_is_sober.alias("is_sober"),
        ((F.col("position") > 1) & (current_is_sober != previous_is_sober)).alias(
            "overturned"
        ),
    )
