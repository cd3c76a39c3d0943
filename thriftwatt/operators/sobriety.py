"""Filters and aggregations for sober weeks, in which actual consumption is strictly below weather-normal."""

from collections.abc import Collection

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thriftwatt.domain import SEGMENTS
from thriftwatt.functions.names import named
from thriftwatt.operators.sequences import greatest_per_key
from thriftwatt.operators.skew import gathered

FIGURE_KEY = ("zone_id", "segment", "date_fin")
FIGURE_PRECEDENCE = ("published_at", "conso_tr", "conso_tn")

_HALF_KWH_IN_MWH = 0.0005


def is_sober() -> Column:
    """Return whether actual consumption is strictly below normal, or null if either is null."""
    return F.col("conso_tr") < F.col("conso_tn")


def saving() -> Column:
    """Return normal minus actual consumption, which is negative when actual exceeds normal."""
    return F.col("conso_tn") - F.col("conso_tr")


def ratio_to_normal(amount: Column | str, normal: Column | str = "conso_tn") -> Column:
    """Divide `amount` by the total `normal`. Return null unless `normal` is positive to the nearest kWh."""
    amount, normal = (
        F.col(value) if isinstance(value, str) else value for value in (amount, normal)
    )
    return F.when(normal >= _HALF_KWH_IN_MWH, amount / normal)


def rename_segment_columns(segment_weeks: DataFrame) -> DataFrame:
    """Rename the segment feed's columns to their output names: `segment`, `conso_tr` and `conso_tn`."""
    return segment_weeks.withColumnsRenamed(
        {
            "segment_client": "segment",
            "conso_lissee_tr_ref": "conso_tr",
            "conso_lissee_tn_ref": "conso_tn",
        }
    )


def filter_sober_rows(
    segment_weeks: DataFrame, segments: Collection[str] = SEGMENTS
) -> DataFrame:
    """Return all sober rows for the given segments, including duplicates and revisions. Supports streaming."""
    return rename_segment_columns(segment_weeks).where(
        F.col("segment").isin(*segments) & is_sober()
    )


def sober_weeks(segment_weeks: DataFrame, segment: str) -> DataFrame:
    """Return one segment's sober rows with columns `date_fin`, `week`, `segment`, `conso_tr` and `conso_tn`."""
    return filter_sober_rows(segment_weeks, [segment]).select(
        "date_fin", "week", "segment", "conso_tr", "conso_tn"
    )


def sort_by_date(df: DataFrame) -> DataFrame:
    """Sort by `date_fin`, nulls first.

    Sorting by date alone would cap parallelism at a few hundred tasks and send a hot date to a single task.
    Breaking ties with a hash of the row and its source lets range partitioning split a date across tasks.
    """
    try:
        file_metadata = df.metadataColumn("_metadata")
        source_cols = [file_metadata["file_path"], file_metadata["file_block_start"]]
    except AnalysisException:
        # Use only as a fallback for non-file sources, because this expression blocks predicate pushdown.
        source_cols = [F.spark_partition_id()]
    return df.orderBy("date_fin", F.hash(*map(named, df.columns), *source_cols))


def filter_valid_figures(segment_weeks: DataFrame) -> DataFrame:
    """Keep rows in the study's segments whose date and both measures are non-null."""
    is_complete = F.expr(
        "date_fin IS NOT NULL AND conso_tr IS NOT NULL AND conso_tn IS NOT NULL"
    )
    valid_df = rename_segment_columns(segment_weeks).where(
        F.col("segment").isin(*SEGMENTS) & is_complete
    )
    return valid_df.select(*FIGURE_KEY, *FIGURE_PRECEDENCE)


def latest_figures(figures: DataFrame) -> DataFrame:
    """Keep the latest figure per zone, segment and date, breaking ties by highest actual, then normal consumption."""
    return greatest_per_key(figures, FIGURE_KEY, FIGURE_PRECEDENCE)


def get_latest_figures(segment_weeks: DataFrame) -> DataFrame:
    """Return the latest valid figure per zone, segment and date, as input for downstream analyses.

    A large feed is repartitioned by zone with `gathered`, so later per-zone operations need no further shuffle.
    """
    return gathered(
        segment_weeks, ["zone_id"], lambda df: latest_figures(filter_valid_figures(df))
    )


def national_totals(figures: DataFrame) -> DataFrame:
    """Sum the latest figures of all zones by segment and date."""
    return figures.groupBy("segment", "date_fin").agg(
        F.count("*").alias("n_zones"),
        F.count_if(is_sober()).alias("n_sober"),
        F.sum("conso_tr").alias("conso_tr"),
        F.sum("conso_tn").alias("conso_tn"),
        F.max("published_at").alias("last_published"),
    )


def compute_national_sobriety(figures: DataFrame) -> DataFrame:
    """Return `national_totals` with an `is_sober` flag, true when savings are positive to the nearest kWh."""
    return (
        national_totals(figures)
        .drop("last_published")
        .withColumn("is_sober", F.round(saving(), 3) > 0)
    )


def build_monthly_zone_sketches(sober_df: DataFrame) -> DataFrame:
    """Count sober rows and build a HyperLogLog sketch of their zones, by segment and month.

    A sketch takes at most 16 KiB and has a standard error of 0.8%.
    """
    return (
        sober_df.where(F.col("date_fin").isNotNull())
        .groupBy("segment", F.trunc("date_fin", "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_rows"), F.hll_sketch_agg("zone_id", 14).alias("zones")
        )
    )


def estimate_distinct_zones(sketches: DataFrame) -> DataFrame:
    """Estimate distinct zone counts per month, per year and overall by merging the monthly sketches."""
    periods = F.array(
        F.date_format("month_start", "yyyy-MM"),
        F.date_format("month_start", "yyyy"),
        F.lit("all"),
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("segment", "period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("zones")).alias("n_zones"),
        )
    )
