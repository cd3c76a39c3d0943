"""Estimate the weather-normalized consumption missing from the regional feed.

1. Compute each region's baseline heating degrees per week of the year from its full weather history.
2. Estimate each series' sensitivity to cold from year-to-year differences in the same week, which
   controls for holidays and other seasonal effects.
3. Adjust each week to baseline weather, then average across years and smooth over neighbouring
   weeks. This gives the seasonal profile of the normal.
4. Rescale the profile, because it includes the energy-saving years whereas the published normal
   reflects earlier habits. The target is the level that the segment feed publishes for the series or,
   for a series missing from that feed, the level of its own first year.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from thriftwatt.domain import SEGMENTS
from thriftwatt.functions.weeks import week_label
from thriftwatt.models.forecast import nullify_outliers
from thriftwatt.models.heating import SERIES_KEY, heating_degrees
from thriftwatt.operators.regional import WEEK_KEY
from thriftwatt.operators.skew import gathered, join_lookup
from thriftwatt.operators.weather import (
    filter_plausible_temperatures,
    aggregate_by_week_end,
)

_SERIES_WEEK_KEY = (*SERIES_KEY, "annee", "week")


def compute_heating_anomalies(readings: DataFrame) -> DataFrame:
    """Compute `cold` per region and ISO week: observed heating degrees minus those at the seasonal mean temperature."""
    weeks = aggregate_by_week_end(filter_plausible_temperatures(readings))
    weeks = weeks.withColumn(
        "usual", _seasonal_moving_average("temp_moy", ["region"], reach=2)
    )
    return weeks.select(
        *WEEK_KEY,
        (heating_degrees(F.col("temp_moy")) - heating_degrees(F.col("usual"))).alias(
            "cold"
        ),
    )


def combine_weekly_feeds(
    regional_weeks: DataFrame, segment_weeks: DataFrame
) -> DataFrame:
    """Return the regional feed's latest `valeur` per series and week, with the `published_normal` if available."""
    actuals = regional_weeks.where("valeur IS NOT NULL").select(
        *_SERIES_WEEK_KEY, F.struct("published_at", "valeur", "region").alias("actual")
    )
    normals = segment_weeks.where("conso_lissee_tn_ref > 0").select(
        "zone_id",
        F.col("segment_client").alias("categorie"),
        *week_label("date_fin", iso=True),
        F.struct(
            "published_at", F.col("conso_lissee_tn_ref").alias("published_normal")
        ).alias("normal"),
    )
    return gathered(
        actuals.unionByName(normals, allowMissingColumns=True),
        ["zone_id"],
        _get_latest_feed_values,
    )


def rebuild_normals(weeks: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Add the normal `conso_tn`, its scaling `basis` and the `is_sober` flag to the output of `combine_weekly_feeds`."""
    series_window = Window.partitionBy(*SERIES_KEY)
    week_window = Window.partitionBy(*SERIES_KEY, "week")
    both_non_null = F.col("clean").isNotNull() & F.col("cold").isNotNull()

    def demean_by_week(value_col: str) -> Column:
        value = F.when(both_non_null, F.col(value_col))
        return value - F.avg(value).over(week_window)

    # A ridge penalty of 1 shrinks the slope towards 0 when the weather barely varies between years.
    slope = F.sum(F.expr("d_clean * d_cold")).over(series_window) / (
        F.sum(F.expr("d_cold * d_cold")).over(series_window) + 1
    )
    profiles = (
        join_lookup(weeks, anomalies, WEEK_KEY, "left")
        .withColumn("clean", nullify_outliers("valeur"))
        .withColumns(
            {"d_clean": demean_by_week("clean"), "d_cold": demean_by_week("cold")}
        )
        .withColumn(
            "corrected", F.col("clean") - F.coalesce(slope * F.col("cold"), F.lit(0.0))
        )
        .withColumn("shape", _seasonal_moving_average("corrected", SERIES_KEY, reach=1))
        .withColumn(
            "in_first_year",
            F.row_number().over(series_window.orderBy("annee", "week")) <= 52,
        )
    )
    published_scale = F.median(F.try_divide("published_normal", "shape")).over(
        series_window
    )
    first_year_scale = F.median(
        F.when(F.col("in_first_year"), F.try_divide("corrected", "shape"))
    ).over(series_window)
    return (
        profiles.withColumns(
            {"published": published_scale, "first_year": first_year_scale}
        )
        .withColumn("conso_tn", F.expr("shape * coalesce(published, first_year, 1)"))
        .selectExpr(
            "zone_id",
            "region",
            "categorie",
            "annee",
            "week",
            "valeur",
            "conso_tn",
            "valeur < conso_tn AS is_sober",
            "if(published IS NULL, 'first_year', 'published') AS basis",
            "published_normal",
        )
    )


def _get_latest_feed_values(feeds: DataFrame) -> DataFrame:
    return (
        feeds.where(
            F.col("categorie").isin(*SEGMENTS)
            & F.col("annee").isNotNull()
            & F.col("week").between(1, 53)
        )
        .groupBy(*_SERIES_WEEK_KEY)
        .agg(F.max("actual").alias("actual"), F.max("normal").alias("normal"))
        .where(F.col("actual").isNotNull())
        .select(
            *_SERIES_WEEK_KEY,
            "actual.region",
            "actual.valeur",
            "normal.published_normal",
        )
    )


def _seasonal_moving_average(value_col: str, keys: Sequence[str], reach: int) -> Column:
    """Average `value_col` across all years over `reach` weeks on either side, wrapping around the year boundary."""

    def build_window(week_index: Column) -> WindowSpec:
        return Window.partitionBy(*keys).orderBy(week_index).rangeBetween(-reach, reach)

    week = F.least("week", F.lit(52))
    calendar_avg = F.avg(value_col).over(build_window(week))
    shifted_avg = F.avg(value_col).over(build_window((week + 26) % 52))
    return F.when(week.between(14, 39), calendar_avg).otherwise(shifted_avg)
