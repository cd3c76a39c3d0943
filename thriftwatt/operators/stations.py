"""Station-level and reading-level weather analyses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thriftwatt.errors import require_positive
from thriftwatt.functions.weeks import week_end, week_label
from thriftwatt.limits import is_large
from thriftwatt.operators.median import compute_exact_medians
from thriftwatt.operators.skew import join_lookup
from thriftwatt.operators.weather import (
    filter_valid_region_and_time,
    filter_plausible_temperatures,
    with_observation_time,
)
from thriftwatt.storage.workspace import checkpoint

_MICROSECONDS_PER_HOUR = 3_600_000_000


def station_days(readings: DataFrame) -> DataFrame:
    """Compute the count (`n_obs`) and mean (`temp_moy`) of plausible readings per `station_id`, `region` and `day`.

    Each day is labelled with its ISO `annee` and `week`. A large feed is partitioned by station and week,
    so aggregating its days by these labels needs no further shuffle.
    """
    valid_df = filter_valid_region_and_time(filter_plausible_temperatures(readings))
    if is_large(readings):
        return _aggregate_days_by_week(valid_df)
    return (
        valid_df.groupBy("station_id", "region", "day")
        .agg(F.count("*").alias("n_obs"), F.avg("temperature_c").alias("temp_moy"))
        .select("*", *week_label("day", iso=True))
    )


def _aggregate_days_by_week(readings: DataFrame) -> DataFrame:
    """Aggregate to one row per station and week with per-weekday counts and sums, then explode the non-empty days.

    Repartitioning by week would shuffle every reading and send all those of a high-volume relay to one task.
    """
    # 4 January always lies in the first ISO week.
    sunday = F.date_add(
        week_end(F.make_date("annee", F.lit(1), F.lit(4))), 7 * (F.col("week") - 1)
    )

    def build_daily_stats(weekday: int) -> Column:
        temperature = F.when(F.col("weekday") == weekday, F.col("temperature_c"))
        return F.struct(
            F.date_sub(sunday, 6 - weekday).alias("day"),
            F.count(temperature).alias("n_obs"),
            F.try_divide(F.sum(temperature), F.count(temperature)).alias("temp_moy"),
        )

    return (
        readings.select(
            "station_id", "region", "day", "temperature_c", *week_label("day", iso=True)
        )
        .withColumn("weekday", F.weekday("day"))
        .groupBy("station_id", "region", "annee", "week")
        .agg(F.array(*map(build_daily_stats, range(7))).alias("days"))
        .select(
            "station_id",
            "region",
            F.inline(F.filter("days", lambda day: day.n_obs > 0)),
            "annee",
            "week",
        )
    )


def compute_balanced_weekly_means(daily_df: DataFrame) -> DataFrame:
    """Compute regional weekly means from `station_days`, weighting stations, and days within a station, equally."""
    week_cols = (
        ("annee", "week") if "week" in daily_df.columns else week_label("day", iso=True)
    )
    return (
        daily_df.groupBy("station_id", "region", *week_cols)
        .agg(
            F.avg("temp_moy").alias("station_mean"),
            F.sum(F.col("temp_moy") * F.col("n_obs")).alias("temp_sum"),
            F.sum("n_obs").alias("n_obs"),
        )
        .groupBy("region", "annee", "week")
        .agg(
            F.count("*").alias("n_stations"),
            F.avg("station_mean").alias("temp_balanced"),
            (F.sum("temp_sum") / F.sum("n_obs")).alias("temp_moy"),
            (F.max("n_obs") / F.sum("n_obs")).alias("top_share"),
        )
    )


def detect_outages(readings: DataFrame, longer_than_hours: float = 48) -> DataFrame:
    """Find gaps between a station's consecutive temperature readings that exceed `longer_than_hours`.

    Readings are grouped into time buckets of that length. No outage fits inside a bucket, so only each
    bucket's first and last timestamps need sorting, even for a relay that reports every second.
    """
    require_positive(longer_than_hours=longer_than_hours)
    max_gap_us = int(longer_than_hours * _MICROSECONDS_PER_HOUR)
    bucket = F.expr(
        f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '0000-01-01 00:00:00', observed_at) DIV {max_gap_us}"
    )
    buckets_df = (
        with_observation_time(readings.where(F.col("temperature_c").isNotNull()))
        .where(F.col("observed_at").isNotNull())
        .groupBy("station_id", bucket.alias("slot"))
        .agg(
            F.min("observed_at").alias("first_seen"),
            F.max("observed_at").alias("last_seen"),
        )
    )
    gap_us = F.timestamp_diff("MICROSECOND", "last_seen", "next_seen")
    return (
        buckets_df.withColumn(
            "next_seen",
            F.lead("first_seen").over(Window.partitionBy("station_id").orderBy("slot")),
        )
        .where(gap_us > max_gap_us)
        .select(
            "station_id",
            "last_seen",
            "next_seen",
            (gap_us / _MICROSECONDS_PER_HOUR).alias("gap_hours"),
        )
    )


def detect_outliers(
    readings: DataFrame, tolerance: float = 10.0, min_readings: int = 3
) -> DataFrame:
    """Find readings more than `tolerance` degrees from the exact median of their region and day."""
    valid_df = filter_valid_region_and_time(
        readings.where(F.col("temperature_c").isNotNull())
    )
    medians_df = (
        compute_exact_medians(valid_df, ["region", "day"], "temperature_c")
        .where(F.col("n_values") >= min_readings)
        .select("region", "day", F.col("median").alias("day_median"))
    )
    deviation = F.abs(F.col("temperature_c") - F.col("day_median"))
    return (
        join_lookup(valid_df, medians_df, ["region", "day"], "inner")
        .where((deviation > tolerance - 1) & (F.round(deviation, 6) > tolerance))
        .select("station_id", "region", "observed_at", "temperature_c", "day_median")
    )


def estimate_lapse_rates(daily_df: DataFrame, stations: DataFrame) -> DataFrame:
    """Estimate each region's temperature change per 100 m of altitude from `station_days`.

    Stations are compared only within the same day, so seasonality and station closures do not bias the slope.
    """
    altitudes_df = stations.select("station_id", "altitude_m").dropna()
    return (
        daily_df.join(altitudes_df, "station_id")
        .groupBy("region", "day")
        .agg(
            (F.max("altitude_m") > F.min("altitude_m")).alias("comparable"),
            F.regr_sxy("temp_moy", "altitude_m").alias("sxy"),
            F.regr_sxx("temp_moy", "altitude_m").alias("sxx"),
        )
        .where("comparable")
        .groupBy("region")
        .agg(
            F.count("*").alias("n_days"),
            (100 * F.sum("sxy") / F.sum("sxx")).alias("degrees_per_100m"),
        )
    )


def with_local_temperature(
    zone_weeks: DataFrame, sites: DataFrame, readings: DataFrame
) -> DataFrame:
    """Look up the station's mean temperature for each `zone_id` and `week_end`, falling back to the regional mean.

    `sites` maps each zone to its `station_id` and `region`. The readings are scanned once for both means.
    """
    weekly_sums_df = checkpoint(
        with_observation_time(filter_plausible_temperatures(readings))
        .groupBy(
            "station_id",
            F.col("region_name").alias("region"),
            week_end("day").alias("week_end"),
        )
        .agg(F.count("*").alias("n_obs"), F.sum("temperature_c").alias("temp_sum"))
    )
    joined_df = zone_weeks.join(sites, "zone_id", "left")
    for key, mean_col in (("station_id", "at_station"), ("region", "in_region")):
        means_df = weekly_sums_df.groupBy(key, "week_end").agg(
            (F.sum("temp_sum") / F.sum("n_obs")).alias(mean_col)
        )
        joined_df = join_lookup(joined_df, means_df, [key, "week_end"], "left")
    source = F.when(F.col("at_station").isNotNull(), "station").when(
        F.col("in_region").isNotNull(), "region"
    )
    temperature = F.coalesce("at_station", "in_region")
    return joined_df.select(
        "zone_id",
        "week_end",
        "station_id",
        temperature.alias("temp_local"),
        source.alias("source"),
    )


def audit_registry(
    readings: DataFrame, stations: DataFrame, regions: DataFrame
) -> DataFrame:
    """Reconcile the station registry with the feed, returning a status for each station found in either."""
    lookup_df = regions.select(
        F.col("region").alias("region_name"), F.col("region").alias("claimed")
    )
    counts_df = join_lookup(
        readings.groupBy("station_id", "region_name").count(),
        lookup_df,
        ["region_name"],
        "left",
    )
    registry_df = stations.select(
        "station_id",
        F.col("region_name").alias("region"),
        F.lit(True).alias("registered"),
    )

    def count_readings(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    status = (
        F.when(F.col("registered").isNull(), "unregistered")
        .when(F.col("n_rows") == 0, "silent")
        .when(F.col("region").isNull(), "no_region")
        .when(F.col("n_elsewhere") > 0, "conflicting")
        .otherwise("consistent")
    )
    return (
        counts_df.join(registry_df, "station_id", "full")
        .groupBy("station_id", "region", "registered")
        .agg(
            count_readings(F.lit(True)).alias("n_rows"),
            count_readings(F.col("claimed") != F.col("region")).alias("n_elsewhere"),
            count_readings(F.col("claimed").isNull()).alias("n_unplaced"),
        )
        .withColumn("status", status)
        .drop("registered")
    )
