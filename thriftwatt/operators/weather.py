"""Aggregate raw weather readings into daily and weekly regional temperature statistics.

The statistics are the count `n_obs`, the sum `temp_sum`, the mean `temp_moy` and the minimum `temp_min`,
plus `first_received` and `last_received`. All support partial aggregation, so skewed data (a region or
relay that sends a third of the feed) is reduced map-side before any shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampType

from thriftwatt.domain import VALID_TEMPERATURE_RANGE
from thriftwatt.functions.names import named
from thriftwatt.functions.parsing import evaluate_once, decimal_number, utc_time
from thriftwatt.functions.weeks import iso_year, week_end, week_label
from thriftwatt.limits import is_large
from thriftwatt.operators.sequences import group_consecutive_runs, interpolate_weeks


def standardize_columns(
    raw_df: DataFrame, date_col: str, region_col: str, temperature_col: str
) -> DataFrame:
    """Select the three weather columns under their standard names, parsing string temperatures."""
    readings = raw_df.select(named(date_col), named(region_col), named(temperature_col))
    readings = readings.toDF("date_obs", "region_name", "temperature_c")
    value = F.col("temperature_c")
    is_string = isinstance(readings.schema["temperature_c"].dataType, StringType)
    return readings.withColumn(
        "temperature_c", decimal_number(value) if is_string else value.cast("double")
    )


def with_observation_time(readings: DataFrame) -> DataFrame:
    """Add `observed_at` and `day` in UTC from `date_obs`, which may be a string, date or timestamp."""
    date_obs = F.col("date_obs")
    data_type = readings.schema["date_obs"].dataType
    if isinstance(data_type, StringType):
        observed_at = evaluate_once(utc_time(date_obs))
    elif isinstance(data_type, TimestampType):
        observed_at = F.timestamp_add(
            "MICROSECOND",
            F.unix_micros(date_obs),
            F.lit("1970-01-01").cast("timestamp_ntz"),
        )
    else:
        observed_at = date_obs.cast("timestamp_ntz")
    return readings.withColumn("observed_at", observed_at).withColumn(
        "day", F.col("observed_at").cast("date")
    )


def filter_plausible_temperatures(readings: DataFrame) -> DataFrame:
    """Keep readings whose temperature is non-null and within the valid range."""
    return readings.where(F.col("temperature_c").between(*VALID_TEMPERATURE_RANGE))


def filter_valid_region_and_time(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null `region` and a parseable timestamp, adding `observed_at` and `day`."""
    return (
        with_observation_time(readings)
        .withColumnRenamed("region_name", "region")
        .dropna(subset=["region", "day"])
    )


def filter_known_regions(summary: DataFrame, regions: DataFrame) -> DataFrame:
    """Keep the rows of a regional `summary` whose `region` has an exact match in `regions`.

    Spark pushes this semi join down to the readings when it can broadcast the regions. Applying it
    after the aggregation ensures that it never shuffles raw readings by region.
    """
    return summary.join(regions.select("region"), "region", "left_semi")


def compute_subtotals(readings: DataFrame) -> DataFrame:
    """Convert readings to partial aggregates for `merge_subtotals`, with their `region` and `day`.

    Timestamp parsing costs several times more than all other per-row work. Stations report at the
    same times, so a large feed is pre-aggregated by the raw `date_obs` value, which leaves few
    timestamps to parse.
    """
    temperature = F.col("temperature_c")
    received_at = (
        F.col("received_at")
        if "received_at" in readings.columns
        else F.lit(None).cast("timestamp_ntz")
    )
    subtotals = readings.select(
        F.col("region_name").alias("region"),
        "date_obs",
        temperature.isNotNull().cast("bigint").alias("n_obs"),
        temperature.alias("temp_sum"),
        temperature.alias("temp_min"),
        received_at.alias("first_received"),
        received_at.alias("last_received"),
    )
    return with_observation_time(
        merge_subtotals(subtotals, "date_obs") if is_large(readings) else subtotals
    )


def merge_subtotals(subtotals: DataFrame, *keys: Column | str) -> DataFrame:
    """Merge partial aggregates from `compute_subtotals`, or from this function, by region and `keys`."""
    return subtotals.groupBy("region", *keys).agg(
        F.sum("n_obs").alias("n_obs"),
        F.sum("temp_sum").alias("temp_sum"),
        F.try_divide(F.sum("temp_sum"), F.sum("n_obs")).alias("temp_moy"),
        F.min("temp_min").alias("temp_min"),
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
    )


def aggregate_by_week_label(readings: DataFrame, *, iso: bool) -> DataFrame:
    """Aggregate temperatures by `region`, `annee` and `week`. Unparseable timestamps are grouped under null labels."""
    return merge_subtotals(compute_subtotals(readings), *week_label("day", iso=iso))


def aggregate_by_week_end(readings: DataFrame) -> DataFrame:
    """Aggregate temperatures by `region` and full week, labelled by `week_end` and by ISO `annee` and `week`."""
    weekly_df = merge_subtotals(
        compute_subtotals(readings).dropna(subset=["region", "day"]),
        week_end("day").alias("week_end"),
    )
    return weekly_df.select("*", *week_label("week_end", iso=True))


def aggregate_by_day(readings: DataFrame) -> DataFrame:
    """Aggregate temperatures by `region` and `day`."""
    return merge_subtotals(
        compute_subtotals(readings).dropna(subset=["region", "day"]), "day"
    )


def aggregate_trusted_days(readings: DataFrame, regions: DataFrame) -> DataFrame:
    """Apply `aggregate_by_day` to plausible readings from known regions."""
    return filter_known_regions(
        aggregate_by_day(filter_plausible_temperatures(readings)), regions
    )


def trusted_weeks(readings: DataFrame, regions: DataFrame) -> DataFrame:
    """Apply `aggregate_by_week_end` to plausible readings from known regions."""
    return filter_known_regions(
        aggregate_by_week_end(filter_plausible_temperatures(readings)), regions
    )


def degree_days(daily_df: DataFrame, base_temp: float = 18.0) -> DataFrame:
    """Compute heating degree days per region and ISO week: the sum of daily shortfalls below `base_temp`."""
    shortfall = base_temp - F.col("temp_moy")
    return daily_df.groupBy("region", *week_label("day", iso=True)).agg(
        F.count("*").cast("int").alias("n_days"),
        F.sum(F.when(shortfall >= 1e-9, shortfall).otherwise(0.0)).alias("degree_days"),
    )


def cold_spells(
    daily_df: DataFrame, threshold: float = 5.0, min_days: int = 3
) -> DataFrame:
    """Find runs of at least `min_days` consecutive days with a mean temperature below `threshold`."""
    return (
        group_consecutive_runs(
            daily_df.where(F.round("temp_moy", 6) < threshold),
            ["region"],
            "day",
            step_days=1,
        )
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").cast("int").alias("n_days"),
            F.min("temp_min").alias("temp_min"),
        )
        .where(F.col("n_days") >= min_days)
        .drop("run")
    )


def audit_year_end_weeks(daily_df: DataFrame) -> DataFrame:
    """Compare counts and mean temperatures for the week labels where calendar and ISO years disagree."""
    labels = F.array(
        *(
            F.struct(F.lit(iso).alias("is_iso"), *week_label("day", iso=iso))
            for iso in (False, True)
        )
    )
    agg_exprs = []
    for year_type, condition in (
        ("calendar", ~F.col("is_iso")),
        ("iso", F.col("is_iso")),
    ):
        n_obs = F.sum(F.when(condition, F.col("n_obs")).otherwise(0))
        mean = F.try_divide(F.sum(F.when(condition, F.col("temp_sum"))), n_obs)
        agg_exprs += [n_obs.alias(f"n_{year_type}"), mean.alias(f"temp_{year_type}")]
    return (
        daily_df.select("*", F.inline(labels))
        .groupBy("region", "annee", "week")
        .agg(*agg_exprs, F.bool_or(F.year("day") != iso_year("day")).alias("affected"))
        .where("affected")
        .drop("affected")
    )


def with_temperature_anomaly(weekly_df: DataFrame) -> DataFrame:
    """Add `temp_normal`, the mean of the same week in the `n_years` other years, and the `anomaly` from it."""
    week_window = Window.partitionBy("region", "week")
    n_years = F.count("*").over(week_window) - 1
    normal = F.try_divide(
        F.sum("temp_moy").over(week_window) - F.col("temp_moy"), n_years
    )
    anomaly = F.col("temp_moy") - F.col("temp_normal")
    with_normals = weekly_df.withColumns(
        {"n_years": n_years.cast("int"), "temp_normal": normal}
    )
    return with_normals.withColumn(
        "anomaly", F.when(F.abs(anomaly) <= 1e-9, 0.0).otherwise(anomaly)
    )


def fill_gaps(weekly_df: DataFrame) -> DataFrame:
    """Fill missing weeks between each region's first and last week by linear interpolation."""
    return interpolate_weeks(weekly_df, ["region"], ["temp_moy"])


def compute_monthly_quantiles(readings: DataFrame) -> DataFrame:
    """Compute approximate 5%, 50% and 95% quantiles per region and month, with at most 0.1% rank error."""
    return (
        filter_valid_region_and_time(readings)
        .groupBy("region", F.trunc("day", "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_obs"),
            F.percentile_approx("temperature_c", [0.05, 0.5, 0.95], 1000).alias("q"),
        )
        .selectExpr(
            "region",
            "month_start",
            "n_obs",
            "q[0] AS p05",
            "q[1] AS p50",
            "q[2] AS p95",
        )
    )
