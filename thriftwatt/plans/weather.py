"""Queries on the weather readings and their stations.

Timestamps are ISO strings, interpreted as UTC if they have no offset; day and week boundaries use UTC.
A reading is *trusted* if its timestamp parses, its region exactly matches one in `study_regions`, and
its temperature is between -60 and 60 degrees. Readings are not deduplicated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thriftwatt.domain import DEFAULT_REGION, WEEKLY_WEATHER_VIEW
from thriftwatt.functions.weeks import week_end
from thriftwatt.operators import nearest, stations, weather
from thriftwatt.operators.savings import with_region
from thriftwatt.sources.tables import read_table, read_tables
from thriftwatt.storage import views


def weather_weekly(
    spark: SparkSession,
    data_dir: str,
    *,
    region: str = DEFAULT_REGION,
    date_column: str = "date_obs",
    region_column: str = "region_name",
    temperature_column: str = "temperature_c",
) -> DataFrame:
    """Compute one region's weekly mean temperature from all its readings, and publish it as `meteo_agg`.

    One row per calendar year `annee` and ISO `week`, matching the regional reports. Readings with
    unparseable timestamps are grouped into one row with a null year and week.
    """
    raw_df = read_table(spark, data_dir, "weather_obs", declared=False)
    readings_df = weather.standardize_columns(
        raw_df, date_column, region_column, temperature_column
    )
    weekly_df = weather.aggregate_by_week_label(
        readings_df.where(F.col("region_name") == region), iso=False
    )
    return views.publish(
        weekly_df.select("region", "week", "annee", "temp_moy"), WEEKLY_WEATHER_VIEW
    )


def weather_weekly_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every region's weekly mean temperature without splitting weeks at the year boundary.

    One row per raw region name, ISO year `annee` and ISO `week`, with the count and mean of its
    temperatures, including implausible values.
    """
    weekly_df = weather.aggregate_by_week_end(
        read_table(spark, data_dir, "weather_obs")
    )
    return weekly_df.select("region", "annee", "week", "n_obs", "temp_moy")


def year_end_week_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error caused by labeling ISO weeks with calendar years, as the regional reports do.

    One row per region and label (`annee`, `week`) that gains or loses trusted readings as a result,
    with their count and mean under both the `calendar` and `iso` conventions.
    """
    return weather.audit_year_end_weeks(
        weather.aggregate_trusted_days(*_read_weather_and_regions(spark, data_dir))
    )


def heating_degree_days(
    spark: SparkSession, data_dir: str, *, base: float = 18.0
) -> DataFrame:
    """Compute each region's weekly heating degree days, which are proportional to heating demand.

    One row per region and ISO week. `degree_days` sums how far each daily mean of trusted readings
    fell below `base`, over the `n_days` that have such readings.
    """
    return weather.degree_days(
        weather.aggregate_trusted_days(*_read_weather_and_regions(spark, data_dir)),
        base,
    )


def cold_spells(
    spark: SparkSession, data_dir: str, *, below: float = 5.0, min_days: int = 3
) -> DataFrame:
    """Find runs of consecutive cold days, when demand peaks.

    One row per region and run of at least `min_days` days whose trusted readings average under `below`
    degrees, with its minimum temperature. A day without readings ends a run.
    """
    return weather.cold_spells(
        weather.aggregate_trusted_days(*_read_weather_and_regions(spark, data_dir)),
        below,
        min_days,
    )


def temperature_vs_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's weekly temperature anomaly relative to the seasonal normal.

    One row per region and ISO week with trusted readings. `temp_normal` is the mean of the same week in
    the `n_years` other years, and `anomaly` is the deviation from it. Both are null if no other year has data.
    """
    weekly_df = weather.with_temperature_anomaly(
        weather.trusted_weeks(*_read_weather_and_regions(spark, data_dir))
    )
    return weekly_df.select(
        "region", "annee", "week", "temp_moy", "n_years", "temp_normal", "anomaly"
    )


def fill_weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in each region's weekly temperatures, for analyses that need a continuous time series.

    One row per region and `week_end` from its first to its last week with trusted readings. Missing
    weeks are linearly interpolated from the nearest weeks on either side and flagged with `is_filled`.
    """
    return weather.fill_gaps(
        weather.trusted_weeks(*_read_weather_and_regions(spark, data_dir))
    )


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly temperature quantiles for each region, without sorting the readings.

    One row per region and month, with the exact count of trusted readings and their 5%, 50% and 95%
    quantiles. Each quantile is an actual reading with a rank error of at most 0.1% of that count.
    """
    readings_df, regions_df = _read_weather_and_regions(spark, data_dir)
    return weather.filter_known_regions(
        weather.compute_monthly_quantiles(
            weather.filter_plausible_temperatures(readings_df)
        ),
        regions_df,
    )


def station_balanced_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly mean temperatures with equal station weights, so high-frequency stations do not dominate.

    One row per region and ISO week. `temp_balanced` averages the trusted readings by day, then by
    station, then over the `n_stations`. `temp_moy` is their unweighted mean, and `top_share` is the
    fraction of readings from the most active station.
    """
    readings_df, regions_df = _read_weather_and_regions(spark, data_dir)
    return weather.filter_known_regions(
        stations.compute_balanced_weekly_means(stations.station_days(readings_df)),
        regions_df,
    )


def temperature_lapse_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the temperature lapse rate, for adjusting a station's readings to a zone's altitude.

    One row per region. `degrees_per_100m` is the least-squares slope of the stations' trusted daily
    means against altitude, within the `n_days` on which stations at different altitudes reported.
    """
    readings_df, regions_df = _read_weather_and_regions(spark, data_dir)
    rates_df = stations.estimate_lapse_rates(
        stations.station_days(readings_df),
        read_table(spark, data_dir, "weather_stations"),
    )
    return weather.filter_known_regions(rates_df, regions_df)


def station_outages(
    spark: SparkSession, data_dir: str, *, longer_than_hours: float = 48.0
) -> DataFrame:
    """Detect station outages, for maintenance and to explain weeks with sparse data.

    One row per gap exceeding `longer_than_hours` between a station's consecutive temperature
    readings, at `last_seen` and `next_seen`.
    """
    return stations.detect_outages(
        read_table(spark, data_dir, "weather_obs"), longer_than_hours
    )


def temperature_outliers(
    spark: SparkSession, data_dir: str, *, tolerance: float = 10.0
) -> DataFrame:
    """Detect readings that are outliers for their region and day.

    One row per reading more than `tolerance` degrees from `day_median`, the exact median for its raw
    region name and day. Days with fewer than three temperatures are skipped.
    """
    return stations.detect_outliers(
        read_table(spark, data_dir, "weather_obs"), tolerance
    )


def nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest weather station to each supply zone, regardless of region or distance.

    One row per zone, with ties broken by lowest `station_id`. `station_id` and `distance_m` are null
    if the zone has no coordinates or no station has any.
    """
    return nearest.find_nearest_stations(
        *read_tables(spark, data_dir, "supply_zones", "weather_stations")
    )


def zone_local_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each zone to its nearest station's weekly temperature, covering regions without a station too.

    One row per zone and `week_end` in the segment feed. `temp_local` is the weekly mean of plausible
    readings. Its `source` is the nearest `station`, falling back to the zone's `region` when the station
    has no data. Both columns are null if neither source has a reading.
    """
    feed_df, zones_df, readings_df = read_tables(
        spark, data_dir, "segment_weeks", "supply_zones", "weather_obs"
    )
    zone_weeks_df = (
        feed_df.select("zone_id", week_end("date_fin").alias("week_end"))
        .dropna()
        .distinct()
    )
    return stations.with_local_temperature(
        zone_weeks_df,
        with_region(nearest_station(spark, data_dir), zones_df),
        readings_df,
    )


def _read_weather_and_regions(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "weather_obs", "study_regions")
