"""Queries on energy savings, defined as normal minus actual consumption in MWh. Savings may be negative.

All use the *latest figures*: for each zone, date and one of the three segments, the latest publication
with both measures present. `annee` is the ISO year, and each zone's region is looked up in
`supply_zones`. Temperatures come from the trusted readings described in `plans.weather`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thriftwatt.functions.weeks import week_end
from thriftwatt.operators import savings, series, sobriety, weather, zones
from thriftwatt.sources.tables import read_table, read_tables


def weekly_bulletin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly national bulletin of savings and weather metrics.

    One row per segment and `week_end`. `saving_rate` is weekly savings divided by normal consumption,
    `four_week_rate` is the rolling four-week rate, and `saved_this_year` is the year-to-date total.
    `temp_weighted` and `temp_anomaly` are the regional temperatures and their deviations from other years,
    weighted by normal consumption.
    """
    return savings.build_bulletin(
        _load_regional_totals(spark, data_dir),
        weather.with_temperature_anomaly(_load_weekly_weather(spark, data_dir)),
    )


def savings_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up savings by segment, year and region, with subtotals for reporting.

    `depth` is 3 at the segment, year and region level, and decreases to 0 for the grand total as keys are
    rolled up from right to left. Each row has `n_weeks`, `sober_share` and `saved`.
    """
    return savings.rollup(
        _load_latest_figures(spark, data_dir), _load_zones(spark, data_dir)
    )


def monthly_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly figures by calendar month for comparison with bills and monthly statistics.

    One row per region (null if unknown), segment and month. A week that spans two months is prorated
    by day, so monthly and weekly totals reconcile. `n_days` is the number of days with data.
    """
    return savings.prorate_by_month(_load_regional_totals(spark, data_dir))


def winter_cumulative_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative savings from October to March for each region and segment.

    One row per known region, segment and date in those months. `winter` is the year the winter starts,
    and the `cum_` columns are running totals from the start of that winter through the date.
    """
    return savings.compute_winter_running_totals(_load_regional_totals(spark, data_dir))


def winter_peak_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether savings reduced the winter peak load, which determines grid capacity.

    One row per known region and `winter`. `week_end` identifies the week with the highest total consumption,
    `peak_tr`, and `temp_moy` is its temperature. `ratio` compares `peak_tr` with `peak_tn`, that winter's
    highest weekly normal total. Dates are rounded to the nearest Sunday before deduplication. Data entry
    errors are corrected before aggregation, as in `consumption_anomalies`; `n_repaired` counts them per winter.
    """
    nearest_sunday = week_end(F.date_sub("date_fin", 3))
    feed = read_table(spark, data_dir, "segment_weeks")
    figures = sobriety.get_latest_figures(feed.withColumn("date_fin", nearest_sunday))
    return savings.find_winter_peaks(
        series.repair_data_entry_errors(figures),
        _load_zones(spark, data_dir),
        _load_weekly_weather(spark, data_dir),
    )


def savings_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize savings by point-in-time customer count, so that regions of different sizes are comparable.

    One row per region (null if unknown), segment and year. Of its `n_weeks` figures, `n_counted` have a
    positive customer count in `zone_details` as of their date; the latest is used, with ties going to the
    largest. `customer_weeks` sums those counts, and `kwh_per_customer_week` is the savings of the matched
    figures divided by that sum.
    """
    details = read_table(spark, data_dir, "zone_details")
    return savings.compute_savings_per_customer(
        _load_latest_figures(spark, data_dir), _load_zones(spark, data_dir), details
    )


def segments_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot segments into columns to compare household and business savings within each zone.

    One row per zone and date, with one `saved_` column per segment (null if it has no figure) and counts
    of the segments that are present and that are sober (below normal consumption).
    """
    return savings.pivot_by_segment(_load_latest_figures(spark, data_dir))


def top_saving_zones(
    spark: SparkSession, data_dir: str, *, n_zones: int = 10
) -> DataFrame:
    """Return the top `n_zones` zones by savings for each segment and year.

    `rank_no` is the rank, with ties going to the lower `zone_id`. Zones missing from `supply_zones`
    are still ranked, with a null name and region.
    """
    return zones.get_top_zones(
        _load_latest_figures(spark, data_dir), _load_zones(spark, data_dir), n_zones
    )


def zone_peer_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each zone within its region by savings rate, so that zones of different sizes are comparable.

    One row per zone, segment and year with a known region and positive normal consumption. `saving_rate` is
    savings divided by normal consumption. `percentile` is the share of the `n_peers` with a lower rate,
    counting ties as half.
    """
    return zones.compute_peer_ranks(
        _load_latest_figures(spark, data_dir), _load_zones(spark, data_dir)
    )


def savings_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each year's savings are across zones.

    One row per segment and year, over the `n_savers` zones with positive savings: the total `saved`,
    the minimum number of zones accounting for 50% and 90% of it, and the `gini` coefficient.
    """
    return zones.compute_concentration(_load_latest_figures(spark, data_dir))


def savings_hotspots(
    spark: SparkSession, data_dir: str, *, cell_m: int = 25_000
) -> DataFrame:
    """Detect spatial clusters of zones with unusually high or low savings, across regional borders.

    One row per year and non-empty grid cell of `cell_m` metres, containing `n_zones` zones. `rate_around` is
    the mean savings rate of the `n_around` zones in that cell and adjacent cells. An absolute `z_score` above
    about 2 indicates a significant difference from the whole territory; it is null if no comparison is
    possible. Zone rates are clipped to [-1, 1] so that a data entry error cannot create a hotspot.
    """
    return zones.detect_hotspots(
        _load_latest_figures(spark, data_dir), _load_zones(spark, data_dir), cell_m
    )


def sobriety_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the rebound effect by counting the zones that continued saving from one winter to the next.

    One row per segment and `winter`, over zones with at least 13 figures in both that winter and the previous
    one. Zones are counted as `kept`, `lapsed`, `started` or `neither`; `retention` is the share of the
    previous winter's savers that continued saving.
    """
    return zones.compute_persistence(_load_latest_figures(spark, data_dir))


def sober_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive sober weeks to distinguish sustained savings from one-off results.

    One row per zone, segment and streak, with its first and last Sunday, length and savings. A missing or
    non-sober week ends a streak. Figures not dated on a Sunday are excluded.
    """
    return series.sober_streaks(_load_latest_figures(spark, data_dir))


def completed_segment_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in each zone's time series so that missing data does not understate totals.

    One row per zone, segment and `week_end` from the series' first figure to its last. Missing weeks are
    flagged `is_filled`, with both measures linearly interpolated between the nearest weeks on either side.
    """
    return series.fill_missing_weeks(_load_latest_figures(spark, data_dir))


def rolling_sobriety_ratio(
    spark: SparkSession, data_dir: str, *, n_weeks: int = 4
) -> DataFrame:
    """Compute the rolling ratio of actual to normal consumption for each zone and segment.

    One row per figure. The window is a range of calendar days, so the `n_weeks` column is lower after a
    gap. `ratio` is null unless normal consumption over the window is positive.
    """
    return series.compute_rolling_ratio(_load_latest_figures(spark, data_dir), n_weeks)


def year_over_year_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each week with the week 364 days earlier on a like-for-like basis.

    One row per segment and date, over the `n_zones` zones with a figure on both dates: the number that
    consumed less, the totals `conso_tr` and `prior_tr`, and their `ratio` (null if the prior total is zero).
    """
    return series.compare_year_over_year(_load_latest_figures(spark, data_dir))


def consumption_change_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each week's change from 364 days earlier, so that missing zones are not mistaken for savings.

    One row per segment and date with figures on both dates. Four components, each rounded to the kWh, bridge
    `prior_tr` to `conso_tr`: `zones_joined` and `zones_left` for zones present on only one date, and
    `normal_change` and `excess_change` (negative if savings increased) for zones present on both.
    """
    return series.build_change_bridge(_load_latest_figures(spark, data_dir))


def sobriety_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the consumption change point and its magnitude for each zone and segment.

    One row per series with at least 26 figures with positive normal consumption. `onset_date` splits the
    actual-to-normal ratios into the two most homogeneous periods of at least 13 figures each, with ties
    going to the earliest date. `ratio_before` and `ratio_after` are the period means.
    """
    return series.detect_change_points(_load_latest_figures(spark, data_dir))


def sober_weeks_with_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each sober figure with its region and weekly mean temperature.

    One row per sober zone, segment and date, with the zone's `region` and that region's `temp_moy` in
    the same Monday-to-Sunday week. Either is null if unknown; unmatched rows are kept.
    """
    sober_figures = _load_latest_figures(spark, data_dir).where(sobriety.is_sober())
    enriched = savings.with_temperature(
        sober_figures,
        _load_zones(spark, data_dir),
        _load_weekly_weather(spark, data_dir),
    )
    return enriched.select(
        *sobriety.FIGURE_KEY, "region", "conso_tr", "conso_tn", "temp_moy"
    )


def sobriety_by_temperature_band(
    spark: SparkSession, data_dir: str, *, width: int = 5
) -> DataFrame:
    """Aggregate figures by temperature band to test whether savings persist in cold weather.

    One row per segment and band of `width` degrees starting at `band_from` (null for figures without
    weather data), with the figure count, sober count and total savings.
    """
    return savings.aggregate_by_temperature_band(
        _load_regional_totals(spark, data_dir),
        _load_weekly_weather(spark, data_dir),
        width,
    )


def cold_spell_savings(
    spark: SparkSession, data_dir: str, *, below: float = 5.0, min_days: int = 3
) -> DataFrame:
    """Summarize each segment's consumption during cold spells, when the grid is under the most strain.

    One row per cold spell (see `cold_spells`) and segment, over the region's figures in overlapping weeks:
    the figure count, sober count, total actual and normal consumption, and their `ratio`.
    """
    daily_weather = weather.aggregate_trusted_days(
        *read_tables(spark, data_dir, "weather_obs", "study_regions")
    )
    return savings.aggregate_by_cold_spell(
        _load_regional_totals(spark, data_dir),
        weather.cold_spells(daily_weather, below, min_days),
    )


def load_weighted_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the national load-weighted average of regional temperatures.

    One row per segment and date, over figures with positive normal consumption. `temp_weighted` is weighted
    by normal consumption, and `covered_share` is the share of that consumption with temperature data.
    """
    totals = savings.aggregate_by_region(
        _load_latest_figures(spark, data_dir).where("conso_tn > 0"),
        _load_zones(spark, data_dir),
    )
    return savings.compute_load_weighted_temperature(
        totals, _load_weekly_weather(spark, data_dir)
    )


def _load_latest_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    return sobriety.get_latest_figures(read_table(spark, data_dir, "segment_weeks"))


def _load_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "supply_zones")


def _load_regional_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return savings.aggregate_by_region(
        _load_latest_figures(spark, data_dir), _load_zones(spark, data_dir)
    )


def _load_weekly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.trusted_weeks(
        *read_tables(spark, data_dir, "weather_obs", "study_regions")
    )
