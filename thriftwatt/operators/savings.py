"""Energy savings aggregated across zones.

Operators take either the current figures or the totals from `aggregate_by_region`. The totals have
one row per region, segment and date regardless of the number of zones, so downstream steps are cheap.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thriftwatt.domain import SEGMENTS
from thriftwatt.errors import require_positive
from thriftwatt.functions.names import safe_name
from thriftwatt.functions.weeks import heating_season, iso_year, week_end
from thriftwatt.operators.skew import join_lookup
from thriftwatt.operators.sobriety import is_sober, ratio_to_normal, saving

_TOTALS = ("n_weeks", "n_sober", "saved", "conso_tr", "conso_tn")


def with_region(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Add each zone's `region`, null for an unknown zone.

    The zones table grows with the data, so Spark chooses the join strategy from its size. The join
    cannot be skewed: a zone has at most one current figure per segment and day.
    """
    return df.join(zones.select("zone_id", "region"), "zone_id", "left")


def with_temperature(
    figures: DataFrame, zones: DataFrame, weekly: DataFrame
) -> DataFrame:
    """Add the zone's `region` and its weekly `temp_moy`, keeping unmatched rows."""
    regional_figures = with_region(figures, zones).withColumn(
        "week_end", week_end("date_fin")
    )
    return join_lookup(
        regional_figures,
        weekly.select("region", "week_end", "temp_moy"),
        ["region", "week_end"],
        "left",
    )


def aggregate_savings(figures: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the figure count (`n_weeks`), `n_sober`, total `saved` and the sum of each measure per key."""
    return figures.groupBy(*keys).agg(
        F.count("*").alias("n_weeks"),
        F.count_if(is_sober()).alias("n_sober"),
        F.sum(saving()).alias("saved"),
        *_sums("conso_tr", "conso_tn"),
    )


def aggregate_by_region(figures: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate savings by region, segment and date, and add `week_end`. Unknown zones get a null region."""
    totals = aggregate_savings(
        with_region(figures, zones), "region", "segment", "date_fin"
    )
    return totals.withColumn("week_end", week_end("date_fin"))


def aggregate_by_zone_year(figures: DataFrame) -> DataFrame:
    """Aggregate savings by zone, segment and ISO year."""
    return aggregate_savings(
        figures, "zone_id", "segment", iso_year("date_fin").alias("annee")
    )


def rollup(figures: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up savings by segment, ISO year and region (`depth` 3), with subtotals and a grand total (`depth` 0)."""
    base_totals = (
        with_region(aggregate_by_zone_year(figures), zones)
        .groupBy("segment", "annee", "region")
        .agg(*_sums(*_TOTALS))
    )
    return (
        base_totals.rollup("segment", "annee", "region")
        .agg((3 - F.bit_count(F.grouping_id())).alias("depth"), *_sums(*_TOTALS))
        .withColumns(
            {
                "sober_share": F.col("n_sober") / F.col("n_weeks"),
                "saved": F.round("saved", 3),
            }
        )
        .select(
            "depth", "segment", "annee", "region", "n_weeks", "sober_share", "saved"
        )
    )


def pivot_by_segment(figures: DataFrame) -> DataFrame:
    """Return one row per zone and date, with one savings column per segment."""
    savings_cols = [
        F.max(F.when(F.col("segment") == segment, saving())).alias(
            f"saved_{safe_name(segment)}"
        )
        for segment in SEGMENTS
    ]
    return figures.groupBy("zone_id", "date_fin").agg(
        *savings_cols,
        F.count("*").cast("int").alias("n_segments"),
        F.count_if(is_sober()).cast("int").alias("n_sober"),
    )


def compute_winter_running_totals(totals: DataFrame) -> DataFrame:
    """Compute running totals per region and segment within each heating season (October to March)."""
    season_window = Window.partitionBy("region", "segment", "winter").orderBy(
        "date_fin"
    )
    return (
        _filter_heating_season(totals)
        .withColumns(
            {
                "cum_tr": F.sum("conso_tr").over(season_window),
                "cum_tn": F.sum("conso_tn").over(season_window),
            }
        )
        .withColumn("cum_saved", F.round(F.col("cum_tn") - F.col("cum_tr"), 3))
        .select(
            "region", "segment", "date_fin", "winter", "cum_tr", "cum_tn", "cum_saved"
        )
    )


def find_winter_peaks(
    repaired_figures: DataFrame, zones: DataFrame, weekly: DataFrame
) -> DataFrame:
    """Return the week of peak consumption, summed over segments, per region and heating season.

    A maximum is sensitive to mistyped figures, so pass the output of `series.repair_data_entry_errors`.
    """
    # Round to the kWh so floating-point summation order cannot break ties. Ties go to the later week.
    peak = F.max(
        F.struct(F.round("conso_tr", 3), "week_end", F.col("conso_tr").alias("peak_tr"))
    )
    return (
        _filter_heating_season(with_region(repaired_figures, zones))
        .groupBy("region", "winter", week_end("date_fin").alias("week_end"))
        .agg(*_sums("conso_tr", "conso_tn", "n_repaired"))
        .groupBy("region", "winter")
        .agg(
            peak.alias("peak"), F.max("conso_tn").alias("peak_tn"), *_sums("n_repaired")
        )
        .select("*", "peak.week_end", "peak.peak_tr")
        .transform(_join_weather, weekly, "temp_moy")
        .withColumn("ratio", ratio_to_normal("peak_tr", "peak_tn"))
        .select(
            "region",
            "winter",
            "week_end",
            "peak_tr",
            "peak_tn",
            "ratio",
            "temp_moy",
            "n_repaired",
        )
    )


def compute_savings_per_customer(
    figures: DataFrame, zones: DataFrame, zone_details: DataFrame
) -> DataFrame:
    """Compute the kWh saved per customer-week, by region, segment and ISO year.

    Each figure uses the latest positive customer count as of its date. A zone's counts are stored
    in one short array, so the lookup uses array functions instead of a range join.
    """

    def is_applicable(entry: Column) -> Column:
        return (
            (entry.segment == F.col("segment"))
            & (entry.n_customers > 0)
            & (entry.counted_on <= F.col("date_fin"))
        )

    # Within a segment, entries are compared by date, then by customer count.
    n_customers = F.array_max(F.filter("customers", is_applicable))["n_customers"]
    savings_with_known_customers = F.sum(
        F.when(F.col("n_customers").isNotNull(), saving())
    )
    return (
        with_region(figures, zones)
        .join(zone_details.select("zone_id", "customers"), "zone_id", "left")
        .withColumn("n_customers", n_customers)
        .groupBy("region", "segment", iso_year("date_fin").alias("annee"))
        .agg(
            F.count("*").alias("n_weeks"),
            F.count("n_customers").alias("n_counted"),
            F.zeroifnull(F.sum("n_customers")).alias("customer_weeks"),
            (1000 * savings_with_known_customers / F.sum("n_customers")).alias(
                "kwh_per_customer_week"
            ),
        )
    )


def prorate_by_month(totals: DataFrame) -> DataFrame:
    """Aggregate consumption by region, segment and calendar month, splitting each week evenly over its days."""
    day = F.date_sub("date_fin", "days_back")
    return (
        totals.withColumn("days_back", F.explode(F.lit(list(range(7)))))
        .withColumns(
            {name: F.col(name) / 7 for name in ("conso_tr", "conso_tn", "saved")}
        )
        .groupBy("region", "segment", F.trunc(day, "month").alias("month_start"))
        .agg(
            F.count_distinct(day).cast("int").alias("n_days"),
            *_sums("conso_tr", "conso_tn", "saved"),
        )
    )


def aggregate_by_temperature_band(
    totals: DataFrame, weekly: DataFrame, width: int = 5
) -> DataFrame:
    """Aggregate sober weeks and savings by segment and band of `width` degrees. Missing weather gets a null band."""
    require_positive(width=width)
    band = (F.floor(F.round("temp_moy", 6) / width) * width).cast("int")
    return (
        _join_weather(totals, weekly, "temp_moy")
        .groupBy("segment", band.alias("band_from"))
        .agg(*_sums("n_weeks", "n_sober", "saved"))
        .withColumn("saved", F.round("saved", 3))
    )


def compute_load_weighted_temperature(
    totals: DataFrame, weekly: DataFrame
) -> DataFrame:
    """Compute the mean temperature per segment and date, weighted by positive normal consumption.

    `covered_share` is the share of normal consumption that has a temperature.
    """
    covered_share = F.zeroifnull(_total_load_weight("temp_moy") / F.sum("conso_tn"))
    return (
        _join_weather(totals, weekly, "temp_moy")
        .groupBy("segment", "date_fin")
        .agg(
            _load_weighted_mean("temp_moy").alias("temp_weighted"),
            covered_share.alias("covered_share"),
        )
    )


def aggregate_by_cold_spell(totals: DataFrame, cold_spells: DataFrame) -> DataFrame:
    """Aggregate regional consumption per cold spell and segment, over the weeks the spell overlaps.

    Exploding each spell into its weeks turns the range join into an equi-join.
    """
    week_ends = F.sequence(
        F.unix_date(week_end("first_day")), F.unix_date(week_end("last_day")), F.lit(7)
    )
    return (
        cold_spells.withColumn("sunday", F.explode(week_ends))
        .withColumn("week_end", F.date_from_unix_date("sunday"))
        .join(totals, ["region", "week_end"])
        .groupBy("region", "first_day", "last_day", "temp_min", "segment")
        .agg(
            F.sum("n_weeks").alias("n_figures"),
            *_sums("n_sober", "conso_tr", "conso_tn"),
        )
        .withColumn("ratio", ratio_to_normal("conso_tr"))
    )


def build_bulletin(totals: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Summarize territory-wide savings, their trend and the load-weighted weather per segment and week.

    `anomalies` has each region's `temp_moy` and `anomaly` per `week_end`.
    """
    four_week_window = (
        Window.partitionBy("segment")
        .orderBy(F.unix_date("week_end"))
        .rangeBetween(-21, 0)
    )
    year_to_date_window = Window.partitionBy("segment", iso_year("week_end")).orderBy(
        "week_end"
    )
    return (
        totals.groupBy("region", "segment", "week_end")
        .agg(*_sums(*_TOTALS))
        .transform(_join_weather, anomalies, "temp_moy", "anomaly")
        .groupBy("segment", "week_end")
        .agg(
            *_sums(*_TOTALS),
            *(
                _load_weighted_mean(name).alias(name)
                for name in ("temp_moy", "anomaly")
            ),
        )
        .select(
            "segment",
            "week_end",
            F.col("n_weeks").alias("n_figures"),
            (F.col("n_sober") / F.col("n_weeks")).alias("sober_share"),
            ratio_to_normal("saved").alias("saving_rate"),
            ratio_to_normal(
                F.sum("saved").over(four_week_window),
                F.sum("conso_tn").over(four_week_window),
            ).alias("four_week_rate"),
            F.round(F.sum("saved").over(year_to_date_window), 3).alias(
                "saved_this_year"
            ),
            F.col("temp_moy").alias("temp_weighted"),
            F.col("anomaly").alias("temp_anomaly"),
        )
    )


def _filter_heating_season(totals: DataFrame) -> DataFrame:
    return totals.withColumn("winter", heating_season("date_fin")).where(
        "region IS NOT NULL AND winter IS NOT NULL"
    )


def _join_weather(totals: DataFrame, weekly: DataFrame, *columns: str) -> DataFrame:
    return totals.join(
        weekly.select("region", "week_end", *columns), ["region", "week_end"], "left"
    )


def _total_load_weight(value_col: str) -> Column:
    return F.sum(
        F.when(
            F.col(value_col).isNotNull() & (F.col("conso_tn") > 0), F.col("conso_tn")
        )
    )


def _load_weighted_mean(value_col: str) -> Column:
    return F.sum(
        F.when(F.col("conso_tn") > 0, F.col(value_col) * F.col("conso_tn"))
    ) / _total_load_weight(value_col)


def _sums(*columns: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]
