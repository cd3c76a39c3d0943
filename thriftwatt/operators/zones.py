"""Analyse the distribution of savings across zones. All operators take the current consumption figures.

Each (segment, year) group holds a twelfth of all zone-year rows, so no operator sorts a group in a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thriftwatt.errors import require_positive
from thriftwatt.functions.weeks import heating_season, iso_year
from thriftwatt.operators.savings import (
    aggregate_savings,
    with_region,
    aggregate_by_zone_year,
)
from thriftwatt.operators.sequences import with_running_total
from thriftwatt.operators.series import SERIES_KEY
from thriftwatt.operators.skew import join_lookup
from thriftwatt.operators.sobriety import ratio_to_normal, saving
from thriftwatt.storage.workspace import checkpoint

_KWH_PER_MWH = 1_000


def get_top_zones(
    consumption: DataFrame, zones: DataFrame, n_zones: int = 10
) -> DataFrame:
    """Return the top `n_zones` zones by savings for each segment and ISO year.

    Spark's window group limit shuffles only each task's top N rows. Above its threshold, rank by range instead.
    """
    keys = ["segment", "annee"]
    order_by = [F.desc("saved"), "zone_id"]
    yearly_df = aggregate_by_zone_year(consumption).withColumns(
        {"saved": F.round("saved", 3), "n_weeks": F.col("n_weeks").cast("int")}
    )
    if n_zones <= int(
        consumption.sparkSession.conf.get(
            "spark.sql.optimizer.windowGroupLimitThreshold"
        )
    ):
        ranked = yearly_df.withColumn(
            "position",
            F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)),
        )
    else:
        ranked = with_running_total(yearly_df, keys, order_by, "n_weeks")
    return (
        ranked.withColumn("rank_no", F.col("position").cast("int"))
        .where(F.col("rank_no") <= n_zones)
        .join(zones, "zone_id", "left")
        .select(
            "segment",
            "annee",
            "rank_no",
            "zone_id",
            "zone_name",
            "region",
            "n_weeks",
            "saved",
        )
    )


def compute_concentration(consumption: DataFrame) -> DataFrame:
    """Compute concentration metrics over zones with positive savings, per segment and ISO year.

    Savings are rounded to whole kWh so that totals do not depend on floating-point summation order.
    """
    kwh = F.rint(F.col("saved") * _KWH_PER_MWH)
    positive_savings = (
        aggregate_by_zone_year(consumption)
        .select("segment", "annee", "zone_id", kwh.alias("kwh"))
        .where("kwh > 0")
    )
    return (
        with_running_total(
            positive_savings, ["segment", "annee"], [F.desc("kwh"), "zone_id"], "kwh"
        )
        .groupBy("segment", "annee")
        .agg(
            F.count("*").alias("n_savers"),
            (F.sum("kwh") / _KWH_PER_MWH).alias("saved"),
            F.expr("min(position) FILTER (WHERE 2 * running >= total) AS n_for_half"),
            F.expr(
                "min(position) FILTER (WHERE 10 * running >= 9 * total) AS n_for_nine_tenths"
            ),
            F.expr(
                "(count(*) + 1 - 2 * sum(position * kwh) / sum(kwh)) / count(*) AS gini"
            ),
        )
    )


def compute_peer_ranks(consumption: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each zone's yearly saving rate and its percentile rank within its region and segment.

    Rates are ratios of whole kWh, so floating-point summation order never breaks ties.
    """
    peer_keys = ["region", "segment", "annee"]
    rate = ratio_to_normal(F.round("saved", 3), F.round("conso_tn", 3)).alias(
        "saving_rate"
    )
    rates = checkpoint(
        with_region(aggregate_by_zone_year(consumption), zones)
        .select("zone_id", *peer_keys, rate)
        .dropna()
    )
    cumulative_counts = with_running_total(
        rates.groupBy(*peer_keys, "saving_rate").count(),
        peer_keys,
        ["saving_rate"],
        "count",
    )
    ranks = cumulative_counts.selectExpr(
        *peer_keys,
        "saving_rate",
        "total AS n_peers",
        "(running - count / 2) / total AS percentile",
    )
    return join_lookup(rates, ranks, [*peer_keys, "saving_rate"], "inner").select(
        *rates.columns, "n_peers", "percentile"
    )


def detect_hotspots(
    consumption: DataFrame, zones: DataFrame, cell_m: int = 25_000
) -> DataFrame:
    """Compute a saving-rate hotspot z-score for each ISO year and square grid cell.

    The score is the Getis-Ord Gi* over the cell and its eight neighbours. Per-cell sums are exploded
    to neighbouring cells, which avoids a self-join on zones regardless of how many share a cell.
    """
    require_positive(cell_m=cell_m)
    cell_cols = [
        F.floor(F.col(f"{axis}_m") / cell_m).alias(f"cell_{axis}") for axis in "xy"
    ]
    cell_stats = checkpoint(
        aggregate_savings(consumption, "zone_id", iso_year("date_fin").alias("annee"))
        .join(zones, "zone_id")
        .select("annee", *cell_cols, _saving_rate().alias("rate"))
        .dropna()
        .groupBy("annee", "cell_x", "cell_y")
        .agg(
            F.count("*").alias("n"),
            F.sum("rate").alias("rates"),
            F.expr("sum(rate * rate) AS squares"),
        )
    )
    yearly_stats = cell_stats.groupBy("annee").agg(
        F.sum("n").alias("n_all"),
        F.expr("sum(rates) / sum(n) AS mean"),
        F.expr("sum(squares) / sum(n) - pow(sum(rates) / sum(n), 2) AS variance"),
    )
    neighbourhood_stats = (
        cell_stats.withColumn("dx", F.explode(F.lit([-1, 0, 1])))
        .withColumn("dy", F.explode(F.lit([-1, 0, 1])))
        .groupBy(
            "annee", F.expr("cell_x + dx AS cell_x"), F.expr("cell_y + dy AS cell_y")
        )
        .agg(
            F.expr("sum(n) FILTER (WHERE dx = 0 AND dy = 0) AS n_zones"),
            F.sum("n").alias("n_around"),
            F.expr("sum(rates) / sum(n) AS rate_around"),
        )
        .where(F.col("n_zones").isNotNull())
    )
    std_error = F.expr("sqrt(variance / n_around * (n_all - n_around) / (n_all - 1))")
    z_score = F.when(
        F.expr("variance > 1e-12 AND n_around < n_all"),
        (F.col("rate_around") - F.col("mean")) / std_error,
    )
    return join_lookup(neighbourhood_stats, yearly_stats, ["annee"], "inner").select(
        *neighbourhood_stats.columns, z_score.alias("z_score")
    )


def compute_persistence(consumption: DataFrame, min_weeks: int = 13) -> DataFrame:
    """Count zones per segment and winter by whether they saved in that winter and in the previous one."""
    seasons = (
        consumption.withColumn("winter", heating_season("date_fin"))
        .where(F.col("winter").isNotNull())
        .groupBy(*SERIES_KEY, "winter")
        .agg(
            F.count("*").alias("n_weeks"),
            (F.round(F.sum(saving()), 3) > 0).alias("saves"),
        )
        .where(F.col("n_weeks") >= min_weeks)
    )
    prev_winter_window = (
        Window.partitionBy(*SERIES_KEY).orderBy("winter").rangeBetween(-1, -1)
    )
    saved_current = F.col("saves")
    saved_previous = F.col("saved_before")
    return (
        seasons.withColumn("saved_before", F.max("saves").over(prev_winter_window))
        .where(saved_previous.isNotNull())
        .groupBy("segment", "winter")
        .agg(
            F.count_if(saved_previous & saved_current).alias("n_kept"),
            F.count_if(saved_previous & ~saved_current).alias("n_lapsed"),
            F.count_if(~saved_previous & saved_current).alias("n_started"),
            F.count_if(~saved_previous & ~saved_current).alias("n_neither"),
        )
        .withColumn(
            "retention", F.try_divide("n_kept", F.col("n_kept") + F.col("n_lapsed"))
        )
    )


def _saving_rate() -> Column:
    """Return savings over normal consumption, clamped to [-1, 1] so that a data entry error cannot dominate."""
    rate = ratio_to_normal("saved")
    return F.when(F.abs(rate) > 1, F.signum(rate)).otherwise(rate)
