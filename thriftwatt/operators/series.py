"""Time series analyses of the latest figures for each zone and segment.

Duplicates and revisions are removed upstream, so a series has at most one row per calendar
day. Window partitions therefore stay small even when the feed is skewed by zone.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thriftwatt.domain import SEGMENTS
from thriftwatt.errors import require_positive
from thriftwatt.functions.weeks import is_sunday, week_end
from thriftwatt.operators.sequences import group_consecutive_runs, interpolate_weeks
from thriftwatt.operators.skew import gathered
from thriftwatt.operators.sobriety import (
    is_sober,
    ratio_to_normal,
    saving,
    rename_segment_columns,
)

SERIES_KEY = ("zone_id", "segment")

_MEASURES = ("conso_tr", "conso_tn")

_DAYS_IN_52_WEEKS = 364


def sober_streaks(figures: DataFrame) -> DataFrame:
    """Return maximal runs of consecutive sober weeks and their savings, using only figures dated on a Sunday."""
    sober_df = figures.where(is_sober() & is_sunday("date_fin"))
    return (
        group_consecutive_runs(sober_df, SERIES_KEY, "date_fin", step_days=7)
        .agg(
            F.min("date_fin").alias("first_date"),
            F.max("date_fin").alias("last_date"),
            F.count("*").cast("int").alias("n_weeks"),
            F.sum(saving()).alias("saved"),
        )
        .drop("run")
    )


def compute_rolling_ratio(figures: DataFrame, n_weeks: int = 4) -> DataFrame:
    """Compute the actual-to-normal consumption ratio over the last `n_weeks` calendar weeks, without filling gaps."""
    require_positive(n_weeks=n_weeks)
    window = (
        Window.partitionBy(*SERIES_KEY).orderBy("day").rangeBetween(1 - 7 * n_weeks, 0)
    )
    actual = F.sum("conso_tr").over(window)
    normal = F.sum("conso_tn").over(window)
    return figures.withColumn("day", F.unix_date("date_fin")).select(
        *SERIES_KEY,
        "date_fin",
        F.count("*").over(window).cast("int").alias("n_weeks"),
        ratio_to_normal(actual, normal).alias("ratio"),
    )


def compare_year_over_year(figures: DataFrame) -> DataFrame:
    """Compare consumption with 52 weeks earlier by segment and date, using only zones present on both dates."""
    yoy_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy("day")
        .rangeBetween(-_DAYS_IN_52_WEEKS, -_DAYS_IN_52_WEEKS)
    )
    return (
        figures.withColumn("day", F.unix_date("date_fin"))
        .withColumn("prior_tr", F.max("conso_tr").over(yoy_window))
        .where(F.col("prior_tr").isNotNull())
        .groupBy("segment", "date_fin")
        .agg(
            F.count("*").alias("n_zones"),
            F.count_if(F.col("conso_tr") < F.col("prior_tr")).alias("n_lower"),
            F.sum("conso_tr").alias("conso_tr"),
            F.sum("prior_tr").alias("prior_tr"),
        )
        .withColumn(
            "ratio",
            F.when(F.round("prior_tr", 3) != 0, F.col("conso_tr") / F.col("prior_tr")),
        )
    )


def build_change_bridge(figures: DataFrame) -> DataFrame:
    """Decompose the 52-week change in total consumption into four components, by segment and date.

    Each figure is also emitted with its date shifted forward 52 weeks, which aligns the two years without a join.
    """
    period_offsets = {"now": 0, "prior": _DAYS_IN_52_WEEKS}
    agg_exprs = [
        F.max(F.when(F.col("days_on") == offset_days, F.col(f"conso_{measure}"))).alias(
            f"{period}_{measure}"
        )
        for period, offset_days in period_offsets.items()
        for measure in ("tr", "tn")
    ]
    components = {
        "zones_joined": F.expr("if(prior_tr IS NULL, now_tr, 0)"),
        "zones_left": F.expr("if(now_tr IS NULL, -prior_tr, 0)"),
        "normal_change": F.expr("now_tn - prior_tn"),
        "excess_change": F.expr("(now_tr - now_tn) - (prior_tr - prior_tn)"),
    }
    return (
        figures.withColumn("days_on", F.explode(F.lit(list(period_offsets.values()))))
        .groupBy(*SERIES_KEY, F.date_add("date_fin", "days_on").alias("date_fin"))
        .agg(*agg_exprs)
        .groupBy("segment", "date_fin")
        .agg(
            F.sum("prior_tr").alias("prior_tr"),
            *(
                F.round(F.zeroifnull(F.sum(component)), 3).alias(name)
                for name, component in components.items()
            ),
            F.sum("now_tr").alias("conso_tr"),
        )
        .where("prior_tr IS NOT NULL AND conso_tr IS NOT NULL")
    )


def find_missing_weeks(segment_weeks: DataFrame) -> DataFrame:
    """Find the weeks within each series that have no row (`absent`) or no complete row (`null_measure`)."""
    observed_df = gathered(segment_weeks, ["zone_id"], _get_observed_weeks)
    next_seen = F.lead("seen").over(Window.partitionBy(*SERIES_KEY).orderBy("seen"))
    is_absent = F.col("week_end") > F.col("seen")
    return (
        observed_df.withColumn(
            "through", F.coalesce(F.date_sub(next_seen, 7), F.col("seen"))
        )
        .where(~F.col("usable") | (F.col("through") > F.col("seen")))
        .withColumn(
            "day",
            F.explode(
                F.sequence(F.unix_date("seen"), F.unix_date("through"), F.lit(7))
            ),
        )
        .withColumn("week_end", F.date_from_unix_date("day"))
        .where(is_absent | ~F.col("usable"))
        .select(
            *SERIES_KEY,
            "week_end",
            F.when(is_absent, "absent").otherwise("null_measure").alias("reason"),
        )
    )


def fill_missing_weeks(figures: DataFrame) -> DataFrame:
    """Resample each series to one row per week, keeping the latest date in each week and interpolating gaps."""
    next_date = F.lead("date_fin").over(
        Window.partitionBy(*SERIES_KEY).orderBy("date_fin")
    )
    weekly_df = figures.withColumns(
        {"week_end": week_end("date_fin"), "next_date": next_date}
    ).where("next_date IS NULL OR next_date > week_end")
    return interpolate_weeks(weekly_df, SERIES_KEY, ["conso_tr", "conso_tn"])


def detect_change_points(figures: DataFrame, min_run_length: int = 13) -> DataFrame:
    """Find the best single change point in each series' actual-to-normal ratio.

    Minimizing the sum of squares within the two runs is equivalent to maximizing it between them,
    which a running sum gives for all candidate splits at once. Ratios are clamped to [0.5, 1.5]
    so that a data entry error is not mistaken for a change in consumption behaviour.
    """
    window = Window.partitionBy(*SERIES_KEY).orderBy("date_fin")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    splits_df = (
        figures.where(F.col("conso_tn") > 0)
        .withColumn("ratio", F.expr("least(greatest(conso_tr / conso_tn, 0.5D), 1.5D)"))
        .select(
            *SERIES_KEY,
            F.col("date_fin").alias("onset_date"),
            F.count("*").over(preceding_window).alias("n_before"),
            F.sum("ratio").over(preceding_window).alias("sum_before"),
            F.count("*").over(full_window).alias("n_weeks"),
            F.sum("ratio").over(full_window).alias("sum_all"),
        )
        .where(
            F.col("n_before").between(min_run_length, F.col("n_weeks") - min_run_length)
        )
        .withColumn("ratio_before", F.expr("sum_before / n_before"))
        .withColumn(
            "ratio_after", F.expr("(sum_all - sum_before) / (n_weeks - n_before)")
        )
        .withColumn(
            "gain",
            F.expr(
                "n_before * (n_weeks - n_before) / n_weeks * pow(ratio_after - ratio_before, 2)"
            ),
        )
    )
    return (
        splits_df.withColumn(
            "best_gain", F.max("gain").over(Window.partitionBy(*SERIES_KEY))
        )
        .where(F.col("gain") >= F.col("best_gain") - 1e-9)
        .groupBy(*SERIES_KEY, F.col("n_weeks").cast("int").alias("n_weeks"))
        .agg(
            F.min(F.struct("onset_date", "ratio_before", "ratio_after")).alias(
                "earliest"
            )
        )
        .select(*SERIES_KEY, "n_weeks", "earliest.*")
    )


def detect_data_entry_errors(figures: DataFrame, reach_weeks: int = 4) -> DataFrame:
    """Find measures that differ from their rolling median by more than a factor of three, and suggest repairs.

    Uses the lower median over `reach_weeks` on either side, including the current row, and requires
    at least five values.
    """
    medians_df = _with_rolling_median(figures, reach_weeks)
    diagnostics = F.array(
        *(
            F.struct(F.lit(measure).alias("measure"), *_diagnose_measure(measure))
            for measure in _MEASURES
        )
    )
    return medians_df.select(*SERIES_KEY, "date_fin", F.inline(diagnostics)).where(
        F.col("fault").isNotNull()
    )


def repair_data_entry_errors(figures: DataFrame, reach_weeks: int = 4) -> DataFrame:
    """Repair the measures flagged by `detect_data_entry_errors` and add `n_repaired`, the repair count per row."""
    *_, error_types, repairs = zip(*map(_diagnose_measure, _MEASURES), strict=True)
    updates = {
        measure: F.coalesce(repair, measure)
        for measure, repair in zip(_MEASURES, repairs, strict=True)
    }
    updates["n_repaired"] = F.size(F.array_compact(F.array(*error_types)))
    return (
        _with_rolling_median(figures, reach_weeks)
        .withColumns(updates)
        .select(*figures.columns, "n_repaired")
    )


def _get_observed_weeks(segment_weeks: DataFrame) -> DataFrame:
    return (
        rename_segment_columns(segment_weeks)
        .where(F.col("segment").isin(*SEGMENTS) & F.col("date_fin").isNotNull())
        .groupBy(*SERIES_KEY, week_end("date_fin").alias("seen"))
        .agg(
            F.bool_or(
                F.col("conso_tr").isNotNull() & F.col("conso_tn").isNotNull()
            ).alias("usable")
        )
    )


def _with_rolling_median(figures: DataFrame, reach_weeks: int) -> DataFrame:
    require_positive(reach_weeks=reach_weeks)
    window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy("day")
        .rangeBetween(-7 * reach_weeks, 7 * reach_weeks)
    )

    def lower_median(array_col: str) -> Column:
        return F.when(
            F.size(array_col) >= 5,
            F.get(F.sort_array(array_col), F.shiftright(F.size(array_col) - 1, 1)),
        )

    return (
        figures.withColumn("day", F.unix_date("date_fin"))
        .withColumns(
            {
                f"{measure}_nearby": F.collect_list(measure).over(window)
                for measure in _MEASURES
            }
        )
        .withColumns(
            {
                f"{measure}_typical": lower_median(f"{measure}_nearby")
                for measure in _MEASURES
            }
        )
    )


def _diagnose_measure(measure: str) -> tuple[Column, Column, Column, Column]:
    """Return a measure's value, rolling median, error type and repair. The last two are null if no error is found."""
    value = F.col(measure)
    median = F.col(f"{measure}_typical")
    error_type = F.when(
        (median > 0) & ~value.between(median / 3, median * 3),
        F.when(value == 0, "zero")
        .when((-value).between(median / 2, median * 2), "sign")
        .when((value / 10).between(median / 2, median * 2), "tenfold")
        .otherwise("unexplained"),
    )
    repaired = (
        F.when(error_type == "sign", -value)
        .when(error_type == "tenfold", value / 10)
        .when(error_type.isNotNull(), median)
    )
    return (
        value.alias("value"),
        median.alias("typical"),
        error_type.alias("fault"),
        repaired.alias("repaired"),
    )
