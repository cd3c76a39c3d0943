"""Least-squares regression of consumption on heating degrees, per zone and category.

Each fit is derived from a few moments that Spark partially aggregates within each task, so no series
has to be collected into a single partition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thriftwatt.domain import SEGMENTS
from thriftwatt.operators.regional import FACT_COLUMNS, WEEK_KEY
from thriftwatt.operators.skew import join_lookup
from thriftwatt.operators.weather import trusted_weeks

SERIES_KEY = ("zone_id", "categorie")
HEATING_THRESHOLD = 15.0
MIN_POINTS = 26


def heating_degrees(
    temperature: Column, threshold: Column | float = HEATING_THRESHOLD
) -> Column:
    """Return max(`threshold` - `temperature`, 0), or null if the temperature is null."""
    return F.when(temperature >= threshold, 0.0).otherwise(threshold - temperature)


def build_consumption_points(
    regional_weeks: DataFrame, readings: DataFrame, regions: DataFrame
) -> DataFrame:
    """Inner-join non-null regional values to their ISO week's mean temperature `temp_moy` and add `heating`."""
    weekly_temperatures = trusted_weeks(readings, regions).select(*WEEK_KEY, "temp_moy")
    facts = regional_weeks.where(
        F.col("categorie").isin(*SEGMENTS) & F.col("valeur").isNotNull()
    )
    points = join_lookup(
        facts.select("zone_id", *FACT_COLUMNS), weekly_temperatures, WEEK_KEY, "inner"
    )
    return points.withColumn("heating", heating_degrees(F.col("temp_moy")))


def compute_correlations(points: DataFrame, min_weeks: int = 10) -> DataFrame:
    """Compute the Pearson correlation between weekly mean consumption and temperature per region and category."""
    stddevs = F.stddev_samp("level"), F.stddev_samp("temp_moy")
    pearson = F.covar_samp("level", "temp_moy") / (stddevs[0] * stddevs[1])
    correlation = F.when(
        F.least(*stddevs) >= 1e-9, F.least(F.greatest(pearson, F.lit(-1.0)), F.lit(1.0))
    )
    return (
        points.groupBy("categorie", *WEEK_KEY)
        .agg(F.avg("valeur").alias("level"), F.max("temp_moy").alias("temp_moy"))
        .groupBy("region", "categorie")
        .agg(F.count("*").alias("n_weeks"), correlation.alias("correlation"))
        .where(F.col("n_weeks") >= min_weeks)
    )


def fit_thermosensitivity(points: DataFrame) -> DataFrame:
    """Return each series' `base_load`, `slope` per heating degree and `rmse`; all null if `heating` is constant."""
    return _lines(points, *SERIES_KEY).select(
        *SERIES_KEY, "n_points", "base_load", "slope", _rmse()
    )


def predict_cold_snap_loads(points: DataFrame, colder_by: float = 2.0) -> DataFrame:
    """Predict the load per region and category from its zone fits, for a week `colder_by` degrees below the coldest observed."""
    return (
        _lines(points, "region", *SERIES_KEY)
        .where(F.col("slope").isNotNull())
        .groupBy("region", "categorie")
        .agg(
            F.count("*").alias("n_zones"),
            F.sum("base_load").alias("base_load"),
            F.sum("slope").alias("load_per_degree"),
            (HEATING_THRESHOLD - F.max("max_x") - colder_by).alias("temp_scenario"),
        )
        .withColumn(
            "peak_load",
            F.col("base_load")
            + F.col("load_per_degree") * heating_degrees(F.col("temp_scenario")),
        )
    )


def find_best_thresholds(
    points: DataFrame,
    min_threshold: float = 10.0,
    max_threshold: float = 20.0,
    step: float = 0.5,
) -> DataFrame:
    """Grid-search each series' heating `threshold` and return it with its `slope` and `rmse`. Ties go to the lowest.

    Within a band between adjacent candidates, heating degrees are linear in temperature for every
    candidate. The moments of each band are computed in a single pass, and all fits are derived from them.
    """
    n_candidates = int((max_threshold - min_threshold) / step + 1e-9) + 1
    band = F.width_bucket(
        "temp_moy",
        F.lit(min_threshold),
        F.lit(min_threshold + n_candidates * step),
        n_candidates,
    )
    series_window = Window.partitionBy(*SERIES_KEY)
    n_series_points = F.sum("n_points").over(series_window)
    bands = (
        points.groupBy(*SERIES_KEY, band.alias("band"))
        .agg(*_moments("temp_moy"))
        .withColumns(
            {
                "n_series": n_series_points,
                "share": F.col("n_points") / n_series_points,
                "dy": F.col("mean_y")
                - F.sum(F.expr("n_points * mean_y")).over(series_window)
                / n_series_points,
                "coldest": F.min("min_x").over(series_window),
                "warmest": F.max("max_x").over(series_window),
            }
        )
        .where(F.col("n_series") >= MIN_POINTS)
    )

    def heating_degrees_at(temperature_col: str) -> Column:
        return heating_degrees(F.col(temperature_col), F.col("threshold"))

    candidates = F.lit([float(min_threshold + k * step) for k in range(n_candidates)])
    fits = (
        bands.select("*", F.posexplode(candidates).alias("k", "threshold"))
        .withColumns(
            {
                "dx": heating_degrees_at("mean_x") - heating_degrees_at("warmest"),
                "heated": F.expr("double(band <= k)"),
            }
        )
        .groupBy(*SERIES_KEY, "n_series", "threshold")
        .agg(
            F.max(heating_degrees_at("coldest") - heating_degrees_at("warmest")).alias(
                "span"
            ),
            F.expr(
                "sum(share * (heated * var_x + dx * dx)) - pow(sum(share * dx), 2) AS var_x"
            ),
            F.expr("sum(share * (dx * dy - heated * covar)) AS covar"),
            F.expr("sum(share * (var_y + dy * dy)) AS var_y"),
        )
        .withColumn(
            "slope", F.when(F.col("span") >= 1e-6, F.try_divide("covar", "var_x"))
        )
        .select(
            *SERIES_KEY,
            F.col("n_series").alias("n_points"),
            "threshold",
            "slope",
            _rmse()
        )
    )
    best_candidate = F.when(
        F.col("rmse") <= F.col("least_rmse") + 1e-6,
        F.struct("threshold", "slope", "rmse"),
    )
    return (
        fits.withColumn("least_rmse", F.min("rmse").over(series_window))
        .groupBy(*SERIES_KEY, "n_points")
        .agg(F.min(best_candidate).alias("best"))
        .select(*SERIES_KEY, "n_points", "best.*")
    )


def compute_adjusted_savings(
    points: DataFrame, baseline_end_year: int = 2021
) -> DataFrame:
    """Return `actual` and baseline-predicted `expected` consumption per region, category and post-baseline year.

    The mean of a linear model's predictions equals its prediction at the mean input, so one aggregation
    yields both each series' baseline fit and the statistics to apply it to.
    """
    is_post_baseline = F.col("annee") > baseline_end_year
    periods = points.groupBy(
        *SERIES_KEY,
        F.when(is_post_baseline, F.col("region")).alias("region"),
        F.when(is_post_baseline, F.col("annee")).alias("annee")
    ).agg(*_moments("heating"))
    is_valid_baseline = (
        F.col("annee").isNull()
        & (F.col("n_points") >= MIN_POINTS)
        & F.expr("max_x - min_x >= 1")
    )
    baseline_fit = F.when(
        is_valid_baseline,
        F.struct("mean_x", "mean_y", F.expr("covar / var_x AS slope")),
    )
    return (
        periods.withColumn(
            "line", F.max(baseline_fit).over(Window.partitionBy(*SERIES_KEY))
        )
        .where("annee IS NOT NULL AND line IS NOT NULL")
        .groupBy("region", "categorie", "annee")
        .agg(
            F.sum("n_points").alias("n_points"),
            F.expr("sum(n_points * mean_y) AS actual"),
            F.expr(
                "sum(n_points * (line.mean_y + line.slope * (mean_x - line.mean_x))) AS expected"
            ),
        )
    )


def _lines(points: DataFrame, *keys: str) -> DataFrame:
    """Compute the moments, `slope` and `base_load` of each group with at least `MIN_POINTS` points."""
    return (
        points.groupBy(*keys)
        .agg(*_moments("heating"))
        .where(F.col("n_points") >= MIN_POINTS)
        .withColumn(
            "slope", F.when(F.expr("max_x - min_x >= 1e-6"), F.expr("covar / var_x"))
        )
        .withColumn("base_load", F.expr("mean_y - slope * mean_x"))
    )


def _moments(x_col: str) -> list[Column]:
    return [
        F.count("*").alias("n_points"),
        F.min(x_col).alias("min_x"),
        F.max(x_col).alias("max_x"),
        F.avg(x_col).alias("mean_x"),
        F.avg("valeur").alias("mean_y"),
        F.var_pop(x_col).alias("var_x"),
        F.var_pop("valeur").alias("var_y"),
        F.covar_pop(x_col, "valeur").alias("covar"),
    ]


def _rmse() -> Column:
    """Return the RMSE of the fit, treating residual variance within floating-point error as zero."""
    residual_variance = F.expr("var_y - slope * covar")
    return (
        F.when(residual_variance <= F.col("var_y") * 1e-13, 0.0)
        .otherwise(F.sqrt(residual_variance))
        .alias("rmse")
    )
