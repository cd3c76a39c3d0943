"""Least absolute deviations (LAD) regression of a region's relative consumption on heating degrees.

An LAD fit cannot be computed from moments, and one region may hold a third of all points. Spark
therefore bins the points by week and by residual from the current line, with finer bins near it,
and a small solver fits the bin means. Averaging can only reduce absolute error, so the minimum
error over the bins is a lower bound on the minimum over the points. Iteration stops once a line's
true error is within the tolerance of that bound. The approach is from Park and Klabjan,
"An aggregate and iterative disaggregate algorithm with proven optimality in machine learning", 2016.
"""

from functools import reduce

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thriftwatt.errors import ConvergenceError
from thriftwatt.models import absolute_line
from thriftwatt.models.heating import MIN_POINTS, SERIES_KEY
from thriftwatt.operators.median import compute_exact_medians
from thriftwatt.operators.skew import Lookup, join_lookup
from thriftwatt.storage.workspace import checkpoint

# Serialize the solver with the tasks so executors do not need this package installed.
cloudpickle.register_pickle_by_value(absolute_line)

_GROUP_KEY = ("region", "categorie")
_FIT_RESULT_SCHEMA = (
    "region string, categorie string, intercept double, slope double, scale double, n_points bigint, "
    "mean_abs_error double, lower_bound double, next_intercept double, next_slope double"
)
_MAX_PASSES = 12


def normalize_by_median(points: DataFrame) -> DataFrame:
    """Add `relative`, the value divided by its series' exact median. Drop series without a positive median."""
    medians = (
        compute_exact_medians(points, SERIES_KEY, "valeur")
        .where("median > 0")
        .select(*SERIES_KEY, "median")
    )
    return join_lookup(points, medians, SERIES_KEY, "inner").withColumn(
        "relative", F.expr("valeur / median")
    )


def fit_robust_lines(points: DataFrame, tolerance: float = 5e-4) -> DataFrame:
    """Regress `relative` on `heating` per region and category, to within `tolerance` of the minimum error."""
    points = checkpoint(points.select(*_GROUP_KEY, "heating", "relative"))
    points_with_params = points.withColumns(
        {"intercept": F.lit(1.0), "slope": F.lit(0.0), "scale": F.lit(1.0)}
    )
    has_converged = (
        F.col("mean_abs_error") <= F.col("lower_bound") * (1 + tolerance) + 1e-12
    )
    converged_fits = []
    for pass_number in range(1, _MAX_PASSES + 1):
        fits = Lookup.of(
            _run_fit_pass(points_with_params, bands_per_doubling=4 * pass_number)
        )
        converged_fits.append(
            fits.rows.where(has_converged).select(
                *_GROUP_KEY, "n_points", "intercept", "slope", "mean_abs_error"
            )
        )
        pending_fits = fits.where(~has_converged)
        if pending_fits.rows.isEmpty():
            return reduce(DataFrame.unionByName, converged_fits)
        param_updates = {
            "intercept": "next_intercept",
            "slope": "next_slope",
            "scale": "lower_bound",
        }
        next_params = pending_fits.select(
            *_GROUP_KEY,
            *(F.col(source).alias(target) for target, source in param_updates.items()),
        )
        points_with_params = join_lookup(points, next_params, _GROUP_KEY, "inner")
    raise ConvergenceError(
        f"no line was proven within {tolerance} of the least error in {_MAX_PASSES} passes"
    )


def _run_fit_pass(points_with_params: DataFrame, bands_per_doubling: int) -> DataFrame:
    """Bin the residuals, evaluate each group's current line and fit the next one.

    A group has at most 33 * `bands_per_doubling` bins per week.
    """
    residual = F.col("residual")
    log_residual = F.log2(
        1 + F.abs(residual) / F.greatest(F.col("scale") / 32, F.lit(1e-12))
    )
    band = F.signum(residual) * F.ceil(
        F.least(log_residual, F.lit(16)) * bands_per_doubling
    )
    return (
        points_with_params.withColumn(
            "residual", F.expr("relative - intercept - slope * heating")
        )
        .groupBy(
            *_GROUP_KEY, "intercept", "slope", "scale", "heating", band.alias("band")
        )
        .agg(
            F.count("*").alias("n"),
            F.avg("relative").alias("relative"),
            F.sum(F.abs(residual)).alias("abs_error"),
        )
        .groupBy(*_GROUP_KEY)
        .applyInPandas(absolute_line.judge_line, _FIT_RESULT_SCHEMA)
        .where(F.col("n_points") >= MIN_POINTS)
    )
