"""Forecast weekly consumption from temperature and seasonality, with one small model per series.

    predicted = level + slope * heating + season[three-week bucket]

The level comes from the last training year, because consumption habits drift. Points are first aggregated
to one row per series and week, so each window partition is bounded by the number of calendar weeks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thriftwatt.models.heating import MIN_POINTS, SERIES_KEY
from thriftwatt.operators.skew import gathered


def aggregate_weekly_points(points: DataFrame) -> DataFrame:
    """Aggregate to one row per series and week with `n_points`, the mean value `actual` and the mean `heating`."""

    def aggregate_by_week(df: DataFrame) -> DataFrame:
        return df.groupBy(*SERIES_KEY, "annee", "week").agg(
            F.count("*").alias("n_points"),
            F.avg("valeur").alias("actual"),
            F.avg("heating").alias("heating"),
        )

    return gathered(points, SERIES_KEY, aggregate_by_week)


def nullify_outliers(value_col: str) -> Column:
    """Replace values far from the series median, such as sign or decimal point errors, with null."""
    median = F.median(value_col).over(Window.partitionBy(*SERIES_KEY))
    return F.when(
        (median <= 0) | F.col(value_col).between(median / 4, median * 4),
        F.col(value_col),
    )


def train(weeks: DataFrame) -> DataFrame:
    """Return one row of fitted parameters per series with enough points. `training_mean` is the baseline forecast."""
    series_window = Window.partitionBy(*SERIES_KEY)
    year_window = Window.partitionBy(*SERIES_KEY, "annee")
    bucket_window = Window.partitionBy(*SERIES_KEY, "block")
    slope = F.when(
        F.regr_sxx("clean", "heating").over(series_window) > 1,
        F.regr_slope("clean", "heating").over(series_window),
    )
    return (
        weeks.withColumns(
            {"clean": nullify_outliers("actual"), "block": _week_bucket()}
        )
        .withColumn("slope", slope.otherwise(0.0))
        .withColumn("unheated", F.expr("clean - slope * heating"))
        .withColumn("level", F.avg("unheated").over(year_window))
        # Adding 1 to the denominator shrinks the seasonal effect of sparse buckets towards zero.
        .withColumn(
            "season",
            F.sum(F.expr("unheated - level")).over(bucket_window)
            / (F.count("unheated").over(bucket_window) + 1),
        )
        .groupBy(*SERIES_KEY)
        .agg(
            F.sum("n_points").alias("n_points"),
            F.expr("sum(actual * n_points) / sum(n_points) AS training_mean"),
            F.expr("max_by(level, if(level IS NULL, NULL, annee)) AS level"),
            F.max("slope").alias("slope"),
            F.map_from_entries(F.collect_set(F.struct("block", "season"))).alias(
                "season"
            ),
        )
        .where(F.col("n_points") >= MIN_POINTS)
    )


def predict(weeks: DataFrame, model: DataFrame) -> DataFrame:
    """Return the weekly `predicted` value and baseline `training_mean` for each series that has a model."""
    season = F.coalesce(F.try_element_at("season", _week_bucket()), F.lit(0.0))
    predicted = F.coalesce(
        F.expr("level + slope * heating") + season, F.col("training_mean")
    )
    return weeks.join(model, list(SERIES_KEY)).select(
        *SERIES_KEY,
        "annee",
        "week",
        "actual",
        predicted.alias("predicted"),
        "training_mean"
    )


def compute_absolute_errors(predictions: DataFrame) -> tuple[float, float]:
    """Return the total absolute errors of the model and of the training-mean baseline."""
    model_error, baseline_error = predictions.selectExpr(
        "sum(abs(actual - predicted))", "sum(abs(actual - training_mean))"
    ).first()
    return model_error or 0.0, baseline_error or 0.0


def _week_bucket() -> Column:
    return F.expr("int((week - 1) DIV 3)")
