"""Predict whether a week is sober (consumption below normal) before its actual consumption is published.

A logistic regression combines three signals: a zone's savings tend to persist, unusually mild weeks are
more likely to be sober, and an inflated normal makes any week appear sober.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thriftwatt.domain import SEGMENTS
from thriftwatt.functions.names import safe_name
from thriftwatt.models.heating import heating_degrees
from thriftwatt.operators.savings import with_region
from thriftwatt.operators.series import SERIES_KEY
from thriftwatt.operators.skew import join_lookup
from thriftwatt.operators.sobriety import FIGURE_KEY, is_sober
from thriftwatt.operators.weather import aggregate_by_day, filter_plausible_temperatures

_AUC_BINS = 1_000


def compute_cold_anomalies(readings: DataFrame, climate_before: date) -> DataFrame:
    """Compute the heating degree anomaly per `region` for the seven days ending on each `date_fin`.

    The baseline for each fortnight of the year uses only data from before `climate_before`.
    """
    days = aggregate_by_day(filter_plausible_temperatures(readings))
    weeks = (
        days.withColumn("days_on", F.explode(F.lit(list(range(7)))))
        .groupBy("region", F.date_add("day", "days_on").alias("date_fin"))
        .agg(heating_degrees(F.avg("temp_moy")).alias("heating"))
    )
    fortnight_window = Window.partitionBy(
        "region", F.expr("least((dayofyear(date_fin) - 1) DIV 14, 25)")
    )
    baseline = F.avg(F.when(F.col("date_fin") < climate_before, F.col("heating"))).over(
        fortnight_window
    )
    return weeks.select(
        "region", "date_fin", (F.col("heating") - baseline).alias("cold")
    )


def examples(figures: DataFrame, zones: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Build one example per current figure: the `is_sober` label and the `inputs` feature array, with nulls set to 0."""
    labelled = join_lookup(
        with_region(figures, zones), anomalies, ["region", "date_fin"], "left"
    ).withColumns(
        {
            "is_sober": is_sober(),
            "excess": _clipped_log_ratio("conso_tr", "conso_tn", 0.3),
            "cold": F.zeroifnull("cold"),
        }
    )
    # Every window ends before the current row to avoid leaking its actual consumption into the features.
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("date_fin")
    month_window = series_window.rowsBetween(-4, -1)
    quarter_window = series_window.rowsBetween(-13, -1)
    lag_features = {
        "excess_week": F.lag("excess").over(series_window),
        "excess_month": F.avg("excess").over(month_window),
        "excess_quarter": F.avg("excess").over(quarter_window),
        "sober_quarter": F.avg(F.col("is_sober").cast("double")).over(quarter_window),
        "cold_quarter": F.avg("cold").over(quarter_window),
        "normal_before": F.min(F.when(F.col("conso_tn") > 0, F.col("conso_tn"))).over(
            month_window
        ),
    }
    inputs = F.array(*map(F.zeroifnull, features().values()))
    return labelled.withColumns(lag_features).select(
        *FIGURE_KEY, "is_sober", inputs.alias("inputs")
    )


def features() -> dict[str, Column]:
    """Return the feature expressions by name, in coefficient order. 0 is the neutral value of every feature."""
    return {
        **{
            name: F.col(name)
            for name in ("excess_week", "excess_month", "excess_quarter")
        },
        "mostly_sober": F.col("sober_quarter") - 0.5,
        "inflated_normal": F.greatest(
            _clipped_log_ratio("conso_tn", "normal_before", 2.0) - 0.5, F.lit(0.0)
        ),
        "impossible_normal": (F.col("conso_tn") <= 0).cast("double"),
        **{
            f"{anomaly_col}_{safe_name(segment)}": F.when(
                F.col("segment") == segment, F.col(anomaly_col)
            )
            for segment in SEGMENTS
            for anomaly_col in ("cold", "cold_quarter")
        },
    }


def train(training_examples: DataFrame) -> LogisticRegressionModel:
    """Fit on the output of `examples`, adding one all-zero row per class to avoid overconfidence on short histories."""
    prior = training_examples.sparkSession.range(2, numPartitions=1).select(
        F.col("id") == 1, F.lit([0.0] * len(features()))
    )
    train_df = training_examples.select("is_sober", "inputs").union(prior)
    train_df = train_df.select(
        F.col("is_sober").cast("double").alias("label"),
        array_to_vector("inputs").alias("features"),
    )
    return LogisticRegression(regParam=1e-3, maxIter=50, tol=1e-5).fit(train_df)


def score(df: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Return each example's key, label and predicted `probability` of being sober."""
    scored = model.transform(df.withColumn("features", array_to_vector("inputs")))
    return scored.select(
        *FIGURE_KEY, "is_sober", vector_to_array("probability")[1].alias("probability")
    )


def area_under_roc(scored: DataFrame) -> float | None:
    """Approximate the ROC AUC from a histogram of probabilities. Return `None` if either class is missing."""
    histogram = scored.groupBy(
        F.floor(F.col("probability") * _AUC_BINS).alias("step")
    ).agg(
        F.count_if("is_sober").alias("n_sober"),
        F.count_if(~F.col("is_sober")).alias("n_other"),
    )
    concordant_pairs = n_positive = n_negative = 0
    for _, bin_positives, bin_negatives in sorted(histogram.collect()):
        concordant_pairs += bin_positives * (n_negative + bin_negatives / 2)
        n_positive = n_positive + bin_positives
        n_negative = n_negative + bin_negatives
    return (
        concordant_pairs / (n_positive * n_negative)
        if n_positive and n_negative
        else None
    )


def _clipped_log_ratio(numerator: str, denominator: str, limit: float) -> Column:
    """Return the log ratio clipped to [-`limit`, `limit`], or null unless both values are positive."""
    both_positive = (F.col(numerator) > 0) & (F.col(denominator) > 0)
    return F.when(
        both_positive,
        F.least(
            F.greatest(F.ln(numerator) - F.ln(denominator), F.lit(-limit)), F.lit(limit)
        ),
    )
