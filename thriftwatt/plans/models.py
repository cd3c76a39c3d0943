"""Queries that model the relationship between consumption and weather.

Most are fitted on *data points*: regional feed rows, including duplicates, that have one of the three
categories, a non-null value, and trusted readings (see `plans.weather`) for their region and ISO week.
A point's *heating degrees* are `max(15 - weekly mean temperature, 0)`. Each zone and category, or region
and category, requires at least 26 points to be modelled.
"""

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thriftwatt.models import (
    classifier,
    forecast,
    heating,
    normal,
    profiles,
    robust,
    station_bias,
)
from thriftwatt.operators.skew import gathered, join_lookup
from thriftwatt.operators.sobriety import get_latest_figures
from thriftwatt.operators.stations import station_days
from thriftwatt.sources.tables import read_table, read_tables
from thriftwatt.storage.files import SharedPath
from thriftwatt.storage.stored_table import StoredTable
from thriftwatt.storage.workspace import checkpoint, resolve_output_folder

log = logging.getLogger(__name__)


def temperature_consumption_correlation(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compute the correlation between temperature and consumption by region and category.

    One row per region and category with data points in at least ten weeks. `correlation` is the Pearson
    correlation between weekly mean consumption and temperature; it is null if either is constant.
    """
    return heating.compute_correlations(_load_points(spark, data_dir))


def thermosensitivity_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose consumption into a base load and a temperature-dependent load.

    One row per zone and category, with the least-squares regression of consumption on heating degrees:
    `base_load` (the intercept), `slope` and `rmse`. All three are null if heating degrees are constant.
    """
    return heating.fit_thermosensitivity(_load_points_by_series(spark, data_dir))


def heating_threshold_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search the heating threshold for each zone and category instead of assuming 15 degrees.

    One row per zone and category: the best-fitting `threshold` from 10 to 20 degrees in steps of 0.5, with
    its `slope` and `rmse`. Ties go to the lowest threshold. All three are null if no threshold yields a fit.
    """
    return heating.find_best_thresholds(_load_points_by_series(spark, data_dir))


def cold_snap_scenario(
    spark: SparkSession, data_dir: str, *, colder_by: float = 2.0
) -> DataFrame:
    """Estimate the load for a week `colder_by` degrees colder than the coldest on record.

    One row per region and category, summing the regression coefficients of its `n_zones` zones into
    `base_load` and `load_per_degree`. `peak_load` is the predicted load at `temp_scenario`.
    """
    return heating.predict_cold_snap_loads(
        _load_points_by_series(spark, data_dir), colder_by
    )


def weather_adjusted_savings(
    spark: SparkSession, data_dir: str, *, baseline_until: int = 2021
) -> DataFrame:
    """Compute yearly savings adjusted for the effect of weather.

    One row per region, category and year after `baseline_until`. `expected` is predicted from observed
    temperatures by per-zone regressions fitted through `baseline_until`; `actual` is the consumption of the
    same points. Zones whose baseline has too few points or spans less than one heating degree are excluded.
    """
    return heating.compute_adjusted_savings(
        _load_points_by_series(spark, data_dir), baseline_until
    )


def robust_thermosensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a thermosensitivity model per region and category that is robust to data entry errors.

    Values are normalized by the median of their zone and category so that zones of any size can be
    pooled. `intercept` and `slope` define a regression on heating degrees whose `mean_abs_error` is
    guaranteed to be within 0.05% of the minimum.
    """
    return robust.fit_robust_lines(
        robust.normalize_by_median(_load_points(spark, data_dir))
    )


def station_bias_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's temperature bias relative to its region on the same days.

    One row per station with trusted readings: `n_cells`, its number of (region, day) pairs, and its `bias`
    in degrees. A small regularization penalty shrinks the bias of a station with no peers to zero.
    """
    readings, regions = read_tables(spark, data_dir, "weather_obs", "study_regions")
    daily_readings = join_lookup(
        station_days(readings), regions.select("region"), ["region"], "inner"
    )
    return station_bias.estimate_station_biases(daily_readings)


def zone_profile_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    n_clusters: int = 4,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster zones and segments by seasonal profile for campaign targeting.

    One row per zone and segment whose latest figures cover all twelve months. A profile is the monthly
    medians divided by their mean; `distance` is its distance to the cluster centroid. Centroids are
    written to `output_dir`.
    """
    figures = get_latest_figures(read_table(spark, data_dir, "segment_weeks"))
    assignments = profiles.assign_clusters(
        profiles.build_seasonal_profiles(figures), n_clusters
    )
    centroid_table = StoredTable(
        spark, resolve_output_folder(spark, output_dir, "cluster-centres")
    )
    centroid_table.replace(profiles.compute_centroids(assignments))
    return profiles.with_centroid_distance(assignments, centroid_table.read())


def consumption_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    held_out_from: int = 2024,
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast weekly consumption from temperature and season, and evaluate on held-out years.

    One row per zone, category and week from year `held_out_from` onward; `actual` is the mean of its data
    points. The model is trained on earlier years, saved to `output_dir`, and reloaded for prediction. Its
    error is logged alongside that of a baseline that always predicts the training mean.
    """
    weekly_points = forecast.aggregate_weekly_points(_load_points(spark, data_dir))
    is_held_out = F.col("annee") >= held_out_from
    model_table = StoredTable(
        spark, resolve_output_folder(spark, output_dir, "forecast-model")
    )
    model_table.replace(forecast.train(weekly_points.where(~is_held_out)))
    predictions = checkpoint(
        forecast.predict(weekly_points.where(is_held_out), model_table.read())
    )
    log.info(
        "Held-out absolute error: %.3f; of the training mean: %.3f",
        *forecast.compute_absolute_errors(predictions),
    )
    return predictions.drop("training_mean")


def sober_week_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    held_out_from: date = date(2024, 1, 1),
    output_dir: str | None = None,
) -> DataFrame:
    """Predict the `probability` that a week was sober (below normal) before its consumption is published.

    One row per latest figure dated on or after `held_out_from`, with the ground-truth label `is_sober`.
    The model is trained on earlier figures, saved under `output_dir`, and reloaded for scoring. Its
    area under the ROC curve is logged.
    """
    segment_weeks, zones, readings = read_tables(
        spark, data_dir, "segment_weeks", "supply_zones", "weather_obs"
    )
    anomalies = classifier.compute_cold_anomalies(
        readings, climate_before=held_out_from
    )
    examples = checkpoint(
        classifier.examples(get_latest_figures(segment_weeks), zones, anomalies)
    )
    is_held_out = F.col("date_fin") >= held_out_from
    run_dir = SharedPath(
        spark, resolve_output_folder(spark, output_dir, "classifier")
    ).new_subfolder("trained")
    classifier.train(examples.where(~is_held_out)).save(f"{run_dir}/model")
    scored = classifier.score(
        examples.where(is_held_out), LogisticRegressionModel.load(f"{run_dir}/model")
    )
    log.info(
        "Approximate held-out area under the ROC curve of %s/model: %s",
        run_dir,
        classifier.area_under_roc(scored),
    )
    return scored


def rebuild_normal_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the weather-normal consumption missing from the regional feed, so its weeks can be classified.

    One row per zone, category and week, with its latest `valeur`, the estimated normal `conso_tn` and the
    `is_sober` flag. `basis` identifies the source of the normal level (see `models.normal`), and
    `published_normal` is the segment feed's value, if available, for comparison.
    """
    regional, segments, readings = read_tables(
        spark, data_dir, "regional_weeks", "segment_weeks", "weather_obs"
    )
    return normal.rebuild_normals(
        normal.combine_weekly_feeds(regional, segments),
        normal.compute_heating_anomalies(readings),
    )


def _load_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return heating.build_consumption_points(
        *read_tables(spark, data_dir, "regional_weeks", "weather_obs", "study_regions")
    )


def _load_points_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load data points partitioned by series key.

    In a large feed each task sees about one row per series, so shuffling raw rows is cheaper than
    shuffling partially aggregated moments.
    """
    facts, readings, regions = read_tables(
        spark, data_dir, "regional_weeks", "weather_obs", "study_regions"
    )
    return heating.build_consumption_points(
        gathered(facts, heating.SERIES_KEY), readings, regions
    )
