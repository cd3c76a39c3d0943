"""Tests for models without a unique expected result, using brute-force solutions or holdout data."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tests import awkward_data
from tests.support import (
    LARGE_SCALE_CONF,
    assert_rows_equal,
    configured,
    make_df,
    query_duckdb,
    write_tables,
)
from thriftwatt.models import normal, robust, station_bias
from thriftwatt.models.absolute_line import fit_lad_line
from thriftwatt.plans import models
from thriftwatt.plans.models_sql import CONSUMPTION_POINTS_CTE
from thriftwatt.plans.shared_sql import LATEST_FIGURES, TRUSTED_READINGS
from thriftwatt.sources.tables import read_tables
from thriftwatt.storage.stored_table import StoredTable


def to_pandas(df):
    return pd.DataFrame(df.collect(), columns=df.columns)


def least_absolute_error(x, y):
    """Find the minimum mean absolute error by brute force: some optimal line passes through two points or is flat."""
    pairs = [
        (a, b)
        for a, b in combinations(sorted(set(zip(x, y, strict=True))), 2)
        if a[0] != b[0]
    ]
    lines = [(a, (b[1] - a[1]) / (b[0] - a[0])) for a, b in pairs] + [
        ((0, np.median(y)), 0)
    ]
    return min(np.abs(y - y0 - slope * (x - x0)).mean() for (x0, y0), slope in lines)


def assert_optimal_lines(lines, groups):
    assert {(line.region, line.categorie) for line in lines} == {
        key for key, xy in groups.items() if len(xy) >= 26
    }
    for line in lines:
        x, y = np.array(groups[line.region, line.categorie]).T
        assert line.n_points == len(x)
        assert line.mean_abs_error == pytest.approx(
            np.abs(y - line.intercept - line.slope * x).mean(), abs=1e-11
        )
        assert line.mean_abs_error <= least_absolute_error(x, y) * 1.0005 + 1e-11


def test_robust_regression_minimizes_absolute_error_on_edge_cases(spark):
    rng = random.Random(1)
    heating = [max(rng.uniform(-5, 15), 0.0) for _ in range(120)]
    groups = {
        ("mistyped", "c"): [
            (x, (1 + 0.05 * x + rng.gauss(0, 0.02)) * rng.choice([1] * 8 + [10, -1]))
            for x in heating
        ],
        ("perfect", "c"): [(x, 0.7 + 0.03 * x) for x in heating],
        ("steep", "c"): [(x / 1000, 40 * x + rng.random()) for x in heating],
        ("never cold", "c"): [(0.0, rng.random()) for _ in heating],
        ("constant", "c"): [(x, 1.0) for x in heating],
        ("too few", "c"): [(x, x) for x in heating[:25]],
    }
    rows = [(*key, *point) for key, points in groups.items() for point in points]
    points_df = make_df(
        spark, "region string, categorie string, heating double, relative double", rows
    )
    assert_optimal_lines(robust.fit_robust_lines(points_df).collect(), groups)


def test_lad_solver_treats_weights_as_repeated_points():
    rng = np.random.default_rng(1)
    for _ in range(30):
        x = rng.integers(0, 6, 12).astype(float)
        y = rng.normal(0, 50, 12)
        counts = rng.integers(1, 5, 12)
        error, _, _ = fit_lad_line(x, y, counts / counts.sum())
        assert error == pytest.approx(
            least_absolute_error(x.repeat(counts), y.repeat(counts))
        )


def test_robust_regression_on_edge_case_tables(spark, awkward_tables):
    points_sql = f"""
        WITH {CONSUMPTION_POINTS_CTE}
        SELECT region, categorie, h, valeur / median(valeur) OVER series FROM points
        WINDOW series AS (PARTITION BY zone_id, categorie) QUALIFY median(valeur) OVER series > 0"""
    groups = defaultdict(list)
    for row in query_duckdb(awkward_tables, points_sql):
        groups[row[:2]].append(row[2:])
    assert_optimal_lines(
        models.robust_thermosensitivity(spark, awkward_tables).collect(), groups
    )


def assert_optimal_biases(result_df, cells):
    """Assert that biases match the dense least-squares solution, with one equation and one penalty per cell."""
    station_dummies = pd.get_dummies(pd.Series([cell[0] for cell in cells])).astype(
        float
    )
    day_dummies = pd.get_dummies(pd.Series([str(cell[1:3]) for cell in cells])).astype(
        float
    )
    design = np.block(
        [
            [station_dummies.values, day_dummies.values],
            [0.1**0.5 * station_dummies.values, 0 * day_dummies.values],
        ]
    )
    targets = np.array([cell[3] for cell in cells] + [0.0] * len(cells))
    biases = np.linalg.solve(design.T @ design, design.T @ targets)
    expected = {
        station: (station_dummies[station].sum(), pytest.approx(bias, abs=0.008))
        for station, bias in zip(station_dummies.columns, biases, strict=False)
    }
    assert {
        row.station_id: (row.n_cells, row.bias) for row in result_df.collect()
    } == expected


def test_station_biases_on_chain_with_minimal_overlap(spark):
    rng = random.Random(2)
    start_date = date(2023, 1, 1)
    chain_cells = [
        (n, "A", start_date + timedelta(days=5 * n + k), n + rng.random())
        for n in range(8)
        for k in range(6)
    ]
    multi_region_cells = [
        (20, region, start_date + timedelta(days=k), rng.gauss(9, 3))
        for region in "BC"
        for k in range(150)
    ]
    cells = [
        *chain_cells,
        *multi_region_cells,
        (21, "B", start_date, -40.0),
        (22, "alone", start_date, 30.0),
    ]
    cells_df = make_df(
        spark, "station_id bigint, region string, day date, temp_moy double", cells
    )
    with configured(spark, LARGE_SCALE_CONF):
        assert_optimal_biases(station_bias.estimate_station_biases(cells_df), cells)


def test_station_biases_on_edge_case_tables(spark, awkward_tables):
    sql = f"WITH {TRUSTED_READINGS} SELECT station_id, region, day, avg(temperature_c) FROM trusted GROUP BY ALL"
    assert_optimal_biases(
        models.station_bias_adjustment(spark, awkward_tables),
        query_duckdb(awkward_tables, sql),
    )


@pytest.mark.parametrize(
    ("tables", "unexplained"), [("medium_tables", 0.5), ("awkward_tables", 1.0)]
)
def test_clusters_are_compact_and_profiles_are_assigned_to_nearest_centroid(
    spark, request, tmp_path, tables, unexplained
):
    tables = request.getfixturevalue(tables)
    medians_sql = f"""
        WITH {LATEST_FIGURES},
            months AS (SELECT zone_id, segment, month(date_fin) AS m, median(conso_tr) AS v FROM figures GROUP BY ALL)
        SELECT zone_id, segment, list(v ORDER BY m) FROM months GROUP BY ALL HAVING count(*) = 12 AND avg(v) > 0"""
    expected = {
        row[:2]: np.array(row[2]) / np.mean(row[2])
        for row in query_duckdb(tables, medians_sql)
    }
    members = models.zone_profile_clusters(
        spark, tables, output_dir=str(tmp_path)
    ).collect()
    assert sorted(member[:2] for member in members) == sorted(expected)

    profiles = np.array([expected[member[:2]] for member in members])
    labels, distances = np.array([member[2:] for member in members]).T
    centroids = {
        row.cluster_id: row.centre
        for row in StoredTable(spark, str(tmp_path)).read().collect()
    }
    assert centroids == {
        label: pytest.approx(profiles[labels == label].mean(axis=0))
        for label in set(labels)
    }
    assert distances == pytest.approx(
        np.min(
            [np.linalg.norm(profiles - c, axis=1) for c in centroids.values()], axis=0
        )
    )
    assert (distances**2).sum() <= unexplained * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_fewer_distinct_profiles_than_clusters(spark, tmp_path):
    monthly_rows = [
        (date(2023, month, 1), 1, "Entreprises", 5.0, 5.0, datetime(2024, 1, 1))
        for month in range(1, 13)
    ]
    tables = write_tables(
        tmp_path,
        segment_weeks=[(zone_id, *row) for zone_id in (1, 2) for row in monthly_rows],
    )
    assert_rows_equal(
        models.zone_profile_clusters(spark, tables),
        [(1, "Entreprises", 0, 0.0), (2, "Entreprises", 0, 0.0)],
    )


def get_holdout_weeks(tables):
    """Return the weeks a forecast must cover, with their actual value and the series' training mean."""
    sql = f"""
        WITH {CONSUMPTION_POINTS_CTE},
            trained AS (
                SELECT zone_id, categorie, avg(valeur) AS baseline FROM points WHERE annee < 2024
                GROUP BY ALL HAVING count(*) >= 26)
        SELECT zone_id, categorie, annee, week, avg(valeur), baseline
        FROM points JOIN trained USING (zone_id, categorie) WHERE annee >= 2024 GROUP BY ALL"""
    return query_duckdb(tables, sql)


def test_forecast_outperforms_training_mean_on_holdout_years(spark, medium_tables, log):
    forecast = models.consumption_forecast(spark, medium_tables).collect()
    holdout_weeks = get_holdout_weeks(medium_tables)
    assert_rows_equal(
        [row[:5] for row in forecast], [week[:5] for week in holdout_weeks]
    )
    error = sum(abs(row.actual - row.predicted) for row in forecast)
    assert error <= 0.6 * sum(
        abs(actual - baseline) for *_, actual, baseline in holdout_weeks
    )
    assert f"Held-out absolute error: {error:.3f}" in log.text


def test_holdout_values_do_not_leak_into_forecast(spark, awkward_tables, tmp_path):
    perturbed_tables = awkward_data.tables()
    perturbed_tables["regional_weeks"] = [
        (*key, value * 7 if value and (key[2] or 0) >= 2024 else value, published_at)
        for *key, value, published_at in perturbed_tables["regional_weeks"]
    ]
    forecast_df = models.consumption_forecast(spark, awkward_tables)
    assert_rows_equal(
        forecast_df.drop("predicted"),
        [week[:5] for week in get_holdout_weeks(awkward_tables)],
    )
    assert np.isfinite(to_pandas(forecast_df).predicted).all()
    perturbed_forecast_df = models.consumption_forecast(
        spark, write_tables(tmp_path, **perturbed_tables)
    )
    assert_rows_equal(perturbed_forecast_df.drop("actual"), forecast_df.drop("actual"))


def test_classifier_meets_auc_threshold_on_holdout_weeks(spark, medium_tables, log):
    scored_pdf = to_pandas(models.sober_week_classifier(spark, medium_tables))
    n_pos = scored_pdf.is_sober.sum()
    n_neg = (~scored_pdf.is_sober).sum()
    auc = (
        scored_pdf.probability.rank()[scored_pdf.is_sober].sum()
        - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert auc >= 0.8
    assert float(log.messages[-1].split()[-1]) == pytest.approx(auc, abs=0.002)


def test_current_and_future_actuals_do_not_leak_into_probabilities(
    spark, awkward_tables, tmp_path
):
    perturbed_tables = awkward_data.tables()
    cutoff = date(2024, 6, 2)
    perturbed_tables["segment_weeks"] = [
        (
            *key,
            actual * 7 if actual and (key[1] or date.min) >= cutoff else actual,
            normal,
            published_at,
        )
        for *key, actual, normal, published_at in perturbed_tables["segment_weeks"]
    ]
    scored_df = models.sober_week_classifier(spark, awkward_tables)
    holdout_sql = "SELECT zone_id, segment, date_fin, conso_tr < conso_tn FROM figures WHERE year(date_fin) >= 2024"
    assert_rows_equal(
        scored_df.drop("probability"),
        query_duckdb(awkward_tables, f"WITH {LATEST_FIGURES} {holdout_sql}"),
    )
    assert to_pandas(scored_df).probability.between(0, 1).all()
    rescored_df = models.sober_week_classifier(
        spark, write_tables(tmp_path, **perturbed_tables)
    )
    assert_rows_equal(
        *(
            df.where(df.date_fin <= cutoff).drop("is_sober")
            for df in (rescored_df, scored_df)
        )
    )


def test_rebuilt_normals_approximate_published_holdout_normals(spark, medium_tables):
    regional_df, segment_df, readings_df = read_tables(
        spark, medium_tables, "regional_weeks", "segment_weeks", "weather_obs"
    )
    heating_anomalies = normal.compute_heating_anomalies(readings_df)
    join_keys = ["zone_id", "categorie", "annee", "week"]
    rebuilt_pdf, published_pdf = (
        to_pandas(
            normal.rebuild_normals(
                normal.combine_weekly_feeds(regional_df, input_df), heating_anomalies
            )
        )
        for input_df in (segment_df.where("year(date_fin) < 2024"), segment_df)
    )
    holdout_pdf = rebuilt_pdf[rebuilt_pdf.published_normal.isna()].drop(
        columns="published_normal"
    )
    weeks_pdf = holdout_pdf.merge(
        published_pdf[[*join_keys, "published_normal"]], on=join_keys
    ).dropna()
    assert len(weeks_pdf) > 1000
    assert (weeks_pdf.conso_tn / weeks_pdf.published_normal - 1).abs().median() <= 0.03
    assert (
        weeks_pdf.is_sober == (weeks_pdf.valeur < weeks_pdf.published_normal)
    ).mean() >= 0.8


def test_normals_are_rebuilt_without_segment_feed_despite_outliers(spark, tmp_path):
    rng = random.Random(3)
    received_at = datetime(2025, 1, 9)
    facts, readings, true_normals = [], [], {}
    for year, usage_factor in ((2021, 1.0), (2022, 1.0), (2023, 0.8), (2024, 0.8)):
        for week in range(1, 53):
            seasonal_temperature = 12 - 9 * np.cos(week / 52 * 2 * np.pi)
            temperature = seasonal_temperature + rng.uniform(-2, 2)
            consumption = (
                usage_factor
                * (100 + 4 * max(15 - temperature, 0))
                * rng.choice([1] * 40 + [10, -1])
            )
            facts.append(
                (1, "Bretagne", year, week, "Entreprises", consumption, received_at)
            )
            readings.append(
                (
                    1,
                    str(date.fromisocalendar(year, week, 3)),
                    "Bretagne",
                    temperature,
                    None,
                    received_at,
                )
            )
            true_normals[week] = 100 + 4 * max(15 - seasonal_temperature, 0)
    facts += [
        facts[0],
        *(
            (1, None, *invalid_week, "Entreprises", 1.0, received_at)
            for invalid_week in [(None, 1), (2021, 54)]
        ),
    ]
    tables = write_tables(tmp_path, regional_weeks=facts, weather_obs=readings)
    weeks_pdf = to_pandas(models.rebuild_normal_consumption(spark, tables))
    assert len(weeks_pdf) == 4 * 52 and set(weeks_pdf.basis) == {"first_year"}
    assert (
        weeks_pdf.conso_tn / weeks_pdf.week.map(true_normals) - 1
    ).abs().max() <= 0.06
    assert weeks_pdf[weeks_pdf.annee >= 2023].is_sober.mean() >= 0.9
