"""Tests that compare approximate queries with exact results."""

import random
from bisect import bisect_left, bisect_right
from datetime import date, datetime, timedelta

import pytest

from tests.support import query_duckdb, write_tables
from thriftwatt.plans.shared_sql import RENAMED_FIGURES, SEGMENTS, TRUSTED_READINGS
from thriftwatt.plans.sobriety import approx_sober_zone_counts
from thriftwatt.plans.weather import approx_temperature_quantiles


@pytest.fixture(scope="module")
def crowded_tables(tmp_path_factory):
    """Write tables with groups too large for the sketches to represent exactly."""
    rng = random.Random(1)
    arrival_time = datetime(2024, 3, 1)
    days = [
        date(2023, 11, 5) + timedelta(weeks=rng.randrange(16)) for _ in range(80_000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        segment_weeks=[
            (rng.randrange(50_000), day, 1, "Entreprises", 1.0, 2.0, arrival_time)
            for day in days
        ],
        weather_obs=[
            (1, str(day), "Bretagne", rng.gauss(5, 8), None, arrival_time)
            for day in days
        ],
        study_regions=[("Bretagne", "R")],
    )


@pytest.fixture(params=["awkward_tables", "crowded_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_zone_counts_are_within_three_percent(spark, tables):
    exact_sql = f"""
        WITH {RENAMED_FIGURES}
        SELECT segment, period, count(*), count(DISTINCT zone_id)
        FROM (SELECT *, unnest([strftime(date_fin, '%Y-%m'), strftime(date_fin, '%Y'), 'all']) AS period FROM renamed)
        WHERE segment IN {SEGMENTS} AND conso_tr < conso_tn AND date_fin IS NOT NULL GROUP BY ALL"""
    expected = {
        row[:2]: (row[2], pytest.approx(row[3], rel=0.03))
        for row in query_duckdb(tables, exact_sql)
    }
    assert {
        row[:2]: row[2:] for row in approx_sober_zone_counts(spark, tables).collect()
    } == expected


def test_quantiles_are_observed_values_within_rank_tolerance(spark, tables):
    exact_sql = f"""
        WITH {TRUSTED_READINGS}
        SELECT region, date_trunc('month', day)::DATE, list_sort(list(temperature_c)) FROM trusted GROUP BY ALL"""
    groups = {row[:2]: row[2] for row in query_duckdb(tables, exact_sql)}
    result = approx_temperature_quantiles(spark, tables).collect()
    assert sorted(row[:3] for row in result) == sorted(
        (*key, len(values)) for key, values in groups.items()
    )
    for row in result:
        values, rank_tolerance = groups[row[:2]], 0.001 * row.n_obs + 1
        for quantile, estimate in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            first_rank = bisect_left(values, estimate) + 1
            last_rank = bisect_right(values, estimate)
            assert first_rank <= last_rank
            assert (
                first_rank - rank_tolerance
                <= quantile * row.n_obs
                <= last_rank + rank_tolerance
            )
