"""Tests for skew-handling operators against brute-force results, with a third of the rows on one hot key."""

import math
import random
import statistics
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.support import (
    LARGE_SCALE_CONF,
    assert_rows_equal,
    configured,
    make_df,
    get_physical_plan,
)
from thriftwatt.limits import MAX_BROADCAST_BYTES_KEY, ROWS_PER_TASK_KEY
from thriftwatt.operators import sequences
from thriftwatt.operators.median import compute_exact_medians
from thriftwatt.operators.nearest import find_nearest_stations
from thriftwatt.operators.skew import Lookup, gathered, join_lookup


@pytest.fixture
def huge(spark):
    with configured(spark, LARGE_SCALE_CONF):
        yield spark


def group_by_key(rows):
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(values[0] if len(values) == 1 else tuple(values))
    return groups


def test_lookup_is_broadcast_only_within_size_limit(spark):
    facts_df = make_df(spark, "key int", [(1,)])
    with configured(
        spark,
        {MAX_BROADCAST_BYTES_KEY: 10_000, "spark.sql.autoBroadcastJoinThreshold": -1},
    ):
        for length, is_broadcast in ((100, True), (20_000, False)):
            lookup = Lookup.of(
                make_df(spark, "key int, text string", [(1, "x" * length)])
            )
            assert (
                "Broadcast"
                in get_physical_plan(join_lookup(facts_df, lookup, ["key"], "left"))
            ) == is_broadcast


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_spreads_duplicates_across_partitions_without_losing_rows(
    huge, how
):
    keys = [0] * 1500 + [None] * 500 + list(range(1, 2500))
    facts_df = make_df(huge, "key int", [(key,) for key in keys]).repartition(16)
    lookup_df = make_df(
        huge, "key bigint, value int", [(key, -key) for key in range(0, 2500, 2)]
    )
    joined_rows = (
        join_lookup(facts_df, lookup_df, ["key"], how)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    expected = [
        (key, -key if key is not None and key % 2 == 0 else None) for key in keys
    ]
    assert_rows_equal(
        [row[:2] for row in joined_rows],
        [row for row in expected if how == "left" or row[1] is not None],
    )
    assert len({row.task for row in joined_rows if row.key == 0}) >= 4


@pytest.mark.parametrize(("n_copies", "is_shuffled"), [(0, True), (1000, False)])
def test_repartitions_by_key_only_without_hot_keys(huge, n_copies, is_shuffled):
    df = make_df(huge, "key int", [(key,) for key in [*range(2000), *[0] * n_copies]])
    assert ("Exchange" in get_physical_plan(gathered(df, ["key"]))) == is_shuffled


@pytest.mark.parametrize("rows_per_task", [2, 100_000])
def test_medians_are_exact(spark, rows_per_task):
    rng = random.Random(1)
    groups = {
        "odd": [rng.gauss(0, 1) for _ in range(1001)],
        "even": [rng.gauss(0, 1) for _ in range(1000)],
        "two camps": [rng.random() + 1000 * (n % 2) for n in range(200)],
        "ties": [float(rng.randint(1, 4)) for _ in range(300)],
        "extremes": [-1.7e308, 1.7e308, 1e-3, 2e-3, 3e-3, 4e-3],
        "zeros": [0.0, -0.0, 0.0, 5.0],
        "single": [7.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in values] + [
        ("single", None),
        (None, 1.0),
    ]
    with configured(spark, {ROWS_PER_TASK_KEY: rows_per_task}):
        medians_df = compute_exact_medians(
            make_df(spark, "key string, x double", rows), ["key"], "x"
        )
        assert_rows_equal(
            medians_df,
            [
                (key, len(values), statistics.median(values))
                for key, values in groups.items()
            ],
        )


def test_greatest_per_key_ranks_nulls_lowest(spark):
    df = make_df(
        spark,
        "key int, a int, b string",
        [(1, None, "z"), (1, 0, None), (1, 0, "é"), (2, None, None)],
    )
    assert_rows_equal(
        sequences.greatest_per_key(df, ["key"], ["a", "b"]),
        [(1, 0, "é"), (2, None, None)],
    )


def test_lag_and_lead_span_range_buckets(huge):
    rng = random.Random(2)
    rows = [
        (rng.choice([0, rng.randrange(40)]), time)
        for time in rng.sample(range(10_000), 1500)
    ]
    bucketed_df = sequences.with_range_bucket(
        make_df(huge, "key int, time int", rows), ["key"], ["time"]
    )
    assert (
        bucketed_df.where("key = 0")
        .select(sequences.RANGE_BUCKET_COLUMN)
        .distinct()
        .count()
        >= 3
    )
    lag_lead_df = sequences.with_lag_and_lead(bucketed_df, ["key"], "time", [])
    expected = []
    for key, times in group_by_key(rows).items():
        padded = [None, *sorted(times), None]
        expected += [
            (key, position, *padded[position - 1 : position + 2])
            for position in range(1, len(times) + 1)
        ]
    assert_rows_equal(
        lag_lead_df.select(
            "key", "position", "previous.time", "time", "following.time"
        ),
        expected,
    )


def test_running_totals_span_range_buckets(huge):
    rng = random.Random(3)
    rows = [
        (rng.choice([0, rng.randrange(40)]), rng.randint(-5, 20), row_id)
        for row_id in range(1500)
    ]
    amounts_df = make_df(huge, "key int, amount int, number int", rows)
    totals_df = sequences.with_running_total(
        amounts_df, ["key"], [F.desc("amount"), F.desc("number")], "amount"
    )
    expected = []
    for group in group_by_key(rows).values():
        values, row_ids = zip(*sorted(group, reverse=True), strict=True)
        expected += [
            (row_ids[i], i + 1, running_total, sum(values))
            for i, running_total in enumerate(accumulate(values))
        ]
    assert_rows_equal(
        totals_df.select("number", "position", "running", "total"), expected
    )


@pytest.mark.parametrize("sites_per_cell", [1, 64])
def test_nearest_station_is_exact_in_dense_and_sparse_areas(spark, sites_per_cell):
    rng = random.Random(4)

    def random_point():
        stddev = rng.choice([3, 50, 2000])
        return round(rng.gauss(-500, stddev)), round(rng.gauss(700, stddev))

    circle_points = [
        (x, y) for x in range(-25, 26) for y in range(-25, 26) if x * x + y * y == 625
    ]
    stations = list(
        enumerate(
            rng.sample(
                [*circle_points, *(random_point() for _ in range(600))],
                len(circle_points) + 600,
            )
        )
    )
    zones = list(
        enumerate(
            [(0, 0), (2**31 - 1, -(2**31)), *(random_point() for _ in range(300))]
        )
    )
    expected = [(-1, None, None)]
    for zone_id, (x, y) in zones:
        squared_distance, station_id = min(
            ((x - sx) ** 2 + (y - sy) ** 2, candidate_id)
            for candidate_id, (sx, sy) in stations
        )
        expected.append((zone_id, station_id, math.sqrt(squared_distance)))

    def make_df_with_null_coordinate(id_column, points):
        return make_df(
            spark,
            f"{id_column} bigint, x_m int, y_m int",
            [(-1, 0, None), *((point_id, *xy) for point_id, xy in points)],
        )

    input_dfs = make_df_with_null_coordinate(
        "zone_id", zones
    ), make_df_with_null_coordinate("station_id", stations)
    assert_rows_equal(
        find_nearest_stations(*input_dfs, sites_per_cell=sites_per_cell), expected
    )


def test_preserves_zones_when_no_station_has_valid_coordinates(spark):
    zones_df = make_df(spark, "zone_id bigint, x_m int, y_m int", [(1, 0, 0)])
    stations_df = make_df(spark, "station_id bigint, x_m int, y_m int", [(1, None, 0)])
    assert_rows_equal(find_nearest_stations(zones_df, stations_df), [(1, None, None)])
