"""Estimate each station's systematic temperature bias relative to its region.

A station's daily mean is modelled as its region's level that day plus its own bias. Each station-day
contributes its squared error plus `penalty` times the squared bias to the loss. The optimal level
is the daily mean of value minus bias. Substituting it leaves one linear equation per station:

    (1 + penalty) * bias - peer_mean(bias) = station mean - peer_mean(value)

where `peer_mean` (the `company` column) averages, over the station's days, the mean of all stations
reporting in its region that day. The conjugate gradient method solves this with two aggregations of
the station-days per iteration. Because `peer_mean` is an average, the error in each bias is bounded
by the largest absolute residual divided by `penalty`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thriftwatt.errors import ConvergenceError
from thriftwatt.operators.skew import Lookup, gathered, make_lookup_joiner
from thriftwatt.storage.workspace import (
    materialize_as_parquet,
    cached,
    checkpoint_with_metrics,
)

_REGION_DAY_KEY = ("region", "day")
_MAX_ITERATIONS = 100


def estimate_station_biases(
    station_days: DataFrame, penalty: float = 0.1, tolerance: float = 0.008
) -> DataFrame:
    """Return each station's `n_cells` and `bias`, guaranteed to be within `tolerance` degrees of the optimum."""
    materialized = materialize_as_parquet(
        station_days.select("station_id", *_REGION_DAY_KEY, "temp_moy"), "station-days"
    )
    # Partition by station once, so each iteration shuffles only per-station and per-day aggregates.
    with cached(gathered(materialized, ["station_id"])) as partitioned:
        return _solve_biases(partitioned, penalty, tolerance)


def _solve_biases(
    station_days: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    daily_means = Lookup.of(
        station_days.groupBy(*_REGION_DAY_KEY).agg(F.avg("temp_moy").alias("company"))
    )
    join_on_day = make_lookup_joiner(station_days, _REGION_DAY_KEY, like=daily_means)
    initial_residuals = Lookup.of(
        join_on_day(daily_means.rows, "inner")
        .groupBy("station_id")
        .agg(
            F.count("*").alias("n_cells"), F.expr("avg(temp_moy - company) AS residual")
        )
    )
    join_on_station = make_lookup_joiner(
        station_days, ["station_id"], like=initial_residuals
    )

    state = initial_residuals.rows.withColumns(
        {"bias": F.lit(0.0), "direction": F.lit(0.0)}
    )
    prev_norm_sq = float("inf")
    for _ in range(_MAX_ITERATIONS):
        max_residual, norm_sq = state.selectExpr(
            "max(abs(residual))", "sum(n_cells * residual * residual)"
        ).first()
        if (max_residual or 0.0) <= tolerance * penalty:
            return state.select("station_id", "n_cells", "bias")
        state = state.withColumn(
            "direction",
            F.col("residual") + F.col("direction") * (norm_sq / prev_norm_sq),
        )
        by_day = join_on_station(
            state.select("station_id", "direction"), "inner"
        ).groupBy(*_REGION_DAY_KEY)
        by_station = join_on_day(
            by_day.agg(F.avg("direction").alias("company")), "inner"
        ).groupBy("station_id")
        state, metrics = checkpoint_with_metrics(
            state.join(
                by_station.agg(F.avg("company").alias("company")), "station_id"
            ).withColumn(
                "image", F.col("direction") * (1 + penalty) - F.col("company")
            ),
            curvature=F.expr("sum(n_cells * direction * image)"),
        )
        step_size = norm_sq / metrics["curvature"]
        prev_norm_sq = norm_sq
        state = state.select(
            "station_id",
            "n_cells",
            "direction",
            (F.col("bias") + F.col("direction") * step_size).alias("bias"),
            (F.col("residual") - F.col("image") * step_size).alias("residual"),
        )
    raise ConvergenceError(
        f"the station biases did not come within {tolerance} degrees in {_MAX_ITERATIONS} steps"
    )
