"""Exact nearest-neighbour search from zones to stations, without a cross join.

The search uses a hierarchical grid of square cells. At each level, a zone prunes the cells that
cannot contain a station within its current distance bound, until the remaining cells hold few
enough stations to compare exhaustively. A fixed grid would not work: towns concentrate many of the
stations in one cell, while the nearest station to a remote zone is many cells away.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thriftwatt.operators.skew import join_lookup
from thriftwatt.storage.workspace import checkpoint_with_metrics

_POINT_COLUMNS = ["x_m", "y_m"]
_CELL_COLUMNS = ["cell_x", "cell_y"]
_BITS_PER_LEVEL = 2


def find_nearest_stations(
    zones: DataFrame, stations: DataFrame, *, sites_per_cell: int = 64
) -> DataFrame:
    """Return each zone's nearest `station_id` (lowest ID on a tie) and `distance_m`, or nulls if there is none."""
    sites, extent = checkpoint_with_metrics(
        stations.dropna(subset=_POINT_COLUMNS)
        .groupBy(
            F.col("x_m").cast("bigint").alias("site_x"),
            F.col("y_m").cast("bigint").alias("site_y"),
        )
        .agg(F.min("station_id").alias("station_id")),
        low=F.coalesce(F.min(F.least("site_x", "site_y")), F.lit(0)),
        high=F.coalesce(F.max(F.greatest("site_x", "site_y")), F.lit(0)),
    )
    n_levels = math.ceil(
        max(extent["high"] - extent["low"], 1).bit_length() / _BITS_PER_LEVEL
    )

    root_cell = {
        **dict.fromkeys(_CELL_COLUMNS, F.lit(0).cast("bigint")),
        "reach": F.lit(math.inf),
    }
    candidates = (
        zones.select(*_POINT_COLUMNS).dropna().distinct().withColumns(root_cell)
    )
    for level in reversed(range(n_levels)):
        shift = level * _BITS_PER_LEVEL
        cell_coords = {
            f"cell_{axis}": F.shiftright(F.col(f"site_{axis}") - extent["low"], shift)
            for axis in "xy"
        }
        sites_by_cell = sites.withColumns(cell_coords)
        candidates, metrics = checkpoint_with_metrics(
            _refine_candidates(candidates, sites_by_cell), n_sites=F.max("n_sites")
        )
        if (metrics["n_sites"] or 0) <= sites_per_cell:
            break

    # Use decimals: squared 32-bit differences overflow a bigint, and doubles are too imprecise for near ties.
    dx, dy = (
        (F.col(f"site_{axis}") - F.col(f"{axis}_m")).cast("decimal(11,0)")
        for axis in "xy"
    )
    nearest = (
        join_lookup(candidates, sites_by_cell, _CELL_COLUMNS, "inner")
        .groupBy(*_POINT_COLUMNS)
        .agg(
            F.min(F.struct((dx * dx + dy * dy).alias("squared"), "station_id")).alias(
                "best"
            )
        )
        .select(
            *_POINT_COLUMNS,
            "best.station_id",
            F.sqrt("best.squared").alias("distance_m"),
        )
    )
    return join_lookup(zones, nearest, _POINT_COLUMNS, "left").select(
        "zone_id", "station_id", "distance_m"
    )


def _refine_candidates(candidates: DataFrame, sites_by_cell: DataFrame) -> DataFrame:
    """Subdivide each point's candidate cells and keep the subcells that may contain its nearest site.

    `reach` is an upper bound on the distance from the point to its nearest site.
    """
    splits_per_axis = 2**_BITS_PER_LEVEL
    subcells = candidates.select(*_POINT_COLUMNS, *_CELL_COLUMNS, "reach")
    for axis in _CELL_COLUMNS:
        subcells = subcells.withColumn(
            axis,
            F.explode(
                F.sequence(
                    F.col(axis) * splits_per_axis,
                    F.col(axis) * splits_per_axis + splits_per_axis - 1,
                )
            ),
        )
    bounding_boxes = sites_by_cell.groupBy(*_CELL_COLUMNS).agg(
        F.count("*").alias("n_sites"),
        *(F.min(f"site_{axis}").alias(f"min_{axis}") for axis in "xy"),
        *(F.max(f"site_{axis}").alias(f"max_{axis}") for axis in "xy"),
    )
    (gap_x, near_x, far_x), (gap_y, near_y, far_y) = _axis_distances(
        "x"
    ), _axis_distances("y")
    lower_bound = F.hypot(gap_x, gap_y)
    # Each edge of a minimum bounding box contains a site, which is no farther than that edge's far endpoint.
    upper_bound = F.least(F.hypot(near_x, far_y), F.hypot(far_x, near_y))
    is_within_bound = F.col("at_least") <= F.col("reach") * (1 + 1e-12)
    return (
        join_lookup(subcells, bounding_boxes, _CELL_COLUMNS, "inner")
        .withColumns({"at_least": lower_bound, "at_most": upper_bound})
        .where(is_within_bound)
        .withColumn("reach", F.min("at_most").over(Window.partitionBy(*_POINT_COLUMNS)))
        .where(is_within_bound)
        .select(*_POINT_COLUMNS, *_CELL_COLUMNS, "reach", "n_sites")
    )


def _axis_distances(axis: str) -> tuple[Column, Column, Column]:
    """Return the distances along one axis from a point to a bounding box, its near edge and its far edge."""
    below_min = F.col(f"min_{axis}") - F.col(f"{axis}_m")
    above_max = F.col(f"{axis}_m") - F.col(f"max_{axis}")
    edge_distances = F.abs(below_min), F.abs(above_max)
    return (
        F.greatest(below_min, above_max, F.lit(0)),
        F.least(*edge_distances),
        F.greatest(*edge_distances),
    )
