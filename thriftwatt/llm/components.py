"""Distributed connected components for graphs of any size."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thriftwatt.llm.corpus import compact_partitions, broadcast_or_salted_join
from thriftwatt.llm.parcels import entries_per_task
from thriftwatt.llm.tasks import Columns, map_groups
from thriftwatt.storage.workspace import checkpoint_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column integer edge list to its `component`, the smallest reachable node id.

    That root node has no row of its own. Each iteration contracts bounded buckets of edges into star
    graphs, then links every node to its grandparent (pointer jumping). A high-degree node only ever
    appears as a parent, so its edges stay distributed across all tasks, which avoids skew.
    """
    edges, metrics = checkpoint_with_metrics(
        edges.toDF("node", "parent"), n_edges=F.count("*")
    )
    bucket_hash = F.xxhash64("node", "parent")
    while True:
        n_buckets = max(
            math.ceil(metrics["n_edges"] / entries_per_task(edges.sparkSession)), 1
        )
        bucketed_edges = edges.withColumn(
            "share", F.pmod(bucket_hash, F.lit(n_buckets))
        )
        stars = map_groups(
            bucketed_edges, ["share"], _contract_to_stars, "node bigint, parent bigint"
        )
        stars, metrics = checkpoint_with_metrics(
            compact_partitions(stars), n_edges=F.count("*")
        )
        if n_buckets == 1 or _are_disjoint(stars):
            return stars.toDF("node", "component")
        grandparents = (
            stars.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        joined_df = broadcast_or_salted_join(stars, grandparents, "parent", how="left")
        edges = joined_df.select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )
        bucket_hash = F.xxhash64("node")


def _are_disjoint(stars: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints = stars.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "node")
    )
    node_stats = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("degree")
    )
    return node_stats.where("is_child = 1 AND degree > 1").isEmpty()


def _contract_to_stars(edges: pa.Table) -> Columns:
    nodes, node_indices = np.unique(
        np.append(edges["node"].to_numpy(), edges["parent"].to_numpy()),
        return_inverse=True,
    )
    endpoints = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        endpoints = roots[endpoints]
    is_child = roots != np.arange(len(nodes))
    return nodes[is_child], nodes[roots[is_child]]
