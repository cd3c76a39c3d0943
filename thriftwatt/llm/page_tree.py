"""Upper levels of signature trees too large for one task, built and traversed as DataFrames.

Each neighbourhood is partitioned into pages of bounded weight. A page is a subtree that a task builds
on demand. The upper levels determine which page pairs need to be compared.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thriftwatt.llm.corpus import compact_partitions, broadcast_or_salted_join
from thriftwatt.llm.parcels import entries_per_task
from thriftwatt.llm.shingles import ShingleSets, Similarity
from thriftwatt.llm.signature_tree import Signatures
from thriftwatt.llm.tasks import Columns, map_groups
from thriftwatt.storage.workspace import checkpoint, checkpoint_with_metrics

_FAN_OUT = 64
_BITMAP_WORDS = 1024
# Fixed per-document overhead in a task, measured in shingles.
_DOCUMENT_WEIGHT = 128
# Ratio between size bands. Smaller differences in set size are not worth distinguishing when assigning pages.
_SIZE_STEP = 1.02
_NODES = (
    "neighbourhood bigint, node bigint, bitmap array<bigint>, min_size bigint, max_size bigint, hidden bigint, "
    "min_class bigint, max_class bigint"
)


def assign_pages(members: DataFrame) -> DataFrame:
    """Add a `page` column to `members` (doc_id, neighbourhood, n_shingles, class_id).

    Pages are ordered by shingle count, but a class large enough to fill a page is grouped separately. Only
    totals per size band and large class are sorted, so no task receives all members of a large neighbourhood.
    """
    page_weight = max(entries_per_task(members.sparkSession) // 2, 1)
    weight = F.sum(F.col("n_shingles") + _DOCUMENT_WEIGHT).alias("weight")
    large_classes = (
        members.groupBy("class_id").agg(weight).where(F.col("weight") >= page_weight)
    )
    flagged = broadcast_or_salted_join(
        members,
        large_classes.select("class_id", F.lit(True).alias("is_large")),
        "class_id",
        how="left",
    )
    large_class_key = F.when(F.col("is_large"), F.xxhash64("class_id")).otherwise(0)
    bucketed = flagged.withColumns(
        {"cohort": large_class_key, "band": F.floor(F.log(_SIZE_STEP, "n_shingles"))}
    )

    bucket_keys = ("neighbourhood", "cohort", "band")
    bucket_offset = F.sum("weight").over(
        Window.partitionBy("neighbourhood").orderBy("cohort", "band")
    ) - F.col("weight")
    buckets = (
        bucketed.groupBy(*bucket_keys)
        .agg(weight, F.count("*").alias("n"))
        .withColumn("before", bucket_offset)
    )
    doc_offset = F.col("before") + F.pmod(F.xxhash64("doc_id"), "n") * (
        F.col("weight") / F.col("n")
    )
    return broadcast_or_salted_join(bucketed, buckets, *bucket_keys).select(
        *members.columns, F.floor(doc_offset / page_weight).alias("page")
    )


def find_candidate_page_pairs(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the page pairs (neighbourhood, left <= right) that may contain a link between different classes."""
    page_roots = map_groups(
        members,
        ["neighbourhood", "page"],
        partial(_page_signature, similarity.n_words),
        _NODES,
    )
    page_roots, metrics = checkpoint_with_metrics(
        compact_partitions(page_roots), last=F.max("node")
    )
    levels = [page_roots]
    while _FAN_OUT ** len(levels) <= (metrics["last"] or 0):
        levels.append(checkpoint(_aggregate_parent_nodes(levels[-1])))

    pairs = (
        levels[-1]
        .select("neighbourhood", F.lit(0).alias("left"), F.lit(0).alias("right"))
        .distinct()
    )
    for nodes in reversed(levels):
        for side in ("left", "right"):
            children = nodes.select(
                "neighbourhood",
                _parent_id().alias(side),
                F.struct("*").alias(f"{side}_child"),
            )
            pairs = pairs.join(children, ["neighbourhood", side])
        left = F.col("left_child")
        right = F.col("right_child")
        candidates = compact_partitions(
            pairs.where((left.node <= right.node) & _may_link(left, right, similarity))
        )
        pairs = checkpoint(
            candidates.select(
                "neighbourhood", left.node.alias("left"), right.node.alias("right")
            )
        )
    return pairs


def _page_signature(n_words: int, page: pa.Table) -> Columns:
    bitmaps, *sizes = Signatures.of(
        ShingleSets(page["text"], n_words), _BITMAP_WORDS
    ).combined(np.array([0]))
    class_ids = page["class_id"].to_numpy()
    page_key = [page[column].to_numpy()[:1] for column in ("neighbourhood", "page")]
    return (
        *page_key,
        list(bitmaps.view(np.int64)),
        *sizes,
        [class_ids.min()],
        [class_ids.max()],
    )


def _parent_id() -> Column:
    return F.floor(F.col("node") / _FAN_OUT)


def _aggregate_parent_nodes(nodes: DataFrame) -> DataFrame:
    def union_bitmaps(left: Column, right: Column) -> Column:
        return F.zip_with(left, right, lambda a, b: a.bitwiseOR(b))

    empty_bitmap = F.array_repeat(F.lit(0).cast("bigint"), _BITMAP_WORDS)
    return nodes.groupBy("neighbourhood", _parent_id().alias("node")).agg(
        F.aggregate(F.collect_list("bitmap"), empty_bitmap, union_bitmaps).alias(
            "bitmap"
        ),
        *(F.min(name).alias(name) for name in ("min_size", "min_class")),
        *(F.max(name).alias(name) for name in ("max_size", "hidden", "max_class")),
    )


def _may_link(left: Column, right: Column, similarity: Similarity) -> Column:
    """Build `Signatures.may_link` as a Column expression that also requires the nodes to span multiple classes."""
    has_multiple_classes = F.least(left.min_class, right.min_class) < F.greatest(
        left.max_class, right.max_class
    )
    common_bits = F.zip_with(
        left.bitmap, right.bitmap, lambda a, b: F.bit_count(a.bitwiseAND(b))
    )
    bitmap_bound = F.aggregate(
        common_bits,
        F.least(left.hidden, right.hidden),
        lambda total, bits: total + bits,
    )
    max_intersection = F.least(bitmap_bound, left.max_size, right.max_size)
    min_union = F.greatest(
        left.min_size + right.min_size - max_intersection, left.min_size, right.min_size
    )
    return has_multiple_classes & similarity.is_reached(max_intersection, min_union)
