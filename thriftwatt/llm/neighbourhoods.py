"""Partition a corpus into neighbourhoods so that similar documents always fall in the same one.

A single signature tree over the whole corpus would have every bit set near the root and prune nothing,
so each neighbourhood gets its own tree. With shingles ordered from rare to common, two similar sets
must share a shingle in their prefixes (prefix filtering). A neighbourhood is a connected component of
documents linked by such shingles. Most documents have only unique shingles in their prefix and belong
to no neighbourhood.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thriftwatt.llm.arrays import to_list_array, find_runs, mix64, stable_argsort
from thriftwatt.llm.components import connected_components
from thriftwatt.llm.corpus import compact_partitions, broadcast_or_salted_join
from thriftwatt.llm.parcels import SHUFFLE_BLOCK_SCHEMA, Shards
from thriftwatt.llm.shingles import ShingleSets, Similarity
from thriftwatt.llm.tasks import Columns, map_texts
from thriftwatt.storage.workspace import materialize_as_parquet

_SHINGLE_STATS_SCHEMA = "doc_ids array<bigint>, sizes array<bigint>, keys array<bigint>, counts array<bigint>, holders array<bigint>"
_GROUPS_SCHEMA = "doc_id bigint, rank int, holder bigint, n_from_here_on bigint"
# A shingle that occurs this often in one batch may appear in a large fraction of the corpus.
_BATCH_FREQUENCY_THRESHOLD = 4
# Maximum number of common shingles to broadcast. The rest are counted in their shards as usual.
_MAX_COMMON_SHINGLES = 2**17
_LAST_RANK = 128


class ShingleStats:
    """Shingle set sizes and the most common shingles, computed in one pass over `texts` (doc_id, text).

    A shingle is identified by a 32-bit key within its shard. Shingles whose keys collide are treated as
    equal, which can merge neighbourhoods but never split them.
    """

    def __init__(self, texts: DataFrame, similarity: Similarity):
        self._texts, self._similarity = texts, similarity
        self._batches = materialize_as_parquet(
            map_texts(
                texts,
                partial(_compute_shingle_stats, similarity.n_words),
                _SHINGLE_STATS_SCHEMA,
            ),
            "census",
        )
        self.sizes = self._batches.select(
            F.inline(F.arrays_zip("doc_ids", "sizes"))
        ).toDF("doc_id", "n_shingles")

    def neighbourhoods(self) -> DataFrame:
        """Return doc_id, n_shingles and neighbourhood for each document with at least one neighbour."""
        groups_with_sizes = self._shared_shingles().join(self.sizes, "doc_id")
        prefix_groups = groups_with_sizes.where(
            self._similarity.is_reached(F.col("n_from_here_on"), F.col("n_shingles"))
        )
        group_key = F.xxhash64("rank", "holder").alias("hub")
        prefixes = materialize_as_parquet(
            compact_partitions(prefix_groups.select("doc_id", "n_shingles", group_key)),
            "prefixes",
        )

        components = connected_components(prefixes.select("doc_id", "hub")).toDF(
            "doc_id", "component"
        )
        members = (
            prefixes.select("doc_id", "n_shingles")
            .distinct()
            .join(components, "doc_id", "left")
        )
        neighbourhood_id = F.coalesce("component", "doc_id").alias("neighbourhood")
        members = materialize_as_parquet(
            compact_partitions(
                members.select("doc_id", "n_shingles", neighbourhood_id)
            ),
            "neighbourhoods",
        )
        multi_doc_neighbourhoods = (
            members.groupBy("neighbourhood").count().where("count > 1").drop("count")
        )
        return broadcast_or_salted_join(
            members, multi_doc_neighbourhoods, "neighbourhood"
        )

    def _shared_shingles(self) -> DataFrame:
        """Group each document's shingles by rank and `holder` (minimum doc_id), excluding those unique to it."""
        spark = self._texts.sparkSession
        common = spark.sparkContext.broadcast(self._common_shingles())
        by_shingle = Shards.holding(
            spark,
            self.sizes.agg(F.sum("n_shingles")).first()[0] or 0,
            np.int64,
            np.uint32,
        )
        by_document = Shards(by_shingle.count, (np.int64, np.uint8, np.int64))
        postings = map_texts(
            self._texts,
            partial(_partition_shingles, self._similarity.n_words, by_shingle, common),
            SHUFFLE_BLOCK_SCHEMA,
        )
        ranked_postings = by_shingle.gather(
            postings, partial(_rank_shingles, by_document, common), SHUFFLE_BLOCK_SCHEMA
        )
        return by_document.gather(ranked_postings, _group_shingles, _GROUPS_SCHEMA)

    def _common_shingles(self) -> pa.Table:
        batch_counts = self._batches.select(
            F.inline(F.arrays_zip("keys", "counts", "holders"))
        ).toDF("key", "count", "holder")
        total_counts = batch_counts.groupBy("key").agg(
            F.sum("count").alias("count"), F.min("holder").alias("holder")
        )
        common = (
            total_counts.orderBy(F.desc("count"), "key")
            .limit(_MAX_COMMON_SHINGLES)
            .toArrow()
            .combine_chunks()
        )
        return common.append_column(
            "rank", pa.array(_ranks(common["count"].to_numpy()) + _LAST_RANK)
        )


def _compute_shingle_stats(n_words: int, batch: pa.RecordBatch) -> Columns:
    shingle_sets = ShingleSets(batch["text"], n_words)
    keys, counts, min_doc_ids, _ = _group_postings_by_key(
        batch["doc_id"].to_numpy()[shingle_sets.rows],
        shingle_sets.hashes.astype(np.uint32),
    )
    is_common = counts >= _BATCH_FREQUENCY_THRESHOLD
    return [
        to_list_array(column)
        for column in (
            batch["doc_id"],
            shingle_sets.sizes,
            keys[is_common],
            counts[is_common],
            min_doc_ids[is_common],
        )
    ]


def _partition_shingles(
    n_words: int, shards: Shards, common: Broadcast, batch: pa.RecordBatch
) -> Columns:
    """Partition shingles by hash. Common shingles have broadcast ranks, so they are spread by doc_id to avoid skew."""
    shingle_sets = ShingleSets(batch["text"], n_words)
    doc_ids = batch["doc_id"].to_numpy()[shingle_sets.rows]
    keys = shingle_sets.hashes.astype(np.uint32)
    is_common = pc.is_in(keys.astype(np.int64), common.value["key"]).to_numpy(
        zero_copy_only=False
    )
    partition_hashes = shingle_sets.hashes
    partition_hashes[is_common] = mix64(doc_ids[is_common])
    return shards.parcels(partition_hashes, doc_ids, keys)


def _rank_shingles(
    by_document: Shards, common: Broadcast, doc_ids: np.ndarray, keys: np.ndarray
) -> Columns:
    keys, counts, min_doc_ids, doc_ids = _group_postings_by_key(doc_ids, keys)
    broadcast_stats = common.value.take(pc.index_in(keys, common.value["key"]))
    ranks, min_doc_ids = (
        np.repeat(
            pc.coalesce(
                broadcast_stats[column_name], pa.array(local_values)
            ).to_numpy(),
            counts,
        )
        for column_name, local_values in (
            ("rank", _ranks(counts)),
            ("holder", min_doc_ids),
        )
    )
    shared_indices = np.flatnonzero(ranks)
    shared_indices = shared_indices[np.argsort(doc_ids[shared_indices], kind="stable")]
    return by_document.parcels(
        mix64(doc_ids[shared_indices]),
        doc_ids[shared_indices],
        ranks[shared_indices],
        min_doc_ids[shared_indices],
    )


def _group_shingles(*columns: np.ndarray) -> Columns:
    order = np.lexsort(columns[::-1])
    doc_ids, ranks, min_doc_ids = (column[order] for column in columns)
    starts, _ = find_runs(doc_ids, ranks, min_doc_ids)
    suffix_lengths = np.searchsorted(doc_ids, doc_ids[starts], side="right") - starts
    return doc_ids[starts], ranks[starts], min_doc_ids[starts], suffix_lengths


def _ranks(counts: np.ndarray) -> np.ndarray:
    """Bucket shingle counts into log-scale ranks, with rank 0 for a shingle that occurs once.

    Any fixed ordering gives exact results, and a coarse one keeps the number of groups per document small.
    """
    return (2 * np.log2(counts)).astype(np.int64)


def _group_postings_by_key(
    doc_ids: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct keys, each key's count and minimum doc_id, and all doc_ids sorted by key."""
    order = stable_argsort(keys)
    keys, doc_ids = keys[order], doc_ids[order]
    starts, counts = find_runs(keys)
    return (
        keys[starts].astype(np.int64),
        counts,
        np.minimum.reduceat(doc_ids, starts),
        doc_ids,
    )
