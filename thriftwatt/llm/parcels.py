"""Batched shuffle of small per-word entries, with thousands of entries per row.

Stored as individual rows, the entries would be several times the size of the text. Each task instead packs
its entries for a shard into one compressed block (the `parcel` column), and Spark groups the blocks by shard.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thriftwatt.llm.arrays import (
    compress_columns,
    find_runs,
    stable_argsort,
    decompress_columns,
)
from thriftwatt.llm.tasks import Columns, map_groups

SHUFFLE_BLOCK_SCHEMA = "address bigint, parcel binary"
ENTRIES_PER_TASK_KEY = "spark.thriftwatt.llm.entriesPerTask"

_FAN_OUT = 1024


def entries_per_task(spark: SparkSession) -> int:
    """Return how many windows, shingles or links a task holds in memory at once. This does not affect results."""
    return int(spark.conf.get(ENTRIES_PER_TASK_KEY, str(2**19)))


@dataclass(frozen=True)
class Shards:
    """A hash partitioner for entries whose integer columns have the given `dtypes`."""

    count: int
    dtypes: Sequence[DTypeLike]
    fan_out: int = _FAN_OUT

    @classmethod
    def holding(
        cls, spark: SparkSession, n_entries: int, *dtypes: DTypeLike
    ) -> "Shards":
        """Create enough shards for each to fit in one task. Shard count grows with the corpus; shard size does not."""
        return cls(
            max(
                math.ceil(n_entries / entries_per_task(spark)),
                spark.sparkContext.defaultParallelism,
            ),
            dtypes,
        )

    def parcels(self, hashes: np.ndarray, *columns: np.ndarray) -> Columns:
        """Pack a task's entries into `SHUFFLE_BLOCK_SCHEMA` rows, sharding on the upper 32 bits of each hash."""
        shard_ids = ((hashes >> 32) * np.uint64(self.count) >> 32).astype(np.uint32)
        typed_columns = [
            column.astype(dtype, copy=False)
            for column, dtype in zip(columns, self.dtypes, strict=True)
        ]
        return _split(self._strides()[0], shard_ids, *typed_columns)

    def gather(
        self, blocks: DataFrame, function: Callable[..., Columns], schema: str
    ) -> DataFrame:
        """Group blocks by shard, apply `function` to each shard's columns and return the resulting rows.

        With more than `fan_out` shards, per-shard blocks would be nearly empty. In that case blocks are
        keyed by shard range and split further in another shuffle.
        """
        strides = self._strides()
        for stride, next_stride in zip(strides, strides[1:]):
            salted = blocks.withColumn(
                "lane", F.pmod(F.xxhash64("parcel"), F.lit(stride))
            )
            blocks = map_groups(
                salted,
                ["address", "lane"],
                partial(self._forward, next_stride),
                SHUFFLE_BLOCK_SCHEMA,
            )
        return map_groups(
            blocks, ["address"], lambda group: function(*self._open(group)[1:]), schema
        )

    def _strides(self) -> list[int]:
        strides = [1]
        while strides[0] * self.fan_out < self.count:
            strides.insert(0, strides[0] * self.fan_out)
        return strides

    def _open(self, group: pa.Table) -> list[np.ndarray]:
        decompressed = [
            decompress_columns(block, [np.uint32, *self.dtypes])
            for block in group["parcel"].to_pylist()
        ]
        return [np.concatenate(parts) for parts in zip(*decompressed)]

    def _forward(self, stride: int, group: pa.Table) -> Columns:
        # The salt (`lane`) is a hash of the block's bytes, so a retried task must produce identical blocks.
        columns = self._open(group)
        order = np.lexsort(columns)
        return _split(stride, *(column[order] for column in columns))


def _split(stride: int, shard_ids: np.ndarray, *columns: np.ndarray) -> Columns:
    order = stable_argsort(shard_ids)
    sorted_columns = [column[order] for column in (shard_ids, *columns)]
    shuffle_keys = sorted_columns[0] // stride
    starts, lengths = find_runs(shuffle_keys)
    blocks = [
        compress_columns(*(column[start:end] for column in sorted_columns))
        for start, end in zip(starts, starts + lengths)
    ]
    return shuffle_keys[starts].astype(np.int64), blocks
