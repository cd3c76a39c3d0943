"""Best-fit bin packing of document pieces into training sequences, planned from a length histogram.

Pieces of equal length are interchangeable, so best-fit decreasing can run on counts alone. The plan
size depends on the sequence length, not the corpus size. Each piece is then assigned to a slot by
its rank among pieces of the same length.
"""

import bisect
import math
from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thriftwatt.errors import SettingError
from thriftwatt.functions.names import named
from thriftwatt.limits import num_shuffle_partitions
from thriftwatt.storage.workspace import materialize_as_parquet

_SLICES_PER_TASK = 4


class Slots(NamedTuple):
    """Slots for `n_pieces` of equal length in consecutive sequences, `per_sequence` in each from `first_offset`."""

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_slots(histogram: Mapping[int, int], max_tokens: int) -> list[Slots]:
    """Run best-fit decreasing on a length histogram, filling runs of sequences with equal capacity in bulk.

    Each length splits at most two runs, so there are at most `2 * max_tokens` runs.
    """
    runs_by_capacity: dict[int, list[range]] = defaultdict(list)
    capacities: list[int] = []
    plan, n_sequences = [], 0

    def record_free_capacity(capacity: int, sequences: range) -> None:
        if capacity and sequences:
            bisect.insort(capacities, capacity)
            runs_by_capacity[capacity].append(sequences)

    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while n_remaining := count - rank:
            best_fit_index = bisect.bisect_left(capacities, length)
            if best_fit_index < len(capacities):
                capacity = capacities.pop(best_fit_index)
                sequences = runs_by_capacity[capacity].pop()
            else:
                capacity = max_tokens
                sequences = range(
                    n_sequences,
                    n_sequences + math.ceil(n_remaining / (capacity // length)),
                )
                n_sequences = sequences.stop
            per_sequence = min(capacity // length, n_remaining)
            n_filled = min(len(sequences), n_remaining // per_sequence)
            plan.append(
                Slots(
                    length,
                    rank,
                    n_filled * per_sequence,
                    sequences.start,
                    per_sequence,
                    max_tokens - capacity,
                )
            )
            rank += n_filled * per_sequence
            record_free_capacity(capacity - per_sequence * length, sequences[:n_filled])
            record_free_capacity(capacity, sequences[n_filled:])
    return plan


def pack_pieces(pieces: DataFrame, *, max_tokens: int = 2048) -> DataFrame:
    """Assign each row of `pieces` (doc_id, piece, length) a `sequence_id` and `offset`, contiguous from 0.

    Existing columns with these two names are overwritten; other columns are preserved. Pieces of equal
    length are assigned in an order determined by doc_id and piece, and duplicate rows get separate slots.
    Empty input returns no rows. Raises `SettingError` if a length is null or outside 1 to `max_tokens`.
    """
    spark = pieces.sparkSession
    row = F.struct(*map(named, pieces.columns)).alias("row")
    piece_hash = F.xxhash64("doc_id", "piece").alias("identity")
    materialized = materialize_as_parquet(
        pieces.select(F.col("length").cast("bigint"), piece_hash, row), "pieces"
    )
    valid_length = F.when(F.col("length").between(1, max_tokens), F.col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise SettingError(
            f"{histogram[None]} pieces have no length between 1 and {max_tokens}"
        )

    slots = _table(spark, plan_slots(histogram, max_tokens), Slots._fields)
    slot_index = F.col("rank") - F.col("first_rank")
    in_slot_range = slot_index.between(0, F.col("n_pieces") - 1)
    assigned = (
        _rank_within_length(materialized, histogram)
        .join(F.broadcast(slots), "length")
        .where(in_slot_range)
    )
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", slot_index, F.col("per_sequence")
    )
    offset = F.col("first_offset") + slot_index % F.col("per_sequence") * F.col(
        "length"
    )
    packed_row = (
        F.col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return assigned.select(packed_row.alias("row")).select("row.*")


def training_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with concatenated `ids` and the pieces' doc_ids and offsets."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(pieces)
    return sequences.select(
        "sequence_id",
        token_ids.alias("ids"),
        F.expr("pieces.doc_id AS doc_ids"),
        F.expr("pieces.offset AS offsets"),
    )


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add each piece's `rank` within its length. Frequent lengths are salted into slices and ranked in parallel.

    The slice count is at most the number of distinct lengths plus a few per task, which bounds both broadcasts.
    """
    spark = pieces.sparkSession
    target_slice_size = max(
        sum(histogram.values()) / (_SLICES_PER_TASK * num_shuffle_partitions(spark)), 1
    )
    slice_counts = [
        (length, math.ceil(n_pieces / target_slice_size))
        for length, n_pieces in histogram.items()
    ]
    slice_counts_df = _table(spark, slice_counts, ("length", "n_slices"))
    salted = pieces.join(F.broadcast(slice_counts_df), "length").withColumn(
        "slice", F.pmod("identity", "n_slices")
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice")
    ) - F.col("count")
    slice_offsets = (
        salted.groupBy("length", "slice")
        .count()
        .select("length", "slice", rank_offset.alias("before"))
    )
    rank_in_slice = F.row_number().over(
        Window.partitionBy("length", "slice").orderBy("row.doc_id", "row.piece")
    )
    return salted.join(F.broadcast(slice_offsets), ["length", "slice"]).withColumn(
        "rank", F.col("before") + rank_in_slice - 1
    )


def _table(
    spark: SparkSession, rows: list[tuple[int, ...]], column_names: tuple[str, ...]
) -> DataFrame:
    columns = {
        name: pa.array([row[i] for row in rows], pa.int64())
        for i, name in enumerate(column_names)
    }
    return spark.createDataFrame(pa.table(columns))
