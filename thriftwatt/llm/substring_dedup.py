"""Substring deduplication: remove every repeated passage in a corpus, using a count-min sketch as a prefilter.

1. Build a sparse sketch of the word windows in each batch. Sketches are merged per shard, so the full
   sketch scales with the corpus and stays distributed. It never underestimates a count.
2. Verify only the candidate windows (those estimated to repeat) by grouping on a 128-bit fingerprint.
3. Remove the words covered by confirmed duplicate windows.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thriftwatt.errors import require_positive
from thriftwatt.llm.arrays import to_list_array, concat_ranges, find_runs, mix64
from thriftwatt.llm.corpus import select_texts_by_id, materialize_lookup, join_by_doc_id
from thriftwatt.llm.parcels import SHUFFLE_BLOCK_SCHEMA, Shards
from thriftwatt.llm.tasks import Columns, map_texts
from thriftwatt.llm.words import Words

# A document's selected windows, run-length encoded: each run's starting word position and window count.
_WINDOW_RUNS_SCHEMA = "doc_id bigint, firsts array<int>, lengths array<int>"
_RESULT_SCHEMA = "doc_id bigint, text string, n_words bigint, n_removed bigint, removed array<struct<start:bigint,end:bigint>>"
# Payload shuffled with each window's key: count within the batch, document ID and starting word position.
_ENTRY_DTYPES = (np.uint8, np.int64, np.int32)
_BYTES_PER_WORD = 6


def remove_repeated_passages(
    docs: DataFrame,
    *,
    window: int = 35,
    sketch_depth: int = 4,
    cells_per_window: float = 8.0
) -> DataFrame:
    """Remove every sequence of `window` words that occurs more than once, within or across documents.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected on the
    original input, and all occurrences are removed. Returns doc_id, text (the remaining text, with its
    original spacing), n_words, n_removed and removed (`[start, end)` spans of word positions). The sketch
    size affects performance but not the result.

    A null text stays null and has no words; a text shorter than `window` words is unchanged. IDs are handled
    as in `corpus.deduplicate_by_id`, so a duplicate row does not count as a repeated passage. Other columns
    are ignored, and empty input produces empty output.
    """
    require_positive(
        window=window, sketch_depth=sketch_depth, cells_per_window=cells_per_window
    )
    texts = select_texts_by_id(docs)
    candidates = materialize_lookup(
        estimate_repeated_windows(texts, window, sketch_depth, cells_per_window)
    )
    n_candidates = (
        candidates.rows.selectExpr("explode(lengths)").groupBy().sum().first()[0]
    )
    shards = Shards.holding(
        docs.sparkSession, n_candidates or 0, *_ENTRY_DTYPES, np.uint64, np.uint64
    )
    shuffle_blocks = map_texts(
        join_by_doc_id(texts, candidates),
        partial(_fingerprint_candidates, shards, window),
        SHUFFLE_BLOCK_SCHEMA,
    )
    repeated_windows = _find_repeated_windows(
        shards, shuffle_blocks, _compute_exact_counts
    )
    return map_texts(
        join_by_doc_id(texts, repeated_windows, how="left"),
        partial(_remove_spans, window),
        _RESULT_SCHEMA,
    )


def estimate_repeated_windows(
    texts: DataFrame, window: int, depth: int, cells_per_window: float
) -> DataFrame:
    """Return windows with an estimated count of at least 2, as runs per document. There are no false negatives."""
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = Shards.holding(
        texts.sparkSession, n_bytes // _BYTES_PER_WORD, *_ENTRY_DTYPES, np.uint32
    )
    sketches = map_texts(
        texts, partial(_sketch_batch, shards, window), SHUFFLE_BLOCK_SCHEMA
    )
    return _find_repeated_windows(
        shards, sketches, partial(_estimate_count_min, depth, cells_per_window)
    )


def _sketch_batch(shards: Shards, window: int, batch: pa.RecordBatch) -> Columns:
    """Build a batch's sparse sketch: counts paired with the 32-bit seeds that determine their sketch cells."""
    words = Words(batch["text"])
    rows, window_starts, _ = words.windows(window)
    hashes = words.fingerprints(window_starts, window)
    shard_keys, counts = _preaggregate_windows(rows, hashes)
    seeds = np.where(counts, hashes, 0).astype(np.uint32)
    return shards.parcels(
        shard_keys,
        counts,
        batch["doc_id"].to_numpy()[rows],
        window_starts - words.bounds[rows],
        seeds,
    )


def _fingerprint_candidates(
    shards: Shards, window: int, batch: pa.RecordBatch
) -> Columns:
    words = Words(batch["text"])
    rows, positions = _decode_window_runs(batch)
    fingerprint_halves = [
        words.fingerprints(words.bounds[rows] + positions, window, family)
        for family in (0, 1)
    ]
    shard_keys, counts = _preaggregate_windows(rows, *fingerprint_halves)
    keys = [np.where(counts, half, 0) for half in fingerprint_halves]
    return shards.parcels(
        shard_keys, counts, batch["doc_id"].to_numpy()[rows], positions, *keys
    )


def _preaggregate_windows(
    rows: np.ndarray, *keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's shard key and its count within the batch, capped at 2.

    One occurrence of each window carries the count for the batch. The others get count 0, marking them as
    known duplicates, and are spread across shards. This avoids skew from a hot key, such as a passage
    that appears in a third of all documents.
    """
    order = np.argsort(keys[0])
    starts, lengths = find_runs(*(key[order] for key in keys))
    counts = np.zeros(len(order), np.uint8)
    counts[order[starts]] = np.minimum(lengths, 2)
    return (
        np.where(counts, keys[0], mix64(rows.astype(np.uint64) + keys[0][:1])),
        counts,
    )


def _estimate_count_min(
    depth: int, cells_per_window: float, counts: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Merge a shard's sparse sketches, one sketch row at a time, and return each window's minimum counter."""
    width = max(int(cells_per_window * len(seeds)), 1)
    hashes = mix64(seeds)
    counts = counts.astype(np.uint32)
    step = mix64(hashes)
    estimates = np.full(len(seeds), np.iinfo(np.uint32).max, np.uint32)
    for _ in range(depth):
        cells = ((hashes >> 32) * np.uint64(width) >> 32).view(np.int64)
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, cells, counts)
        np.minimum(estimates, counters[cells], out=estimates)
        hashes += step
    return estimates


def _compute_exact_counts(counts: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    order = np.lexsort(keys)
    starts, lengths = find_runs(*(key[order] for key in keys))
    totals = np.empty(len(order), np.int64)
    totals[order] = np.repeat(
        np.add.reduceat(counts[order], starts, dtype=np.int64), lengths
    )
    return totals


def _find_repeated_windows(
    shards: Shards, shuffle_blocks: DataFrame, count_func: Callable[..., np.ndarray]
) -> DataFrame:
    """Count each shard's windows with `count_func`, then regroup the repeated windows by document."""
    doc_shards = Shards(shards.count, _ENTRY_DTYPES[1:])

    def emit_repeated_windows(
        counts: np.ndarray, doc_ids: np.ndarray, places: np.ndarray, *keys: np.ndarray
    ) -> Columns:
        is_repeated = (counts == 0) | (count_func(counts, *keys) > 1)
        return doc_shards.parcels(
            mix64(doc_ids[is_repeated]), doc_ids[is_repeated], places[is_repeated]
        )

    return doc_shards.gather(
        shards.gather(shuffle_blocks, emit_repeated_windows, SHUFFLE_BLOCK_SCHEMA),
        _encode_window_runs,
        _WINDOW_RUNS_SCHEMA,
    )


def _encode_window_runs(doc_ids: np.ndarray, places: np.ndarray) -> Columns:
    order = np.lexsort((places, doc_ids))
    doc_ids, places = doc_ids[order], places[order]
    starts, lengths = find_runs(doc_ids, places - np.arange(len(places)))
    first_runs, n_runs = find_runs(doc_ids[starts])
    return (
        doc_ids[starts[first_runs]],
        to_list_array(places[starts], n_runs),
        to_list_array(lengths, n_runs),
    )


def _decode_window_runs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Expand a batch's runs into the row index and starting word position of each window."""
    lengths = batch["lengths"].flatten().to_numpy()
    n_runs = pc.list_value_length(batch["lengths"]).fill_null(0).to_numpy()
    rows = np.repeat(np.arange(len(batch)), n_runs)
    return np.repeat(rows, lengths), concat_ranges(
        batch["firsts"].flatten().to_numpy(), lengths
    )


def _remove_spans(window: int, batch: pa.RecordBatch) -> Columns:
    words = Words(batch["text"])
    rows, positions = _decode_window_runs(batch)
    is_removed = words.covered(words.bounds[rows] + positions, window)
    n_removed = words.sum_per_text(is_removed)
    texts = batch["text"].cast(pa.large_binary()).to_pylist()
    spans = [[] for _ in texts]
    for row in np.flatnonzero(n_removed):
        doc_slice = slice(words.bounds[row], words.bounds[row + 1])
        span_bounds = np.flatnonzero(
            np.diff(is_removed[doc_slice], prepend=False, append=False)
        )
        spans[row] = [tuple(span) for span in span_bounds.reshape(-1, 2).tolist()]
        word_starts = np.append(
            words.starts[doc_slice] - words.text_starts[row], len(texts[row])
        )
        retained_bounds = [0, *word_starts[span_bounds], len(texts[row])]
        texts[row] = b"".join(
            texts[row][start:end]
            for start, end in zip(retained_bounds[::2], retained_bounds[1::2])
        )
    return (
        batch["doc_id"],
        pa.array(texts, pa.binary()).view(pa.string()),
        words.counts,
        n_removed,
        spans,
    )
