"""A positional inverted index over a corpus, with phrase and proximity search.

The index is a table of segments, each holding the postings for a few megabytes of documents. It is
partitioned by document, so posting lists stay short for common words and searches shuffle no postings.
Words are runs of letters, digits and non-ASCII characters, with A to Z lower-cased.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thriftwatt.errors import SettingError, require_positive
from thriftwatt.llm.arrays import (
    to_list_array,
    offsets,
    expand_run_ids,
    compress_columns,
    concat_ranges,
    find_runs,
    stable_argsort,
    decompress_columns,
)
from thriftwatt.llm.corpus import select_texts_by_id
from thriftwatt.llm.tasks import Columns, map_batches, map_texts
from thriftwatt.llm.words import ASCII_NON_ALPHANUMERIC, Words
from thriftwatt.storage.workspace import (
    materialize_as_parquet,
    create_unique_folder,
    resolve_output_folder,
)

# `terms` is a segment's space-separated vocabulary. `postings` concatenates the position lists of all terms,
# and `frequencies` gives the length of each list. Positions are relative to the segment, not the document.
_SEGMENTS_SCHEMA = "doc_ids array<bigint>, n_words array<bigint>, terms binary, frequencies binary, postings binary"
_MATCHES_SCHEMA = "doc_id bigint, item_id string, start bigint, end bigint"
_CANDIDATE_BATCH_SIZE = 2**19


@dataclass(frozen=True)
class PositionalIndex:
    """A persisted index that can be searched repeatedly without rereading the texts."""

    segments: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, location: str | None = None) -> "PositionalIndex":
        """Index every word in `docs` and write the index to `location`, by default under the shared folder.

        A null text has no words. Ids are handled as in `corpus.deduplicate_by_id`; other columns are ignored.
        """
        location = resolve_output_folder(docs.sparkSession, location, "index")
        segments = map_texts(select_texts_by_id(docs), _build_segment, _SEGMENTS_SCHEMA)
        # Keep row groups small: readers load one whole, and by default Parquet only checks its size after 100 rows.
        parquet_options = {
            "parquet.block.size": str(8 * 2**20),
            "parquet.page.size.row.check.min": "1",
        }
        segments.write.options(**parquet_options).parquet(f"{location}/segments")
        return cls.open(docs.sparkSession, location)

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "PositionalIndex":
        """Open an existing index at `location`."""
        return cls(spark.read.schema(_SEGMENTS_SCHEMA).parquet(f"{location}/segments"))

    def documents(self) -> DataFrame:
        """Return the doc_id and n_words of every indexed document."""
        return self.segments.select(F.inline(F.arrays_zip("doc_ids", "n_words"))).toDF(
            "doc_id", "n_words"
        )

    def search(
        self,
        items: DataFrame,
        *,
        window: int = 10,
        slop: int = 0,
        block_bytes: int = 2**20,
    ) -> DataFrame:
        """Find phrases of `window` words from `items` (item_id, text), returning doc_id, item_id, start and end.

        A shorter item is a single phrase; an item without words matches nothing. A phrase matches when its
        words appear in order with at most `slop` intervening words in total. Spans are word offsets in
        [start, end). Overlapping matches of an item are usually, but not always, merged into one span.

        Items are broadcast in blocks of about `block_bytes`, and each block requires one scan of the index.
        """
        require_positive(window=window, block_bytes=block_bytes)
        if slop < 0:
            raise SettingError(f"slop must not be negative, as {slop} is")
        spark = self.segments.sparkSession
        items = materialize_as_parquet(
            items.selectExpr(
                "string(item_id) AS item_id", "string(text) AS text"
            ).distinct(),
            "items",
        )
        n_blocks = math.ceil(
            (items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / block_bytes
        )
        item_block_id = F.when(
            F.col("text") != "", F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
        )
        location = create_unique_folder(spark, "matches")
        for block_id in range(n_blocks):
            block = spark.sparkContext.broadcast(
                _Phrases.of(items.where(item_block_id == block_id).toArrow(), window)
            )
            matches = map_batches(
                self.segments, partial(_search_segments, block, slop), _MATCHES_SCHEMA
            )
            matches.write.parquet(f"{location}/block={block_id}")
            block.unpersist()
        return spark.read.schema(_MATCHES_SCHEMA).parquet(location).drop("block")


@dataclass(frozen=True)
class _Phrases:
    """Encoded query phrases: row `i` of `codes` holds the `vocabulary` indices of a phrase from `item_ids[items[i]]`.

    Short phrases are padded by repeating the last word in `codes` and its offset in `shifts`.
    """

    item_ids: pa.Array
    vocabulary: pa.Array
    items: np.ndarray
    codes: np.ndarray
    shifts: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "_Phrases":
        words = Words(items["text"], ASCII_NON_ALPHANUMERIC, fold_case=True)
        item_indices, starts, lengths = words.windows(window, or_whole=True)
        shifts = np.minimum(np.arange(window), lengths[:, None] - 1).astype(np.int32)
        codes = words.codes[starts[:, None] + shifts]
        return cls(
            items["item_id"].combine_chunks(),
            words.vocabulary,
            item_indices,
            codes,
            shifts,
        )


class _Postings:
    """A segment's posting lists for the terms in `vocabulary`, stored as one sorted array of (term, position) keys."""

    def __init__(self, segment: pa.RecordBatch, vocabulary: pa.Array):
        terms = pc.split_pattern(
            segment["terms"].cast(pa.large_binary()), b" "
        ).flatten()
        (frequencies,) = decompress_columns(
            segment["frequencies"][0].as_py(), [np.int32]
        )
        (positions,) = decompress_columns(segment["postings"][0].as_py(), [np.int32])
        term_indices = (
            pc.index_in(vocabulary, terms).fill_null(len(frequencies)).to_numpy()
        )
        self.frequencies = np.append(frequencies, 0)[term_indices]
        self._starts = offsets(self.frequencies)
        self._positions = positions[
            concat_ranges(offsets(frequencies)[term_indices], self.frequencies)
        ].astype(np.int64)
        self._keys = np.append(
            expand_run_ids(self.frequencies) << 32 | self._positions,
            np.iinfo(np.int64).max,
        )

    def of(self, term_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists for `term_ids`."""
        return self._positions[
            concat_ranges(self._starts[term_ids], self.frequencies[term_ids])
        ]

    def distance(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the distance to each term's first occurrence at or after its position, or 2**31 (past any text) if none."""
        keys = (term_ids.astype(np.int64) << 32) + positions
        return np.minimum(self._keys[np.searchsorted(self._keys, keys)] - keys, 2**31)


def _build_segment(batch: pa.RecordBatch) -> Columns:
    words = Words(batch["text"], ASCII_NON_ALPHANUMERIC, fold_case=True)
    terms = b" ".join(words.vocabulary.to_numpy(zero_copy_only=False))
    frequencies = np.bincount(words.codes).astype(np.int32)
    postings = stable_argsort(words.codes).astype(np.int32)
    return (
        to_list_array(batch["doc_id"]),
        to_list_array(words.counts),
        [terms],
        [compress_columns(frequencies)],
        [compress_columns(postings)],
    )


def _search_segments(
    block: Broadcast, slop: int, segments: pa.RecordBatch
) -> Iterator[Columns]:
    phrases: _Phrases = block.value
    for segment in (segments.slice(row, 1) for row in range(len(segments))):
        postings = _Postings(segment, phrases.vocabulary)
        doc_ids = segment["doc_ids"].flatten().to_numpy()
        doc_offsets = offsets(segment["n_words"].flatten().to_numpy())
        n_anchors = postings.frequencies[phrases.codes].min(axis=1)
        candidates = np.flatnonzero(n_anchors)
        batch_starts, _ = find_runs(
            offsets(n_anchors[candidates] * (slop + 1))[:-1] // _CANDIDATE_BATCH_SIZE
        )
        for batch in np.split(candidates, batch_starts[1:]):
            phrase_indices, starts, ends = _find_occurrences(
                postings, phrases.codes[batch], phrases.shifts[batch], slop
            )
            doc_indices = np.searchsorted(doc_offsets, starts, side="right") - 1
            within_doc = ends <= doc_offsets[doc_indices + 1]
            item_indices = phrases.items[batch[phrase_indices]]
            item_indices, doc_indices, starts, ends = _merge_overlapping_spans(
                item_indices[within_doc],
                doc_indices[within_doc],
                starts[within_doc],
                ends[within_doc],
            )
            yield doc_ids[doc_indices], phrases.item_ids.take(
                item_indices
            ), starts - doc_offsets[doc_indices], ends - doc_offsets[doc_indices]


def _find_occurrences(
    postings: _Postings, codes: np.ndarray, shifts: np.ndarray, slop: int
) -> tuple[np.ndarray, ...]:
    """Return each match's phrase index, start and end. Candidates come from the rarest term and are filtered by the rest."""
    frequency_order = np.argsort(postings.frequencies[codes], axis=1)
    sorted_codes, sorted_shifts = (
        np.take_along_axis(values, frequency_order, axis=1).T
        for values in (codes, shifts)
    )
    phrase_indices = expand_run_ids(postings.frequencies[sorted_codes[0]])
    starts = (postings.of(sorted_codes[0]) - sorted_shifts[0][phrase_indices])[
        :, None
    ] - np.arange(slop + 1)
    phrase_indices = np.broadcast_to(phrase_indices[:, None], starts.shape)[starts >= 0]
    starts = starts[starts >= 0]
    for term_ids, term_offsets in zip(sorted_codes[1:], sorted_shifts[1:]):
        within_slop = (
            postings.distance(
                term_ids[phrase_indices], starts + term_offsets[phrase_indices]
            )
            <= slop
        )
        phrase_indices = phrase_indices[within_slop]
        starts = starts[within_slop]

    # Every term is now within `slop` of its expected position. Verify that the terms also appear in order.
    skipped = np.zeros(len(starts), np.int64)
    for column, (term_ids, term_offsets) in enumerate(
        zip(codes.T, shifts.T) if slop else ()
    ):
        skipped += postings.distance(
            term_ids[phrase_indices], starts + term_offsets[phrase_indices] + skipped
        )
        in_order = skipped <= (slop if column else 0)
        phrase_indices = phrase_indices[in_order]
        starts = starts[in_order]
        skipped = skipped[in_order]
    return phrase_indices, starts, starts + shifts[phrase_indices, -1] + 1 + skipped


def _merge_overlapping_spans(
    item_indices: np.ndarray,
    doc_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Merge the overlapping spans of each item."""
    order = np.argsort(item_indices << 32 | starts)
    item_indices = item_indices[order]
    doc_indices = doc_indices[order]
    starts = starts[order]
    ends = ends[order]
    running_max_end = np.maximum.accumulate(item_indices << 32 | ends)
    group_starts = np.flatnonzero(
        (item_indices << 32 | starts) >= np.append(0, running_max_end)[:-1]
    )
    return (
        item_indices[group_starts],
        doc_indices[group_starts],
        starts[group_starts],
        np.maximum.reduceat(ends, group_starts),
    )
