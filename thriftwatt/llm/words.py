"""Vectorized tokenization of text batches into flat arrays, avoiding per-word Python overhead."""

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from thriftwatt.llm.arrays import offsets, expand_run_ids, concat_ranges, mix64

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Arbitrary odd numbers: the bases of two independent polynomial hashes modulo 2**64.
_HASH_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4B)


class Words:
    """A batch of `texts` split into words on the ASCII `separators`, with words indexed across the batch.

    A null text has no words. With `fold_case`, ASCII letters are lower-cased.

    Attributes:
        data: the UTF-8 bytes of all texts, each followed by a line feed.
        text_starts: the byte offset of each text in `data`.
        starts, ends: the start and end byte offsets of each word in `data`.
        bounds: the index of each text's first word, followed by the total word count.
        counts: the number of words in each text.
    """

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        separators: bytes = WHITE_SPACE,
        *,
        fold_case: bool = False
    ):
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        self.data = b"\n".join([*encoded, b""])
        self.text_starts = offsets([len(text) + 1 for text in encoded])
        uppercase = string.ascii_uppercase.encode() if fold_case else b""
        table = bytes.maketrans(
            separators + uppercase, b" " * len(separators) + uppercase.lower()
        )
        self._spaced = self.data.translate(table)
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(self._spaced, np.uint8) != ord(" "), prepend=False)
        )
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        buffers = [
            None,
            *map(
                pa.py_buffer,
                (offsets(self.ends - self.starts), self._spaced.translate(None, b" ")),
            ),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.starts), buffers
        ).dictionary_encode()

    @property
    def vocabulary(self) -> pa.LargeBinaryArray:
        """The distinct words."""
        return self._encoded.dictionary

    @property
    def codes(self) -> np.ndarray:
        """The index of each word in `vocabulary`."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def _hashes(self) -> np.ndarray:
        vocabulary = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[self.codes]

    def windows(
        self, width: int, *, or_whole: bool = False
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start word index and length of each sliding window of `width` words within a text.

        With `or_whole`, a text with at least one word but fewer than `width` yields a single window.
        """
        n_windows = np.maximum(
            self.counts - width + 1, np.minimum(self.counts, int(or_whole))
        )
        lengths = np.repeat(np.minimum(self.counts, width), n_windows)
        return (
            expand_run_ids(n_windows),
            concat_ranges(self.bounds[:-1], n_windows),
            lengths,
        )

    def fingerprints(
        self, start_indices: np.ndarray, lengths: np.ndarray | int, family: int = 0
    ) -> np.ndarray:
        """Return a 64-bit hash of each word span, stable across batches. `family` (0 or 1) selects the hash base."""
        base = _HASH_BASES[family]
        n_words = len(self.starts)
        prefix_sums = np.zeros(n_words + 1, np.uint64)
        np.cumsum(self._hashes * _powers(base, n_words), out=prefix_sums[1:])
        return mix64(
            (prefix_sums[start_indices + lengths] - prefix_sums[start_indices])
            * _powers(pow(base, -1, 2**64), n_words)[start_indices]
        )

    def covered(self, start_indices: np.ndarray, width: int) -> np.ndarray:
        """Return a boolean mask of the words covered by windows of `width` words starting at `start_indices`."""
        window_ends = np.zeros(len(self.starts), np.int64)
        window_ends[start_indices] = start_indices + width
        return np.maximum.accumulate(window_ends) > np.arange(len(window_ends))

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word `values` for each text."""
        return np.diff(offsets(values)[self.bounds])


def _powers(base: int, count: int) -> np.ndarray:
    """Return the first `count` powers of `base`, modulo 2**64."""
    return np.cumprod(np.full(count, base, np.uint64))
