"""Word shingle sets and the Jaccard similarity threshold used to match them."""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa

from thriftwatt.errors import SettingError
from thriftwatt.llm.arrays import offsets, find_runs
from thriftwatt.llm.words import Words


@dataclass(frozen=True)
class Similarity:
    """Two texts match if the Jaccard similarity of their `n_words`-word shingles is at least `threshold`."""

    n_words: int = 5
    threshold: float = 0.75

    def __post_init__(self):
        if self.n_words < 1 or not 0 < self.threshold <= 1:
            raise SettingError(
                f"a shingle needs a word, and a threshold lies above 0 and up to 1: {self}"
            )

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator().as_integer_ratio()

    def is_reached(self, intersection_size, union_size):
        """Check the Jaccard threshold using exact integer arithmetic. Accepts integers, arrays or columns."""
        numerator, denominator = self._ratio
        return intersection_size * denominator >= union_size * numerator


class ShingleSets:
    """The distinct shingles of each text, as sorted 64-bit hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than `n_words`
    words has one shingle, and a text without words has none.

    Attributes:
        hashes: the shingle hashes of all texts, concatenated in row order.
        rows: the row index of the text that each hash belongs to.
        sizes: the number of distinct shingles in each text.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, n_words: int):
        words = Words(texts, fold_case=True)
        rows, window_starts, lengths = words.windows(n_words, or_whole=True)
        hashes = words.fingerprints(window_starts, lengths)
        for start, length in zip(*find_runs(rows)):
            hashes[start : start + length].sort()
        distinct_indices, _ = find_runs(rows, hashes)
        self.hashes = hashes[distinct_indices]
        self.rows = rows[distinct_indices]
        self.sizes = np.bincount(self.rows, minlength=len(texts))
        self._bounds = offsets(self.sizes).tolist()

    def __getitem__(self, row: int) -> np.ndarray:
        return self.hashes[self._bounds[row] : self._bounds[row + 1]]

    def overlap(self, left_row: int, right_row: int) -> tuple[int, int]:
        """Return the intersection and union sizes of two rows' shingle sets."""
        merged = np.concatenate((self[left_row], self[right_row]))
        merged.sort(kind="stable")
        intersection_size = int(np.count_nonzero(merged[1:] == merged[:-1]))
        return intersection_size, len(merged) - intersection_size
