"""A gap-weighted subsequence kernel between words, and its Nyström approximation."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd

from thriftwatt.llm.arrays import expand_run_ids, concat_ranges, find_runs, mix64

_WORD_BATCH_SIZE = 1024
# Each subsequence is packed into a 64-bit sort key: word index, character hash, then gap count.
_WORD_SHIFT, _GAP_BITS = 52, 4
_MIN_EIGENVALUE = 1e-6


@dataclass(frozen=True)
class SubsequenceKernel:
    """Word similarity based on shared subsequences of `length` characters, including start and end markers.

    Each skipped character multiplies a subsequence's weight by `decay`, with at most `max_gap` skipped in
    total, so a word with an inserted letter stays close to the original. The kernel is the cosine similarity
    of the weight vectors, raised to `degree` to suppress the weak similarity between most words.
    """

    length: int = 3
    max_gap: int = 3
    decay: float = 0.8
    degree: int = 2

    def subsequences(
        self, words: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word index, hash and weight of each word's distinct subsequences.

        Weights are L2-normalized per word. Supports at most 4,096 words per call.
        """
        lengths = np.array([len(word) + 2 for word in words], np.int64)
        code_points = np.frombuffer(
            "".join(f"^{word}$" for word in words).encode("utf-32-le"), np.uint32
        )
        rows = expand_run_ids(lengths)
        n_remaining = lengths[rows] - 1 - concat_ranges(0, lengths)
        positional_hashes = [
            mix64(code_points.astype(np.uint64) * self.length + position)
            for position in range(self.length)
        ]
        keys = []
        for char_offsets in combinations(
            range(1, self.length + self.max_gap), self.length - 1
        ):
            char_offsets = (0, *char_offsets)
            starts = np.flatnonzero(n_remaining >= char_offsets[-1])
            hashes = (
                sum(
                    positional_hashes[position][starts + offset]
                    for position, offset in enumerate(char_offsets)
                )
                >> 64 - _WORD_SHIFT + _GAP_BITS
            )
            keys.append(
                rows[starts].view(np.uint64) << _WORD_SHIFT
                | hashes << _GAP_BITS
                | char_offsets[-1] + 1 - self.length
            )
        keys = np.sort(np.concatenate(keys)).view(np.int64)
        starts, _ = find_runs(keys >> _GAP_BITS)
        weights = np.add.reduceat(
            (self.decay ** np.arange(2**_GAP_BITS))[keys & 2**_GAP_BITS - 1], starts
        )
        rows = (keys[starts].view(np.uint64) >> _WORD_SHIFT).view(np.int64)
        norms = np.sqrt(np.bincount(rows, weights**2))
        return (
            rows,
            (keys[starts] & 2**_WORD_SHIFT - 1) >> _GAP_BITS,
            weights / norms[rows],
        )


class Landmarks:
    """Nyström landmarks: a small set of words spanning the kernel feature subspace used by a model.

    `project(words, whitening)` returns embeddings whose inner products approximate the kernel.
    The approximation is exact if either word is a landmark.
    """

    def __init__(self, kernel: SubsequenceKernel, words: Sequence[str]):
        self.kernel, self.words = kernel, list(words)
        rows, hashes, weights = kernel.subsequences(self.words)
        order = np.argsort(hashes)
        self._holders = rows[order]
        self._weights = weights[order]
        self._starts, self._n_holders = find_runs(hashes[order])
        self._hashes = pd.Index(hashes[order[self._starts]])
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.project(self.words, np.eye(len(self.words)))
        )
        is_significant = eigenvalues > _MIN_EIGENVALUE
        self.whitening = eigenvectors[:, is_significant] / np.sqrt(
            eigenvalues[is_significant]
        )

    def project(self, words: Sequence[str], coefficients: np.ndarray) -> np.ndarray:
        """Multiply the kernel matrix between `words` and the landmarks by a vector or matrix of `coefficients`."""
        return np.concatenate(
            [block @ coefficients for block in self._similarities(words)]
        )

    def _similarities(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        for start in range(0, max(len(words), 1), _WORD_BATCH_SIZE):
            batch = words[start : start + _WORD_BATCH_SIZE]
            rows, hashes, weights = self.kernel.subsequences(batch)
            hash_indices = self._hashes.get_indexer(hashes)
            rows = rows[hash_indices >= 0]
            weights = weights[hash_indices >= 0]
            hash_indices = hash_indices[hash_indices >= 0]
            n_postings = self._n_holders[hash_indices]
            posting_indices = concat_ranges(self._starts[hash_indices], n_postings)
            flat_indices = (
                np.repeat(rows * len(self.words), n_postings)
                + self._holders[posting_indices]
            )
            products = np.repeat(weights, n_postings) * self._weights[posting_indices]
            cosines = np.bincount(flat_indices, products, len(batch) * len(self.words))
            yield cosines.reshape(len(batch), len(self.words)) ** self.kernel.degree
