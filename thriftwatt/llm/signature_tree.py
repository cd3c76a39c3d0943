"""Signature trees over shingle sets, and the dual-tree traversal that joins two of them within a task.

Each node stores the bitwise OR of the bitmaps in its subtree and the range of their set sizes. Two nodes'
signatures give an upper bound on the overlap of any pair of sets below them, so most pairs can be pruned.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from thriftwatt.llm.shingles import ShingleSets, Similarity

_FAN_OUT = 8
_BITS_PER_SHINGLE = 8
_MAX_BITMAP_WORDS = 2**21
_WORDS_PER_STEP = 2**18
_MIXED_CLASS = -1


class Signatures(NamedTuple):
    """Bitmap signatures, one row per node.

    `hidden` is the maximum number of shingles that any set in the node's subtree lost to bit collisions.
    """

    bitmaps: np.ndarray
    min_size: np.ndarray
    max_size: np.ndarray
    hidden: np.ndarray

    @classmethod
    def of(cls, sets: ShingleSets, n_words: int | None = None) -> "Signatures":
        """Build one leaf per set, with a bitmap of `n_words` 64-bit words (sized from `sets` by default)."""
        if n_words is None:
            target_words = math.ceil(int(sets.sizes.max()) * _BITS_PER_SHINGLE / 64)
            n_words = max(min(target_words, _MAX_BITMAP_WORDS // len(sets.sizes)), 1)
        bits = (sets.hashes & 0xFFFFFFFF) * np.uint64(64 * n_words) >> 32
        bitmaps = np.zeros(len(sets.sizes) * n_words, np.uint64)
        np.bitwise_or.at(
            bitmaps,
            sets.rows * n_words + (bits >> 6).view(np.int64),
            np.uint64(1) << (bits & 63),
        )
        bitmaps = bitmaps.reshape(-1, n_words)
        return cls(bitmaps, sets.sizes, sets.sizes, sets.sizes - _popcount(bitmaps))

    def take(self, indices: np.ndarray) -> "Signatures":
        """Select the signatures at `indices`, in the given order."""
        return Signatures(*(field[indices] for field in self))

    def combined(self, starts: np.ndarray) -> "Signatures":
        """Build a parent signature for each group of consecutive nodes, with groups beginning at `starts`."""
        reducers = (np.bitwise_or, np.minimum, np.maximum, np.maximum)
        return Signatures(
            *(reducer.reduceat(field, starts) for reducer, field in zip(reducers, self))
        )

    def may_link(self, other: "Signatures", similarity: Similarity) -> np.ndarray:
        """Check, row by row, whether the upper bound on two subtrees' overlap meets the similarity threshold."""
        bitmap_bound = _popcount(self.bitmaps & other.bitmaps) + np.minimum(
            self.hidden, other.hidden
        )
        max_overlap = np.minimum(
            bitmap_bound, np.minimum(self.max_size, other.max_size)
        )
        return similarity.is_reached(
            max_overlap,
            np.maximum(self.min_size, max_overlap)
            + np.maximum(other.min_size, max_overlap)
            - max_overlap,
        )


class SignatureTree:
    """A tree over the non-empty sets indexed by `members`, ordered so sets of similar size and content are adjacent."""

    def __init__(self, sets: ShingleSets, leaves: Signatures, members: np.ndarray):
        min_hashes = np.array([sets[member][0] for member in members])
        self.members = members[
            np.lexsort((min_hashes, np.round(2 * np.log2(sets.sizes[members]))))
        ]
        self.levels = [leaves.take(self.members)]
        # Give all trees over the same `sets` the same height, so they can be traversed in lockstep.
        while _FAN_OUT ** (len(self.levels) - 1) < len(sets.sizes):
            child_level = self.levels[-1]
            self.levels.append(
                child_level.combined(np.arange(0, len(child_level.bitmaps), _FAN_OUT))
            )

    def sole_classes(self, level: int, classes: np.ndarray) -> np.ndarray:
        """Return the class shared by all sets under each node at `level`, or `_MIXED_CLASS` if they differ."""
        member_classes = classes[self.members]
        starts = np.arange(0, len(self.members), _FAN_OUT**level)
        min_classes = np.minimum.reduceat(member_classes, starts)
        return np.where(
            min_classes == np.maximum.reduceat(member_classes, starts),
            min_classes,
            _MIXED_CLASS,
        )


def find_candidate_pairs(
    left: SignatureTree,
    right: SignatureTree,
    similarity: Similarity,
    classes: np.ndarray,
) -> Iterator[tuple[int, int]]:
    """Traverse both trees depth-first and yield the pairs of sets that their signatures do not rule out.

    `classes` assigns a non-negative label to each set. Pairs in the same class are pruned, whole subtrees
    at a time. The caller may merge classes while iterating, which reduces the cost of a cluster of
    near-duplicates to about one comparison per member.
    """
    pairs_per_step = max(_WORDS_PER_STEP // left.levels[0].bitmaps.shape[1], 1)
    child_offsets = np.indices((_FAN_OUT, _FAN_OUT)).reshape(2, 1, -1)
    stack = [(len(left.levels) - 1, np.zeros((2, 1), np.int64))]
    while stack:
        level, pairs = stack.pop()
        left_classes = left.sole_classes(level, classes)
        right_classes = right.sole_classes(level, classes)
        pairs = pairs[
            :, (pairs[0] < len(left_classes)) & (pairs[1] < len(right_classes))
        ]
        if left is right:
            pairs = pairs[:, pairs[0] <= pairs[1]]
        pairs = pairs[
            :,
            (left_classes[pairs[0]] != right_classes[pairs[1]])
            | (left_classes[pairs[0]] == _MIXED_CLASS),
        ]
        pairs = pairs[
            :,
            left.levels[level]
            .take(pairs[0])
            .may_link(right.levels[level].take(pairs[1]), similarity),
        ]
        if level:
            child_pairs = (pairs[:, :, None] * _FAN_OUT + child_offsets).reshape(2, -1)
            chunk_starts = range(0, child_pairs.shape[1], pairs_per_step)
            stack.extend(
                (level - 1, child_pairs[:, start : start + pairs_per_step])
                for start in chunk_starts
            )
        else:
            for left_row, right_row in zip(
                left.members[pairs[0]].tolist(), right.members[pairs[1]].tolist()
            ):
                if classes[left_row] != classes[right_row]:
                    yield left_row, right_row


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
