"""Tests for substring deduplication against a brute-force count of all sliding windows."""

import random
from collections import Counter

import pytest

from tests.llm.support import (
    LARGE_SCALE_CONF,
    EDGE_CASE_TEXTS,
    corpus,
    random_words,
    add_duplicates_and_null_ids,
)
from tests.support import assert_rows_equal, configured
from thriftwatt.llm.substring_dedup import (
    estimate_repeated_windows,
    remove_repeated_passages,
)


def brute_force_substring_dedup(texts, window_size):
    tokenized_docs = [(text or "").encode().split() for text in texts]
    windows = [
        [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]
        for words in tokenized_docs
    ]
    counts = Counter(passage for doc_windows in windows for passage in doc_windows)
    for words, doc_windows in zip(tokenized_docs, windows):
        removed_indices = {
            start + offset
            for start, passage in enumerate(doc_windows)
            if counts[passage] > 1
            for offset in range(window_size)
        }
        yield len(words), len(removed_indices), [
            word for index, word in enumerate(words) if index not in removed_indices
        ]


@pytest.mark.parametrize(
    ("settings", "cells_per_window"), [({}, 8), (LARGE_SCALE_CONF, 0.01)]
)
def test_dedup_is_exact_regardless_of_sketch_size(spark, settings, cells_per_window):
    rng = random.Random(1)
    passage = random_words(rng, 9)
    texts = [
        random_words(rng, rng.randrange(70), 4) + passage * (i % 3 == 0)
        for i in range(150)
    ]
    texts = [
        *map(" ".join, texts),
        " ".join(random_words(rng, 20_000) + passage),
        "x " * 7,
        *EDGE_CASE_TEXTS,
    ]
    with configured(spark, settings):
        docs_df = add_duplicates_and_null_ids(corpus(spark, texts))
        rows = sorted(
            remove_repeated_passages(
                docs_df, window=6, cells_per_window=cells_per_window
            ).collect()
        )
    actual = [
        (row.n_words, row.n_removed, (row.text or "").encode().split()) for row in rows
    ]
    assert actual == list(brute_force_substring_dedup(texts, 6))


def test_preserves_whitespace_in_remaining_text(spark):
    texts = ["Title\n\na b  c\nthe\tend", "é a b c", "A b c", None]
    expected = [
        (0, "Title\n\nthe\tend", [(1, 4)]),
        (1, "é ", [(1, 4)]),
        (2, "A b c", []),
        (3, None, []),
    ]
    rows = remove_repeated_passages(corpus(spark, texts), window=3).collect()
    assert_rows_equal(
        [(row.doc_id, row.text, list(map(tuple, row.removed))) for row in rows],
        expected,
    )


def test_sketch_has_few_false_positives(spark):
    rng = random.Random(2)
    docs_df = corpus(
        spark, [" ".join(random_words(rng, 500)) for _ in range(60)]
    ).select("doc_id", "text")
    assert (
        sum(
            sum(row.lengths)
            for row in estimate_repeated_windows(docs_df, 35, 4, 8).collect()
        )
        < 30
    )
