"""Tests for the positional index, checked against a brute-force scan of every document."""

import random

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    random_words,
    add_duplicates_and_null_ids,
)
from tests.support import assert_rows_equal, make_df
from thriftwatt.llm.decontamination import measure_contamination
from thriftwatt.llm.positional_index import PositionalIndex


def brute_force_contamination(words, items, window, slop):
    matched_positions, matched_item_ids = set(), set()
    for item_id, item in enumerate(items):
        for phrase_start in range(max(len(item) - window + 1, bool(item))):
            phrase = item[phrase_start : phrase_start + window]
            for start in (pos for pos, word in enumerate(words) if word == phrase[0]):
                lookahead = iter(
                    enumerate(words[start : start + len(phrase) + slop], start + 1)
                )
                ends = [
                    next((end for end, word in lookahead if word == term), None)
                    for term in phrase
                ]
                if ends[-1]:
                    matched_positions.update(range(start, ends[-1]))
                    matched_item_ids.add(str(item_id))
    return (
        len(words),
        len(matched_positions),
        sorted(matched_item_ids),
        bool(matched_positions),
    )


@pytest.mark.parametrize(("slop", "block_bytes"), [(0, 150), (2, 10_000)])
def test_phrase_and_proximity_search_match_brute_force(spark, slop, block_bytes):
    rng = random.Random(1)
    texts = [random_words(rng, rng.randrange(60), 5) for _ in range(80)]
    items = [
        random_words(rng, n_words, 6)
        for n_words in (0, 2, 3, 4, 4, 5, 6, 7, 8, 9, 12, 20)
    ]
    benchmark = make_df(
        spark, "item_id bigint, text string", enumerate(map(" ".join, items))
    )
    matches = (
        PositionalIndex.build(corpus(spark, map(" ".join, texts)))
        .search(benchmark, window=4, slop=slop, block_bytes=block_bytes)
        .collect()
    )
    for doc_id, words in enumerate(texts):
        doc_matches = [match for match in matches if match.doc_id == doc_id]
        positions = {
            pos for match in doc_matches for pos in range(match.start, match.end)
        }
        assert (
            len(positions),
            sorted({match.item_id for match in doc_matches}),
        ) == brute_force_contamination(words, items, 4, slop)[1:3]


def test_saved_index_needs_no_source_text_and_matches_never_span_documents(
    spark, tmp_path
):
    long_text = "la " * 700_000 + "What is two plus two"
    texts = [
        "so what IS",
        "two plus two",
        "Well: what is two-plus-two? Four.",
        long_text,
        *EDGE_CASE_TEXTS[:3],
    ]
    PositionalIndex.build(
        add_duplicates_and_null_ids(corpus(spark, texts)).coalesce(1), str(tmp_path)
    )
    items = [(10, "What is two plus two?")] * 2 + [
        (9, "four"),
        (None, "well"),
        (3, None),
        (4, "?"),
    ]
    benchmark = make_df(spark, "item_id bigint, text string", items)
    contamination = measure_contamination(
        PositionalIndex.open(spark, str(tmp_path)), benchmark
    )
    clean_rows = [
        (doc_id, n_words, 0, [], False)
        for doc_id, n_words in {0: 3, 1: 3, 4: 0, 5: 0, 6: 0}.items()
    ]
    assert_rows_equal(
        contamination,
        [*clean_rows, (2, 7, 7, ["", "10", "9"], True), (3, 700_005, 5, ["10"], True)],
    )
