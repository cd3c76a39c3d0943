"""Tests for the Jaccard similarity join, checked against a brute-force comparison of all pairs."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    random_words,
    load_sample_texts,
    add_duplicates_and_null_ids,
)
from tests.support import assert_rows_equal, configured
from thriftwatt.errors import SettingError
from thriftwatt.llm import page_tree
from thriftwatt.llm.jaccard_join import cluster_near_duplicates, find_similar_pairs
from thriftwatt.llm.parcels import ENTRIES_PER_TASK_KEY
from thriftwatt.llm.queries import near_duplicate_classes
from thriftwatt.llm.shingles import ShingleSets, Similarity
from thriftwatt.llm.signature_tree import (
    Signatures,
    SignatureTree,
    find_candidate_pairs,
)


def shingles(text, n_words=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + n_words])
        for start in range(max(len(words) - n_words + 1, bool(words)))
    }


def brute_force_similar_pairs(texts, n_words=5, threshold_pct=75):
    sets = {
        doc_id: doc_shingles
        for doc_id, text in sorted(texts.items())
        if (doc_shingles := shingles(text, n_words))
    }
    overlaps = ((a, b, len(sets[a] & sets[b])) for a, b in combinations(sets, 2))
    return [
        (a, b, n, union_size)
        for a, b, n in overlaps
        if 100 * n >= threshold_pct * (union_size := len(sets[a]) + len(sets[b]) - n)
    ]


def brute_force_clusters(texts):
    clusters = {doc_id: doc_id for doc_id in texts}
    for a, b, *_ in brute_force_similar_pairs(texts):
        low, high = sorted((clusters[a], clusters[b]))
        if low != high:
            clusters = {
                doc_id: low if cluster_id == high else cluster_id
                for doc_id, cluster_id in clusters.items()
            }
    return [
        (doc_id, len(shingles(text)), clusters[doc_id])
        for doc_id, text in texts.items()
    ]


def make_near_duplicate_texts():
    """Generate exact duplicates, near-duplicates around the threshold, a chain, a shared passage and an exact 75% overlap."""
    rng = random.Random(1)
    original, passage, chain, boundary_case = (
        random_words(rng, n_words) for n_words in (90, 60, 200, 12)
    )
    texts = [original] * 25 + [boundary_case, boundary_case[:10], boundary_case[3:]]
    for n_edits in rng.choices(range(1, 5), k=70):
        edit_positions = set(rng.sample(range(90), n_edits))
        texts.append(
            [
                rng.choice("xyZ") if pos in edit_positions else word
                for pos, word in enumerate(original)
            ]
        )
    texts += [passage + random_words(rng, rng.randrange(25)) for _ in range(30)]
    texts += [chain[start : start + 60] for start in range(0, 140, 7)]
    texts += [random_words(rng, rng.randrange(1, 12), 2) for _ in range(30)]
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    rng.shuffle(texts)
    return texts


def test_query_clusters_match_brute_force(spark, small_tables):
    assert_rows_equal(
        near_duplicate_classes(spark, small_tables),
        brute_force_clusters(load_sample_texts(small_tables)),
    )


def test_clusters_are_exact_when_groups_span_many_pages(spark):
    long_text = random_words(random.Random(2), 40_000)
    texts = [
        *make_near_duplicate_texts(),
        " ".join(long_text),
        " ".join(long_text[5000:]),
    ]
    with configured(spark, {ENTRIES_PER_TASK_KEY: 4000}):
        result = cluster_near_duplicates(
            add_duplicates_and_null_ids(corpus(spark, texts))
        )
    assert_rows_equal(result.classes, brute_force_clusters(dict(enumerate(texts))))
    edges = {tuple(edge) for edge in result.links.collect()}
    all_edges = brute_force_similar_pairs(dict(enumerate(texts)))
    assert edges <= set(all_edges) and len(edges) < len(all_edges) / 2


def test_finds_each_pair_once_with_multi_level_page_tree(spark, monkeypatch):
    monkeypatch.setattr(page_tree, "_FAN_OUT", 4)
    texts = make_near_duplicate_texts()
    with configured(spark, {ENTRIES_PER_TASK_KEY: 4000}):
        pairs = find_similar_pairs(
            corpus(spark, texts), Similarity(n_words=3, threshold=0.8)
        )
    assert_rows_equal(pairs, brute_force_similar_pairs(dict(enumerate(texts)), 3, 80))


@pytest.mark.parametrize("bitmap_words", [1, None])
def test_pruning_keeps_all_similar_pairs_even_with_saturated_bitmaps(bitmap_words):
    texts = [text for text in make_near_duplicate_texts() if shingles(text)]
    sets = ShingleSets(pa.array(texts), 5)
    members = np.arange(len(texts))
    tree = SignatureTree(sets, Signatures.of(sets, bitmap_words), members)
    candidates = {
        tuple(sorted(pair))
        for pair in find_candidate_pairs(tree, tree, Similarity(), members)
    }
    similar_pairs = {
        pair[:2] for pair in brute_force_similar_pairs(dict(enumerate(texts)))
    }
    assert similar_pairs <= candidates and (
        bitmap_words or len(candidates) < 2 * len(similar_pairs)
    )


def test_rejects_zero_threshold():
    with pytest.raises(SettingError, match="threshold"):
        Similarity(threshold=0)
