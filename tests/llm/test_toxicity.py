"""Tests for the string kernel against its definition and the classifier on held-out texts. Insults are synthetic."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import corpus, add_conflicting_columns
from tests.support import assert_rows_equal, make_df
from thriftwatt.llm.queries import read_corpus_table, toxicity_scores
from thriftwatt.llm.sentences import Sentences
from thriftwatt.llm.string_kernel import Landmarks, SubsequenceKernel
from thriftwatt.llm.toxicity import fit_toxicity, score_toxicity

NON_TOXIC_WORDS = "you are a kind friend and the weather is fine today we like reading books about gardens in spring".split()
INSULTS = ["nincompoop", "blockhead", "dunderhead"]


def reference_kernel(left, right, kernel):
    def compute_weights(word):
        weights = Counter()
        for indices in combinations(range(len(word) + 2), kernel.length):
            if (gap := indices[-1] - indices[0] + 1 - kernel.length) <= kernel.max_gap:
                weights["".join(f"^{word}$"[index] for index in indices)] += (
                    kernel.decay**gap
                )
        norm = sum(weight**2 for weight in weights.values()) ** 0.5
        return {subsequence: weight / norm for subsequence, weight in weights.items()}

    return (
        sum(
            weight * compute_weights(right).get(subsequence, 0)
            for subsequence, weight in compute_weights(left).items()
        )
        ** kernel.degree
    )


@pytest.mark.parametrize(
    "kernel",
    [SubsequenceKernel(), SubsequenceKernel(length=2, max_gap=9, decay=0.5, degree=1)],
)
def test_nystroem_projection_reproduces_kernel_at_landmarks(kernel):
    landmarks = Landmarks(kernel, ["banana", "bandana", "été", "a", "banana"])
    words = ["bananas", "bxanana", "", "éte", "zzz", "aaaa"]
    dot_products = (
        landmarks.project(words, landmarks.whitening)
        @ landmarks.project(landmarks.words, landmarks.whitening).T
    )
    assert np.allclose(
        dot_products,
        [
            [reference_kernel(word, landmark, kernel) for landmark in landmarks.words]
            for word in words
        ],
    )


def test_sentence_splitting_normalizes_obfuscation_without_dropping_text():
    texts = [
        None,
        "You F.O.O.L! A b c d, ok\nok ok",
        "",
        "x" * 50,
        " ".join(map(str, range(20))),
    ]
    sentences = Sentences(pa.array(texts))
    assert sentences.bounds.tolist() == [0, 0, 3, 3, 4, 6]
    assert list(map(sentences.words, range(4))) == [
        ["fool", "you"],
        ["abcd", "ok"],
        ["ok"],
        ["x" * 10, "x" * 40],
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    sentences = [
        rng.sample(NON_TOXIC_WORDS, 7) + [rng.choice(INSULTS)] * (doc_id % 5 == 0)
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)] + [
        (0, 0),
        (1, None),
        (2, 7),
        (999, 1),
        (None, 1),
    ]
    docs_df = corpus(
        spark, [" ".join(rng.sample(words, len(words))) for words in sentences]
    )
    return fit_toxicity(
        docs_df,
        make_df(spark, "doc_id bigint, toxic int", labels),
        max_texts_per_label=200,
    )


def test_detects_obfuscated_insults_anywhere_in_text(spark, model):
    filler = "we like reading books. " * 30_000
    toxic = [
        "you bloxckhead",
        "a ninncompooop today",
        "D.u.n.d.e.r.h.e.a.d",
        "you b l o c k h e a d",
        "blckhead",
    ]
    toxic.append(filler + "blockhead")
    clean = [
        "a fine friend",
        "unseen words entirely",
        "block the road ahead",
        filler,
        "spring " * 5000,
    ]
    scores = dict(score_toxicity(corpus(spark, toxic + clean), model).collect())
    assert [scores[doc_id] >= 0.3 for doc_id in sorted(scores)] == [True] * len(
        toxic
    ) + [False] * len(clean)


def test_scores_every_null_or_blank_row_as_zero(spark, model):
    rows = [(1, None), (1, None), (None, ""), (2, " \n")]
    scores_df = score_toxicity(
        add_conflicting_columns(make_df(spark, "doc_id bigint, text string", rows)),
        model,
    )
    assert_rows_equal(scores_df, [(doc_id, 0.0) for doc_id, _ in rows])


def test_held_out_f1_score_meets_threshold(spark, medium_tables):
    scores_df = toxicity_scores(spark, medium_tables).where("held_out")
    labelled_df = scores_df.join(
        read_corpus_table(spark, medium_tables, "labels"), "doc_id"
    )
    confusion = Counter(labelled_df.select("toxic", "predicted").collect())
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[1, 0] + confusion[0, 1])
        >= 0.9
    ), confusion
