"""Tests for host-level quality filtering, using hosts with known failure rates."""

import random

import pytest

from tests.llm.support import random_words, add_conflicting_columns
from tests.support import assert_rows_equal, make_df
from thriftwatt.llm.quality import fit_prior, flag_low_quality_documents


def test_low_quality_host_is_rejected_only_with_enough_documents(spark):
    good_text = " ".join(random_words(random.Random(1), 20))
    host_counts = {"spam": (70, 30), "unlucky": (2, 1), None: (9, 1)} | {
        f"usual{n}": (n % 3, 20) for n in range(30)
    }
    rows = [
        (7, text, host)
        for host, (n_bad, n_good) in host_counts.items()
        for text in [None] * n_bad + [good_text] * n_good
    ]
    flagged_df = flag_low_quality_documents(
        add_conflicting_columns(
            make_df(spark, "doc_id bigint, text string, site string", rows)
        ),
        host="site",
    )
    kept_counts_df = flagged_df.groupBy("host").agg({"kept": "count_if"})
    assert_rows_equal(
        kept_counts_df,
        [
            (host, 0 if host == "spam" else n_good)
            for host, (_, n_good) in host_counts.items()
        ],
    )


def test_fit_prior_recovers_beta_parameters(spark):
    rng = random.Random(2)
    doc_counts = [rng.randint(2, 40) for _ in range(6000)]
    host_counts = [
        (n_docs, rng.binomialvariate(n_docs, rng.betavariate(2, 8)))
        for n_docs in doc_counts
    ]
    assert fit_prior(
        make_df(spark, "n_docs bigint, n_failed bigint", host_counts)
    ) == pytest.approx((2, 8), rel=0.1)
