"""Tests for the corpus queries against their reference SQL and on empty tables."""

import random

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, random_words, write_corpus
from tests.support import assert_matches_sql
from thriftwatt.llm import queries, queries_sql

QUERIES_WITH_SQL = [
    "benchmark_overlap",
    "url_verdicts",
    "quality_verdicts",
    "repeated_passages",
]
QUERIES_WITHOUT_SQL = [
    "packed_sequences",
    "near_duplicate_classes",
    "deduplicated_lines",
    "toxicity_scores",
    "page_texts",
    "document_licenses",
]
# Synthetic test URLs.
URLS = [
    None,
    "",
    "example.org/es/",
    "HTTP://WWW.Example.ORG/es/x?y#z",
    "http://example.org/en/17#/es/",
    "http://example.org?x=/es/",
    "http://notexample.org/es/",
    "http://É.com/de/://b.org/",
    "http://example.org:80/es/",
    "://com/fr/",
]


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    rng = random.Random(1)
    passage = " ".join(random_words(rng, 36))
    benchmark_text = " ".join(random_words(rng, 14))
    texts = [
        *EDGE_CASE_TEXTS,
        f"a {passage}",
        f"{passage}\t\tb ",
        f"{benchmark_text.upper()}; one",
        "# a | b\n \n \n# a | b\n" * 5,
    ]
    benchmark_rows = [(10, benchmark_text), (9, "One!"), (2, None), (3, "")]
    pages = [(page_id, url, None) for page_id, url in enumerate(URLS)]
    return write_corpus(
        tmp_path_factory.mktemp("odd"), texts, benchmark=benchmark_rows, pages=pages
    )


@pytest.mark.parametrize("tables", ["small_tables", "odd_corpus"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        getattr(queries, name)(spark, data_dir),
        data_dir,
        getattr(queries_sql, name.upper()),
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL)
def test_empty_input_returns_no_rows(spark, tmp_path, name):
    assert getattr(queries, name)(spark, write_corpus(tmp_path)).collect() == []
