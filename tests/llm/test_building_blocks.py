"""Tests for word n-grams, array compression, shuffle blocks, connected components and joins on `doc_id`."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import assert_rows_equal, configured, make_df, get_physical_plan
from thriftwatt.limits import MAX_BROADCAST_BYTES_KEY
from thriftwatt.llm.arrays import compress_columns, mix64, decompress_columns
from thriftwatt.llm.components import connected_components
from thriftwatt.llm.corpus import deduplicate_by_id, join_by_doc_id, exclude_documents
from thriftwatt.llm.parcels import ENTRIES_PER_TASK_KEY, SHUFFLE_BLOCK_SCHEMA, Shards
from thriftwatt.llm.tasks import map_batches, map_texts
from thriftwatt.llm.words import Words

IDS = [-(2**63), -65, -64, -1, 0, 1, 42, 63, 64, 127, 2**63 - 1, None]
NAMED_IDS = [-(2**63), -64, -1, 0, 63, 2**63 - 1]


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("abAé🔌\x00\x1c\u00a0 \n\t", max_size=20), max_size=6)
)
def test_ngram_fingerprints_match_iff_ngrams_are_equal(texts):
    words = Words(pa.array(texts, pa.string()))
    tokenized = [re.findall(r"[^ \t-\r]+", text or "") for text in texts]
    assert words.counts.tolist() == [len(tokens) for tokens in tokenized]
    expected = [
        tuple(tokens[start : start + 2])
        for tokens in tokenized
        if tokens
        for start in range(max(len(tokens) - 1, 1))
    ]
    fingerprints = words.fingerprints(*words.windows(2, or_whole=True)[1:]).tolist()
    assert (
        len(set(zip(expected, fingerprints, strict=True)))
        == len(set(expected))
        == len(set(fingerprints))
    )


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(0, 255))))
def test_column_compression_round_trips(rows):
    columns = [
        np.array([row[i] for row in rows], dtype)
        for i, dtype in enumerate((np.int64, np.uint8))
    ]
    assert all(
        map(
            np.array_equal,
            decompress_columns(compress_columns(*columns), (np.int64, np.uint8)),
            columns,
        )
    )


def test_multi_stage_shuffle_routes_equal_keys_to_same_shard(spark):
    shards = Shards(7, [np.int64], fan_out=2)

    def partition_batch(batch):
        keys = batch["id"].to_numpy() % 101
        yield shards.parcels(mix64(keys), keys)

    shuffle_blocks = map_batches(
        spark.range(0, 1000, numPartitions=3), partition_batch, SHUFFLE_BLOCK_SCHEMA
    )
    counts = shards.gather(
        shuffle_blocks,
        lambda keys: np.unique(keys, return_counts=True),
        "key bigint, n bigint",
    )
    assert_rows_equal(counts, Counter(i % 101 for i in range(1000)).items())


def test_map_texts_limits_batch_size_without_splitting_long_texts(spark):
    texts = spark.range(0, 4, numPartitions=1).selectExpr(
        "repeat('x', 4000000) AS text"
    )
    batch_stats = map_texts(
        texts,
        lambda batch: [[len(batch)], [len(batch["text"][0].as_py())]],
        "n int, size int",
    )
    assert_rows_equal(batch_stats, [(1, 4_000_000)] * 4)


def test_connected_components_handles_long_chain_and_large_star_across_tasks(spark):
    chain = random.Random(1).sample(range(-40, 40), 80)
    edges = [
        *zip(chain, chain[1:]),
        *((1100, leaf) for leaf in range(1000, 1100)),
        (5000, 5000),
    ]
    with configured(spark, {ENTRIES_PER_TASK_KEY: 70}):
        components = connected_components(make_df(spark, "a bigint, b bigint", edges))
    assert_rows_equal(
        components,
        [
            *((node, -40) for node in range(-39, 40)),
            *((node, 1000) for node in range(1001, 1101)),
        ],
    )


def test_deduplicate_by_id_keeps_row_with_max_text(spark):
    rows = [
        (1, "a", 9),
        (1, "b", 1),
        (1, "b", 2),
        (1, None, 9),
        (2, None, 0),
        (None, "c", 0),
    ]
    assert_rows_equal(
        deduplicate_by_id(make_df(spark, "doc_id bigint, text string, row int", rows)),
        [(1, "b", 2), (2, None, 0)],
    )


@pytest.mark.parametrize(
    ("limit", "bypasses_shuffle"), [(2**20, False), (4000, True), (0, False)]
)
def test_join_by_doc_id_is_correct_at_any_broadcast_limit(
    spark, limit, bypasses_shuffle
):
    docs = make_df(
        spark, "doc_id bigint, mask string", [(doc_id, "extra") for doc_id in IDS]
    )
    findings_by_id = dict.fromkeys([*NAMED_IDS, 999], "x" * 500)
    findings = make_df(spark, "doc_id bigint, finding string", findings_by_id.items())
    with configured(spark, {MAX_BROADCAST_BYTES_KEY: limit}):
        inner_joined = join_by_doc_id(docs, findings)
        left_joined = join_by_doc_id(docs, findings, how="left")
    assert_rows_equal(
        inner_joined,
        [(doc_id, "extra", findings_by_id[doc_id]) for doc_id in NAMED_IDS],
    )
    assert_rows_equal(
        left_joined, [(doc_id, "extra", findings_by_id.get(doc_id)) for doc_id in IDS]
    )
    assert ("Union" in get_physical_plan(left_joined)) == bypasses_shuffle


def test_join_by_doc_id_supports_string_ids(spark):
    docs = make_df(spark, "doc_id string", [("a",), ("b",), ("7",), ("07",)])
    findings_by_id = dict.fromkeys(["a", "7"], "x" * 1000)
    with configured(spark, {MAX_BROADCAST_BYTES_KEY: 4000}):
        joined = join_by_doc_id(
            docs,
            make_df(spark, "doc_id string, finding string", findings_by_id.items()),
            how="left",
        )
    assert_rows_equal(joined, [*findings_by_id.items(), ("b", None), ("07", None)])


@pytest.mark.parametrize("limit", [2**20, 0])
def test_exclude_documents_removes_only_rejected_ids(spark, limit):
    docs = make_df(
        spark, "block string, doc_id bigint", [("extra", doc_id) for doc_id in IDS * 2]
    )
    rejected = make_df(
        spark, "doc_id bigint", [(doc_id,) for doc_id in [*NAMED_IDS, 0, 999, None]]
    )
    with configured(spark, {MAX_BROADCAST_BYTES_KEY: limit}):
        assert_rows_equal(
            exclude_documents(docs, rejected),
            [("extra", doc_id) for doc_id in IDS * 2 if doc_id not in NAMED_IDS],
        )
