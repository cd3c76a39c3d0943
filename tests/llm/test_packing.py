"""Tests for tokenization against the reference tokenizer, and for packing plans against best-fit decreasing."""

import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    load_sample_texts,
    add_duplicates_and_null_ids,
)
from tests.support import make_df
from thriftwatt.errors import SettingError
from thriftwatt.llm.packing import pack_pieces, plan_slots, training_sequences
from thriftwatt.llm.queries import get_default_tokenizer_path, packed_sequences
from thriftwatt.llm.tokens import Encoder, tokenize_into_pieces


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_default_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def best_fit_loads(lengths, max_tokens):
    loads = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            i for i, load in enumerate(loads) if load + length <= max_tokens
        ]
        if candidate_bins:
            loads[max(candidate_bins, key=loads.__getitem__)] += length
        else:
            loads.append(length)
    return sorted(loads)


def check_contiguous_loads(slots):
    """Assert that `(sequence, offset, length)` slots are contiguous from 0 and return the sorted per-sequence token counts."""
    loads = defaultdict(int)
    for sequence, offset, length in sorted(slots):
        assert offset == loads[sequence]
        loads[sequence] += length
    return sorted(loads.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer_json = (
        Path(get_default_tokenizer_path()).with_name(name).read_text(encoding="utf-8")
    )
    rng = random.Random(1)
    fragments = [*"   \n\t \x1c　a'é🔌.Ġ", "the", "'s", "12", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3000)]
    texts += [
        " " * 100_000,
        "ab" * 50_000,
        *(f"{chr(code)}'s 1{chr(code)} " for code in range(0, 0xD800, 7)),
    ]
    tokenizer = Tokenizer.from_str(tokenizer_json)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        np.frombuffer(ids, "<u4").tolist()
        for ids in map(Encoder(tokenizer_json).encode, texts)
    ] == expected


@settings(deadline=None)
@given(st.lists(st.integers(1, 24), max_size=80))
def test_plan_from_length_histogram_matches_best_fit_decreasing(lengths):
    plan = plan_slots(Counter(lengths), 24)
    slots = [
        (
            run.first_sequence + sequence,
            run.first_offset + slot_index * run.length,
            run.length,
        )
        for run in plan
        for sequence, slot_index in (
            divmod(rank, run.per_sequence) for rank in range(run.n_pieces)
        )
    ]
    assert check_contiguous_loads(slots) == best_fit_loads(lengths, 24)


def test_plan_stays_small_for_trillions_of_pieces():
    rng = random.Random(2)
    assert (
        len(
            plan_slots(
                {length: rng.randrange(10**10) for length in range(1, 2049)}, 2048
            )
        )
        < 20_000
    )


def test_documents_round_trip_through_packed_sequences(spark, ids_of):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 15,
        " a" * 16,
        " a" * 31,
        "long text " * 300,
        *["a common length"] * 60,
    ]
    pieces = tokenize_into_pieces(
        add_duplicates_and_null_ids(corpus(spark, texts)),
        get_default_tokenizer_path(),
        max_tokens=16,
    )
    packed = pack_pieces(
        pieces.selectExpr("*", "'stale' AS offset", "'kept' AS rank"), max_tokens=16
    )
    sequences = {
        sequence_id: np.frombuffer(ids, "<u4").tolist()
        for sequence_id, ids, *_ in training_sequences(packed).collect()
    }
    restored = defaultdict(list)
    for row in sorted(packed.collect()):
        assert (
            row.start == len(restored[row.doc_id])
            and (row.piece == 0 or row.length == 16)
            and row.rank == "kept"
        )
        restored[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert restored == {doc_id: ids_of(text) for doc_id, text in enumerate(texts)}


def test_query_preserves_all_tokens_and_matches_best_fit_decreasing(
    spark, small_tables, ids_of
):
    rows = packed_sequences(spark, small_tables).collect()
    token_ids = {
        doc_id: np.array(ids_of(text), "<u4")
        for doc_id, text in load_sample_texts(small_tables).items()
    }
    assert sum(row.length for row in rows) == sum(map(len, token_ids.values()))
    assert all(
        row.ids_crc32
        == zlib.crc32(token_ids[row.doc_id][row.start : row.start + row.length])
        for row in rows
    )
    slots = [(row.sequence_id, row.offset, row.length) for row in rows]
    assert check_contiguous_loads(slots) == best_fit_loads(
        [row.length for row in rows], 2048
    )


def test_rejects_pieces_with_invalid_length(spark):
    pieces = make_df(
        spark,
        "doc_id bigint, piece int, length bigint",
        [(1, 0, 9), (2, 0, None), (3, 0, 0), (4, 0, 8)],
    )
    with pytest.raises(SettingError, match="3 pieces"):
        pack_pieces(pieces, max_tokens=8)
