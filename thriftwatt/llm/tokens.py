"""Tokenize documents and split the token IDs into pieces that fit a training sequence."""

import json
import re
import unicodedata
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from thriftwatt.errors import require_positive
from thriftwatt.llm.corpus import select_texts_by_id
from thriftwatt.llm.tasks import Columns, map_texts

_TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
# The byte-level pre-tokenizer's split pattern, and the bytes that map to themselves in its vocabulary.
_PRETOKENIZE_PATTERN = (
    r"""(?:'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
]
_LONG_RUN_THRESHOLD = 2000


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, *, max_tokens: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and split the result only if it exceeds `max_tokens`.

    Returns doc_id, piece (zero-based index), start (token offset within the document), length and ids
    (little-endian uint32). Every piece after a document's first has exactly `max_tokens` tokens. A null or
    empty text produces one piece containing only `end_id`. Document IDs are handled as in
    `corpus.deduplicate_by_id`; other columns are ignored.

    `tokenizer_file` is a `tokenizers` JSON file and only needs to exist on the driver.
    """
    require_positive(max_tokens=max_tokens)
    encoder = docs.sparkSession.sparkContext.broadcast(
        Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    )
    return map_texts(
        select_texts_by_id(docs),
        partial(_pieces, encoder, max_tokens, end_id),
        _PIECES_SCHEMA,
    )


class Encoder:
    """Encode text using a `tokenizers` definition, without adding special tokens.

    Plain byte-level BPE models use `tiktoken`, which applies the same merges several times faster. Encoding
    falls back to `tokenizers` for other models and for texts on which the two backends might disagree.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._ranks = _build_merge_ranks(definition)
        self._added = [
            token["content"] for token in json.loads(definition)["added_tokens"]
        ]
        # The backends may use different Unicode versions and disagree on which newer characters are letters.
        # Emoji are safe because they are never letters.
        stable_chars = "".join(
            chr(code)
            for code in range(0x10000)
            if unicodedata.ucd_3_2_0.category(chr(code)) != "Cn"
        )
        self._recent = re.compile(f"[^{re.escape(stable_chars)}\U0001f300-\U0001faff]")

    def encode(self, text: str) -> bytes:
        """Return the token IDs of `text` as little-endian unsigned 32-bit integers."""
        if self._ranks and self._is_ordinary(text):
            return (
                self._fast.encode_to_numpy(text, disallowed_special=())
                .astype(_TOKEN_ID_DTYPE, copy=False)
                .tobytes()
            )
        return np.array(
            self._own.encode(text, add_special_tokens=False).ids, _TOKEN_ID_DTYPE
        ).tobytes()

    def _is_ordinary(self, text: str) -> bool:
        """Check that `text` has no added tokens, newer Unicode characters, or runs too long for `tiktoken`."""
        chunks = (
            text[start : start + _LONG_RUN_THRESHOLD]
            for start in range(0, len(text) - _LONG_RUN_THRESHOLD, _LONG_RUN_THRESHOLD)
        )
        return (
            not any(token in text for token in self._added)
            and (text.isascii() or not self._recent.search(text))
            and all(" " in chunk and not chunk.isspace() for chunk in chunks)
        )

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        # This placeholder is never emitted. With no special tokens, tiktoken checks for one at every character.
        placeholder_tokens = {"<|unused|>": max(self._ranks.values()) + 1}
        return tiktoken.Encoding(
            "corpus",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens=placeholder_tokens,
        )

    @cached_property
    def _own(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _build_merge_ranks(definition: str) -> dict[bytes, int] | None:
    """Build `tiktoken` merge ranks (token bytes to ID), or return None if the tokenizer is incompatible.

    `tiktoken` merges the adjacent pair with the lowest resulting ID first. That matches the BPE merge list
    if IDs increase in merge order and every merged token's bytes encode back to that single token.
    """
    tokenizer = Tokenizer.from_str(definition)
    config = json.loads(tokenizer.to_str())
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_bpe = (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and (pre_tokenizer["use_regex"], pre_tokenizer["add_prefix_space"])
        == (True, False)
        and not any(
            model[option]
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
    )
    if not is_plain_bpe:
        return None
    non_printable_bytes = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
        chr(256 + n): byte for n, byte in enumerate(non_printable_bytes)
    }
    merged_tokens = ["".join(pair) for pair in model["merges"]]
    vocab = model["vocab"]
    ids_in_merge_order = all(
        vocab[token] < vocab[next_token]
        for token, next_token in zip(merged_tokens, merged_tokens[1:])
    )
    if (
        ids_in_merge_order
        and char_to_byte.keys() <= vocab.keys()
        and all(len(tokenizer.model.tokenize(token)) == 1 for token in merged_tokens)
    ):
        return {
            bytes(map(char_to_byte.__getitem__, token)): vocab[token]
            for token in [*char_to_byte, *merged_tokens]
        }
    return None


def _pieces(
    encoder: Broadcast, max_tokens: int, end_id: int, batch: pa.RecordBatch
) -> Columns:
    end_token_bytes = np.array([end_id], _TOKEN_ID_DTYPE).tobytes()
    rows = []
    for doc_id, text in zip(
        batch["doc_id"].to_pylist(), batch["text"].fill_null("").to_pylist()
    ):
        packed_ids = encoder.value.encode(text) + end_token_bytes
        n_tokens = len(packed_ids) // _TOKEN_ID_DTYPE.itemsize
        start = 0
        for piece_index, end in enumerate(
            range((n_tokens - 1) % max_tokens + 1, n_tokens + 1, max_tokens)
        ):
            rows.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    packed_ids[
                        start
                        * _TOKEN_ID_DTYPE.itemsize : end
                        * _TOKEN_ID_DTYPE.itemsize
                    ],
                )
            )
            start = end
    return list(zip(*rows))
