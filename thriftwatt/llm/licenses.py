"""Sentence-based licence notice detection.

Text is split into sentences, and each is normalised and matched against known licence sentence patterns.
The resulting identifiers are then matched against rules that list each licence's sentences in order.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thriftwatt.llm.license_rules import (
    CATEGORIES,
    KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)
from thriftwatt.llm.tasks import Columns, map_texts

_NOTICE_SCHEMA = "struct<license:string,category:string,sentences:array<string>,start:bigint,end:bigint>"
# A single line break is not a sentence boundary, since notices are wrapped. Nor is the period in `v. 2.0` or `Inc.`.
_SENTENCE_END_PATTERN = re.compile(
    r"[.!?](?<!\bv\.)(?<!\bInc\.)(?<!\bLtd\.)[\"')]*\s+|\n[^\w\n]*\n"
)
_WORD_PATTERN = re.compile(r"[^\W\d_]+|\d+")
_CANONICAL_SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "v": "version",
    "ver": "version",
} | {f"{name}v": name for name in ("gpl", "lgpl", "agpl")}
_NEGATION_PATTERN = re.compile(r"\b(?:not|never|no longer|isn t) (?:be |been )?$")


class Notice(NamedTuple):
    """A detected licence notice, with its matched sentence identifiers and character offsets."""

    license: str
    category: str
    sentences: tuple[str, ...]
    start: int
    end: int


class _SentenceMatch(NamedTuple):
    identifier: str
    number: int
    start: int
    end: int


class LicenseScanner:
    """Detects licences using the patterns in `sentences` and the `rules` that combine them.

    Only sentences that match `keywords` are checked. Up to `max_gap` unrecognised sentences, such as
    clause numbers, may appear between consecutive sentences of a rule.
    """

    def __init__(
        self,
        sentences: Mapping[str, str] = SENTENCE_PATTERNS,
        rules: Sequence[LicenseRule] = RULES,
        keywords: str = KEYWORDS,
        max_gap: int = 2,
    ):
        self.keywords = re.compile(keywords, re.IGNORECASE)
        self._max_gap = max_gap
        self._identifiers = list(sentences)
        self._sentences = re.compile(
            rf"\b(?:{'|'.join(f'({pattern})' for pattern in sentences.values())})\b"
        )
        self._rules = {rule.sentences: rule for rule in rules}
        self._longest = max(map(len, self._rules), default=0)

    def notices(self, text: str) -> list[Notice]:
        """Return the notices in `text` in order. At each position, the longest matching rule consumes its sentences."""
        matches = list(self._known_sentences(text))
        notices = []
        position = 0
        while position < len(matches):
            window = matches[position : position + self._longest]
            while window and not (rule := self._rule_for(window)):
                window.pop()
            if window:
                notices.append(Notice(*rule, window[0].start, window[-1].end))
            position += len(window) or 1
        return notices

    def _rule_for(self, matches: list[_SentenceMatch]) -> LicenseRule | None:
        within_max_gap = all(
            current.number - previous.number <= self._max_gap + 1
            for previous, current in zip(matches, matches[1:])
        )
        return (
            self._rules.get(tuple(sentence.identifier for sentence in matches))
            if within_max_gap
            else None
        )

    def _known_sentences(self, text: str) -> Iterator[_SentenceMatch]:
        boundaries = [
            0,
            *(delimiter.end() for delimiter in _SENTENCE_END_PATTERN.finditer(text)),
            len(text),
        ]
        for index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            if self.keywords.search(text, start, end):
                sentence = normalise_sentence(text[start:end])
                for match in self._sentences.finditer(sentence):
                    if not _NEGATION_PATTERN.search(
                        sentence, max(match.start() - 20, 0), match.start()
                    ):
                        yield _SentenceMatch(
                            self._identifiers[match.lastindex - 1], index, start, end
                        )


def normalise_sentence(sentence: str) -> str:
    """Lowercase `sentence`, standardise spellings, and strip punctuation, comment markers and line breaks."""
    return " ".join(
        _CANONICAL_SPELLINGS.get(word, word)
        for word in _WORD_PATTERN.findall(sentence.lower())
    )


def scan_licenses(docs: DataFrame, scanner: LicenseScanner | None = None) -> DataFrame:
    """Return each row's doc_id, licenses (distinct and sorted), most restrictive category and all `Notice`s.

    Text that is null, empty or has no known licence yields empty arrays and a null category. Duplicate
    rows and null ids are preserved, other columns are ignored, and empty input gives empty output.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        F.make_valid_utf8(F.col("text").cast("string")).alias("text"),
    )
    scanned = map_texts(
        texts,
        partial(_scan, scanner or LicenseScanner()),
        f"doc_id bigint, notices array<{_NOTICE_SCHEMA}>",
    )
    strictest_category = F.try_element_at(
        F.array_intersect(F.lit(list(CATEGORIES)), "notices.category"), F.lit(-1)
    )
    licenses = F.array_sort(F.array_distinct("notices.license"))
    return scanned.select(
        "doc_id",
        licenses.alias("licenses"),
        strictest_category.alias("category"),
        "notices",
    )


def _scan(scanner: LicenseScanner, batch: pa.RecordBatch) -> Columns:
    keyword_mask = pc.match_substring_regex(
        batch["text"], scanner.keywords.pattern, ignore_case=True
    ).to_pylist()
    notices = [
        scanner.notices(text.as_py()) if has_keyword else []
        for text, has_keyword in zip(batch["text"], keyword_mask)
    ]
    return batch["doc_id"], notices
