"""Tests for line deduplication, checked against brute-force edit distance over all pairs of lines."""

import random
import re
from functools import cache
from os.path import commonprefix

import pytest

from tests.llm.support import (
    LARGE_SCALE_CONF,
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    corpus,
    add_duplicates_and_null_ids,
)
from tests.support import assert_rows_equal, configured, get_physical_plan
from thriftwatt.llm.line_dedup import find_duplicate_lines, remove_duplicate_lines


@cache
def within(one, other, n_edits):
    prefix_length = len(commonprefix([one, other]))
    one = one[prefix_length:]
    other = other[prefix_length:]
    edits = ((one[1:], other), (one, other[1:]), (one[1:], other[1:]))
    return (
        one == other
        or n_edits > 0
        and any(within(*edited, n_edits - 1) for edited in edits)
    )


def brute_force_duplicates(texts, max_edits, min_chars):
    seen, duplicates = {}, []
    for doc_id, text in enumerate(texts):
        for line_no, line in enumerate((text or "").split("\n")):
            if line in seen:
                duplicates.append((doc_id, line_no, *seen[line], 0))
            elif line.encode().strip():
                near_matches = [
                    prev
                    for prev in seen
                    if min(len(prev), len(line)) >= min_chars
                    and within(prev, line, max_edits)
                ]
                if near_matches:
                    duplicates.append(
                        (
                            doc_id,
                            line_no,
                            *seen[near_matches[0]],
                            1 if within(near_matches[0], line, 1) else 2,
                        )
                    )
                seen[line] = doc_id, line_no
    return duplicates


def make_edited_texts(lengths):
    """Generate texts by randomly editing base lines of the given `lengths`, drawn from two letters and an emoji."""
    rng = random.Random(1)
    originals = [rng.choices("ab🔌", k=length) for length in lengths]

    def make_edited_line():
        chars = list(rng.choice(originals))
        for _ in range(rng.choice((0, 1, 1, 2, 3))):
            pos = rng.choice(
                (0, len(chars), len(chars) // 2, rng.randint(0, len(chars)))
            )
            chars[pos : pos + rng.randint(0, 1)] = rng.choices(
                "abé", k=rng.randint(0, 1)
            )
        return "".join(chars)

    return [
        "\n".join(make_edited_line() for _ in range(6)) for _ in range(60)
    ] + EDGE_CASE_TEXTS * 2


@pytest.mark.parametrize(
    ("max_edits", "lengths", "settings"),
    [
        (0, [5, 40], {}),
        (1, [1, 3, 4, 15, 16, 17, 33, 127, 128, 129, 1100], {}),
        (1, [4, 40], LARGE_SCALE_CONF),
        (2, [4, 9, 24], {}),
    ],
)
def test_duplicate_lines_match_brute_force(spark, max_edits, lengths, settings):
    texts = make_edited_texts(lengths)
    with configured(spark, settings):
        duplicates = find_duplicate_lines(
            corpus(spark, texts), max_edits=max_edits, min_near_chars=3
        )
        assert_rows_equal(duplicates, brute_force_duplicates(texts, max_edits, 3))


def test_dedup_preserves_first_occurrences_blank_lines_and_extra_columns(spark):
    notice = "This site uses cookies, version 1"
    long_line = "".join(random.Random(2).choices("abc", k=60_000))
    expected_by_input = {
        f"{notice}\n\nYes.\n{long_line}\n{notice}": f"{notice}\n\nYes.\n{long_line}",
        f"Yet.\n\n{notice[:-1]}2\n{long_line[:777]}{long_line[778:]}\nYes.\n": "Yet.\n\n",
        notice: "",
        "": "",
        None: None,
    }
    cleaned = remove_duplicate_lines(
        add_duplicates_and_null_ids(corpus(spark, expected_by_input))
    )
    assert len(cleaned.columns) == len(CONFLICTING_COLUMNS) + 3
    assert not re.search("Python|InArrow|InPandas", get_physical_plan(cleaned))
    expected = zip(
        range(5),
        expected_by_input.values(),
        [5, 6, 1, 1, 0],
        [1, 3, 1, 0, 0],
        ["extra"] * 5,
    )
    assert_rows_equal(
        cleaned.select("doc_id", "text", "n_lines", "n_removed_lines", "lines"),
        expected,
    )
