"""Tests for name sanitization, label normalization and identifier quoting."""

import re
import unicodedata

from tests.support import evaluate_expression, make_df
from thriftwatt.functions.names import (
    folded,
    to_folder_name,
    named,
    safe_identifier,
    safe_name,
)

SAFE_NAMES = {
    "Résidentiels": "residentiels",
    unicodedata.normalize("NFD", "Résidentiels"): "residentiels",
    "Île de France": "ile_de_france",
    "2024 total": "t_2024_total",
    "œuf": "t__uf",
    "a - b ": "a___b_",
    "Zone 🔌": "zone__",
    "İZMİR": "izmir",
    "Nguyễn": "nguyen",
    "_x": "t__x",
    "": "t_",
}

# Use only characters whose category is unchanged since Unicode 3.2, so Python and Java agree on them.
STABLE_UNICODE_CHARACTERS = [
    character
    for character in map(chr, range(1, 0x30000))
    if unicodedata.ucd_3_2_0.category(character)
    == unicodedata.category(character)
    not in ("Cn", "Cs")
]
ALL_SCRIPTS = [
    "".join(STABLE_UNICODE_CHARACTERS[start : start + 40])
    for start in range(0, len(STABLE_UNICODE_CHARACTERS), 40)
]


def test_sanitizes_known_labels(spark):
    assert evaluate_expression(spark, safe_identifier, SAFE_NAMES) == list(
        SAFE_NAMES.values()
    )
    assert {label: safe_name(label) for label in SAFE_NAMES} == SAFE_NAMES


def test_safe_identifier_is_idempotent(spark):
    assert evaluate_expression(spark, safe_identifier, SAFE_NAMES.values()) == list(
        SAFE_NAMES.values()
    )


def test_safe_identifier_matches_unicode_decomposition_in_all_scripts(spark):
    assert evaluate_expression(spark, safe_identifier, ALL_SCRIPTS) == [
        safe_name(label) for label in ALL_SCRIPTS
    ]


def test_label_normalization_matches_unicode_decomposition_in_all_scripts(spark):
    expected = [
        re.sub("[^a-z0-9]", "", unicodedata.normalize("NFD", label).lower())
        for label in ALL_SCRIPTS
    ]
    assert evaluate_expression(spark, folded, ALL_SCRIPTS) == expected


def test_long_labels_are_not_truncated(spark):
    assert evaluate_expression(spark, safe_identifier, ["é" * 50_000, None]) == [
        "e" * 50_000,
        None,
    ]


def test_selects_column_names_with_special_characters(spark):
    names = ["Température (°C)", "a.b", "Lot `n°`.v2", "*"]
    df = make_df(spark, "a int, b int, c int, d int", [(1, 2, 3, 4)]).toDF(*names)
    assert df.select(*map(named, reversed(names))).first() == (4, 3, 2, 1)


def test_labels_with_colliding_safe_names_get_distinct_folders():
    folders = [
        to_folder_name(label)
        for label in ("Haut, Bas", "Haut--Bas", "haut, bas", "../" * 200)
    ]
    assert len(set(folders)) == len(folders)
    assert all(re.fullmatch(r"[a-z0-9_-]{1,80}", folder) for folder in folders)
