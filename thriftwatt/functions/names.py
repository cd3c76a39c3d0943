"""Helpers for quoting identifiers and sanitizing free-text labels."""

import hashlib
import re
import unicodedata
from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hangul syllables decompose into three letters, except every 28th, which has two.
_HANGUL_SYLLABLES = range(0xAC00, 0xD7A4)


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains spaces, dots or backticks."""
    return F.col(quote_identifier(name))


def quote_identifier(name: str) -> str:
    """Quote `name` as a single Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def safe_name(label: str) -> str:
    """Apply the `safe_identifier` rules to a Python string, such as a segment used in a view name."""
    name = re.sub("[^a-z0-9]", "_", _fold_case_and_accents(label))
    return re.sub("^(?![a-z])", "t_", name)


def to_folder_name(label: str) -> str:
    """Build a readable, filesystem-safe name for `label`, with a hash suffix to avoid collisions."""
    return f"{safe_name(label):.60}-{hashlib.sha256(label.encode()).hexdigest():.12}"


def safe_identifier(label: Column) -> Column:
    """Sanitize a label for use as a view name: `Île de Sérane` becomes `ile_de_serane`.

    Strips accents, lowercases letters, replaces each remaining character outside a-z and 0-9 with
    `_`, and adds a `t_` prefix if the result does not start with a letter.
    """
    two_letter_syllables = "".join(map(chr, _HANGUL_SYLLABLES[::28]))
    syllable_pattern = f"[{chr(_HANGUL_SYLLABLES[0])}-{chr(_HANGUL_SYLLABLES[-1])}]"
    expanded = F.regexp_replace(
        label, f"(?={syllable_pattern})[{two_letter_syllables}]", "__"
    )
    expanded = F.regexp_replace(expanded, syllable_pattern, "___")
    name = F.regexp_replace(
        _fold_to_ascii(F.regexp_replace(expanded, r"\p{M}", "")), "[^a-z0-9]", "_"
    )
    return F.regexp_replace(name, "^(?![a-z])", "t_")


def folded(label: Column) -> Column:
    """Normalize a label by lowercasing it and removing accents, spaces and punctuation."""
    return F.regexp_replace(_fold_to_ascii(label), "[^a-z0-9]", "")


def map_label(label: Column, mapping: Mapping[str, str]) -> Column:
    """Look up `label` in `mapping`, returning null if there is no exact match."""
    lookup = F.map_from_arrays(
        F.lit(list(mapping)), F.lit(list(mapping.values()))
    ).cast("map<string,string>")
    return F.try_element_at(lookup, label)


def _fold_case_and_accents(text: str) -> str:
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(
        c for c in decomposed if not unicodedata.category(c).startswith("M")
    ).lower()


def _fold_to_ascii(text: Column) -> Column:
    """Replace uppercase and accented forms of a-z with their lowercase ASCII equivalents."""
    folding_map = _build_ascii_folding_map()
    return F.translate(text, "".join(folding_map), "".join(folding_map.values()))


@cache
def _build_ascii_folding_map() -> dict[str, str]:
    """Build an ASCII folding map from Unicode decompositions, since Spark cannot decompose text.

    The last character that decomposes into a Latin letter is the angstrom sign, U+212B.
    """
    folded_chars = {
        chr(code): _fold_case_and_accents(chr(code)) for code in range(0x212C)
    }
    return {
        c: letter
        for c, letter in folded_chars.items()
        if c != letter and re.fullmatch("[a-z]", letter)
    }
