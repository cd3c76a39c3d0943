"""Sentence patterns for licence notices, and rules that map sentence sequences to licences."""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")


class LicenseRule(NamedTuple):
    """A rule that identifies a licence by an ordered sequence of sentence identifiers."""

    license: str
    category: str
    sentences: tuple[str, ...]


# The grant phrase that precedes a licence name.
_GRANT_PATTERN = (
    "(?:(?:licensed|released|distributed|published|available|provided|modify it) under (?:the terms of )?(?:the |a )?"
    "|subject to the terms of the |spdx license identifier )"
)

# Licences detected by name: (SPDX identifier, category, pattern for the normalised name).
# A name that is a prefix of another must be listed after it.
_NAMED_LICENSES = (
    ("MIT", "permissive", "mit"),
    ("ISC", "permissive", "isc"),
    ("Apache-2.0", "permissive", "apache (?:software )?(?:license )?(?:version )?2"),
    ("BSD-3-Clause", "permissive", "bsd 3 clause|(?:3 clause|new|modified) bsd"),
    ("BSD-2-Clause", "permissive", "bsd 2 clause|(?:2 clause|simplified) bsd"),
    ("BSL-1.0", "permissive", "boost software license|bsl 1 0"),
    ("Zlib", "permissive", "zlib"),
    ("MPL-2.0", "copyleft", "(?:mozilla public license|mpl) (?:version )?2"),
    ("EPL-2.0", "copyleft", "(?:eclipse public license|epl) (?:version )?2"),
    ("Unlicense", "public_domain", "unlicense"),
    ("CC0-1.0", "public_domain", "cc 0|creative commons zero"),
)
# GNU licences: (short name, full name pattern, versions).
_GNU_LICENSES = (
    ("AGPL", "affero general public license", ("3.0",)),
    ("LGPL", "(?:lesser|library) general public license", ("2.1", "2.0", "3.0")),
    ("GPL", "general public license", ("2.0", "3.0")),
)
# Creative Commons conditions, their combinations and the licence versions.
_CC_CONDITIONS = {
    "BY": "by|attribution",
    "NC": "nc|non ?commercial",
    "ND": "nd|no ?deriv[a-z]*",
    "SA": "sa|share ?alike",
}
_CC_LICENSES = (
    ("BY-NC-ND", "restricted"),
    ("BY-NC-SA", "restricted"),
    ("BY-NC", "restricted"),
    ("BY-ND", "restricted"),
    ("BY-SA", "copyleft"),
    ("BY", "permissive"),
)
_CC_VERSIONS = ("2.5", "2.0", "3.0", "4.0")

# Opening phrases of standard clauses, for licences detected by their text.
_CLAUSE_PATTERNS = {
    "mit_permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "the above copyright notice and this permission notice shall be included in all copies",
    "isc_permission": "permission to use copy modify and (?:or )?distribute this software for any purpose with or",
    "as_is": "(?:the|this) software is provided (?:by (?:[^ ]+ ){1,12}?)?as is",
    "bsd_permission": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd_endorsement": "(?:neither the names?|the names?) of (?:[^ ]+ ){1,20}?be used to endorse or promote products",
    "unlicense_dedication": "this is free and unencumbered software released into the public domain",
    "public_domain": "(?:dedicated to|released into|placed in|work is in) the public domain",
    "rights_reserved": "all rights reserved",
}
_BSD_CLAUSES = ("bsd_permission", "bsd_source", "bsd_binary")
_CLAUSE_RULES = (
    LicenseRule("MIT", "permissive", ("mit_permission", "mit_notice")),
    LicenseRule("MIT-0", "permissive", ("mit_permission", "as_is")),
    LicenseRule("ISC", "permissive", ("isc_permission", "as_is")),
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        (*_BSD_CLAUSES, "bsd_advertising", "bsd_endorsement"),
    ),
    LicenseRule("BSD-3-Clause", "permissive", (*_BSD_CLAUSES, "bsd_endorsement")),
    LicenseRule("BSD-2-Clause", "permissive", _BSD_CLAUSES),
    LicenseRule("Unlicense", "public_domain", ("unlicense_dedication",)),
    LicenseRule("LicenseRef-public-domain", "public_domain", ("public_domain",)),
)


def _version(version: str) -> str:
    return "(?:version )?" + version.removesuffix(".0").replace(".", " ")


def _build_license_name_patterns() -> list[tuple[str, str, str]]:
    name_patterns = list(_NAMED_LICENSES)
    for short_name, full_name, versions in _GNU_LICENSES:
        pattern = f"(?:gnu )?(?:{full_name}|{short_name.lower()})"
        publisher = "(?: as published by the free software foundation(?: either)?)?"
        name_patterns += [
            (
                f"{short_name}-{version}",
                "copyleft",
                f"{pattern}{publisher} {_version(version)}",
            )
            for version in versions
        ]
        name_patterns.append((f"LicenseRef-{short_name}", "copyleft", pattern))
    for conditions, category in _CC_LICENSES:
        pattern = " ".join(
            [
                "(?:cc|creative commons)",
                *(
                    f"(?:{_CC_CONDITIONS[condition]})"
                    for condition in conditions.split("-")
                ),
            ]
        )
        name_patterns += [
            (f"CC-{conditions}-{version}", category, f"{pattern} {_version(version)}")
            for version in _CC_VERSIONS
        ]
        name_patterns.append((f"LicenseRef-CC-{conditions}", category, pattern))
    return name_patterns


def _rules() -> tuple[LicenseRule, ...]:
    grant_rules = [
        *_CLAUSE_RULES,
        *(
            LicenseRule(name, category, (f"under_{name}",))
            for name, category, _ in _build_license_name_patterns()
        ),
    ]
    # Many open licences begin with "All rights reserved", which must not mark them as proprietary.
    prefixed_rules = [
        rule._replace(sentences=("rights_reserved", *rule.sentences))
        for rule in grant_rules
    ]
    return (
        *grant_rules,
        *prefixed_rules,
        LicenseRule(
            "LicenseRef-all-rights-reserved", "proprietary", ("rights_reserved",)
        ),
    )


# Sentence identifier -> pattern to search for in a normalised sentence. Earlier patterns take precedence.
SENTENCE_PATTERNS = _CLAUSE_PATTERNS | {
    f"under_{name}": f"{_GRANT_PATTERN}(?:{pattern})"
    for name, _, pattern in _build_license_name_patterns()
}
RULES = _rules()
# Prefilter: every known sentence contains at least one of these keywords.
KEYWORDS = (
    r"under|spdx|terms|permission|software|redistribution|endorse|domain|reserved"
)
