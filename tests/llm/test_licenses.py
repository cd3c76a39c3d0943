"""Tests for license detection on realistic notices. The copyright holders are fictional."""

import pytest

from tests.llm.support import load_sample_texts, add_conflicting_columns
from tests.support import assert_rows_equal, make_df
from thriftwatt.llm.licenses import LicenseScanner, scan_licenses
from thriftwatt.llm.queries import document_licenses

BSD = [
    " * Copyright (c) 2020 Example Inc. All rights reserved.\n *",
    " * Redistribution and use in source and binary forms, with or without\n"
    " * modification, are permitted provided that the following conditions are met:",
    " * 1. Redistributions of source code must retain the above copyright\n *    notice.",
    " * 2. Redistributions in binary form must reproduce the above copyright notice.",
    " * 3. Neither the name of Example Inc. nor the names of its contributors may be\n"
    " *    used to endorse or promote products.",
]
MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.",
    "The above copyright notice and this permission notice shall be included in all\ncopies of the Software.",
)
SINGLE_LINE_NOTICES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "LicenseRef-all-rights-reserved",
    "// SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL-2.1",
    "This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0.": "MPL-2.0",
    "Available under a Creative Commons Attribution-ShareAlike 3.0 Licence": "CC-BY-SA-3.0",
    "Distributed under GPLv2": "GPL-2.0",
    "Released under CC0.": "CC0-1.0",
}


@pytest.mark.parametrize(
    ("text", "licenses"),
    [
        *(
            (f"no stop before it\n{line}\nnor after", [name])
            for line, name in SINGLE_LINE_NOTICES.items()
        ),
        ("\n".join(BSD), ["BSD-3-Clause"]),
        ("\n".join(BSD[:4]), ["BSD-2-Clause"]),
        (" ".join(MIT), ["MIT"]),
        (" ".join(reversed(MIT)), []),
        (" Then. Some. Other. Things. ".join(MIT), []),
        ("This is not licensed under the MIT License.", []),
        ("She studied at MIT, and drove under a provisional license.", []),
    ],
)
def test_detects_license_only_when_sentences_match_in_order(text, licenses):
    assert [notice.license for notice in LicenseScanner().notices(text)] == licenses


def test_returns_every_row_with_most_restrictive_category(spark):
    filler = "Nothing here. " * 100_000
    notice = "Licensed under CC BY-ND 4.0."
    rows = [
        (1, f"Released under the MIT License. {filler}{notice}"),
        (2, None),
        (2, None),
        (None, ""),
    ]
    scanned = scan_licenses(
        add_conflicting_columns(make_df(spark, "doc_id bigint, text string", rows))
    )
    unlicensed = [(doc_id, [], None, []) for doc_id in (2, 2, None)]
    expected = (1, ["CC-BY-ND-4.0", "MIT"], "restricted", [0, rows[0][1].index(notice)])
    assert_rows_equal(
        scanned.select("doc_id", "licenses", "category", "notices.start"),
        [expected, *unlicensed],
    )


def test_query_finds_expected_licenses_in_sample_data(spark, medium_tables):
    texts = load_sample_texts(medium_tables)
    expected = [
        (
            doc_id,
            sorted(name for line, name in SINGLE_LINE_NOTICES.items() if line in text),
        )
        for doc_id, text in texts.items()
    ]
    assert any(licenses for _, licenses in expected)
    assert_rows_equal(
        document_licenses(spark, medium_tables).select("doc_id", "licenses"), expected
    )
