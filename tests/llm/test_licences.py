"""Test licence detection on standard notices. The copyright holders and surrounding texts are synthetic."""

import pytest

from martwright.llm import queries
from martwright.llm.licence_rules import RULES, SENTENCE_PATTERNS
from martwright.llm.licences import scan_licences
from tests.llm.support import (
    collect_by_id,
    documents,
    make_messy_documents,
    generate_text,
    uses_python_workers,
    read_shared_column,
)
from tests.support import get_shared_tables_dir

BSD_PREAMBLE = """/* Copyright (c) 2001 Example Ltd. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above copyright\n *    notice and this list.\n"
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ENDORSEMENT_CLAUSE = " * 3. Neither name may be used to endorse or promote products\n *    derived from this software.\n"
BSD_DISCLAIMER = ' *\n * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS". */'
MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software, subject to the following conditions:

"""
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all\ncopies of the Software.\n"
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
GNU_NOTICE = """# This library is free software; you can redistribute it and/or modify it
# under the terms of the GNU Lesser General Public License as published by the Free
# Software Foundation; either version 2.1 of the License, or (at your option) any later version."""

CASES = [
    (
        BSD_PREAMBLE + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE + BSD_DISCLAIMER,
        ["All-Rights-Reserved", "BSD-2-Clause"],
        "permissive",
    ),
    (
        BSD_PREAMBLE
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + BSD_ENDORSEMENT_CLAUSE
        + BSD_DISCLAIMER,
        ["All-Rights-Reserved", "BSD-3-Clause"],
        "permissive",
    ),
    (
        BSD_PREAMBLE + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE + BSD_DISCLAIMER,
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    (MIT_GRANT + MIT_NOTICE + WARRANTY_DISCLAIMER, ["MIT"], "permissive"),
    (MIT_GRANT + WARRANTY_DISCLAIMER, ["MIT-0"], "permissive"),
    (MIT_GRANT, [], "none"),
    (GNU_NOTICE, ["LGPL-2.1-or-later"], "copyleft"),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0"],
        "copyleft",
    ),
    ("Distributed under GPLv2+", ["GPL-2.0-or-later"], "copyleft"),
    (
        'Licensed under the Apache License, Version 2.0 (the "License");',
        ["Apache-2.0"],
        "permissive",
    ),
    ("// SPDX-License-Identifier: MIT\nint main() {}", ["MIT"], "permissive"),
    ("SPDX-License-Identifier: AGPL-3.0-only", ["AGPL-3.0"], "copyleft"),
    (
        "This form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If not...",
        ["MPL-2.0"],
        "copyleft",
    ),
    (
        "Licensed under CC BY-NC 4.0. RELEASED UNDER THE MIT LICENCE!",
        ["CC-BY-NC-4.0", "MIT"],
        "non_commercial",
    ),
    (
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
        ["CC-BY-SA"],
        "copyleft",
    ),
    ("This file is in the public domain. " * 3, ["Public-Domain"], "public_domain"),
    ("Licensed under the Example Ltd terms.", ["Unrecognised"], "unrecognised"),
    ("This is not licensed under the MIT License.", [], "none"),
    (
        "A driving licence is provided by the state. The MIT License is short. Mit Apache helicopters.",
        [],
        "none",
    ),
    (
        f"{generate_text(1, 40_000)} under {generate_text(2, 40_000)}\nReleased under the MIT License.",
        ["MIT"],
        "permissive",
    ),
    ("", [], "none"),
    (None, [], "none"),
]


@pytest.fixture(scope="module")
def scanned(spark):
    return collect_by_id(
        scan_licences(
            make_messy_documents(
                spark, {doc_id: case[0] for doc_id, case in enumerate(CASES)}
            )
        )
    )


@pytest.mark.parametrize("number", range(len(CASES)))
def test_detects_licences_and_category(scanned, number):
    _, licences, category = CASES[number]
    assert scanned[number][2:] == (licences, bool(licences), category) and len(
        scanned
    ) == len(CASES)


def test_rules_reference_known_sentence_patterns():
    assert {sentence for rule in RULES for sentence in rule.sentences} == set(
        SENTENCE_PATTERNS
    ) - {"denial"}


def test_empty_input_returns_no_rows(spark):
    assert scan_licences(documents(spark, {})).isEmpty()


def test_scans_shared_corpus_without_python_workers(spark):
    markers = {
        "MIT": "MIT L",
        "Apache-2.0": "Apache",
        "GPL-3.0": "GNU Gen",
        "CC-BY-NC-4.0": "BY-NC 4",
    }
    result_df = queries.licence_scan(spark, get_shared_tables_dir("sf0.01"))
    rows_by_id = collect_by_id(result_df)
    for doc_id, text in read_shared_column("sf0.01", "documents", "text").items():
        assert set(rows_by_id[doc_id].licences) & set(markers) == {
            name for name, marker in markers.items() if marker in text
        }
    assert not uses_python_workers(result_df)


def test_keyword_prefilter_does_not_change_results(spark):
    verbs = "licensed released distributed published provided available covered governed subject".split()
    grants = [
        f"It is {verb} {preposition} CC BY-NC 4.0."
        for verb in (*verbs, "modify\nit")
        for preposition in ("under", "by", "to")
    ]
    texts = [
        *grants,
        "This file is subject to the MPL 2.0.",
        f"{MIT_GRANT}It is available. So is this. {MIT_NOTICE}",
    ]
    docs_df = documents(spark, dict(enumerate([*texts, *(case[0] for case in CASES)])))
    rows_by_id = collect_by_id(scan_licences(docs_df))
    assert rows_by_id == collect_by_id(scan_licences(docs_df, cues=[""]))
    expected = [["CC-BY-NC-4.0"]] * len(grants) + [["MPL-2.0"], ["MIT"]]
    assert [rows_by_id[doc_id].licences for doc_id in range(len(texts))] == expected
