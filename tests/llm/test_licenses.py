"""Test license detection by sentence patterns and their order. Copyright holders are fictional."""

import re
from itertools import product
from re import _parser

import pytest
from pyspark.sql.functions import lit

from studiolake.llm.license_rules import (
    KEYWORDS,
    RULES,
    SENTENCES,
    LicenseRule,
    SentencePattern,
)
from studiolake.llm.licenses import scan_licenses
from tests.comparing import collect_rows
from tests.llm.texts import EDGE_CASE_TEXTS

BSD_GRANT = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = (
    " * 1. Redistributions of source code must retain the above copyright notice.\n"
)
BSD_BINARY_CLAUSE = " * 2. Redistributions in binary form must\n *    reproduce the above copyright notice.\n"
BSD_ENDORSEMENT_CLAUSE = """ * 3. Neither the name of Example Inc. nor the names of its contributors may be used to
 *    endorse or promote products derived from this software without written permission.
"""
BSD_DISCLAIMER = ' *\n * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS "AS IS" WITHOUT WARRANTIES.\n'
MIT_GRANT = "// Permission is hereby granted, free of charge, to any\n// person obtaining a copy:\n"
MIT_NOTICE = "// The above copyright notice and this permission notice shall be included in all.\n"

CASES = {
    "Some prose. Released under the MIT License.": "MIT",
    "a table | without | a stop\nReleased under the MIT Licence": "MIT",
    "Licensed under the Apache License, Version 2.0 (the License).": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Available under a Creative Commons Attribution-ShareAlike 3.0 License.": "CC-BY-SA-3.0",
    "Licensed under CC BY.": "CC-BY",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "# under the terms of the GNU Lesser General Public License as published by the\n"
    "# Free Software Foundation; either version 2.1 of the License, or (at your\n"
    "# option) any later version.": "LGPL-2.1-or-later",
    "Distributed under the GPLv2+.": "GPL-2.0-or-later",
    "It is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL-2.0",
    "// SPDX-License-Identifier: MIT\nint main() {}": "MIT",
    "/* Copyright (c) 2020 Example\n"
    + BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_ENDORSEMENT_CLAUSE
    + BSD_DISCLAIMER: "BSD-3-Clause",
    BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE + BSD_DISCLAIMER: "BSD-2-Clause",
    BSD_GRANT + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE + BSD_DISCLAIMER: None,
    BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + " * You must also feed the cat.\n"
    + BSD_BINARY_CLAUSE
    + BSD_DISCLAIMER: None,
    MIT_GRANT + MIT_NOTICE + BSD_DISCLAIMER: "MIT",
    MIT_GRANT + BSD_DISCLAIMER: "MIT-0",
    "ALL RIGHTS RESERVED.": "All-Rights-Reserved",
    "All rights reserved. Released under the MIT License.": "MIT",
    "All rights reserved. It may not be copied without permission.": "Proprietary",
    "All rights reserved. No part of this book may be reproduced.": "Proprietary",
    "All rights reserved. It may not be copied.": "Proprietary",
    "CC0 1.0 Universal": "CC0-1.0",
    "It is subject to the terms of the MPL 2.0.": "MPL-2.0",
    MIT_GRANT + 'It is provided "as is".': "MIT-0",
    MIT_GRANT + 'It is distributed "as is".': "MIT-0",
    BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_ENDORSEMENT_CLAUSE.replace("permission", "consent"): "BSD-3-Clause",
    "This is not licensed under the MIT License.": None,
    "Licensed under the Example Community License.": "Unknown",
    "She studied under the MIT professors.": None,
    "filler words. " * 50_000 + "Released under the ISC License.": "ISC",
    **dict.fromkeys(EDGE_CASE_TEXTS),
}


@pytest.fixture(scope="module")
def found(table):
    return dict(
        collect_rows(scan_licenses(table(enumerate(CASES))).select("doc_id", "license"))
    )


@pytest.mark.parametrize("case", range(len(CASES)))
def test_detects_declared_license(found, case):
    assert found[case] == list(CASES.values())[case]


def test_preserves_license_order_and_overwrites_conflicting_columns(table):
    text = "Copyright 2021 Example\nLicensed under CC BY 4.0. Prose. MIT licensed. MIT licensed."
    scanned_df = scan_licenses(table([(None, text)] * 2).withColumn("license", lit(7)))
    sentences = ["copyright", "CC-BY-4.0", "MIT", "MIT"]
    assert (
        collect_rows(scanned_df)
        == [(None, text, "CC-BY-4.0", ["CC-BY-4.0", "MIT"], sentences)] * 2
    )


def test_first_custom_rule_takes_precedence_at_same_position(table):
    sentences = [
        SentencePattern("a", "house rule one"),
        SentencePattern("b", "house rule two"),
    ]
    rules = [LicenseRule("Both", "a b"), LicenseRule("First", "a")]
    docs_df = table([(1, "House rule one! House rule two."), (2, "House rule one.")])
    scanned_df = scan_licenses(
        docs_df, sentences=sentences, rules=rules, keywords=["house"]
    )
    assert collect_rows(scanned_df.select("licenses")) == [(["Both"],), (["First"],)]


def expand_alternatives(pattern) -> list[str]:
    """Return the shortest string for each combination of alternatives in a parsed regex."""

    def expand_node(opcode, value) -> list[str]:
        match opcode.name:
            case "LITERAL":
                return [chr(value)]
            case "BRANCH":
                return [
                    text for branch in value[1] for text in expand_alternatives(branch)
                ]
            case "MAX_REPEAT":
                return (
                    [text * value[0] for text in expand_alternatives(value[2])]
                    if value[0]
                    else [""]
                )
        return [{"IN": "1", "AT": "", "ASSERT_NOT": ""}[opcode.name]]

    return [
        "".join(parts) for parts in product(*(expand_node(*node) for node in pattern))
    ]


def test_keyword_prefilter_keeps_all_known_sentence_variants(table):
    texts = []
    for sentence in SENTENCES:
        variants = expand_alternatives(_parser.parse(sentence.pattern))
        assert all(re.fullmatch(sentence.pattern, text) for text in variants)
        texts += variants

    def match_sentences(keywords) -> dict:
        scanned_df = scan_licenses(table(enumerate(texts)), keywords=keywords)
        return dict(collect_rows(scanned_df.select("text", "license_sentences")))

    unfiltered_matches = match_sentences([""])
    assert all(unfiltered_matches.values())
    assert match_sentences(KEYWORDS) == unfiltered_matches


def test_rules_reference_only_known_sentences():
    referenced_ids = {
        term.removesuffix("?") for rule in RULES for term in rule.sentences.split()
    }
    assert referenced_ids <= {sentence.identifier for sentence in SENTENCES}
