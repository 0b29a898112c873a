"""Sentence patterns and sentence-sequence rules for licence detection.

Patterns are matched against normalised text: lower case, words separated by single spaces, no
punctuation except inside version numbers, "licence" replaced with "license", and "v2" with "2".
"""

from typing import NamedTuple


class SentencePattern(NamedTuple):
    """A regex for a known sentence. The first matching pattern sets a sentence's identifier."""

    identifier: str
    pattern: str


class LicenseRule(NamedTuple):
    """Consecutive sentence identifiers that indicate a licence; ``?`` marks an optional one."""

    license: str
    sentences: str


# Every known sentence contains one of these stems, so texts and sentences without any are skipped.
KEYWORDS = (
    "licens",
    "licenc",
    "copyright",
    "reserved",
    "permission",
    "distribut",
    "warrant",
    "commons",
    "domain",
    "under",
    "terms",
    "cc0",
    "endorse",
    "provided",
    "copied",
    "reproduc",
)

_NOTICE_PREFIX = r"(?:under (?:the terms (?:and conditions )?of )?(?:the |an? )?|license (?:identifier )?)"

# GNU licence families as (abbreviation, name pattern, versions).
_GNU_FAMILIES = (
    ("AGPL", "affero general public", ("3.0",)),
    ("LGPL", "(?:lesser|library) general public", ("2.1", "2.0", "3.0")),
    ("GPL", "general public", ("2.0", "3.0")),
    ("GFDL", "free documentation", ("1.2", "1.3")),
)

# Creative Commons condition patterns (abbreviated or spelt out), combinations and versions.
_CC_TERMS = {
    "BY": "(?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "ND": "(?:nd|no ?deriv(?:s|atives|ative works))",
    "SA": "(?:sa|share ?alike)",
}
_CC_KINDS = ("BY-NC-ND", "BY-NC-SA", "BY-NC", "BY-ND", "BY-SA", "BY")
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _version_pattern(version: str) -> str:
    number_pattern = version.replace(".", r"\.").replace(r"\.0", r"(?:\.0)?")
    return rf"(?:version )?{number_pattern}(?![\d.])"


def _gnu_notices() -> list[SentencePattern]:
    notices = []
    for family, name, versions in _GNU_FAMILIES:
        title = rf"{_NOTICE_PREFIX}(?:gnu )?(?:{name} license(?: {family.lower()})?|{family.lower()})"
        publisher = "(?:as published by the free software foundation )?(?:either )?"
        for version in versions:
            versioned_title = f"{title} {publisher}{_version_pattern(version)}"
            or_later_suffix = (
                "(?: of the license)? or (?:at your option )?(?:any )?later"
            )
            notices.append(
                SentencePattern(
                    f"{family}-{version}-or-later", versioned_title + or_later_suffix
                )
            )
            notices.append(SentencePattern(f"{family}-{version}-only", versioned_title))
        notices.append(SentencePattern(family, title))
    return notices


def _creative_commons_notices() -> list[SentencePattern]:
    notices = []
    for kind in _CC_KINDS:
        terms = " ".join(_CC_TERMS[term] for term in kind.split("-"))
        title = f"{_NOTICE_PREFIX}(?:cc|creative commons) {terms}"
        for version in _CC_VERSIONS:
            versioned_title = f"{title} (?:license )?{_version_pattern(version)}"
            notices.append(SentencePattern(f"CC-{kind}-{version}", versioned_title))
        notices.append(SentencePattern(f"CC-{kind}", title))
    return notices


# Single-sentence licence notices, named by SPDX identifier where one exists.
NOTICES = (
    *_gnu_notices(),
    *_creative_commons_notices(),
    SentencePattern(
        "CC0-1.0",
        f"{_NOTICE_PREFIX}(?:creative commons )?(?:cc0|cc zero)|cc0 1\\.0 universal",
    ),
    SentencePattern(
        "Apache-2.0",
        f"{_NOTICE_PREFIX}apache (?:software )?(?:license )?{_version_pattern('2.0')}",
    ),
    SentencePattern(
        "MPL-2.0",
        f"(?:{_NOTICE_PREFIX}|terms of the )(?:mozilla public license|mpl) {_version_pattern('2.0')}",
    ),
    SentencePattern(
        "EPL-1.0",
        f"{_NOTICE_PREFIX}(?:eclipse public license|epl) {_version_pattern('1.0')}",
    ),
    SentencePattern(
        "EPL-2.0",
        f"{_NOTICE_PREFIX}(?:eclipse public license|epl) {_version_pattern('2.0')}",
    ),
    SentencePattern(
        "BSL-1.0",
        f"{_NOTICE_PREFIX}(?:boost software license|bsl {_version_pattern('1.0')})",
    ),
    SentencePattern(
        "BSD-3-Clause",
        f"{_NOTICE_PREFIX}(?:bsd 3 clause|(?:3 clause|new|modified|revised) bsd)",
    ),
    SentencePattern(
        "BSD-2-Clause", f"{_NOTICE_PREFIX}(?:bsd 2 clause|(?:2 clause|simplified) bsd)"
    ),
    SentencePattern("BSD", f"{_NOTICE_PREFIX}bsd (?:style )?license"),
    SentencePattern(
        "MIT", f"{_NOTICE_PREFIX}(?:mit|expat)(?: (?:style )?license|$)|mit licensed"
    ),
    SentencePattern("ISC", f"{_NOTICE_PREFIX}isc(?: license|$)"),
    SentencePattern(
        "Unlicense",
        f"{_NOTICE_PREFIX}unlicense|unencumbered software released into the public domain",
    ),
    SentencePattern(
        "Public-Domain",
        "(?:released|placed|dedicated|work is) (?:in|into|to) the public domain",
    ),
)

NEGATION = "negation"
ALL_RIGHTS = "all-rights"

# Key phrases from the MIT, ISC and BSD licence texts and from common accompanying boilerplate.
CLAUSES = (
    SentencePattern(
        "mit-grant",
        "permission is hereby granted free of charge to any person obtaining",
    ),
    SentencePattern(
        "mit-notice",
        "copyright notice and this permission notice .{0,40}shall be included",
    ),
    SentencePattern(
        "isc-grant",
        "permission to use copy modify and (?:or )?distribute this software for",
    ),
    SentencePattern(
        "bsd-grant", "redistribution and use in source and binary forms with or without"
    ),
    SentencePattern("bsd-source", "redistributions of source code must retain"),
    SentencePattern("bsd-binary", "redistributions in binary form must reproduce"),
    SentencePattern(
        "bsd-endorse",
        "to endorse or promote products derived from this software without",
    ),
    SentencePattern(
        "no-warranty",
        "(?:provided|distributed) .{0,80}as is|without (?:any|even) .{0,12}warranty",
    ),
    SentencePattern(
        "license-pointer",
        "(?:obtain|received) a copy of the .{0,40}license|see the .{0,40}license",
    ),
    SentencePattern(
        "no-copying",
        "(?:may not|no part of .{0,60}may) be (?:copied|reproduced|redistributed)",
    ),
    SentencePattern(ALL_RIGHTS, "all rights reserved"),
    SentencePattern("copyright", r"copyright (?:c )?\d{4}"),
)

SENTENCES = (
    SentencePattern(
        NEGATION, "(?:not|never|no longer|isn t) (?:licensed|released|available) under"
    ),
    *NOTICES,
    *CLAUSES,
)

# If several rules match starting at the same sentence, the first one listed takes precedence.
RULES = (
    LicenseRule(
        "BSD-3-Clause", "bsd-grant bsd-source bsd-binary bsd-endorse no-warranty?"
    ),
    LicenseRule("BSD-2-Clause", "bsd-grant bsd-source bsd-binary no-warranty"),
    LicenseRule("MIT", "mit-grant mit-notice no-warranty?"),
    LicenseRule("MIT-0", "mit-grant no-warranty"),
    LicenseRule("ISC", "isc-grant no-warranty"),
    LicenseRule("Proprietary", f"{ALL_RIGHTS} no-copying"),
    *(LicenseRule(notice.identifier, notice.identifier) for notice in NOTICES),
)
