"""Licence detection by sentence matching, using only built-in Spark functions.

Based on German, Manabe and Inoue, "A sentence-matching method for automatic license
identification of source code files" (2010): split a text into sentences, normalise them, label
each with the identifier of a known licence sentence, and match the identifier sequence against
ordered rules. Rows are processed independently, so no shuffle is required.
"""

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    concat,
    get,
    inline,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    transform,
    trim,
    when,
)

from studiolake.llm.expressions import let
from studiolake.llm.license_rules import (
    ALL_RIGHTS,
    KEYWORDS,
    RULES,
    SENTENCES,
    LicenseRule,
    SentencePattern,
)

UNKNOWN_SENTENCE = "unknown"
_OTHER_SENTENCE = "-"

_COMMENT_MARK = r"(?m)^[ \t]*+(?:/\*++|\*++/?|//++|#++|--++|;++|%++|<!--)"
_ONE_LINE_STATEMENT = (
    r"(?m)^[ \t]*+((?:copyright (?:\(c\)|©|\d)|spdx-license-identifier).*+)"
)
_SENTENCE_END = (
    r"(?=[.!?:\n])(?:(?<!\b(?:v|ver|inc|ltd|co|e\.g|i\.e))\.\s|[!?]\s"
    r"|(?<!licen[sc]e|identifier):\s|\n[ \t\r]*+\n)"
)
# Applied in order: spelling, dots outside numbers, "+" suffix, other punctuation, version prefix.
_NORMALISATIONS = (
    ("licenc", "licens"),
    (r"(?<!\d)\.|\.(?!\d)", " "),
    (r"(?<=\d)\+", " or later"),
    (r"[^\p{L}\d.]++", " "),
    (r"(?:(?<=gpl)| )v(?:er)? ?(?=\d)", " "),
)


def scan_licenses(
    documents: DataFrame,
    text: str = "text",
    sentences: Sequence[SentencePattern] = SENTENCES,
    rules: Sequence[LicenseRule] = RULES,
    keywords: Sequence[str] = KEYWORDS,
) -> DataFrame:
    """Add licence columns based on each row's full text, replacing any with the same names.

    - ``license_sentences``: the identifiers of the licence sentences in order, with ``unknown``
      for a sentence that mentions a licence but matches no pattern.
    - ``licenses``: the distinct licences whose rules match, in order of appearance. A rule's
      sentences must be consecutive.
    - ``license``: the first matched licence. Falls back to ``Unknown`` if any sentence is
      ``unknown``, then to ``All-Rights-Reserved`` if that notice is present, and otherwise to null.

    Null or empty texts produce empty arrays and a null ``license``. All rows are preserved,
    including duplicates.
    """

    def build_result(identifiers: Column) -> Column:
        license_sentences = array_remove(identifiers, _OTHER_SENTENCE)
        return let(
            _matching_licenses(identifiers, rules),
            lambda licenses: struct(
                coalesce(get(licenses, 0), _fallback_license(license_sentences)).alias(
                    "license"
                ),
                licenses.alias("licenses"),
                license_sentences.alias("license_sentences"),
            ),
        )

    def classify_sentences(lowercase_text: Column) -> Column:
        identifiers = transform(
            _split_sentences(lowercase_text),
            lambda sentence: _classify_sentence(sentence, sentences, keywords),
        )
        empty_array = array().cast("array<string>")
        return when(_contains_keyword(lowercase_text, keywords), identifiers).otherwise(
            empty_array
        )

    scan_result = let(let(lower(text), classify_sentences), build_result)
    base_df = documents.drop("license", "licenses", "license_sentences")
    return base_df.select("*", inline(array(scan_result)))


def _contains_keyword(text: Column, keywords: Sequence[str]) -> Column:
    return reduce(or_, [text.contains(keyword) for keyword in keywords])


def _split_sentences(lowercase_text: Column) -> Column:
    """Split text into sentences, which may span several comment lines, and drop list numbers."""
    cleaned_text = regexp_replace(lowercase_text, _COMMENT_MARK, "")
    cleaned_text = regexp_replace(cleaned_text, _ONE_LINE_STATEMENT, "\n$1\n")
    return F.filter(
        split(cleaned_text, _SENTENCE_END), lambda segment: segment.rlike(r"\p{L}{2}")
    )


def _classify_sentence(
    sentence: Column, patterns: Sequence[SentencePattern], keywords: Sequence[str]
) -> Column:
    def find_first_match(text: Column) -> Column:
        matches = [
            when(text.rlike(rf"\b(?:{s.pattern})\b"), s.identifier) for s in patterns
        ]
        return coalesce(*matches, when(text.rlike(r"\blicensed?\b"), UNKNOWN_SENTENCE))

    normalised = reduce(
        lambda text, step: regexp_replace(text, *step), _NORMALISATIONS, sentence
    )
    identifier = when(
        _contains_keyword(sentence, keywords), let(trim(normalised), find_first_match)
    )
    return coalesce(identifier, lit(_OTHER_SENTENCE))


def _matching_licenses(identifiers: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return the distinct licences whose rules match the sentence identifiers.

    Identifiers are serialised as ``<a><b>`` so that the ordered rules can run as a single regex.
    """
    patterns = [_rule_pattern(rule) for rule in rules]

    def resolve_license(match: Column) -> Column:
        pairs = zip(patterns, rules, strict=True)
        return coalesce(
            *[when(match.rlike(f"^{p}$"), rule.license) for p, rule in pairs]
        )

    sequence = concat(lit("<"), array_join(identifiers, "><"), lit(">"))
    matches = regexp_extract_all(sequence, lit("|".join(patterns)), 0)
    return array_distinct(transform(matches, resolve_license))


def _rule_pattern(rule: LicenseRule) -> str:
    return "".join(
        f"(?:<{re.escape(token.removesuffix('?'))}>)" + "?" * token.endswith("?")
        for token in rule.sentences.split()
    )


def _fallback_license(license_sentences: Column) -> Column:
    return when(array_contains(license_sentences, UNKNOWN_SENTENCE), "Unknown").when(
        array_contains(license_sentences, ALL_RIGHTS), "All-Rights-Reserved"
    )
