"""Detect and mask personally identifiable information (PII) using only Spark built-ins.

A regular expression finds candidate spans, a validator such as a checksum confirms them, and
context keywords raise or lower their score. Rows are processed independently, with no shuffle.
"""

import codecs
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    element_at,
    encode,
    forall,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    upper,
    when,
)

from studiolake.llm.expressions import let, prefix_scan

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.35
CONTEXT_PENALTY = 0.2

_SPANS_TYPE = "array<struct<start:int,rank:int,end:int,kind:string,score:double>>"


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def is_card_number(match: Column) -> Column:
    """Check that the match has 12 to 19 digits and passes the Luhn check."""

    def compute_luhn_term(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (index % 2 + 1)
        return when(value > 9, value - 9).otherwise(value)

    luhn_terms = transform(
        split(reverse(_extract_digits(match)), ""), compute_luhn_term
    )
    passes_luhn = (
        aggregate(luhn_terms, lit(0), lambda total, value: total + value) % 10 == 0
    )
    return when(length(_extract_digits(match)).between(12, 19), passes_luhn).otherwise(
        False
    )


def is_iban(match: Column) -> Column:
    """Check that the match passes the ISO 13616 mod-97 checksum."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = regexp_replace(translate(match, " ", ""), "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def is_ipv4(match: Column) -> Column:
    """Check that no octet exceeds 255."""
    octets = split(match, r"\.")
    return forall(
        octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
    )


def is_ipv6(match: Column) -> Column:
    """Check that the match has eight groups, or three to seven groups and a single ``::``."""
    groups = regexp_count(match, lit("[^:]+"))
    double_colons = regexp_count(match, lit("::"))
    return ((double_colons == 0) & (groups == 8)) | (
        (double_colons == 1) & groups.between(3, 7)
    )


def is_phone_number(match: Column) -> Column:
    """Check that the match has 9 to 15 digits."""
    return length(_extract_digits(match)).between(9, 15)


def is_social_security_number(match: Column) -> Column:
    """Check that a US Social Security number is outside the ranges that are never issued."""
    return ~match.rlike("^(?:000|666|9)|-00-|-0000")


def looks_generated(match: Column) -> Column:
    """Check for letter/digit alternation typical of generated keys rather than words or names."""
    return regexp_count(match, lit("[A-Za-z][0-9]|[0-9][A-Za-z]")) >= 3


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one type of PII.

    Attributes:
        kind: PII type used to label the spans.
        pattern: Regex that finds leftmost, non-overlapping candidates. Rejected matches are not
            rescanned.
        confirm: Optional validator that checks whether a match is valid.
        score: Base score of a valid match with no context keywords nearby.
        support: Regex alternation of lowercase context keywords that raise the score.
        doubt: Regex alternation of lowercase context keywords that lower the score.
        trigger: Cheap prefilter regex. Texts that do not match it are skipped.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column] | None
    score: float
    support: str
    doubt: str = "example|sample|dummy"
    trigger: str = "[0-9]"


_CARD_WORDS = "card|credit|debit|visa|mastercard|amex|kreditkarte|carte|tarjeta"
_PHONE_WORDS = "phone|telephone|tel|telefon|téléphone|teléfono|mobile|cell|fax|call"

# Lookbehinds and possessive quantifiers keep matching linear and prevent stack overflows, even
# when the text is one very long word or number. They do not change what is matched.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        confirm=None,
        score=0.9,
        support="e-?mail|mailto|contact|correo|courriel",
        trigger="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        confirm=is_ipv4,
        score=0.75,
        support="ip|address|host|client|server",
        doubt="version|release|build|section",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        confirm=is_card_number,
        score=0.8,
        support=_CARD_WORDS,
        doubt="isbn|ean|imei|order|tracking|serial",
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        is_phone_number,
        score=0.75,
        support=_PHONE_WORDS,
    ),
)

# Types with a base score below MIN_SCORE are reported only when a supporting keyword is nearby.
RECOGNIZERS = (
    *CORE_RECOGNIZERS,
    # The core patterns consume an adjacent number, such as an expiry date, then fail validation.
    Recognizer(
        "embedded_card",
        r"(?=[0-9]{15})(?<![0-9])(?:(?<=[0-9][ -])[0-9]{15,16}\b|[0-9]{15,16}(?=[ -][0-9]))",
        confirm=is_card_number,
        score=0.6,
        support=_CARD_WORDS,
    ),
    Recognizer(
        "embedded_phone",
        r"\+[0-9]{1,3} ?\([0-9]{1,4}\) ?[0-9]{3,4}[ -][0-9]{4}\b(?=(?:[ ().-]*+[0-9]){5})",
        confirm=is_phone_number,
        score=0.6,
        support=_PHONE_WORDS,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        confirm=is_iban,
        score=0.85,
        support="iban|bank|account|konto|compte|cuenta",
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])\p{XDigit}{1,4}(?:::?\p{XDigit}{1,4}){2,7}(?![\w:])",
        confirm=is_ipv6,
        score=0.6,
        support="ip|ipv6|address|host|client|server",
        trigger=":",
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        confirm=is_social_security_number,
        score=0.3,
        support="ssn|social security",
    ),
    Recognizer(
        "local_phone",
        r"(?=[(0-9])(?<![\w+(]|[0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        confirm=is_phone_number,
        score=0.3,
        support=_PHONE_WORDS,
    ),
    Recognizer(
        "secret",
        r"(?<![\w+/-])[\w+/-]{20,}+={0,2}",
        confirm=looks_generated,
        score=0.2,
        support="token|secret|password|passwd|key|apikey|bearer|credentials?",
        doubt="commit|checksum|sha|md5",
    ),
)


def find_pii(
    documents: DataFrame,
    text_col: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add or replace a ``pii`` column holding an array of (kind, start, end, score) structs.

    Offsets are zero-based code point positions, and ``end`` is exclusive. Spans are sorted by
    start, then by recognizer order; spans of different types may overlap. Null or empty texts have
    no spans. All rows are preserved, including duplicates, and texts are never truncated.
    """
    return documents.withColumn("pii", pii_spans(col(text_col), recognizers, min_score))


def mask_pii(
    documents: DataFrame,
    text_col: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each span detected by :func:`find_pii` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Null texts, texts without
    PII and all other columns are left unchanged.
    """
    original = col(text_col)
    masked = let(
        pii_spans(original, recognizers, min_score),
        lambda spans: when(size(spans) > 0, _mask_spans(original, spans)).otherwise(
            original
        ),
    )
    return documents.withColumn(text_col, masked)


def pii_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    """Build the column expression for the PII spans described in :func:`find_pii`."""
    spans_by_trigger: dict[str, list[Column]] = {}
    for rank, recognizer in enumerate(recognizers):
        spans_by_trigger.setdefault(recognizer.trigger, []).append(
            _find_spans(text, recognizer, rank)
        )
    candidate_spans = [
        when(text.rlike(trigger), concat(*spans)).otherwise(array().cast(_SPANS_TYPE))
        for trigger, spans in spans_by_trigger.items()
    ]
    accepted_spans = F.filter(
        concat(*candidate_spans), lambda span: span["score"] >= min_score
    )
    return transform(
        sort_array(accepted_spans),
        lambda span: struct(
            *[span[f].alias(f) for f in ("kind", "start", "end", "score")]
        ),
    )


def _find_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return all spans matched by one recognizer, with a null score where validation fails.

    Spark does not return match offsets, so they are computed as a cumulative sum of match and gap
    lengths. The context window is sliced from the full text, so it can include other matches.
    """

    def locate_matches(matches: Column, gaps: Column, utf32: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            start = end - length(matches[i])
            before = _slice_utf32(utf32, greatest(start - CONTEXT_CHARS, lit(0)), start)
            after = _slice_utf32(utf32, end, end + CONTEXT_CHARS)
            return struct(
                start.alias("start"),
                lit(rank).alias("rank"),
                end.alias("end"),
                lit(recognizer.kind).alias("kind"),
                _score_match(recognizer, before, matches[i], after).alias("score"),
            )

        offset_deltas = transform(
            matches, lambda match, i: length(gaps[i]) + length(match)
        )
        return transform(prefix_scan(offset_deltas, operator.add), build_span)

    def matches_to_spans(matches: Column) -> Column:
        spans = let(
            split(text, recognizer.pattern),
            lambda gaps: let(
                encode(text, "UTF-32"),
                lambda utf32: locate_matches(matches, gaps, utf32),
            ),
        )
        return when(size(matches) > 0, spans).otherwise(array().cast(_SPANS_TYPE))

    return let(regexp_extract_all(text, lit(recognizer.pattern), 0), matches_to_spans)


def _score_match(
    recognizer: Recognizer, before: Column, match: Column, after: Column
) -> Column:
    context = lower(concat_ws(" ", before, after))

    def has_keyword(keywords: str) -> Column:
        return context.rlike(rf"(?<!\p{{L}})(?:{keywords})(?!\p{{L}})").cast("int")

    score = (
        recognizer.score
        + CONTEXT_BONUS * has_keyword(recognizer.support)
        - CONTEXT_PENALTY * has_keyword(recognizer.doubt)
    )
    is_valid = recognizer.confirm(match) if recognizer.confirm else lit(True)
    return when(is_valid, F.round(least(score, lit(1.0)), 2))


def _slice_utf32(utf32: Column, start: Column, end: Column) -> Column:
    """Slice UTF-32 text by code point. The fixed width avoids scanning from the start."""
    slice_bytes = substring(utf32, 4 * start + 1, 4 * (end - start))
    return decode(concat(lit(codecs.BOM_UTF32_BE), slice_bytes), "UTF-32")


def _mask_spans(text: Column, spans: Column) -> Column:
    def build_masked_text(utf32: Column, max_ends: Column) -> Column:
        def mask_span(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            prefix = _slice_utf32(utf32, prev_end, span["start"])
            return when(span["start"] >= prev_end, concat(prefix, placeholder))

        suffix = _slice_utf32(utf32, element_at(max_ends, -1), length(text))
        return concat(array_join(transform(spans, mask_span), ""), suffix)

    running_max_ends = prefix_scan(spans["end"], greatest)
    return let(
        encode(text, "UTF-32"),
        lambda utf32: let(
            running_max_ends, lambda max_ends: build_masked_text(utf32, max_ends)
        ),
    )
