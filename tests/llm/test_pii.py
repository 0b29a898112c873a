"""PII spans match a pure-Python reference. All addresses, numbers and keys are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import lit

from studiolake.llm.pii import find_pii, mask_pii
from studiolake.llm.queries import personal_data
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.texts import EDGE_CASE_TEXTS, write_corpus


def extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def luhn(match: str) -> bool:
    doubled = [d * (1 + i % 2) for i, d in enumerate(reversed(extract_digits(match)))]
    return 12 <= len(doubled) <= 19 and sum(d // 10 + d % 10 for d in doubled) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def build_expected_row(doc_id: int, text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_DETECTORS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = [sum(span[2] == kind for span in spans) for kind in REFERENCE_DETECTORS]
    return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


def test_core_detectors_match_reference_on_random_texts(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        *"0159..  -+@_()é\n\U0001f600",
        "a@b.co",
        "255",
        "256",
        "0007",
        "10.0.0.1",
        "+49 30 ",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        " version ",
        " order ",
        " example ",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(1500)
    ]
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    pii_df = personal_data(spark, write_corpus(tmp_path, documents=rows))
    expected = [build_expected_row(*row) for row in enumerate(texts)]
    assert all(sum(row[column] for row in expected) > 50 for column in (1, 2, 3, 4))
    assert_same_rows(pii_df.drop("spans", "max_score"), expected)


MASKING_CASES = {
    "\U0001f600 write to ann@example.org, é 10.0.0.1.": "\U0001f600 write to [EMAIL], é [IP].",
    "﻿ann@example.org﻿": "﻿[EMAIL]﻿",
    "pay GB82 WEST 1234 5698 7654 32 now": "pay [IBAN] now",
    "pay GB83 WEST 1234 5698 7654 32 now": None,
    "card 4111 1111 1111 1112": None,
    "card 4111111111111111 12/29": "card [EMBEDDED_CARD] 12/29",
    "card 4111111111111112 12/29": None,
    "+1 (202) 555-0143 4111111111111111": "[EMBEDDED_PHONE] [EMBEDDED_CARD]",
    "SSN: 078-05-1120": "SSN: [SSN]",
    "SSN: 123-45-6789, 234-56-7890": "SSN: [SSN], [SSN]",
    "SSN: 000-45-6789, 234-56-7890": "SSN: 000-45-6789, [SSN]",
    "202-555-0143 or 202-555-0144 (fax)": "[LOCAL_PHONE] or [LOCAL_PHONE] (fax)",
    "aws_secret_access_key = a1b2c3d4e5f6a7b8c9d0e1f2a3b4": "aws_secret_access_key = [SECRET]",
    "part 078-05-1120": None,
    "SSN: 000-05-1120": None,
    "call (202) 555-0143": "call [LOCAL_PHONE]",
    "lot 202-555-0143": None,
    "call +1 (202) 555-0143": "call [PHONE]",
    "from 2001:db8::8a2e:370:7334 at 12:30:45": "from [IPV6] at 12:30:45",
    'token = "0a1b2c3d4e5f6a7b8c9d0e1f"': 'token = "[SECRET]"',
    'colour = "0a1b2c3d4e5f6a7b8c9d0e1f"': None,
    "the key is_a_rather_long_plain_name_1": None,
    "x 10.0.0.1@example.org y": "x [EMAIL] y",
    "x +1 202 555 10.0.0.1@example.org y": "x [PHONE] y",
    **dict.fromkeys(EDGE_CASE_TEXTS),
}


@pytest.fixture(scope="module")
def masked(table):
    return dict(collect_rows(mask_pii(table(enumerate(MASKING_CASES)))))


@pytest.mark.parametrize("case", range(len(MASKING_CASES)))
def test_only_confirmed_spans_are_masked(masked, case):
    text, expected = list(MASKING_CASES.items())[case]
    assert masked[case] == (expected or text)


def test_context_keywords_adjust_score(table):
    texts = [
        "1.2.3.4",
        "Server 1.2.3.4",
        "1.2.3.4 release",
        "server" + " " * 40 + "1.2.3.4",
    ]
    pii_df = find_pii(table([(None, text) for text in texts]).withColumn("pii", lit(1)))
    assert collect_rows(pii_df.select("pii.score")) == [
        ([0.75],),
        ([1.0],),
        ([0.55],),
        ([0.75],),
    ]


def test_context_window_spans_40_characters_each_side_across_other_matches(table):
    valid_ssn = "123-45-6789"
    invalid_ssn = "000-45-6789"
    gaps = [f" {invalid_ssn} ".center(width, "\U0001f600") for width in (37, 38)]
    texts = [
        text
        for gap in gaps
        for text in (f"ssn{gap}{valid_ssn}", f"{valid_ssn}{gap}ssn")
    ]
    pii_df = find_pii(table(enumerate(texts))).select("doc_id", "pii.start")
    assert sorted(collect_rows(pii_df)) == [(0, [40]), (1, [0]), (2, []), (3, [])]


def test_masking_handles_long_tokens_and_many_spans_without_truncation(table):
    long_texts = [
        "a" * 300_000 + "@",
        "1" * 300_000,
        "1 " * 150_000,
        "a@b" + ".c" * 150_000,
    ]
    repeated_emails = "é a@b.co " * 30_000
    result = [
        text
        for _, text in collect_rows(
            mask_pii(table(enumerate([*long_texts, repeated_emails])))
        )
    ]
    assert result == [*long_texts[:3], "[EMAIL]", "é [EMAIL] " * 30_000]
