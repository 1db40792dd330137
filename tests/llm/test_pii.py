"""Tests for base PII spans against reference regexes and for spans added by weak supervision.

All names, numbers, addresses and credentials in these tests are synthetic.
"""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm import pii, queries
from ledgerloom.llm.pii_spans import propose_spans
from ledgerloom.sources.tables import create_small_dataframe
from tests.llm.texts import EDGE_CASE_TEXTS, TextGenerator
from tests.support import collect_sorted_rows


def is_valid_card_number(digits):
    weighted = [int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))]
    return (
        13 <= len(digits) <= 19
        and sum(value // 10 + value % 10 for value in weighted) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: is_valid_card_number(re.findall("[0-9]", text)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(re.findall("[0-9]", text)) <= 15,
    ),
}
FRAGMENTS = [
    *"@.+-_ (\né٣a0",
    "b.c",
    "x@y.z",
    "255",
    "256",
    "0007",
    "1.2.",
    "4111111111111111",
]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_base_spans_match_reference_regexes(text):
    expected = [
        (kind, *match.span(), True)
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    assert sorted(span for span in propose_spans(text) if span.is_base) == sorted(
        expected
    )


def test_scans_long_character_runs_in_linear_time():
    text = "a" * 300_000 + "@ " + "7" * 300_000 + " " + "0" * 5000 + "1.2.3.4"
    assert [span.kind for span in propose_spans(text) if span.is_base] == ["ip"]


def test_estimates_reliabilities_from_vote_agreement(spark):
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.9, 0.8, 0.7, 0.6, 0.85, 0.75])
    true_labels = rng.choice([-1, 1], (20_000, 1))
    votes = np.where(
        rng.random((20_000, 7)) < true_reliabilities, true_labels, -true_labels
    )
    votes *= rng.integers(2, size=votes.shape)
    mentions_df = create_small_dataframe(
        spark, zip(votes.tolist()), "votes ARRAY<TINYINT>"
    )
    assert pii.estimate_reliabilities(mentions_df) == pytest.approx(
        true_reliabilities, abs=0.02
    )


def test_classifier_adds_pii_spans_and_ignores_hard_negatives(frame):
    expected = {
        "please call (212) 555-0142 today": [("phone", "(212) 555-0142")],
        "write to jo [at] example [dot] com": [("email", "jo [at] example [dot] com")],
        "she met Maria Lindqvist at 12 Elm Street": [
            ("address", "12 Elm Street"),
            ("name", "Maria Lindqvist"),
        ],
        "ask Dr. Quibble, born 1980-02-03": [
            ("birth_date", "1980-02-03"),
            ("name", "Quibble"),
        ],
        "iban GB82 WEST 1234 5698 7654 32": [
            ("account", "GB82 WEST 1234 5698 7654 32")
        ],
        "é password=0a1b2c3d4e5f6a7b8c": [("secret", "0a1b2c3d4e5f6a7b8c")],
        "version 10.0.0.1": [("ip", "10.0.0.1")],
        "order 1234567890, published 2020-01-02 under the Apache License": [],
        "commit 0123456789abcdef0123456789abcdef01234567": [],
        TextGenerator().prose(50_000): [],
        **{text: [] for text in EDGE_CASE_TEXTS},
    }
    texts = list(expected)
    rows = pii.detect_pii(frame(enumerate(texts))).orderBy("doc_id").collect()
    actual = [
        [(span.kind, texts[row.doc_id][span.start : span.end]) for span in row.spans]
        for row in rows
    ]
    assert actual == list(expected.values())


def test_report_lists_base_spans_by_kind_for_each_row(spark, frame, tmp_path):
    text = "\U0001f600 +1 212 555 0142, 1.2.3.4 a@b.example"
    frame([(1, text), (1, text), (None, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spans = "email:27:38,ip:19:26,phone:2:17"
    assert collect_sorted_rows(queries.personal_data(spark, str(tmp_path))) == [
        (None, 0, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
        *[(1, 1, 1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans)] * 2,
    ]


def test_empty_input_returns_no_rows(frame):
    assert pii.detect_pii(frame([])).collect() == []
