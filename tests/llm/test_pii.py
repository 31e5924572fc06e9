"""Test PII detection: high-confidence patterns against reference regexes, and learned spans.

All names, addresses, numbers and credentials here are synthetic test data.
"""

import re

import numpy as np
import pytest
from corpora import EDGE_CASE_TEXTS, random_text
from hypothesis import given, settings
from hypothesis import strategies as st
from support import column, records

from claimscope.llm.pii import LabelModel, PiiDetector
from claimscope.llm.pii_patterns import base_spans

PII_CASES = {
    "write to {} today": ("email", "jo.doe [at] gmail [dot] com"),
    "Dear {}, welcome": ("name", "Maria Schmidt"),
    "please call {} now": ("phone", "(415) 555-0134"),
    "my ssn is {}.": ("national_id", "219-09-9998"),
    "pay to account {} soon": ("iban", "DE89370400440532013000"),
    "set password={} there": ("secret", "9f8e7d6c5b4a39281706"),
    "she lives at {} now": ("address", "12 Maple Street"),
}
NON_PII_TEXTS = [
    "Released under the General Public License, version 3.",
    "order 1234567890123456 of 2021-03-04, isbn 978-3-16-148410-0",
    "pages 120-135, Table Two, colour = turquoise7",
]


def reference_pii_spans(text):
    def digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(values):
        return (
            sum(values[::-2]) + sum(sum(divmod(2 * v, 10)) for v in values[-2::-2])
        ) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda v: 13 <= len(digits(v)) <= 19 and passes_luhn(digits(v)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


PII_FRAGMENTS = "@ . . - + _ ( a é 0 7 256 0001 1.2 b.c a@b.c 4111 1111 4111111111111111 +1555".split()


@settings(deadline=None, max_examples=1500)
@given(
    st.lists(st.sampled_from([*PII_FRAGMENTS, " ", "\U0001f600"]), max_size=25).map(
        "".join
    )
)
def test_base_spans_match_reference_regexes(text):
    assert base_spans(text) == reference_pii_spans(text)


def test_label_model_recovers_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = np.where(rng.random((20_000, 1)) < 0.3, 1, -1)
    votes = np.where(rng.random((20_000, 4)) < reliabilities, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    votes, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(np.zeros(len(votes), int), votes, counts)
    assert model.reliabilities == pytest.approx(reliabilities, abs=0.03)
    assert model.priors[0] == pytest.approx(0.3, abs=0.03)


@pytest.fixture(scope="module")
def detector(documents):
    lines = [
        template.format(value) for template, (_, value) in PII_CASES.items()
    ] + NON_PII_TEXTS
    texts = [f"{random_text(seed, 9)}\n{line}" for seed, line in enumerate(lines * 9)]
    return PiiDetector.fit(documents(texts))


def test_learned_spans_cover_pattern_misses_without_false_positives(
    documents, detector
):
    texts = (
        [template.format(value) for template, (_, value) in PII_CASES.items()]
        + NON_PII_TEXTS
        + EDGE_CASE_TEXTS
    )
    rows = records(detector.find(documents(texts)), "doc_id")
    actual = [
        [(s["kind"], r["text"][s["start"] : s["end"]]) for s in r["spans"]]
        for r in rows
    ]
    assert actual[: len(PII_CASES)] == [[span] for span in PII_CASES.values()]
    assert not any(actual[len(PII_CASES) :]) and not any(
        row["base_spans"] for row in rows
    )


def test_fully_redacts_long_and_digit_free_secrets(documents, detector):
    # These credentials are synthetic test data.
    secrets = {
        "token = {}": "ghp_" + "MadeUpLetters" * 3,
        "set password={} there": "9f8e7d6c5b" * 30,
        "the key {} leaked": "sk-" + "9f8e7d6c5b" * 30,
        "secret: {}": "sk-9f8e-" * 50_000,
    }
    texts = [template.format(value) for template, value in secrets.items()]
    redacted = column(detector.redact(documents(texts)), "redacted", "doc_id")
    assert redacted == [template.format("[secret]") for template in secrets]


def test_very_long_runs_take_linear_time(documents, detector):
    texts = [
        fragment * 300_000 + " a@b.org" for fragment in ("x", "9", "1 ", "999.", "=k")
    ]
    spans = column(detector.find(documents(texts)), "spans")
    assert [[span["kind"] for span in doc_spans] for doc_spans in spans] == [
        ["email"]
    ] * 5


def test_redaction_handles_overlaps_nulls_and_duplicates(table, detector):
    rows = [(None, "é a@1.2.3.4 or 8.8.8.8.", "x"), (1, None, "x"), (1, None, "x")]
    redacted_df = detector.redact(
        table("doc_id long, text string, redacted string", rows)
    )
    assert column(redacted_df, "redacted") == ["é [email] or [ip].", "", ""]


def test_detector_fitted_on_empty_input_still_finds_base_spans(documents):
    detector = PiiDetector.fit(documents([]))
    assert detector.find(documents([])).count() == 0
    assert detector.find(documents(["a@b.org"])).first().spans == [("email", 0, 7)]
