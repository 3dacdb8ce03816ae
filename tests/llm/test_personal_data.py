"""Tests that base PII spans match the reference patterns and weak supervision adds the correct extra spans."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some

from tests.llm.corpora import make_documents_df, edge_case_rows, generate_text
from tests.llm.plain import reference_pii_spans
from wharfline.llm import personal_data
from wharfline.llm.personal_data import Detector

# All people, numbers and credentials in this file are fictional test data.
FRAGMENTS = [
    *"@.-+_( )é\n",
    "a",
    "b.c",
    "0",
    "25",
    "256",
    "1.2.",
    "+1",
    "4111",
    "1111",
    "4111 1111 1111 1111",
    "x@y.z",
]
SENTENCES = {
    "Write to zed.quill@mail.example.com today.": "Write to [EMAIL] today.",
    "It came from 203.0.113.7, not 999.1.1.1.": "It came from [IP], not 999.1.1.1.",
    "Pay with 4111-1111-1111-1111, not 4111 1111 1111 1112.": "Pay with [CARD], not 4111 1111 1111 1112.",
    "Ring +1 (202) 555-0143 😀": "Ring [PHONE] 😀",
    "Please call 202-555-0178 soon.": "Please call [LOCAL_PHONE] soon.",
    "Reach me: zed [at] example [dot] org": "Reach me: [SPELLED_EMAIL]",
    "The letter was signed by Maria Schneider.": "The letter was signed by [NAME].",
    "We met Dr. Zed Quill there.": "We met Dr. [NAME] there.",
    "He was born on 1971-03-04.": "He was born on [BIRTH_DATE].",
    "She lives at 12 Marrow Lane now.": "She lives at [ADDRESS] now.",
    "My account is GB82 WEST 1234 5698 7654 32.": "My account is [IBAN].",
    "password=0a1b2c3d4e5f6a7b8c": "password=[SECRET]",
}
NON_PII_SENTENCES = [
    "It was published 2020-01-02 by the Free Software Foundation.",
    "See commit 0a1b2c3d4e5f6a7b8c and order 11-222-333.",
    "Buy Buy Buy Buy in New York.",
]


@settings(max_examples=1500, deadline=None, database=None)
@given(some.lists(some.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_base_spans_match_reference_patterns(text):
    assert [span[:3] for span in Detector({}, {}).spans(text)] == reference_pii_spans(
        text
    )


@pytest.mark.parametrize("unit", ["a", "7", "7.", "+1 ", "Aa ", "a@", "a1"])
def test_scans_long_repetitive_text_in_linear_time(unit):
    assert Detector({}, {}).spans(f"{unit * 100_000} (at) 1 é x@y.z")[0].kind == "email"


def test_estimates_reliabilities_from_unlabelled_votes():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.6, 0.8, 0.7, 0.9])
    labels = rng.choice([-1, 1], size=(50_000, 1))
    votes = np.where(rng.random((50_000, 5)) < reliabilities, labels, -labels) * (
        rng.random((50_000, 5)) < 0.6
    )
    estimated = personal_data.estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert estimated == pytest.approx(reliabilities, abs=0.02)


def test_redacts_pii_and_preserves_similar_non_pii(spark):
    expected = SENTENCES | {
        text: text for text in (*NON_PII_SENTENCES, generate_text(300, 1))
    }
    redacted_df = personal_data.redact_personal_data(
        make_documents_df(spark, enumerate(expected))
    ).orderBy("doc_id")
    assert [row.text for row in redacted_df.collect()] == list(expected.values())


def test_returns_spans_for_each_edge_case_row(spark):
    rows = [(None, "é x@y.z"), (1, "x@y.z"), (1, "x@y.z"), *edge_case_rows(10)]
    results = personal_data.find_personal_data(make_documents_df(spark, rows)).collect()
    actual = [(row.doc_id, [span[:3] for span in row.spans]) for row in results]
    assert sorted(actual, key=repr) == sorted(
        ((doc_id, reference_pii_spans(text or "")) for doc_id, text in rows), key=repr
    )
    assert personal_data.find_personal_data(make_documents_df(spark, [])).isEmpty()
