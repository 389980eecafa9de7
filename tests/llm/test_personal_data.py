"""Test rule-based PII spans against reference regexes, plus weak supervision. All people and credentials are fictional."""

import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from playledger.llm.personal_data import (
    estimate_reliabilities,
    find_personal_data,
    redact_spans,
)
from playledger.llm.span_candidates import CERTAIN_KINDS, find_candidate_spans
from tests.llm.corpus import collect_dict, prose, table


def extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def is_luhn_valid(number: str) -> bool:
    return (
        sum(
            map(
                int,
                "".join(str(int(d) * (1 + i % 2)) for i, d in enumerate(number[::-1])),
            )
        )
        % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 13 <= len(extract_digits(text)) <= 19
        and is_luhn_valid(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}
FRAGMENTS = [
    *"@.-+ \n(_é٣🙂a07",
    "a@b.c",
    "@d.e",
    "1.2.",
    "255",
    "256",
    "0001",
    "+1 555",
    "4111111111111111",
    "0000000",
]


@settings(deadline=None, database=None, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_rule_based_spans_match_reference_patterns(text):
    assert [
        span for span in find_candidate_spans(text) if span[0] in CERTAIN_KINDS
    ] == [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.mark.parametrize("unit", ["a", "1", "1.", "@", "+1", "Aa ", "a1"])
def test_long_repetitive_input_avoids_quadratic_runtime(unit):
    assert (
        "email",
        len(unit) * 200_000 + 1,
        len(unit) * 200_000 + 6,
    ) in find_candidate_spans(unit * 200_000 + " a@b.c")


def test_recovers_labeler_reliabilities_without_ground_truth():
    rng = np.random.default_rng(1)
    true_reliabilities = np.array([0.95, 0.9, 0.8, 0.72])
    labels = rng.choice([-1, 1], (40_000, 1))
    votes = np.where(rng.random((40_000, 4)) < true_reliabilities, labels, -labels) * (
        rng.random((40_000, 4)) < 0.6
    )
    assert estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    ) == pytest.approx(true_reliabilities, abs=0.015)


def test_classifier_detects_weakly_labeled_spans_and_learns_new_contexts(spark):
    redactions = {
        "🙂 Write to jo@mail.example.org from 10.0.0.1.": "🙂 Write to [EMAIL] from [IP].",
        "order 4111 1111 1111 1111, not 4111 1111 1111 1112": "order [CARD], not 4111 1111 1111 1112",
        "both +4222222222222 at once": "both [PHONE] at once",
        "Contact Mary Smith, who lives at 12 Elm Tree Road.": "Contact [NAME], who lives at [ADDRESS].",
        "her SSN is 078-05-1120, call (555) 010-4477": "her SSN is [NATIONAL_ID], call [LOCAL_PHONE]",
        "pay GB82 WEST 1234 5698 7654 32 now": "pay [BANK_ACCOUNT] now",
        'token = "9f8e7d6c5b4a39281706f5e4" was born 1990-02-03': 'token = "[SECRET]" was born [BIRTH_DATE]',
        "we interviewed Zorblat Quenya yesterday": "we interviewed [NAME] yesterday",
    }
    non_pii_texts = [
        "commit 0a1b2c3d4e5f60718293a4b5 released 2020-01-02",
        "the United States, The The The",
        "",
        None,
    ]
    known_names = product(["John", "Anna", "Luis", "Marie"], ["Lee", "Weber", "Doe"])
    training_texts = [
        f"we interviewed {first_name} {last_name} yesterday"
        for first_name, last_name in known_names
    ]
    long_text = prose("long", 100_000)
    texts = [
        *redactions,
        *non_pii_texts,
        *training_texts,
        *map(prose, range(20)),
        long_text + " a@b.org",
    ]
    documents_df = table(spark, [*enumerate(texts), (0, texts[0]), (None, texts[0])])

    spans_df = find_personal_data(documents_df).cache()
    assert spans_df.count() == len(texts) and [
        span.kind for span in collect_dict(spans_df, "doc_id", "spans")[0]
    ] == ["email", "ip"]
    result = collect_dict(
        documents_df.join(spans_df, "doc_id"),
        "text",
        redact_spans(col("text"), col("spans")),
    )
    expected = (
        dict(zip(texts, texts))
        | redactions
        | dict.fromkeys(training_texts, "we interviewed [NAME] yesterday")
    )
    assert result.pop(texts[-1]) == long_text + " [EMAIL]"
    assert result == {text: expected[text] for text in texts[:-1]}


def test_handles_text_without_candidates_and_empty_input(spark):
    assert collect_dict(
        find_personal_data(table(spark, [(1, "nothing here")])), "doc_id", "spans"
    ) == {1: []}
    assert find_personal_data(table(spark, [])).collect() == []
