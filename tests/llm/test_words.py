"""Test the vectorized word splitter and text statistics against plain Python references."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playledger.llm.probminhash import ShingleSets, probability_jaccard
from playledger.llm.text_statistics import STATISTICS, measure
from playledger.llm.words import Words
from tests.llm.corpus import prose


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAbé9 .\n—玩の한🙂", max_size=30), min_size=1, max_size=6))
def test_words_match_reference_regex_and_hash_consistently(texts):
    expected = [re.findall(r"[玩の]|[^\W玩の]+", text.lower()) for text in texts]
    words = Words.of(texts)
    tokens = [
        words.batch.joined[start:end].lower()
        for start, end in zip(words.starts, words.ends)
    ]
    assert tokens == sum(expected, []) and words.counts.tolist() == list(
        map(len, expected)
    )
    assert (
        len(set(zip(tokens, words.hashes)))
        == len(set(tokens))
        == len(set(words.hashes))
    )


def test_chunking_long_text_preserves_word_hashes():
    part = prose("part", 1000) + " "
    assert (
        Words.of([part * 150]).hashes.tolist() == Words.of([part]).hashes.tolist() * 150
    )


def test_cjk_text_with_one_changed_character_is_near_duplicate():
    text = "".join(chr(ord("一") + n) for n in range(104))
    shingle_sets = ShingleSets.of([text, f"{text[:50]}の{text[51:]}"], 5)
    assert probability_jaccard(*shingle_sets.each()) == pytest.approx(95 / 105)


def test_statistics_match_hand_computed_values():
    stats = measure(["Go go GO!\nab # 12\nab # 12", ""])
    assert {name: values[0] for name, values in stats.items()} == {
        "words": 7,
        "mean_word_length": 2,
        "words_per_line": 7 / 3,
        "upper_share": 3 / 10,
        "digit_share": 4 / 17,
        "stop_share": 0,
        "exclamation_share": 1 / 17,
        "symbol_share": 2 / 17,
        "stutter_share": 2 / 7,
        "repeated_word_share": 4 / 7,
        "repeated_pair_share": 2 / 6,
        "repeated_line_share": 1 / 3,
    }
    assert tuple(stats) == STATISTICS and not any(
        values[1] for values in stats.values()
    )


def test_repeated_word_share_is_stable_across_text_lengths():
    short_share, long_share = measure([prose("short", 1000), prose("long", 200_000)])[
        "repeated_word_share"
    ]
    assert abs(long_share - short_share) < 0.05
