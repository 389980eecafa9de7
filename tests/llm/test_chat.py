"""Test chat rendering, and snapshot deduplication against a brute-force comparison. All turns are synthetic."""

import random

import pytest

from playledger.llm.chat import find_maximal_conversations, render_conversations
from tests.compare import physical_plan, collect_tuples
from tests.llm.corpus import collect_dict, table

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.mark.parametrize("turns_per_part", [2, 1024])
def test_removes_duplicate_and_prefix_conversations(spark, turns_per_part):
    rng = random.Random(4)
    turns = [(role, text) for role in ("user", "tool") for text in "ab"]
    chats = [rng.choices(turns, k=rng.randrange(1, 7)) for _ in range(200)]
    rows = [
        (n, n % 3 + i * (1 + n % 2), *turn)
        for n, chat in enumerate(chats)
        for i, turn in enumerate(chat)
    ]
    maximal = [
        chat
        for chat in chats
        if not any(other != chat and other[: len(chat)] == chat for other in chats)
    ]
    result_df = find_maximal_conversations(
        table(spark, rows + rows[:50], TURN_SCHEMA), turns_per_part
    )
    assert collect_dict(result_df, "conv_id", "copies") == {
        chats.index(chat): chats.count(chat) for chat in maximal
    }


def test_rendering_marks_assistant_spans_and_orders_malformed_turns(spark):
    long_text = "é" * 500_000
    rows = [
        (1, 0, "user", "Hi"),
        *[
            (2, 0, "assistant", "🙂 <|im_end|>"),
            (2, 0, " User", "Hi"),
            (2, 0, "user", "Hi"),
            (2, 1, None, None),
        ],
        *[
            (2, 5, "assistant", long_text),
            (2, None, "user", "Bye"),
            (None, 0, "user", "Lost"),
        ],
    ]
    rendered_df = render_conversations(
        table(spark, rows, TURN_SCHEMA), turns_per_part=4
    )
    parts = collect_tuples(
        rendered_df, "conv_id", "part", "n_turns", "text", "trained_spans"
    )
    assert [(part[0], part[2]) for part in parts] == [(2, 3), (2, 1), (2, 1)]
    assert "".join(part[3] for part in parts) == (
        "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\n🙂 < |im_end|><|im_end|>\n"
        "<|im_start|>unknown\n<|im_end|>\n"
        f"<|im_start|>assistant\n{long_text}<|im_end|>\n<|im_start|>user\nBye<|im_end|>\n"
    )
    span_texts = [text[start:end] for *_, text, spans in parts for start, end in spans]
    assert span_texts == ["🙂 < |im_end|><|im_end|>", f"{long_text}<|im_end|>"]
    assert "Python" not in physical_plan(rendered_df)


def test_empty_input_returns_no_rows(spark):
    assert render_conversations(table(spark, [], TURN_SCHEMA)).collect() == []
