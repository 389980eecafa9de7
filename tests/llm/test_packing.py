"""Test best-fit packing against hand-computed plans and the round trip between texts and packed sequences."""

import base64
import re
from collections import defaultdict

import corpus_pipeline
from playledger.llm.packing import (
    PackingPlan,
    pack_best_fit,
    build_sequences,
    pack_documents,
    assemble_token_sequences,
    estimate_training_costs,
)
from playledger.llm.queries import SEQUENCE_COSTS, packed_sequences
from playledger.llm.tokenizer import Tokenizer
from tests.compare import executed_plans, collect_tuples
from tests.llm.corpus import prose, table

# Synthetic vocabulary with one token per byte.
BYTE_TOKENIZER = Tokenizer(
    b"\n".join(
        b"%s %d" % (base64.b64encode(bytes([value])), value) for value in range(256)
    )
)
COSTS = estimate_training_costs([64, 128, 256], overhead=16, model_width=128)


def test_best_fit_picks_tightest_gap_across_sequence_lengths():
    assert pack_best_fit([12, 9, 5, 1], {10: 9, 20: 20}) == PackingPlan(
        [0, 1, 0, 1], [0, 0, 12, 9], [17, 10], [20, 10]
    )


def test_best_fit_allocates_cheapest_length_per_token_then_downsizes():
    assert pack_best_fit([4, 4, 4, 4], {4: 5, 8: 8}).capacities == [8, 8]
    assert pack_best_fit([4, 4, 4, 4], {4: 3, 8: 8}).capacities == [4, 4, 4, 4]
    assert pack_best_fit([6, 6, 6], {6: 7, 10: 10}) == PackingPlan(
        [0, 1, 2], [0, 0, 0], [6, 6, 6], [6, 6, 6]
    )


def test_packing_round_trips_all_tokens_with_low_padding(spark):
    texts = {doc_id: prose(doc_id, 1 + doc_id % 23) for doc_id in range(300)}
    texts |= {
        300: prose("long", 3000),
        301: "",
        302: None,
        303: "x" * 255,
        304: "x" * 256,
        305: "y" * 20_000,
    }
    documents_df = table(spark, [*texts.items(), (0, texts[0]), (None, "no id")])
    plan_df = pack_documents(
        documents_df, BYTE_TOKENIZER, COSTS, pieces_per_shard=200
    ).cache()
    sequences = {
        row.sequence_id: row
        for row in assemble_token_sequences(
            documents_df, plan_df, BYTE_TOKENIZER
        ).collect()
    }

    restored = defaultdict(list)
    for piece in plan_df.orderBy("token_start").collect():
        sequence = sequences[piece.sequence_id]
        assert (
            len(sequence.input_ids)
            == piece.capacity
            == min(n for n in COSTS if n >= sum(sequence.piece_lengths))
        )
        restored[piece.doc_id] += sequence.input_ids[
            piece.offset : piece.offset + piece.n_tokens
        ]
    assert restored == {
        doc_id: [*(text or "").encode(), BYTE_TOKENIZER.end_of_text]
        for doc_id, text in texts.items()
    }
    assert sum(map(len, restored.values())) >= 0.97 * sum(
        len(row.input_ids) for row in sequences.values()
    )
    assert collect_tuples(
        pack_documents(
            documents_df.coalesce(1), BYTE_TOKENIZER, COSTS, pieces_per_shard=200
        )
    ) == collect_tuples(plan_df)


def test_query_and_final_pipeline_stage_return_padded_sequences_with_plan(
    spark, tmp_path
):
    texts = {doc_id: prose(doc_id, 10 * doc_id) for doc_id in range(30)} | {
        30: prose("long", 6000)
    }
    documents_df = table(spark, [*texts.items(), (1, texts[1]), (None, "no id")])
    tokenizer = Tokenizer.load()
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    plan_df = pack_documents(documents_df, tokenizer, SEQUENCE_COSTS)
    encode = tokenizer.encoder()
    expected = {}
    for piece in plan_df.collect():
        tokens = encode(texts[piece.doc_id])[
            piece.token_start : piece.token_start + piece.n_tokens
        ]
        sequence = expected.setdefault(
            (piece.sequence_id, 0), [tokenizer.end_of_text] * piece.capacity
        )
        sequence[piece.offset : piece.offset + piece.n_tokens] = tokens

    for packed_df in packed_sequences(
        spark, str(tmp_path)
    ), corpus_pipeline.pack_sequences(spark, documents_df, ""):
        assert {
            (row.sequence_id, row.offset): row.input_ids
            for row in packed_df.collect()
            if row.input_ids
        } == expected
        assert collect_tuples(packed_df, *plan_df.columns) == collect_tuples(plan_df)


def test_build_sequences_tokenizes_once_and_shuffles_tokens_once(spark, configured):
    configured({"spark.sql.adaptive.enabled": "false"})
    texts = {doc_id: prose(doc_id, 1 + doc_id % 50) for doc_id in range(5000)}
    documents_df = table(spark, [*texts.items(), (0, texts[0])])
    with executed_plans(spark) as plans:
        rows = build_sequences(documents_df, BYTE_TOKENIZER, COSTS).collect()
    plan_text = "\n".join(plans)
    assert len(re.findall(r"^\(\d+\) MapInArrow", plan_text, re.MULTILINE)) == 1
    assert (
        len(
            re.findall(
                r"^\(\d+\) Exchange\nInput.*\b(ids|first)#", plan_text, re.MULTILINE
            )
        )
        == 1
    )

    sequences = {row.sequence_id: row.input_ids for row in rows if row.offset == 0}
    restored = defaultdict(list)
    for piece in sorted(rows, key=lambda row: row.token_start):
        restored[piece.doc_id] += sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.n_tokens
        ]
    assert restored == {
        doc_id: [*text.encode(), BYTE_TOKENIZER.end_of_text]
        for doc_id, text in texts.items()
    }
    assert sorted(row[:-1] for row in rows) == sorted(
        map(tuple, pack_documents(documents_df, BYTE_TOKENIZER, COSTS).collect())
    )


def test_chunked_encoding_matches_full_text_encoding():
    tokenizer = Tokenizer.load()
    text = prose("text", 9000) + "\n\n  It's <|endoftext|> 玩"
    assert tokenizer.encoder()(text) == [
        *tokenizer.encoding().encode_ordinary(text),
        50256,
    ]


def test_empty_input_returns_no_rows(spark):
    documents_df = table(spark, [])
    assert (
        assemble_token_sequences(
            documents_df,
            pack_documents(documents_df, BYTE_TOKENIZER, COSTS),
            BYTE_TOKENIZER,
        ).collect()
        == []
    )
