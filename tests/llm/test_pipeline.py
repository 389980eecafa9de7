"""Test that each pipeline stage drops exactly the records it targets. The low-quality text is synthetic."""

import numpy as np
import pytest

import corpus_pipeline
from playledger.llm import latent_space
from playledger.llm.quality import score_quality
from playledger.llm.training import is_held_out
from playledger.sources.scratch import materialize
from tests.compare import collect_tuples
from tests.llm.corpus import prose, table

QUESTION = prose("question", 40)


@pytest.fixture
def corpus_dir(spark, tmp_path):
    def write_corpus(rows: list[tuple], labels: list[tuple]) -> str:
        table(spark, rows, "text string, doc_id long, lang string").write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        table(spark, labels, "doc_id long, quality int").write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        table(spark, [(0, QUESTION)], "item_id long, text string").write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return str(tmp_path)

    return write_corpus


def test_each_stage_drops_only_expected_rows_from_previous_output(spark, corpus_dir):
    texts = {n: prose(n, 200) for n in range(60)} | {
        n: prose(n, 200).replace(" ", "### ") for n in range(60, 80)
    }
    texts |= {
        100: texts[1].lower(),
        101: texts[2] + " The end.",
        102: f"{prose(102)} {QUESTION}",
        103: None,
        104: "",
    }
    rows = [(text, n) for n, text in texts.items()] + [
        (texts[3], 3),
        (prose("no id"), None),
    ]
    input_dir = corpus_dir(rows, [(n, int(n < 60)) for n in range(80)])

    documents_df = source_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    expected_ids = {*texts, None}
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(60, 80), [1, 103, None], [101], [102]]
    ):
        documents_df, expected_ids = materialize(
            stage(spark, documents_df, input_dir)
        ), expected_ids.difference(dropped_ids)
        assert (
            documents_df.columns == source_df.columns
            and {row.doc_id for row in documents_df.collect()} == expected_ids
        )
    assert (
        documents_df.count() == len(expected_ids)
        and documents_df.exceptAll(source_df).isEmpty()
    )
    assert collect_tuples(
        corpus_pipeline.STAGES[-1][1](spark, documents_df, input_dir), "doc_id"
    ) == list(zip(sorted(expected_ids)))


def test_decontamination_model_uses_all_passages_of_large_corpus(
    spark, corpus_dir, monkeypatch
):
    original_svd = latent_space.right_singular_vectors
    weights = []

    def svd_spy(matrix, idf, rank):
        weights.extend(
            np.diag(latent_space._gram_product(matrix, idf, np.eye(len(idf))))[1:]
        )
        return original_svd(matrix, idf, rank)

    monkeypatch.setattr(latent_space, "right_singular_vectors", svd_spy)
    # Each text has 4,000 passages, and only the first contains a benchmark word.
    benchmark_words = sorted(set(QUESTION.lower().replace(".", "").split()))
    input_dir = corpus_dir(
        [(word + " x" * (16 * 4001 - 1), n) for n, word in enumerate(benchmark_words)],
        [],
    )
    uncontaminated_df = corpus_pipeline.keep_uncontaminated(
        spark, spark.read.parquet(f"{input_dir}/documents.parquet"), input_dir
    )
    assert uncontaminated_df.count() == len(benchmark_words)
    assert sum(weights) - 1 == pytest.approx(1 / 4000, rel=2e-3)


def test_quality_model_uses_all_training_labels_of_large_corpus(
    spark, tmp_path, monkeypatch
):
    quality_expr = "int(id % 4 > 0)"
    text_expr = f"if({quality_expr} = 1, 'A plain sentence.', '### | ###') AS text"
    documents_df = spark.range(80_000).selectExpr(
        "id AS doc_id", text_expr, f"{quality_expr} AS quality"
    )
    documents_df.drop("quality").write.parquet(f"{tmp_path}/documents.parquet")
    documents_df.drop("text").write.parquet(f"{tmp_path}/labels.parquet")
    (_, negative_count), (_, positive_count) = collect_tuples(
        documents_df.filter(~is_held_out()).groupBy("quality").count()
    )

    monkeypatch.setattr(
        corpus_pipeline,
        "drop_low_quality",
        lambda df, rules, _: score_quality(df, rules),
    )
    scored_df = corpus_pipeline.keep_good_quality(
        spark, documents_df.filter("doc_id < 2"), str(tmp_path)
    )
    (_, negative_score), (_, positive_score) = collect_tuples(scored_df)
    # The L1 penalty leaves a total residual of 0.5 per class, so the class counts can be recovered from the scores.
    assert (0.5 / negative_score, 0.5 / (1 - positive_score)) == pytest.approx(
        (negative_count, positive_count), rel=5e-3
    )


def test_empty_corpus_returns_empty_plan(spark, corpus_dir):
    assert corpus_pipeline.run(spark, corpus_dir([], [])).collect() == []
