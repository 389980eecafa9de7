"""Test held-out accuracy of the quality and toxicity classifiers. Low-quality and toxic examples are synthetic."""

import math

import numpy as np
import pandas as pd
import pytest

from playledger.llm import queries, toxicity
from playledger.llm.quality import (
    Rule,
    drop_low_quality,
    fit_rule_ensemble,
    score_quality,
    parse_tree_rules,
)
from playledger.llm.text_statistics import measure
from playledger.llm.toxicity import NoisyOrModel, fit_noisy_or, score_toxicity
from playledger.llm.words import Words
from tests.compare import collect_tuples
from tests.llm.corpus import collect_dict, prose, table

LABEL_SCHEMA = "doc_id long, label int"
EDGE_CASE_LABELS = [(None, 1), (900, None), (999_999, 0)]
INSULTS = ["gormless", "nincompoop", "dunderhead"]
TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(word for word in text.split()[:9] for _ in range(8)),
]


def test_parses_each_tree_branch_into_rule_with_tightest_bounds():
    tree = "  If (feature 0 <= 9.0)\n   If (feature 0 <= 2.5)\n   Else (feature 0 > 2.5)\n  Else (feature 0 > 9.0)\n"
    assert list(parse_tree_rules(tree)) == [
        Rule((("words", "<=", 9.0),)),
        Rule((("words", "<=", 2.5),)),
        Rule((("words", "<=", 9.0), ("words", ">", 2.5))),
        Rule((("words", ">", 9.0),)),
    ]


def test_sparse_rule_ensemble_classifies_held_out_documents(spark):
    texts = {
        n: (
            prose(n, 20 + n % 90)
            if n % 4
            else TEXT_CORRUPTIONS[n % 3](prose(n, 20 + n % 90))
        )
        for n in range(400)
    }
    edge_cases = {
        900: None,
        901: "",
        902: prose(1, 2000) + TEXT_CORRUPTIONS[1](prose(2, 90_000)),
        None: texts[1],
    }
    docs_df = table(spark, [*texts.items(), *edge_cases.items(), (1, texts[1])])
    labels = [(n, int(n % 4 > 0)) for n in range(300)]
    ensemble = fit_rule_ensemble(
        docs_df, table(spark, labels + labels[:9] + EDGE_CASE_LABELS, LABEL_SCHEMA)
    )

    scored = collect_tuples(score_quality(docs_df, ensemble))
    scores = dict(scored)
    assert len(scored) == 405 and 0 < len(ensemble.weights) < 40
    assert np.mean([(scores[n] >= 0.5) == (n % 4 > 0) for n in range(300, 400)]) >= 0.98
    assert (
        scores[900] == scores[901] and scores[None] == scores[1] and scores[902] < 0.3
    )

    statistics = measure([texts[300]])
    log_odds = ensemble.intercept + sum(
        weight
        * all(
            (statistics[name][0] > threshold) == (op == ">")
            for name, op, threshold in rule.conditions
        )
        for rule, weight in ensemble.weights.items()
    )
    assert scores[300] == pytest.approx(1 / (1 + math.exp(-log_odds)))
    filtered_df = drop_low_quality(docs_df, ensemble, 0.3)
    assert filtered_df.columns == docs_df.columns and collect_tuples(
        filtered_df, "doc_id"
    ) == [(n,) for n, score in scored if score >= 0.3]


def test_distributed_rule_fitting_is_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr("playledger.llm.quality._EXAMPLES_PER_TASK", 40)
    texts = [
        (n, prose(n, 20 + n % 90) if n % 4 else TEXT_CORRUPTIONS[n % 3](prose(n, 30)))
        for n in range(200)
    ]
    labels_df = table(
        spark, [(n, int(n % 4 > 0)) for n in range(150)], "doc_id int, label int"
    )
    ensemble = fit_rule_ensemble(table(spark, texts), labels_df)
    # With a single label slot, statistics are also computed for unlabelled texts.
    monkeypatch.setattr("playledger.llm.quality._LABEL_SLOTS", 1)
    assert (
        ensemble.weights
        and fit_rule_ensemble(table(spark, texts[::-1], partitions=5), labels_df)
        == ensemble
    )


def test_noisy_or_gradient_matches_finite_differences():
    bags = toxicity._Bags(
        *map(
            np.array,
            ([True, False, True], [2, 3, 1], [0, 0, 1], [0, 0, 1, 2], [0, 1, 1, 0]),
        )
    )
    x = np.array([0.7, 1.9, -2.0])
    expected = [
        (bags.loss_and_gradient(x + d)[0] - bags.loss_and_gradient(x - d)[0]) / 2e-6
        for d in 1e-6 * np.eye(3)
    ]
    assert bags.loss_and_gradient(x)[1] == pytest.approx(expected, rel=1e-5)


def test_locates_toxic_sentences_using_only_document_labels(spark):
    toxic_sentences = {
        n: f"{prose(-n, 4)[:-1]} {INSULTS[n % 3]} {prose(n + 0.5, 3).lower()}"
        for n in range(0, 600, 5)
    }
    texts = {
        n: f"🙂 {prose(n, 40)} {toxic_sentences.get(n, '')}\n{prose(-n - 1, 30)}"
        for n in range(600)
    }
    long_text = prose("long", 90_000)
    edge_cases = {
        900: None,
        901: "",
        902: long_text,
        903: f"{long_text} {toxic_sentences[0]}",
        None: texts[5],
    }
    docs_df = table(spark, [*texts.items(), *edge_cases.items(), (5, texts[5])])
    labels = [(n, int(n in toxic_sentences)) for n in range(450)]
    model = fit_noisy_or(
        docs_df,
        table(spark, labels + labels[:9] + EDGE_CASE_LABELS + [(901, 1)], LABEL_SCHEMA),
    )

    scored_df = score_toxicity(docs_df, model)
    actual = collect_dict(scored_df, "doc_id", "score", "offending")
    for n in range(450, 600):
        score, spans = actual[n]
        assert (score >= 0.5) == (n in toxic_sentences)
        assert [texts[n][start:end] for start, end, _ in spans] == (
            [toxic_sentences[n]] if n in toxic_sentences else []
        )
    assert (
        actual[900] == actual[901] == (0.0, [])
        and actual[None] == actual[5]
        and scored_df.count() == 606
    )
    assert actual[902][0] < 0.5 < actual[903][0]


def test_splits_sentences_on_full_width_punctuation_without_spaces(spark):
    text = "天气很好。你真蠢！明天见。"
    model = NoisyOrModel(
        pd.Index(Words.of(["蠢"]).hashes.view(np.int64)), np.array([20.0]), -10.0
    )
    (row,) = score_toxicity(table(spark, [(1, text)]), model).collect()
    assert [text[start:end] for start, end, _ in row.offending] == ["你真蠢"]


@pytest.mark.parametrize(
    "labels, quality", [([], 1 / 2), ([(1, 1)], 2 / 3), ([(1, 1), (2, 0)], 1 / 2)]
)
def test_uninformative_training_data_gives_constant_scores(spark, labels, quality):
    docs_df = table(spark, [(1, "Same."), (2, "Same.")])
    labels_df = table(spark, labels, LABEL_SCHEMA)
    ensemble = fit_rule_ensemble(docs_df, labels_df)
    model = fit_noisy_or(docs_df, labels_df)
    assert collect_dict(
        score_quality(docs_df, ensemble), "doc_id", "score"
    ) == pytest.approx({1: quality, 2: quality})
    assert (
        len(model.vocabulary) == 0
        and len(set(collect_tuples(score_toxicity(docs_df, model), "score"))) == 1
    )
    assert (
        score_quality(docs_df.limit(0), ensemble).collect()
        == score_toxicity(docs_df.limit(0), model).collect()
    )


@pytest.mark.parametrize(
    "query, label",
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_accuracy_on_sample_tables(spark, large_sample_data, query, label):
    joined_df = query(spark, large_sample_data).join(
        queries.read_table(spark, large_sample_data, "labels"), "doc_id"
    )
    y_pred, y_true = np.array(
        collect_tuples(joined_df.where("held_out"), "predicted", label)
    ).T
    assert len(y_true) > 500 and all(
        np.mean(y_pred[y_true == value] == value) >= 0.85 for value in (0, 1)
    )
