"""Test the lasso solver against closed-form solutions and Spark ML's LogisticRegression."""

import math

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors

from playledger.llm.lasso import fit_lasso, fit_lasso_to_patterns

ONE_FEATURE = (
    np.array([[False], [False], [True], [True]]),
    np.array([0, 1, 0, 1]),
    np.array([30, 10, 5, 55]),
)


def test_single_feature_fit_matches_closed_form():
    intercept, (weight,) = fit_lasso(*ONE_FEATURE, penalty=2)
    assert (intercept, intercept + weight) == pytest.approx(
        (math.log(12 / 28), math.log(53 / 7)), abs=1e-3
    )


def test_duplicate_and_negated_features_split_weight_evenly():
    feature, labels, counts = ONE_FEATURE
    intercept, (weight,) = fit_lasso(feature, labels, counts, penalty=2)
    shifted_intercept, weights = fit_lasso(
        np.hstack([feature, ~feature, feature]), labels, counts, penalty=2
    )
    assert [shifted_intercept, *weights] == pytest.approx(
        [intercept + weight / 3, weight / 3, -weight / 3, weight / 3]
    )


def test_large_penalty_yields_intercept_only_model():
    intercept, (weight,) = fit_lasso(*ONE_FEATURE, penalty=17)
    assert weight == 0 and intercept == pytest.approx(math.log(65 / 35), abs=1e-3)


def test_weights_are_finite_with_separable_labels_and_duplicate_or_constant_features():
    features = np.array([[True, True, True, False], [False, False, True, False]])
    intercept, weights = fit_lasso(
        features, np.array([1, 0]), np.array([40_000, 10_000]), penalty=0.5
    )
    assert intercept + features @ weights == pytest.approx(
        [math.log(79_999), -math.log(19_999)], abs=0.01
    )


def test_weights_match_spark_ml_on_noisy_labels(spark):
    rng = np.random.default_rng(0)
    features = rng.random((300, 24)) < 0.4
    counts = rng.integers(1, 5, 300)
    labels = (
        2 * features[:, 0] - 3 * features[:, 1] + rng.logistic(size=300) > 0
    ).astype(int)
    rows = list(
        zip(map(Vectors.dense, features.tolist()), labels.tolist(), counts.tolist())
    )
    estimator = LogisticRegression(
        weightCol="count",
        regParam=6 / counts.sum(),
        elasticNetParam=1,
        standardization=False,
    )
    expected = estimator.fit(
        spark.createDataFrame(rows, ["features", "label", "count"]).coalesce(1)
    )

    intercept, weights = fit_lasso(features, labels, counts, penalty=6)
    assert [intercept, *weights] == pytest.approx(
        [expected.intercept, *expected.coefficients.toArray()], abs=0.01
    )
    assert 2 <= np.count_nonzero(weights) < 24


def test_distributed_fit_matches_local_fit_without_collecting(spark, monkeypatch):
    rng = np.random.default_rng(1)
    features = rng.random((600, 12)) < 0.4
    counts = rng.integers(1, 5, 600)
    labels = 2 * features[:, 0] - 3 * features[:, 1] + rng.logistic(size=600) > 0
    # Add the negation of the first feature and a copy of the second that differs in one row.
    features = np.column_stack(
        [features, ~features[:, 0], features[:, 1] ^ (np.arange(600) == 7)]
    )
    rows = list(
        zip(
            map(bytes, np.packbits(np.column_stack([labels, features]), axis=1)),
            counts.tolist(),
        )
    )
    patterns_df = spark.createDataFrame(rows, "pattern binary, count long")

    monkeypatch.setattr("playledger.llm.lasso._ROWS_PER_TASK", 100)
    monkeypatch.setattr(
        type(patterns_df), "collect", lambda _: pytest.fail("the table was gathered")
    )
    intercept, weights = fit_lasso_to_patterns(patterns_df, 14, penalty=6)
    assert [intercept, *weights] == pytest.approx(
        np.append(*fit_lasso(features, labels, counts, penalty=6)), abs=1e-3
    )
    assert weights[0] == -weights[12] > 0 and weights[1] != weights[13]


def test_converges_on_millions_of_noisy_examples_with_nearly_collinear_features():
    rng = np.random.default_rng(2)
    features = np.vstack(
        [[True] * 40, [False] * 40, rng.random((150, 40)) < 0.5]
    ).repeat(2, axis=0)
    labels = np.arange(304) % 2
    counts = np.append([400_000, 3_600_000, 900_000, 100_000], rng.integers(1, 30, 300))
    intercept, weights = fit_lasso(features, labels, counts, penalty=0.5)

    residuals = counts * (1 / (1 + np.exp(-intercept - features @ weights)) - labels)
    gradient = residuals @ features
    is_active = weights != 0
    assert (
        residuals.sum() == pytest.approx(0, abs=2e-3) and np.abs(gradient).max() < 0.502
    )
    assert gradient[is_active] == pytest.approx(
        -0.5 * np.sign(weights[is_active]), abs=2e-3
    )
