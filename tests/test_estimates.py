"""Tests that approximate and fitted results match brute-force references within their stated error bounds."""

import math
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pytest

from playledger.functions.dates import date_range
from playledger.models import kernels, uncertainty
from playledger.models.level_difficulty import fit_level_difficulty
from playledger.operators.levels import count_attempts_per_player_level
from playledger.plans import experiments, gameplay, payers, retention
from playledger.plans.warehouse import open_warehouse
from tests.compare import defined, collect_tuples


@pytest.fixture(params=["messy_data", "sample_data"])
def data(request):
    return request.getfixturevalue(request.param)


def assert_rank_within_error(
    values, estimate: float, quantile: float, rank_error: float
) -> None:
    values = np.asarray(values)
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (quantile + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - rank_error) * len(values) - 1


def fit_ridge_logistic(
    design: np.ndarray, trials: np.ndarray, successes: np.ndarray, penalty: float
) -> np.ndarray:
    """Maximize the log-likelihood minus ``penalty`` times the squared weights, using dense, damped Newton steps."""
    weights = np.zeros(design.shape[1])
    for _ in range(500):
        probability = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (successes - trials * probability) - 2 * penalty * weights
        if np.abs(gradient).max() < 1e-4 * penalty:
            return weights
        hessian = (
            design.T * trials * probability * (1 - probability)
        ) @ design + 2 * penalty * np.eye(len(weights))
        weights += np.linalg.solve(hessian, gradient) / 2
    raise AssertionError("no convergence")


def test_approx_active_users_are_within_five_percent(spark, data):
    users_by_date = defaultdict(set)
    for row in defined(
        "stage_gameplay", data, "SELECT DISTINCT event_date, user_pseudo_id FROM result"
    ).to_pylist():
        users_by_date[row["event_date"]].add(row["user_pseudo_id"])
    estimates = collect_tuples(gameplay.approx_active_users(spark, data))
    assert [row[0] for row in estimates] == date_range(
        min(users_by_date), max(users_by_date)
    )
    for event_date, *counts in estimates:
        for count, window_days in zip(counts, (1, 7, 30)):
            exact = len(
                set().union(
                    *(
                        users_by_date[event_date - timedelta(offset)]
                        for offset in range(window_days)
                    )
                )
            )
            assert abs(count - exact) <= (max(0.05 * exact, 2) if exact else 0)


def test_level_difficulty_matches_joint_ridge_logistic_fit(spark, messy_data):
    # Two synthetic players add one level with a 100% failure rate and one with no failures.
    edge_cases = spark.sql(
        "VALUES ('weak', 1L, 3L, 3L), ('weak', 90L, 9L, 9L), ('ann', 91L, 20L, 0L)"
    )
    attempts_df = count_attempts_per_player_level(
        open_warehouse(spark, messy_data).gameplay
    ).union(edge_cases)
    pdf = attempts_df.toArrow().to_pandas()
    users, levels = (
        np.unique(pdf[name], return_inverse=True)[1]
        for name in ("user_pseudo_id", "level")
    )
    design = np.hstack(
        [np.eye(levels.max() + 1)[levels], -np.eye(users.max() + 1)[users]]
    )
    difficulty = fit_ridge_logistic(
        design, pdf.attempts.to_numpy(), pdf.fails.to_numpy(), 0.5
    )[: levels.max() + 1]

    fitted = collect_tuples(fit_level_difficulty(attempts_df))
    assert [row[:3] for row in fitted] == list(
        pdf.groupby("level")[["attempts", "fails"]].sum().itertuples()
    )
    assert [row[3] for row in fitted] == pytest.approx(
        (1 / (1 + np.exp(-difficulty))).tolist(), rel=0.002
    )


def exact_win_probability(
    trials_a: int, successes_a: int, trials_b: int, successes_b: int
) -> float:
    """Return P(rate B > rate A) using the closed-form sum for Beta posteriors with integer parameters."""

    def log_beta(x: float, y: float) -> float:
        return math.lgamma(x) + math.lgamma(y) - math.lgamma(x + y)

    a = successes_a + 1
    b = trials_a - successes_a + 1
    d = trials_b - successes_b + 1
    terms = (
        log_beta(a + i, b + d) - math.log(d + i) - log_beta(1 + i, d) - log_beta(a, b)
        for i in range(successes_b + 1)
    )
    return sum(map(math.exp, terms))


@pytest.mark.parametrize(
    "counts",
    [
        (0, 0, 0, 0),
        (1, 1, 1, 0),
        (3, 0, 0, 0),
        (5, 5, 7, 7),
        (10**9, 0, 2, 0),
        (2, 0, 10**9, 3),
        (10**9, 2, 10**9, 5),
    ]
    + [(10**7, 40_000, 10**7, 40_300)],
)
def test_win_probability_matches_closed_form_for_extreme_counts(counts):
    assert kernels.chance_second_rate_is_higher(*counts) == pytest.approx(
        exact_win_probability(*counts), abs=0.002
    )


def assert_confidence_interval(
    result, control: np.ndarray, treatment: np.ndarray
) -> None:
    rng = np.random.default_rng(0)
    differences = np.subtract(
        *(
            rng.choice(arm, (20_000, len(arm))).mean(axis=1)
            for arm in (treatment, control)
        )
    )
    bounds = np.quantile(differences, [0.01, 0.045, 0.955, 0.99])
    assert result[:3] == pytest.approx(
        (len(control), len(treatment), treatment.mean() - control.mean())
    )
    assert bounds[0] - 1e-9 <= result.ci_low_usd <= bounds[1] + 1e-9
    assert bounds[2] - 1e-9 <= result.ci_high_usd <= bounds[3] + 1e-9


def test_sharded_bootstrap_matches_reference_and_is_deterministic(spark):
    control = np.array([4.0])
    treatment = np.append(np.zeros(60), np.random.default_rng(1).lognormal(1, 1.5, 40))
    arms = pa.table(
        {
            "variant": ["control"] + ["treatment"] * 100,
            "usd": np.append(control, treatment),
        }
    )
    first, second = (
        uncertainty.bootstrap_difference(
            spark.createDataFrame(arms).repartition(n), "usd", values_per_shard=5
        ).first()
        for n in (1, 4)
    )
    assert_confidence_interval(first, control, treatment)
    assert first == second


@pytest.mark.parametrize(
    "job, expected_rows",
    [
        (gameplay.approx_active_users, 0),
        (gameplay.level_difficulty_fit, 0),
        (retention.retention_curve_fit, 0),
        (experiments.sequential_price_test, 0),
        (experiments.price_test_bootstrap, 1),
        (payers.approx_segment_cutoffs, 6),
    ],
)
def test_empty_input_produces_no_estimates(spark, empty_data, job, expected_rows):
    assert [row[-1] for row in job(spark, empty_data).collect()] == [
        None
    ] * expected_rows
