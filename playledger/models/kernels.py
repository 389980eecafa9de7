"""Numeric kernels that run in Python on the executors, on data already aggregated by Spark."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NEWTON_STEPS = 200
_NEWTON_TOLERANCE = 1e-9
_GRID_POINTS = 8192
_GRID_SIGMAS = 12


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Compute the logistic function."""
    return 1 / (1 + np.exp(np.minimum(-x, 700)))


def _beta_posterior_grid(successes: int, trials: int) -> tuple[np.ndarray, np.ndarray]:
    """Return bin edges and probability masses of a rate's Beta posterior (uniform prior) around its mean."""
    mean = (successes + 1) / (trials + 2)
    half_width = _GRID_SIGMAS * np.sqrt(mean * (1 - mean) / (trials + 3))
    edges = np.linspace(
        max(mean - half_width, 0), min(mean + half_width, 1), _GRID_POINTS + 1
    )
    midpoints = (edges[:-1] + edges[1:]) / 2
    log_density = successes * np.log(midpoints) + (trials - successes) * np.log1p(
        -midpoints
    )
    masses = np.exp(log_density - log_density.max())
    return edges, masses / masses.sum()


def chance_second_rate_is_higher(
    trials_a: int, successes_a: int, trials_b: int, successes_b: int
) -> float:
    """Return the posterior probability that rate B exceeds rate A. Runtime is independent of the counts."""
    edges_a, masses_a = _beta_posterior_grid(successes_a, trials_a)
    edges_b, masses_b = _beta_posterior_grid(successes_b, trials_b)
    cdf_a = np.interp(
        (edges_b[:-1] + edges_b[1:]) / 2, edges_a, np.append(0, masses_a.cumsum())
    )
    return float(np.clip(masses_b @ cdf_a, 0, 1))


def fit_decay(
    days: np.ndarray, cohort_sizes: np.ndarray, retained: np.ndarray, penalty: float
) -> list[float]:
    """Fit a ridge-penalised logistic regression of retention on log(day), returning the intercept and slope."""
    design = np.column_stack([np.ones(len(days)), np.log(days)])
    weights = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        rate = sigmoid(design @ weights)
        gradient = design.T @ (retained - cohort_sizes * rate) - 2 * penalty * weights
        hessian = (
            design.T * cohort_sizes * rate * (1 - rate)
        ) @ design + 2 * penalty * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        # Damp the Newton step so no log-odds changes by more than 1, which prevents overshooting.
        weights += step / max(1, np.abs(design @ step).max())
        if np.abs(step).max() < _NEWTON_TOLERANCE:
            return weights.tolist()
    raise ArithmeticError(f"a decay curve did not settle in {_NEWTON_STEPS} steps")


def compute_bootstrap_sums(
    values: np.ndarray,
    counts: np.ndarray,
    shard_sizes: np.ndarray,
    shard: int,
    resamples: int,
    seed: list[int],
) -> np.ndarray:
    """Compute one shard's partial sum for each bootstrap resample of a value histogram.

    All shards use the same seed to allocate each resample's draws across shards, then each samples its
    allocation from its own values. Combined, this is exactly equivalent to a single multinomial draw.
    """
    shard_draws = np.random.default_rng(seed).multinomial(
        shard_sizes.sum(), shard_sizes / shard_sizes.sum(), resamples
    )
    rng = np.random.default_rng([*seed, shard + 1])
    probabilities = counts / counts.sum()
    return np.array(
        [
            rng.multinomial(draws, probabilities) @ values
            for draws in shard_draws[:, shard]
        ]
    )


def _flatten_list_column(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """Flatten a list column into a NumPy array."""
    return batch[column].flatten().to_numpy()


def level_terms(players: pa.RecordBatch) -> pa.RecordBatch:
    """Estimate each player's skill given the difficulties, then sum the derivatives per level.

    ``players`` has the parallel list columns ``level``, ``attempts``, ``fails`` and ``difficulty``. The result
    holds the slope and curvature of the log-likelihood with respect to each difficulty, with skills profiled out.
    """
    attempts, fails, difficulty = (
        _flatten_list_column(players, name)
        for name in ("attempts", "fails", "difficulty")
    )
    lengths = players["level"].value_lengths().to_numpy()
    player_indices = np.repeat(np.arange(len(lengths)), lengths)

    skill = np.zeros(len(lengths))
    for _ in range(_NEWTON_STEPS):
        fail_prob = sigmoid(difficulty - skill[player_indices])
        residual = fails - attempts * fail_prob
        variance = attempts * fail_prob * (1 - fail_prob)
        skill_curvature = 1 + np.bincount(player_indices, variance)
        step = -(np.bincount(player_indices, residual) + skill) / skill_curvature
        if np.abs(step).max(initial=0) < _NEWTON_TOLERANCE:
            break
        skill += np.clip(step, -1, 1)
    else:
        raise ArithmeticError(f"player skills did not settle in {_NEWTON_STEPS} steps")

    derivatives = {
        "slope": residual,
        "curvature": variance * (1 - variance / skill_curvature[player_indices]),
    }
    levels = players["level"].flatten().dictionary_encode()
    sums = {
        name: np.bincount(levels.indices.to_numpy(), values)
        for name, values in derivatives.items()
    }
    return pa.record_batch({"level": levels.dictionary, **sums})
