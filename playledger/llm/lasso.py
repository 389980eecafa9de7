"""Lasso (L1-regularized) logistic regression on binary features.

Each Newton step minimizes a quadratic approximation of the loss by coordinate descent over an active set: the nonzero
weights plus the few with the largest KKT violations (Friedman, Hastie and Tibshirani, "Regularization paths for
generalized linear models via coordinate descent", 2010). A step needs only sums over the rows, which are computed per
task and reduced by Spark. Small tables are collected to the driver instead, since the overhead of a Spark job per sum
would far exceed the computation.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import islice
from operator import methodcaller

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame, Row

_ACTIVE_SET_INCREMENT = 16
_SWEEPS = 30
_DESCENT_STEPS = 50
_MAX_STEPS = 2000
_ROWS_PER_TASK = 50_000
_ROW_BATCH_SIZE = 4096


@dataclass(frozen=True)
class _Block:
    """A block of training rows. Row ``i`` represents ``counts[i]`` examples."""

    features: np.ndarray
    labels: np.ndarray
    counts: np.ndarray

    def groups(self, is_flipped: np.ndarray) -> np.ndarray:
        """Return a group id per feature, shared by columns that are equal after inverting the ``is_flipped`` ones."""
        return _column_group_ids(np.packbits(self.features ^ is_flipped, axis=0))

    def design(self, is_flipped: np.ndarray, feature_indices: np.ndarray) -> "_Block":
        """Build the design matrix block: an intercept column followed by the selected features, after flipping."""
        aligned = (self.features ^ is_flipped)[:, feature_indices]
        return replace(
            self, features=np.column_stack([np.ones(len(aligned), np.bool_), aligned])
        )

    def _log_odds(self, parameters: np.ndarray) -> np.ndarray:
        nonzero = np.flatnonzero(parameters)
        return np.einsum("ij,j->i", self.features[:, nonzero], parameters[nonzero])

    def loss_and_slopes(self, parameters: np.ndarray) -> np.ndarray:
        """Return the total log loss followed by its gradient, in one array."""
        log_odds = self._log_odds(parameters)
        residuals = np.exp(-np.logaddexp(0, -log_odds)) - self.labels
        loss = self.counts @ np.logaddexp(0, np.where(self.labels, -log_odds, log_odds))
        return np.append(
            loss, np.einsum("i,ij->j", self.counts * residuals, self.features)
        )

    def hessian(self, parameters: np.ndarray, active_set: np.ndarray) -> np.ndarray:
        """Return the Hessian of the total log loss, restricted to the parameters in ``active_set``."""
        probabilities = np.exp(-np.logaddexp(0, -self._log_odds(parameters)))
        scaled = (
            self.features[:, active_set]
            * np.sqrt(self.counts * probabilities * (1 - probabilities))[:, None]
        )
        return scaled.T @ scaled


def _map_blocks(
    blocks: _Block | RDD, map_func: Callable[[_Block], _Block]
) -> _Block | RDD:
    return blocks.map(map_func) if isinstance(blocks, RDD) else map_func(blocks)


def _map_reduce_blocks(
    blocks: _Block | RDD,
    map_func: Callable[[_Block], np.ndarray],
    reduce_func: Callable = np.add,
) -> np.ndarray:
    return (
        blocks.map(map_func).treeReduce(reduce_func)
        if isinstance(blocks, RDD)
        else map_func(blocks)
    )


def _column_group_ids(*rows: np.ndarray) -> np.ndarray:
    """Stack ``rows`` and return a group id per column, shared by identical columns."""
    return np.unique(np.vstack(rows), axis=1, return_inverse=True)[1]


def _minimize_by_descent(
    start: np.ndarray, slopes: np.ndarray, hessian: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    weights, slopes = start.copy(), slopes.copy()
    curvatures = hessian.diagonal() + 1e-9
    for _ in range(_SWEEPS):
        for i, (curvature, penalty) in enumerate(zip(curvatures, penalties)):
            linear_term = curvature * weights[i] - slopes[i]
            new_weight = (
                linear_term - min(max(linear_term, -penalty), penalty)
            ) / curvature
            slopes += hessian[i] * (new_weight - weights[i])
            weights[i] = new_weight
    return weights


def _minimize_by_linear_solve(
    start: np.ndarray, slopes: np.ndarray, hessian: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Minimize the penalized quadratic approximation with an active-set method.

    Coordinate descent converges slowly when features differ in only a few of many noisy examples.
    With fixed signs the penalty is linear, so each step solves a linear system. A weight leaves the active
    set when it would change sign, and once none does, the weight with the largest KKT violation enters.
    """
    damped_hessian = hessian + 1e-10 * (1 + hessian.max()) * np.eye(len(start))
    weights = start.copy()
    signs = np.sign(start * penalties)
    for _ in range(_SWEEPS * len(start)):
        active = (signs != 0) | (penalties == 0)
        step = np.zeros(len(start))
        gradient = slopes + damped_hessian @ (weights - start)
        step[active] = -np.linalg.solve(
            damped_hessian[np.ix_(active, active)],
            (gradient + penalties * signs)[active],
        )
        step_limits = np.divide(
            -weights, step, out=np.ones(len(start)), where=(weights + step) * signs < 0
        )
        weights += step_limits.min() * step
        if step_limits.min() < 1:
            weights[step_limits.argmin()] = signs[step_limits.argmin()] = 0
            continue
        gradient += damped_hessian @ step
        violations = np.where(active, 0, np.abs(gradient) - penalties)
        if violations.max() <= 1e-7:
            break
        signs[violations.argmax()] = -np.sign(gradient[violations.argmax()])
    return weights


def _newton_fit(
    design: _Block | RDD, penalties: np.ndarray, tolerance: float
) -> tuple[float, np.ndarray]:
    def compute_cost_and_gradient(point: np.ndarray) -> tuple[float, np.ndarray]:
        sums = _map_reduce_blocks(design, methodcaller("loss_and_slopes", point))
        return sums[0] + penalties @ np.abs(point), sums[1:]

    parameters = np.zeros(len(penalties))
    cost, gradient = compute_cost_and_gradient(parameters)
    for iteration in range(_MAX_STEPS):
        violations = np.abs(gradient + penalties * np.sign(parameters)) - penalties * (
            parameters == 0
        )
        if violations.max() <= tolerance:
            return float(parameters[0]), parameters[1:]

        active_set = np.union1d(
            np.flatnonzero(parameters),
            [0, *np.argsort(-violations, kind="stable")[:_ACTIVE_SET_INCREMENT]],
        )
        hessian = _map_reduce_blocks(
            design, methodcaller("hessian", parameters, active_set)
        )
        minimize = (
            _minimize_by_descent
            if iteration < _DESCENT_STEPS
            else _minimize_by_linear_solve
        )
        step = -parameters
        step[active_set] += minimize(
            parameters[active_set], gradient[active_set], hessian, penalties[active_set]
        )
        # Spark's reduction order is nondeterministic, so allow for floating-point error when comparing costs.
        while (trial := compute_cost_and_gradient(parameters + step))[0] > cost * (
            1 + 1e-12
        ):
            step = step / 2
        parameters, (cost, gradient) = parameters + step, trial
    raise ArithmeticError(f"the lasso did not settle in {_MAX_STEPS} steps")


def _fit(
    blocks: _Block | RDD, penalty: float, tolerance: float
) -> tuple[float, np.ndarray]:
    is_flipped = (blocks.first() if isinstance(blocks, RDD) else blocks).features[0]
    group_ids = _map_reduce_blocks(
        blocks, methodcaller("groups", is_flipped), _column_group_ids
    )
    unique_indices = np.unique(group_ids, return_index=True)[1]
    design = _map_blocks(blocks, methodcaller("design", is_flipped, unique_indices))
    intercept, group_weights = _newton_fit(
        design, np.append(0.0, np.full(len(unique_indices), penalty)), tolerance
    )
    weights = (group_weights / np.bincount(group_ids))[group_ids]
    return intercept + float(weights[is_flipped].sum()), np.where(
        is_flipped, -weights, weights
    )


def fit_lasso(
    features: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    penalty: float,
    tolerance: float = 1e-3,
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimize the total log loss plus ``penalty`` times the weights' L1 norm.

    Row ``i`` represents ``counts[i]`` examples, and both classes must be present. The fit converges when no
    parameter's KKT violation exceeds ``tolerance``, and raises ``ArithmeticError`` if it fails to converge.

    Features that are identical or complementary in every row split their weight evenly. This has the same cost as
    assigning it all to one of them, and acts as a majority vote on new rows where they disagree.
    """
    return _fit(_Block(features, labels, counts), penalty, tolerance)


def _pack_patterns(
    rows: Iterator[Row], batch_size: int
) -> Iterator[tuple[bytes, np.ndarray]]:
    while batch := list(islice(rows, batch_size)):
        patterns, counts = zip(*batch)
        yield b"".join(patterns), np.array(counts)


def _unpack_patterns(patterns: bytes, counts: np.ndarray, num_features: int) -> _Block:
    bits = np.unpackbits(
        np.frombuffer(patterns, np.uint8).reshape(len(counts), -1),
        axis=1,
        count=num_features + 1,
    )
    return _Block(bits[:, 1:].view(np.bool_), bits[:, 0], counts)


def fit_lasso_to_patterns(
    patterns: DataFrame, num_features: int, penalty: float, tolerance: float = 1e-3
) -> tuple[float, np.ndarray]:
    """Fit the same model as ``fit_lasso`` on any number of rows, each with a ``pattern`` and its example ``count``.

    A pattern is the label followed by ``num_features`` features, packed into bytes by ``numpy.packbits``.
    """
    rows = patterns.select("pattern", "count")
    num_partitions = math.ceil(patterns.count() / _ROWS_PER_TASK)
    if num_partitions == 1:
        (local_block,) = _pack_patterns(iter(sorted(rows.collect())), _ROWS_PER_TASK)
        return _fit(_unpack_patterns(*local_block, num_features), penalty, tolerance)
    partitioned = rows.repartition(num_partitions, "pattern").sortWithinPartitions(
        "pattern"
    )
    packed = partitioned.rdd.mapPartitions(
        lambda partition: _pack_patterns(partition, _ROW_BATCH_SIZE)
    ).cache()
    try:
        return _fit(
            packed.map(lambda block: _unpack_patterns(*block, num_features)),
            penalty,
            tolerance,
        )
    finally:
        packed.unpersist()
