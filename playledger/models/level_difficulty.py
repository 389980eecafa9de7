"""Joint estimation of level difficulty and player skill with a Rasch model.

An attempt fails with probability ``sigmoid(difficulty - skill)``, and both kinds of parameter have
a standard normal prior. There is one skill per player, and skills stay on the executors: given the
difficulties, each is solved independently by the task processing that player. Each iteration
therefore returns just two sums per level, which are used to update the difficulties.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    countDistinct,
    exp,
    greatest,
    least,
    lit,
    log,
    struct,
)

from playledger.models.kernels import level_terms
from playledger.sources.scratch import materialize
from playledger.vocabulary import USER

_TOLERANCE = 2e-4
_MAX_ITERATIONS = 500


def _with_derivatives(player_levels: DataFrame, levels: DataFrame) -> DataFrame:
    """Add each level's ``slope`` and ``curvature``. Per-player lists are bounded by the number of levels."""
    columns = ["level", "attempts", "fails", "difficulty"]
    partial_sums = (
        player_levels.join(levels.select("level", "difficulty"), "level")
        .groupBy(USER)
        .agg(collect_list(struct(*columns)).alias("history"))
        .select(*(f"history.{name}" for name in columns))
        .mapInArrow(
            lambda batches: map(level_terms, batches),
            "level bigint, slope double, curvature double",
        )
    )
    derivatives = partial_sums.groupBy("level").agg(
        F.sum("slope").alias("slope"), F.sum("curvature").alias("curvature")
    )
    return levels.join(derivatives, "level")


def fit_level_difficulty(player_levels: DataFrame) -> DataFrame:
    """Return each level's attempts, fails and estimated fail rate for a player of average skill.

    ``player_levels`` has ``attempts`` and ``fails`` per user and ``level``. Difficulties are never collected
    to the driver.
    """
    player_levels = materialize(player_levels)
    attempts = F.sum("attempts")
    fails = F.sum("fails")
    initial_difficulty = log((fails + 2) / (attempts - fails + 2)).alias("difficulty")
    levels = player_levels.groupBy("level").agg(
        attempts.alias("attempts"), fails.alias("fails"), initial_difficulty
    )
    parameter_count = sum(
        player_levels.agg(countDistinct(USER), countDistinct("level")).first()
    )

    gradient = col("slope") - col("difficulty")
    for _ in range(_MAX_ITERATIONS):
        derivatives = materialize(_with_derivatives(player_levels, levels))
        # Only the prior constrains a common shift of all parameters, so per-level updates alone converge slowly.
        shift = (derivatives.agg(F.sum(gradient)).first()[0] or 0.0) / max(
            2 * parameter_count, 1
        )
        step = greatest(
            least(gradient / (col("curvature") + 1) + shift, lit(1.0)), lit(-1.0)
        )
        levels = derivatives.withColumn("difficulty", col("difficulty") + step).drop(
            "slope", "curvature"
        )
        if derivatives.filter(F.abs(step) >= _TOLERANCE).isEmpty():
            fail_rate = 1 / (1 + exp(-col("difficulty")))
            return levels.select(
                "level", "attempts", "fails", fail_rate.alias("adjusted_fail_rate")
            )
    raise ArithmeticError(
        f"level difficulties did not settle in {_MAX_ITERATIONS} passes"
    )
