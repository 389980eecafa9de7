"""Uncertainty estimates for experiment results, without normality assumptions."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile, pmod, udf, xxhash64

from playledger.functions.money import safe_divide, total
from playledger.models.kernels import (
    chance_second_rate_is_higher,
    compute_bootstrap_sums,
)
from playledger.operators.experiments import ARMS
from playledger.operators.sampling import DEFAULT_SEED
from playledger.sources.scratch import materialize

_MAX_SHARDS = 1024


def with_win_probability(interim_results: DataFrame) -> DataFrame:
    """Add the posterior probability that treatment converts better than control at each interim analysis."""
    win_probability_udf = udf(chance_second_rate_is_higher, "double", useArrow=True)
    count_cols = (f"{arm}_{metric}" for arm in ARMS for metric in ("users", "buyers"))
    return interim_results.withColumn(
        "prob_treatment_better", win_probability_udf(*count_cols)
    )


def _arm_difference(amount: Column, arm_sizes: list[int]) -> Column:
    control, treatment = (
        safe_divide(total(amount, col("arm") == arm), lit(size))
        for arm, size in enumerate(arm_sizes)
    )
    return treatment - control


def bootstrap_difference(
    players: DataFrame,
    value_col: str,
    resamples: int = 4000,
    confidence: float = 0.95,
    seed: int = DEFAULT_SEED,
    values_per_shard: int = 2000,
) -> DataFrame:
    """Compute the difference in mean ``value_col`` (treatment minus control) with a percentile bootstrap interval.

    Resampling players is equivalent to a multinomial draw over an arm's distinct values, which are
    far fewer. Spark therefore counts the values, shards them by hash and resamples each shard in a task.
    Only the shard sizes, at most 1,024 per arm, are collected to the driver.
    """
    arm = (col("variant") == ARMS[1]).cast("int").alias("arm")
    histogram = materialize(
        players.groupBy(arm, col(value_col).cast("double").alias("value")).count()
    )
    shard_count = min(histogram.count() // values_per_shard + 1, _MAX_SHARDS)
    histogram = histogram.withColumn("shard", pmod(xxhash64("value"), lit(shard_count)))

    shard_sizes = np.zeros((len(ARMS), shard_count), dtype=np.int64)
    for arm_index, shard, size in (
        histogram.groupBy("arm", "shard").sum("count").collect()
    ):
        shard_sizes[arm_index, shard] = size
    arm_sizes = shard_sizes.sum(axis=1).tolist()
    user_count_cols = [
        lit(size).cast("long").alias(f"{name}_users")
        for name, size in zip(ARMS, arm_sizes)
    ]
    estimate_cols = ["difference_usd", "ci_low_usd", "ci_high_usd"]
    if not all(arm_sizes):
        null_cols = (lit(None).cast("double").alias(name) for name in estimate_cols)
        return players.sparkSession.range(1).select(*user_count_cols, *null_cols)

    def resample_shard(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        arm_index, shard = (item.as_py() for item in key)
        values, counts = (
            column.to_numpy()
            for column in table.sort_by("value").select(["value", "count"])
        )
        sums = compute_bootstrap_sums(
            values, counts, shard_sizes[arm_index], shard, resamples, [seed, arm_index]
        )
        return pa.table(
            {
                "arm": np.full(resamples, arm_index),
                "resample": np.arange(resamples),
                "amount": sums,
            }
        )

    tail_prob = (1 - confidence) / 2
    point_estimate = histogram.agg(
        _arm_difference(col("value") * col("count"), arm_sizes)
    ).scalar()
    return (
        histogram.groupBy("arm", "shard")
        .applyInArrow(resample_shard, "arm bigint, resample bigint, amount double")
        .groupBy("resample")
        .agg(_arm_difference(col("amount"), arm_sizes).alias("difference"))
        .agg(
            percentile("difference", tail_prob).alias("ci_low_usd"),
            percentile("difference", 1 - tail_prob).alias("ci_high_usd"),
        )
        .withColumn("difference_usd", point_estimate)
        .select(*user_count_cols, *estimate_cols)
    )
