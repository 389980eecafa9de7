"""Fitted retention curves that extrapolate beyond the observed day offsets."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    exp,
    lit,
    log,
    sequence,
    sort_array,
    struct,
    udf,
    when,
)

from playledger.models.kernels import fit_decay
from playledger.operators.marts import day_offset_between

FORECAST_DAY = 90


def fit_curves(
    retention: DataFrame, group_col: str, penalty: float = 0.01
) -> DataFrame:
    """Fit ``sigmoid(a + b ln day)`` to each group's pooled retention from day 1 onwards.

    Each group's counts per day offset are collected into a short array, so the fit runs on a single row.
    The small ridge ``penalty`` keeps the coefficients finite for groups with 0% or 100% retention.
    """

    @udf("array<double>", useArrow=True)
    def fit_curve(days, cohort_sizes, retained):
        return fit_decay(
            np.array(days), np.array(cohort_sizes), np.array(retained), penalty
        )

    def predict_rate(day: Column | int) -> Column:
        return 1 / (1 + exp(-col("curve")[0] - col("curve")[1] * log(lit(day))))

    groups = retention.groupBy(group_col).agg(
        F.sum(when(day_offset_between(1), col("cohort_size"))).alias("players"),
        sort_array(
            collect_list(struct("day_offset", "cohort_size", "retained_users"))
        ).alias("ages"),
    )
    forecast_days = sequence(lit(1), lit(FORECAST_DAY))
    return (
        groups.filter(col("players") > 0)
        .withColumn(
            "curve",
            fit_curve("ages.day_offset", "ages.cohort_size", "ages.retained_users"),
        )
        .select(
            group_col,
            "players",
            predict_rate(1).alias("fitted_d1"),
            predict_rate(30).alias("fitted_d30"),
            predict_rate(FORECAST_DAY).alias(f"forecast_d{FORECAST_DAY}"),
            aggregate(
                forecast_days, lit(0.0), lambda acc, day: acc + predict_rate(day)
            ).alias("expected_return_days"),
        )
    )
