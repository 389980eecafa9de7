"""Level progression, difficulty and churn metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, when

from playledger.functions.events import has_event_name
from playledger.functions.money import safe_divide
from playledger.operators.marts import (
    Measures,
    active_on,
    global_max_date,
    last_played,
    observed,
    count_measure,
    day_offset_between,
    aggregate_per_player,
)
from playledger.operators.ordering import group_total
from playledger.vocabulary import DAY, USER

LEVEL_START = "level_start"
LEVEL_COMPLETE = "level_complete"
LEVEL_FAIL = "level_fail"


def activation_measures() -> Measures:
    """Return the daily gameplay measures required by ``first_day_activation``."""
    return {"completions": count_measure(has_event_name(LEVEL_COMPLETE))}


def first_day_activation(player_days: DataFrame) -> DataFrame:
    """Compute the distribution of levels completed on each player's first day, split by day-1 retention."""
    day0_completions = F.sum(when(day_offset_between(0), col("completions")))
    group_cols = ["returned_day1"]
    outcomes = {"returned_day1": active_on(1), "levels_completed": day0_completions}
    return (
        aggregate_per_player(player_days, {**outcomes, "last_played": last_played()})
        .groupBy("cohort_date", *outcomes)
        .agg(count("*").alias("players"), global_max_date(F.max("last_played")))
        .filter(observed(1, col("horizon")))
        .groupBy(*outcomes)
        .agg(F.sum("players").alias("players"))
        .withColumn("levels", col("players") * col("levels_completed"))
        .withColumn(
            "share_of_group", safe_divide("players", group_total("players", group_cols))
        )
        .withColumn(
            "group_mean_levels",
            safe_divide(
                group_total("levels", group_cols), group_total("players", group_cols)
            ),
        )
        .drop("levels")
    )


def compute_fail_ratio_by_phase(gameplay: DataFrame) -> DataFrame:
    """Compute level failures per start for players' first active day versus all later days."""
    sessions = gameplay.groupBy(USER, DAY).agg(
        count_if(has_event_name(LEVEL_START)).alias("starts"),
        count_if(has_event_name(LEVEL_FAIL)).alias("fails"),
    )
    is_first_day = col(DAY) == F.min(DAY).over(Window.partitionBy(USER))
    return (
        sessions.withColumn("phase", when(is_first_day, "first").otherwise("later"))
        .groupBy("phase")
        .agg(
            count("*").alias("sessions"),
            F.sum("starts").alias("level_starts"),
            F.sum("fails").alias("level_fails"),
        )
        .withColumn("fail_ratio", safe_divide("level_fails", "level_starts"))
    )


def compute_level_outcomes(
    gameplay: DataFrame, horizon: Column, inactivity_days: int = 7
) -> DataFrame:
    """Count starts, outcomes and players per level, attributing churn to each player's highest started level.

    A player has churned after ``inactivity_days`` without activity. Non-level events are grouped under
    a null level so that the last active day can be computed in the same pass.
    """
    level = when(
        has_event_name(LEVEL_START, LEVEL_COMPLETE, LEVEL_FAIL), col("level")
    ).alias("level")
    outcomes = {"starts": LEVEL_START, "completes": LEVEL_COMPLETE, "fails": LEVEL_FAIL}
    player_levels = gameplay.groupBy(USER, level).agg(
        *(
            count_if(has_event_name(event)).alias(name)
            for name, event in outcomes.items()
        ),
        F.max(DAY).alias(DAY),
    )
    player_window = Window.partitionBy(USER)
    has_started = col("starts") > 0
    max_level = F.max(when(has_started, col("level"))).over(player_window)
    last_day = F.max(DAY).over(player_window)
    churned_at_level = (col("level") == col("furthest")) & (
        datediff(horizon, "last_day") >= inactivity_days
    )
    return (
        player_levels.withColumns({"furthest": max_level, "last_day": last_day})
        .filter(col("level").isNotNull())
        .withColumn("lost_here", churned_at_level)
        .groupBy("level")
        .agg(
            *(F.sum(name).alias(name) for name in outcomes),
            safe_divide(F.sum("fails"), F.sum("starts")).alias("fail_ratio"),
            count_if(has_started).alias("players"),
            count_if("lost_here").alias("lost_players"),
        )
    )


def count_attempts_per_player_level(gameplay: DataFrame) -> DataFrame:
    """Count attempts (completed or failed) and failures per player and level."""
    return (
        gameplay.filter(
            has_event_name(LEVEL_COMPLETE, LEVEL_FAIL) & col("level").isNotNull()
        )
        .groupBy(USER, "level")
        .agg(
            count("*").alias("attempts"),
            count_if(has_event_name(LEVEL_FAIL)).alias("fails"),
        )
    )
