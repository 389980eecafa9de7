"""Retention metrics for cohorts defined by first-seen date.

All metrics are right-censored at the horizon, the last date with any gameplay. A cohort that has not
yet reached a day offset is excluded at that offset, since it would otherwise count as churned.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from playledger.functions.money import safe_divide, rounded_ratio
from playledger.functions.rows import explode_records, unpivot_dimensions
from playledger.operators.marts import (
    active_on,
    global_max_date,
    is_active,
    last_played,
    observed,
    day_offset_between,
    aggregate_per_player,
)
from playledger.vocabulary import DAY, USER

MAX_OFFSET = 30
KEY_OFFSETS = (1, 7, 30)

# Typical day-N retention for casual puzzle games, keyed by day offset.
GENRE_BENCHMARKS = {0: 1.0, 1: 0.30, 7: 0.10, 14: 0.06, 30: 0.04}


def _explode_offsets(offsets: Sequence[int]) -> Column:
    return explode(lit(list(offsets)).cast("array<bigint>"))


def build_retention_cohorts(
    player_days: DataFrame,
    offsets: Sequence[int] = range(MAX_OFFSET + 1),
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute day-N retention per cohort and day offset, optionally grouped ``by`` player attributes.

    Each player has exactly one row at offset 0, so row counts give both cohort size and retained users.
    Offsets are exploded after this aggregation, per cohort rather than per player. The horizon is derived
    from the same counts to avoid another gameplay scan, so ``player_days`` must include all players.
    """
    cohort_keys = [*by, "cohort_date"]
    cohort_days = player_days.groupBy(*cohort_keys, "day_offset").agg(
        count("*").alias("seen"), count_if("is_active_today").alias("active")
    )
    retention_entry = when(
        col("day_offset") <= max(offsets),
        struct(col("day_offset").cast("long"), "active"),
    )
    cohorts = cohort_days.groupBy(*cohort_keys).agg(
        F.sum(when(day_offset_between(0), col("seen"))).alias("cohort_size"),
        map_from_entries(collect_list(retention_entry)).alias("returns"),
        global_max_date(
            F.max(when(col("active") > 0, date_add("cohort_date", "day_offset")))
        ),
    )
    retained = zeroifnull(try_element_at("returns", "day_offset"))
    return (
        cohorts.withColumn("day_offset", _explode_offsets(offsets))
        .filter(observed(col("day_offset"), col("horizon")))
        .select(
            *cohort_keys, "day_offset", "cohort_size", retained.alias("retained_users")
        )
        .withColumn("retention_rate", safe_divide("retained_users", "cohort_size"))
    )


def compute_weighted_retention(cohorts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute retention per day offset, weighted by cohort size so that small cohorts do not distort it."""
    return (
        cohorts.groupBy(*by, "day_offset")
        .agg(
            F.sum("cohort_size").alias("cohort_size"),
            F.sum("retained_users").alias("retained_users"),
        )
        .withColumn("retention_rate", safe_divide("retained_users", "cohort_size"))
    )


def day_n_retention(day_offset: int) -> Column:
    """Return an aggregate over cohort rows for weighted retention at ``day_offset``, null if none has reached it."""
    retained, cohort_size = (
        F.sum(when(day_offset_between(day_offset), col(name)))
        for name in ("retained_users", "cohort_size")
    )
    return safe_divide(retained, cohort_size)


def build_retention_curve(cohorts: DataFrame) -> DataFrame:
    """Build the published weighted retention curve, rounded to four decimals and sorted by day offset."""
    return (
        compute_weighted_retention(cohorts)
        .select(
            "day_offset",
            col("cohort_size").alias("cohort_size_total"),
            col("retained_users").alias("retained_total"),
            rounded_ratio("retained_users", "cohort_size", 4).alias(
                "weighted_retention"
            ),
        )
        .orderBy("day_offset")
    )


def compare_with_benchmarks(
    cohorts: DataFrame, benchmarks: Mapping[int, float] = GENRE_BENCHMARKS
) -> DataFrame:
    """Compare weighted retention with the benchmark at each day offset, reporting the gap in percentage points."""
    rates = cohorts.agg(
        *(day_n_retention(day).alias(f"day_{day}") for day in benchmarks)
    )
    records = (
        {
            "day_offset": lit(day).cast("long"),
            "retention_rate": col(f"day_{day}"),
            "benchmark": float(rate),
        }
        for day, rate in benchmarks.items()
    )
    gap = 100 * (col("retention_rate") - col("benchmark"))
    return rates.select(explode_records(records)).withColumn("gap_points", gap)


def compute_retention_by_dimension(
    segmented_cohorts: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Compute weighted retention for each dimension separately, from cohorts grouped by all ``dimensions``."""
    unpivoted = segmented_cohorts.select(
        "day_offset", "cohort_size", "retained_users", unpivot_dimensions(dimensions)
    )
    return compute_weighted_retention(unpivoted, by=["dimension", "dimension_value"])


def compute_conditional_retention(
    player_days: DataFrame, offset_pairs: Sequence[tuple[int, int]] = ((1, 7), (7, 30))
) -> DataFrame:
    """Compute the share of players active at one day offset who are also active at a later one.

    Also returns ``retention_ratio``, the ratio of the two unconditional rates. It is often reported as
    conditional retention, but can exceed 1 because it does not track the same players.
    """
    offsets = sorted({offset for pair in offset_pairs for offset in pair})
    activity_flags = {f"active_{offset}": active_on(offset) for offset in offsets}
    players = aggregate_per_player(
        player_days, {**activity_flags, "last_played": last_played()}
    )
    groups = players.groupBy("cohort_date", *activity_flags).agg(
        count("*").alias("size"), global_max_date(F.max("last_played"))
    )

    def count_players(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("size"))))

    def is_observed(offset: int) -> Column:
        return observed(offset, col("horizon"))

    def unconditional_rate(offset: int) -> Column:
        return safe_divide(
            count_players(col(f"active_{offset}")), count_players(is_observed(offset))
        )

    records = []
    for start, end in offset_pairs:
        in_base = col(f"active_{start}") & is_observed(end)
        base_users = count_players(in_base)
        returned_users = count_players(in_base & col(f"active_{end}"))
        records.append(
            {
                "from_day": start,
                "to_day": end,
                "base_users": base_users,
                "returned_users": returned_users,
                "conditional_rate": safe_divide(returned_users, base_users),
                "retention_ratio": safe_divide(
                    unconditional_rate(end), unconditional_rate(start)
                ),
            }
        )
    return groups.select(explode_records(records))


def compute_rolling_retention(
    signals: DataFrame, max_offset: int = MAX_OFFSET
) -> DataFrame:
    """Compute rolling retention per cohort, counting players active on or after each day offset."""
    lifespans = signals.groupBy(USER).agg(
        F.min(DAY).alias("cohort_date"),
        F.max(when(is_active(), col(DAY))).alias("last_active_date"),
    )
    is_retained = datediff("last_active_date", "cohort_date") >= col("day_offset")
    return (
        lifespans.groupBy("cohort_date", "last_active_date")
        .agg(count("*").alias("count"), global_max_date(col("last_active_date")))
        .withColumn("day_offset", _explode_offsets(range(max_offset + 1)))
        .filter(observed(col("day_offset"), col("horizon")))
        .groupBy("cohort_date", "day_offset")
        .agg(
            F.sum("count").alias("cohort_size"),
            F.sum(when(is_retained, col("count")).otherwise(0)).alias(
                "surviving_users"
            ),
        )
        .withColumn("rolling_rate", safe_divide("surviving_users", "cohort_size"))
    )


def find_restated_cells(published: DataFrame, current: DataFrame) -> DataFrame:
    """Return the ``published`` cohort cells that have different counts in ``current`` or are missing from it."""
    join_keys = ["cohort_date", "day_offset"]

    def prefix_metrics(cohorts: DataFrame, prefix: str) -> DataFrame:
        short_names = {
            "cohort_size": "size",
            "retained_users": "retained",
            "retention_rate": "rate",
        }
        return cohorts.withColumnsRenamed(
            {old: f"{prefix}_{new}" for old, new in short_names.items()}
        )

    return (
        prefix_metrics(published, "old")
        .join(prefix_metrics(current, "new"), join_keys, "left")
        .fillna(0, ["new_size", "new_retained"])
        .filter(
            (col("old_size") != col("new_size"))
            | (col("old_retained") != col("new_retained"))
        )
        .select(
            *join_keys,
            "old_size",
            "new_size",
            "old_retained",
            "new_retained",
            "old_rate",
            "new_rate",
        )
    )
