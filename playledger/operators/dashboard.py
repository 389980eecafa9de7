"""Metrics for the studio dashboard, in a long-format table that any charting tool can pivot."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit

from playledger.functions import ColumnOrName, as_column
from playledger.functions.money import safe_divide
from playledger.operators.retention import GENRE_BENCHMARKS, compute_weighted_retention
from playledger.operators.revenue import (
    compute_daily_kpis,
    compute_revenue_split,
    aggregate_player_value,
)
from playledger.vocabulary import DAY

OVERALL = "all"


def _build_tile(
    name: str,
    df: DataFrame,
    label: ColumnOrName,
    value: ColumnOrName,
    users: Column | None = None,
) -> DataFrame:
    return df.select(
        lit(name).alias("tile"),
        as_column(label).cast("string").alias("label"),
        as_column(value).cast("double").alias("value"),
        lit(users).cast("long").alias("users"),
    )


def build_tiles(
    fact: DataFrame,
    players: DataFrame,
    cohorts: DataFrame,
    offsets: Sequence[int] = tuple(GENRE_BENCHMARKS),
) -> DataFrame:
    """Return one row per tile and label. The ARPDAU tile only includes revenue from active users."""
    retention_curve = compute_weighted_retention(
        cohorts.filter(col("day_offset").isin(*offsets))
    )
    day_or_overall = coalesce(col(DAY).cast("string"), lit(OVERALL))
    tiles = [
        _build_tile(
            "arpdau",
            compute_daily_kpis(fact.filter("is_active_today")),
            DAY,
            "arpdau_usd",
        ),
        _build_tile(
            "retention",
            retention_curve,
            concat(lit("D"), "day_offset"),
            "retention_rate",
        ),
        _build_tile(
            "conversion",
            aggregate_player_value(players),
            lit(OVERALL),
            safe_divide("payers", "users"),
        ),
        _build_tile(
            "cohort_revenue",
            aggregate_player_value(players, "first_seen_date"),
            "first_seen_date",
            "ltv_usd",
        ),
        _build_tile(
            "segment_revenue",
            aggregate_player_value(players, "payer_segment"),
            "payer_segment",
            "ltv_usd",
            col("users"),
        ),
        _build_tile(
            "total_revenue",
            compute_revenue_split(fact),
            day_or_overall,
            "total_revenue_usd",
        ),
    ]
    return reduce(DataFrame.union, tiles)
