"""Compute the results of any 50/50 A/B test from its experiment definition."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_add,
    datediff,
    lit,
    sqrt,
    struct,
    var_samp,
    when,
)

from playledger.functions.events import has_event_name
from playledger.functions.hashing import CONTROL, TREATMENT, variant
from playledger.functions.money import safe_divide, total
from playledger.functions.rows import explode_records
from playledger.operators.marts import Measures, count_measure
from playledger.operators.payers import segment_by_percentile, compute_spend_per_payer
from playledger.sources.scratch import materialize
from playledger.vocabulary import DAY, USER

METRICS = ("revenue", "conversion", "retention")


@dataclass(frozen=True)
class Experiment:
    """An A/B test that observes players for ``window_days`` from entry. Purchases of ``products`` are conversions.

    Players enter on ``entry_date`` if set, otherwise on the date of their first gameplay ``entry_event``
    if that is set, otherwise on their first-seen date. If ``segment`` is set, the audience is limited
    to payers in that segment, based on their spend before ``entry_date``.
    """

    name: str
    window_days: int
    products: tuple[str, ...]
    entry_event: str | None = None
    entry_date: date | None = None
    segment: str | None = None

    def __post_init__(self) -> None:
        if self.segment and not self.entry_date:
            raise ValueError(
                f"{self.name} needs an entry date as of which to take its segment"
            )


def entry_measures(experiments: Sequence[Experiment]) -> Measures:
    """Return the daily entry event counts required by ``compute_player_outcomes``."""
    entry_events = (experiment.entry_event for experiment in experiments)
    return {
        f"entries_{i}": count_measure(has_event_name(event))
        for i, event in enumerate(entry_events)
        if event
    }


def conversion_measures(experiments: Sequence[Experiment]) -> Measures:
    """Return the daily purchase counts required by ``compute_player_outcomes``."""
    return {
        f"bought_{i}": count_measure(col("product_id").isin(*experiment.products))
        for i, experiment in enumerate(experiments)
    }


def _entry_date(index: int, experiment: Experiment) -> Column:
    if experiment.entry_date:
        return lit(experiment.entry_date)
    if experiment.entry_event:
        return F.min(when(col(f"entries_{index}") > 0, col(DAY))).over(
            Window.partitionBy(USER)
        )
    return col("cohort_date")


def _aggregate_outcome(index: int, experiment: Experiment) -> Column:
    """Aggregate a player's days into a struct of the observation window's end date (``closes``) and ``METRICS``."""
    days_since_entry = datediff(DAY, f"entry_{index}")
    in_window = days_since_entry.between(0, experiment.window_days - 1)
    return struct(
        date_add(F.min(f"entry_{index}"), experiment.window_days).alias("closes"),
        total("iap_revenue_usd", in_window).alias("revenue"),
        bool_or(in_window & (col(f"bought_{index}") > 0))
        .cast("int")
        .alias("conversion"),
        bool_or((days_since_entry == experiment.window_days) & col("is_active_today"))
        .cast("int")
        .alias("retention"),
    )


def _build_audience(purchases: DataFrame, experiment: Experiment) -> DataFrame:
    spend = materialize(
        compute_spend_per_payer(purchases.filter(col(DAY) < experiment.entry_date))
    )
    return segment_by_percentile(spend, "spend_usd").select(
        USER, (col("segment") == experiment.segment).alias("is_in")
    )


def compute_player_outcomes(
    player_days: DataFrame, purchases: DataFrame, experiments: Sequence[Experiment]
) -> DataFrame:
    """Compute each player's ``outcome_<n>`` per experiment, null unless they entered and their window has closed.

    All experiments are evaluated in one pass, which also yields the latest date with any gameplay.
    """
    indexed_experiments = list(enumerate(experiments))
    last_played = F.max(when(col("is_active_today"), col(DAY))).alias("last_played")
    players = materialize(
        player_days.withColumns(
            {
                f"entry_{i}": _entry_date(i, experiment)
                for i, experiment in indexed_experiments
            }
        )
        .groupBy(USER)
        .agg(
            last_played,
            *(
                _aggregate_outcome(i, experiment).alias(f"outcome_{i}")
                for i, experiment in indexed_experiments
            ),
        )
    )
    horizon = players.agg(F.max("last_played")).scalar()
    for i, experiment in indexed_experiments:
        outcome = col(f"outcome_{i}")
        is_eligible = outcome["closes"] <= horizon
        if experiment.segment:
            players = players.join(_build_audience(purchases, experiment), USER, "left")
            is_eligible = is_eligible & col("is_in")
        players = players.withColumn(f"outcome_{i}", when(is_eligible, outcome)).drop(
            "is_in"
        )
    return players


def compare_arms(outcomes: DataFrame, experiments: Sequence[Experiment]) -> DataFrame:
    """Compute each arm's sample size and mean, and the lift with its standard error, per experiment and metric."""

    def build_record(index: int, experiment: Experiment, metric: str) -> dict:
        values = {
            arm: when(col(f"arm_{index}") == arm, col(f"outcome_{index}.{metric}"))
            for arm in arms
        }
        means = {
            arm: safe_divide(F.sum(value), count(value))
            for arm, value in values.items()
        }
        return {
            "experiment": experiment.name,
            "metric": metric,
            **{f"{arm}_users": count(value) for arm, value in values.items()},
            **{f"{arm}_mean": mean for arm, mean in means.items()},
            "lift": means[TREATMENT] - means[CONTROL],
            "lift_stderr": sqrt(
                sum(
                    safe_divide(var_samp(value), count(value))
                    for value in values.values()
                )
            ),
        }

    arms = (CONTROL, TREATMENT)
    indexed_experiments = list(enumerate(experiments))
    with_arms = outcomes.withColumns(
        {
            f"arm_{i}": variant(experiment.name, USER)
            for i, experiment in indexed_experiments
        }
    )
    return with_arms.select(
        explode_records(
            build_record(i, experiment, metric)
            for i, experiment in indexed_experiments
            for metric in METRICS
        )
    )
