"""Models that predict player outcomes from their first days of activity.

To avoid leakage, features use only those days and exclude the payer segment, which is derived from
later spending. A fixed 25% of players is held out to evaluate each model.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    log1p,
    percentile_approx,
    when,
)

from playledger.functions.events import has_event_name
from playledger.functions.hashing import is_held_out
from playledger.functions.money import safe_divide, total
from playledger.models.linear import LABEL_COL, LinearModel, fit_amount, fit_chance
from playledger.operators.marts import (
    Measures,
    active_on,
    observed,
    count_measure,
    day_offset_between,
    aggregate_per_player,
)
from playledger.operators.ordering import compute_cumulative_counts
from playledger.vocabulary import USER

PREDICTION_COL = "prediction"

_COUNTED_EVENTS = (
    "first_open",
    "session_start",
    "level_complete",
    "level_fail",
    "store_open",
    "iap_attempt",
    "app_remove",
)
_SUM_COLUMNS = (
    "gameplay_event_count",
    "ad_impression_count",
    "iap_purchase_count",
    *_COUNTED_EVENTS,
)
FEATURES = tuple(
    f"log_{name}"
    for name in (*_SUM_COLUMNS, "active_days", "idle_days", "ad_cents", "iap_usd")
)


def feature_measures() -> Measures:
    """Return the daily event counts that the features need in addition to the fact table's measures."""
    return {name: count_measure(has_event_name(name)) for name in _COUNTED_EVENTS}


def _feature_aggregates(last_day: int) -> Measures:
    """Build per-player feature aggregates, log-transformed so shared devices and whales do not dominate."""
    in_window = day_offset_between(0, last_day)
    is_active = in_window & col("is_active_today")
    raw_features = {
        name: F.sum(when(in_window, col(name))) for name in _SUM_COLUMNS
    } | {
        "active_days": count_if(is_active),
        "idle_days": last_day
        - coalesce(F.max(when(is_active, col("day_offset"))), lit(0)),
        "ad_cents": total("ad_revenue_usd", in_window) * 100,
        "iap_usd": total("iap_revenue_usd", in_window),
    }
    return {
        f"log_{name}": log1p(greatest(expr.cast("double"), lit(0.0)))
        for name, expr in raw_features.items()
    }


def _calibration_metrics() -> list[Column]:
    return [
        count("*").alias("test_players"),
        avg(LABEL_COL).alias("mean_outcome"),
        avg(PREDICTION_COL).alias("mean_prediction"),
    ]


def chance_quality(scored: DataFrame) -> DataFrame:
    """Return one row of classification metrics: calibration and exact ROC AUC."""
    score_counts = compute_cumulative_counts(scored, PREDICTION_COL, sums=[LABEL_COL])
    positives = F.sum(LABEL_COL)
    total_count = F.sum("count")
    rank_sum = F.sum(col(LABEL_COL) * (col("rows_ahead") + (col("count") + 1) / 2))
    auc = safe_divide(
        rank_sum - positives * (positives + 1) / 2,
        positives * (total_count - positives),
    )
    return scored.agg(*_calibration_metrics()).withColumn(
        "area_under_roc", score_counts.agg(auc).scalar()
    )


def amount_quality(scored: DataFrame) -> DataFrame:
    """Return one row of regression metrics: calibration, MAE and the top predicted decile's share of actuals."""
    in_top_decile = (
        col(PREDICTION_COL)
        >= scored.agg(percentile_approx(PREDICTION_COL, 0.9)).scalar()
    )
    return scored.withColumn("in_top_tenth", in_top_decile).agg(
        *_calibration_metrics(),
        avg(F.abs(col(PREDICTION_COL) - col(LABEL_COL))).alias("mean_absolute_error"),
        safe_divide(
            F.sum(when(col("in_top_tenth"), col(LABEL_COL))), F.sum(LABEL_COL)
        ).alias("top_tenth_share"),
    )


@dataclass(frozen=True)
class Predictor:
    """A player prediction task, with its feature window and the day offset at which the label is known."""

    name: str
    last_feature_day: int
    outcome_day: int
    outcome: Callable[[], Column]
    fit: Callable[..., LinearModel]
    quality: Callable[[DataFrame], DataFrame]

    def examples(self, player_days: DataFrame, horizon: Column) -> DataFrame:
        """Build one row per player with a complete feature window. ``label`` is null until the outcome is observed."""
        early_usd = total(
            "total_revenue_usd", day_offset_between(0, self.last_feature_day)
        )
        aggregates = {
            **_feature_aggregates(self.last_feature_day),
            "early_usd": early_usd,
            LABEL_COL: self.outcome().cast("double"),
        }
        return (
            aggregate_per_player(player_days, aggregates)
            .filter(observed(self.last_feature_day, horizon))
            .withColumn(
                LABEL_COL, when(observed(self.outcome_day, horizon), col(LABEL_COL))
            )
            .withColumn("is_test", is_held_out(USER))
        )

    def train(self, examples: DataFrame) -> LinearModel:
        """Fit the model on the labelled players in the training split."""
        return self.fit(
            examples.filter(~col("is_test") & col(LABEL_COL).isNotNull()), FEATURES
        )

    def assess(self, scored: DataFrame) -> DataFrame:
        """Evaluate predictions on the labelled players in the test split."""
        return self.quality(scored.filter(col("is_test") & col(LABEL_COL).isNotNull()))


DAY1_RETURN = Predictor(
    "day1_return",
    last_feature_day=0,
    outcome_day=1,
    outcome=lambda: active_on(1),
    fit=fit_chance,
    quality=chance_quality,
)
PAYER_PROPENSITY = Predictor(
    "payer_propensity",
    last_feature_day=1,
    outcome_day=30,
    outcome=lambda: bool_or(day_offset_between(2, 30) & col("is_paying_today")),
    fit=fit_chance,
    quality=chance_quality,
)
LATER_REVENUE = Predictor(
    "later_revenue",
    last_feature_day=7,
    outcome_day=30,
    outcome=lambda: total("total_revenue_usd", day_offset_between(8, 30)),
    fit=fit_amount,
    quality=amount_quality,
)
PREDICTORS = {
    predictor.name: predictor
    for predictor in (DAY1_RETURN, PAYER_PROPENSITY, LATER_REVENUE)
}
