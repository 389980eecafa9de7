"""Ordered funnels: a step is reached at its earliest event strictly after the previous step.

Min and max timestamps per step resolve most of a funnel and use partial aggregation, so they scale to very
active users. Individual events are only read for the few users who could go on to reach a later step.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, zeroifnull

from playledger.functions.events import has_event_name
from playledger.functions.money import safe_divide
from playledger.functions.rows import explode_records
from playledger.operators.screening import prefilter_by_key_hash
from playledger.sources.scratch import materialize
from playledger.vocabulary import PURCHASE, TIME_US, USER

PURCHASE_STEPS = ("session_start", "level_complete", PURCHASE)
STORE_STEPS = ("store_open", "bundle_view", "iap_attempt", PURCHASE)


def _compute_step_bounds(
    events: DataFrame, keys: Sequence[str], steps: Sequence[str]
) -> DataFrame:
    """Compute the first step's earliest timestamp (``entered``) and each step's latest (``last_<n>``) per key."""
    if len(set(steps)) < len(steps):
        raise ValueError("the steps of a funnel must have different event names")
    step_times = [when(has_event_name(name), col(TIME_US)) for name in steps]
    last_times = (
        F.max(time).alias(f"last_{step}")
        for step, time in enumerate(step_times, start=1)
    )
    step_events = events.filter(has_event_name(*steps) & col(USER).isNotNull())
    return materialize(
        step_events.groupBy(*keys).agg(
            F.min(step_times[0]).alias("entered"), *last_times
        )
    )


def _find_steps_reached(
    bounds: DataFrame, events: DataFrame, keys: Sequence[str], steps: Sequence[str]
) -> DataFrame:
    """Return one row per key and ``step`` reached.

    A key reaches a step if it entered the previous step before this step's last event. The exact entry
    time is only needed when the following step also has a later event.
    """

    def has_later_event(step: int) -> Column:
        return col(f"last_{step}") > col("entered")

    in_funnel = bounds.filter(col("entered").isNotNull())
    reached = in_funnel.select(*keys, lit(1).alias("step"))
    if len(steps) > 2:
        candidates = in_funnel.filter(has_later_event(2) & has_later_event(3))
        intermediate_events = events.filter(has_event_name(*steps[1:-1])).select(
            *keys, "event_name", TIME_US
        )
        events = materialize(
            prefilter_by_key_hash(intermediate_events, candidates, keys)
        )
    for step, name in enumerate(steps[1:], start=2):
        in_funnel = in_funnel.filter(has_later_event(step))
        reached = reached.union(in_funnel.select(*keys, lit(step)))
        if step < len(steps):
            # Both join sides are plain scans, so AQE can split partitions skewed by a very active user.
            joined = in_funnel.filter(has_later_event(step + 1)).join(
                events.filter(has_event_name(name)), list(keys)
            )
            later_events = joined.filter(col(TIME_US) > col("entered")).groupBy(
                *in_funnel.drop("entered").columns
            )
            in_funnel = later_events.agg(F.min(TIME_US).alias("entered"))
            in_funnel = materialize(in_funnel) if step + 1 < len(steps) else in_funnel
    return reached


def _count_users_per_step(num_steps: int) -> list[Column]:
    return [
        count_if(col("step") == step).alias(f"users_{step}")
        for step in range(1, num_steps + 1)
    ]


def _explode_step_metrics(steps: Sequence[str]) -> Column:
    user_counts = [zeroifnull(f"users_{step}") for step in range(1, len(steps) + 1)]
    return explode_records(
        {
            "step": index + 1,
            "event_name": name,
            "users": user_counts[index],
            "share_of_previous": safe_divide(
                user_counts[index], user_counts[index - 1] if index else lit(None)
            ),
            "share_of_first": safe_divide(user_counts[index], user_counts[0]),
        }
        for index, name in enumerate(steps)
    )


def build_funnel_events(gameplay: DataFrame, purchases: DataFrame) -> DataFrame:
    """Union detailed gameplay events with purchases. The payment feed is the source of truth for purchases."""
    columns = [USER, TIME_US, "product_id"]
    gameplay_events = gameplay.filter(~has_event_name(PURCHASE)).select(
        *columns, "event_name"
    )
    return gameplay_events.union(purchases.select(*columns, lit(PURCHASE)))


def compute_funnel(
    events: DataFrame, steps: Sequence[str] = PURCHASE_STEPS
) -> DataFrame:
    """Return one row per step with its user count and conversion rates from the previous and first steps."""
    reached = _find_steps_reached(
        _compute_step_bounds(events, [USER], steps), events, [USER], steps
    )
    return reached.agg(*_count_users_per_step(len(steps))).select(
        _explode_step_metrics(steps)
    )


def compute_product_funnels(
    events: DataFrame, products: DataFrame, steps: Sequence[str] = STORE_STEPS
) -> DataFrame:
    """Compute a funnel for each row of ``products``. The first step has no product and is shared by all funnels."""
    keys = [USER, "product_id"]
    bounds = _compute_step_bounds(
        events.withColumn(
            "product_id", when(~has_event_name(steps[0]), col("product_id"))
        ),
        keys,
        steps,
    )
    # Each user has at most one entry row here. The join fans it out only to products with a second-step event.
    entries = bounds.select(USER, "entered").dropna()
    product_bounds = materialize(
        bounds.drop("entered")
        .dropna(subset=["product_id", "last_2"])
        .join(entries, USER)
    )
    reached = _find_steps_reached(product_bounds, events, keys, steps)
    return (
        products.select("product_id")
        .join(
            reached.groupBy("product_id").agg(*_count_users_per_step(len(steps))),
            "product_id",
            "left",
        )
        .withColumn("users_1", entries.agg(count("*")).scalar())
        .select("product_id", _explode_step_metrics(steps))
    )
