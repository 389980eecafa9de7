"""A unified timeline of each player's gameplay, ad and purchase events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, lit, row_number

from playledger.operators.sampling import MAX_SINGLE_PARTITION_ROWS
from playledger.operators.staging import filter_events
from playledger.vocabulary import AD_IMPRESSION, PURCHASE, TIME_US, USER

KEY_GAMEPLAY_EVENTS = (
    "session_start",
    "first_open",
    "level_start",
    "level_complete",
    "level_fail",
)


def event_timeline(
    gameplay: DataFrame,
    ads: DataFrame,
    purchases: DataFrame,
    gameplay_events: Sequence[str] = KEY_GAMEPLAY_EVENTS,
) -> DataFrame:
    """Union key gameplay events, ad impressions and purchases, dropping rows with a null user ID or timestamp."""
    common_columns = [USER, TIME_US, "event_name", "country"]
    purchase_events = filter_events(purchases).withColumns(
        {"event_name": lit(PURCHASE), "revenue_usd": col("price_usd")}
    )
    impressions = filter_events(ads, names=[AD_IMPRESSION])
    return (
        filter_events(gameplay, names=gameplay_events)
        .select(*common_columns)
        .unionByName(
            impressions.select(*common_columns, "placement", "revenue_usd"),
            allowMissingColumns=True,
        )
        .unionByName(
            purchase_events.select(
                *common_columns, "revenue_usd", "product_id", "payer_segment"
            ),
            allowMissingColumns=True,
        )
        .filter(col(TIME_US).isNotNull())
    )


def filter_by_users(events: DataFrame, users: DataFrame) -> DataFrame:
    """Keep events whose user ID appears in ``users``."""
    return events.join(users.select(USER), USER, "left_semi")


def take_first_events(timeline: DataFrame, max_events: int) -> DataFrame:
    """Return the first ``max_events`` events ordered by user and time, numbered in ``position``.

    The limit is global rather than per user, so only the last user's history can be truncated.
    """
    if max_events > MAX_SINGLE_PARTITION_ROWS:
        raise ValueError(
            f"one task numbers these events, so they cannot exceed {MAX_SINGLE_PARTITION_ROWS}"
        )
    sort_columns = timeline.columns
    first_events = timeline.orderBy(*sort_columns).limit(max_events)
    return first_events.select(
        row_number().over(Window.orderBy(*sort_columns)).cast("long").alias("position"),
        *sort_columns,
    )


def count_by_event_type(timeline: DataFrame) -> DataFrame:
    """Count timeline events by event name."""
    return timeline.groupBy(col("event_name").alias("event_type")).agg(
        count("*").alias("events")
    )
