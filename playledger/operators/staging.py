"""Stage raw feeds as flat, typed rows, without cleaning strings or deduplicating."""

from collections.abc import Sequence
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, timestamp_micros

from playledger.functions.dates import (
    date_range,
    parse_shard_date,
    format_shard_name,
    parse_strict_date,
)
from playledger.functions.events import (
    event_param,
    level_number,
    has_event_name,
    store_product,
)
from playledger.vocabulary import DAY, TIME_US, USER

FIRST_REPORTING_DAY = date(2018, 8, 1)
LAST_REPORTING_DAY = date(2018, 12, 31)


@cache
def _gameplay_columns(details: bool) -> tuple[Column, ...]:
    """Build the staged gameplay columns. Cached because most jobs need them and they take hundreds of JVM calls."""
    detail_columns = (
        [level_number().alias("level"), store_product().alias("product_id")]
        if details
        else []
    )
    return (
        col("event_timestamp").alias(TIME_US),
        timestamp_micros("event_timestamp").alias("event_timestamp"),
        parse_shard_date("shard_suffix").alias(DAY),
        col("event_name"),
        col(USER),
        col("geo.country"),
        col("platform"),
        col("device.category").alias("device_category"),
        col("device.operating_system").alias("device_os"),
        *(
            col(f"traffic_source.{field}").alias(f"traffic_source_{field}")
            for field in ("name", "medium", "source")
        ),
        event_param("engagement_time_msec", "int_value").alias("engagement_time_msec"),
        *detail_columns,
    )


def stage_gameplay(
    raw: DataFrame,
    start_date: date = FIRST_REPORTING_DAY,
    end_date: date = LAST_REPORTING_DAY,
    details: bool = False,
) -> DataFrame:
    """Flatten gameplay events from shards in the reporting range, dropping those with a null user ID.

    The event date comes from the shard, because device clocks can be off by days. ``details`` adds the
    ``level`` and ``product_id`` event parameters.
    """
    if start_date > end_date:
        raise ValueError(
            f"the reporting range starts on {start_date}, after its end on {end_date}"
        )
    shards = [format_shard_name(day) for day in date_range(start_date, end_date)]
    # The range filter prunes files; the IN list rejects in-range suffixes that are not valid dates.
    in_range = col("shard_suffix").between(shards[0], shards[-1])
    is_valid_date = expr(f"shard_suffix IN ({', '.join(map(repr, shards))})")
    return raw.filter(in_range & is_valid_date & col(USER).isNotNull()).select(
        *_gameplay_columns(details)
    )


def _stage_flat_feed(raw: DataFrame, *feed_columns: str) -> DataFrame:
    return raw.select(
        TIME_US,
        timestamp_micros(TIME_US).alias("event_timestamp"),
        parse_strict_date(DAY).alias(DAY),
        USER,
        "ga_session_id",
        "event_name",
        *feed_columns,
        "is_synthetic",
    )


def stage_ads(raw: DataFrame) -> DataFrame:
    """Convert every ad event to a typed row. Malformed dates become null and are never inferred from the timestamp."""
    return _stage_flat_feed(
        raw, "placement", "ad_unit", "country", "ad_network", "ecpm_usd", "revenue_usd"
    )


def stage_purchases(raw: DataFrame) -> DataFrame:
    """Convert every purchase to a typed row. Dates are parsed as in ``stage_ads``; ``payer_segment`` is unchanged."""
    return _stage_flat_feed(
        raw, "product_id", "product_category", "price_usd", "country", "payer_segment"
    )


def filter_attributable(events: DataFrame) -> DataFrame:
    """Keep staged events that can be attributed to both a user and a date."""
    return events.filter(col(USER).isNotNull() & col(DAY).isNotNull())


def filter_events(
    events: DataFrame,
    start_date: date | None = None,
    end_date: date | None = None,
    names: Sequence[str] = (),
) -> DataFrame:
    """Keep staged events with a non-null user ID, optionally filtered by inclusive date range and event name."""
    events = events.filter(col(USER).isNotNull())
    if start_date:
        events = events.filter(col(DAY) >= start_date)
    if end_date:
        events = events.filter(col(DAY) <= end_date)
    return events.filter(has_event_name(*names)) if names else events
