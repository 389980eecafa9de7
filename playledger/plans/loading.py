"""Jobs that ingest source files into the raw tables."""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    countDistinct,
    count_if,
    date_format,
)

from playledger.functions.events import has_event_name
from playledger.functions.money import total, cast_decimals_to_double
from playledger.plans.warehouse import Warehouse
from playledger.sources.deliveries import append_new_files, replace_with_delivery
from playledger.sources.feeds import Feeds
from playledger.sources.schemas import AD_EVENTS, GAME_EVENTS, IAP_EVENTS, LOAD_DATE
from playledger.sources.scratch import resolve_output_dir
from playledger.vocabulary import AD_REVENUE, DAY, TIME_US, USER


def _summarize_load(
    df: DataFrame, group_col: str, is_invalid: Column, revenue: Column
) -> DataFrame:
    summary = df.groupBy(group_col).agg(
        count("*").alias("row_count"),
        countDistinct(USER).alias("users"),
        count_if(col(USER).isNull() | is_invalid).alias("faulty_rows"),
        revenue.alias("revenue_usd"),
    )
    return cast_decimals_to_double(summary)


def load_ad_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    loaded_before: date | None = None,
) -> DataFrame:
    """Append new ad event files to the raw table, and summarize the table by load date."""
    table = Feeds(spark, resolve_output_dir(spark, out_dir)).loaded_table(AD_EVENTS)
    append_new_files(table, Feeds(spark, data_dir, loaded_before), AD_EVENTS)
    is_invalid = col(TIME_US).isNull() | ~col("is_synthetic")
    return _summarize_load(
        table.read(),
        LOAD_DATE,
        is_invalid,
        total("revenue_usd", has_event_name(AD_REVENUE)),
    )


def load_iap_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    loaded_before: date | None = None,
) -> DataFrame:
    """Overwrite the raw purchase table with a full snapshot, and summarize it by source date string."""
    table = Feeds(spark, resolve_output_dir(spark, out_dir)).loaded_table(IAP_EVENTS)
    replace_with_delivery(table, Feeds(spark, data_dir, loaded_before), IAP_EVENTS)
    return _summarize_load(
        table.read(), DAY, col("price_usd").isNull(), total("price_usd")
    )


def load_game_shards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    loaded_before: date | None = None,
) -> DataFrame:
    """Append new gameplay events to ``game_events/events_<shard>``, and summarize each shard.

    Late rows go to their original shard, and shards without new rows are unchanged. ``out_dir`` can then serve
    as any job's ``data_dir``. ``staged_rows`` counts the rows of each shard that reach the staging view.
    """
    raw_feeds = Feeds(spark, resolve_output_dir(spark, out_dir))
    table = raw_feeds.loaded_table(GAME_EVENTS)
    append_new_files(table, Feeds(spark, data_dir, loaded_before), GAME_EVENTS)
    if not table.partitions:
        raw_feeds = replace(
            raw_feeds, substitutes={GAME_EVENTS: raw_feeds.read(GAME_EVENTS, files=[])}
        )
    grouped_events = raw_feeds.read(GAME_EVENTS).groupBy(
        "shard_suffix", USER, LOAD_DATE
    )
    shard_stats = (
        grouped_events.agg(
            count("*").alias("rows"),
            F.sum(array_size("event_params.key")).alias("entries"),
        )
        .groupBy("shard_suffix")
        .agg(
            F.sum("rows").alias("row_count"),
            countDistinct(USER).alias("users"),
            countDistinct(LOAD_DATE).alias("deliveries"),
            F.sum("entries").alias("param_entries"),
        )
    )
    staged_by_day = (
        Warehouse(raw_feeds).gameplay.groupBy(DAY).agg(count("*").alias("staged_rows"))
    )
    staged_by_shard = staged_by_day.select(
        date_format(DAY, "yyyyMMdd").alias("shard_suffix"), "staged_rows"
    )
    return shard_stats.join(staged_by_shard, "shard_suffix", "left").fillna(0)
