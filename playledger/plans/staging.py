"""Staging views: typed, flattened raw feeds registered as temporary views without being persisted."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playledger.functions.dates import date_range
from playledger.operators import staging
from playledger.plans.warehouse import get_reporting_range
from playledger.sources.feeds import Feeds
from playledger.sources.schemas import AD_EVENTS, GAME_EVENTS, IAP_EVENTS


def _register_view(name: str, df: DataFrame) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df


def stage_gameplay(
    spark: SparkSession,
    data_dir: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Flatten the gameplay shards in a date range and register the view ``stg_gameplay``."""
    default_first, default_last = get_reporting_range(spark)
    date_bounds = first_day or default_first, last_day or default_last
    raw_events = (
        Feeds(spark, data_dir)
        .opening_shards_of(date_range(*date_bounds))
        .read(GAME_EVENTS)
    )
    return _register_view(
        "stg_gameplay", staging.stage_gameplay(raw_events, *date_bounds)
    )


def stage_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the ad event columns, keeping every row, and register the view ``stg_ads``."""
    return _register_view(
        "stg_ads", staging.stage_ads(Feeds(spark, data_dir).read(AD_EVENTS))
    )


def stage_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the purchase columns, keeping every row, and register the view ``stg_purchases``."""
    return _register_view(
        "stg_purchases",
        staging.stage_purchases(Feeds(spark, data_dir).read(IAP_EVENTS)),
    )
