"""Streaming ad fill rate monitoring."""

from pyspark.sql import DataFrame, SparkSession

from playledger.operators import ads
from playledger.sources.feeds import FeedStreams
from playledger.sources.schemas import AD_EVENTS, COUNTRY_TIERS
from playledger.sources.scratch import resolve_output_dir
from playledger.sources.tables import StoredTable
from playledger.streaming.runner import consume_stream

_SCHEMA = "window_start timestamp, tier int, requests bigint, impressions bigint, fill_rate double, alert boolean"
_STATE_PARTITIONS = 2


def stream_ad_fill_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Monitor ad fill rate per country tier in six-hour sliding windows and flag mediation outages.

    State grows by three rows per hour regardless of ad volume, so Spark can retain all of it and
    still count late events. Each micro-batch overwrites the stored windows.
    """
    job_dir = f"{resolve_output_dir(spark, out_dir)}/live_ad_fill"
    windows = StoredTable(spark, f"{job_dir}/windows", schema=_SCHEMA)
    # Each shuffle partition gets its own state store, so use a separate session with few partitions.
    stream_session = spark.newSession()
    stream_session.conf.set("spark.sql.shuffle.partitions", _STATE_PARTITIONS)
    feeds = FeedStreams(stream_session, data_dir, files_per_batch=files_per_batch)
    hourly_df = ads.hourly_traffic(feeds.read(AD_EVENTS), feeds.read(COUNTRY_TIERS))
    consume_stream(
        hourly_df,
        lambda batch, _: windows.replace(ads.sliding_fill(batch)),
        job_dir,
        every_seconds,
        "complete",
    )
    return windows.read()
