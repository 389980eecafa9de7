"""Streaming event export with deduplication."""

from pyspark.sql import DataFrame, SparkSession

from playledger.plans.export import build_warehouse_timeline
from playledger.plans.warehouse import Warehouse
from playledger.sources.exports import Exporter
from playledger.sources.feeds import FeedStreams
from playledger.sources.scratch import resolve_output_dir
from playledger.streaming.runner import consume_stream


def stream_export_dedupe(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Append incoming events to a JSON feed, deduplicated by insert ID.

    Replaying a micro-batch is idempotent because its insert IDs are already recorded as exported.
    """
    exporter = Exporter(
        spark, f"{resolve_output_dir(spark, out_dir)}/live_export", batch_size=None
    )
    events = build_warehouse_timeline(
        Warehouse(FeedStreams(spark, data_dir, files_per_batch=files_per_batch))
    )
    consume_stream(
        events, lambda batch, _: exporter.run(batch), exporter.path, every_seconds
    )
    return exporter.receipts().drop("run")
