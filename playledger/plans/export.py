"""Jobs that export event histories to a product analytics service."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playledger.operators import sampling, timeline
from playledger.plans.warehouse import Warehouse, open_warehouse
from playledger.sources import exports
from playledger.sources.arrivals import Arrivals
from playledger.sources.feeds import Feeds
from playledger.sources.schemas import EVENT_FEEDS
from playledger.sources.scratch import materialize, resolve_output_dir
from playledger.sources.tables import StoredTable

log = logging.getLogger(__name__)

_MAX_BROADCAST_SAMPLE = 100_000


class EmptyExportError(Exception):
    """Raised when the sampled players have no events, which suggests a broken build."""


def build_warehouse_timeline(warehouse: Warehouse) -> DataFrame:
    """Build the event timeline from a warehouse's batch or streaming feeds."""
    return timeline.event_timeline(
        warehouse.gameplay, warehouse.ads, warehouse.purchases
    )


def event_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine key gameplay events, ad impressions and purchases for all players into one table."""
    return build_warehouse_timeline(open_warehouse(spark, data_dir))


def export_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count timeline events by type, including duplicates, to estimate the size and cost of a full export."""
    return timeline.count_by_event_type(event_timeline(spark, data_dir))


def stratified_user_sample(
    spark: SparkSession,
    data_dir: str,
    marts_dir: str | None = None,
    sample_size: int = 50,
) -> DataFrame:
    """Return a deterministic sample with about 50% payers, so that exported funnels contain purchases."""
    return sampling.stratified_sample(
        open_warehouse(spark, data_dir, marts_dir).players, sample_size
    )


def sample_outbox(spark: SparkSession, out_dir: str) -> StoredTable:
    """Return the table holding the JSON batches of the latest sample export."""
    return StoredTable(spark, f"{out_dir}/event_sample", file_format="text")


def export_event_sample(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    marts_dir: str | None = None,
    sample_size: int = 50,
    max_events: int = 500,
    batch_size: int = exports.DEFAULT_BATCH_SIZE,
    dry_run: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Export the event histories of a stratified player sample as JSON batches, and return the events.

    Event counts are logged by type. With ``dry_run``, nothing is written to ``out_dir``.
    With ``strict``, an empty result raises ``EmptyExportError``.
    """
    warehouse = open_warehouse(spark, data_dir, marts_dir)
    sample = sampling.stratified_sample(warehouse.players, sample_size)
    if sample_size <= _MAX_BROADCAST_SAMPLE:
        sample = sample.hint("broadcast")
    histories = timeline.filter_by_users(build_warehouse_timeline(warehouse), sample)
    capped_events = materialize(timeline.take_first_events(histories, max_events))
    events = exports.to_export_events(capped_events, "position")

    counts = dict(timeline.count_by_event_type(capped_events).collect())
    log.info("events to export: %s", counts)
    if strict and not counts:
        raise EmptyExportError(f"no events for a sample of {sample_size} players")
    if counts and not dry_run:
        sample_outbox(spark, resolve_output_dir(spark, out_dir)).replace(
            exports.build_json_batches(events, batch_size)
        )
    return events


def export_new_events(feeds: Feeds, exporter: exports.Exporter) -> None:
    """Export events that have arrived since the last run, regardless of event time."""
    arrivals = Arrivals.since(exporter.sent.notes, feeds, EVENT_FEEDS)
    exporter.run(build_warehouse_timeline(Warehouse(arrivals.feeds)), arrivals.notes)


def export_incremental(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    loaded_before: date | None = None,
    batch_size: int = exports.DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Export events not sent by an earlier run, and return all outbox events with the run that exported them."""
    exporter = exports.Exporter(
        spark, f"{resolve_output_dir(spark, out_dir)}/event_export", batch_size
    )
    export_new_events(Feeds(spark, data_dir, loaded_before), exporter)
    return exporter.receipts()
