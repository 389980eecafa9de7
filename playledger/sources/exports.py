"""Export deduplicated events as JSON for a product analytics service."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    inline,
    lit,
    nullif,
    struct,
    to_json,
    when,
)

from playledger.functions.dates import DAY_US, HOUR_US, MILLISECOND_US, floor_div
from playledger.operators.screening import prefilter_by_key_hash
from playledger.operators.sizing import is_skewed_key, repartition_by_period
from playledger.sources.tables import StoredTable
from playledger.vocabulary import TIME_US, USER

DEFAULT_BATCH_SIZE = 1000
# About 25 MB of JSON. Larger runs are gzip-compressed.
MAX_PLAIN_EVENTS = 100_000

EVENT_PROPERTIES = ("placement", "revenue_usd", "product_id")
USER_PROPERTIES = ("country", "payer_segment")

# Columns that make up an insert ID. The user comes first because that sort order compresses much better.
_INSERT_ID_PARTS = (USER, TIME_US)
_RECEIPT_SCHEMA = "insert_id string, user_id string, time bigint, event_type string"


def _count_rows_per_day(events: DataFrame) -> Counter:
    """Count rows per day. The result has one row per day, so it is safe to collect."""
    return Counter(dict(events.groupBy("day").count().dropna().collect()))


def _deduplicate_by_insert_id(
    events: DataFrame, rows_per_day: Counter, in_burst: Column
) -> DataFrame:
    """Deduplicate by user and timestamp, partitioned by day. Keep the minimum row so retries are deterministic.

    Each user-hour goes to one task. Skewed rows (``in_burst``) instead have exact duplicates dropped first
    and are then spread across tasks.
    """
    reduced_df = events.filter(~in_burst).union(events.filter(in_burst).distinct())
    time_bucket = when(in_burst, col(TIME_US)).otherwise(floor_div(TIME_US, HOUR_US))
    partitioned_df = repartition_by_period(
        reduced_df, "day", rows_per_day, USER, time_bucket
    )
    keys = ["day", *_INSERT_ID_PARTS]
    payload = struct(*(name for name in events.columns if name not in keys))
    return (
        partitioned_df.groupBy(*keys, "_task")
        .agg(F.min(payload).alias("kept"))
        .select(*keys, "kept.*")
    )


def to_export_events(
    timeline: DataFrame,
    *leading_columns: str,
    platform: str = "iOS",
    language: str = "en",
) -> DataFrame:
    """Map timeline rows to the service's schema, adding the ``insert_id`` it uses for deduplication."""
    return timeline.select(
        *leading_columns,
        col(USER).alias("user_id"),
        col("event_name").alias("event_type"),
        floor_div(TIME_US, MILLISECOND_US).alias("time"),
        *EVENT_PROPERTIES,
        *(nullif(name, lit("")).alias(name) for name in USER_PROPERTIES),
        lit(platform).alias("platform"),
        lit(language).alias("language"),
        concat(USER, lit("-"), TIME_US).alias("insert_id"),
    )


def _nest_properties(events: DataFrame) -> DataFrame:
    """Nest event and user properties into structs. Null fields are omitted when serialized to JSON."""
    return events.select(
        "user_id",
        "event_type",
        "time",
        struct(*EVENT_PROPERTIES).alias("event_properties"),
        struct(*USER_PROPERTIES).alias("user_properties"),
        "platform",
        "language",
        "insert_id",
    )


def build_json_batches(
    events: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Serialize export events into JSON objects, each with an ``events`` array of at most ``batch_size`` items.

    Consecutive rows are batched within their partition, preserving order. A ``groupBy`` would shuffle
    the entire export just to split it into batches.
    """

    def concat_events(
        record_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            offsets = [*range(0, len(batch), batch_size), len(batch)]
            yield pa.record_batch(
                {
                    "body": pc.binary_join(
                        pa.ListArray.from_arrays(offsets, batch["event"]), ","
                    )
                }
            )

    json_df = _nest_properties(events).select(
        to_json(struct("*"), {"ignoreNullFields": "true"}).alias("event")
    )
    envelope = concat(lit('{"events":['), "body", lit("]}"))
    return json_df.mapInArrow(concat_events, "body string").select(
        envelope.alias("value")
    )


def send_batches(batches: DataFrame, send: Callable[[str], None]) -> None:
    """Call ``send`` on the executors with each batch's JSON payload.

    A retried task resends its batches; the receiver deduplicates events by insert ID.
    """

    def send_partition(rows: Iterable[Row]) -> None:
        for row in rows:
            send(row.value)

    batches.foreachPartition(send_partition)


@dataclass(frozen=True)
class Exporter:
    """Incremental exporter that writes each insert ID to an output directory exactly once.

    A run first commits its new events to the ``sent`` table and then serializes that commit to the
    ``outbox``. If it fails between the two steps, the next run completes the missing outbox write.

    An insert ID includes the event timestamp, so duplicates always fall on the same day. A run reads only
    the affected day partitions of ``sent`` and shuffles only candidate matches, so its cost scales with
    its input, and it needs no watermark that late duplicates could bypass. A single shuffle
    deduplicates events, drops those already exported and partitions the rest by day.
    """

    spark: SparkSession
    path: str
    batch_size: int | None = DEFAULT_BATCH_SIZE

    @cached_property
    def sent(self) -> StoredTable:
        """The table of all exported events."""
        return StoredTable(self.spark, f"{self.path}/sent", partition_by="day")

    @cached_property
    def outbox(self) -> StoredTable:
        """JSON Lines output partitioned by ``run``. Each line is a batch, or one event if ``batch_size`` is None.

        Runs with more than ``MAX_PLAIN_EVENTS`` events are written as compressed ``.gz`` files.
        """
        columns, file_format = (
            ("value string", "text") if self.batch_size else (_RECEIPT_SCHEMA, "json")
        )
        return StoredTable(
            self.spark,
            f"{self.path}/outbox",
            partition_by="run",
            schema=f"{columns}, run int",
            file_format=file_format,
        )

    def receipts(self) -> DataFrame:
        """Read every exported event and its run number from the outbox."""
        events = self.outbox.read()
        if self.batch_size:
            batch = from_json("value", f"events array<struct<{_RECEIPT_SCHEMA}>>")
            events = events.select("run", inline(batch["events"]))
        return events.select("insert_id", "run", "user_id", "time", "event_type")

    def run(self, timeline: DataFrame, metadata: dict | None = None) -> None:
        """Export one event for each insert ID in ``timeline`` that has not already been exported."""
        self._complete_outbox()
        metadata = (metadata or {}) | {"run": self.sent.notes.get("run", 0) + 1}
        events = timeline.withColumn("day", floor_div(TIME_US, DAY_US))
        rows_per_day = _count_rows_per_day(events)
        days = sorted(rows_per_day) if self.sent.exists else []
        in_burst = is_skewed_key(
            events, rows_per_day.total(), USER, floor_div(TIME_US, HOUR_US)
        )
        deduplicate = self._unsent if days else _deduplicate_by_insert_id
        self.sent.append(
            deduplicate(events, rows_per_day, in_burst).select(*events.columns),
            metadata,
            arranged=True,
        )
        self._complete_outbox()
        self.sent.compact(days)

    def _complete_outbox(self) -> None:
        run = self.sent.notes.get("run", 0)
        if run > self.outbox.notes.get("run", 0):
            events = to_export_events(self.sent.read_latest())
            lines = (
                build_json_batches(events, self.batch_size)
                if self.batch_size
                else _nest_properties(events)
            )
            codec = "gzip" if events.count() > MAX_PLAIN_EVENTS else None
            self.outbox.append(
                lines.withColumn("run", lit(run)),
                {"run": run},
                arranged=True,
                compression=codec,
            )

    def _unsent(
        self, events: DataFrame, rows_per_day: Counter, in_burst: Column
    ) -> DataFrame:
        sent_keys = self.sent.read(rows_per_day).select("day", *_INSERT_ID_PARTS)
        candidates = prefilter_by_key_hash(
            sent_keys, events, _INSERT_ID_PARTS
        ).withColumn("_is_new", lit(False))
        # Exported rows sort first (_is_new is false), so deduplication drops new events with the same insert ID.
        combined = events.select(lit(True).alias("_is_new"), "*").unionByName(
            candidates, allowMissingColumns=True
        )
        return _deduplicate_by_insert_id(
            combined, rows_per_day + _count_rows_per_day(sent_keys), in_burst
        ).filter("_is_new")
