"""Streaming purchase validation and checkout attempt matching."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, sequence, xxhash64

from playledger.functions import ColumnOrName
from playledger.functions.dates import DAY_US, floor_div
from playledger.functions.money import cast_decimals_to_double
from playledger.operators import checkout
from playledger.operators.screening import prefilter_by_key_hash
from playledger.plans.warehouse import Warehouse
from playledger.sources.feeds import FeedStreams
from playledger.sources.schemas import IAP_EVENTS, PRICE_LADDER, SCHEMAS
from playledger.sources.scratch import cached, resolve_output_dir
from playledger.sources.tables import StoredTable, collect_distinct_periods
from playledger.streaming.runner import (
    build_batch_metadata,
    consume_stream,
    is_batch_committed,
)
from playledger.vocabulary import TIME_US, USER

_VALIDATED_SCHEMA = f"{SCHEMAS[IAP_EVENTS]}, day bigint, outcome string"
_OUTCOME_SCHEMA = "user_pseudo_id string, attempt_us bigint, product_id string, purchase_us bigint, completed boolean"


def _epoch_day(time_us: ColumnOrName) -> Column:
    return floor_div(time_us, DAY_US)


def _source_row_id() -> Column:
    """Build a numeric ID from file path and row index. It distinguishes duplicates and is stable across retries."""
    return xxhash64("_metadata.file_path").cast("decimal(19,0)") * 10**12 + col(
        "_metadata.row_index"
    )


def route_purchases(
    clean: StoredTable,
    quarantine: StoredTable,
    ladder: DataFrame,
    batch: DataFrame,
    batch_id: int,
) -> None:
    """Validate a micro-batch and append each row to the clean or quarantine table.

    Validation depends on the clean table, so it is committed last. After a failure between the two
    commits, the retry produces the same results and performs only the missing write.
    """
    if is_batch_committed(clean, batch_id):
        return
    days = collect_distinct_periods(batch, "day") if clean.exists else []
    is_accepted = col("outcome") == checkout.ACCEPTED
    with cached(
        checkout.validate_purchases(batch, "origin", ladder, clean.read(days))
    ) as validated_df:
        if not is_batch_committed(quarantine, batch_id):
            quarantine.append(
                validated_df.filter(~is_accepted), build_batch_metadata(batch_id)
            )
        clean.append(validated_df.filter(is_accepted), build_batch_metadata(batch_id))
    clean.compact(days)


def stream_purchase_validation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Store valid, deduplicated purchases, quarantine the rest with a reason, and summarize the outcomes."""
    job_dir = f"{resolve_output_dir(spark, out_dir)}/live_purchases"
    clean = StoredTable(
        spark, f"{job_dir}/clean", partition_by="day", schema=_VALIDATED_SCHEMA
    )
    quarantine = StoredTable(spark, f"{job_dir}/quarantine", schema=_VALIDATED_SCHEMA)
    feeds = FeedStreams(spark, data_dir, files_per_batch=files_per_batch)
    purchases = feeds.read(IAP_EVENTS).withColumns(
        {"day": _epoch_day(TIME_US), "origin": _source_row_id()}
    )
    consume_stream(
        purchases,
        partial(route_purchases, clean, quarantine, feeds.read(PRICE_LADDER)),
        job_dir,
        every_seconds,
    )
    return cast_decimals_to_double(
        checkout.summarize_outcomes(clean.read().unionByName(quarantine.read()))
    )


def settle_attempts(
    seen: StoredTable, outcomes: StoredTable, batch: DataFrame, batch_id: int
) -> None:
    """Store a micro-batch of attempts and purchases, and upsert outcomes for its (user, product, day) keys.

    Both event types are retained, so they can arrive in any order and with any delay.
    """
    if is_batch_committed(outcomes, batch_id):
        return
    if not is_batch_committed(seen, batch_id):
        seen.append(batch.distinct(), build_batch_metadata(batch_id))
    join_keys = [USER, "product_id", "day"]
    affected_keys = seen.read_latest().select(*join_keys)
    days = collect_distinct_periods(affected_keys, "day")
    matched = checkout.match_checkout_attempts(
        prefilter_by_key_hash(seen.read(days), affected_keys, join_keys)
    )
    updated = matched.withColumn("day", _epoch_day("attempt_us")).join(
        affected_keys.distinct(), join_keys, "left_semi"
    )
    if outcomes.exists:
        updated = updated.unionByName(
            outcomes.read(days).join(affected_keys.distinct(), join_keys, "left_anti")
        )
    outcomes.replace_partitions(
        updated.select(*matched.columns, "day"), build_batch_metadata(batch_id)
    )
    seen.compact(days)


def stream_checkout_outcomes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Match checkout attempts in the gameplay stream to the purchase stream to detect failed payments."""
    job_dir = f"{resolve_output_dir(spark, out_dir)}/live_checkouts"
    event_log = StoredTable(spark, f"{job_dir}/events", partition_by="day")
    outcomes = StoredTable(
        spark, f"{job_dir}/outcomes", partition_by="day", schema=_OUTCOME_SCHEMA
    )
    streams = Warehouse(FeedStreams(spark, data_dir, files_per_batch=files_per_batch))
    # Events in a day's first minute also go to the previous day's partition, where they may match an attempt.
    days = sequence(
        _epoch_day(col(TIME_US) - checkout.CHECKOUT_TIMEOUT_US), _epoch_day(TIME_US)
    )
    events = checkout.build_checkout_events(
        streams.gameplay, streams.purchases
    ).withColumn("day", explode(days))
    consume_stream(
        events, partial(settle_attempts, event_log, outcomes), job_dir, every_seconds
    )
    return outcomes.read().drop("day")
