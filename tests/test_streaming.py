"""Tests that streaming results match batch results regardless of batch boundaries, late data and restarts."""

import gzip
import json
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from playledger.sources.tables import StoredTable
from playledger.streaming.export import stream_export_dedupe
from playledger.streaming.payments import (
    stream_checkout_outcomes,
    stream_purchase_validation,
)
from playledger.streaming.revenue import stream_revenue_daily
from tests.compare import collect_tuples
from tests.feeds import (
    purchase_event,
    write_feeds,
    event_time_micros,
    param,
    game_event,
)


def test_large_backlog_is_exported_as_gzip_after_small_uncompressed_batch(
    spark, data_dir, out_dir
):
    stream_export_dedupe(
        spark, write_feeds(data_dir, game_events=[game_event("a", 0, at=0)]), out_dir
    )
    backlog = [game_event("a", 0, at=second) for second in range(110_000)]
    assert stream_export_dedupe(
        spark, write_feeds(data_dir, game_events=backlog), out_dir
    ).count() == len(backlog)
    compressed_bytes = b"".join(
        file.read_bytes()
        for file in Path(out_dir).glob("live_export/outbox/run=2/part-*")
    )
    insert_ids = sorted(
        json.loads(line)["insert_id"]
        for line in gzip.decompress(compressed_bytes).splitlines()
    )
    assert insert_ids == [
        f"a-{event_time_micros(0, second)}" for second in range(1, len(backlog))
    ]


def test_late_purchase_completes_checkout_attempt_from_previous_day(
    spark, data_dir, out_dir
):
    attempt = game_event(
        "a",
        0,
        "iap_attempt",
        at=86_399,
        event_params=[param("product_id", string_value="coins_small")],
    )
    pending_df = stream_checkout_outcomes(
        spark, write_feeds(data_dir, game_events=[attempt]), out_dir
    )
    assert collect_tuples(pending_df, "purchase_us", "completed") == [(None, False)]
    completed_df = stream_checkout_outcomes(
        spark,
        write_feeds(data_dir, iap_events=[purchase_event("a", 1, at=59)]),
        out_dir,
    )
    assert collect_tuples(completed_df, "purchase_us", "completed") == [
        (event_time_micros(1, 59), True)
    ]


def test_invalid_purchase_does_not_block_valid_purchase_with_same_key(
    spark, data_dir, out_dir
):
    for batch in (
        [purchase_event("a", 0, payer_segment="vip")],
        [purchase_event("a", 0), purchase_event("a", 0, country="Japan")],
        [purchase_event("a", 0)],
    ):
        stream_purchase_validation(
            spark, write_feeds(data_dir, iap_events=batch), out_dir
        )
    clean_table, quarantine_table = (
        StoredTable(spark, f"{out_dir}/live_purchases/{name}")
        for name in ("clean", "quarantine")
    )
    assert collect_tuples(clean_table.read(), "outcome") == [("accepted",)]
    assert collect_tuples(quarantine_table.read(), "outcome") == [
        ("bad_segment",),
        ("repeat",),
        ("repeat",),
    ]


def test_running_stream_picks_up_new_files(spark, data_dir, out_dir):
    write_feeds(data_dir, game_events=[game_event("a", 0)])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_revenue_daily, spark, data_dir, out_dir, every_seconds=1
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            query.processAllAvailable()
            write_feeds(data_dir, game_events=[game_event("a", 0)])
            query.processAllAvailable()
            query.stop()
    assert collect_tuples(future.result(), "gameplay_event_count") == [(2,)]
