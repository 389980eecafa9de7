"""Tests for the JSON export format and deduplication of exported events."""

import gzip
import json
import re
import uuid
from pathlib import Path

import pytest
from pyspark.sql.functions import input_file_name

from playledger.plans import export
from playledger.sources import exports
from playledger.streaming.export import stream_export_dedupe
from tests.compare import executed_plans, collect_tuples
from tests.feeds import (
    ad,
    purchase_event,
    day,
    write_feeds,
    event_time_micros,
    game_event,
)

# Synthetic user ID with characters that require JSON escaping.
PLAYER = 'a"\n玩'
FEEDS = {
    "game_events": [
        game_event(PLAYER, 0, at=0.001999, country=""),
        game_event(PLAYER, 0, "screen_view"),
    ],
    "ad_events": [ad(PLAYER, 0, "ad_impression", at=1, country="Japan")],
    "iap_events": [
        purchase_event(
            PLAYER, 0, at=2, payer_segment="whale", event_name="IAP_Purchase"
        )
    ],
}


def read_json_lines(export_dir: str) -> list[dict]:
    files = [
        *Path(export_dir).glob("event_sample/**/part-*"),
        *Path(export_dir).glob("*/outbox/**/part-*"),
    ]
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def sent(
    event_type: str,
    offset_seconds: float,
    event_properties: dict,
    user_properties: dict,
) -> dict:
    return {
        "user_id": PLAYER,
        "event_type": event_type,
        "time": event_time_micros(0, offset_seconds) // 1000,
        "event_properties": event_properties,
        "user_properties": user_properties,
        "platform": "iOS",
        "language": "en",
        "insert_id": f"{PLAYER}-{event_time_micros(0, offset_seconds)}",
    }


EVENTS = [
    sent("session_start", 0.001999, {}, {}),
    sent("ad_impression", 1, {"placement": "banner"}, {"country": "Japan"}),
    sent(
        "iap_purchase",
        2,
        {"revenue_usd": 0.99, "product_id": "coins_small"},
        {"payer_segment": "whale"},
    ),
]


def test_sample_export_overwrites_with_bounded_batches_and_omits_nulls(
    spark, data_dir, out_dir
):
    write_feeds(data_dir, **FEEDS)
    for _ in range(2):
        export.export_event_sample(spark, data_dir, out_dir, batch_size=2)
    assert read_json_lines(out_dir) == [{"events": EVENTS[:2]}, {"events": EVENTS[2:]}]


def test_streaming_export_writes_one_event_per_line(spark, data_dir, out_dir):
    stream_export_dedupe(spark, write_feeds(data_dir, **FEEDS), out_dir)
    assert sorted(read_json_lines(out_dir), key=lambda event: event["time"]) == EVENTS


def test_dry_run_logs_counts_without_writing(spark, data_dir, out_dir, caplog):
    caplog.set_level("INFO", "playledger")
    write_feeds(data_dir, **FEEDS)
    assert (
        export.export_event_sample(
            spark, data_dir, out_dir, max_events=1, dry_run=True
        ).count()
        == 1
    )
    assert "{'session_start': 1}" in caplog.text
    assert not Path(out_dir).exists()


def test_empty_export_raises_in_strict_mode(spark, empty_data, out_dir):
    with pytest.raises(export.EmptyExportError):
        export.export_event_sample(spark, empty_data, out_dir, strict=True)


def test_micro_batches_prune_date_partitions_and_limit_file_count(
    spark, data_dir, out_dir
):
    stream_export_dedupe(
        spark, write_feeds(data_dir, game_events=[game_event("a", 0)]), out_dir
    )
    (history_file,) = Path(out_dir, "live_export", "sent").glob("day=*/*.parquet")
    # Corrupt the file so that any later batch reading this partition of the export history fails.
    history_file.write_text("not Parquet")
    for second in range(10):
        write_feeds(
            data_dir,
            game_events=[game_event("a", 1, at=0), game_event("a", 1, at=second)],
        )
    assert (
        stream_export_dedupe(spark, data_dir, out_dir, files_per_batch=1).count() == 11
    )
    assert len(list(Path(out_dir, "live_export", "sent").rglob("*.parquet"))) <= 4
    assert len(list(Path(out_dir, "live_export", "_history", "sent").iterdir())) == 2


def make_timeline_df(
    spark,
    num_rows: int,
    user_expr: str = "string(id % 50)",
    time_expr: str = "id * 2000000",
):
    string_exprs = (
        f"'x' AS {name}"
        for name in (
            "event_name",
            "country",
            "placement",
            "product_id",
            "payer_segment",
        )
    )
    key_exprs = f"{user_expr} AS user_pseudo_id", f"{time_expr} AS event_timestamp_us"
    return spark.range(num_rows).selectExpr(
        *key_exprs, *string_exprs, "0.5D AS revenue_usd"
    )


def test_large_export_is_shuffled_once_and_compressed(spark, out_dir, configured):
    configured({"spark.sql.adaptive.enabled": "false"})
    exporter = exports.Exporter(spark, out_dir)
    exporter.run(make_timeline_df(spark, 10))
    with executed_plans(spark) as plans:
        exporter.run(make_timeline_df(spark, 120_010))
    assert collect_tuples(exporter.receipts().distinct().groupBy("run").count()) == [
        (1, 10),
        (2, 120_000),
    ]
    assert (
        len(
            re.findall(
                r"^\(\d+\) Exchange\nInput.*user_pseudo_id",
                "\n".join(plans),
                re.MULTILINE,
            )
        )
        == 1
    )
    compressed = b"".join(
        file.read_bytes() for file in Path(out_dir).glob("outbox/run=2/part-*")
    )
    decompressed = gzip.decompress(compressed)
    assert (
        sum(len(json.loads(line)["events"]) for line in decompressed.splitlines())
        == 120_000
    )
    assert len(compressed) < len(decompressed) / 5


def test_skewed_user_events_are_spread_across_tasks_and_exported_once(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr("playledger.operators.sizing.ROWS_PER_TASK", 1000)
    exporter = exports.Exporter(spark, out_dir)
    for num_rows in (3000, 8000):
        exporter.run(make_timeline_df(spark, num_rows, "'hot'", "least(id, 3999)"))
    assert collect_tuples(exporter.receipts(), "insert_id", "run") == sorted(
        (f"hot-{n}", 1 + n // 3000) for n in range(4000)
    )
    files = exporter.sent.read().select(input_file_name().alias("file"))
    assert (
        max(row_count for _, row_count in collect_tuples(files.groupBy("file").count()))
        < 1200
    )


def test_send_batches_calls_sender_for_each_batch(spark, tmp_path):
    batches = spark.range(5, numPartitions=2).selectExpr("string(id) AS value")
    exports.send_batches(
        batches, lambda payload: (tmp_path / uuid.uuid4().hex).write_text(payload)
    )
    assert sorted(file.read_text() for file in tmp_path.iterdir()) == list("01234")
