"""Tests that incremental jobs match a full build, even after interruptions or reruns."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playledger.plans import build, incremental, payers
from playledger.plans.export import export_incremental
from playledger.plans.loading import load_ad_events
from playledger.plans.warehouse import MartTables
from playledger.sources.arrivals import DeliveryRefused
from playledger.sources.tables import StoredTable, TableInFlux
from tests.compare import executed_plans, collect_tuples
from tests.feeds import (
    ad,
    arrow_table,
    purchase_event,
    day,
    write_feeds,
    event_time_micros,
    game_event,
)

MIDPOINT_DATE = date(2018, 9, 15)
LATE_DATE = date(2018, 10, 1)


def overwrite_feed_file(data_dir: str, feed: str, rows: list[dict]) -> None:
    (file,) = Path(data_dir, f"{feed}.parquet").iterdir()
    pq.write_table(arrow_table(feed, rows), file)


def test_inconsistent_marts_raise_until_republished(spark, data_dir, out_dir):
    incremental.publish_marts(
        spark,
        write_feeds(data_dir, game_events=[game_event("a", 0)]),
        out_dir,
        database="published",
    )
    build.fct_revenue_daily(
        spark, write_feeds(data_dir, game_events=[game_event("b", 0)]), out_dir
    )
    with pytest.raises(TableInFlux):
        payers.payer_kpis(spark, data_dir, out_dir)
    incremental.publish_marts(spark, data_dir, out_dir)
    for players in (
        spark.table("published.dim_players"),
        spark.read.parquet(f"{out_dir}/dim_players"),
    ):
        assert collect_tuples(players, "user_pseudo_id") == [("a",), ("b",)]


def test_run_without_new_files_skips_feed_scans_and_writes(spark, data_dir, out_dir):
    incremental.publish_marts(
        spark,
        write_feeds(
            data_dir,
            game_events=[game_event("a", 0)],
            iap_events=[purchase_event("a", 0)],
        ),
        out_dir,
    )
    files_before = set(Path(out_dir).rglob("*"))
    with executed_plans(spark) as plans:
        incremental.publish_marts(spark, data_dir, out_dir).collect()
    assert set(Path(out_dir).rglob("*")) == files_before
    assert not [
        plan for plan in plans if "Scan parquet" in plan and "_events.parquet" in plan
    ]


def test_merge_applies_modified_purchase_file_and_rejects_modified_ad_file(
    spark, data_dir, out_dir
):
    write_feeds(
        data_dir,
        ad_events=[ad("a", 0)],
        iap_events=[
            purchase_event("a", 0),
            purchase_event("gone", 1),
            purchase_event("same", 2),
        ],
    )
    incremental.merge_dim_players(spark, data_dir, out_dir)
    unaffected_files = set(
        Path(out_dir, "fct_revenue_daily", f"event_date={day(2)}").iterdir()
    )

    overwrite_feed_file(
        data_dir,
        "iap_events",
        [
            purchase_event("a", 0, price_usd=49.99),
            purchase_event("new", 3),
            purchase_event("same", 2),
        ],
    )
    assert collect_tuples(
        incremental.merge_dim_players(spark, data_dir, out_dir),
        "user_pseudo_id",
        "ltv_usd",
        "action",
    ) == [
        ("a", 49.99, "updated"),
        ("new", 0.99, "inserted"),
        ("same", 0.99, "unchanged"),
    ]
    assert (
        set(Path(out_dir, "fct_revenue_daily", f"event_date={day(2)}").iterdir())
        == unaffected_files
    )

    overwrite_feed_file(data_dir, "ad_events", [ad("b", 0)])
    with pytest.raises(DeliveryRefused):
        incremental.merge_dim_players(spark, data_dir, out_dir)


def test_appending_to_processed_delivery_does_not_double_count(
    spark, data_dir, out_dir
):
    jobs = [
        incremental.refresh_revenue_daily,
        incremental.merge_dim_players,
        load_ad_events,
        export_incremental,
    ]
    for second in (0, 1):
        write_feeds(
            data_dir,
            ad_events=[ad("a", 0, "ad_impression", second)],
            iap_events=[purchase_event("a", 0, at=second + 0.5)],
        )
        fact, players, loaded, exported = (
            job(spark, data_dir, f"{out_dir}/{job.__name__}") for job in jobs
        )
    assert collect_tuples(fact, "ad_impression_count", "iap_revenue_usd") == [(2, 1.98)]
    assert collect_tuples(players, "ltv_usd", "action") == [(1.98, "updated")]
    assert collect_tuples(loaded, "row_count") == [(2,)]
    assert collect_tuples(exported, "run") == [(1,), (1,), (2,), (2,)]


def test_rows_excluded_by_earlier_cutoff_are_restored_on_next_run(
    spark, data_dir, out_dir
):
    incremental.refresh_revenue_daily(
        spark,
        write_feeds(data_dir, game_events=[game_event("late", 0, load_date=LATE_DATE)]),
        out_dir,
    )
    incremental.refresh_revenue_daily(
        spark,
        write_feeds(data_dir, game_events=[game_event("a", 0)]),
        out_dir,
        MIDPOINT_DATE,
    )
    assert collect_tuples(
        incremental.refresh_revenue_daily(spark, data_dir, out_dir), "user_pseudo_id"
    ) == [("a",), ("late",)]


def test_refresh_rewrites_only_affected_partitions(spark, data_dir, out_dir):
    write_feeds(
        data_dir,
        game_events=[game_event("a", 0), game_event("a", 1), game_event("a", 2)],
    )
    incremental.refresh_revenue_daily(spark, data_dir, out_dir)
    fact = MartTables.at(spark, out_dir).fact
    unaffected_files = set(fact.read([day(0), day(2)]).inputFiles())

    late_events = [ad("b", 1), ad(None, 2), ad("c", 0, event_date="0001-01-01")]
    write_feeds(
        data_dir, ad_events=[row | {"load_date": LATE_DATE} for row in late_events]
    )
    rewritten_df = incremental.refresh_revenue_daily(spark, data_dir, out_dir).filter(
        "rewritten"
    )
    assert collect_tuples(rewritten_df, "event_date", "user_pseudo_id") == [
        (date.min, "c"),
        (day(1), "a"),
        (day(1), "b"),
    ]
    assert unaffected_files < set(fact.read().inputFiles())


def test_backfill_overwrites_date_range_and_removes_stale_rows(
    spark, data_dir, out_dir, tmp_path
):
    write_feeds(
        data_dir,
        game_events=[game_event("a", 0), game_event("a", 1), game_event("a", 2)],
    )
    incremental.refresh_revenue_daily(spark, data_dir, out_dir)
    corrected_dir = write_feeds(
        tmp_path / "corrected", game_events=[game_event("x", 0), game_event("b", 1)]
    )
    result_df = incremental.refresh_revenue_daily(
        spark, corrected_dir, out_dir, first_day=day(1), last_day=day(2)
    )
    assert collect_tuples(result_df, "event_date", "user_pseudo_id", "rewritten") == [
        (day(0), "a", False),
        (day(1), "b", True),
    ]


def test_late_events_upsert_only_changed_players(spark, data_dir, out_dir):
    initial_events = [game_event(user, 5) for user in ("moved", "same day", "idle")]
    late_events = [
        game_event("moved", 2, load_date=LATE_DATE),
        game_event("same day", 5, country="Japan", load_date=LATE_DATE),
    ]
    purchases = [
        purchase_event("labelled", 5, event_date="", payer_segment="whale"),
        purchase_event("labelled", 6, load_date=LATE_DATE),
    ]
    write_feeds(
        data_dir, game_events=initial_events + late_events, iap_events=purchases
    )
    incremental.merge_dim_players(spark, data_dir, out_dir, loaded_before=MIDPOINT_DATE)
    merged_df = incremental.merge_dim_players(spark, data_dir, out_dir)
    assert collect_tuples(
        merged_df,
        "user_pseudo_id",
        "first_seen_date",
        "days_active",
        "payer_segment",
        "action",
    ) == [
        ("idle", day(5), 1, "non_payer", "unchanged"),
        ("labelled", day(6), 0, "whale", "inserted"),
        ("moved", day(2), 2, "non_payer", "updated"),
        ("same day", day(5), 1, "non_payer", "unchanged"),
    ]


def test_merge_refunds_ignores_stale_revisions_and_quarantines_unmatched(
    spark, data_dir, out_dir
):
    base_refund = {
        "user_pseudo_id": "a",
        "purchase_timestamp_us": event_time_micros(0),
        "amount_usd": 5.0,
        "load_date": day(1),
    }
    refunds = [
        base_refund | {"refund_id": 1, "revision": 2, "status": "approved"},
        base_refund
        | {"refund_id": 1, "revision": 1, "status": "pending", "load_date": LATE_DATE},
        base_refund
        | {
            "refund_id": 2,
            "revision": 1,
            "status": "approved",
            "user_pseudo_id": "stranger",
        },
    ]
    net_revenue = incremental.merge_refunds(
        spark,
        write_feeds(data_dir, iap_events=[purchase_event("a", 0)], iap_refunds=refunds),
        out_dir,
    )
    assert collect_tuples(net_revenue) == [(day(0), 1, 1, 0.99, 0.99, 0.0)]
    assert collect_tuples(
        StoredTable(spark, f"{out_dir}/unmatched_refunds").read(), "refund_id"
    ) == [(2,)]


def test_attribution_update_is_deferred_until_player_exists(spark, data_dir, out_dir):
    update = {
        "update_id": 1,
        "user_pseudo_id": "b",
        "decided_at_us": 1,
        "traffic_source_name": "spring",
    }
    write_feeds(
        data_dir,
        game_events=[game_event("a", 0)],
        attribution_updates=[update | {"load_date": day(0)}],
    )
    unmatched_table = StoredTable(spark, f"{out_dir}/unplaced_attribution")
    incremental.attribution_backfill(spark, data_dir, out_dir)
    assert collect_tuples(unmatched_table.read(), "update_id") == [(1,)]

    write_feeds(data_dir, game_events=[game_event("b", 1)])
    attributed_df = incremental.attribution_backfill(spark, data_dir, out_dir)
    assert collect_tuples(attributed_df, "user_pseudo_id", "traffic_source_name") == [
        ("a", None),
        ("b", "spring"),
    ]
    assert unmatched_table.read().count() == 0
