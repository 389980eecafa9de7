"""Tests for mart contents and KPIs, using hand-computed results for three players, and for mart storage layout."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playledger.functions.money import cast_decimals_to_double
from playledger.operators import payers, retention, revenue
from playledger.operators.checks import DataQualityError
from playledger.plans import build, staging
from playledger.plans.warehouse import FIRST_DAY_SETTING, MartTables
from tests.compare import collect_tuples
from tests.feeds import ad, arrow_table, purchase_event, day, write_feeds, game_event

FEEDS = {
    "game_events": [
        game_event("a", 0, country="Japan"),
        game_event("a", 0, country="Japan", at=5),
        game_event("b", 0),
        game_event(None, 0),
        game_event("a", 1, country="Japan"),
        game_event("c", 2, country="Brazil"),
    ],
    "ad_events": [
        ad("a", 0),
        ad("a", 0),
        ad("a", 0, "ad_impression", revenue_usd=7.0),
        ad("a", 0, "ad_revenue", revenue_usd=0.02),
        ad("b", 3),
    ],
    "iap_events": [
        purchase_event("a", 1, payer_segment="minnow"),
        purchase_event("c", 1, "starter_bundle", payer_segment="whale"),
    ],
}


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    return build.build_marts(
        spark, write_feeds(tmp_path_factory.mktemp("three"), **FEEDS)
    )


def test_fact_has_one_row_per_user_day_from_any_feed(stored):
    columns = [
        "event_date",
        "user_pseudo_id",
        "country",
        "total_revenue_usd",
        "is_active_today",
        "is_paying_today",
    ]
    assert collect_tuples(cast_decimals_to_double(stored.fact), *columns) == [
        (day(0), "a", "Japan", 0.02, True, False),
        (day(0), "b", "unknown", 0, True, False),
        (day(1), "a", "Japan", 0.99, True, True),
        (day(1), "c", "unknown", 19.99, False, True),
        (day(2), "c", "Brazil", 0, True, False),
        (day(3), "b", "unknown", 0, False, False),
    ]


def test_dim_players_prefers_known_country(stored):
    columns = ["user_pseudo_id", "country", "ltv_usd", "days_active", "payer_segment"]
    assert collect_tuples(cast_decimals_to_double(stored.players), *columns) == [
        ("a", "Japan", 1.01, 2, "minnow"),
        ("b", "unknown", 0, 1, "non_payer"),
        ("c", "Brazil", 19.99, 1, "whale"),
    ]


def test_cohorts_end_at_last_active_date_and_include_zero_retention(stored):
    assert collect_tuples(stored.cohorts) == [
        (day(0), 0, 2, 2, 1.0),
        (day(0), 1, 2, 1, 0.5),
        (day(0), 2, 2, 0, 0.0),
        (day(1), 0, 1, 0, 0.0),
        (day(1), 1, 1, 1, 1.0),
    ]
    assert stored.cohorts.agg(retention.day_n_retention(1)).first()[0] == 2 / 3


def test_daily_active_only_period_and_mean_daily_arpdau(stored):
    daily = revenue.compute_daily_kpis(stored.fact)
    assert [usd for _, usd in collect_tuples(daily, "event_date", "arpdau_usd")] == [
        0.01,
        20.98,
        0,
        None,
    ]
    active_only = revenue.compute_daily_kpis(stored.fact.filter("is_active_today"))
    assert [
        usd for _, usd in collect_tuples(active_only, "event_date", "arpdau_usd")
    ] == [0.01, 0.99, 0]
    overall = revenue.compute_period_arpdau(daily).first()
    assert (overall.arpdau_usd, overall.mean_daily_arpdau_usd) == pytest.approx(
        (5.25, 20.99 / 3)
    )


def test_payer_metrics_exclude_ad_revenue(stored):
    assert tuple(payers.compute_payer_kpis(stored.players).first()) == pytest.approx(
        (3, 2, 2 / 3, 10.49, 19.99 / 20.98)
    )


def test_reporting_range_uses_arguments_or_session_config(spark, stored, configured):
    data_dir = stored.feeds.data_dir
    staging.stage_gameplay(spark, data_dir, day(1), day(1))
    assert collect_tuples(spark.table("stg_gameplay"), "event_date") == [(day(1),)]
    configured({FIRST_DAY_SETTING: day(2).isoformat()})
    assert collect_tuples(staging.stage_gameplay(spark, data_dir), "event_date") == [
        (day(2),)
    ]


def test_date_sharded_gameplay_reads_only_shards_in_range(spark, tmp_path):
    for suffix in ("20180731", "20180801", "20180802", "intraday_20180802"):
        shard_dir = tmp_path / "game_events" / f"events_{suffix}"
        shard_dir.mkdir(parents=True)
        shard = arrow_table("game_events", [game_event(suffix, 0)]).drop_columns(
            ["shard_suffix", "load_date"]
        )
        pq.write_table(shard, shard_dir / "part.parquet")
    fact = build.fct_revenue_daily(spark, write_feeds(tmp_path))
    assert collect_tuples(fact, "event_date", "user_pseudo_id") == [
        (day(0), "20180801"),
        (day(1), "20180802"),
    ]
    # Corrupt the out-of-range shard so that the job fails if it opens the file.
    (tmp_path / "game_events" / "events_20180731" / "part.parquet").write_text(
        "not Parquet"
    )
    assert staging.stage_gameplay(spark, tmp_path).count() == 2


def test_fact_files_are_partitioned_by_date_and_sorted_by_user(
    spark, messy_data, out_dir
):
    build.fct_revenue_daily(spark, messy_data, out_dir)
    files = list(Path(out_dir).rglob("*.parquet"))
    assert files and all(file.parent.name.startswith("event_date=") for file in files)
    for file in files:
        users = pq.ParquetFile(file).read()["user_pseudo_id"].to_pylist()
        assert users == sorted(users)


def test_build_writes_each_table_atomically_and_raises_on_failed_checks(
    spark, data_dir, out_dir, stopped_at
):
    write_feeds(
        data_dir,
        **FEEDS | {"iap_events": [purchase_event("a", 1, payer_segment="vip")]},
    )
    tables = MartTables.at(spark, out_dir)
    with stopped_at("dim_players"):
        build.warehouse_build(spark, data_dir, out_dir)
    assert (tables.fact.exists, tables.players.exists, tables.cohorts.exists) == (
        True,
        False,
        False,
    )

    with pytest.raises(DataQualityError) as exc_info:
        build.warehouse_build(spark, data_dir, out_dir, strict=True)
    assert exc_info.value.failed == ["dim_players.payer_segment.accepted_values"]
    assert [
        table.read().count() for table in (tables.fact, tables.players, tables.cohorts)
    ] == [5, 3, 4]


def test_player_files_cover_disjoint_id_ranges(spark, messy_data, out_dir, configured):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    build.dim_players(spark, messy_data, out_dir)
    users_per_file = [
        pq.read_table(file)["user_pseudo_id"].to_pylist()
        for file in Path(out_dir, "dim_players").glob("part-*")
    ]
    users = sum(sorted(users_per_file), [])
    assert len(users_per_file) > 1 and users == sorted(users)


def test_every_unknown_segment_is_stored_with_its_count(spark, data_dir, out_dir):
    purchases = [
        purchase_event(f"u{i}", 0, payer_segment=f"tier {i % 25:02}") for i in range(50)
    ]
    build.dim_players(spark, write_feeds(data_dir, iap_events=purchases), out_dir)
    findings = spark.read.parquet(f"{out_dir}/dim_players_findings")
    assert collect_tuples(findings, "value", "row_count") == [
        (f"tier {i:02}", 2) for i in range(25)
    ]
