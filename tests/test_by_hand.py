"""Test reports against hand-computed results on small synthetic data, covering ties, inclusive bounds and empty groups.

Day 0 is a Wednesday, so weeks start on days -2, 5, 12 and so on.
"""

import math

import pytest

from playledger import cli
from playledger.operators.readouts import Experiment
from playledger.plans import experiments, gameplay, payers, retention, revenue
from tests.compare import collect_tuples
from tests.feeds import (
    ad,
    purchase_event,
    day,
    write_feeds,
    event_time_micros,
    param,
    game_event,
)


def pay(user: str | None, day_offset: int, usd: float, **columns) -> dict:
    return purchase_event(user, day_offset, price_usd=usd, **columns)


def ad_revenue_event(user: str | None, day_offset: int, usd: float, **columns) -> dict:
    return ad(user, day_offset, "ad_revenue", revenue_usd=usd, **columns)


def refund_event(
    refund_id: int,
    user: str,
    day_offset: int,
    usd: float,
    status: str = "approved",
    revision: int = 1,
) -> dict:
    purchase_fields = {
        "user_pseudo_id": user,
        "purchase_timestamp_us": event_time_micros(day_offset),
        "load_date": day(day_offset),
    }
    return purchase_fields | {
        "refund_id": refund_id,
        "revision": revision,
        "status": status,
        "amount_usd": usd,
    }


def assert_close(actual: list[tuple], expected: list[tuple]) -> None:
    assert actual == [pytest.approx(row) for row in expected]


def test_session_continues_across_midnight_and_at_exact_gap_threshold(spark, data_dir):
    engagement_params = [param("engagement_time_msec", int_value=7)]
    write_feeds(
        data_dir,
        game_events=[game_event("a", 0, at=86_000, event_params=engagement_params)] * 2,
        ad_events=[
            ad_revenue_event("a", 1, 0.5, at=1400),
            ad("a", 1, "ad_impression", at=3000, event_date=None),
        ],
        iap_events=[pay("a", 1, 2.0, at=3200.000001)],
    )
    assert collect_tuples(gameplay.fct_sessions(spark, data_dir)) == [
        (
            "a",
            1,
            event_time_micros(0, 86_000),
            event_time_micros(1, 1400),
            2,
            14,
            0,
            0.5,
            0,
            0.0,
        ),
        (
            "a",
            2,
            event_time_micros(1, 3200.000001),
            event_time_micros(1, 3200.000001),
            0,
            0,
            0,
            0.0,
            1,
            2.0,
        ),
    ]
    assert gameplay.fct_sessions(spark, data_dir, gap_minutes=31).count() == 1


def test_revenue_drop_contributions_share_rank_on_ties_and_can_exceed_net_drop(
    spark, data_dir
):
    write_feeds(
        data_dir,
        game_events=[game_event("a", 0), game_event("b", 1, "app_remove")],
        iap_events=[
            pay("a", 0, 5.0),
            pay("b", 0, 6.0),
            pay("b", 1, 1.0),
            pay("c", 0, 1.0),
            pay("d", 1, 7.0),
        ],
        iap_refunds=[refund_event(1, "a", 0, 1.0), refund_event(2, "b", 1, 1.0)],
    )
    assert collect_tuples(
        revenue.revenue_drop_spenders(spark, data_dir).drop("payer_segment")
    ) == [
        (day(1), "a", 5, 0, 5, 4, 1.25, 1, 1, 0, False, True),
        (day(1), "b", 6, 1, 5, 4, 1.25, 1, 0, 1, True, False),
        (day(1), "c", 1, 0, 1, 4, 0.25, 3, 0, 0, False, False),
    ]


def test_refunds_are_capped_at_purchase_amount_and_can_revert_payer_status(
    spark, data_dir
):
    reversed_refund = [
        refund_event(2, "b", 0, 4.0),
        refund_event(2, "b", 0, 4.0, "reversed", revision=2),
    ]
    purchases = [
        pay("a", 0, 50.0, payer_segment="whale"),
        pay("b", 0, 4.0),
        pay("c", 0, 6.0),
    ]
    refunds = [
        refund_event(1, "a", 0, 99.0),
        *reversed_refund,
        refund_event(3, "c", 0, 3.0),
    ]
    write_feeds(data_dir, iap_events=purchases, iap_refunds=refunds)
    assert collect_tuples(payers.net_player_ltv(spark, data_dir)) == [
        ("a", "whale", 50, 1, 50, 0, 0, "non_payer"),
        ("b", "non_payer", 4, 0, 0, 4, 4, "whale"),
        ("c", "non_payer", 6, 1, 3, 3, 3, "minnow"),
    ]


def test_weekly_conversion_keeps_empty_weeks_and_counts_only_active_buyers(
    spark, data_dir
):
    game_events = [game_event("a", 4), game_event("b", 0), game_event("a", 12)]
    write_feeds(
        data_dir,
        game_events=game_events,
        iap_events=[purchase_event("a", 0), purchase_event("b", 18)],
    )
    assert collect_tuples(payers.weekly_conversion(spark, data_dir)) == [
        (day(-2), 2, 1, 2, 1, 0.5, 2, 1, 0.5),
        (day(5), 0, 0, 2, 1, 0.5, 0, 0, None),
        (day(12), 0, 1, 2, 2, 1.0, 1, 0, 0.0),
    ]


def test_device_mix_and_rate_effects_sum_to_arpdau_change(spark, data_dir):
    def make_device_event(device_os: str, user: str, day_offset: int) -> dict:
        return game_event(user, day_offset, device={"operating_system": device_os})

    game_events = [
        make_device_event("IOS", "a", 0),
        make_device_event("ANDROID", "b", 0),
        make_device_event("ANDROID", "a", 1),
    ]
    write_feeds(
        data_dir,
        game_events=game_events,
        iap_events=[pay("a", 0, 4.0), pay("b", 0, 2.0), pay("a", 1, 5.0)],
    )
    columns = [
        "event_date",
        "device_os",
        "user_share",
        "arpdau_usd",
        "mix_effect_usd",
        "rate_effect_usd",
    ]
    assert collect_tuples(revenue.arpdau_device_shift(spark, data_dir), *columns) == [
        (day(0), "ANDROID", 0.5, 2, None, None),
        (day(0), "IOS", 0.5, 4, None, None),
        (day(1), "ANDROID", 0, None, -1, 0),
        (day(1), "IOS", 1, 5, 2, 1),
    ]


def test_tied_players_share_percentile_band_and_all_player_types_are_listed(
    spark, data_dir
):
    purchases = [pay("a", 0, 9.0, payer_segment="whale"), pay("b", 0, 9.0)]
    write_feeds(
        data_dir,
        iap_events=purchases,
        ad_events=[ad_revenue_event("c", 0, 1.0), ad_revenue_event("d", 0, -1.0)],
    )
    assert collect_tuples(revenue.top_player_makeup(spark, data_dir)) == [
        ("01_top_1pct", "ad_funded", 0, 0, 0, 0, 0, None, None),
        ("01_top_1pct", "other_payer", 1, 0.5, 0, 9, 0.5, 9, 9),
        ("01_top_1pct", "whale", 1, 0.5, 0, 9, 0.5, 9, 9),
        ("05_bottom_50pct", "ad_funded", 2, 1, 0, 0, None, 0, 1),
        ("05_bottom_50pct", "other_payer", 0, 0, 0, 0, None, None, None),
        ("05_bottom_50pct", "whale", 0, 0, 0, 0, None, None, None),
    ]


def test_cli_defined_experiment_uses_its_configured_window(spark, data_dir):
    experiments_json = '[{"name": "t", "window_days": 2, "products": ["mega_pack"], "entry_event": "store_open"}]'
    parsed_experiments = (
        cli.build_parser()
        .parse_args(["experiment_readout", "feeds", "--tests", experiments_json])
        .tests
    )
    assert parsed_experiments == [
        Experiment("t", 2, ("mega_pack",), entry_event="store_open")
    ]
    # Users a, e and f are in this experiment's control group. User f's window is incomplete, and c never enrolls.
    game_events = [game_event(user, 1, "store_open") for user in "aeb"] + [
        game_event("f", 2, "store_open"),
        game_event("c", 0),
    ]
    purchases = [
        pay("a", 0, 50.0),
        pay("a", 2, 4.0, product_id="mega_pack"),
        pay("e", 3, 50.0),
        pay("b", 1, 3.0),
    ]
    write_feeds(
        data_dir, game_events=[*game_events, game_event("b", 3)], iap_events=purchases
    )
    assert collect_tuples(
        experiments.experiment_readout(spark, data_dir, parsed_experiments)
    ) == [
        ("t", "conversion", 2, 1, 0.5, 0, -0.5, None),
        ("t", "retention", 2, 1, 0, 1, 1, None),
        ("t", "revenue", 2, 1, 2, 3, 1, None),
    ]


def test_price_experiment_counts_days_0_to_6(spark, data_dir):
    # Only user f is in this experiment's control group.
    purchases = [
        pay("a", 6, 10.0, product_id="starter_bundle"),
        pay("f", 0, 3.0, product_id="mega_pack"),
    ]
    game_events = [
        *(game_event(user, 0) for user in "abf"),
        game_event("a", 7),
        game_event("c", 1),
    ]
    write_feeds(
        data_dir, game_events=game_events, iap_events=[*purchases, pay("b", 7, 99.0)]
    )
    expected = [
        ("control", 1, 3, None, 0, 0, 0, 1, 0),
        ("treatment", 2, 5, 5, 1, 0.5, 10, 0, 0.5),
    ]
    assert_close(
        collect_tuples(experiments.price_test_readout(spark, data_dir)), expected
    )


def test_push_experiment_z_score_is_null_for_zero_variance(spark, data_dir):
    # Users a and b are in this experiment's control group.
    write_feeds(
        data_dir,
        game_events=[
            *(game_event(user, 0) for user in "abdf"),
            game_event("d", 1),
            game_event("f", 1),
            game_event("c", 2),
        ],
    )
    expected = [
        (1, 2, 0, 2, 2, 1, 2, True),
        (2, 2, 0, 2, 0, 0, None, False),
        (7, 0, 0, 0, 0, None, None, False),
    ]
    assert_close(
        collect_tuples(experiments.push_test_readout(spark, data_dir)), expected
    )


def test_campaign_roas_includes_day_7_and_counts_uncosted_installs_separately(
    spark, data_dir
):
    # This campaign's cost per install is 0.40 on day 1 and missing on day 2.
    installs = [
        game_event(user, day_offset, "first_open", traffic_source={"name": "spring"})
        for user, day_offset in zip("abc", (1, 2, 3))
    ]
    purchases = [
        pay("a", 8, 2.0, payer_segment="whale"),
        pay("a", 9, 50.0),
        pay("b", 2, 50.0),
    ]
    write_feeds(
        data_dir, game_events=[*installs, game_event("a", 9)], iap_events=purchases
    )
    assert_close(
        collect_tuples(revenue.campaign_roas(spark, data_dir)),
        [("spring", 1, 1, 0.4, 2, 5, 1, 0.4)],
    )


def test_payer_can_move_to_lower_segment_without_new_purchases(spark, data_dir):
    write_feeds(data_dir, iap_events=[pay("a", 4, 1.0), pay("b", 12, 9.0)])
    assert collect_tuples(payers.segment_transitions(spark, data_dir)) == [
        (day(-2), "non_payer", "whale", 1),
        (day(5), "whale", "whale", 1),
        (day(12), "non_payer", "whale", 1),
        (day(12), "whale", "minnow", 1),
    ]


def test_arpdau_drop_is_attributed_to_country_with_no_active_users(spark, data_dir):
    game_events = [
        game_event("a", 0, country="Japan"),
        game_event("b", 0),
        game_event("b", 1),
        game_event("b", 3),
    ]
    write_feeds(
        data_dir,
        game_events=game_events,
        ad_events=[ad_revenue_event("a", 0, 1.0)],
        iap_events=[pay("a", 3, 2.0)],
    )
    assert collect_tuples(
        revenue.arpdau_decomposition(spark, data_dir).filter(
            "dimension_value = 'Japan'"
        )
    ) == [
        (day(0), "country", "Japan", 1, 0.5, 0, None, None),
        (day(1), "country", "Japan", 0, 0, 0, -0.5, 0),
        (day(3), "country", "Japan", 0, 0, 2, None, None),
    ]


def test_store_funnel_requires_strict_step_order_and_matching_product(spark, data_dir):
    def make_funnel_events(user: str, *seconds: int) -> list[dict]:
        product_params = [param("product_id", string_value="mega_pack")]
        steps = zip(("store_open", "bundle_view", "iap_attempt"), seconds)
        return [
            game_event(user, 0, name, offset_seconds, event_params=product_params)
            for name, offset_seconds in steps
        ]

    purchases = [
        purchase_event("a", 0, "mega_pack", at=4),
        purchase_event("b", 0, "mega_pack", at=4),
        purchase_event("c", 0, "coins_small", at=4),
    ]
    write_feeds(
        data_dir,
        game_events=make_funnel_events("a", 1, 2, 3)
        + make_funnel_events("b", 1, 2, 2)
        + make_funnel_events("c", 1, 2, 3),
        iap_events=purchases,
    )
    rows = collect_tuples(payers.store_intent_funnel(spark, data_dir))
    assert [row[3:] for row in rows if row[0] == "mega_pack"] == [
        (3, None),
        (3, 1),
        (2, 2 / 3),
        (1, 0.5),
    ]
    assert [row[3:] for row in rows if row[0] == "coins_small"] == [
        (3, None),
        (0, 0),
        (0, None),
        (0, None),
    ]


@pytest.fixture(scope="module")
def long_lives(tmp_path_factory, spark):
    game_events = [
        game_event("a", 0, country="Japan"),
        game_event("a", 1),
        game_event("b", 1),
        game_event("a", 100, load_date=day(103)),
    ]
    purchases = [pay("a", 100, 49.99, payer_segment="whale"), pay("b", 3, 1.0)]
    return write_feeds(
        tmp_path_factory.mktemp("long"), game_events=game_events, iap_events=purchases
    )


def test_ltv_curve_includes_day_100_revenue(spark, long_lives):
    curve = collect_tuples(
        revenue.ltv_curve(spark, long_lives), "day_offset", "players", "ltv_usd"
    )
    assert (
        len(curve) == 101
        and curve[2] == (2, 2, 0.5)
        and math.isclose(curve[100][2], 50.49)
    )


def test_time_to_first_purchase_and_whale_index(spark, long_lives):
    assert collect_tuples(payers.time_to_first_purchase(spark, long_lives)) == [
        (2, 2, 1, 0.5),
        (100, 1, 1, 1.0),
    ]
    by_country_df = payers.whale_index(spark, long_lives).filter(
        "dimension = 'country'"
    )
    assert collect_tuples(by_country_df, "dimension_value", "whale_index") == [
        ("Japan", 2),
        ("unknown", 0),
    ]


def test_observation_horizon_is_inclusive_and_based_only_on_game_events(
    spark, data_dir
):
    game_events = [
        game_event("a", 0, "level_complete"),
        game_event("a", 1),
        game_event("a", 7),
        game_event("b", 1),
        game_event("b", 2),
        game_event("c", 7),
    ]
    write_feeds(
        data_dir,
        game_events=game_events,
        iap_events=[pay("a", 7, 2.0), pay("b", 40, 5.0)],
    )

    ltv_df = revenue.windowed_ltv(spark, data_dir)
    assert collect_tuples(ltv_df, "cohort_date", "horizon_days", "revenue_usd") == [
        (day(0), 7, 2.0)
    ]
    retention_df = retention.conditional_retention(spark, data_dir)
    assert collect_tuples(
        retention_df, "from_day", "base_users", "conditional_rate"
    ) == [(1, 1, 1.0), (7, 0, None)]
    max_offsets_df = (
        retention.rolling_retention(spark, data_dir)
        .groupBy("cohort_date")
        .max("day_offset")
    )
    assert collect_tuples(max_offsets_df) == [(day(0), 7), (day(1), 6), (day(7), 0)]
    activation_df = gameplay.first_day_activation(spark, data_dir)
    assert collect_tuples(
        activation_df, "returned_day1", "levels_completed", "players"
    ) == [(True, 0, 1), (True, 1, 1)]
