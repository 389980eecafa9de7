"""Reports on payers and the in-game store."""

from pyspark.sql import DataFrame, SparkSession

from playledger.functions.money import cast_decimals_to_double
from playledger.operators import attribution, funnels, payers, refunds, sessions, store
from playledger.plans.warehouse import open_warehouse
from playledger.sources.schemas import PRICE_LADDER
from playledger.sources.scratch import materialize
from playledger.vocabulary import USER


def payer_kpis(
    spark: SparkSession, data_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Compute payer conversion, purchase revenue per payer (ARPPU) and the whale share of purchase revenue."""
    return payers.compute_payer_kpis(open_warehouse(spark, data_dir, marts_dir).players)


def payer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each payer as whale, dolphin or minnow by actual spend, alongside the source segment label."""
    spend = materialize(
        payers.compute_spend_per_payer(open_warehouse(spark, data_dir).purchases)
    )
    columns = [
        USER,
        "spend_usd",
        "segment",
        "supplied_segment",
        "whale_cutoff_usd",
        "dolphin_cutoff_usd",
    ]
    return cast_decimals_to_double(
        payers.segment_by_percentile(spend, "spend_usd").select(columns)
    )


def net_player_ltv(
    spark: SparkSession, data_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Compute each player's lifetime value and segment net of approved refunds and chargebacks."""
    warehouse = open_warehouse(spark, data_dir, marts_dir)
    net_ltv = materialize(
        refunds.compute_net_ltv(warehouse.players, warehouse.refunded_payments)
    )
    return cast_decimals_to_double(payers.with_net_segment(net_ltv))


def weekly_conversion(
    spark: SparkSession, data_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Compute weekly payer conversion for all players to date and for that week's active players, to detect drops."""
    return payers.weekly_conversion(open_warehouse(spark, data_dir, marts_dir).signals)


def approx_segment_cutoffs(
    spark: SparkSession, data_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Approximate the spend and lifetime value thresholds for segments and concentration buckets."""
    return payers.estimate_cutoffs(open_warehouse(spark, data_dir, marts_dir).players)


def segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly transitions between the non-payer, minnow, dolphin and whale segments."""
    weekly_spend = materialize(
        payers.compute_weekly_spend(open_warehouse(spark, data_dir).purchases)
    )
    return payers.transitions(payers.compute_cumulative_spend(weekly_spend))


def segment_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report week-over-week buyers, purchases and revenue share per segment, to explain changes in whale share."""
    return cast_decimals_to_double(
        payers.compute_weekly_trend(open_warehouse(spark, data_dir).purchases)
    )


def lapsed_whales(
    spark: SparkSession, data_dir: str, inactivity_days: int = 14
) -> DataFrame:
    """List whales with no recent purchases, along with their latest activity, for outreach."""
    warehouse = open_warehouse(spark, data_dir)
    lapsed_df = payers.find_lapsed_whales(
        warehouse.gameplay, warehouse.purchases, warehouse.horizon, inactivity_days
    )
    return cast_decimals_to_double(lapsed_df)


def whale_index(
    spark: SparkSession, data_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Report which countries, operating systems and campaigns over-index on whales."""
    warehouse = open_warehouse(spark, data_dir, marts_dir).for_traits(
        "device_os", *attribution.SOURCE_COLUMNS
    )
    campaigns = attribution.resolve_traffic_sources(
        warehouse.attribution
    ).withColumnRenamed("traffic_source_name", "campaign")
    players = sessions.with_first_seen_attributes(
        warehouse.players, warehouse.gameplay, "device_os"
    ).join(campaigns, USER, "left")
    return payers.whale_index(players, ["country", "device_os", "campaign"])


def time_to_first_purchase(
    spark: SparkSession, data_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Estimate cumulative conversion by days since install, to choose the duration of a starter offer."""
    warehouse = open_warehouse(spark, data_dir, marts_dir)
    return payers.estimate_time_to_first_purchase(warehouse.players, warehouse.horizon)


def purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals for the raw purchase feed: row count, revenue and whale share as a percentage."""
    return cast_decimals_to_double(
        store.compute_control_totals(open_warehouse(spark, data_dir).purchases)
    )


def product_performance(
    spark: SparkSession, data_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Report buyers, conversion, revenue and revenue per buyer for each product."""
    warehouse = open_warehouse(spark, data_dir, marts_dir)
    return cast_decimals_to_double(
        store.compute_product_performance(warehouse.purchases, warehouse.players)
    )


def price_ladder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare paid prices with the price ladder, to find discounts, mislabelled products and unexpected prices."""
    warehouse = open_warehouse(spark, data_dir)
    return store.audit_prices(warehouse.purchases, warehouse.feeds.read(PRICE_LADDER))


def purchases_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly purchases per country with the same hour a week earlier, to locate store outages."""
    return cast_decimals_to_double(
        store.compare_hourly_purchases(open_warehouse(spark, data_dir).purchases)
    )


def bundle_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize which products payers buy first and next, and the time between purchases."""
    return store.summarize_purchase_transitions(
        materialize(
            store.build_purchase_transitions(open_warehouse(spark, data_dir).purchases)
        )
    )


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ordered funnel from session start to level completion to purchase."""
    warehouse = open_warehouse(spark, data_dir)
    return funnels.compute_funnel(
        funnels.build_funnel_events(warehouse.gameplay, warehouse.purchases)
    )


def store_intent_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the funnel for each product: store open, product view, purchase attempt and completed purchase."""
    warehouse = open_warehouse(spark, data_dir)
    events = funnels.build_funnel_events(warehouse.gameplay, warehouse.purchases)
    return funnels.compute_product_funnels(
        events, warehouse.feeds.read(PRICE_LADDER)
    ).drop("share_of_first")
