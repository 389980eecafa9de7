"""Revenue reports: per day, per player, per cohort and for the dashboard."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playledger.functions.events import has_event_name
from playledger.functions.money import cast_decimals_to_double
from playledger.operators import (
    attribution,
    dashboard,
    diagnosis,
    marts,
    revenue,
    sessions,
)
from playledger.operators.staging import filter_events
from playledger.plans.warehouse import open_warehouse
from playledger.sources.schemas import INSTALL_COSTS
from playledger.sources.scratch import materialize
from playledger.vocabulary import DAY, UNINSTALL, USER

_PAYBACK_DAY = 7


def arpdau_by_day(
    spark: SparkSession, data_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Return daily active users and average revenue per daily active user (ARPDAU) for each day."""
    daily_kpis = revenue.compute_daily_kpis(
        open_warehouse(spark, data_dir, marts_dir).fact
    )
    return cast_decimals_to_double(
        daily_kpis.select(DAY, "dau", "total_revenue_usd", "arpdau_usd")
    ).orderBy(DAY)


def arpdau_overall(
    spark: SparkSession,
    data_dir: str,
    marts_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Return ARPDAU for a period, both pooled over user-days and as the mean of the daily values."""
    fact = filter_events(
        open_warehouse(spark, data_dir, marts_dir).fact, first_day, last_day
    )
    return cast_decimals_to_double(
        revenue.compute_period_arpdau(revenue.compute_daily_kpis(fact))
    )


def revenue_totals(
    spark: SparkSession,
    data_dir: str,
    marts_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Return daily and overall revenue, split between ads and purchases."""
    signals = filter_events(
        open_warehouse(spark, data_dir, marts_dir).signals, first_day, last_day
    )
    return cast_decimals_to_double(revenue.compute_revenue_split(signals))


def arpdau_decomposition(
    spark: SparkSession, data_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Break down daily ARPDAU and its day-over-day change by segment and country to help locate a drop."""
    warehouse = open_warehouse(spark, data_dir, marts_dir).for_countries()
    dimensions = ["payer_segment", "country"]
    daily_totals = revenue.aggregate_daily_by_group(
        marts.with_segment(warehouse.player_days, warehouse.purchases), dimensions
    )
    return revenue.decompose_arpdau(materialize(daily_totals), dimensions)


def arpdau_device_shift(
    spark: SparkSession, data_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Return daily ARPDAU by device, with changes decomposed into device mix and rate effects."""
    device_columns = ["device_os", "device_category"]
    warehouse = open_warehouse(spark, data_dir, marts_dir).for_traits(*device_columns)
    daily_totals = revenue.aggregate_daily_by_group(
        sessions.with_first_seen_attributes(
            warehouse.user_days, warehouse.gameplay, *device_columns
        ),
        device_columns,
    )
    return cast_decimals_to_double(
        diagnosis.decompose_mix_and_rate(materialize(daily_totals), device_columns)
    )


def revenue_drop_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spenders contributing to each daily revenue drop, with their activity, uninstalls and refunds."""
    warehouse = open_warehouse(spark, data_dir)
    uninstall_measures = {"uninstalls": marts.count_measure(has_event_name(UNINSTALL))}
    user_days = materialize(
        warehouse.user_days_with(uninstall_measures).drop("country")
    )
    drop_days = diagnosis.find_revenue_drop_days(
        user_days, marts.max_date_subquery(user_days.filter("is_active_today"))
    )
    spenders = diagnosis.rank_drop_contributors(
        drop_days, user_days, warehouse.refunded_payments
    )
    segmented = marts.with_segment(spenders, warehouse.purchases)
    return cast_decimals_to_double(
        segmented.select(DAY, USER, "payer_segment", *spenders.columns[2:])
    )


def ltv_by_segment(
    spark: SparkSession, data_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Return player count, purchase revenue and mean lifetime value (LTV) per payer segment."""
    return cast_decimals_to_double(
        revenue.compute_ltv_by_segment(
            open_warehouse(spark, data_dir, marts_dir).players
        )
    )


def top_country_revenue(
    spark: SparkSession, data_dir: str, marts_dir: str | None = None, k: int = 5
) -> DataFrame:
    """Return the top ``k`` countries by lifetime revenue."""
    players = open_warehouse(spark, data_dir, marts_dir).for_countries().players
    return cast_decimals_to_double(revenue.get_top_countries(players, k))


def cohort_revenue_curve(
    spark: SparkSession, data_dir: str, marts_dir: str | None = None, min_size: int = 50
) -> DataFrame:
    """Return size, payer count and lifetime revenue for each first-seen cohort that meets ``min_size``."""
    return cast_decimals_to_double(
        revenue.cohort_revenue(
            open_warehouse(spark, data_dir, marts_dir).players, min_size
        )
    )


def ltv_percent_rank(
    spark: SparkSession, data_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Return each player's exact rank by observed lifetime value."""
    return cast_decimals_to_double(
        revenue.rank_by_ltv(open_warehouse(spark, data_dir, marts_dir).players)
    )


def revenue_concentration(
    spark: SparkSession, data_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Return the revenue from the top 1% of players, the next 4%, 5% and 40%, and the rest."""
    return cast_decimals_to_double(
        revenue.concentration(open_warehouse(spark, data_dir, marts_dir).players)
    )


def top_player_makeup(
    spark: SparkSession, data_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Break down the top 1% of players and each lower bucket into whales, other payers and ad-funded players."""
    classified_players = revenue.classify_players(
        open_warehouse(spark, data_dir, marts_dir).players
    )
    return cast_decimals_to_double(
        revenue.compute_bucket_composition(materialize(classified_players))
    )


def windowed_ltv(
    spark: SparkSession, data_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Return each cohort's LTV and conversion at fixed ages, so that newer and older cohorts are comparable."""
    warehouse = open_warehouse(spark, data_dir, marts_dir)
    return cast_decimals_to_double(revenue.windowed_ltv(warehouse.player_days))


def ltv_curve(
    spark: SparkSession, data_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Return cumulative revenue per player by days since install, for estimating cost-per-install payback."""
    return cast_decimals_to_double(
        revenue.ltv_curve(open_warehouse(spark, data_dir, marts_dir).player_days)
    )


def campaign_roas(
    spark: SparkSession, data_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Compute day-7 return on ad spend and cost per whale by paid campaign, applying late attribution updates."""
    warehouse = open_warehouse(spark, data_dir, marts_dir).for_traits(
        *attribution.SOURCE_COLUMNS
    )
    traffic_sources = attribution.resolve_traffic_sources(
        warehouse.attribution.filter("is_install")
    )
    installs = revenue.compute_early_revenue(
        warehouse.player_days, warehouse.horizon, _PAYBACK_DAY
    ).join(traffic_sources, USER)
    segmented = marts.with_segment(installs, warehouse.purchases)
    return cast_decimals_to_double(
        attribution.compute_campaign_roas(
            segmented, warehouse.feeds.read(INSTALL_COSTS)
        )
    )


def dashboard_tiles(
    spark: SparkSession, data_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Return the data for the six dashboard tiles as one long-format table."""
    warehouse = open_warehouse(spark, data_dir, marts_dir).for_many_reads()
    return dashboard.build_tiles(warehouse.fact, warehouse.players, warehouse.cohorts)
