"""Payer conversion, spend, segmentation and segment transitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    desc,
    explode,
    lag,
    lead,
    least,
    lit,
    percentile_approx,
    product,
    struct,
    when,
    zeroifnull,
)

from playledger.functions.dates import week_start, week_sequence
from playledger.functions.events import has_event_name
from playledger.functions.money import to_money, safe_divide, total
from playledger.functions.rows import explode_records, unpivot_dimensions
from playledger.operators.marts import (
    is_active,
    is_paying,
    get_payer_labels,
    with_segment,
)
from playledger.operators.ordering import group_total, compute_exact_quantiles
from playledger.operators.staging import filter_attributable
from playledger.vocabulary import DAY, DOLPHIN, MINNOW, NON_PAYER, USER, WHALE

# Whales are the top 10% of payers by spend and dolphins the next 30%.
WHALE_FRACTION = 0.9
DOLPHIN_FRACTION = 0.6

_CUTOFFS = ("whale_cutoff_usd", "dolphin_cutoff_usd")


def paying_conversion() -> Column:
    """Return an aggregate for the share of players with at least one purchase."""
    return safe_divide(count_if("is_payer"), count("*"))


def whale_share(amount_col: str) -> Column:
    """Return an aggregate for the whale segment's share of ``amount_col``."""
    return safe_divide(
        total(amount_col, col("payer_segment") == WHALE), total(amount_col)
    )


def compute_payer_kpis(players: DataFrame) -> DataFrame:
    """Compute conversion rate, ARPPU and whale revenue share, all excluding ad revenue."""
    return players.agg(
        count("*").alias("players"),
        count_if("is_payer").alias("payers"),
        paying_conversion().alias("conversion_rate"),
        safe_divide(total("total_iap_revenue_usd"), count_if("is_payer")).alias(
            "arppu_usd"
        ),
        whale_share("total_iap_revenue_usd").alias("whale_share"),
    )


def compute_spend_per_payer(purchases: DataFrame) -> DataFrame:
    """Compute each payer's attributable spend, along with the segment supplied by the feed."""
    return (
        filter_attributable(purchases)
        .groupBy(USER)
        .agg(
            total("price_usd").alias("spend_usd"),
            F.min("payer_segment").alias("supplied_segment"),
        )
    )


def _classify_segment(value_col: str) -> Column:
    whale_cutoff, dolphin_cutoff = map(col, _CUTOFFS)
    return (
        when(col(value_col) >= whale_cutoff, WHALE)
        .when(col(value_col) >= dolphin_cutoff, DOLPHIN)
        .otherwise(MINNOW)
    )


def segment_by_percentile(
    payers: DataFrame,
    value_col: str,
    whale_quantile: float = WHALE_FRACTION,
    dolphin_quantile: float = DOLPHIN_FRACTION,
) -> DataFrame:
    """Add ``segment`` and the two exact percentiles of ``value_col`` used as its cutoffs."""
    cutoffs = compute_exact_quantiles(
        payers, value_col, dict(zip(_CUTOFFS, (whale_quantile, dolphin_quantile)))
    )
    return (
        payers.withColumn("cutoffs", cutoffs.select(struct(*_CUTOFFS)).scalar())
        .select(*payers.columns, "cutoffs.*")
        .withColumn("segment", _classify_segment(value_col))
    )


def with_net_segment(players: DataFrame) -> DataFrame:
    """Add ``net_segment`` from percentiles of ``net_iap_usd``. Players without positive net spend are non-payers."""
    has_net_spend = col("net_iap_usd") > 0
    segmented = segment_by_percentile(
        players.filter(has_net_spend), "net_iap_usd"
    ).select(*players.columns, "segment")
    return (
        players.filter(~has_net_spend)
        .withColumn("net_segment", lit(NON_PAYER))
        .union(segmented)
    )


def weekly_conversion(signals: DataFrame) -> DataFrame:
    """Compute each week's cumulative conversion rate and the share of its active players who paid that week.

    The per-user window has at most one row per week, and the final unpartitioned windows one row per week.
    """
    user_window = Window.partitionBy(USER)
    week = col("week_start")
    is_buyer = col("is_buyer")
    first_week_flags = {
        "is_new": week == F.min(week).over(user_window),
        "converts": week == F.min(when(is_buyer, week)).over(user_window),
    }
    count_conditions = {
        "new_players": col("is_new"),
        "new_payers": col("converts"),
        "active_users": col("is_active"),
        "active_buyers": col("is_active") & is_buyer,
    }
    weekly_counts = (
        signals.groupBy(USER, week_start(DAY).alias("week_start"))
        .agg(
            bool_or(is_active()).alias("is_active"),
            bool_or(is_paying()).alias("is_buyer"),
        )
        .withColumns(first_week_flags)
        .groupBy(week.alias("counted_week"))
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    fill_until = coalesce(
        date_sub(lead("counted_week").over(Window.orderBy("counted_week")), 7),
        "counted_week",
    )
    running_window = Window.orderBy(week)
    return (
        weekly_counts.withColumn("until", fill_until)
        .withColumn("week_start", explode(week_sequence("counted_week", "until")))
        .withColumns(
            {
                name: when(week == col("counted_week"), col(name)).otherwise(0)
                for name in count_conditions
            }
        )
        .withColumns(
            {
                "players": F.sum("new_players").over(running_window),
                "payers": F.sum("new_payers").over(running_window),
            }
        )
        .select(
            *("week_start", "new_players", "new_payers", "players", "payers"),
            safe_divide("payers", "players").alias("conversion_rate"),
            "active_users",
            "active_buyers",
            safe_divide("active_buyers", "active_users").alias(
                "active_conversion_rate"
            ),
        )
    )


def compute_weekly_spend(purchases: DataFrame) -> DataFrame:
    """Compute the attributable purchase count and spend per payer and week."""
    return (
        filter_attributable(purchases)
        .groupBy(USER, week_start(DAY).alias("week_start"))
        .agg(count("*").alias("purchases"), total("price_usd").alias("revenue_usd"))
    )


def compute_cumulative_spend(weekly_spend: DataFrame) -> DataFrame:
    """Compute each payer's cumulative spend, forward-filled from their first purchase to the last week in the data."""
    user_window = Window.partitionBy(USER).orderBy("week_start")
    last_week = weekly_spend.agg(F.max("week_start")).scalar()
    spend_intervals = weekly_spend.select(
        USER,
        "week_start",
        to_money(F.sum("revenue_usd").over(user_window)).alias("spend_usd"),
        date_sub(lead("week_start").over(user_window), 7).alias("holds_until"),
    ).withColumn("holds_until", coalesce("holds_until", last_week))
    week = explode(week_sequence("week_start", "holds_until"))
    return spend_intervals.select(USER, week.alias("week_start"), "spend_usd")


def transitions(
    cumulative_spend: DataFrame,
    whale_quantile: float = WHALE_FRACTION,
    dolphin_quantile: float = DOLPHIN_FRACTION,
) -> DataFrame:
    """Count payers per week by previous and current segment, recomputing the cutoffs each week."""
    cutoffs = compute_exact_quantiles(
        cumulative_spend,
        "spend_usd",
        dict(zip(_CUTOFFS, (whale_quantile, dolphin_quantile))),
        by=["week_start"],
    )
    previous_segment = lag("to_segment", default=NON_PAYER).over(
        Window.partitionBy(USER).orderBy("week_start")
    )
    # The cutoffs are small enough to broadcast: one row per calendar week.
    return (
        cumulative_spend.join(broadcast(cutoffs), "week_start")
        .withColumn("to_segment", _classify_segment("spend_usd"))
        .withColumn("from_segment", previous_segment)
        .groupBy("week_start", "from_segment", "to_segment")
        .agg(count("*").alias("users"))
    )


def compute_weekly_trend(purchases: DataFrame) -> DataFrame:
    """Compute buyers, purchases and revenue share per supplied segment and week, with prior-week values.

    Weeks without purchases are zero-filled, so the comparison is always with the previous calendar week.
    """
    group_cols = ["week_start", "payer_segment"]
    aggregates = [
        zeroifnull(F.sum("buyers")).alias("buyers"),
        zeroifnull(F.sum("purchases")).alias("purchases"),
        total("revenue_usd").alias("revenue_usd"),
    ]
    payer_weeks = with_segment(compute_weekly_spend(purchases), purchases).withColumn(
        "buyers", lit(1)
    )
    segment_totals = payer_weeks.groupBy(*group_cols).agg(*aggregates)
    weeks = (
        filter_attributable(purchases)
        .agg(week_sequence(week_start(F.min(DAY)), week_start(F.max(DAY))))
        .scalar()
    )
    segments = segment_totals.select("payer_segment").distinct()
    week_spine = segments.withColumn("weeks", weeks).select(
        explode("weeks").alias("week_start"), "payer_segment"
    )

    segment_window = Window.partitionBy("payer_segment").orderBy("week_start")
    lag_cols = {
        "prior_buyers": "buyers",
        "prior_purchases": "purchases",
        "prior_share": "revenue_share",
    }
    return (
        segment_totals.unionByName(week_spine, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(*aggregates)
        .withColumn(
            "revenue_share",
            safe_divide("revenue_usd", group_total("revenue_usd", by=["week_start"])),
        )
        .withColumns(
            {
                lag_col: lag(source_col).over(segment_window)
                for lag_col, source_col in lag_cols.items()
            }
        )
    )


def find_lapsed_whales(
    gameplay: DataFrame, purchases: DataFrame, as_of: Column, lapse_days: int = 14
) -> DataFrame:
    """Find whales whose last purchase was at least ``lapse_days`` before ``as_of``, with their activity since."""
    lapsed_whales = (
        filter_attributable(purchases)
        .groupBy(USER)
        .agg(
            total("price_usd").alias("total_iap_revenue_usd"),
            F.max(DAY).alias("last_purchase_date"),
        )
        .join(
            get_payer_labels(purchases).filter(col("payer_segment") == WHALE),
            USER,
            "left_semi",
        )
        .withColumn("days_since_purchase", datediff(as_of, "last_purchase_date"))
        .filter(col("days_since_purchase") >= lapse_days)
    )
    active_days = gameplay.groupBy(USER, DAY).agg(
        bool_or(has_event_name("app_remove")).alias("removed")
    )
    days_after_purchase = datediff(DAY, "last_purchase_date")
    return (
        lapsed_whales.join(active_days, USER, "left")
        .groupBy(*lapsed_whales.columns)
        .agg(
            F.max(DAY).alias("last_active_date"),
            count_if(days_after_purchase > 0).alias("active_days_since"),
            (count_if(col("removed") & (days_after_purchase >= 0)) > 0).alias(
                "uninstalled"
            ),
        )
    )


def whale_index(players: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute the share of players who are whales per dimension value, and its ratio to the overall share."""
    count_conditions = {
        "players": lit(True),
        "payers": col("is_payer"),
        "whales": col("payer_segment") == WHALE,
    }
    overall_rate = safe_divide(
        group_total("whales", by=["dimension"]),
        group_total("players", by=["dimension"]),
    )
    return (
        players.select(unpivot_dimensions(dimensions), "is_payer", "payer_segment")
        .groupBy("dimension", "dimension_value")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .withColumn("whale_rate", safe_divide("whales", "players"))
        .withColumn("whale_index", safe_divide("whale_rate", overall_rate))
    )


def estimate_time_to_first_purchase(players: DataFrame, horizon: Column) -> DataFrame:
    """Estimate the cumulative share of converted players at each day offset with a first purchase.

    This is a Kaplan-Meier estimate: players who have not purchased by ``horizon`` are right-censored
    and count only for the days on which they were observed.
    """
    has_converted = coalesce(col("first_purchase_date") <= col("horizon"), lit(False))
    duration = datediff(
        least("first_purchase_date", "horizon"), "first_seen_date"
    ).alias("day_offset")
    duration_counts = (
        players.withColumn("horizon", horizon)
        .filter(col("first_seen_date") <= col("horizon"))
        .groupBy(duration)
        .agg(
            count("*").alias("leaving"),
            count_if(has_converted).alias("first_purchases"),
        )
    )
    # Only one row per day offset remains, so these windows need no partitioning.
    at_risk = (
        F.sum("leaving")
        .over(Window.orderBy(desc("day_offset")))
        .alias("waiting_players")
    )
    survival_prob = product(1 - safe_divide("first_purchases", "waiting_players")).over(
        Window.orderBy("day_offset")
    )
    return (
        duration_counts.select("day_offset", at_risk, "first_purchases")
        .filter(col("first_purchases") > 0)
        .withColumn("converted_share", 1 - survival_prob)
    )


def estimate_cutoffs(players: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate the percentile cutoffs for segments and concentration buckets in a single pass.

    The relative rank error is at most ``1 / accuracy``.
    """
    measures = {
        "payer_spend": (when(col("is_payer"), col("total_iap_revenue_usd")), (60, 90)),
        "player_ltv": (col("ltv_usd"), (50, 90, 95, 99)),
    }
    records = []
    for measure, (value, percentiles) in measures.items():
        approx_cutoffs = percentile_approx(
            value.cast("double"), [p / 100 for p in percentiles], accuracy
        )
        records += [
            {
                "measure": measure,
                "percentile": p,
                "population": count(value),
                "cutoff_usd": approx_cutoffs[index],
            }
            for index, p in enumerate(percentiles)
        ]
    return players.select(explode_records(records))
