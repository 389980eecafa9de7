"""Attribute day-over-day revenue changes to individual payers and device groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    date_add,
    lit,
    unix_date,
    when,
    zeroifnull,
)

from playledger.functions.money import safe_divide, total
from playledger.functions.rows import explode_records
from playledger.operators.ordering import compute_cumulative_counts
from playledger.operators.revenue import densify_group_days
from playledger.sources.scratch import materialize
from playledger.vocabulary import DAY, USER


def _compare_with_prior_day(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return each measure as ``current_<name>`` and ``prior_<name>`` for days with either, filling gaps with 0."""
    periods = explode_records(
        [{"on": col(DAY), "side": "current"}, {"on": date_add(DAY, 1), "side": "prior"}]
    )
    agg_exprs = (
        zeroifnull(F.max(when(col("side") == period, col(measure)))).alias(
            f"{period}_{measure}"
        )
        for measure in measures
        for period in ("prior", "current")
    )
    return (
        df.select(*keys, *measures, periods)
        .groupBy(col("on").alias(DAY), *keys)
        .agg(*agg_exprs)
    )


def find_revenue_drop_days(user_days: DataFrame, horizon: Column) -> DataFrame:
    """Return the days up to ``horizon`` on which revenue fell day over day, with the amount as ``day_drop_usd``."""
    daily_revenue = user_days.groupBy(DAY).agg(total("total_revenue_usd").alias("usd"))
    first_day = daily_revenue.agg(F.min(DAY)).scalar()
    return (
        _compare_with_prior_day(daily_revenue, [], ["usd"])
        .select(DAY, (col("prior_usd") - col("current_usd")).alias("day_drop_usd"))
        .filter(
            (col("day_drop_usd") > 0) & (col(DAY) > first_day) & (col(DAY) <= horizon)
        )
    )


def rank_drop_contributors(
    drop_days: DataFrame, user_days: DataFrame, refunds: DataFrame
) -> DataFrame:
    """For each day from ``find_revenue_drop_days``, rank the users whose spend fell by the size of the decrease.

    ``user_days`` must include an ``uninstalls`` count. ``refunds`` holds the user and date of refunded payments.
    """
    spending_days = user_days.filter("iap_revenue_usd != 0")
    payer_activity = user_days.join(
        spending_days, USER, "left_semi"
    ).withColumnsRenamed({"iap_revenue_usd": "usd", "gameplay_event_count": "events"})
    contributors = materialize(
        _compare_with_prior_day(payer_activity, [USER], ["usd", "events", "uninstalls"])
        .withColumn("drop_usd", col("prior_usd") - col("current_usd"))
        .filter(col("drop_usd") > 0)
        # Safe to broadcast: at most one row per calendar day.
        .join(broadcast(drop_days), DAY)
    )
    ranks = compute_cumulative_counts(
        contributors, "drop_usd", by=[DAY], descending=True
    )
    day_after_refund = refunds.select(
        USER, date_add(DAY, 1).alias(DAY), lit(True).alias("refunded")
    ).distinct()
    return (
        contributors.join(ranks, [DAY, "drop_usd"])
        .join(day_after_refund, [USER, DAY], "left")
        .select(
            DAY,
            USER,
            *("prior_usd", "current_usd", "drop_usd", "day_drop_usd"),
            safe_divide("drop_usd", "day_drop_usd").alias("share_of_drop"),
            (col("rows_ahead") + 1).alias("drop_rank"),
            "prior_events",
            "current_events",
            (col("prior_uninstalls") + col("current_uninstalls") > 0).alias(
                "uninstalled"
            ),
            col("refunded").isNotNull().alias("refunded"),
        )
    )


def decompose_mix_and_rate(
    daily_by_group: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Decompose the daily ARPDAU change into mix (user share) and rate (revenue per user) effects per group.

    Each day's effects sum to its ARPDAU change. If a group has no active users on either of the two days,
    its rate is undefined, so its entire contribution is attributed to mix.
    """
    prior_day_window = (
        Window.partitionBy(*group_cols).orderBy(unix_date(DAY)).rangeBetween(-1, -1)
    )
    revenue = col("ad_usd") + col("iap_usd")
    share = safe_divide("active_users", "dau")
    rate = safe_divide(revenue, "active_users")
    contribution = safe_divide(revenue, "dau")
    prior_share, prior_rate, prior_contribution = (
        F.max(measure).over(prior_day_window) for measure in (share, rate, contribution)
    )
    has_rates = rate.isNotNull() & prior_rate.isNotNull()
    return densify_group_days(daily_by_group, group_cols).select(
        DAY,
        *group_cols,
        "active_users",
        share.alias("user_share"),
        col("ad_usd").alias("ad_revenue_usd"),
        col("iap_usd").alias("iap_revenue_usd"),
        rate.alias("arpdau_usd"),
        when(has_rates, (share - prior_share) * prior_rate)
        .otherwise(contribution - prior_contribution)
        .alias("mix_effect_usd"),
        when(has_rates, (rate - prior_rate) * share)
        .when(prior_contribution.isNotNull(), 0.0)
        .alias("rate_effect_usd"),
    )
