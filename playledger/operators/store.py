"""In-game store analytics: product performance, price audits, hourly sales and purchase sequences."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    count_if,
    lit,
    min_by,
    timestamp_micros,
    when,
    zeroifnull,
)

from playledger.functions.dates import HOUR_US, SECOND_US, floor_div
from playledger.functions.money import to_cents, safe_divide, total
from playledger.functions.rows import explode_records
from playledger.operators.ordering import (
    group_total,
    compute_exact_quantiles,
    with_previous,
)
from playledger.operators.payers import whale_share
from playledger.vocabulary import TIME_US, USER, WHALE

HOURS_PER_WEEK = 168


def compute_control_totals(purchases: DataFrame) -> DataFrame:
    """Compute the row count and revenue of a purchase feed, overall and for the whale segment."""
    is_whale = col("payer_segment") == WHALE
    return purchases.agg(
        count("*").alias("purchases"),
        total("price_usd").alias("revenue_usd"),
        count_if(is_whale).alias("whale_purchases"),
        total("price_usd", is_whale).alias("whale_revenue_usd"),
        zeroifnull(100 * whale_share("price_usd")).alias("whale_share_pct"),
    )


def compute_product_performance(purchases: DataFrame, players: DataFrame) -> DataFrame:
    """Compute each product's purchases, distinct buyers, conversion rate across all players, and revenue."""
    products = purchases.groupBy("product_id").agg(
        count("*").alias("purchases"),
        countDistinct(USER).alias("distinct_buyers"),
        total("price_usd").alias("revenue_usd"),
    )
    return products.select(
        "product_id",
        "purchases",
        "distinct_buyers",
        safe_divide("distinct_buyers", players.agg(count("*")).scalar()).alias(
            "conversion_rate"
        ),
        "revenue_usd",
        safe_divide("revenue_usd", "distinct_buyers").alias("revenue_per_buyer"),
    )


def with_off_ladder(purchases: DataFrame, price_ladder: DataFrame) -> DataFrame:
    """Add ``is_off_ladder``, which is true if the paid price is non-null and not in the price ladder."""
    list_prices = price_ladder.select(
        "price_usd", lit(True).alias("_listed")
    ).distinct()
    is_off_ladder = col("price_usd").isNotNull() & col("_listed").isNull()
    return purchases.join(list_prices, "price_usd", "left").select(
        *purchases.columns, is_off_ladder.alias("is_off_ladder")
    )


def with_ladder_product(df: DataFrame, price_ladder: DataFrame) -> DataFrame:
    """Add the product and category whose list price equals ``price_cents``, or nulls if there is no match."""
    products = price_ladder.select(
        to_cents("price_usd").alias("price_cents"),
        col("product_id").alias("ladder_product_id"),
        col("product_category").alias("ladder_category"),
    )
    # Deduplicate by price so that the join cannot duplicate purchases if two products share a price.
    price_lookup = products.groupBy("price_cents").agg(
        F.min("ladder_product_id").alias("ladder_product_id"),
        min_by("ladder_category", "ladder_product_id").alias("ladder_category"),
    )
    joined = df.join(price_lookup, "price_cents", "left")
    return joined.select(*df.columns, "ladder_product_id", "ladder_category")


def audit_prices(purchases: DataFrame, price_ladder: DataFrame) -> DataFrame:
    """Count purchases per product and paid price, and validate each combination against the price ladder."""
    by_product_price = purchases.groupBy(
        "product_id", to_cents("price_usd").alias("price_cents")
    )
    status = (
        when(col("price_cents").isNull(), "no_price")
        .when(col("ladder_product_id").isNull(), "off_ladder")
        .when(col("product_id") == col("ladder_product_id"), "ok")
        .otherwise("other_product")
    )
    return with_ladder_product(
        by_product_price.agg(count("*").alias("purchases")), price_ladder
    ).withColumn("status", status)


def compare_hourly_purchases(
    purchases: DataFrame, lag_hours: int = HOURS_PER_WEEK
) -> DataFrame:
    """Compare purchases per UTC hour and country with those ``lag_hours`` earlier.

    Hours with sales in the prior period but none in the current one are zero-filled, so that
    outages are visible.
    """
    timestamped = purchases.filter(col(TIME_US).isNotNull()).withColumn(
        "hour", floor_div(TIME_US, HOUR_US)
    )
    hourly_totals = timestamped.groupBy("hour", "country").agg(
        count("*").alias("purchases"),
        countDistinct(USER).alias("buyers"),
        total("price_usd").alias("revenue_usd"),
    )
    current_and_shifted = explode_records(
        [
            {"shown_at": col("hour"), "is_now": True},
            {"shown_at": col("hour") + lag_hours, "is_now": False},
        ]
    )
    is_current = col("is_now")
    return (
        hourly_totals.select("*", current_and_shifted)
        .filter(col("shown_at") <= timestamped.agg(F.max("hour")).scalar())
        .groupBy(
            timestamp_micros(col("shown_at") * HOUR_US).alias("hour_start"), "country"
        )
        .agg(
            *(
                F.sum(when(is_current, col(name)).otherwise(0)).alias(name)
                for name in ("purchases", "buyers")
            ),
            total("revenue_usd", is_current).alias("revenue_usd"),
            *(
                F.sum(when(~is_current, col(name)).otherwise(0)).alias(f"prior_{name}")
                for name in ("purchases", "buyers")
            ),
        )
    )


def build_purchase_transitions(purchases: DataFrame) -> DataFrame:
    """Pair each distinct purchase with the buyer's previous product and the time elapsed between them."""
    deduplicated = purchases.select(USER, TIME_US, "product_id").dropna().distinct()
    return with_previous(deduplicated, [USER], [TIME_US, "product_id"]).select(
        USER,
        col("previous.product_id").alias("from_product"),
        col("product_id").alias("to_product"),
        (col(TIME_US) - col(f"previous.{TIME_US}")).alias("gap_us"),
    )


def summarize_purchase_transitions(transitions: DataFrame) -> DataFrame:
    """Compute the count, distinct buyers, share and median time gap for each pair of consecutive products."""
    pair_keys = ["from_product", "to_product"]
    counts = transitions.groupBy(*pair_keys).agg(
        count("*").alias("transitions"), countDistinct(USER).alias("users")
    )
    median_gaps = compute_exact_quantiles(
        transitions, "gap_us", {"median_gap_us": 0.5}, by=pair_keys
    )
    return counts.join(median_gaps, pair_keys, "left").select(
        *counts.columns,
        safe_divide(
            "transitions", group_total("transitions", by=["from_product"])
        ).alias("share"),
        safe_divide("median_gap_us", lit(SECOND_US)).alias("median_gap_seconds"),
    )
