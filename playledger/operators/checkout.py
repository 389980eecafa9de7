"""Payment quality: purchase validation, deduplication and matching of checkout attempts to purchases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from playledger.functions.dates import MINUTE_US, parse_strict_date
from playledger.functions.events import has_event_name
from playledger.functions.money import total
from playledger.operators.funnels import build_funnel_events
from playledger.operators.matching import MatchSpec, match_nearest
from playledger.operators.store import with_off_ladder
from playledger.vocabulary import DAY, PAYER_SEGMENTS, PURCHASE, TIME_US, USER

ACCEPTED = "accepted"
DUPLICATE = "repeat"

ATTEMPT = "iap_attempt"
CHECKOUT_TIMEOUT_US = MINUTE_US


def _rejection_reason() -> Column:
    return (
        when(col(USER).isNull(), "no_user")
        .when(col(TIME_US).isNull(), "no_timestamp")
        .when(col("price_usd").isNull(), "no_price")
        .when(parse_strict_date(DAY).isNull(), "bad_date")
        .when(col("is_off_ladder"), "off_ladder")
        .when(~col("payer_segment").isin(*PAYER_SEGMENTS), "bad_segment")
    )


def validate_purchases(
    raw_purchases: DataFrame,
    row_id_col: str,
    price_ladder: DataFrame,
    previously_accepted: DataFrame,
) -> DataFrame:
    """Add an ``outcome`` to each raw purchase: its first rejection reason, otherwise accepted or duplicate.

    Deduplication picks the row to keep with an aggregate and flags it by joining on the unique ``row_id_col``.
    Using ``row_number`` over a window would shuffle all duplicates of a purchase to a single task.
    """
    # Only product_id can be null in a valid row. Wrapping it in a struct makes the comparison null-safe.
    dedup_keys = [
        TIME_US,
        USER,
        DAY,
        "price_usd",
        struct("product_id").alias("product"),
    ]
    validated = with_off_ladder(raw_purchases, price_ladder).withColumn(
        "fault", _rejection_reason()
    )
    existing_keys = previously_accepted.select(*dedup_keys)
    accepted_ids = (
        validated.filter(col("fault").isNull())
        .groupBy(*dedup_keys)
        .agg(F.min(row_id_col).alias(row_id_col))
        .join(existing_keys, existing_keys.columns, "left_anti")
        .select(row_id_col, lit(ACCEPTED).alias("verdict"))
    )
    outcome = coalesce("fault", "verdict", lit(DUPLICATE)).alias("outcome")
    return (
        validated.join(accepted_ids, row_id_col, "left")
        .select(*raw_purchases.columns, outcome)
        .drop(row_id_col)
    )


def summarize_outcomes(validated: DataFrame) -> DataFrame:
    """Return the row count and revenue per raw date string and outcome."""
    return validated.groupBy(DAY, "outcome").agg(
        count("*").alias("row_count"), total("price_usd").alias("revenue_usd")
    )


def build_checkout_events(gameplay: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return checkout attempts and purchases with a non-null user, timestamp and product."""
    return build_funnel_events(
        gameplay.filter(has_event_name(ATTEMPT)), purchases
    ).dropna()


def match_checkout_attempts(events: DataFrame) -> DataFrame:
    """Match each distinct attempt to the user's next purchase of the same product within the timeout."""
    purchase_spec = MatchSpec(PURCHASE, nearest_us=1, farthest_us=CHECKOUT_TIMEOUT_US)
    matched = match_nearest(
        events,
        [USER, "product_id"],
        ATTEMPT,
        {"purchase_us": purchase_spec},
        CHECKOUT_TIMEOUT_US,
    )
    return matched.select(
        USER,
        col(TIME_US).alias("attempt_us"),
        "product_id",
        "purchase_us",
        col("purchase_us").isNotNull().alias("completed"),
    )
