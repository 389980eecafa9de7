"""Refunds and chargebacks, attributed to the original purchase date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    max_by,
    struct,
    zeroifnull,
)

from playledger.functions.money import to_money, total
from playledger.operators.staging import filter_attributable
from playledger.vocabulary import DAY, TIME_US, USER

_PAYMENT_KEYS = [USER, "purchase_timestamp_us"]


def get_latest_cases(notices: DataFrame) -> DataFrame:
    """Return the latest revision of each refund case. Stored cases are valid input, so this also serves as the upsert."""
    details = struct(*(name for name in notices.columns if name != "refund_id"))
    latest = notices.groupBy("refund_id").agg(
        max_by(details, "revision").alias("latest")
    )
    return latest.select("refund_id", "latest.*")


def payments(purchases: DataFrame) -> DataFrame:
    """Group purchases into refundable payments, keyed by user and timestamp since there is no transaction ID."""
    return (
        filter_attributable(purchases)
        .filter(col(TIME_US).isNotNull())
        .groupBy(USER, col(TIME_US).alias("purchase_timestamp_us"))
        .agg(F.min(DAY).alias(DAY), total("price_usd").alias("gross_usd"))
    )


def _filter_approved(cases: DataFrame) -> DataFrame:
    return cases.filter(col("status") == "approved")


def find_unmatched_cases(cases: DataFrame, payments: DataFrame) -> DataFrame:
    """Return approved cases with no matching payment."""
    return (
        _filter_approved(cases)
        .join(payments, _PAYMENT_KEYS, "left_anti")
        .select(*cases.columns)
    )


def with_refunds(payments: DataFrame, cases: DataFrame) -> DataFrame:
    """Add ``refund_usd``, the sum of each payment's approved claims, clamped between zero and its gross amount."""
    claims = (
        _filter_approved(cases)
        .groupBy(*_PAYMENT_KEYS)
        .agg(total("amount_usd").alias("claimed_usd"))
    )
    refund_amount = greatest(least(zeroifnull("claimed_usd"), "gross_usd"), lit(0))
    return payments.join(claims, _PAYMENT_KEYS, "left").select(
        *payments.columns, refund_amount.alias("refund_usd")
    )


def _refund_totals() -> list[Column]:
    return [
        count_if(col("refund_usd") > 0).alias("refunded_payments"),
        total("refund_usd").alias("refunded_usd"),
    ]


def compute_net_revenue(payments: DataFrame, cases: DataFrame) -> DataFrame:
    """Compute gross, refunded and net revenue per purchase date."""
    refunded_count, refunded_amount = _refund_totals()
    return (
        with_refunds(payments, cases)
        .groupBy(DAY)
        .agg(
            count("*").alias("payments"),
            refunded_count,
            total("gross_usd").alias("gross_usd"),
            refunded_amount,
        )
        .withColumn("net_usd", col("gross_usd") - col("refunded_usd"))
    )


def compute_net_ltv(players: DataFrame, payments_with_refunds: DataFrame) -> DataFrame:
    """Compute each player's purchase revenue and LTV net of refunds, using the output of ``with_refunds``."""
    refunded_amount = to_money(zeroifnull("refunded_usd"))
    return players.join(
        payments_with_refunds.groupBy(USER).agg(*_refund_totals()), USER, "left"
    ).select(
        USER,
        "payer_segment",
        "ltv_usd",
        zeroifnull("refunded_payments").alias("refunded_payments"),
        refunded_amount.alias("refunded_usd"),
        to_money(col("total_iap_revenue_usd") - refunded_amount).alias("net_iap_usd"),
        to_money(col("ltv_usd") - refunded_amount).alias("net_ltv_usd"),
    )
