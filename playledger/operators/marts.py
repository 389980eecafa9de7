"""Build the daily fact table and the player dimension.

Every event is first mapped to a *signal*: a user, a date and a few additive measures. The three
feeds can then be unioned and aggregated once, rather than aggregated separately and joined.
Aggregated signals can be re-aggregated, so full builds, merges and streams share the same code.
Spark's partial aggregation reduces even a skewed user to one row per day and task before the shuffle.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    countDistinct,
    datediff,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.types import DecimalType

from playledger.functions.events import has_event_name
from playledger.functions.money import to_money, total
from playledger.operators.staging import filter_attributable
from playledger.vocabulary import (
    AD_IMPRESSION,
    AD_REQUEST,
    AD_REVENUE,
    COHORTS_TABLE,
    DAY,
    FACT,
    INSTALL,
    NON_PAYER,
    PLAYERS_TABLE,
    TIME_US,
    UNKNOWN,
    USER,
)

_SIGNAL_KEYS = (DAY, USER, "country")
_DERIVED_COLUMNS = ("total_revenue_usd", "is_active_today", "is_paying_today")
_HAS_COUNTRY = "has_country"
_COMPACTED_EVENT_COUNT = "folded_events"

# The date, count and amount columns of each mart's control totals, used to check that a copy is complete.
_CONTROL_COLUMNS = {
    FACT: (DAY, "gameplay_event_count", "total_revenue_usd"),
    PLAYERS_TABLE: ("first_seen_date", "days_active", "ltv_usd"),
    COHORTS_TABLE: ("cohort_date", "retained_users", "cohort_size"),
}

Measures = Mapping[str, Column]


def count_measure(condition: Column) -> Column:
    """Return an additive measure that counts the rows matching a condition."""
    return condition.cast("long")


def _alias_measures(measures: Measures | None) -> list[Column]:
    return [measure.alias(name) for name, measure in (measures or {}).items()]


def preaggregate_gameplay(
    gameplay: DataFrame, attribute_cols: Sequence[str]
) -> DataFrame:
    """Reduce gameplay to the earliest timestamp and event count per user, day, country and ``attribute_cols``.

    Only installs keep their event name. This preserves everything needed to build the marts and
    to find a player's first device or source.
    """
    event_name = (
        when(has_event_name(INSTALL), INSTALL).otherwise("").alias("event_name")
    )
    first_time = F.min(TIME_US).alias(TIME_US)
    event_count = count("*").alias(_COMPACTED_EVENT_COUNT)
    return gameplay.groupBy(*_SIGNAL_KEYS, *attribute_cols, event_name).agg(
        first_time, event_count
    )


def gameplay_signals(
    gameplay: DataFrame, measures: Measures | None = None
) -> DataFrame:
    """Convert gameplay events to signals. Only this feed marks a player as active or provides their country."""
    event_count = (
        col(_COMPACTED_EVENT_COUNT)
        if _COMPACTED_EVENT_COUNT in gameplay.columns
        else lit(1).cast("long")
    )
    return gameplay.select(
        DAY,
        USER,
        "country",
        event_count.alias("gameplay_event_count"),
        *_alias_measures(measures),
    )


def ad_signals(ads: DataFrame, measures: Measures | None = None) -> DataFrame:
    """Convert ad events to signals. Only ad revenue events contribute revenue, even if others have an amount."""
    return filter_attributable(ads).select(
        DAY,
        USER,
        count_measure(has_event_name(AD_REQUEST)).alias("ad_request_count"),
        count_measure(has_event_name(AD_IMPRESSION)).alias("ad_impression_count"),
        when(has_event_name(AD_REVENUE), to_money("revenue_usd")).alias(
            "ad_revenue_usd"
        ),
        *_alias_measures(measures),
    )


def purchase_signals(
    purchases: DataFrame, measures: Measures | None = None
) -> DataFrame:
    """Convert purchases to signals. Each row counts as a purchase, regardless of event name or price."""
    return filter_attributable(purchases).select(
        DAY,
        USER,
        lit(1).cast("long").alias("iap_purchase_count"),
        to_money("price_usd").alias("iap_revenue_usd"),
        *_alias_measures(measures),
    )


def _union_feeds(*feeds: DataFrame) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), feeds)


def signals(
    gameplay: DataFrame,
    ads: DataFrame,
    purchases: DataFrame,
    gameplay_measures: Measures | None = None,
    purchase_measures: Measures | None = None,
) -> DataFrame:
    """Union the three staged feeds as signals. Callers can add custom measures to compute in the same pass."""
    return _union_feeds(
        gameplay_signals(gameplay, gameplay_measures),
        ad_signals(ads),
        purchase_signals(purchases, purchase_measures),
    )


def build_timestamped_signals(
    gameplay: DataFrame,
    ads: DataFrame,
    purchases: DataFrame,
    gameplay_measures: Measures,
) -> DataFrame:
    """Return one timestamped signal per event, dropping events with a null timestamp."""
    time_measure = {TIME_US: col(TIME_US)}
    timestamped_gameplay = gameplay_signals(
        gameplay, {**gameplay_measures, **time_measure}
    )
    return _union_feeds(
        timestamped_gameplay,
        ad_signals(ads, time_measure),
        purchase_signals(purchases, time_measure),
    ).filter(col(TIME_US).isNotNull())


def _sum_measures(signals: DataFrame) -> list[Column]:
    sums = []
    for field in signals.schema:
        if isinstance(field.dataType, DecimalType):
            sums.append(total(field.name).alias(field.name))
        elif field.name not in _SIGNAL_KEYS:
            sums.append(zeroifnull(F.sum(field.name)).alias(field.name))
    return sums


def compact(signals: DataFrame) -> DataFrame:
    """Sum signals per date, user and country.

    Picking one country is a string aggregation, which forces a sort aggregate. With country as a
    grouping key instead, the raw rows go through a hash aggregate and only its result is sorted.
    """
    return signals.groupBy(
        *(key for key in _SIGNAL_KEYS if key in signals.columns)
    ).agg(*_sum_measures(signals))


def compact_signals(
    gameplay: DataFrame, ads: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Compact each feed before the union, so gameplay rows avoid the cost of decimal sums."""
    return _union_feeds(
        *map(
            compact,
            (gameplay_signals(gameplay), ad_signals(ads), purchase_signals(purchases)),
        )
    )


def is_active() -> Column:
    """True for a signal or user-day with gameplay. Ads and purchases alone do not count as activity."""
    return col("gameplay_event_count") > 0


def is_paying() -> Column:
    """True for a signal or user-day with a purchase."""
    return col("iap_purchase_count") > 0


def user_days(signals: DataFrame) -> DataFrame:
    """Aggregate signals to one row per date and user seen in any feed. A missing country stays null."""
    daily_totals = signals.groupBy(DAY, USER).agg(
        F.min("country").alias("country"), *_sum_measures(signals)
    )
    revenue = to_money(col("ad_revenue_usd") + col("iap_revenue_usd"))
    return daily_totals.withColumns(
        dict(zip(_DERIVED_COLUMNS, (revenue, is_active(), is_paying())))
    )


def to_fact_schema(df: DataFrame) -> DataFrame:
    """Convert user-days or stored fact rows to the published fact schema, which has no nulls."""
    return (
        df.drop(_HAS_COUNTRY)
        if _HAS_COUNTRY in df.columns
        else df.fillna(UNKNOWN, "country")
    )


def build_stored_fact(compacted: DataFrame) -> DataFrame:
    """Build the fact table from compacted signals, using one shuffle for both grouping and storage layout.

    The ``has_country`` flag distinguishes the missing-country placeholder from the same value reported by a device.
    """
    daily_totals = user_days(compacted.repartitionByRange(DAY, USER))
    return daily_totals.withColumn(_HAS_COUNTRY, col("country").isNotNull()).fillna(
        UNKNOWN, "country"
    )


def fact_to_user_days(stored_fact: DataFrame) -> DataFrame:
    """Convert stored fact rows back to user-days, restoring null countries."""
    return stored_fact.withColumn(
        "country", when(col(_HAS_COUNTRY), col("country"))
    ).drop(_HAS_COUNTRY)


def fact_to_signals(stored_fact: DataFrame) -> DataFrame:
    """Convert stored fact rows to signals that can be merged with newer ones."""
    return fact_to_user_days(stored_fact).drop(*_DERIVED_COLUMNS)


def find_purchase_mismatch_days(fact: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return the date of each user-day whose purchase count or revenue differs between the feed and the fact."""
    measures = ["iap_purchase_count", "iap_revenue_usd"]
    negated_fact = fact.filter(is_paying()).select(
        DAY, USER, *((-col(name)).alias(name) for name in measures)
    )
    differences = compact(purchase_signals(purchases).unionByName(negated_fact))
    return differences.filter(" OR ".join(f"{name} != 0" for name in measures)).select(
        DAY
    )


def get_payer_labels(purchases: DataFrame) -> DataFrame:
    """Return each buyer's segment from the feed, taking the minimum on conflict. Includes undated purchases."""
    labelled = purchases.filter(
        col(USER).isNotNull() & col("payer_segment").isNotNull()
    )
    return labelled.groupBy(USER).agg(F.min("payer_segment").alias("payer_segment"))


def with_segment(df: DataFrame, purchases: DataFrame) -> DataFrame:
    """Add ``payer_segment`` to player or user-day rows."""
    return df.join(get_payer_labels(purchases), USER, "left").fillna(
        NON_PAYER, "payer_segment"
    )


def lifetime_totals() -> list[Column]:
    """Return per-user signal aggregates that can be merged incrementally with later batches."""
    return [
        F.min("country").alias("country"),
        F.min(DAY).alias("first_seen_date"),
        F.max(DAY).alias("last_seen_date"),
        total("ad_revenue_usd").alias("total_ad_revenue_usd"),
        total("iap_revenue_usd").alias("total_iap_revenue_usd"),
        zeroifnull(F.sum("iap_purchase_count")).alias("total_iap_purchases"),
        F.min(when(is_paying(), col(DAY))).alias("first_purchase_date"),
    ]


def to_dimension_schema(player_totals: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert lifetime totals, ``days_active`` and a nullable ``payer_segment`` to the published dimension schema."""
    return player_totals.select(
        USER,
        coalesce("country", lit(UNKNOWN)).alias("country"),
        "first_seen_date",
        "last_seen_date",
        "days_active",
        "total_ad_revenue_usd",
        "total_iap_revenue_usd",
        to_money(col("total_ad_revenue_usd") + col("total_iap_revenue_usd")).alias(
            "ltv_usd"
        ),
        "total_iap_purchases",
        "first_purchase_date",
        col("first_purchase_date").isNotNull().alias("is_payer"),
        coalesce("payer_segment", lit(NON_PAYER)).alias("payer_segment"),
        *extra_columns,
    )


def players(signals: DataFrame, purchases: DataFrame) -> DataFrame:
    """Build the player dimension from signals or user-days.

    Unused columns are pruned: without ``days_active`` this is a single shuffle, and without
    ``payer_segment`` the optimizer drops the join.
    """
    days_active = countDistinct(when(is_active(), col(DAY))).alias("days_active")
    player_totals = signals.groupBy(USER).agg(*lifetime_totals(), days_active)
    return to_dimension_schema(
        player_totals.join(get_payer_labels(purchases), USER, "left")
    )


def player_days(user_days: DataFrame) -> DataFrame:
    """Add ``cohort_date``, ``day_offset`` (days since first seen) and a single ``country`` per player to user-days.

    A window does this in the same pass, whereas a join to the dimension would need a second one.
    Skew is not a concern because each user has at most one row per calendar day.
    """
    user_window = Window.partitionBy(USER)
    first_seen = F.min(DAY).over(user_window)
    country = coalesce(F.min("country").over(user_window), lit(UNKNOWN))
    with_cohort = user_days.withColumns({"cohort_date": first_seen, "country": country})
    return with_cohort.withColumn("day_offset", datediff(DAY, "cohort_date"))


def day_offset_between(start: int, end: int | None = None) -> Column:
    """True if ``day_offset`` is between ``start`` and ``end`` inclusive. ``end`` defaults to ``start``."""
    return col("day_offset").between(start, start if end is None else end)


def active_on(day_offset: int) -> Column:
    """Return a per-player aggregate that is true if the player was active at exactly this day offset."""
    return bool_or(day_offset_between(day_offset) & col("is_active_today"))


def last_played() -> Column:
    """Return an aggregate over player-days for the latest date with gameplay."""
    return F.max(when(col("is_active_today"), col(DAY)))


def global_max_date(group_max_date: Column) -> Column:
    """Return the maximum date across all groups of an aggregate, avoiding a second scan of gameplay.

    The window runs in a single task, so the groups must be a summary by date or cohort. They must
    also cover every player.
    """
    return F.max(group_max_date).over(Window.partitionBy()).alias("horizon")


def observed(day_offset: Column | int, horizon: Column) -> Column:
    """True if a cohort has reached ``day_offset`` by ``horizon``, the latest date with any gameplay."""
    return datediff(horizon, "cohort_date") >= day_offset


def aggregate_per_player(player_days: DataFrame, aggregates: Measures) -> DataFrame:
    """Aggregate to one row per player with their ``cohort_date``, reusing the partitioning of ``player_days``."""
    return player_days.groupBy(USER, "cohort_date").agg(*_alias_measures(aggregates))


def max_date_subquery(df: DataFrame) -> Column:
    """Return the latest date in a table as a scalar subquery."""
    return df.agg(F.max(DAY)).scalar()


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row count and two control totals per mart and date, for reconciling copies."""

    def aggregate_table(name: str) -> DataFrame:
        date_col, count_col, amount_col = _CONTROL_COLUMNS[name]
        per_date = tables[name].groupBy(
            lit(name).alias("table_name"), col(date_col).alias("table_date")
        )
        return per_date.agg(
            count("*").alias("row_count"),
            F.sum(count_col).alias("control_count"),
            total(amount_col).alias("control_total"),
        )

    return reduce(DataFrame.union, map(aggregate_table, tables))
