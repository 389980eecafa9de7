"""Player activity: sessions, activity spans and active user counts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
    lit,
    nullif,
    sequence,
    struct,
    try_subtract,
    when,
    xxhash64,
    zeroifnull,
)

from playledger.functions.dates import floor_div
from playledger.functions.hashing import session_id
from playledger.functions.money import total
from playledger.functions.rows import explode_records
from playledger.operators.marts import global_max_date, build_timestamped_signals
from playledger.vocabulary import DAY, TIME_US, UNKNOWN, UNKNOWN_FEED_COUNTRY, USER

ACTIVE_USER_WINDOWS = {"dau": 1, "wau": 7, "mau": 30}


def _country_or_unknown(country: Column) -> Column:
    return coalesce(nullif(country, lit("")), lit(UNKNOWN_FEED_COUNTRY)).alias(
        "country"
    )


def build_daily_sessions(gameplay: DataFrame) -> DataFrame:
    """Build one session per user, day and country, excluding zero-duration sessions.

    The telemetry has no session marker, so a day of play is a proxy. To split on inactivity, use ``sessionize_events``.
    """
    return (
        gameplay.groupBy(USER, DAY, "country")
        .agg(F.min(TIME_US).alias("start_us"), F.max(TIME_US).alias("end_us"))
        .filter(col("end_us") > col("start_us"))
        .select(
            USER,
            DAY,
            _country_or_unknown(col("country")),
            session_id(USER, DAY).alias("ga_session_id"),
            "start_us",
            "end_us",
        )
    )


def compute_activity_spans(gameplay: DataFrame) -> DataFrame:
    """Return each user's first and last timestamps and one of their countries, excluding zero-duration spans."""
    # Pre-aggregate by country so the sort-based aggregation needed for a string min/max does not run on raw rows.
    return (
        gameplay.groupBy(USER, "country")
        .agg(F.min(TIME_US).alias("first_us"), F.max(TIME_US).alias("last_us"))
        .groupBy(USER)
        .agg(
            _country_or_unknown(F.max("country")),
            F.min("first_us").alias("first_us"),
            F.max("last_us").alias("last_us"),
        )
        .filter(col("last_us") > col("first_us"))
    )


def sessionize_events(
    gameplay: DataFrame, ads: DataFrame, purchases: DataFrame, gap_us: int
) -> DataFrame:
    """Return one row per user session across all three feeds, splitting on inactivity longer than ``gap_us``.

    A time bucket of width ``gap_us`` cannot span two sessions, so events are pre-aggregated per bucket
    before the shuffle. The window then processes at most one row per bucket, however active a user is.
    """
    engagement = {"engagement_time_msec": col("engagement_time_msec")}
    count_columns = ["gameplay_event_count", *engagement, "ad_impression_count"]
    agg_exprs = [
        *(zeroifnull(F.sum(name)).alias(name) for name in count_columns),
        total("ad_revenue_usd").alias("ad_revenue_usd"),
        zeroifnull(F.sum("iap_purchase_count")).alias("iap_purchase_count"),
        total("iap_revenue_usd").alias("iap_revenue_usd"),
    ]
    time_buckets = (
        build_timestamped_signals(gameplay, ads, purchases, engagement)
        .groupBy(USER, floor_div(TIME_US, gap_us))
        .agg(
            F.min(TIME_US).alias("start_us"), F.max(TIME_US).alias("end_us"), *agg_exprs
        )
    )
    user_window = Window.partitionBy(USER).orderBy("start_us")
    is_same_session = (
        try_subtract("start_us", lag("end_us").over(user_window)) <= gap_us
    )
    return (
        time_buckets.withColumn("opens", when(is_same_session, 0).otherwise(1))
        .withColumn("session_number", F.sum("opens").over(user_window))
        .groupBy(USER, "session_number")
        .agg(
            F.min("start_us").alias("start_us"),
            F.max("end_us").alias("end_us"),
            *agg_exprs,
        )
    )


def with_first_seen_attributes(
    df: DataFrame, gameplay: DataFrame, *attributes: str
) -> DataFrame:
    """Add each player's earliest non-null value of each attribute to player or user-day rows."""
    first_value_exprs = (
        F.min(when(col(name).isNotNull(), struct(TIME_US, name)))[name].alias(name)
        for name in attributes
    )
    first_seen = (
        gameplay.groupBy(USER, *attributes)
        .agg(F.min(TIME_US).alias(TIME_US))
        .groupBy(USER)
        .agg(*first_value_exprs)
    )
    return df.join(first_seen, USER, "left").fillna(UNKNOWN, list(attributes))


def growth_accounting(gameplay: DataFrame) -> DataFrame:
    """Count each day's new, continuing and returning active users, and those who lapsed since the previous day."""
    user_window = Window.partitionBy(USER).orderBy(DAY)
    days_since_previous = datediff(DAY, lag(DAY).over(user_window))
    days_until_next = datediff(lead(DAY).over(user_window), DAY)
    active_status = (
        when(days_since_previous.isNull(), "new")
        .when(days_since_previous == 1, "continuing")
        .otherwise("returning")
    )
    lapsed_status = when(~days_until_next.eqNullSafe(1), "lapsed")
    status_records = [
        {DAY: col(DAY), "move": col("arrival")},
        {DAY: date_add(DAY, 1), "move": col("departure")},
    ]
    status = col("move")
    return (
        gameplay.select(USER, DAY)
        .distinct()
        .withColumns({"arrival": active_status, "departure": lapsed_status})
        .select(explode_records(status_records))
        .groupBy(DAY)
        .agg(
            count_if(status != "lapsed").alias("dau"),
            *(
                count_if(status == label).alias(f"{label}_users")
                for label in ("new", "continuing", "returning", "lapsed")
            ),
            global_max_date(F.max(when(status != "lapsed", col(DAY)))),
        )
        .filter(col(DAY) <= col("horizon"))
        .drop("horizon")
    )


def build_daily_user_sketches(gameplay: DataFrame, precision: int = 15) -> DataFrame:
    """Build a HyperLogLog sketch of each day's users with ``2 ** precision`` registers. No user IDs are shuffled."""
    return gameplay.groupBy(DAY).agg(
        hll_sketch_agg(xxhash64(USER), precision).alias("sketch")
    )


def estimate_active_users(
    daily_sketches: DataFrame, windows: Mapping[str, int] = ACTIVE_USER_WINDOWS
) -> DataFrame:
    """Estimate distinct users over trailing windows for every calendar day in the range of ``daily_sketches``.

    Each window is the union of its daily sketches. The standard error is 0.6% at the default precision.
    """
    date_spine = daily_sketches.agg(
        explode(sequence(F.min(DAY), F.max(DAY))).alias(DAY)
    )
    exploded = daily_sketches.withColumn(
        "age", explode(sequence(lit(0), lit(max(windows.values()) - 1)))
    )
    estimates = exploded.groupBy(date_add(DAY, "age").alias(DAY)).agg(
        *(
            hll_sketch_estimate(
                hll_union_agg(when(col("age") < days, col("sketch")))
            ).alias(name)
            for name, days in windows.items()
        )
    )
    return date_spine.join(estimates, DAY, "left").fillna(0, list(windows))
