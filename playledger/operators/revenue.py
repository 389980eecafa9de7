"""Revenue metrics by day, player and cohort."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    datediff,
    desc,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    unix_date,
    when,
    zeroifnull,
)

from playledger.functions.money import to_money, safe_divide, rounded_ratio, total
from playledger.functions.rows import unpivot_dimensions
from playledger.operators.marts import (
    global_max_date,
    last_played,
    observed,
    day_offset_between,
    aggregate_per_player,
)
from playledger.operators.ordering import (
    compute_cumulative_counts,
    group_total,
    percent_rank,
    compute_exact_quantiles,
    rank_descending,
    top_k,
)
from playledger.vocabulary import DAY, USER, WHALE

LTV_HORIZONS = (7, 30, 90, 365)

# Players are assigned to the first bucket whose upper bound exceeds their percent rank.
CONCENTRATION_BUCKETS = {
    "01_top_1pct": 0.01,
    "02_top_5pct": 0.05,
    "03_top_10pct": 0.10,
    "04_top_50pct": 0.50,
}
LAST_BUCKET = "05_bottom_50pct"

PLAYER_TYPES = ("ad_funded", WHALE, "other_payer")

_REVENUE_COLUMNS = ("ad_revenue_usd", "iap_revenue_usd", "total_revenue_usd")


def compute_daily_kpis(fact: DataFrame) -> DataFrame:
    """Compute daily active users, revenue by stream, ARPDAU and ad fill rate.

    ARPDAU is the day's total revenue, including revenue from inactive users, divided by active users.
    To exclude revenue from inactive users, filter the fact table on ``is_active_today`` first.
    """
    return (
        fact.groupBy(DAY)
        .agg(
            count_if("is_active_today").alias("dau"),
            *(total(name).alias(name) for name in _REVENUE_COLUMNS),
            safe_divide(F.sum("ad_impression_count"), F.sum("ad_request_count")).alias(
                "fill_rate"
            ),
        )
        .withColumn("arpdau_usd", safe_divide("total_revenue_usd", "dau"))
    )


def pooled_arpdau() -> Column:
    """Return an aggregate over daily KPIs that divides total revenue by total active user-days."""
    return safe_divide(total("total_revenue_usd"), F.sum("dau"))


def compute_period_arpdau(daily_kpis: DataFrame) -> DataFrame:
    """Compute ARPDAU for a period under both common definitions: pooled over user-days and averaged over days."""
    return daily_kpis.agg(
        count("arpdau_usd").alias("days"),
        zeroifnull(F.sum("dau")).alias("active_user_days"),
        total("total_revenue_usd").alias("total_revenue_usd"),
        pooled_arpdau().alias("arpdau_usd"),
        avg("arpdau_usd").alias("mean_daily_arpdau_usd"),
    )


def compute_revenue_split(signals: DataFrame) -> DataFrame:
    """Compute daily ad and purchase revenue, plus a grand total row that is present even for empty input."""
    agg_exprs = [
        total(name).alias(name) for name in ("ad_revenue_usd", "iap_revenue_usd")
    ]
    daily = signals.groupBy(DAY).agg(lit(False).alias("is_total"), *agg_exprs)
    grand_total = daily.agg(lit(True).alias("is_total"), *agg_exprs)
    return (
        daily.unionByName(grand_total, allowMissingColumns=True)
        .withColumn("total_revenue_usd", col("ad_revenue_usd") + col("iap_revenue_usd"))
        .withColumn("iap_share", safe_divide("iap_revenue_usd", "total_revenue_usd"))
    )


def aggregate_player_value(players: DataFrame, *by: str) -> DataFrame:
    """Aggregate the player dimension into user count, payer count, purchase revenue and LTV per group."""
    return players.groupBy(*by).agg(
        count("*").alias("users"),
        count_if("is_payer").alias("payers"),
        total("total_iap_revenue_usd").alias("iap_usd"),
        total("ltv_usd").alias("ltv_usd"),
    )


def compute_ltv_by_segment(players: DataFrame) -> DataFrame:
    """Compute each segment's size, purchase revenue and mean LTV, rounded to cents, highest purchase revenue first."""
    return (
        aggregate_player_value(players, "payer_segment")
        .select(
            "payer_segment",
            "users",
            F.round("iap_usd", 2).alias("total_iap"),
            rounded_ratio("ltv_usd", "users", 2).alias("avg_ltv"),
        )
        .orderBy(desc("total_iap"), "payer_segment")
    )


def get_top_countries(players: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` countries by lifetime revenue, rounded to cents before ranking."""
    revenue = F.round("ltv_usd", 2).alias("total_revenue_usd")
    return top_k(
        aggregate_player_value(players, "country").select("country", "users", revenue),
        "total_revenue_usd",
        "country",
        k,
    )


def cohort_revenue(players: DataFrame, min_size: int = 50) -> DataFrame:
    """Compute lifetime totals per cohort in date order, excluding cohorts below ``min_size`` as too noisy."""
    return (
        aggregate_player_value(players, "first_seen_date")
        .filter(col("users") >= min_size)
        .select(
            "first_seen_date",
            col("users").alias("cohort_size"),
            "payers",
            F.round("ltv_usd", 2).alias("total_ltv"),
        )
        .orderBy("first_seen_date")
    )


def rank_by_ltv(players: DataFrame) -> DataFrame:
    """Compute each player's exact rank and percent rank by descending LTV. Ties share the minimum rank."""
    return rank_descending(players.select(USER, "ltv_usd"), "ltv_usd", USER).select(
        USER,
        "ltv_usd",
        col("rank").alias("ltv_rank"),
        percent_rank(col("rank") - 1, col("population")).alias("pct_rank"),
    )


def _concentration_bucket(buckets: Mapping[str, float]) -> Column:
    """Return the bucket label for a row of ``compute_cumulative_counts`` output."""
    pct_rank = percent_rank(col("rows_ahead"), col("population"))
    bucket_cases = (
        when(pct_rank < upper_bound, name) for name, upper_bound in buckets.items()
    )
    return coalesce(*bucket_cases, lit(LAST_BUCKET)).alias("bucket")


def concentration(
    players: DataFrame, buckets: Mapping[str, float] = CONCENTRATION_BUCKETS
) -> DataFrame:
    """Aggregate revenue by LTV percent rank bucket. Ties share a bucket, so only distinct values are ranked."""
    ltv_counts = compute_cumulative_counts(players, "ltv_usd", descending=True)
    # Reduce the operands' precision so that the product keeps all eight decimal places.
    revenue = col("ltv_usd").cast("decimal(24,8)") * col("count").cast("decimal(13,0)")
    return (
        ltv_counts.groupBy(_concentration_bucket(buckets))
        .agg(F.sum("count").alias("users"), total(revenue).alias("revenue"))
        .withColumn("all_revenue", to_money(group_total("revenue")))
        .select(
            "bucket",
            "users",
            F.round("revenue", 2).alias("revenue_usd"),
            rounded_ratio(col("revenue") * 100, "all_revenue", 2).alias("pct_total"),
            rounded_ratio("revenue", "users", 2).alias("avg_ltv"),
        )
        .orderBy("bucket")
    )


def classify_players(players: DataFrame) -> DataFrame:
    """Classify each player as one of ``PLAYER_TYPES`` and return the type with their revenue columns."""
    ad_funded, whale, other_payer = PLAYER_TYPES
    player_type = (
        when(~col("is_payer"), ad_funded)
        .when(col("payer_segment") == WHALE, whale)
        .otherwise(other_payer)
    )
    return players.select(
        player_type.alias("player_kind"),
        "ltv_usd",
        "total_ad_revenue_usd",
        "total_iap_revenue_usd",
    )


def compute_bucket_composition(
    classified_players: DataFrame, buckets: Mapping[str, float] = CONCENTRATION_BUCKETS
) -> DataFrame:
    """Compute user count, revenue, exact median LTV and max LTV per ``concentration`` bucket and player type.

    Buckets are LTV ranges, so collecting their few lower bounds assigns every player without a join.
    """
    lower_bounds = (
        compute_cumulative_counts(classified_players, "ltv_usd", descending=True)
        .groupBy(_concentration_bucket(buckets))
        .agg(F.min("ltv_usd"))
    )
    bounds_desc = sorted(lower_bounds.collect(), key=lambda row: -row[1])
    bucket = coalesce(
        *(
            when(col("ltv_usd") >= lower_bound, name)
            for name, lower_bound in bounds_desc
        ),
        lit(LAST_BUCKET),
    )
    bucketed = classified_players.withColumn("bucket", bucket)
    group_keys = ["bucket", "player_kind"]
    group_stats = bucketed.groupBy(*group_keys).agg(
        count("*").alias("users"),
        *(total(f"total_{name}").alias(name) for name in _REVENUE_COLUMNS[:2]),
        F.max("ltv_usd").alias("max_ltv_usd"),
    )
    all_combinations = (
        group_stats.select("bucket")
        .distinct()
        .withColumn("player_kind", explode(lit(list(PLAYER_TYPES))))
    )
    return (
        all_combinations.join(group_stats, group_keys, "left")
        .join(
            compute_exact_quantiles(
                bucketed, "ltv_usd", {"median_ltv_usd": 0.5}, by=group_keys
            ),
            group_keys,
            "left",
        )
        .fillna(0, ["users", *_REVENUE_COLUMNS[:2]])
        .withColumn("revenue", col("ad_revenue_usd") + col("iap_revenue_usd"))
        .select(
            *group_keys,
            "users",
            safe_divide("users", group_total("users", by=["bucket"])).alias(
                "user_share"
            ),
            *_REVENUE_COLUMNS[:2],
            safe_divide("revenue", group_total("revenue", by=["bucket"])).alias(
                "revenue_share"
            ),
            "median_ltv_usd",
            "max_ltv_usd",
        )
    )


def windowed_ltv(
    player_days: DataFrame, horizon_days: Sequence[int] = LTV_HORIZONS
) -> DataFrame:
    """Compute each cohort's cumulative revenue and payers at each of the ``horizon_days`` it has reached.

    A payer is counted only on the day of their first purchase, which keeps cohort-day rows additive
    for any number of horizons.
    """
    first_purchase_date = F.min(when(col("is_paying_today"), col(DAY))).over(
        Window.partitionBy(USER)
    )
    cohort_days = (
        player_days.withColumn("converts", first_purchase_date == col(DAY))
        .groupBy("cohort_date", "day_offset")
        .agg(
            count_if(day_offset_between(0)).alias("installs"),
            count_if("converts").alias("new_payers"),
            total("total_revenue_usd").alias("revenue"),
            global_max_date(last_played()),
        )
    )
    return (
        cohort_days.withColumn("horizon_days", explode(lit(list(horizon_days))))
        .filter(col("day_offset") <= col("horizon_days"))
        .filter(observed(col("horizon_days"), col("horizon")))
        .groupBy("cohort_date", "horizon_days")
        .agg(
            F.sum("installs").alias("cohort_size"),
            F.sum("new_payers").alias("payers"),
            total("revenue").alias("revenue_usd"),
        )
        .withColumn("avg_ltv_usd", safe_divide("revenue_usd", "cohort_size"))
        .withColumn("conversion_rate", safe_divide("payers", "cohort_size"))
    )


def ltv_curve(player_days: DataFrame) -> DataFrame:
    """Compute cumulative revenue per player at every day offset that any cohort has reached.

    Each offset adds that day's revenue per player across the cohorts that have reached it. Averaging
    cumulative totals instead would let the curve decrease whenever a recent high-revenue cohort is
    censored. All steps after the first aggregation work on one row per cohort or per offset.
    """
    cohort_days = player_days.groupBy("cohort_date", "day_offset").agg(
        count_if(day_offset_between(0)).alias("installs"),
        total("total_revenue_usd").alias("revenue"),
        F.max(when(col("is_active_today"), col(DAY))).alias("played_on"),
    )
    cohorts = cohort_days.groupBy("cohort_date").agg(
        F.sum("installs").alias("size"),
        map_from_entries(collect_list(struct("day_offset", "revenue"))).alias("earned"),
        datediff(
            F.max(F.max("played_on")).over(Window.partitionBy()), "cohort_date"
        ).alias("age"),
    )
    revenue_by_offset = (
        cohorts.filter(col("age") >= 0)
        .withColumn("day_offset", explode(sequence(lit(0), "age")))
        .groupBy("day_offset")
        .agg(
            F.sum("size").alias("players"),
            total(try_element_at("earned", "day_offset")).alias("revenue_usd"),
        )
        .withColumn("revenue_per_player_usd", safe_divide("revenue_usd", "players"))
    )
    return revenue_by_offset.withColumn(
        "ltv_usd", F.sum("revenue_per_player_usd").over(Window.orderBy("day_offset"))
    )


def compute_early_revenue(
    player_days: DataFrame, horizon: Column, max_offset: int
) -> DataFrame:
    """Compute revenue through day ``max_offset`` (inclusive) for each player who has reached that offset."""
    players = aggregate_per_player(
        player_days,
        {"early_usd": total("total_revenue_usd", day_offset_between(0, max_offset))},
    )
    return players.filter(observed(max_offset, horizon))


def aggregate_daily_by_group(
    user_days: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Aggregate daily active users and revenue for each combination of values in ``dimensions``."""
    return user_days.groupBy(DAY, *dimensions).agg(
        count_if("is_active_today").alias("active_users"),
        total("ad_revenue_usd").alias("ad_usd"),
        total("iap_revenue_usd").alias("iap_usd"),
    )


def densify_group_days(
    group_days: DataFrame, group_keys: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Sum ``aggregate_daily_by_group`` output for every group on every day with active users, adding total ``dau``.

    Missing group-days are zero-filled, because an inactive group may be the cause of the drop under analysis.
    If the groups cover several breakdowns of the same players, ``within`` names the columns identifying each breakdown.
    """
    all_dates = group_days.agg(collect_set(DAY)).scalar()
    date_spine = (
        group_days.select(*group_keys)
        .distinct()
        .withColumn(DAY, all_dates)
        .withColumn(DAY, explode(DAY))
    )
    return (
        group_days.unionByName(date_spine, allowMissingColumns=True)
        .groupBy(DAY, *group_keys)
        .agg(
            zeroifnull(F.sum("active_users")).alias("active_users"),
            total("ad_usd").alias("ad_usd"),
            total("iap_usd").alias("iap_usd"),
        )
        .withColumn("dau", group_total("active_users", by=[DAY, *within]))
        .filter(col("dau") > 0)
    )


def decompose_arpdau(group_days: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute each group's ad and purchase contributions to daily ARPDAU, and their day-over-day change."""
    group_keys = ["dimension", "dimension_value"]
    unpivoted = group_days.select(
        DAY, unpivot_dimensions(dimensions), "active_users", "ad_usd", "iap_usd"
    )
    densified = densify_group_days(unpivoted, group_keys, within=["dimension"])
    previous_day_window = (
        Window.partitionBy(*group_keys).orderBy(unix_date(DAY)).rangeBetween(-1, -1)
    )
    contributions = {
        stream: safe_divide(f"{stream}_usd", "dau") for stream in ("ad", "iap")
    }
    return densified.select(
        DAY,
        *group_keys,
        "active_users",
        *(
            contribution.alias(f"{stream}_part_usd")
            for stream, contribution in contributions.items()
        ),
        *(
            (contribution - F.max(contribution).over(previous_day_window)).alias(
                f"{stream}_change_usd"
            )
            for stream, contribution in contributions.items()
        ),
    )
