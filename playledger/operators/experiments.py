"""A/B test sizing and analysis, with arms assigned by hashing the player ID."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    countDistinct,
    count_if,
    date_add,
    datediff,
    lit,
    sqrt,
    stddev_samp,
    try_divide,
    when,
    zeroifnull,
)

from playledger.functions.hashing import CONTROL, TREATMENT, variant
from playledger.functions.money import to_money, safe_divide, total
from playledger.functions.rows import explode_records
from playledger.operators.marts import (
    Measures,
    active_on,
    global_max_date,
    last_played,
    observed,
    count_measure,
    day_offset_between,
    aggregate_per_player,
)
from playledger.operators.retention import build_retention_cohorts
from playledger.vocabulary import USER

PRICE_TEST = "starter_price"
PUSH_TEST = "day1_push"
ARMS = (CONTROL, TREATMENT)

STARTER_PRODUCT = "starter_bundle"
# Products adjacent to the starter bundle on the price ladder, whose sales it may cannibalize.
ADJACENT_PRODUCTS = ("coins_xl_pack", "mega_pack")
OFFER_DAYS = 7

# Standard normal quantiles for a two-sided 5% significance level and 80% power.
Z_SIGNIFICANCE = 1.96
Z_POWER = 0.84

# Minimum detectable effects: relative lifts in percent (starter) and an absolute lift in the rate (push).
STARTER_LIFTS = (50, 75, 100)
PUSH_LIFT = 0.046


def assign_arms(
    players: DataFrame, experiments: Sequence[str] = (PRICE_TEST, PUSH_TEST)
) -> DataFrame:
    """Assign each player to an arm in each experiment."""
    records = (
        {"experiment": name, USER: col(USER), "variant": variant(name, USER)}
        for name in experiments
    )
    return players.select(explode_records(records))


def users_per_arm(baseline: Column, target: Column) -> Column:
    """Return the sample size per arm to detect a rate change, or null if the target is above 1 or equals the baseline."""
    variance = baseline * (1 - baseline) + target * (1 - target)
    sample_size = try_divide(
        (Z_SIGNIFICANCE + Z_POWER) ** 2 * variance, F.pow(target - baseline, 2)
    )
    # Round to six decimals before ceil so that floating-point error cannot add an extra player.
    return when(target <= 1, ceil(F.round(sample_size, 6)))


def build_planned_scenarios(
    starter_conversion: Column, day1_retention: Column
) -> dict[str, tuple[Column, Column]]:
    """Return the baseline and target rates for each planned test scenario."""
    starter_scenarios = {
        f"starter_plus_{lift}": (
            starter_conversion,
            starter_conversion * (1 + lift / 100),
        )
        for lift in STARTER_LIFTS
    }
    return {
        **starter_scenarios,
        PUSH_TEST: (day1_retention, day1_retention + PUSH_LIFT),
    }


def compute_baselines(player_days: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return a single row with the observed starter conversion, day-1 retention and installs per day."""
    cohorts = player_days.groupBy("cohort_date").agg(
        count_if(day_offset_between(0)).alias("size"),
        count_if(day_offset_between(1) & col("is_active_today")).alias("returned"),
        global_max_date(last_played()),
    )
    # A product with no sales has an unknown baseline, so use null rather than zero.
    buyer_count_or_null = when(F.count("*") > 0, countDistinct(USER))
    starter_buyers = (
        purchases.filter(col("product_id") == STARTER_PRODUCT)
        .agg(buyer_count_or_null)
        .scalar()
    )
    return (
        cohorts.withColumn(
            "observed_size", when(observed(1, col("horizon")), col("size"))
        )
        .agg(
            F.sum("size").alias("players"),
            safe_divide(F.sum("returned"), F.sum("observed_size")).alias(
                "day1_retention"
            ),
            safe_divide(
                F.sum("size"), datediff(F.max("cohort_date"), F.min("cohort_date")) + 1
            ).alias("installs_per_day"),
        )
        .withColumn("starter_conversion", safe_divide(starter_buyers, "players"))
    )


def compute_sample_sizes(
    baselines: DataFrame, scenarios: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Compute the sample size per arm and the days needed to enroll both arms for each scenario."""
    records = (
        {"scenario": name, "baseline": rates[0], "target": rates[1]}
        for name, rates in scenarios.items()
    )
    return (
        baselines.select(explode_records(records), "installs_per_day")
        .withColumn("users_per_arm", users_per_arm(col("baseline"), col("target")))
        .select("scenario", "baseline", "target", "users_per_arm", "installs_per_day")
        .withColumn(
            "days_to_read", safe_divide(2.0 * col("users_per_arm"), "installs_per_day")
        )
    )


def price_test_measures() -> Measures:
    """Return the daily purchase measures required by ``build_price_test_players``."""
    is_starter = col("product_id") == STARTER_PRODUCT
    return {
        "starter_purchases": count_measure(is_starter),
        "starter_usd": when(is_starter, to_money("price_usd")),
        "neighbour_purchases": count_measure(
            col("product_id").isin(*ADJACENT_PRODUCTS)
        ),
    }


def build_price_test_players(player_days: DataFrame, horizon: Column) -> DataFrame:
    """Return one row per player whose offer window has ended, with their arm and purchases during the window."""
    in_offer_window = day_offset_between(0, OFFER_DAYS - 1)
    outcomes = {
        "revenue_usd": total("iap_revenue_usd", in_offer_window),
        "bought_starter": bool_or(in_offer_window & (col("starter_purchases") > 0)),
        "starter_usd": total("starter_usd", in_offer_window),
        "neighbour_purchases": F.sum(when(in_offer_window, col("neighbour_purchases"))),
        "retained": active_on(OFFER_DAYS),
    }
    players = aggregate_per_player(player_days, outcomes).filter(
        observed(OFFER_DAYS, horizon)
    )
    return players.withColumn("variant", variant(PRICE_TEST, USER))


def compute_price_test_readout(test_players: DataFrame) -> DataFrame:
    """Compute revenue per player and supporting metrics for each arm.

    Revenue per player is the primary metric because doubling conversion at half the price adds no revenue.
    """
    user_count = F.count("*")
    return test_players.groupBy("variant").agg(
        user_count.alias("users"),
        safe_divide(total("revenue_usd"), user_count).alias("revenue_per_user"),
        (stddev_samp("revenue_usd") / sqrt(user_count)).alias("revenue_stderr"),
        count_if("bought_starter").alias("starter_buyers"),
        safe_divide(count_if("bought_starter"), user_count).alias("starter_conversion"),
        total("starter_usd").alias("starter_revenue_usd"),
        F.sum("neighbour_purchases").alias("neighbour_purchases"),
        safe_divide(count_if("retained"), user_count).alias("d7_retention"),
    )


def compute_interim_counts(test_players: DataFrame) -> DataFrame:
    """Compute cumulative player and starter buyer counts per arm for each date a cohort's offer window ends."""
    counts = {}
    for arm in ARMS:
        in_arm = col("variant") == arm
        counts[f"{arm}_users"] = count_if(in_arm)
        counts[f"{arm}_buyers"] = count_if(in_arm & col("bought_starter"))
    look_date = date_add("cohort_date", OFFER_DAYS).alias("look_date")
    daily_counts = test_players.groupBy(look_date).agg(
        *(count.alias(name) for name, count in counts.items())
    )
    # An unpartitioned window is safe here: the aggregate has only one row per calendar day.
    return daily_counts.withColumns(
        {name: F.sum(name).over(Window.orderBy("look_date")) for name in counts}
    )


def compute_retention_readout(
    player_days: DataFrame,
    experiment: str = PUSH_TEST,
    offsets: Sequence[int] = (1, 2, 7),
) -> DataFrame:
    """Compute the treatment lift in exact-day retention at each day offset, with a two-proportion z-test."""
    with_variant = player_days.withColumn("variant", variant(experiment, USER))
    cohorts = build_retention_cohorts(with_variant, offsets, by=["variant"])

    def build_offset_record(offset: int) -> dict[str, Column]:
        counts = {"day_offset": lit(offset).cast("long")}
        for arm in ARMS:
            in_arm_at_offset = day_offset_between(offset) & (col("variant") == arm)
            for name, source_col in (
                ("users", "cohort_size"),
                ("retained", "retained_users"),
            ):
                counts[f"{arm}_{name}"] = zeroifnull(
                    F.sum(when(in_arm_at_offset, col(source_col)))
                )
        return counts

    n_control = col("control_users")
    n_treatment = col("treatment_users")
    pooled_rate = safe_divide(
        col("control_retained") + col("treatment_retained"), n_control + n_treatment
    )
    std_error = sqrt(
        pooled_rate
        * (1 - pooled_rate)
        * (safe_divide(lit(1), n_control) + safe_divide(lit(1), n_treatment))
    )
    return (
        cohorts.select(explode_records(map(build_offset_record, offsets)))
        .withColumn(
            "lift",
            safe_divide("treatment_retained", n_treatment)
            - safe_divide("control_retained", n_control),
        )
        .withColumn("z_score", safe_divide("lift", std_error))
        .withColumn(
            "significant", coalesce(F.abs("z_score") > Z_SIGNIFICANCE, lit(False))
        )
    )
