"""Campaign attribution for players, and return on ad spend (ROAS)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, struct, when

from playledger.functions.events import has_event_name
from playledger.functions.money import safe_divide, total
from playledger.vocabulary import INSTALL, TIME_US, USER, WHALE

SOURCE_COLUMNS = (
    "traffic_source_name",
    "traffic_source_medium",
    "traffic_source_source",
)


def _traffic_source_struct(struct_col: str) -> Column:
    return struct(*(col(struct_col)[name].alias(name) for name in SOURCE_COLUMNS))


def aggregate_touchpoints(gameplay: DataFrame) -> DataFrame:
    """Return one row per player and device-reported traffic source, with its earliest timestamp.

    This hash aggregate reduces the data to a few rows per player before the sort needed to pick the first touch.
    """
    touchpoint = when(
        coalesce(*SOURCE_COLUMNS).isNotNull(), struct(TIME_US, *SOURCE_COLUMNS)
    )
    return (
        gameplay.groupBy(USER, *SOURCE_COLUMNS)
        .agg(
            F.min(TIME_US).alias(TIME_US),
            bool_or(has_event_name(INSTALL)).alias("is_install"),
        )
        .select(USER, touchpoint.alias("first_touch"), "is_install")
    )


def attribute_players(
    touchpoints: DataFrame, updates: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Return each player's ``first_touch``, latest attribution update (``verdict``) and whether an install was seen.

    If ``existing`` holds the result of an earlier call, this is an upsert. Updates are compared by
    decision time, so out-of-order and duplicate updates do not affect the result.
    """
    verdicts = updates.select(
        USER, struct("decided_at_us", "update_id", *SOURCE_COLUMNS).alias("verdict")
    )
    incoming = touchpoints.unionByName(verdicts, allowMissingColumns=True)
    return (
        (incoming if existing is None else incoming.unionByName(existing))
        .groupBy(USER)
        .agg(
            F.min("first_touch").alias("first_touch"),
            bool_or("is_install").alias("is_install"),
            F.max("verdict").alias("verdict"),
        )
        # Only gameplay events set this flag, so it is null for users who appear only in attribution updates.
        .filter(col("is_install").isNotNull())
    )


def find_unmatched_updates(updates: DataFrame, attributed: DataFrame) -> DataFrame:
    """Return the deduplicated updates whose user ID is null or has no gameplay events."""
    null_user_updates = updates.filter(col(USER).isNull())
    unknown_user_updates = updates.filter(col(USER).isNotNull()).join(
        attributed, USER, "left_anti"
    )
    return null_user_updates.unionByName(unknown_user_updates).dropDuplicates(
        ["update_id"]
    )


def resolve_traffic_sources(attributed: DataFrame) -> DataFrame:
    """Resolve each player's traffic source. A ``verdict`` overrides all first-touch fields, even with nulls."""
    first_touch = _traffic_source_struct("first_touch")
    source = when(
        col("verdict").isNotNull(), _traffic_source_struct("verdict")
    ).otherwise(first_touch)
    has_changed = (~col("source").eqNullSafe(first_touch)).alias("changed")
    return attributed.withColumn("source", source).select(
        USER, "source.*", "verdict.update_id", has_changed
    )


def compute_campaign_roas(installs: DataFrame, install_costs: DataFrame) -> DataFrame:
    """Compute early ROAS and cost per whale for each paid campaign.

    ``installs`` has one row per player with ``traffic_source_name``, ``cohort_date``, ``early_usd``
    and ``payer_segment``. Installs with no cost data are counted separately, as their revenue would
    otherwise inflate ROAS.
    """
    campaign = col("traffic_source_name").alias("campaign")
    costs = install_costs.select(
        campaign, col("cost_date").alias("cohort_date"), "cpi_usd"
    )
    daily_cohorts = installs.groupBy(campaign, "cohort_date").agg(
        count("*").alias("players"),
        total("early_usd").alias("early_usd"),
        count_if(col("payer_segment") == WHALE).alias("whales"),
    )
    has_cost = col("cpi_usd").isNotNull()
    cost = total(col("players") * col("cpi_usd"))
    revenue = total("early_usd", has_cost)
    whale_count = F.sum(when(has_cost, col("whales")).otherwise(0))
    return (
        daily_cohorts.join(costs, "campaign", "left_semi")
        .join(costs, ["campaign", "cohort_date"], "left")
        .groupBy("campaign")
        .agg(
            F.sum(when(has_cost, col("players")).otherwise(0)).alias("installs"),
            F.sum(when(~has_cost, col("players")).otherwise(0)).alias(
                "uncosted_installs"
            ),
            cost.alias("cost_usd"),
            revenue.alias("revenue_d7_usd"),
            safe_divide(revenue, cost).alias("roas_d7"),
            whale_count.alias("whales"),
            safe_divide(cost, whale_count).alias("cost_per_whale_usd"),
        )
    )
