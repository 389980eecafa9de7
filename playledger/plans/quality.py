"""Data quality scans and the daily job that runs them after the build."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least

from playledger.operators import checks, payers, retention, revenue, store
from playledger.operators.checks import Bounds, Suite
from playledger.plans.incremental import refresh_marts
from playledger.plans.warehouse import MartTables, Warehouse, open_warehouse
from playledger.sources.catalog import register_views
from playledger.sources.feeds import Feeds
from playledger.sources.schemas import AD_EVENTS, IAP_EVENTS, PRICE_LADDER
from playledger.sources.scratch import resolve_output_dir
from playledger.sources.tables import StoredTable
from playledger.vocabulary import (
    COHORTS_TABLE,
    DAY,
    FACT,
    PAYER_SEGMENTS,
    PLAYER_SEGMENTS,
    PLAYERS_TABLE,
    TIME_US,
    USER,
)


@dataclass(frozen=True)
class Thresholds:
    """Data quality thresholds. The defaults assume about 10,000 players over two months of 2018."""

    ad_rows: Bounds = (200_000, 400_000)
    purchase_rows: Bounds = (800, 2_000)
    whale_share: Bounds = (0.60, 0.85)
    fact_rows: Bounds = (30_000, 50_000)
    starts_by: date = date(2018, 8, 5)
    reaches: date = date(2018, 10, 1)
    player_rows: Bounds = (8_000, 12_000)
    conversion: Bounds = (0.02, 0.05)
    min_day0_rate: float = 0.999


# Ranges for the published metrics that a rebuild is expected to reproduce.
EXPECTED_METRIC_RANGES: Mapping[str, Bounds] = {
    "arpdau": (0.2746, 0.2766),
    "conversion": (0.0277, 0.0297),
    "whale_share": (0.674, 0.694),
    "d7_retention": (0.0675, 0.0775),
    "arpdau_days": (60, 70),
    "segment_rows": (4, 4),
    "country_rows": (5, 5),
    "bucket_rows": (5, 5),
    "curve_rows": (31, 31),
    "missing_segments": (0, 0),
}


def build_raw_suites(feeds: Feeds, thresholds: Thresholds) -> list[Suite]:
    """Build the check suites for raw ad events and purchases (12 checks)."""
    ad_checks = [
        checks.not_empty(),
        checks.row_count("row_band", thresholds.ad_rows),
        checks.not_null("null_user", USER),
        checks.not_null("null_timestamp", TIME_US),
        checks.expect_no_rows_where("not_synthetic", ~col("is_synthetic")),
    ]
    purchase_checks = [
        checks.not_empty(),
        checks.row_count("row_band", thresholds.purchase_rows),
        checks.not_null("null_user", USER),
        checks.not_null("null_price", "price_usd"),
        checks.expect_no_rows_where("off_ladder", col("is_off_ladder"), "price_usd"),
        checks.accepted_values("bad_segment", "payer_segment", PAYER_SEGMENTS),
        checks.expect_metric_between(
            "whale_share",
            payers.whale_share("price_usd"),
            thresholds.whale_share,
            null_passes=True,
        ),
    ]
    return [
        Suite(AD_EVENTS, feeds.read(AD_EVENTS), ad_checks),
        Suite(
            IAP_EVENTS,
            store.with_off_ladder(feeds.read(IAP_EVENTS), feeds.read(PRICE_LADDER)),
            purchase_checks,
        ),
    ]


def build_mart_suites(warehouse: Warehouse, thresholds: Thresholds) -> list[Suite]:
    """Build the check suites for the three marts (18 checks)."""
    rate = col("retention_rate")
    fact_checks = [
        checks.not_empty(),
        checks.row_count("row_band", thresholds.fact_rows),
        checks.not_null("null_user", USER),
        checks.not_null("null_date", DAY),
        checks.unique("duplicate_key", DAY, USER),
        checks.expect_no_rows_where(
            "negative_revenue",
            least("ad_revenue_usd", "iap_revenue_usd", "total_revenue_usd") < 0,
        ),
        checks.expect_date_coverage(
            "date_coverage", DAY, thresholds.starts_by, thresholds.reaches
        ),
    ]
    player_checks = [
        checks.not_empty(),
        checks.row_count("row_band", thresholds.player_rows),
        checks.unique("duplicate_key", USER),
        checks.not_null("null_segment", "payer_segment"),
        checks.accepted_values("bad_segment", "payer_segment", PLAYER_SEGMENTS),
        checks.expect_no_rows_where(
            "payer_flag", col("is_payer") != col("first_purchase_date").isNotNull()
        ),
        checks.expect_metric_between(
            "conversion",
            payers.paying_conversion(),
            thresholds.conversion,
            null_passes=True,
        ),
    ]
    cohort_checks = [
        checks.not_empty(),
        checks.not_null("null_rate", "retention_rate"),
        checks.expect_no_rows_where("rate_range", ~rate.between(0, 1)),
        checks.expect_no_rows_where(
            "day0_rate", (col("day_offset") == 0) & (rate < thresholds.min_day0_rate)
        ),
    ]
    return [
        Suite(FACT, warehouse.fact, fact_checks),
        Suite(PLAYERS_TABLE, warehouse.players, player_checks),
        Suite(COHORTS_TABLE, warehouse.cohorts, cohort_checks),
    ]


def run_quality_scan(suites: Sequence[Suite]) -> DataFrame:
    """Return one result row per check and register the failing rows as the view ``<table>_offenders``."""
    register_views(
        {f"{suite.table_name}_offenders": suite.offending_rows() for suite in suites}
    )
    return checks.run_suites(suites).select(
        "table_name", "check_name", "observed", "passed"
    )


def quality_scan_raw(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Validate row counts, nulls, accepted values and metric ranges in the raw ad and purchase feeds."""
    return run_quality_scan(build_raw_suites(Feeds(spark, data_dir), thresholds))


def quality_scan_marts(
    spark: SparkSession,
    data_dir: str,
    marts_dir: str | None = None,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Validate row counts, keys, invariants, date coverage and metric ranges in the marts."""
    return run_quality_scan(
        build_mart_suites(
            open_warehouse(spark, data_dir, marts_dir).for_many_reads(), thresholds
        )
    )


def daily_quality_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    marts_dir: str | None = None,
    thresholds: Thresholds = Thresholds(),
    strict: bool = False,
) -> DataFrame:
    """Run all 30 checks on the raw feeds and stored marts, save the report and return a per-table summary.

    If ``marts_dir`` is omitted, the marts in ``out_dir`` are built or refreshed first. The full report is written
    to ``<out_dir>/quality_report``. If ``strict`` is set, any failed check then raises ``DataQualityError``.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    if marts_dir is None:
        refresh_marts(Feeds(spark, data_dir), MartTables.at(spark, out_dir))
    warehouse = open_warehouse(spark, data_dir, marts_dir or out_dir)
    report = StoredTable(spark, f"{out_dir}/quality_report")
    report.replace(
        checks.run_suites(
            [
                *build_raw_suites(warehouse.feeds, thresholds),
                *build_mart_suites(warehouse, thresholds),
            ]
        )
    )
    if strict:
        checks.assert_passed(report.read())
    return checks.summarize_by_table(report.read())


def metric_regression_checks(
    spark: SparkSession,
    data_dir: str,
    marts_dir: str | None = None,
    expected: Mapping[str, Bounds] = EXPECTED_METRIC_RANGES,
) -> DataFrame:
    """Compare the published metrics with their expected ranges to detect regressions after a rebuild.

    ``expected`` overrides the range of any check by name.
    """
    warehouse = open_warehouse(spark, data_dir, marts_dir).for_many_reads()
    players = warehouse.players
    daily_kpis = revenue.compute_daily_kpis(warehouse.fact)
    row_count = count("*")
    suite_specs = {
        "arpdau": (
            daily_kpis,
            {"arpdau": revenue.pooled_arpdau(), "arpdau_days": row_count},
        ),
        "payers": (
            payers.compute_payer_kpis(players),
            {
                "conversion": F.max("conversion_rate"),
                "whale_share": F.max("whale_share"),
            },
        ),
        "retention": (
            retention.compute_weighted_retention(warehouse.cohorts),
            {"d7_retention": retention.day_n_retention(7), "curve_rows": row_count},
        ),
        "segments": (
            revenue.compute_ltv_by_segment(players),
            {
                "segment_rows": row_count,
                "missing_segments": checks.count_missing_values(
                    "payer_segment", PLAYER_SEGMENTS
                ),
            },
        ),
        "countries": (revenue.get_top_countries(players), {"country_rows": row_count}),
        "concentration": (revenue.concentration(players), {"bucket_rows": row_count}),
    }
    metric_ranges = {**EXPECTED_METRIC_RANGES, **expected}
    suites = (
        Suite(
            suite_name,
            df,
            [
                checks.expect_metric_between(name, metric, metric_ranges[name])
                for name, metric in metrics.items()
            ],
        )
        for suite_name, (df, metrics) in suite_specs.items()
    )
    return checks.run_suites(suites).select(
        "check_name", "observed", "low", "high", "passed"
    )
