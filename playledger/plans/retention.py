"""Retention reports."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playledger.models.retention_curves import fit_curves
from playledger.operators import ads, marts, retention, sessions
from playledger.plans.warehouse import Warehouse, open_warehouse
from playledger.sources.schemas import COUNTRY_TIERS

MID_SEPTEMBER_REPORT_DATE = date(2018, 9, 15)


def retention_full_curve(
    spark: SparkSession, data_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Return the overall exact-day retention curve for days 0 to 30, weighted by cohort size."""
    return retention.build_retention_curve(
        open_warehouse(spark, data_dir, marts_dir).cohorts
    )


def retention_vs_benchmark(
    spark: SparkSession, data_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Compare retention on days 0, 1, 7, 14 and 30 with genre benchmarks."""
    return retention.compare_with_benchmarks(
        open_warehouse(spark, data_dir, marts_dir).cohorts
    )


def retention_by_dimension(
    spark: SparkSession, data_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Return day 1, 7 and 30 retention by payer segment, country, country tier and operating system."""
    warehouse = open_warehouse(spark, data_dir, marts_dir).for_traits("device_os")
    player_days = sessions.with_first_seen_attributes(
        warehouse.player_days, warehouse.gameplay, "device_os"
    )
    dimensions = ["payer_segment", "country", "device_os"]
    segmented = marts.with_segment(player_days, warehouse.purchases)
    cohorts = retention.build_retention_cohorts(
        segmented, retention.KEY_OFFSETS, by=dimensions
    )
    return retention.compute_retention_by_dimension(
        ads.with_tier(cohorts, warehouse.feeds.read(COUNTRY_TIERS)),
        [*dimensions, "tier"],
    )


def conditional_retention(
    spark: SparkSession, data_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Return the share of players active on day 1 or 7 who are retained on day 7 or 30."""
    return retention.compute_conditional_retention(
        open_warehouse(spark, data_dir, marts_dir).player_days
    )


def rolling_retention(
    spark: SparkSession, data_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Return the share of each cohort active on day N or later, to distinguish churn from irregular play."""
    return retention.compute_rolling_retention(
        open_warehouse(spark, data_dir, marts_dir).signals
    )


def retention_restatement(
    spark: SparkSession,
    data_dir: str,
    marts_dir: str | None = None,
    published_on: date = MID_SEPTEMBER_REPORT_DATE,
) -> DataFrame:
    """Return retention figures that late-arriving data has changed since the morning of ``published_on``."""
    current = open_warehouse(spark, data_dir, marts_dir)
    published = Warehouse(replace(current.feeds, loaded_before=published_on))
    return retention.find_restated_cells(published.cohorts, current.cohorts)


def retention_curve_fit(
    spark: SparkSession, data_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Fit a decay curve to each country's retention and extrapolate it to day 90."""
    warehouse = open_warehouse(spark, data_dir, marts_dir).for_countries()
    day_offsets = range(1, retention.MAX_OFFSET + 1)
    cohorts = retention.build_retention_cohorts(
        warehouse.player_days, day_offsets, by=["country"]
    )
    return fit_curves(
        retention.compute_weighted_retention(cohorts, by=["country"]), "country"
    )
