"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from playledger.jobs import discover_jobs
from playledger.plans import build, revenue
from playledger.plans.warehouse import Warehouse
from playledger.sources.feeds import Feeds
from tests.compare import executed_plans, physical_plan
from tests.feeds import day


@pytest.fixture(autouse=True)
def whole_static_plans(configured):
    configured(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "100000",
        }
    )


def find_file_scans(plan: str, table: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan" in line and table in line]


def get_scan_field(scan: str, name: str) -> str:
    return re.search(rf"{name}: (.*?)(, \w+: |$)", scan)[1]


def test_report_prunes_columns_and_pushes_down_filters(spark, messy_data):
    (gameplay_scan,) = find_file_scans(
        physical_plan(revenue.arpdau_by_day(spark, messy_data)), "game_events"
    )
    assert (
        get_scan_field(gameplay_scan, "ReadSchema")
        == "struct<shard_suffix:string,user_pseudo_id:string>"
    )
    assert "GreaterThanOrEqual(shard_suffix,20180801)" in get_scan_field(
        gameplay_scan, "PushedFilters"
    )


@pytest.mark.parametrize("name", ["stage_gameplay", "level_difficulty"])
def test_reading_numeric_parameters_prunes_string_value(spark, messy_data, name):
    assert "string_value" not in physical_plan(discover_jobs()[name](spark, messy_data))


def test_refresh_pushes_down_date_filters_to_every_scan(spark, messy_data):
    plan = physical_plan(
        Warehouse(Feeds(spark, messy_data).reported_on([day(3)])).signals
    )
    pushed = [
        get_scan_field(scan, "PushedFilters")
        for scan in find_file_scans(plan, "_events")
    ]
    assert len(pushed) == 3 and all(
        re.search(r"EqualTo\(\w+,2018-?08-?04\)", filters) for filters in pushed
    )


def test_date_range_prunes_fact_partitions_and_skips_raw_feeds(
    spark, messy_data, out_dir
):
    build.fct_revenue_daily(spark, messy_data, out_dir)
    plan = physical_plan(
        revenue.arpdau_overall(spark, messy_data, out_dir, day(3), day(4))
    )
    (fact_scan,) = find_file_scans(plan, "parquet")
    assert "2018-08-04" in get_scan_field(fact_scan, "PartitionFilters")


@pytest.mark.parametrize(
    "name, most_shuffles",
    [
        ("stage_gameplay", 0),
        ("event_timeline", 0),
        ("assign_variant", 1),
        ("user_day_sessions", 1),
        ("revenue_totals", 1),
        ("arpdau_by_day", 2),
        ("cohort_revenue_curve", 2),
        ("stratified_user_sample", 2),
        ("exact_user_sample", 4),
    ],
)
def test_gameplay_is_scanned_once_within_shuffle_limit(
    spark, messy_data, name, most_shuffles
):
    plan = physical_plan(discover_jobs()[name](spark, messy_data))
    assert len(find_file_scans(plan, "game_events")) == 1
    assert len(re.findall(r"- Exchange hashpartitioning", plan)) <= most_shuffles


@pytest.mark.parametrize(
    "name, gameplay_scans, most_shuffles",
    [
        ("retention_full_curve", 1, 6),
        ("retention_restatement", 2, 12),
        ("retention_by_dimension", 1, 12),
        ("campaign_roas", 1, 12),
        ("whale_index", 1, 12),
        ("arpdau_device_shift", 1, 14),
        ("ltv_curve", 1, 5),
        ("windowed_ltv", 1, 4),
        ("conditional_retention", 1, 4),
        ("rolling_retention", 1, 3),
        ("growth_accounting", 1, 4),
        ("first_day_activation", 1, 4),
        ("experiment_sample_size", 1, 6),
        ("weekly_conversion", 1, 4),
        ("fct_sessions", 1, 2),
        ("purchase_funnel", 2, 4),
        ("store_intent_funnel", 2, 6),
    ],
)
def test_scan_and_shuffle_counts_including_materialized_steps(
    spark, messy_data, name, gameplay_scans, most_shuffles
):
    with executed_plans(spark) as plans:
        discover_jobs()[name](spark, messy_data).collect()
    plan_text = "\n".join(plans)
    assert (
        len(re.findall(r"^Location: .*/game_events", plan_text, re.MULTILINE))
        == gameplay_scans
    )
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE)) <= most_shuffles
    )


def test_windows_over_materialized_partitions_add_no_shuffle(spark, messy_data):
    plan = physical_plan(revenue.ltv_percent_rank(spark, messy_data))
    assert not find_file_scans(plan, "game_events")
    assert len(re.findall(r"- Exchange hashpartitioning", plan)) <= 3


@pytest.mark.parametrize("name, operator", [("top_country_revenue", "TakeOrdered")])
def test_top_n_limit_is_applied_before_shuffle(spark, messy_data, name, operator):
    assert operator in physical_plan(discover_jobs()[name](spark, messy_data))
