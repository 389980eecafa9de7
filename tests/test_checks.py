"""Tests that each data quality check passes on valid rows and fails on invalid rows."""

import pytest
from pyspark.sql.functions import avg, col

from playledger.operators import checks
from playledger.plans import quality
from playledger.sources.tables import StoredTable
from tests.compare import collect_tuples
from tests.feeds import ad, purchase_event, day, write_feeds, game_event

VALID_ROWS_SQL = (
    "VALUES (1, 'whale', 0.5, DATE '2018-08-01'), (2, 'minnow', 0.7, DATE '2018-08-09')"
)
INVALID_ROWS_SQL = "VALUES (NULL, 'vip', -3.0, DATE '2018-08-05'), (NULL, NULL, NULL, NULL), (3, 'whale', 0.1, NULL)"


def build_suite(spark, values_sql: str) -> checks.Suite:
    df = spark.sql(values_sql).toDF("id", "segment", "rate", "day")
    all_checks = [
        checks.row_count("size", (2, 2)),
        checks.not_null("missing", "id"),
        checks.unique("repeated", "id"),
        checks.accepted_values("vocabulary", "segment", ["whale", "minnow"]),
        checks.expect_no_rows_where("negative", col("rate") < 0),
        checks.expect_metric_close_to("mean", avg("rate"), 0.6),
        checks.expect_date_coverage(
            "coverage", "day", starts_by=day(0), reaches=day(8)
        ),
        checks.expect_metric_between(
            "labels",
            checks.count_missing_values("segment", ["whale", "minnow"]),
            (0, 0),
        ),
    ]
    return checks.Suite("table", df, all_checks)


def test_valid_rows_pass_all_checks(spark):
    checks.assert_passed(build_suite(spark, VALID_ROWS_SQL).report())
    assert build_suite(spark, VALID_ROWS_SQL).offending_rows().count() == 0


def test_invalid_rows_fail_all_checks(spark):
    report = build_suite(spark, INVALID_ROWS_SQL).report().collect()
    assert not any(row.passed for row in report)
    assert [row.observed for row in report] == pytest.approx(
        [3, 2, 2, 1, 1, -1.45, 1, 1]
    )


def test_offending_row_counts_match_row_level_checks(spark):
    counts = (
        build_suite(spark, INVALID_ROWS_SQL)
        .offending_rows()
        .groupBy("check_name")
        .count()
    )
    assert collect_tuples(counts) == [
        ("missing", 2),
        ("negative", 1),
        ("repeated", 2),
        ("vocabulary", 1),
    ]


def test_null_metric_passes_only_when_allowed(spark):
    empty_df = spark.range(0)
    mean = avg("id")
    suite_checks = [
        checks.not_empty(),
        checks.expect_metric_between("strict", mean, (0, 1)),
        checks.expect_metric_between("lenient", mean, (0, 1), null_passes=True),
        checks.expect_column_count("narrow", empty_df, 1),
        checks.expect_column_count("wide", empty_df, 2),
    ]
    assert checks.failed_checks(checks.Suite("t", empty_df, suite_checks).report()) == [
        "t.not_empty",
        "t.strict",
        "t.wide",
    ]


def test_raw_scan_exposes_offending_rows(spark, data_dir):
    write_feeds(
        data_dir,
        iap_events=[purchase_event("a", 0), purchase_event("b", 0, price_usd=1.23)],
    )
    quality.quality_scan_raw(spark, data_dir)
    assert collect_tuples(
        spark.table("iap_events_offenders"), "check_name", "user_pseudo_id"
    ) == [("off_ladder", "b")]


def test_daily_run_persists_report_and_enforces_thresholds(spark, data_dir, out_dir):
    purchase = purchase_event("a", 0, payer_segment="whale")
    write_feeds(
        data_dir,
        game_events=[game_event("a", 0)],
        ad_events=[ad("a", 0)],
        iap_events=[purchase],
    )
    with pytest.raises(checks.DataQualityError, match="ad_events.row_band"):
        quality.daily_quality_run(spark, data_dir, out_dir, strict=True)
    assert StoredTable(spark, f"{out_dir}/quality_report").read().count() == 30

    one = (1, 1)
    thresholds = quality.Thresholds(
        ad_rows=one,
        purchase_rows=one,
        whale_share=one,
        fact_rows=one,
        player_rows=one,
        conversion=one,
        reaches=day(0),
    )
    summary = quality.daily_quality_run(
        spark, data_dir, out_dir, marts_dir=out_dir, thresholds=thresholds, strict=True
    )
    assert collect_tuples(summary, "failed_checks", "run_passed") == [("", True)] * 5

    regression_report = quality.metric_regression_checks(
        spark, data_dir, out_dir, expected={"arpdau": (0.98, 1.0)}
    )
    assert collect_tuples(
        regression_report.filter("passed"), "check_name", "observed"
    ) == [("arpdau", 0.99)]
