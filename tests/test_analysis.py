"""Test warehouse snapshots, read-only SQL and the CLI."""

from datetime import date
from pathlib import Path

import pytest

from playledger import cli
from playledger.jobs import discover_jobs
from playledger.plans import analysis
from playledger.sources.catalog import InvalidQueryError, run_read_only
from playledger.sources.feeds import Feeds
from tests.compare import assert_same_rows, collect_tuples
from tests.feeds import purchase_event, write_feeds, game_event

# Sample statements that must be rejected without side effects.
REJECTED_STATEMENTS = [
    "DROP VIEW numbers",
    "CREATE TABLE copied AS SELECT * FROM numbers",
    "INSERT OVERWRITE DIRECTORY '{folder}' USING parquet SELECT * FROM numbers",
    "WITH n AS (SELECT 1) INSERT OVERWRITE DIRECTORY '{folder}' USING parquet SELECT * FROM n",
    "FROM numbers INSERT OVERWRITE DIRECTORY '{folder}' USING parquet SELECT id",
    "SELECT 1; DROP VIEW numbers",
    "EXECUTE IMMEDIATE 'DROP VIEW numbers'",
    "BEGIN DROP VIEW numbers; END",
    "SET spark.sql.ansi.enabled = false",
    "SELECT missing FROM numbers",
    "",
]


@pytest.mark.parametrize("statement", REJECTED_STATEMENTS)
def test_read_only_sql_rejects_writes_and_invalid_queries(spark, out_dir, statement):
    spark.range(3).createOrReplaceTempView("numbers")
    with pytest.raises(InvalidQueryError):
        run_read_only(spark, statement.format(folder=out_dir))
    assert spark.catalog.tableExists("numbers") and not Path(out_dir).exists()


def test_read_only_sql_allows_ctes_and_write_keywords_in_literals_and_comments(spark):
    query = "WITH n AS (SELECT 'DROP TABLE {x}' AS text) SELECT * FROM n ORDER BY 1 -- insert\n;"
    assert collect_tuples(run_read_only(spark, query)) == [("DROP TABLE {x}",)]


def test_snapshot_overwrites_previous_output_and_registers_tables(
    spark, data_dir, out_dir
):
    write_feeds(
        data_dir, game_events=[game_event("a", 0)], iap_events=[purchase_event("a", 0)]
    )
    analysis.warehouse_snapshot(spark, data_dir, out_dir, marts_database="snapshot")
    analysis.warehouse_snapshot(
        spark, write_feeds(data_dir, iap_events=[purchase_event("b", 1)]), out_dir
    )
    for players_df in (
        spark.table("snapshot.dim_players"),
        spark.read.parquet(f"{out_dir}/analytics/dim_players"),
    ):
        assert collect_tuples(players_df, "user_pseudo_id", "ltv_usd") == [
            ("a", 0.99),
            ("b", 0.99),
        ]
    assert_same_rows(
        spark.table("raw_iap_events"), Feeds(spark, data_dir).read("iap_events")
    )
    assert not spark.catalog.databaseExists("raw")


def test_cli_returns_nonzero_exit_code_on_failure(spark, empty_data, out_dir):
    assert cli.main(["daily_quality_run", empty_data, "--out-dir", out_dir]) == 1
    assert cli.main(["export_event_sample", empty_data, "--dry-run"]) == 1
    assert (
        cli.main(["adhoc_sql", empty_data, "--statement", "DROP VIEW dim_players"]) == 1
    )


def test_cli_parses_config_objects_from_json():
    parser = cli.build_parser()
    thresholds_json = '{"ad_rows": [1, null], "reaches": "2024-01-31"}'
    thresholds = parser.parse_args(
        ["quality_scan_raw", "feeds", "--thresholds", thresholds_json]
    ).thresholds
    assert (thresholds.ad_rows, thresholds.reaches) == ((1, None), date(2024, 1, 31))
    assert "warehouse_build" in parser.format_help()


def test_every_job_is_documented():
    repo_root = Path(__file__).parents[1]
    for doc_path in ("README.md", "docs/jobs.md"):
        text = (repo_root / doc_path).read_text(encoding="utf-8")
        assert [name for name in discover_jobs() if f"`{name}`" not in text] == []
