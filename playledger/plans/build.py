"""Jobs that fully rebuild, write and validate the three marts."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from playledger.functions.money import cast_decimals_to_double
from playledger.operators import checks, marts, retention
from playledger.plans.staging import stage_ads, stage_gameplay, stage_purchases
from playledger.plans.warehouse import MartTables, StoredWarehouse, Warehouse
from playledger.sources.arrivals import FILES_METADATA_KEY, list_files
from playledger.sources.catalog import register_tables
from playledger.sources.feeds import Feeds
from playledger.sources.schemas import EVENT_FEEDS
from playledger.sources.scratch import materialize, resolve_output_dir
from playledger.sources.tables import StoredTable
from playledger.vocabulary import (
    COHORTS_TABLE,
    DAY,
    FACT,
    PLAYER_SEGMENTS,
    PLAYERS_TABLE,
    USER,
)

log = logging.getLogger(__name__)

_REQUIRED_COLUMNS = {
    FACT: (DAY, USER, "total_revenue_usd", "is_active_today", "is_paying_today"),
    PLAYERS_TABLE: (USER, "ltv_usd", "is_payer", "payer_segment"),
    COHORTS_TABLE: ("cohort_date", "day_offset", "cohort_size", "retention_rate"),
}


def build_model_test_suite(table_name: str, df: DataFrame) -> checks.Suite:
    """Build the structural tests for a mart, which are independent of data volume."""
    tests = [
        checks.not_null("not_null", column) for column in _REQUIRED_COLUMNS[table_name]
    ]
    if table_name == PLAYERS_TABLE:
        tests.append(checks.unique("unique", USER))
        tests.append(
            checks.accepted_values("accepted_values", "payer_segment", PLAYER_SEGMENTS)
        )
    return checks.Suite(table_name, df, tests)


def _build_source_metadata(feeds: Feeds) -> dict:
    """Return source file metadata for a full build. Refreshes resume from it, and marts are in sync if it matches."""
    return {FILES_METADATA_KEY: list_files(feeds, EVENT_FEEDS)}


def write_fact(feeds: Feeds, table: StoredTable) -> None:
    """Rebuild and overwrite the fact table."""
    metadata = _build_source_metadata(feeds)
    table.replace(
        marts.build_stored_fact(Warehouse(feeds).compact_signals),
        metadata,
        arranged=True,
    )


def store_players(stored: StoredWarehouse) -> None:
    """Rebuild the player dimension from the stored fact table, without reading the gameplay or ad feeds."""
    players = marts.players(stored.signals.repartition(USER), stored.purchases)
    stored.tables.players.replace(players, stored.tables.fact.notes)


def store_cohorts(stored: StoredWarehouse) -> None:
    """Rebuild the retention cohorts using only the stored fact table."""
    stored.tables.cohorts.replace(
        retention.build_retention_cohorts(stored.player_days), stored.tables.fact.notes
    )


def register_marts(
    tables: MartTables, database: str | None = None
) -> dict[str, DataFrame]:
    """Register the stored marts by name, as temporary views or in a catalog ``database``."""
    tables_by_name = {
        FACT: tables.fact,
        PLAYERS_TABLE: tables.players,
        COHORTS_TABLE: tables.cohorts,
    }
    return register_tables(tables.fact.spark, tables_by_name, database)


def build_marts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> StoredWarehouse:
    """Build the three marts in dependency order. Each is written atomically."""
    stored = StoredWarehouse(
        Feeds(spark, data_dir), MartTables.at(spark, resolve_output_dir(spark, out_dir))
    )
    write_fact(stored.feeds, stored.tables.fact)
    store_players(stored)
    store_cohorts(stored)
    return stored


def warehouse_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Build and write all marts, register them and the staging views, and return the model test results.

    The marts are written even if tests fail. With ``strict``, a failed test then raises
    ``DataQualityError``; otherwise it is reported with ``passed`` set to false.
    """
    for stage in (stage_gameplay, stage_ads, stage_purchases):
        stage(spark, data_dir)
    registered_marts = register_marts(build_marts(spark, data_dir, out_dir).tables)
    report = checks.run_suites(
        build_model_test_suite(name, df) for name, df in registered_marts.items()
    )
    if strict:
        report = materialize(report)
        checks.assert_passed(report)
    return report.select(
        "table_name",
        "column_name",
        col("check_name").alias("test_name"),
        "row_count",
        col("observed").cast("long").alias("failures"),
        "passed",
    )


def _run_model_tests(table_name: str, table: StoredTable, df: DataFrame) -> DataFrame:
    """Run a mart's model tests and write each failing value and its row count to ``<mart>_findings``."""
    suite = build_model_test_suite(table_name, df)
    findings = StoredTable(table.spark, f"{table.path}_findings")
    failures = []
    for test, result in zip(suite.checks, suite.report().collect()):
        if not result.passed:
            log.warning(
                "%d rows fail %s on %s; see %s",
                result.observed,
                test.name,
                test.column,
                findings.path,
            )
            group_keys = (
                lit(test.column),
                lit(test.name),
                col(test.column).cast("string"),
            )
            counts = test.offending_rows(df).groupBy(*group_keys).count()
            failures.append(
                counts.toDF("column_name", "test_name", "value", "row_count")
            )
    if failures or findings.exists:
        findings.replace(
            reduce(DataFrame.union, failures or [findings.read().limit(0)])
        )
    return cast_decimals_to_double(df)


def fct_revenue_daily(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build, write and test the daily fact table: activity and revenue per player and day."""
    table = MartTables.at(spark, resolve_output_dir(spark, out_dir)).fact
    write_fact(Feeds(spark, data_dir), table)
    return _run_model_tests(FACT, table, marts.to_fact_schema(table.read()))


def dim_players(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build, write and test the player dimension: one row of lifetime totals per player."""
    feeds = Feeds(spark, data_dir)
    table = MartTables.at(spark, resolve_output_dir(spark, out_dir)).players
    metadata = _build_source_metadata(feeds)
    table.replace(Warehouse(feeds).for_countries().players, metadata)
    return _run_model_tests(PLAYERS_TABLE, table, table.read())


def fct_retention_cohorts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build, write and test exact-day retention per first-seen cohort, for days 0 to 30."""
    feeds = Feeds(spark, data_dir)
    table = MartTables.at(spark, resolve_output_dir(spark, out_dir)).cohorts
    metadata = _build_source_metadata(feeds)
    table.replace(Warehouse(feeds).cohorts, metadata)
    return _run_model_tests(COHORTS_TABLE, table, table.read())
