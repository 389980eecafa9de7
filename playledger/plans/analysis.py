"""Analyst tools: offline warehouse snapshots and ad hoc SQL queries."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from playledger.functions.money import total, cast_decimals_to_double
from playledger.plans.warehouse import Warehouse, open_warehouse
from playledger.sources import catalog
from playledger.sources.schemas import AD_EVENTS, IAP_EVENTS
from playledger.sources.scratch import resolve_output_dir
from playledger.sources.tables import StoredTable
from playledger.vocabulary import COHORTS_TABLE, FACT, PLAYERS_TABLE

# Column summed as each table's control total, used to verify that the snapshot is complete.
_CONTROL_COLUMNS = {
    AD_EVENTS: "revenue_usd",
    IAP_EVENTS: "price_usd",
    FACT: "total_revenue_usd",
    PLAYERS_TABLE: "ltv_usd",
    COHORTS_TABLE: "retained_users",
}

SEGMENT_ENGAGEMENT_SQL = """
    SELECT p.payer_segment,
           count(*) AS active_days,
           sum(f.gameplay_event_count) / count(*) AS events_per_day,
           sum(f.ad_impression_count) / count(*) AS impressions_per_day
    FROM fct_revenue_daily AS f
    JOIN dim_players AS p USING (user_pseudo_id)
    WHERE f.is_active_today
    GROUP BY p.payer_segment
"""


def _read_raw_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {name: warehouse.feeds.read(name) for name in (AD_EVENTS, IAP_EVENTS)}


def _read_published_marts(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {name: cast_decimals_to_double(df) for name, df in warehouse.marts().items()}


def warehouse_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    marts_dir: str | None = None,
    raw_database: str | None = None,
    marts_database: str | None = None,
) -> DataFrame:
    """Snapshot the marts and the raw ad and purchase tables for offline analysis, overwriting the last snapshot.

    Tables are written as plain Parquet under ``raw`` and ``analytics`` and registered as the temporary views
    ``raw_<table>`` and ``analytics_<table>``, or in the catalog if ``out_dir`` and databases are given.
    Returns each table's row count and control total, read back from the snapshot.
    """
    warehouse = open_warehouse(spark, data_dir, marts_dir).for_many_reads()
    base_dir = resolve_output_dir(spark, out_dir)
    layers = ("raw", raw_database, _read_raw_tables(warehouse)), (
        "analytics",
        marts_database,
        _read_published_marts(warehouse),
    )
    totals = []
    for layer, database, tables in layers:
        snapshots = {
            name: StoredTable(spark, f"{base_dir}/{layer}/{name}") for name in tables
        }
        for name, snapshot in snapshots.items():
            snapshot.replace(tables[name])
        for name, df in catalog.register_tables(
            spark, snapshots, database if out_dir else None, f"{layer}_"
        ).items():
            control_total = (
                total(_CONTROL_COLUMNS[name]).cast("double").alias("control_total")
            )
            totals.append(
                df.agg(
                    lit(name).alias("table_name"),
                    count("*").alias("row_count"),
                    control_total,
                )
            )
    return reduce(DataFrame.union, totals)


def adhoc_sql(
    spark: SparkSession,
    data_dir: str,
    marts_dir: str | None = None,
    statement: str = SEGMENT_ENGAGEMENT_SQL,
) -> DataFrame:
    """Run a read-only SQL query on the three marts, ``ad_events`` and ``iap_events``.

    Writes and invalid queries raise ``InvalidQueryError``. The default query compares gameplay events
    and ad impressions per active day across payer segments.
    """
    warehouse = open_warehouse(spark, data_dir, marts_dir)
    catalog.register_views(
        _read_raw_tables(warehouse) | _read_published_marts(warehouse)
    )
    return catalog.run_read_only(spark, statement)
