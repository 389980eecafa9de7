"""Incremental jobs that update stored tables with new and late-arriving data.

Each job commits its list of processed files together with its table, so it can be interrupted at any
point or rerun and still count every row exactly once. With ``loaded_before``, rows loaded on or after
that date are deferred to a later run. The feeds must retain their history, since they are the source
for any recomputation.
"""

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from playledger.functions.dates import date_range
from playledger.functions.money import cast_decimals_to_double
from playledger.operators import attribution, marts, player_changes, refunds
from playledger.plans.build import (
    register_marts,
    store_cohorts,
    write_fact,
    store_players,
)
from playledger.plans.warehouse import MartTables, StoredWarehouse, Warehouse
from playledger.sources.arrivals import FILES_METADATA_KEY, Arrivals
from playledger.sources.feeds import Feeds
from playledger.sources.schemas import (
    AD_EVENTS,
    ATTRIBUTION_UPDATES,
    EVENT_FEEDS,
    GAME_EVENTS,
    IAP_EVENTS,
    IAP_REFUNDS,
    SCHEMAS,
)
from playledger.sources.scratch import materialize, resolve_output_dir
from playledger.sources.tables import StoredTable, collect_distinct_periods
from playledger.vocabulary import DAY, USER

# A backfill changes the fact table without new source files, so it sets this key to mark downstream marts stale.
_BACKFILL_NOTE = "backfill"


def _rebuild_partitions(
    feeds: Feeds, fact: StoredTable, days: Sequence[date], metadata: dict
) -> None:
    signals = Warehouse(feeds.reported_on(days)).compact_signals
    fact.replace_partitions(
        marts.build_stored_fact(signals), metadata, arranged=True, cleared=days
    )


def refresh_fact(feeds: Feeds, fact: StoredTable) -> list[date]:
    """Rebuild the date partitions affected by new rows, regardless of age, and return their dates.

    Purchases arrive as full snapshots, so when their files are replaced, the dates on which they differ from
    the fact table are rebuilt. A modified gameplay or ad file raises an error.
    """
    if FILES_METADATA_KEY not in fact.notes:
        write_fact(feeds, fact)
        return sorted(map(date.fromisoformat, fact.partitions))
    arrivals = Arrivals.since(fact.notes, feeds, EVENT_FEEDS)
    arrivals.refuse_changes(GAME_EVENTS, AD_EVENTS)
    if arrivals.is_empty and arrivals.only_grew(IAP_EVENTS):
        return []
    new_signals = Warehouse(arrivals.feeds).signals
    affected_days = new_signals.select(DAY)
    if not arrivals.only_grew(IAP_EVENTS):
        mismatch_days = marts.find_purchase_mismatch_days(
            fact.read(), Warehouse(feeds).purchases
        )
        affected_days = (
            new_signals.filter(col("iap_purchase_count").isNull())
            .select(DAY)
            .union(mismatch_days)
        )
    days = collect_distinct_periods(affected_days, DAY)
    _rebuild_partitions(feeds, fact, days, {FILES_METADATA_KEY: arrivals.offered})
    return days


def backfill_fact(
    feeds: Feeds, fact: StoredTable, first_day: date, last_day: date
) -> list[date]:
    """Rebuild a date range even if no new data has arrived, for example from a corrected copy of the feeds."""
    days = date_range(first_day, last_day)
    _rebuild_partitions(feeds, fact, days, {_BACKFILL_NOTE: uuid.uuid4().hex})
    return days


def _find_users_to_recompute(
    stored: StoredWarehouse, existing_df: DataFrame
) -> DataFrame:
    """Return the users whose rows in the dimension ``existing_df`` may be out of sync with the fact table."""
    dim_metadata = stored.tables.players.notes
    fact_metadata = stored.tables.fact.notes
    arrivals = Arrivals(
        stored.feeds,
        dim_metadata.get(FILES_METADATA_KEY),
        fact_metadata[FILES_METADATA_KEY],
    )
    has_file_lineage = FILES_METADATA_KEY in dim_metadata and dim_metadata.get(
        _BACKFILL_NOTE
    ) == fact_metadata.get(_BACKFILL_NOTE)
    if not (
        has_file_lineage
        and arrivals.only_grew(GAME_EVENTS)
        and arrivals.only_grew(AD_EVENTS)
    ):
        return stored.signals.select(USER).union(existing_df.select(USER)).distinct()
    new_data = Warehouse(arrivals.feeds)
    # Purchases without a date are excluded from signals, but can still change a player's segment.
    users = new_data.signals.select(USER).union(new_data.purchases.select(USER))
    if not arrivals.only_grew(IAP_EVENTS):
        users = users.union(stored.purchases.select(USER)).union(
            player_changes.get_known_buyers(existing_df)
        )
    return users.distinct()


def merge_players(stored: StoredWarehouse, changelog: StoredTable) -> None:
    """Upsert the players affected by the fact table's newer source files, and record the changes in ``changelog``.

    Rows are recomputed from the fact table rather than incremented, so the merge is idempotent.
    """
    table = stored.tables.players
    metadata = stored.tables.fact.notes
    if not table.exists:
        changelog.replace(
            stored.signals.select(
                USER, lit(player_changes.INSERTED).alias("action")
            ).distinct()
        )
        store_players(stored)
    elif table.notes != metadata:
        existing_df = table.read()
        users = materialize(_find_users_to_recompute(stored, existing_df))
        recomputed_df = materialize(
            marts.players(
                stored.signals.join(users, USER, "left_semi"), stored.purchases
            )
        )
        changelog.replace(player_changes.detect_changes(existing_df, recomputed_df))
        table.replace(
            existing_df.join(users, USER, "left_anti").unionByName(recomputed_df),
            metadata,
        )


def _rebuild_stale_marts(stored: StoredWarehouse, create: bool = False) -> None:
    """Rebuild marts that are out of sync with the fact table, since one late row can change a player's cohort."""
    tables = stored.tables
    for table, rebuild in (
        (tables.players, store_players),
        (tables.cohorts, store_cohorts),
    ):
        if (create or table.exists) and table.notes != tables.fact.notes:
            rebuild(stored)


def refresh_marts(feeds: Feeds, tables: MartTables) -> StoredWarehouse:
    """Refresh the fact table and sync the downstream marts. Nothing is written if all are up to date."""
    refresh_fact(feeds, tables.fact)
    stored = StoredWarehouse(feeds, tables)
    _rebuild_stale_marts(stored, create=True)
    return stored


def publish_marts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    loaded_before: date | None = None,
    database: str | None = None,
) -> DataFrame:
    """Refresh all three marts and publish them for downstream tools to read by path or name.

    Each is written as plain Parquet to ``<out_dir>/<mart>`` and registered as a view in the session or in a catalog
    ``database``. Returns row counts and control totals per table and date, read back from the published directories.
    """
    tables = MartTables.at(spark, resolve_output_dir(spark, out_dir))
    refresh_marts(Feeds(spark, data_dir, loaded_before), tables)
    return cast_decimals_to_double(
        marts.compute_control_totals(
            register_marts(tables, database if out_dir else None)
        )
    )


def refresh_revenue_daily(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    loaded_before: date | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Refresh the fact table by overwriting only the date partitions affected by new rows.

    If ``first_day`` or ``last_day`` is given, backfill that range instead. Other marts in the directory are kept
    in sync. Returns the full fact table, with ``rewritten`` flagging the dates overwritten by this run.
    """
    feeds = Feeds(spark, data_dir, loaded_before)
    tables = MartTables.at(spark, resolve_output_dir(spark, out_dir))
    if first_day or last_day:
        rewritten_days = backfill_fact(
            feeds, tables.fact, first_day or last_day, last_day or first_day
        )
    else:
        rewritten_days = refresh_fact(feeds, tables.fact)
    stored = StoredWarehouse(feeds, tables)
    _rebuild_stale_marts(stored)
    was_rewritten = (
        col(DAY).cast("string").isin([day.isoformat() for day in rewritten_days])
    )
    return cast_decimals_to_double(stored.fact).withColumn("rewritten", was_rewritten)


def merge_dim_players(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    loaded_before: date | None = None,
) -> DataFrame:
    """Upsert new activity into the player dimension, and return each player with their action in the last merge.

    The fact table is refreshed first, and cohorts in the directory are kept in sync. Inserted and updated players
    are also written to ``player_changes``, for systems that replicate the dimension.
    """
    feeds = Feeds(spark, data_dir, loaded_before)
    out_dir = resolve_output_dir(spark, out_dir)
    tables = MartTables.at(spark, out_dir)
    changelog = StoredTable(
        spark, f"{out_dir}/player_changes", schema=f"{USER} string, action string"
    )
    refresh_fact(feeds, tables.fact)
    stored = StoredWarehouse(feeds, tables)
    merge_players(stored, changelog)
    _rebuild_stale_marts(stored)
    merged_df = cast_decimals_to_double(stored.players).join(
        changelog.read(), USER, "left"
    )
    return merged_df.fillna(player_changes.UNCHANGED, "action")


def merge_refund_cases(feeds: Feeds, cases: StoredTable) -> None:
    """Upsert new refund notices into the case table, keeping the highest revision of each case."""
    arrivals = Arrivals.since(cases.notes, feeds, [IAP_REFUNDS])
    arrivals.refuse_changes(IAP_REFUNDS)
    if not arrivals.is_empty:
        cases.replace(
            refunds.get_latest_cases(
                cases.read().unionByName(arrivals.feeds.read(IAP_REFUNDS))
            ),
            arrivals.notes,
        )


def merge_refunds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    loaded_before: date | None = None,
) -> DataFrame:
    """Upsert refund notices and restate net purchase revenue on the original purchase dates.

    Maintains ``refund_cases`` and writes ``net_revenue_daily``. Approved cases with no matching payment
    are written to ``unmatched_refunds`` for manual review.
    """
    feeds = Feeds(spark, data_dir, loaded_before)
    out_dir = resolve_output_dir(spark, out_dir)
    cases = StoredTable(spark, f"{out_dir}/refund_cases", schema=SCHEMAS[IAP_REFUNDS])
    merge_refund_cases(feeds, cases)

    latest_cases = cases.read()
    payments = refunds.payments(Warehouse(feeds).purchases)
    StoredTable(spark, f"{out_dir}/unmatched_refunds").replace(
        refunds.find_unmatched_cases(latest_cases, payments)
    )
    net_revenue = StoredTable(spark, f"{out_dir}/net_revenue_daily")
    net_revenue.replace(refunds.compute_net_revenue(payments, latest_cases))
    return cast_decimals_to_double(net_revenue.read())


def merge_attribution(
    feeds: Feeds, table: StoredTable, unmatched_table: StoredTable
) -> None:
    """Merge new gameplay events and attribution updates into the attribution table.

    An update can arrive before its player's first event, so unmatched updates are retried on every
    run. They are committed after the attribution table and track their own source files. A failure
    between the two commits is therefore safe, as applying an update is idempotent.
    """
    gameplay_arrivals = Arrivals.since(table.notes, feeds, [GAME_EVENTS])
    update_arrivals = Arrivals.since(
        unmatched_table.notes, feeds, [ATTRIBUTION_UPDATES]
    )
    gameplay_arrivals.refuse_changes(GAME_EVENTS)
    update_arrivals.refuse_changes(ATTRIBUTION_UPDATES)
    updates = unmatched_table.read().unionByName(
        update_arrivals.feeds.read(ATTRIBUTION_UPDATES)
    )
    touchpoints = attribution.aggregate_touchpoints(
        Warehouse(gameplay_arrivals.feeds).gameplay
    )
    table.replace(
        attribution.attribute_players(
            touchpoints, updates, table.read() if table.exists else None
        ),
        gameplay_arrivals.notes,
    )
    unmatched_table.replace(
        attribution.find_unmatched_updates(updates, table.read()), update_arrivals.notes
    )


def attribution_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    loaded_before: date | None = None,
) -> DataFrame:
    """Upsert late-arriving attribution updates, overriding each player's first-touch traffic source.

    Maintains ``attribution``, plus ``unplaced_attribution`` for updates with null or unknown user IDs.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    table = StoredTable(spark, f"{out_dir}/attribution")
    unmatched_table = StoredTable(
        spark, f"{out_dir}/unplaced_attribution", schema=SCHEMAS[ATTRIBUTION_UPDATES]
    )
    merge_attribution(Feeds(spark, data_dir, loaded_before), table, unmatched_table)
    return attribution.resolve_traffic_sources(table.read())
