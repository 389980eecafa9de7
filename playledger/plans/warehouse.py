"""A single interface to the staged feeds and marts, whether computed on demand or read from storage."""

from copy import copy
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession

from playledger.functions.dates import date_range
from playledger.operators import marts, refunds, retention, staging
from playledger.operators.attribution import attribute_players, aggregate_touchpoints
from playledger.operators.marts import Measures
from playledger.sources.feeds import Feeds
from playledger.sources.schemas import (
    AD_EVENTS,
    ATTRIBUTION_UPDATES,
    GAME_EVENTS,
    IAP_EVENTS,
    IAP_REFUNDS,
)
from playledger.sources.scratch import materialize
from playledger.sources.tables import StoredTable, TableInFlux
from playledger.vocabulary import COHORTS_TABLE, DAY, FACT, PLAYERS_TABLE, USER

FIRST_DAY_SETTING = "spark.playledger.firstDay"
LAST_DAY_SETTING = "spark.playledger.lastDay"


def get_reporting_range(spark: SparkSession) -> tuple[date, date]:
    """Return the dates of the first and last gameplay shards that this session's jobs read."""
    first_day = spark.conf.get(
        FIRST_DAY_SETTING, staging.FIRST_REPORTING_DAY.isoformat()
    )
    last_day = spark.conf.get(LAST_DAY_SETTING, staging.LAST_REPORTING_DAY.isoformat())
    return date.fromisoformat(first_day), date.fromisoformat(last_day)


@dataclass(frozen=True)
class MartTables:
    """Storage locations and layouts of the three marts."""

    fact: StoredTable
    players: StoredTable
    cohorts: StoredTable

    @classmethod
    def at(
        cls, spark: SparkSession, marts_dir: str, read_only: bool = False
    ) -> "MartTables":
        """Return the mart tables under ``marts_dir``, whether or not they have been built yet."""
        make_table = partial(StoredTable, spark, read_only=read_only)
        return cls(
            make_table(f"{marts_dir}/{FACT}", partition_by=DAY, cluster_by=[USER]),
            make_table(f"{marts_dir}/{PLAYERS_TABLE}", cluster_by=[USER]),
            make_table(
                f"{marts_dir}/{COHORTS_TABLE}", cluster_by=["cohort_date", "day_offset"]
            ),
        )

    def read_in_step(self, table: StoredTable) -> DataFrame:
        """Read the players or cohorts table, raising if its source files differ from the fact table's."""
        if table.exists and self.fact.exists and table.notes != self.fact.notes:
            raise TableInFlux(
                f"{table.path} is out of step with {self.fact.path}; run publish_marts"
            )
        return table.read()


class Warehouse:
    """Marts as lazy query plans over the raw feeds, so that a report computes only the columns it uses."""

    def __init__(self, feeds: Feeds):
        self.feeds = feeds

    @cached_property
    def gameplay(self) -> DataFrame:
        """Staged gameplay events, including the level and product parameters."""
        date_bounds = get_reporting_range(self.feeds.spark)
        raw_events = self.feeds.opening_shards_of(date_range(*date_bounds)).read(
            GAME_EVENTS
        )
        return staging.stage_gameplay(raw_events, *date_bounds, details=True)

    @cached_property
    def ads(self) -> DataFrame:
        """Staged ad events."""
        return staging.stage_ads(self.feeds.read(AD_EVENTS))

    @cached_property
    def purchases(self) -> DataFrame:
        """Staged purchases."""
        return staging.stage_purchases(self.feeds.read(IAP_EVENTS))

    @cached_property
    def signals(self) -> DataFrame:
        """Additive measures, possibly with multiple rows per user and date."""
        return marts.signals(self.gameplay, self.ads, self.purchases)

    @cached_property
    def compact_signals(self) -> DataFrame:
        """Signals from the raw feeds, pre-aggregated to a few rows per user and date."""
        return marts.compact_signals(self.gameplay, self.ads, self.purchases)

    @cached_property
    def user_days(self) -> DataFrame:
        """The daily fact table, with unknown countries left as null."""
        return marts.user_days(self.signals)

    @cached_property
    def fact(self) -> DataFrame:
        """The daily fact table in its published schema."""
        return marts.to_fact_schema(self.user_days)

    @cached_property
    def players(self) -> DataFrame:
        """The player dimension."""
        return marts.players(self.signals, self.purchases)

    @cached_property
    def player_days(self) -> DataFrame:
        """The daily fact table with each player's cohort and day offset."""
        return marts.player_days(self.user_days)

    @cached_property
    def cohorts(self) -> DataFrame:
        """Exact-day retention per cohort."""
        return retention.build_retention_cohorts(self.player_days)

    @cached_property
    def horizon(self) -> Column:
        """The latest date with gameplay activity."""
        return marts.max_date_subquery(self.gameplay)

    @cached_property
    def attribution(self) -> DataFrame:
        """Each player's first-touch traffic source and latest attribution update."""
        return attribute_players(
            aggregate_touchpoints(self.gameplay), self.feeds.read(ATTRIBUTION_UPDATES)
        )

    @cached_property
    def refunded_payments(self) -> DataFrame:
        """Payments with a positive ``refund_usd``, based on the latest refund notices."""
        refund_cases = refunds.get_latest_cases(self.feeds.read(IAP_REFUNDS))
        return refunds.with_refunds(
            refunds.payments(self.purchases), refund_cases
        ).filter("refund_usd > 0")

    def user_days_with(
        self, gameplay: Measures | None = None, purchases: Measures | None = None
    ) -> DataFrame:
        """Return ``user_days`` with additional daily measures computed from the raw feeds."""
        return marts.user_days(
            marts.signals(self.gameplay, self.ads, self.purchases, gameplay, purchases)
        )

    def player_days_with(
        self, gameplay: Measures | None = None, purchases: Measures | None = None
    ) -> DataFrame:
        """Return ``player_days`` with additional daily measures computed from the raw feeds."""
        return marts.player_days(self.user_days_with(gameplay, purchases))

    def marts(self) -> dict[str, DataFrame]:
        """Return the three marts keyed by table name, in dependency order."""
        return {
            FACT: self.fact,
            PLAYERS_TABLE: self.players,
            COHORTS_TABLE: self.cohorts,
        }

    def for_countries(self) -> "Warehouse":
        """Return an equivalent warehouse optimized for reports that read player countries."""
        return _CountryWarehouse(self.feeds)

    def for_many_reads(self) -> "Warehouse":
        """Return an equivalent warehouse that materializes shared results for repeated reads."""
        return _SharedWarehouse(self.feeds)

    def for_traits(self, *attributes: str) -> "Warehouse":
        """Return a warehouse that scans gameplay once for both the marts and players' first-seen ``attributes``."""
        warehouse = copy(self.for_countries())
        warehouse.gameplay = materialize(
            marts.preaggregate_gameplay(self.gameplay, attributes)
        )
        return warehouse


class _CountryWarehouse(Warehouse):
    @cached_property
    def signals(self) -> DataFrame:
        return self.compact_signals.repartition(USER)


class _SharedWarehouse(_CountryWarehouse):
    @cached_property
    def user_days(self) -> DataFrame:
        return materialize(super().user_days)

    @cached_property
    def players(self) -> DataFrame:
        return materialize(
            marts.players(self.user_days.repartition(USER), self.purchases)
        )

    @cached_property
    def horizon(self) -> Column:
        return marts.max_date_subquery(self.user_days.filter("is_active_today"))


class StoredWarehouse(Warehouse):
    """Marts read from the tables written by a previous build."""

    def __init__(self, feeds: Feeds, tables: MartTables):
        super().__init__(feeds)
        self.tables = tables

    @cached_property
    def _stored_fact(self) -> DataFrame:
        return self.tables.fact.read()

    @cached_property
    def fact(self) -> DataFrame:
        return marts.to_fact_schema(self._stored_fact)

    @cached_property
    def signals(self) -> DataFrame:
        return marts.fact_to_signals(self._stored_fact)

    @cached_property
    def user_days(self) -> DataFrame:
        return marts.fact_to_user_days(self._stored_fact)

    @cached_property
    def players(self) -> DataFrame:
        return self.tables.read_in_step(self.tables.players)

    @cached_property
    def cohorts(self) -> DataFrame:
        return self.tables.read_in_step(self.tables.cohorts)

    @cached_property
    def horizon(self) -> Column:
        return marts.max_date_subquery(self.fact.filter("is_active_today"))

    def for_countries(self) -> Warehouse:
        return self

    def for_many_reads(self) -> Warehouse:
        return self


def open_warehouse(
    spark: SparkSession, data_dir: str, marts_dir: str | None = None
) -> Warehouse:
    """Open a warehouse over the raw feeds in ``data_dir``, using the stored marts in ``marts_dir`` if given."""
    feeds = Feeds(spark, data_dir)
    if marts_dir is None:
        return Warehouse(feeds)
    return StoredWarehouse(feeds, MartTables.at(spark, marts_dir, read_only=True))
