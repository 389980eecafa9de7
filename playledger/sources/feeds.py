"""Batch and streaming readers for the raw feeds."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, regexp_extract
from pyspark.sql.types import StructType

from playledger.functions.dates import parse_shard_date, format_shard_name
from playledger.sources.folders import Folder, literal_path
from playledger.sources.schemas import (
    AD_EVENTS,
    DELIVERED_FEEDS,
    GAME_EVENTS,
    IAP_EVENTS,
    LOAD_DATE,
    SCHEMAS,
)
from playledger.sources.tables import StoredTable, create_empty_df
from playledger.vocabulary import DAY

SHARD_PREFIX = "events_"
SHARD_FOLDER = "shard_folder"


@dataclass(frozen=True)
class Feeds:
    """Reader for the raw tables in ``data_dir``, each a Parquet file or directory named ``<name>.parquet``.

    A ``<name>`` directory written by the load jobs takes precedence. For gameplay, it contains one
    ``events_<shard>`` subdirectory per shard. ``loaded_before`` gives a point-in-time view of the feeds as of
    the start of that day. The filter methods return a copy whose filters are pushed down to the scan.
    """

    spark: SparkSession
    data_dir: str
    loaded_before: date | None = None
    days: Sequence[date] | None = None
    shard_days: Sequence[date] | None = None
    substitutes: Mapping[str, DataFrame] = field(default_factory=dict)

    def path(self, name: str) -> str:
        """Return a table's path, preferring the load jobs' output if it exists."""
        loaded_dir = Folder(self.spark, f"{self.data_dir}/{name}")
        return loaded_dir.path if loaded_dir.exists() else f"{loaded_dir.path}.parquet"

    def loaded_table(self, name: str) -> StoredTable:
        """Return a feed's load target: gameplay partitioned by shard, ads by load date, purchases unpartitioned."""
        partition_by = {GAME_EVENTS: SHARD_FOLDER, AD_EVENTS: LOAD_DATE}.get(name)
        path = f"{self.data_dir}/{name}"
        return StoredTable(
            self.spark,
            path,
            partition_by,
            schema=SCHEMAS[name],
            bare_folders=name == GAME_EVENTS,
        )

    def read(self, name: str, files: Sequence[str] | None = None) -> DataFrame:
        """Read a table with its fixed schema, optionally limited to the given ``files``."""
        df = (
            self.substitutes[name]
            if name in self.substitutes
            else self._open(name, files)
        )
        if self.loaded_before and name in DELIVERED_FEEDS:
            df = df.filter(col(LOAD_DATE) < self.loaded_before)
        if self.days is not None and name == GAME_EVENTS:
            df = df.filter(
                col("shard_suffix").isin([format_shard_name(day) for day in self.days])
            )
        if self.days is not None and name in (AD_EVENTS, IAP_EVENTS):
            df = df.filter(col(DAY).isin([day.isoformat() for day in self.days]))
        return df

    def reported_on(self, days: Iterable[date]) -> "Feeds":
        """Return a copy filtered to events with a reporting date in ``days``, regardless of load date."""
        return replace(self, days=list(days))

    def opening_shards_of(self, days: Iterable[date]) -> "Feeds":
        """Return a copy that scans only the gameplay shard directories for ``days``."""
        return replace(self, shard_days=list(days))

    def _open(self, name: str, files: Sequence[str] | None) -> DataFrame:
        root = Folder(self.spark, self.path(name))
        reader = self.spark.read.schema(SCHEMAS[name])
        is_sharded = root.path.endswith(f"/{GAME_EVENTS}")
        if files is None:
            files = self._shard_folders(root) if is_sharded else [root.path]
        elif root.exists():
            reader = reader.option("basePath", root.path)
        if not files:
            return create_empty_df(self.spark, StructType.fromDDL(SCHEMAS[name]))
        df = reader.parquet(*map(literal_path, files))
        return _with_shard_from_folder(df) if is_sharded else df

    def _shard_folders(self, root: Folder) -> list[str]:
        names = set(root.names(SHARD_PREFIX))
        for days in (self.days, self.shard_days):
            if days is not None:
                names &= {SHARD_PREFIX + format_shard_name(day) for day in days}
        return [f"{root.path}/{name}" for name in sorted(names)]


@dataclass(frozen=True)
class FeedStreams(Feeds):
    """Reader that loads the delivered ``<name>.parquet`` feeds as file streams. Lookup tables stay static."""

    files_per_batch: int | None = None

    def _open(self, name: str, files: Sequence[str] | None) -> DataFrame:
        if name not in DELIVERED_FEEDS:
            return super()._open(name, files)
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        feed_dir = Folder(self.spark, f"{self.data_dir}/{name}.parquet")
        # The file stream source rejects a single-file path but accepts a glob that matches it.
        return reader.parquet(
            feed_dir.path
            if feed_dir.exists()
            else f"{self.data_dir}/{{{name}.parquet}}"
        )


def _with_shard_from_folder(events: DataFrame) -> DataFrame:
    """Fill null ``shard_suffix`` and ``load_date`` from the directory name; directly exported shards lack both."""
    suffix = coalesce(
        "shard_suffix",
        regexp_extract("_metadata.file_path", f".*/{SHARD_PREFIX}([^/]*)/", 1),
    )
    load_date = coalesce(LOAD_DATE, parse_shard_date(suffix.substr(-8, 8)))
    return events.withColumns({"shard_suffix": suffix, LOAD_DATE: load_date})
