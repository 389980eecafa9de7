"""File-based tables with atomic commits and crash recovery.

A plain overwrite deletes the old files before the new ones exist, and a plain append duplicates rows on
retry. Each write is therefore staged under ``_history/<table>``, where a single rename commits it together
with the job's progress metadata. The staged data is then published by moving it into the table. If a job
fails while publishing, the next job to open the table completes the remaining moves.

The table directory thus holds exactly one copy of the data, which any tool can read. As with Spark's
streaming checkpoints, this requires atomic renames and a single writer per table at a time.

A run deletes data that it both wrote and replaced, so streaming jobs do not accumulate old versions. Data
from earlier runs is never deleted here: it is retained in the history, see ``superseded_folders``.
"""

import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from playledger.sources.folders import Folder, literal_path

_COMMIT_PREFIX = "commit="
_COMMIT_FILE = "commit.json"
_PUBLISHED_FILE = "published.json"
# An unpartitioned table is treated as a single partition at the table root.
_UNPARTITIONED_KEY = ""


class TableInFlux(RuntimeError):
    """Raised when reading tables that a job has not finished writing."""


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(*(lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .limit(0)
    )


def collect_distinct_periods(df: DataFrame, column: str) -> list:
    """Return the sorted distinct days or weeks in a column. Their low cardinality makes them safe to collect."""
    return sorted(row[0] for row in df.select(column).dropna().distinct().collect())


@dataclass(frozen=True)
class StoredTable:
    """A handle to a file-based table, scoped to a single job run.

    ``partition_by`` is the partition column. Its directories are named ``<column>=<value>`` or, with
    ``bare_folders``, just ``<value>``. ``cluster_by`` lists the columns used to range-partition and sort
    rows, enabling data skipping with Parquet statistics. With a ``schema``, a table that was never written
    reads as empty instead of failing. A ``read_only`` table raises ``TableInFlux`` instead of
    recovering an unpublished commit.
    """

    spark: SparkSession
    path: str
    partition_by: str | None = None
    cluster_by: Sequence[str] = ()
    schema: str | None = None
    file_format: str = "parquet"
    bare_folders: bool = False
    read_only: bool = False
    # Partitions written entirely by this run, and this run's commits that hold no data from earlier runs.
    _own_parts: set[str] = field(
        default_factory=set, init=False, compare=False, repr=False
    )
    _own_commits: list[Folder] = field(
        default_factory=list, init=False, compare=False, repr=False
    )

    @property
    def version(self) -> int:
        """The latest commit version, or 0 if there are no commits."""
        latest = self._history.last_name(_COMMIT_PREFIX)
        return int(latest.removeprefix(_COMMIT_PREFIX)) if latest else 0

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return self.version > 0

    @property
    def notes(self) -> dict:
        """The progress metadata stored with the latest commit."""
        return self._current()["notes"]

    @property
    def partitions(self) -> set[str]:
        """The values of ``partition_by`` that have rows, as strings."""
        self._current()
        return {
            name.removeprefix(self._part(""))
            for name in Folder(self.spark, self.path).names(self._part(""))
        }

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the table, or only the given partitions. Evaluate the result before its files are replaced."""
        manifest = self._current()
        if partitions is None:
            return self._load(
                manifest,
                [_UNPARTITIONED_KEY] if Folder(self.spark, self.path).exists() else [],
            )
        return self._load(
            manifest,
            list(map(self._part, sorted(self.partitions & set(map(str, partitions))))),
        )

    def read_latest(self) -> DataFrame:
        """Read the rows written by the latest commit."""
        manifest = self._current()
        return self._load(manifest, list(manifest["moves"].values()))

    def replace(
        self, df: DataFrame, metadata: Mapping | None = None, arranged: bool = False
    ) -> None:
        """Overwrite all rows and metadata. Set ``arranged`` to skip repartitioning if ``df`` is well distributed."""
        staging_dir = self._stage(df, arranged)
        self._commit(
            staging_dir,
            df.schema,
            metadata or {},
            retired=[_UNPARTITIONED_KEY],
            moves={_UNPARTITIONED_KEY: _UNPARTITIONED_KEY},
        )

    def replace_partitions(
        self,
        df: DataFrame,
        metadata: Mapping | None = None,
        arranged: bool = False,
        cleared: Iterable = (),
    ) -> None:
        """Overwrite the partitions present in ``df`` or listed in ``cleared``, leaving the others unchanged."""
        staging_dir = self._stage(df, arranged)
        moves = self._staged_parts(staging_dir)
        retired = sorted({*moves.values(), *map(self._part, cleared)})
        self._commit(
            staging_dir, df.schema, {**self.notes, **(metadata or {})}, retired, moves
        )

    def append(
        self,
        df: DataFrame,
        metadata: Mapping | None = None,
        arranged: bool = False,
        compression: str | None = None,
    ) -> None:
        """Append rows and merge metadata. Uses the format's default codec unless ``compression`` is set."""
        staging_dir = self._stage(df, arranged, compression)
        table_dir = Folder(self.spark, self.path)
        moves = {}
        for source, target in self._staged_parts(staging_dir).items():
            if (table_dir / target).exists():
                files = (staging_dir / "rows" / source).names("part-")
                moves |= {
                    f"{source}/{name}".lstrip("/"): f"{target}/{name}".lstrip("/")
                    for name in files
                }
            else:
                moves[source] = target
        self._commit(
            staging_dir,
            df.schema,
            {**self.notes, **(metadata or {})},
            retired=[],
            moves=moves,
        )

    def compact(self, partitions: Iterable, most_appends: int = 8) -> None:
        """Compact any of the given partitions that contain files from more than ``most_appends`` writes."""

        def count_writes(partition: object) -> int:
            # Spark names its output files part-<task>-<write ID>.
            return len(
                {
                    name.split("-")[2]
                    for name in Folder(self.spark, self._path_of(partition)).names(
                        "part-"
                    )
                }
            )

        if fragmented := [
            partition
            for partition in partitions
            if count_writes(partition) > most_appends
        ]:
            self.replace_partitions(self.read(fragmented))

    def superseded_folders(self) -> list[str]:
        """List old commits and aborted writes. These are no longer read, so a retention policy can expire them."""
        latest = self._commit_folder(self.version).path
        return [
            path
            for name in self._history.names()
            if (path := f"{self._history.path}/{name}") != latest
        ]

    @property
    def _history(self) -> Folder:
        parent, _, name = self.path.rpartition("/")
        return Folder(self.spark, f"{parent}/_history/{name}")

    def _commit_folder(self, version: int) -> Folder:
        return self._history / f"{_COMMIT_PREFIX}{version:08d}"

    def _part(self, value: object) -> str:
        return str(value) if self.bare_folders else f"{self.partition_by}={value}"

    def _path_of(self, partition: object) -> str:
        return f"{self.path}/{self._part(partition)}"

    def _current(self) -> dict:
        """Return the latest commit's manifest, publishing the commit first if needed."""
        commit_dir = self._commit_folder(self.version)
        if not commit_dir.exists():
            return {"schema": None, "moves": {}, "notes": {}}
        manifest = commit_dir.read_json(_COMMIT_FILE)
        if not commit_dir.has(_PUBLISHED_FILE):
            if self.read_only:
                raise TableInFlux(
                    f"{self.path} is being changed; if its job has stopped, run it again"
                )
            self._publish(commit_dir, manifest)
        return manifest

    def _load(self, manifest: dict, relative_paths: Sequence[str]) -> DataFrame:
        if manifest["schema"] is not None:
            schema = StructType.fromJson(manifest["schema"])
        elif self.schema is not None:
            schema = StructType.fromDDL(self.schema)
        else:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        if not relative_paths:
            return create_empty_df(self.spark, schema)
        reader = (
            self.spark.read.format(self.file_format)
            .schema(schema)
            .option("basePath", self.path)
        )
        return reader.load(
            [literal_path(f"{self.path}/{path}") for path in relative_paths]
        ).select(*schema.names)

    def _laid_out(self, df: DataFrame, arranged: bool) -> DataFrame:
        if self.cluster_by:
            sort_columns = (
                [self.partition_by, *self.cluster_by]
                if self.partition_by
                else self.cluster_by
            )
            return (
                df if arranged else df.repartitionByRange(*sort_columns)
            ).sortWithinPartitions(*sort_columns)
        if self.partition_by and not arranged:
            # Unlike a repartition, a rebalance splits a skewed partition across several tasks.
            return df.hint("rebalance", self.partition_by)
        return df

    def _stage(
        self, df: DataFrame, arranged: bool, compression: str | None = None
    ) -> Folder:
        self._current()
        staging_dir = self._history / f"pending-{uuid.uuid4().hex}"
        writer = self._laid_out(df, arranged).write
        if compression:
            writer = writer.option("compression", compression)
        writer.save(
            f"{staging_dir.path}/rows",
            format=self.file_format,
            partitionBy=self.partition_by,
        )
        return staging_dir

    def _staged_parts(self, staging_dir: Folder) -> dict[str, str]:
        """Map each staged partition directory to its target name in the table."""
        if self.partition_by is None:
            return {_UNPARTITIONED_KEY: _UNPARTITIONED_KEY}
        return {
            name: self._part(name.partition("=")[2])
            for name in (staging_dir / "rows").names(f"{self.partition_by}=")
        }

    def _commit(
        self,
        staging_dir: Folder,
        schema: StructType,
        metadata: Mapping,
        retired: Sequence[str],
        moves: Mapping[str, str],
    ) -> None:
        manifest = {
            "schema": schema.toNullable().jsonValue(),
            "retired": retired,
            "moves": moves,
            "notes": dict(metadata),
        }
        commit_dir = self._commit_folder(self.version + 1)
        staging_dir.write_json(_COMMIT_FILE, manifest)
        staging_dir.rename_to(commit_dir)
        self._publish(commit_dir, manifest)
        self._own_parts.update(
            target for target in moves.values() if "part-" not in target
        )
        while self._own_commits:
            self._own_commits.pop().remove()
        if not commit_dir.has("inherited"):
            self._own_commits.append(commit_dir)

    def _publish(self, commit_dir: Folder, manifest: dict) -> None:
        """Move a commit's staged data into the table. Paths already moved are skipped, so it is safe to retry."""
        table_dir = Folder(self.spark, self.path)
        staged_data_dir = commit_dir / "rows"
        source_by_target = {
            target: source for source, target in manifest["moves"].items()
        }
        retired = set(manifest["retired"])
        for target in sorted(retired | source_by_target.keys()):
            if target in source_by_target and not staged_data_dir.has(
                source_by_target[target]
            ):
                continue
            if target in retired and table_dir.has(target):
                archive_subdir = (
                    "inherited"
                    if self._own_parts.isdisjoint({target, _UNPARTITIONED_KEY})
                    else "replaced"
                )
                (table_dir / target).rename_to(
                    commit_dir / f"{archive_subdir}/{target}"
                )
            if target in source_by_target:
                (staged_data_dir / source_by_target[target]).rename_to(
                    table_dir / target
                )
        commit_dir.write_json(_PUBLISHED_FILE, {})
