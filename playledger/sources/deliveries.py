"""Ingest delivered Parquet files into the stored raw tables."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import compress
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    input_file_name,
    lit,
)
from pyspark.sql.types import ArrayType, DataType, DateType, StructField, StructType

from playledger.sources.arrivals import Arrivals, DeliveryRefused
from playledger.sources.feeds import SHARD_FOLDER, SHARD_PREFIX, Feeds
from playledger.sources.folders import Folder, literal_path
from playledger.sources.schemas import GAME_EVENTS, LOAD_DATE, SCHEMAS
from playledger.sources.tables import StoredTable


def _column_signatures(schema: StructType) -> set[str]:
    return {f"{field.name} {field.dataType.simpleString()}" for field in schema}


def _create_reader(root: Folder) -> DataFrameReader:
    return (
        root.spark.read.option("basePath", root.path)
        if root.exists()
        else root.spark.read
    )


def _require_schema(root: Folder, files: Sequence[str], schema: StructType) -> None:
    """Raise unless the Parquet footer schemas, merged on the executors, match the feed's columns and types."""
    try:
        actual = _column_signatures(
            _create_reader(root)
            .parquet(*map(literal_path, files), mergeSchema=True)
            .schema
        )
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        raise DeliveryRefused(
            f"the files in {root.path} disagree on their column types"
        ) from error
    if actual != (expected := _column_signatures(schema)):
        raise DeliveryRefused(
            f"{root.path} lacks {sorted(expected - actual)} and adds {sorted(actual - expected)}"
        )


def _non_null_literal_sql(data_type: DataType) -> str:
    """Return a SQL expression for an arbitrary non-null value of ``data_type``."""
    if isinstance(data_type, StructType):
        return f"named_struct({', '.join(f'{field.name!r}, {_non_null_literal_sql(field.dataType)}' for field in data_type)})"
    if isinstance(data_type, ArrayType):
        return f"array({_non_null_literal_sql(data_type.elementType)})"
    return (
        "DATE '1970-01-01'"
        if isinstance(data_type, DateType)
        else f"CAST(1 AS {data_type.simpleString()})"
    )


def _require_columns(
    root: Folder, files: Sequence[str], all_null_fields: Sequence[StructField]
) -> None:
    """Raise if an all-null column is actually missing from a file. Spark applies defaults only to missing columns."""
    fields_with_defaults = [
        StructField(
            f.name,
            f.dataType,
            metadata={"EXISTS_DEFAULT": _non_null_literal_sql(f.dataType)},
        )
        for f in all_null_fields
    ]
    df = (
        _create_reader(root)
        .schema(StructType(fields_with_defaults))
        .parquet(*map(literal_path, files))
    )
    non_null_counts = df.agg(*map(count, df.columns)).first()
    if missing_columns := list(compress(df.columns, non_null_counts)):
        raise DeliveryRefused(f"a file in {root.path} lacks {missing_columns}")


def _validate_and_check_nonempty(arrivals: Arrivals, feed: str) -> bool:
    """Return whether the new files contain rows. Raise ``DeliveryRefused`` if any file fails validation."""
    source = replace(arrivals.source, loaded_before=None)
    files = arrivals.new_files(feed)
    if not files:
        return False
    root = Folder(source.spark, source.path(feed))
    df = source.read(feed, files)
    _require_schema(root, files, df.schema)
    partition_keys = [
        name for name in (LOAD_DATE, "shard_suffix") if name in df.columns
    ]
    file_stats = df.groupBy(input_file_name().alias("file")).agg(
        array(*(count(name) == 0 for name in df.columns)).alias("all_null"),
        count_if(expr(" OR ".join(f"{key} IS NULL" for key in partition_keys))).alias(
            "unplaced"
        ),
    )
    file_groups = (
        file_stats.groupBy("all_null")
        .agg(collect_list("file"), F.sum("unplaced"))
        .collect()
    )
    for all_null_mask, file_uris, null_key_count in file_groups:
        if null_key_count:
            raise DeliveryRefused(
                f"{null_key_count} rows in {root.path} have no {' or '.join(partition_keys)}"
            )
        if any(all_null_mask) and len(files) > 1:
            _require_columns(
                root,
                list(map(unquote, file_uris)),
                list(compress(df.schema, all_null_mask)),
            )
    return bool(file_groups)


def _conform_to_feed_schema(events: DataFrame, feed: str) -> DataFrame:
    schema = StructType.fromDDL(SCHEMAS[feed])
    return events.select(*schema.names).to(schema)


def append_new_files(table: StoredTable, source: Feeds, feed: str) -> bool:
    """Append the rows of newly delivered files to the table unchanged. Empty input writes nothing.

    The file manifest is committed together with the rows, so reruns are idempotent. New files for an
    existing load date are still appended. Files must not change after ingestion.
    """
    arrivals = Arrivals.since(table.notes, source, [feed])
    arrivals.refuse_changes(feed)
    if not _validate_and_check_nonempty(arrivals, feed):
        return False
    df = _conform_to_feed_schema(arrivals.feeds.read(feed), feed)
    if feed == GAME_EVENTS:
        # Late-arriving rows span a month of shards, so repartition to avoid one file per task and shard.
        table.append(
            df.withColumn(SHARD_FOLDER, concat(lit(SHARD_PREFIX), "shard_suffix")),
            arrivals.notes,
        )
    else:
        # Delivered files are already grouped by load date, so no shuffle is needed.
        table.append(df, arrivals.notes, arranged=True)
    return True


def replace_with_delivery(table: StoredTable, source: Feeds, feed: str) -> bool:
    """Overwrite the table with a full delivery, unless it is already ingested or empty (assumed faulty)."""
    arrivals = Arrivals.since({}, source, [feed])
    if (
        arrivals.notes == table.notes
        or not _validate_and_check_nonempty(arrivals, feed)
        or arrivals.feeds.read(feed).isEmpty()
    ):
        return False
    table.replace(
        _conform_to_feed_schema(arrivals.feeds.read(feed), feed), arrivals.notes
    )
    return True
