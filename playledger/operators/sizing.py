"""Repartitioning helpers that scale the partition count with the row count to bound memory per task.

By default, Spark never uses more partitions than ``spark.sql.shuffle.partitions`` and coalesces them by compressed
size, which is a poor predictor of the memory needed to sort or aggregate the rows.
"""

import math
from collections.abc import Mapping
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64, zeroifnull

ROWS_PER_TASK = 500_000
_BUCKETS_PER_PARTITION = 16


def _estimate_partition_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the partition count for ``row_count`` rows. To use idle cores, partitions can be up to 10x smaller."""
    full_partitions = row_count / ROWS_PER_TASK
    return max(
        1,
        math.ceil(full_partitions),
        min(math.ceil(10 * full_partitions), spark.sparkContext.defaultParallelism),
    )


def repartition_by_keys(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition about ``row_count`` rows by ``keys``. If they fit in one task, Spark picks the partition count."""
    if row_count <= ROWS_PER_TASK:
        return df.repartition(*keys)
    return df.repartition(_estimate_partition_count(df.sparkSession, row_count), *keys)


def is_skewed_key(df: DataFrame, row_count: int, *keys: Column | str) -> Column:
    """Return a predicate matching ``keys`` with more than ``ROWS_PER_TASK`` rows. False positives are possible.

    Rows are counted per hash bucket rather than per key, which keeps the shuffle small.
    """
    if row_count <= ROWS_PER_TASK:
        return lit(False)
    bucket = pmod(
        F.hash(*keys), lit(_BUCKETS_PER_PARTITION * row_count // ROWS_PER_TASK)
    )
    skewed_buckets = (
        df.groupBy(bucket).count().filter(col("count") > ROWS_PER_TASK).collect()
    )
    return (
        bucket.isin([row[0] for row in skewed_buckets])
        if skewed_buckets
        else lit(False)
    )


def repartition_by_period(
    df: DataFrame,
    period_column: str,
    row_counts: Mapping[int, int],
    *keys: Column | str,
) -> DataFrame:
    """Co-locate rows with the same ``period_column`` and ``keys``, adding their partition ID as ``_task``.

    ``row_counts`` gives the approximate rows per period. Large periods span several partitions and small ones
    share a partition, so the output can be written by period into few files without another shuffle.
    """
    spark = df.sparkSession
    periods = sorted(row_counts)
    sizes = [row_counts[period] for period in periods]
    num_partitions = _estimate_partition_count(spark, sum(sizes))
    ranges_table = pa.table(
        {period_column: periods, "_size": sizes, "_end": list(accumulate(sizes))}
    )
    period_ranges = spark.createDataFrame(
        ranges_table, f"{period_column} long, _size long, _end long"
    )
    position = col("_end") - 1 - pmod(xxhash64(*keys), "_size")
    partition_id = (
        zeroifnull(position * num_partitions / max(sum(sizes), 1))
        .cast("int")
        .alias("_task")
    )
    return (
        df.join(broadcast(period_ranges), period_column, "left")
        .select(*df.columns, partition_id)
        .repartitionById(num_partitions, "_task")
    )
