"""Exact ranks, quantiles and lags that never send a whole table or group to one task.

A plain window sorts each of its partitions in a single task. Here the data is range-partitioned
into consecutive *slices* instead. Windows run within a slice, and a summary with one row per
slice provides each slice's row offset.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    floor,
    lag,
    lead,
    lit,
    min_by,
    rank,
    row_number,
    spark_partition_id,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from playledger.sources.scratch import materialize


def _materialize_slice_ids(partitioned: DataFrame) -> DataFrame:
    """Materialize slice IDs to keep them stable across reads, since range boundaries are sampled."""
    return materialize(partitioned.withColumn("_slice", spark_partition_id()))


def assign_range_slices(df: DataFrame, *order_cols: Column | str) -> DataFrame:
    """Add ``_slice``, the ID of a roughly equal-sized range partition along the sort order.

    Ties stay in the same slice. The partition count is explicit because Spark otherwise coalesces
    partitions by compressed size, which would recombine the highly compressible rows of a hot key.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _materialize_slice_ids(df.repartitionByRange(num_partitions, *order_cols))


def repartition_by_slice(sliced: DataFrame) -> DataFrame:
    """Put each materialized slice in its own partition for windowing. Hash collisions would cause skew."""
    return sliced.repartitionById(max(len(sliced.inputFiles()), 1), "_slice")


def sum_preceding(size_col: str, window: WindowSpec) -> Column:
    """Sum ``size_col`` over the preceding rows of an ordered window, excluding the current row."""
    return zeroifnull(
        F.sum(size_col).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )


def rank_descending(df: DataFrame, value_col: str, unique_key: str) -> DataFrame:
    """Add ``rank`` (1 plus the number of rows with a greater value) and ``population`` (the total row count).

    ``value_col`` must not contain nulls. Rows are also range-partitioned by ``unique_key``, so a
    heavily skewed value is spread across as many tasks as needed.
    """
    sliced = assign_range_slices(df, desc(value_col), unique_key)
    slice_stats = (
        sliced.groupBy("_slice", value_col)
        .count()
        .groupBy("_slice")
        .agg(
            F.sum("count").alias("size"),
            F.max(value_col).alias("_top"),
            F.min(value_col).alias("bottom"),
            min_by("count", value_col).alias("bottom_size"),
        )
    )
    offset_window = Window.orderBy("_slice")
    running_tie_count = F.sum("bottom_size").over(
        Window.partitionBy("bottom").orderBy("_slice")
    )
    continues_tie = lag("bottom").over(offset_window) == col("_top")
    offsets = slice_stats.withColumn("bottom_so_far", running_tie_count).select(
        "_slice",
        "_top",
        sum_preceding("size", offset_window).alias("_before"),
        when(continues_tie, lag("bottom_so_far").over(offset_window))
        .otherwise(0)
        .alias("_tied_before"),
        F.sum("size").over(Window.partitionBy()).alias("population"),
    )
    local_rank = rank().over(Window.partitionBy("_slice").orderBy(desc(value_col)))
    preceding_ties = when(col(value_col) == col("_top"), col("_tied_before")).otherwise(
        0
    )
    # The offsets are small enough to broadcast: one row per shuffle partition.
    return (
        repartition_by_slice(sliced)
        .join(broadcast(offsets), "_slice")
        .select(
            *df.columns,
            (col("_before") - preceding_ties + local_rank).alias("rank"),
            "population"
        )
    )


def percent_rank(rows_ahead: Column, population: Column) -> Column:
    """Return the fraction of other rows ranked strictly ahead, or 0 if there is only one row."""
    return coalesce(try_divide(rows_ahead, population - 1), lit(0.0))


def _build_sliced_histogram(
    df: DataFrame, value_col: str, order: Column, by: Sequence[str], sums: Sequence[str]
) -> DataFrame:
    """Build a sliced histogram per group, with each slice's row count (``_size``) and row offset (``_before``)."""
    aggregates = [
        count("*").alias("count"),
        *(F.sum(name).alias(name) for name in sums),
    ]
    histogram = (
        df.filter(col(value_col).isNotNull()).groupBy(*by, value_col).agg(*aggregates)
    )
    # A struct join key is null-safe on its fields, so the join below keeps null groups.
    counts = _materialize_slice_ids(
        histogram.repartitionByRange(*by, order)
    ).withColumn("_part", struct("_slice", *by))
    group_window = Window.partitionBy(*by)
    offsets = (
        counts.groupBy(*by, "_slice", "_part")
        .agg(F.sum("count").alias("_size"))
        .select(
            "_part",
            "_size",
            sum_preceding("_size", group_window.orderBy("_slice")).alias("_before"),
            F.sum("_size").over(group_window).alias("population"),
        )
    )
    return counts.join(offsets, "_part")


def _with_preceding_count(histogram: DataFrame, order: Column) -> DataFrame:
    slice_window = Window.partitionBy("_part").orderBy(order)
    return histogram.withColumn(
        "rows_ahead", col("_before") + sum_preceding("count", slice_window)
    )


def compute_cumulative_counts(
    df: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
    descending: bool = False,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Compute cumulative counts, with one row per group and distinct non-null value.

    Each row has the value's ``count``, the totals of the ``sums`` columns, the number of preceding
    rows in the group (``rows_ahead``) and the group size (``population``). Values are pre-aggregated
    before the shuffle, and null grouping keys form their own group.
    """
    order = desc(value_col) if descending else asc(value_col)
    counts = _with_preceding_count(
        _build_sliced_histogram(df, value_col, order, by, sums), order
    )
    return counts.select(*by, value_col, "count", *sums, "rows_ahead", "population")


def compute_exact_quantiles(
    df: DataFrame,
    value_col: str,
    quantiles: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles of the non-null values, one column per named quantile.

    Spark's ``percentile`` gives the same results, but holds a group's distinct values in one task.
    Here only the slices that contain a target position are sorted. Positions are computed as
    decimals, so money and integers are interpolated without floating-point error.
    """
    positions = {
        name: lit(Decimal(str(q))) * (col("population") - 1)
        for name, q in quantiles.items()
    }
    slice_filters = (
        col("_before").between(floor(pos) - col("_size") + 1, ceil(pos))
        for pos in positions.values()
    )
    target_slices = _build_sliced_histogram(
        df, value_col, asc(value_col), by, sums=()
    ).filter(reduce(or_, slice_filters))

    def value_at(position: Column) -> Column:
        return F.max(when(col("rows_ahead") <= position, col(value_col)))

    def interpolate(position: Column) -> Column:
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + F.max(position % 1) * (upper - lower)

    aggregates = (
        interpolate(position).alias(name) for name, position in positions.items()
    )
    return (
        _with_preceding_count(target_slices, asc(value_col))
        .groupBy(*by)
        .agg(*aggregates)
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct with the ``order_cols`` of the preceding row for the same key, or null.

    Rows must be unique on ``order_cols`` within each key. Most lags are resolved within a slice.
    Only a key's first and last row in each slice are reshuffled, to resolve lags across slice boundaries.
    """
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_cols)
    key_window = Window.partitionBy(*keys).orderBy(*order_cols)
    previous_row = lag(struct(*order_cols))

    neighbours = {
        "previous": previous_row.over(slice_window),
        "_next": lead("_slice").over(slice_window),
    }
    lagged = repartition_by_slice(
        assign_range_slices(df, *keys, *order_cols)
    ).withColumns(neighbours)
    is_boundary = col("previous").isNull() | col("_next").isNull()
    boundaries = lagged.filter(is_boundary).withColumn(
        "previous", coalesce("previous", previous_row.over(key_window))
    )
    return (
        lagged.filter(~is_boundary)
        .unionByName(boundaries)
        .select(*df.columns, "previous")
    )


def top_k(
    df: DataFrame, measure: str, tiebreaker: str, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows by ``measure``. With ``by``, return ``k`` per group and add ``position``.

    In both cases each task keeps only its local top rows before the shuffle.
    """
    order = [desc(measure), tiebreaker]
    if not by:
        return df.orderBy(*order).limit(k)
    position = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("position", position).filter(col("position") <= k)


def group_total(measure: str, by: Sequence[str] = ()) -> Column:
    """Sum a measure over its group with a window. Intended for small, already aggregated inputs."""
    return F.sum(measure).over(Window.partitionBy(*by))
