"""Deterministic, exact-size sampling by ID hash, independent of row order and partitioning."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    floor,
    greatest,
    lit,
    md5,
    row_number,
    substring,
)

from playledger.functions import ColumnOrName
from playledger.functions.hashing import salted_md5
from playledger.operators.ordering import sum_preceding
from playledger.vocabulary import USER

DEFAULT_SEED = 42
MIN_PAYER_QUOTA = 5

MAX_SINGLE_PARTITION_ROWS = 1_000_000

_PREFIX_DIGITS = 3


def sample_by_hash(players: DataFrame, size: int) -> DataFrame:
    """Return the first ``size`` players ordered by the MD5 of their ID. For large samples, use ``sample_by_count``."""
    if size > MAX_SINGLE_PARTITION_ROWS:
        raise ValueError(
            f"one task gathers this sample, so it cannot exceed {MAX_SINGLE_PARTITION_ROWS} players"
        )
    return players.orderBy(md5(USER), USER).limit(max(size, 0))


def stratified_sample(players: DataFrame, size: int = 50) -> DataFrame:
    """Sample about half from payers and half from all players, since a uniform sample would contain few payers.

    Both strata use the same hash order, so a payer can be in both and the sample can be smaller than ``size``.
    """
    payer_quota = max(size // 2, MIN_PAYER_QUOTA)
    players = players.select(USER, "is_payer")
    payer_sample = sample_by_hash(players.filter("is_payer"), payer_quota).withColumn(
        "as_payer", lit(True)
    )
    general_sample = sample_by_hash(players, size - payer_quota).withColumn(
        "as_payer", lit(False)
    )
    return (
        payer_sample.union(general_sample)
        .groupBy(USER, "is_payer")
        .agg(
            bool_or("as_payer").alias("in_payer_stratum"),
            bool_or(~col("as_payer")).alias("in_general_stratum"),
        )
    )


def _sample_by_seeded_hash(
    df: DataFrame, key: ColumnOrName, seed: int, size: Column
) -> DataFrame:
    """Return the first ``size`` rows by seeded hash, numbered in ``draw``. ``size`` may reference ``population``.

    Hashes are uniformly distributed, so their prefixes split the sort order into evenly sized buckets. Row
    counts per bucket identify which buckets contain the sample, and only those are shuffled and sorted.
    """
    # A non-nullable hash avoids an inferred null filter on the join, so both sides reuse the input's shuffle.
    hashed = df.withColumn("_hash", coalesce(salted_md5(seed, key), lit("")))
    hashed = hashed.withColumn("_slice", substring("_hash", 1, _PREFIX_DIGITS))
    selected_buckets = (
        hashed.groupBy("_slice")
        .count()
        .withColumn("_before", sum_preceding("count", Window.orderBy("_slice")))
        .withColumn("population", F.sum("count").over(Window.partitionBy()))
        .select("_slice", "_before", size.alias("_size"))
        .filter(col("_before") < col("_size"))
    )
    global_rank = col("_before") + row_number().over(
        Window.partitionBy("_slice").orderBy("_hash", key)
    )
    # Safe to broadcast: three hex digits give at most 4,096 buckets, regardless of input size.
    return (
        hashed.join(broadcast(selected_buckets), "_slice")
        .withColumn("draw", global_rank)
        .filter(col("draw") <= col("_size"))
        .select(*df.columns, "draw")
    )


def sample_by_count(
    df: DataFrame, key: ColumnOrName, count: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``count`` rows without replacement, or all rows if fewer. ``key`` must be a unique string."""
    return _sample_by_seeded_hash(df, key, seed, lit(count))


def sample_by_fraction(
    df: DataFrame, key: ColumnOrName, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``fraction`` of the rows, rounded down but at least one. ``key`` must be a unique string."""
    size = floor(lit(Decimal(str(fraction))) * col("population")).cast("long")
    return _sample_by_seeded_hash(df, key, seed, greatest(size, lit(1)))
