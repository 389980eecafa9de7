"""Prefilter a large table by the join keys of a small one before shuffling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

_NUM_HASH_BUCKETS = 1 << 22


def prefilter_by_key_hash(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    num_buckets: int = _NUM_HASH_BUCKETS,
) -> DataFrame:
    """Keep rows whose keys may occur in ``lookup``. False positives are possible, so an exact join must follow.

    Only the distinct hash buckets are broadcast, so ``num_buckets`` bounds the broadcast however large ``lookup`` is.
    """
    bucket = pmod(xxhash64(*keys), lit(num_buckets))
    lookup_buckets = lookup.select(bucket.alias("_slot")).distinct()
    return df.join(broadcast(lookup_buckets), bucket == col("_slot"), "left_semi")
