"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame operations.

Each input partition sorts its digests into a *run*. At every level of a binomial tree, runs whose ids
differ only in their last base-``fan_in`` digit are merged, keeping one entry per distinct text. All runs
are partitioned into the same digest ranges, so even the root merge is distributed, and a text never has
more than one entry per run, however many duplicates it has.
"""

import math
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    conv,
    count,
    flatten,
    floor,
    get,
    inline_outer,
    lit,
    lower,
    octet_length,
    sequence,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
    zeroifnull,
)

from playledger.llm.documents import (
    ascii_lower,
    select_texts_with_id,
    unique_column_name,
    text_or_empty,
)
from playledger.operators.screening import prefilter_by_key_hash
from playledger.sources.scratch import materialize

KeepStrategy = Literal["smallest", "largest"]


class DigestCollisionError(RuntimeError):
    """Raised when two different texts have the same digest, length and checksum."""


def _identity(text: Column) -> Column:
    """Build the deduplication key: a SHA-256 digest, plus a length and independent checksum to guard against collisions."""
    return struct(
        unhex(sha2(text, 256)).alias("digest"),
        octet_length(text).alias("size"),
        xxhash64(text).alias("check"),
    )


def _rank_key(doc_id: Column, keep: KeepStrategy) -> Column:
    """Map an id to a sort key that is smallest for the document to keep. Applying it twice restores the id."""
    return {"smallest": doc_id, "largest": bitwise_not(doc_id)}[keep]


def _build_leaf_runs(
    digests: DataFrame, keep: KeepStrategy, num_ranges: int
) -> DataFrame:
    """Return one row per run and digest range, with its sorted ``entries``."""
    entries = digests.groupBy("run", "identity").agg(
        F.min(_rank_key(col("doc_id"), keep)).alias("rank"), count("*").alias("copies")
    )
    leading_bits = conv(F.hex(substring("identity.digest", 1, 6)), 16, 10).cast("long")
    digest_range = floor(leading_bits / (1 << 48) * num_ranges).alias("range")
    sorted_entries = sort_array(collect_list(struct("identity", "rank", "copies")))
    return entries.groupBy("run", digest_range).agg(sorted_entries.alias("entries"))


def _merge_runs(runs: DataFrame, fan_in: int) -> DataFrame:
    """Merge each group of ``fan_in`` adjacent runs into one, combining duplicate entries."""
    # Spark sorts structs with a merge sort that takes advantage of presorted runs.
    sorted_entries = sort_array(flatten(collect_list("entries"))).alias("entries")
    merged = runs.groupBy(floor(col("run") / fan_in).alias("run"), "range").agg(
        sorted_entries
    )

    entries = col("entries")
    group_starts = col("heads")

    def is_group_start(position: Column) -> Column:
        return ~entries[position]["identity"].eqNullSafe(
            get(entries, position - 1)["identity"]
        )

    def merge_group(start: Column, group_index: Column) -> Column:
        end = coalesce(get(group_starts, group_index + 1), size(entries))
        group_size = aggregate(
            sequence(start, end - 1),
            lit(0).cast("long"),
            lambda acc, i: acc + entries[i]["copies"],
        )
        return entries[start].withField("copies", group_size)

    with_group_starts = merged.withColumn(
        "heads", F.filter(sequence(lit(0), size(entries) - 1), is_group_start)
    )
    return with_group_starts.select(
        "run", "range", transform(group_starts, merge_group).alias("entries")
    )


def _build_root_run(
    digests: DataFrame, keep: KeepStrategy, fan_in: int, entries_per_range: int
) -> DataFrame:
    """Merge all runs into one row per distinct text: its ``identity``, minimum ``rank`` and number of ``copies``."""
    row_count, max_run_id = digests.agg(count("*"), zeroifnull(F.max("run"))).first()
    runs = _merge_runs(
        _build_leaf_runs(digests, keep, math.ceil(row_count / entries_per_range)),
        fan_in,
    )
    while max_run_id := max_run_id // fan_in:
        runs = _merge_runs(runs, fan_in)
    return materialize(runs.select(inline_outer("entries")))


def _check_digest_collisions(duplicates: DataFrame, texts: DataFrame) -> None:
    """Compare each duplicate's lowercased text byte for byte with the retained document's, and raise on a mismatch."""
    members = duplicates.select("doc_id", "text_hash", "identity", "kept").distinct()
    candidates = prefilter_by_key_hash(texts, members, ["doc_id"]).withColumn(
        "text_hash", xxhash64("text")
    )
    lowercase_text = ascii_lower(col("text")).alias("text")
    matched = candidates.join(members, ["doc_id", "text_hash"])
    member_texts = materialize(
        matched.select("doc_id", "identity", "kept", lowercase_text)
    )
    retained = member_texts.filter("kept").select(
        "identity", col("text").alias("kept_text")
    )
    if (
        collision := member_texts.filter("NOT kept")
        .join(retained, "identity")
        .filter("text != kept_text")
        .select("doc_id")
        .head()
    ):
        raise DigestCollisionError(
            f"document {collision.doc_id} has the digests of a different text"
        )


def find_exact_duplicate_groups(
    documents: DataFrame,
    keep: KeepStrategy = "smallest",
    fan_in: int = 4,
    entries_per_range: int = 256,
    compare_texts: bool = True,
) -> DataFrame:
    """Group documents whose texts are identical after ASCII lowercasing.

    Returns each input row's ``doc_id``, the ``keep_id`` of its group, the ``group_size``, whether it is
    ``kept``, the ``text_sha256`` of the lowercased text and a ``text_hash`` of the original text.
    Each merge combines ``fan_in`` runs; 2 gives a standard binomial tree. Entries are merged only when their
    SHA-256, length and 64-bit checksum all match. With ``compare_texts``, duplicates are then reread, and
    ``DigestCollisionError`` is raised if any differs from its group's retained text.

    Null text is treated as empty, and long texts are hashed in full. Rows with a null id are dropped.
    Duplicate rows each count toward the group size and get the same result. Empty input returns no rows.
    """
    if fan_in < 2:
        raise ValueError("a merge needs at least two runs")
    texts = select_texts_with_id(documents)
    # Materialize so that each row's run id stays the same whichever executor rereads it.
    digests = materialize(
        texts.withColumn("lowered", ascii_lower(col("text"))).select(
            "doc_id",
            _identity(col("lowered")).alias("identity"),
            xxhash64("text").alias("text_hash"),
            spark_partition_id().alias("run"),
        )
    )
    # Both sides of the join are plain scans, which lets AQE split a skewed group across tasks.
    duplicate_entries = _build_root_run(
        digests, keep, fan_in, entries_per_range
    ).filter(col("copies") > 1)
    keep_id = coalesce(_rank_key(col("rank"), keep), "doc_id")
    group_columns = {
        "keep_id": keep_id,
        "group_size": coalesce("copies", lit(1)),
        "kept": keep_id == col("doc_id"),
    }
    groups = (
        digests.join(duplicate_entries, "identity", "left")
        .withColumns(group_columns)
        .drop("run", "rank", "copies")
    )
    if compare_texts:
        groups = materialize(groups)
        _check_digest_collisions(groups.filter(col("group_size") > 1), texts)
    return groups.select(
        "doc_id",
        *group_columns,
        lower(F.hex("identity.digest")).alias("text_sha256"),
        "text_hash",
    )


def drop_exact_duplicates(
    documents: DataFrame, keep: KeepStrategy = "smallest"
) -> DataFrame:
    """Return one unchanged row per group from ``find_exact_duplicate_groups``, even if that row is itself duplicated."""
    hash_column = unique_column_name(documents, "text_hash")
    retained_keys = (
        find_exact_duplicate_groups(documents, keep)
        .filter("kept")
        .select("doc_id", col("text_hash").alias(hash_column))
    )
    retained = documents.withColumn(hash_column, xxhash64(text_or_empty())).join(
        retained_keys, retained_keys.columns, "left_semi"
    )
    return retained.dropDuplicates(retained_keys.columns).select(documents["*"])
