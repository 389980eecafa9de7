"""Near-duplicate detection using ProbMinHash, LSH banding, exact verification and connected components.

Documents whose signatures match in a band share a bucket. Buckets with the same minimum document id, their
*hub*, form a *neighbourhood*. Candidate pairs are never materialised. Each neighbourhood is verified in *tiles* of
bounded size, and most fit into one. In larger neighbourhoods, every block of members is compared with one batch of
pivots, which resolves a group of near-duplicates of any size in a single pass. Further batches are only needed for
members that are still outside the largest class and cannot be pruned by a similarity upper bound. No candidates are
capped or skipped.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    first,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from playledger.llm.components import merge_components, with_component_root
from playledger.llm.documents import select_texts_with_id, map_chunks
from playledger.llm.probminhash import (
    ShingleSets,
    compute_band_keys,
    merge_similar_classes,
    compute_signatures,
)
from playledger.operators.screening import prefilter_by_key_hash
from playledger.sources.scratch import materialize

_PIVOT_GROWTH = 8
# Shorter texts count as this many shingles, which bounds the number of texts per tile.
_SIZE_FLOOR = 1024
_ROUNDING_TOLERANCE = 1e-9
# Sentinel for all shingles known to occur in multiple classes. Real shingle hashes are never negative.
_GRANTED = -1
_MEMBER_COLUMNS = ("hub", "doc_id", "size", "class_id")


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two texts are linked if the probability Jaccard similarity of their weighted shingles is at least ``threshold``.
    With the default bands, the LSH false negative rate is 1 in 17,000 at a similarity of exactly 0.8, and 1 in
    four million at 0.85. A tile holds two blocks of about ``block_shingles`` shingles each.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 6
    block_shingles: int = 1 << 17

    def shingled(self, texts: pa.Array) -> ShingleSets:
        """Return the weighted shingle sets for a chunk of texts."""
        return ShingleSets.of(texts.to_pylist(), self.shingle_words)


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each text's LSH buckets and a ``fingerprint`` shared by texts with identical weighted shingles."""

    def sketch_chunk(piece: pa.RecordBatch) -> dict:
        sets = similarity.shingled(piece["text"])
        keys = compute_band_keys(
            compute_signatures(sets, similarity.bands * similarity.band_slots),
            similarity.bands,
        )
        return {
            "doc_id": piece["doc_id"],
            "fingerprint": [
                xxhash.xxh3_128_digest(b"".join(arrays)) for arrays in sets.each()
            ],
            "size": np.maximum(np.diff(sets.bounds), _SIZE_FLOOR),
            "buckets": pa.FixedSizeListArray.from_arrays(
                keys.ravel(), similarity.bands
            ),
        }

    return materialize(
        map_chunks(
            texts,
            sketch_chunk,
            "doc_id long, fingerprint binary, size long, buckets array<long>",
        )
    )


def _build_neighbourhoods(unique_sketches: DataFrame) -> DataFrame:
    """Return the ``hub``, ``doc_id`` and ``size`` of each neighbourhood member, initialised as a singleton class."""
    entries = unique_sketches.select(
        "doc_id", "size", explode("buckets").alias("bucket")
    )
    id_ranges = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")
    )
    shared_buckets = materialize(id_ranges.where("hub != last").drop("last"))
    members = (
        entries.join(shared_buckets, "bucket")
        .select("hub", "doc_id", "size")
        .distinct()
    )
    return materialize(members.withColumn("class_id", col("doc_id")))


def _assign_blocks(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Hash-partition each neighbourhood with multiple classes into ``blocks``, assigning each member a ``block``.

    Members outside the largest class are also hashed into pivot batches (``lots``). Every cross-class pair includes
    at least one such member, so members of the largest class need no ``lot``.
    """
    class_sizes = members.groupBy("hub", "class_id").agg(F.sum("size").alias("size"))
    hub_stats = class_sizes.groupBy("hub").agg(
        F.max(struct("size", "class_id"))["class_id"].alias("majority"),
        ceil(F.sum("size") / similarity.block_shingles).alias("blocks"),
        ceil((F.sum("size") - F.max("size")) / similarity.block_shingles).alias("lots"),
    )
    block, batch = (
        pmod(xxhash64("doc_id"), count_col) for count_col in ("blocks", "lots")
    )
    joined = members.select(*_MEMBER_COLUMNS).join(
        materialize(hub_stats.where("lots > 0")), "hub"
    )
    return materialize(
        joined.withColumns(
            {"block": block, "lot": when(expr("class_id != majority"), batch)}
        )
    )


def _verify_candidate_links(
    members: DataFrame, texts: DataFrame, num_batches: int, similarity: SimilarityConfig
) -> DataFrame:
    """Return the links between classes found by comparing the first ``num_batches`` pivot batches with every block."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        classes = tile["class_id"].to_numpy()
        merged = merge_similar_classes(
            similarity.shingled(tile["text"]),
            classes,
            similarity.threshold - _ROUNDING_TOLERANCE,
        )
        classes, first_indices = np.unique(classes, return_index=True)
        return pa.table({"left": classes, "right": merged[first_indices]})

    def tile_id(batch: Column, block: Column) -> Column:
        return batch * col("blocks") + block

    def index_range(count: Column) -> Column:
        return sequence(lit(0), count - 1)

    member_tiles = transform(
        index_range(least("lots", lit(num_batches))),
        lambda batch: tile_id(batch, col("block")),
    )
    pivot_tiles = transform(
        index_range(col("blocks")), lambda block: tile_id(col("lot"), block)
    )
    tiles = when(
        col("lot") < num_batches, array_union(member_tiles, pivot_tiles)
    ).otherwise(member_tiles)
    # Materialise so that adaptive query execution can split the skewed join that copies a pivot's text to its tiles.
    assignments = materialize(
        members.select("hub", "doc_id", "class_id", explode(tiles).alias("tile"))
    )
    return (
        assignments.join(texts, "doc_id")
        .groupBy("hub", "tile")
        .applyInArrow(verify_tile, "left long, right long")
    )


def _compute_shingle_stats(similarity: SimilarityConfig, piece: pa.RecordBatch) -> dict:
    """Return each distinct shingle in a chunk with its ``lowest`` and ``highest`` class id and its ``claims``.

    ``claims`` lists the fraction of each pivot's weight that the shingle contributes. Shingles that already span
    multiple classes within the chunk are pre-aggregated per pivot under the ``_GRANTED`` sentinel, so frequent
    shingles add no ``claims`` of their own to the shuffle.
    """
    sets = similarity.shingled(piece["text"])
    pdf = piece.drop_columns("text").take(sets.owners).to_pandas()
    pdf["shingle"] = sets.shingles.view(np.int64)
    pdf["share"] = sets.weights / np.bincount(sets.owners, sets.weights)[sets.owners]
    class_ranges = pdf.groupby("shingle")["class_id"].agg(lowest="min", highest="max")

    pivots = pdf[pdf["is_pivot"]]
    is_cross_class = pivots["shingle"].map(
        class_ranges["lowest"] != class_ranges["highest"]
    )
    shares = (
        pivots.groupby([pivots["shingle"].mask(is_cross_class, _GRANTED), "doc_id"])[
            "share"
        ]
        .sum()
        .reset_index()
    )
    class_ranges = pd.concat(
        [pd.DataFrame({"lowest": 0, "highest": 1}, [_GRANTED]), class_ranges]
    )
    offsets = np.append(shares["shingle"].searchsorted(class_ranges.index), len(shares))
    entries = pa.StructArray.from_arrays(
        [shares["doc_id"].to_numpy(), shares["share"].to_numpy()], ["doc_id", "share"]
    )
    return {
        "shingle": class_ranges.index.to_numpy(),
        **class_ranges,
        "claims": pa.ListArray.from_arrays(offsets, entries),
    }


def _prune_unlinkable_pivots(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop candidate pivots that cannot be linked to another class.

    A text's similarity to any text of another class is at most the fraction of its weight in cross-class shingles.
    This bound prunes the many documents that only share a passage, without any pairwise comparison.
    """
    pivot_flags = members.groupBy("doc_id", "class_id").agg(
        (F.count("lot") > 0).alias("is_pivot")
    )
    schema = "shingle long, lowest long, highest long, claims array<struct<doc_id: long, share: double>>"
    stats = materialize(
        map_chunks(
            texts.join(pivot_flags, "doc_id"),
            partial(_compute_shingle_stats, similarity),
            schema,
        )
    )
    shingle_flags = stats.groupBy("shingle").agg(
        (F.min("lowest") != F.max("highest")).alias("crosses")
    )
    cross_class = stats.where(size("claims") > 0).join(
        materialize(shingle_flags.where("crosses")), "shingle"
    )
    shares = (
        cross_class.select(inline("claims"))
        .groupBy("doc_id")
        .agg(F.sum("share").alias("share"))
    )
    should_keep = col("lot").isNull() | (
        col("share") >= similarity.threshold - _ROUNDING_TOLERANCE
    )
    return materialize(members.join(shares, "doc_id", "left").where(should_keep))


def _build_component_forest(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build the connected component forest from all verified links within the neighbourhoods."""
    ids = members.select("doc_id").distinct()
    texts = materialize(
        prefilter_by_key_hash(texts, ids, ["doc_id"]).join(ids, "doc_id").distinct()
    )
    forest, num_batches = None, 1
    while True:
        assigned = _assign_blocks(members, similarity)
        forest = merge_components(
            forest, _verify_candidate_links(assigned, texts, num_batches, similarity)
        )
        # Drop the processed pivots, which have now been compared with their whole neighbourhood.
        pending = assigned.where(
            (col("lots") > num_batches)
            & (coalesce("lot", lit(num_batches)) >= num_batches)
        )
        if pending.isEmpty():
            return forest
        relabelled = materialize(
            with_component_root(pending, forest, "doc_id", "class_id")
        )
        members = _prune_unlinkable_pivots(
            _assign_blocks(relabelled, similarity), texts, similarity
        )
        num_batches *= _PIVOT_GROWTH


def _find_non_root_nodes(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``node`` and ``root`` for every document whose id is not the smallest in its class."""
    texts = select_texts_with_id(documents)
    sketches = _compute_sketches(texts, similarity)
    # Deduplicate texts with identical shingles before the search, keeping the smallest id as the representative.
    dedup_aggs = [
        F.min("doc_id").alias("doc_id"),
        *(first(name).alias(name) for name in ("size", "buckets")),
    ]
    unique_sketches = materialize(
        sketches.groupBy("fingerprint").agg(*dedup_aggs, F.max("doc_id").alias("last"))
    )
    forest = _build_component_forest(
        _build_neighbourhoods(unique_sketches), texts, similarity
    )

    duplicate_groups = unique_sketches.where("doc_id != last").select(
        "fingerprint", col("doc_id").alias("root")
    )
    duplicates = sketches.select("fingerprint", col("doc_id").alias("node")).join(
        with_component_root(duplicate_groups, forest, "root", "root"), "fingerprint"
    )
    combined = duplicates.where("node != root").drop("fingerprint").unionByName(forest)
    return combined.groupBy("node").agg(F.min("root").alias("root"))


def find_near_duplicate_classes(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document with its ``doc_id``, ``class_id`` and a ``kept`` flag for the class representative.

    A class is a connected component of linked documents. Its smallest id is both the class id and the representative.
    Texts of any length are shingled in full, ignoring case and punctuation. Texts shorter than a shingle only match
    texts with the same words, and texts without words only match identical texts; null is treated as empty.
    Rows with a null id are dropped, and duplicate rows count once. An id with multiple texts gets the
    smallest class id among them. Empty input returns an empty DataFrame.
    """
    ids = select_texts_with_id(documents).select("doc_id").distinct()
    classes = with_component_root(
        ids, _find_non_root_nodes(documents, similarity), "doc_id", "class_id"
    )
    return classes.withColumn("kept", col("doc_id") == col("class_id"))


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged row per class from ``find_near_duplicate_classes``, even if its id is duplicated."""
    duplicate_ids = _find_non_root_nodes(documents, similarity).select(
        col("node").alias("doc_id")
    )
    representatives = documents.where(col("doc_id").isNotNull()).join(
        duplicate_ids, "doc_id", "left_anti"
    )
    return representatives.dropDuplicates(["doc_id"]).select(documents["*"])
