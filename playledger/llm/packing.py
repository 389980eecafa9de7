"""Best-fit decreasing packing of documents into training sequences of several allowed lengths.

A document is split into multiple pieces only if it exceeds the maximum length. Pieces are placed longest
first, each in the open sequence with the least remaining space that fits it, regardless of that sequence's
length. If none fits, a new sequence is opened at the length with the lowest cost per token. Finally, every
sequence is downsized to the cheapest length that holds its tokens.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    pmod,
    sort_array,
    struct,
    udf,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playledger.llm.documents import (
    as_columns,
    select_texts_with_id,
    map_batches,
    pieces,
)
from playledger.llm.tokenizer import Tokenizer
from playledger.sources.scratch import materialize

_PIECES_PER_SHARD = 4096
_SEQUENCE_BATCH_SIZE = 128

_PIECE_KEYS = ["doc_id", "text_hash", "token_start"]
_PIECES_SCHEMA = (
    "doc_id long, text_hash long, token_start long, n_tokens int, ids binary"
)
_SEQUENCE_COLUMNS = ["sequence_id", "capacity", "sequence_tokens"]
_PLACEMENTS_SCHEMA = (
    "doc_id long, text_hash long, token_start long, n_tokens int, "
    "sequence_id long, offset int, sequence_tokens int, capacity int"
)


def estimate_training_costs(
    lengths: Iterable[int], overhead: float = 256, model_width: int = 4096
) -> dict[int, float]:
    """Estimate the cost in tokens of one sequence of each length: fixed overhead, length and an attention term."""
    return {
        length: overhead + length + length**2 / (6 * model_width) for length in lengths
    }


@dataclass(frozen=True)
class PackingPlan:
    """The sequence index and offset of each piece, and the token count and capacity of each sequence."""

    sequences: list[int]
    offsets: list[int]
    filled: list[int]
    capacities: list[int]


def pack_best_fit(sizes: Sequence[int], costs: Mapping[int, float]) -> PackingPlan:
    """Pack pieces by best fit in the given order, breaking ties by earliest sequence and shortest length."""
    sequences, offsets, token_counts = [], [], []
    open_sequences: list[tuple[int, int]] = []
    remaining_tokens = sum(sizes)

    def feasible_lengths(num_tokens: int) -> list[int]:
        return sorted(length for length in costs if length >= num_tokens)

    for size in sizes:
        best_fit_idx = bisect_left(open_sequences, (size, 0))
        if best_fit_idx < len(open_sequences):
            free_space, sequence = open_sequences.pop(best_fit_idx)
        else:
            # Capacity beyond the remaining tokens adds cost but can never be used.
            free_space = min(
                feasible_lengths(size),
                key=lambda n: costs[n] / min(n, remaining_tokens),
            )
            sequence = len(token_counts)
            token_counts.append(0)
        sequences.append(sequence)
        offsets.append(token_counts[sequence])
        token_counts[sequence] += size
        remaining_tokens -= size
        if free_space > size:
            insort(open_sequences, (free_space - size, sequence))
    return PackingPlan(
        sequences,
        offsets,
        token_counts,
        [min(feasible_lengths(n), key=costs.get) for n in token_counts],
    )


def _token_id_dtype(tokenizer: Tokenizer) -> np.dtype:
    return np.min_scalar_type(tokenizer.greatest_id)


def _tokenize_documents(
    documents: DataFrame, tokenizer: Tokenizer, max_length: int
) -> DataFrame:
    """Tokenise documents and split them into pieces of at most ``max_length`` tokens.

    Token ``ids`` are stored as bytes, which Spark transfers far more cheaply than arrays.
    """
    id_dtype = _token_id_dtype(tokenizer)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encode = tokenizer.encoder()
        for chunk in pieces(batches):
            rows = []
            for doc_id, text, text_hash in zip(*chunk.to_pydict().values()):
                ids = np.array(encode(text), id_dtype)
                for start in range(0, len(ids), max_length):
                    piece = ids[start : start + max_length]
                    rows.append((doc_id, text_hash, start, len(piece), piece.tobytes()))
            yield as_columns(rows, _PIECES_SCHEMA)

    return map_batches(
        select_texts_with_id(documents).withColumn("text_hash", xxhash64("text")),
        tokenize,
        _PIECES_SCHEMA,
    )


def _shard_pieces(
    pieces_df: DataFrame, pieces_per_shard: int
) -> tuple[GroupedData, int]:
    """Return the deduplicated pieces grouped by shard, with one partition per shard, and the number of shards."""
    materialized = materialize(pieces_df)
    num_shards = max(
        1,
        math.ceil(
            materialized.select(*_PIECE_KEYS).distinct().count() / pieces_per_shard
        ),
    )
    sharded = materialized.withColumn(
        "shard", pmod(xxhash64(*_PIECE_KEYS), lit(num_shards)).cast("int")
    )
    # Deduplication and packing share a single shuffle.
    return (
        sharded.repartitionById(num_shards, "shard")
        .dropDuplicates(["shard", *_PIECE_KEYS])
        .groupBy("shard"),
        num_shards,
    )


def _pack_shard(
    shard: pd.DataFrame, num_shards: int, costs: Mapping[int, float]
) -> pd.DataFrame:
    ordered = shard.sort_values(
        ["n_tokens", *_PIECE_KEYS], ascending=[False, True, True, True]
    )
    plan = pack_best_fit(ordered["n_tokens"].tolist(), costs)
    return ordered.drop(columns="shard").assign(
        sequence_id=np.array(plan.sequences, np.int64) * num_shards + ordered["shard"],
        offset=plan.offsets,
        sequence_tokens=[plan.filled[sequence] for sequence in plan.sequences],
        capacity=[plan.capacities[sequence] for sequence in plan.sequences],
    )


def _make_sequence_builder(
    tokenizer: Tokenizer,
) -> Callable[[Iterable[bytes], int], np.ndarray]:
    """Return a function that concatenates the token ``ids`` of a sequence's ordered pieces and pads to capacity."""
    id_dtype = _token_id_dtype(tokenizer)
    end_of_text = tokenizer.end_of_text

    def concat_and_pad(buffers: Iterable[bytes], capacity: int) -> np.ndarray:
        ids = np.frombuffer(b"".join(buffers), id_dtype)
        padded = np.full(capacity, end_of_text, np.int32)
        padded[: len(ids)] = ids
        return padded

    return concat_and_pad


def pack_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    costs: Mapping[int, float],
    pieces_per_shard: int = _PIECES_PER_SHARD,
) -> DataFrame:
    """Compute a packing plan, given the cost of each allowed sequence length. Only token counts are shuffled.

    Returns one row per piece: the document's ``doc_id`` and ``text_hash``; the piece's ``token_start`` in the
    document and its ``n_tokens``; its ``sequence_id`` and ``offset`` in the sequence; and that sequence's
    ``sequence_tokens`` and ``capacity``. Pieces are hash-partitioned into shards of about ``pieces_per_shard``, which
    are packed independently, so the plan does not depend on input partitioning. Equal-sized pieces are ordered by id.

    Every document ends with the end-of-text token, which is the only token of a null or empty text. Rows
    with a null id are dropped, duplicate rows are packed once, and empty input returns an empty DataFrame.
    """
    shards, num_shards = _shard_pieces(
        _tokenize_documents(documents, tokenizer, max(costs)).drop("ids"),
        pieces_per_shard,
    )
    return shards.applyInPandas(
        lambda shard: _pack_shard(shard, num_shards, costs), _PLACEMENTS_SCHEMA
    )


def assemble_token_sequences(
    documents: DataFrame, placements: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Build token sequences by applying a plan from ``pack_documents`` to the same documents.

    Returns one row per ``sequence_id`` with its ``input_ids``, padded to capacity with end-of-text tokens, and the
    ``doc_ids`` and ``piece_lengths`` that a trainer needs to build the attention mask.
    """
    max_length = placements.agg(F.max("n_tokens")).first()[0] or 1
    concat_and_pad = _make_sequence_builder(tokenizer)
    pieces_df = (
        _tokenize_documents(documents, tokenizer, max_length)
        .drop("n_tokens")
        .dropDuplicates(_PIECE_KEYS)
    )
    sorted_pieces = sort_array(
        collect_list(struct("offset", *_PIECE_KEYS, "n_tokens", "ids"))
    ).alias("pieces")
    concat_and_pad_udf = udf(
        lambda ids, capacity: concat_and_pad(ids, capacity).tolist(), "array<int>"
    )
    # Repartition first: map-side aggregation would not reduce the token data, only add another sort and copy.
    packed = placements.join(pieces_df, _PIECE_KEYS).repartition("sequence_id")
    return (
        packed.groupBy(*_SEQUENCE_COLUMNS)
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            concat_and_pad_udf("pieces.ids", "capacity").alias("input_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.n_tokens").alias("piece_lengths"),
        )
    )


def build_sequences(
    documents: DataFrame, tokenizer: Tokenizer, costs: Mapping[int, float]
) -> DataFrame:
    """Plan and assemble sequences, returning the rows of ``pack_documents`` with an added ``input_ids`` column.

    The piece at ``offset`` 0 holds the padded ``input_ids`` of its whole sequence and the others hold null, so
    every token is stored once. Sequences never span shards, so the task that plans a sequence also assembles it:
    texts are tokenised once and tokens are shuffled once.
    """
    shards, num_shards = _shard_pieces(
        _tokenize_documents(documents, tokenizer, max(costs)), _PIECES_PER_SHARD
    )
    schema = StructType.fromDDL(f"{_PLACEMENTS_SCHEMA}, input_ids array<int>")
    concat_and_pad = _make_sequence_builder(tokenizer)
    arrow_schema = to_arrow_schema(schema)

    def build_shard_sequences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        packed = _pack_shard(
            pa.Table.from_batches(batches).to_pandas(), num_shards, costs
        )
        for _, batch in packed.groupby(
            packed["sequence_id"] // (num_shards * _SEQUENCE_BATCH_SIZE)
        ):
            buffers = batch.groupby("sequence_id")["ids"].agg(list)
            rows = zip(batch["sequence_id"], batch["offset"], batch["capacity"])
            tokens = [
                None if offset else concat_and_pad(buffers[seq_id], capacity)
                for seq_id, offset, capacity in rows
            ]
            yield pa.RecordBatch.from_pydict(
                {**batch, "input_ids": tokens}, arrow_schema
            )

    return shards.applyInArrow(build_shard_sequences, schema)
