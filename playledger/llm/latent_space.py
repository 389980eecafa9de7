"""Latent semantic analysis of passages, using a distributed randomized SVD of their TF-IDF matrix.

The matrix A has one row per passage and is never collected to the driver. Starting from a random basis B, each
task computes A'(AB) for its partition and Spark sums the results; this power iteration converges to the leading
right singular vectors (Halko, Martinsson and Tropp, "Finding structure with randomness", 2011).

All passages are used, without sampling. To keep iterations cheap, each task first pre-aggregates the rows that
contain only common terms into a partial Gram matrix A'A, whose size is independent of the row count.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from playledger.llm.documents import map_batches, map_chunks
from playledger.llm.words import Words, sizes_to_offsets, expand_ranges
from playledger.sources.scratch import materialize

_OVERSAMPLING = 16
_POWER_ITERATIONS = 2
_PASSAGES_PER_TASK = 2_000_000
# Each task holds a matrix of pairwise sums for this many terms, which takes 128 MB.
_COMMON_TERMS = 4096
_TERM_BATCH_SIZE = 512
_MATRIX_SCHEMA = (
    "terms array<int>, scale double, term int, partners binary, sums binary"
)


@dataclass(frozen=True)
class Passages:
    """A batch of texts split into passages with 50% overlap.

    ``terms`` holds each word's 1-based vocabulary id; 0 is used for out-of-vocabulary words and padding.
    ``halves`` holds these ids in rows of half a passage. Passage ``i`` consists of row ``first_halves[i]``
    and the next, and starts at word offset ``first_words[i]`` of text ``owners[i]``.
    """

    words: Words
    terms: np.ndarray
    halves: np.ndarray
    first_halves: np.ndarray
    owners: np.ndarray
    first_words: np.ndarray

    @classmethod
    def of(cls, words: Words, terms: np.ndarray, passage_words: int) -> "Passages":
        """Split full texts into passages. Every text produces at least one, even if it has no words."""
        stride = passage_words // 2
        sizes = np.maximum(-(-words.counts // stride), 2)
        offsets = sizes_to_offsets(sizes)
        padded = np.zeros(offsets[-1] * stride, np.int32)
        padded[expand_ranges(offsets[:-1] * stride, words.counts)] = terms
        first_halves = expand_ranges(offsets[:-1], sizes - 1)
        text_indices = np.repeat(np.arange(len(sizes)), sizes - 1)
        first_words = (first_halves - offsets[text_indices]) * stride
        return cls(
            words,
            terms,
            padded.reshape(-1, stride),
            first_halves,
            text_indices,
            first_words,
        )

    def holding(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the last passage containing each of the given positions in ``terms``."""
        return (
            np.searchsorted(
                self.words.bounds[self.owners] + self.first_words,
                positions,
                side="right",
            )
            - 1
        )


@dataclass(frozen=True)
class PassageSplitter:
    """Splits texts into fixed-length passages of term ids, using a vocabulary of word hashes."""

    vocabulary: pd.Index
    passage_words: int

    @property
    def term_type(self) -> np.dtype:
        """The smallest integer dtype that can hold every term id."""
        return np.min_scalar_type(len(self.vocabulary))

    def cut(self, texts: Sequence[str]) -> Passages:
        """Tokenize texts, map the words to term ids and split them into passages."""
        words = Words.of(texts)
        return Passages.of(
            words, self.vocabulary.get_indexer(words.hashes) + 1, self.passage_words
        )


def _sum_term_vectors(vectors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum the term vectors for each row of term ids."""
    total = np.zeros((len(rows), vectors.shape[1]), vectors.dtype)
    for terms in rows.T:
        total += vectors.take(terms, axis=0)
    return total


@dataclass(frozen=True)
class LatentSpace:
    """A fitted LSA model, holding each term's passage-level IDF and IDF-weighted latent vector."""

    cutter: PassageSplitter
    idf: np.ndarray
    term_vectors: np.ndarray

    def embed(self, passages: Passages, part: slice = slice(None)) -> np.ndarray:
        """Embed passages as unit vectors for cosine similarity. A passage with no known words gets a zero vector."""
        starts = passages.first_halves[part]
        half_vectors = _sum_term_vectors(
            self.term_vectors, passages.halves[starts[0] : starts[-1] + 2]
        )
        vectors = (half_vectors[:-1] + half_vectors[1:])[starts - starts[0]]
        return (
            vectors
            / np.sqrt(np.einsum("ij,ij->i", vectors, vectors)).clip(min=1e-9)[:, None]
        )


def _encode_texts(texts: DataFrame, splitter: PassageSplitter) -> DataFrame:
    """Materialize each text's ``halves`` as bytes, so that fitting tokenizes each text only once."""

    def encode_chunk(chunk: pa.RecordBatch) -> dict:
        passages = splitter.cut(chunk["text"].to_pylist())
        starts = passages.first_halves[passages.first_words == 0]
        return {
            "halves": [
                halves.tobytes()
                for halves in np.split(
                    passages.halves.astype(splitter.term_type), starts[1:]
                )
            ]
        }

    return materialize(map_chunks(texts.select("text"), encode_chunk, "halves binary"))


def _iter_passage_batches(
    batches: Iterator[pa.RecordBatch], splitter: PassageSplitter, batch_size: int
) -> Iterator[np.ndarray]:
    """Yield the term ids of every passage in the encoded texts, up to ``batch_size`` passages at a time."""
    stride = splitter.passage_words // 2
    for batch in filter(len, batches):
        encoded_texts = batch["halves"].to_pylist()
        halves = np.frombuffer(b"".join(encoded_texts), splitter.term_type).reshape(
            -1, stride
        )
        last_halves = (
            np.cumsum(list(map(len, encoded_texts))) // (stride * halves.itemsize) - 1
        )
        first_halves = np.delete(np.arange(len(halves)), last_halves)
        for starts in np.split(
            first_halves, range(batch_size, len(first_halves), batch_size)
        ):
            yield np.hstack([halves[starts], halves[starts + 1]]).astype(np.int32)


def _count_passage_frequencies(
    encoded_texts: DataFrame, splitter: PassageSplitter, batch_size: int
) -> np.ndarray:
    """Count the passages containing each term. Index 0 holds the total number of passages."""
    num_terms = len(splitter.vocabulary) + 1

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        counts = np.zeros(num_terms, np.int64)
        for rows in _iter_passage_batches(batches, splitter, batch_size):
            rows.sort(axis=1)
            counts += np.bincount(
                rows[np.diff(rows, axis=1, prepend=np.int32(0)) > 0],
                minlength=num_terms,
            )
            counts[0] += len(rows)
        yield {"term": np.flatnonzero(counts), "passages": counts[counts > 0]}

    totals = (
        map_batches(encoded_texts, count_partition, "term int, passages long")
        .groupBy("term")
        .sum("passages")
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), num_terms)


def _squared_norms(columns: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each passage's TF-IDF vector. Each column is a passage with equal terms adjacent."""
    squared_idf = idf**2
    repeats = np.zeros(columns.shape[1], np.int32)
    total = squared_idf.take(columns[0])
    for previous_terms, terms in zip(columns, columns[1:]):
        # Square each term frequency incrementally: n**2 is the sum of the first n odd numbers.
        repeats = (repeats + 1) * (terms == previous_terms)
        total += (2 * repeats + 1) * squared_idf.take(terms)
    return total.clip(min=1e-9)


def _accumulate_pair_weights(
    sums: np.ndarray, columns: np.ndarray, weights: np.ndarray
) -> None:
    """Add each passage's weight to ``sums`` for every pair of its terms, using half the weight for self-pairs.

    Each column is a passage with term ids in descending order. Columns must be sorted by descending nonzero
    count, so that all zeros are skipped.
    """
    for position, count in enumerate(np.count_nonzero(columns, axis=1)):
        row_offsets = columns[position, :count].astype(np.int64) * len(sums)
        np.add.at(
            sums.ravel(), row_offsets + columns[position, :count], weights[:count] / 2
        )
        for other_terms in columns[:position, :count]:
            np.add.at(sums.ravel(), row_offsets + other_terms, weights[:count])


def _build_matrix_rows(
    encoded_texts: DataFrame,
    splitter: PassageSplitter,
    idf: np.ndarray,
    passages: float,
    batch_size: int,
) -> DataFrame:
    """Build the matrix rows for all passages, with a ``scale`` that gives each a squared norm of ``1 / passages``.

    Passages with only common terms are pre-aggregated into a triangular matrix T, where T + T' is their
    contribution to A'A before IDF weighting. Each sparse row of T has a ``term``, its co-occurring terms
    (``partners``) and their ``sums``. Other passages remain individual rows of ``terms``.
    """
    terms_by_frequency = np.append(0, 1 + np.argsort(idf[1:], kind="stable")).astype(
        np.int32
    )
    term_ranks = np.argsort(terms_by_frequency).astype(np.int32)
    num_common_terms = min(len(idf), _COMMON_TERMS)
    column_names = StructType.fromDDL(_MATRIX_SCHEMA).names

    def fill_missing_columns(num_rows: int, **columns: Sequence) -> dict:
        return {name: columns.get(name, [None] * num_rows) for name in column_names}

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        lower_triangle = np.zeros((num_common_terms, num_common_terms))
        for rows in _iter_passage_batches(batches, splitter, batch_size):
            rows = rows[np.argsort(-np.count_nonzero(rows, axis=1))]
            columns = np.ascontiguousarray(
                np.sort(term_ranks.take(rows), axis=1).T[::-1]
            )
            weights = 1 / (_squared_norms(columns, idf[terms_by_frequency]) * passages)
            has_rare_term = columns[0] >= num_common_terms
            _accumulate_pair_weights(
                lower_triangle,
                columns.compress(~has_rare_term, axis=1),
                weights[~has_rare_term],
            )
            if has_rare_term.any():
                terms = pa.FixedSizeListArray.from_arrays(
                    rows[has_rare_term].ravel(), rows.shape[1]
                )
                yield fill_missing_columns(
                    len(terms), terms=terms, scale=np.sqrt(weights[has_rare_term])
                )
        nonzero_rows = np.flatnonzero(lower_triangle.any(axis=1))
        for indices in np.split(
            nonzero_rows, range(_TERM_BATCH_SIZE, len(nonzero_rows), _TERM_BATCH_SIZE)
        ):
            paired_terms = [
                terms_by_frequency[np.flatnonzero(row)].tobytes()
                for row in lower_triangle[indices]
            ]
            sums = [
                row[row != 0].astype(np.float32).tobytes()
                for row in lower_triangle[indices]
            ]
            yield fill_missing_columns(
                len(indices),
                term=terms_by_frequency[indices],
                partners=paired_terms,
                sums=sums,
            )

    return map_batches(encoded_texts, aggregate_partition, _MATRIX_SCHEMA)


def _add_row_products(
    total: np.ndarray, batch: pa.RecordBatch, weighted_basis: np.ndarray
) -> None:
    rows = pc.list_flatten(batch["terms"]).to_numpy().reshape(len(batch), -1)
    projected = (
        _sum_term_vectors(weighted_basis, rows)
        * batch["scale"].to_numpy()[:, None] ** 2
    )
    passage_indices = np.nonzero(rows)[0]
    terms = rows[rows > 0].astype(np.int64)
    for dimension, values in enumerate(np.ascontiguousarray(projected.T)):
        total[:, dimension] += np.bincount(terms, values[passage_indices], len(total))


def _add_triangle_products(
    total: np.ndarray, batch: pa.RecordBatch, weighted_basis: np.ndarray
) -> None:
    terms = batch["term"].to_numpy()
    paired_terms = np.frombuffer(b"".join(batch["partners"].to_pylist()), np.int32)
    row_indices = np.repeat(
        np.arange(len(terms)),
        pc.binary_length(batch["partners"]).to_numpy() // paired_terms.itemsize,
    )
    is_present = np.bincount(paired_terms, minlength=len(total)) > 0
    block = np.zeros((len(terms), is_present.sum()), np.float32)
    block[row_indices, (np.cumsum(is_present) - 1)[paired_terms]] = np.frombuffer(
        b"".join(batch["sums"].to_pylist()), np.float32
    )
    np.add.at(total, terms, (block @ weighted_basis[is_present]).astype(total.dtype))
    total[is_present] += block.T @ weighted_basis[terms]


def _gram_product(matrix: DataFrame, idf: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Compute A'(AB), where A is the TF-IDF matrix represented by ``matrix`` and B is ``basis``."""
    weighted_basis = (basis * idf[:, None]).astype(np.float32)

    def multiply_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        total = np.zeros(weighted_basis.shape)
        for batch in batches:
            passage_rows = batch.filter(batch["terms"].is_valid())
            gram_rows = batch.filter(batch["terms"].is_null())
            if len(passage_rows):
                _add_row_products(total, passage_rows, weighted_basis)
            for offset in range(0, len(gram_rows), _TERM_BATCH_SIZE):
                _add_triangle_products(
                    total, gram_rows.slice(offset, _TERM_BATCH_SIZE), weighted_basis
                )
        nonzero_terms = np.flatnonzero(total.any(axis=1))
        yield {
            "term": nonzero_terms,
            "sums": pa.FixedSizeListArray.from_arrays(
                total[nonzero_terms].ravel(), total.shape[1]
            ),
        }

    partial_sums = map_batches(
        matrix, multiply_partition, "term int, sums array<double>"
    )
    sums = (
        partial_sums.groupBy("term")
        .agg(vector_to_array(Summarizer.sum(array_to_vector(col("sums")))))
        .toArrow()
    )
    product = np.zeros(basis.shape)
    product[sums[0].to_numpy()] = (
        pc.list_flatten(sums[1]).to_numpy().reshape(-1, basis.shape[1])
    )
    return product * idf[:, None]


def right_singular_vectors(matrix: DataFrame, idf: np.ndarray, rank: int) -> np.ndarray:
    """Return the top ``rank`` right singular vectors as columns.

    Each matrix row is ``scale`` times the TF-IDF vector of its ``terms``. Rows with null ``terms`` hold
    Gram matrix entries pre-aggregated from many passages.
    """
    product = np.random.default_rng(0).standard_normal(
        (len(idf), min(rank + _OVERSAMPLING, len(idf)))
    )
    for _ in range(_POWER_ITERATIONS + 1):
        basis = np.linalg.qr(product).Q
        product = _gram_product(matrix, idf, basis)
    return basis @ np.linalg.eigh(basis.T @ product).eigenvectors[:, ::-1][:, :rank]


def fit_latent_space(
    corpus: DataFrame,
    queries: DataFrame,
    splitter: PassageSplitter,
    rank: int,
    fit_passages: int,
) -> LatentSpace:
    """Fit a latent space for searching ``corpus`` for the texts in ``queries``.

    Frequencies and the SVD use every passage; ``fit_passages`` only sets the batch size within a task.
    Both datasets have the same total weight: the queries ensure that the space spans the search targets, and
    the corpus adds the directions in which ordinary text differs from them.
    """
    encoded = [_encode_texts(texts, splitter) for texts in (corpus, queries)]
    datasets = [
        (texts, _count_passage_frequencies(texts, splitter, fit_passages))
        for texts in encoded
    ]
    frequencies = sum(counts for _, counts in datasets)
    idf = np.log((frequencies[0] + 1) / frequencies.clip(min=1))
    idf[0] = 0
    # Coalesce partitions, since each task emits partial sums of about the same size regardless of its passage count.
    partition_counts = [
        1 + int(counts[0]) // _PASSAGES_PER_TASK for _, counts in datasets
    ]
    corpus_rows, query_rows = (
        _build_matrix_rows(
            texts.coalesce(num_partitions), splitter, idf, counts[0], fit_passages
        )
        for (texts, counts), num_partitions in zip(datasets, partition_counts)
    )
    matrix = materialize(corpus_rows.union(query_rows)).coalesce(max(partition_counts))
    term_vectors = right_singular_vectors(matrix, idf, rank) * idf[:, None]
    return LatentSpace(splitter, idf, np.ascontiguousarray(term_vectors, np.float32))
