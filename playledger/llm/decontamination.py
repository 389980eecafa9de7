"""Detect documents that leak benchmark items, either verbatim or paraphrased.

Each document passage is embedded in a latent semantic space and compared with the item passages by cosine
similarity. Short items are compared with short passages so unrelated words do not dilute the score.
Quotations are also found by exact lookup, so verbatim copies do not depend on similarity. Each candidate is
verified by the longest common subsequence (LCS) of its context and the item, with a lower threshold if the context
also contains the answer; a quotation always counts as a leak. Documents are scanned without a shuffle.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from playledger.llm.documents import (
    as_columns,
    select_texts_with_id,
    map_chunks,
    text_or_empty,
)
from playledger.llm.latent_space import (
    LatentSpace,
    PassageSplitter,
    Passages,
    fit_latent_space,
)
from playledger.llm.quotations import QuotationIndex
from playledger.llm.words import Words
from playledger.sources.scratch import materialize
from playledger.sources.tables import create_empty_df

_LEAKS_SCHEMA = "doc_id long, item_id long, overlap double, has_answer boolean, cosine double, start long, end long"
_COSINE_BATCH_SIZE = 1 << 20
_PASSAGE_BATCH_SIZE = 256
_MIN_PASSAGE_WORDS = 8


@dataclass(frozen=True)
class LeakSearchConfig:
    """Configuration for benchmark leak detection.

    Passages of ``passage_words`` words are embedded in ``rank`` dimensions, fitted on all passages in batches of
    ``fit_passages``. Those reaching ``min_cosine`` are candidates. An item's *overlap* is the fraction of its words
    in its LCS with the surrounding context. A leak requires at least ``min_overlap``, or
    ``min_overlap_with_answer`` if the answer is present. To prevent matches on stop words alone, the item's rarer
    words (at least half of its words) must also reach ``min_rare_overlap``. An item with no answer is treated as
    a completion task whose answer is its last ``closing_words`` words. The benchmark is processed in blocks of
    about ``block_chars`` characters to limit the data sent to each task.

    For shorter items, the passage length is halved until it does not exceed the item's, down to eight words. A
    verbatim copy of a whole item or of ``quoted_words`` consecutive words is a leak regardless of cosine or overlap.
    """

    passage_words: int = 32
    rank: int = 256
    fit_passages: int = 40_000
    min_cosine: float = 0.5
    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.4
    min_rare_overlap: float = 0.4
    closing_words: int = 4
    block_chars: int = 500_000
    quoted_words: int = 13

    def passage_words_for(self, item_words: int) -> int:
        """Return the passage length used to search for an item of ``item_words`` words."""
        length = self.passage_words
        while length > max(item_words, _MIN_PASSAGE_WORDS):
            length = max(length // 2, _MIN_PASSAGE_WORDS)
        return length


class SubsequenceMatcher:
    """Bit-parallel LCS matcher that takes one step per input element (Crochemore et al., 2001)."""

    def __init__(self, elements: Sequence[int]):
        self.length = len(elements)
        self._places: dict[int, int] = {}
        for position, element in enumerate(elements):
            self._places[element] = self._places.get(element, 0) | 1 << position

    def share_in(self, other: Sequence[int]) -> float:
        """Return the length of the LCS with ``other`` as a fraction of this sequence's length."""
        full_mask = unmatched = (1 << self.length) - 1
        for position_mask in filter(None, map(self._places.get, other)):
            matches = unmatched & position_mask
            unmatched = (unmatched + matches | unmatched - matches) & full_mask
        return (self.length - unmatched.bit_count()) / self.length


@dataclass(frozen=True)
class _BenchmarkItem:
    """A benchmark item, with its answer stored as the bytes of its word hashes."""

    item_id: int | None
    words: SubsequenceMatcher
    rare_words: SubsequenceMatcher
    answer: bytes


@dataclass(frozen=True)
class _ItemGroup:
    """Passage embeddings and their item indices, sorted by item, for items that share a passage length."""

    passage_words: int
    vectors: np.ndarray
    item_of_vector: np.ndarray


@dataclass(frozen=True)
class _BenchmarkIndex:
    """Search index for one block of benchmark items."""

    search: LeakSearchConfig
    space: LatentSpace
    items: list[_BenchmarkItem]
    groups: list[_ItemGroup]
    quotations: QuotationIndex

    def candidates(
        self, group: _ItemGroup, passages: Passages, quote_keys: np.ndarray
    ) -> Iterator[tuple]:
        """Yield ``(passage_idx, item_idx, best_cosine, is_quoted)`` for all similar or quoted pairs, with no limit.

        ``quote_keys`` holds the sorted quoted pairs, encoded as ``passage_idx * num_items + item_idx``.
        """
        num_items = len(self.items)
        batch_size = max(
            1, min(_PASSAGE_BATCH_SIZE, _COSINE_BATCH_SIZE // len(group.vectors))
        )
        vector_bounds = np.searchsorted(group.item_of_vector, np.arange(num_items + 1))
        for start in range(0, len(passages.owners), batch_size):
            cosines = (
                self.space.embed(passages, slice(start, start + batch_size))
                @ group.vectors.T
            )
            rows, columns = np.divmod(
                np.flatnonzero(cosines >= self.search.min_cosine), len(group.vectors)
            )
            sort_order = np.argsort(cosines[rows, columns])
            rows = rows[sort_order]
            columns = columns[sort_order]
            pairs = zip((rows + start).tolist(), group.item_of_vector[columns].tolist())
            best_cosines = dict(zip(pairs, cosines[rows, columns].tolist()))
            for key in quote_keys[
                slice(
                    *np.searchsorted(
                        quote_keys,
                        [start * num_items, (start + batch_size) * num_items],
                    )
                )
            ].tolist():
                passage_idx, item_idx = divmod(key, num_items)
                item_slice = slice(vector_bounds[item_idx], vector_bounds[item_idx + 1])
                best_cosines.pop((passage_idx, item_idx), None)
                yield passage_idx, item_idx, float(
                    cosines[passage_idx - start, item_slice].max()
                ), True
            yield from ((*pair, cosine, False) for pair, cosine in best_cosines.items())

    def leaks(self, chunk: pa.RecordBatch) -> Iterator[tuple]:
        """Yield the candidates in a chunk of documents that pass exact verification."""
        doc_ids = chunk["doc_id"].to_pylist()
        base_passages = self.space.cutter.cut(chunk["text"].to_pylist())
        positions, item_indices = self.quotations.find(base_passages.words)
        for group in self.groups:
            passages = Passages.of(
                base_passages.words, base_passages.terms, group.passage_words
            )
            in_group = np.isin(item_indices, group.item_of_vector)
            quote_keys = np.unique(
                passages.holding(positions[in_group]) * len(self.items)
                + item_indices[in_group]
            )
            yield from self._confirmed(
                doc_ids, passages, self.candidates(group, passages, quote_keys)
            )

    def _confirmed(
        self, doc_ids: list[int], passages: Passages, candidates: Iterator[tuple]
    ) -> Iterator[tuple]:
        search = self.search
        words = passages.words
        bounds = passages.words.bounds.tolist()
        for passage_idx, item_idx, cosine, is_quoted in candidates:
            item = self.items[item_idx]
            doc_idx = int(passages.owners[passage_idx])
            # Pad both sides: the passage may match any part of the item, and a paraphrase may be longer.
            word_start = bounds[doc_idx] + int(passages.first_words[passage_idx])
            padding = item.words.length * 5 // 4
            word_end = word_start + search.passage_words
            context = slice(
                max(word_start - padding, bounds[doc_idx]),
                min(word_end + padding, bounds[doc_idx + 1]),
            )
            terms = passages.terms[context].tolist()
            if (
                not is_quoted
                and item.rare_words.share_in(terms) < search.min_rare_overlap
            ):
                continue
            overlap = item.words.share_in(terms)
            has_answer = item.answer in words.hashes[context].tobytes()
            if is_quoted or overlap >= (
                search.min_overlap_with_answer if has_answer else search.min_overlap
            ):
                doc_offset = words.batch.bounds[doc_idx]
                start = words.starts[context][0] - doc_offset
                end = words.ends[context][-1] - doc_offset
                yield doc_ids[
                    doc_idx
                ], item.item_id, overlap, has_answer, cosine, start, end


def _build_index(
    texts: DataFrame, block: DataFrame, search: LeakSearchConfig
) -> _BenchmarkIndex:
    """Index a benchmark block using only its own vocabulary, since no other word can be in a common subsequence."""
    rows = block.collect()
    item_texts = [row.text for row in rows]
    splitter = PassageSplitter(
        pd.Index(np.unique(Words.of(item_texts).hashes)), search.passage_words
    )
    space = fit_latent_space(texts, block, splitter, search.rank, search.fit_passages)
    passages = splitter.cut(item_texts)

    items = []
    for row, item_slice in zip(
        rows, map(slice, passages.words.bounds, passages.words.bounds[1:])
    ):
        terms = passages.terms[item_slice]
        idf = space.idf[terms]
        rare_terms = (
            terms[idf >= min(np.median(idf), idf.max() / 2)] if len(terms) else terms
        )
        explicit_answer = Words.of([row.answer or ""]).hashes.tobytes()
        answer = (
            explicit_answer
            or passages.words.hashes[item_slice][-search.closing_words :].tobytes()
        )
        items.append(
            _BenchmarkItem(
                row.item_id,
                SubsequenceMatcher(terms.tolist()),
                SubsequenceMatcher(rare_terms.tolist()),
                answer,
            )
        )

    groups, word_counts = [], passages.words.counts
    passage_lengths = np.array(
        [search.passage_words_for(count) for count in word_counts.tolist()]
    )
    for length in np.unique(passage_lengths[word_counts > 0]).tolist():
        item_indices = np.flatnonzero((passage_lengths == length) & (word_counts > 0))
        group_passages = PassageSplitter(splitter.vocabulary, length).cut(
            [item_texts[idx] for idx in item_indices]
        )
        groups.append(
            _ItemGroup(
                length, space.embed(group_passages), item_indices[group_passages.owners]
            )
        )
    return _BenchmarkIndex(
        search,
        space,
        items,
        groups,
        QuotationIndex(passages.words, search.quoted_words),
    )


def _blocks(
    benchmark: DataFrame, answer_col: str | None, block_chars: int
) -> Iterator[DataFrame]:
    answer_expr = lit(None) if answer_col is None else col(answer_col)
    columns = col("item_id").cast("long"), text_or_empty(), answer_expr.cast("string")
    items = materialize(
        benchmark.select(*columns)
        .toDF("item_id", "text", "answer")
        .where("text != ''")
        .distinct()
    )
    num_blocks = math.ceil(
        (items.agg(F.sum(F.length("text"))).first()[0] or 0) / block_chars
    )
    blocks = (
        items.where(pmod(xxhash64(*items.columns), lit(num_blocks)) == idx)
        for idx in range(num_blocks)
    )
    return (block for block in blocks if not block.isEmpty())


def _scan_for_leaks(texts: DataFrame, index: _BenchmarkIndex) -> DataFrame:
    return materialize(
        map_chunks(
            texts,
            lambda chunk: as_columns(list(index.leaks(chunk)), _LEAKS_SCHEMA),
            _LEAKS_SCHEMA,
        )
    )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    answer_col: str | None = None,
    search: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return one row per document and leaked item of ``benchmark`` (``item_id``, ``text``).

    ``answer_col`` names the benchmark's optional answer column. Each row describes the best match:
    its ``overlap``, ``has_answer``, ``cosine``, and the ``start`` and exclusive ``end`` code point offsets of the
    span that contains it. Ties resolve to the last match.

    The full text is searched, ignoring case and punctuation. Documents and items with null text or no words
    never match. Documents with a null id are skipped, items with a null id are reported with a null ``item_id``,
    and duplicate rows count once. The result is empty if either input is empty. Verbatim copies of an item or of
    ``quoted_words`` consecutive words are always detected; paraphrases only if a passage reaches ``min_cosine``.
    """
    texts = select_texts_with_id(documents)
    matches = create_empty_df(documents.sparkSession, StructType.fromDDL(_LEAKS_SCHEMA))
    for block in _blocks(benchmark, answer_col, search.block_chars):
        matches = matches.union(
            _scan_for_leaks(texts, _build_index(texts, block, search))
        )
    best_match = F.max(struct(*matches.columns[2:])).alias("best")
    return (
        matches.groupBy("doc_id", "item_id")
        .agg(best_match)
        .select("doc_id", "item_id", "best.*")
    )


def contamination_report(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return a ``contaminated`` flag, leaked ``item_ids`` and maximum ``overlap`` for each non-null ``doc_id``."""
    item_ids = sort_array(collect_list("item_id")).alias("item_ids")
    leaks_by_doc = leaks.groupBy("doc_id").agg(
        item_ids, F.max("overlap").alias("overlap")
    )
    return (
        select_texts_with_id(documents)
        .select("doc_id")
        .distinct()
        .join(leaks_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            col("overlap").isNotNull().alias("contaminated"),
            coalesce("item_ids", array()).alias("item_ids"),
            coalesce("overlap", lit(0.0)).alias("overlap"),
        )
    )


def drop_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the rows whose id is not in ``leaks``, unchanged. Null ids were not searched and are also dropped."""
    docs_with_id = documents.where(col("doc_id").isNotNull())
    return docs_with_id.join(
        materialize(leaks.select("doc_id").distinct()), "doc_id", "left_anti"
    ).select(documents["*"])
