"""Word n-gram matching between texts and a set of sources, using rolling hashes."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd

from playledger.llm.words import Words, sizes_to_offsets, expand_ranges

_HASH_BASE = 0xD1342543DE82EF95


def _iter_ngram_hashes(
    words: Words, max_length: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each length up to ``max_length`` with the n-gram hash at every position, ignoring text boundaries."""
    hashes = words.hashes
    for length in range(1, max_length + 1):
        yield length, hashes
        hashes = hashes[:-1] * _HASH_BASE + words.hashes[length:]


def _filter_within_text_bounds(
    words: Words, positions: np.ndarray, length: int
) -> np.ndarray:
    return positions[
        positions + length
        <= words.bounds[np.searchsorted(words.bounds, positions, side="right")]
    ]


@dataclass(frozen=True)
class _NgramPostings:
    """Postings for the distinct n-grams of one length. N-gram ``i`` occurs in ``sources[bounds[i]:bounds[i + 1]]``."""

    hashes: pd.Index
    bounds: np.ndarray
    sources: np.ndarray


class QuotationIndex:
    """An inverted index of source n-grams of ``ngram_size`` words. A shorter source is indexed as one n-gram."""

    def __init__(self, sources: Words, ngram_size: int):
        self._runs: dict[int, _NgramPostings] = {}
        source_indices = sources.owners
        lengths = np.minimum(sources.counts, ngram_size)[source_indices]
        for length, hashes in _iter_ngram_hashes(sources, int(lengths.max(initial=0))):
            positions = _filter_within_text_bounds(
                sources, np.flatnonzero(lengths == length), length
            )
            if len(positions):
                ngrams = pd.DataFrame(
                    {"run": hashes[positions], "source": source_indices[positions]}
                )
                ngrams = ngrams.drop_duplicates().sort_values("run")
                unique_hashes, counts = np.unique(ngrams["run"], return_counts=True)
                self._runs[length] = _NgramPostings(
                    pd.Index(unique_hashes),
                    sizes_to_offsets(counts),
                    ngrams["source"].to_numpy(),
                )

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position in ``words`` and the source index of every n-gram match."""
        positions = [np.zeros(0, np.int64)]
        source_indices = [np.zeros(0, np.int64)]
        for length, hashes in _iter_ngram_hashes(words, max(self._runs, default=0)):
            if postings := self._runs.get(length):
                ngram_ids = postings.hashes.get_indexer(hashes)
                match_starts = _filter_within_text_bounds(
                    words, np.flatnonzero(ngram_ids >= 0), length
                )
                starts = postings.bounds[ngram_ids[match_starts]]
                ends = postings.bounds[ngram_ids[match_starts] + 1]
                positions.append(np.repeat(match_starts, ends - starts))
                source_indices.append(
                    postings.sources[expand_ranges(starts, ends - starts)]
                )
        return np.concatenate(positions), np.concatenate(source_indices)
