"""Weighted shingle sets, ProbMinHash signatures and exact probability Jaccard similarity.

See Ertl, "ProbMinHash: a class of locality-sensitive hash algorithms for the (probability) Jaccard
similarity", 2020, and Moulton and Jiang, "Maximally consistent sampling and the Jaccard index of
probability distributions", 2018.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import xxhash

from playledger.llm.words import (
    Words,
    sizes_to_offsets,
    count_hashes_per_text,
    mix64,
    expand_ranges,
)


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingles of each text in a chunk, sorted by text index (``owners``) and hash. No set is empty."""

    owners: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], width: int) -> "ShingleSets":
        """Build shingles of ``width`` words, each weighted by ``1 + log(count)``.

        Sublinear scaling prevents a frequently repeated line from dominating the rest of a text. A text with
        fewer than ``width`` words yields one shingle, and a text with no words is hashed verbatim as one shingle.
        """
        words = Words.of(texts)
        word_counts = words.counts
        starts = sizes_to_offsets(word_counts + width)
        padded = np.zeros(starts[-1], np.uint64)
        padded[expand_ranges(starts[:-1], word_counts)] = words.hashes
        for i in np.flatnonzero(word_counts == 0):
            padded[starts[i]] = xxhash.xxh3_64_intdigest(texts[i].encode())

        hashes = np.zeros(len(padded) - width + 1, np.uint64)
        for offset in range(width):
            hashes = mix64(hashes + padded[offset : offset + len(hashes)])
        sizes = np.maximum(word_counts - width + 1, 1)
        indices = np.arange(len(texts) + 1)
        text_idx, shingles, counts = count_hashes_per_text(
            hashes[expand_ranges(starts[:-1], sizes)], np.repeat(indices[:-1], sizes)
        )
        return cls(
            text_idx, shingles, 1 + np.log(counts), np.searchsorted(text_idx, indices)
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def each(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return a ``(shingles, weights)`` pair for each text."""
        slices = map(slice, self.bounds[:-1].tolist(), self.bounds[1:].tolist())
        return [
            (self.shingles[text_slice], self.weights[text_slice])
            for text_slice in slices
        ]


def compute_signatures(sets: ShingleSets, num_slots: int) -> np.ndarray:
    """Compute one ProbMinHash signature of ``num_slots`` shingles per set.

    Two signatures match in a slot with probability equal to their sets' probability Jaccard similarity.

    Every shingle seeds a Poisson process whose rate is its weight. Each arrival is assigned a random slot,
    and each slot keeps the shingle that arrives first. A process stops once its time passes the largest per-slot
    minimum in its set, since it can no longer update any slot. A set of n shingles therefore needs about
    n + num_slots * log(num_slots) arrivals instead of n * num_slots.
    """
    min_times = np.full(len(sets) * num_slots, np.inf)
    signatures = np.zeros(len(sets) * num_slots, np.uint64)
    active = np.arange(len(sets.shingles))
    last_times = np.zeros(len(sets.shingles))
    num_drawn = 0
    while len(active):
        # Short texts need hundreds of arrivals per shingle, so sample them in batches of increasing size.
        batch_size = 1 + num_drawn // 2
        shingles = sets.shingles[active]
        text_idx = sets.owners[active]
        bits = mix64(
            mix64(
                np.arange(num_drawn + 1, num_drawn + batch_size + 1, dtype=np.uint64)
            )[:, None]
            + shingles
        )
        uniforms = ((bits >> 32).view(np.int64) + 0.5) / (1 << 32)
        times = last_times - np.log(uniforms).cumsum(axis=0) / sets.weights[active]
        slots = text_idx * num_slots + ((bits & 0xFFFFFFFF) * num_slots >> 32).view(
            np.int64
        )

        np.minimum.at(min_times, slots.ravel(), times.ravel())
        min_idx = np.flatnonzero(times == min_times[slots])
        signatures[slots.ravel()[min_idx]] = shingles[min_idx % len(active)]

        still_active = np.flatnonzero(
            times[-1] < min_times.reshape(-1, num_slots).max(axis=1)[text_idx]
        )
        active = active[still_active]
        last_times = times[-1][still_active]
        num_drawn = num_drawn + batch_size
    return signatures.reshape(-1, num_slots)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into ``num_bands`` equal LSH bands, and hash each band together with its index."""
    keys = mix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for slot in np.moveaxis(signatures.reshape(len(signatures), num_bands, -1), 2, 0):
        keys = mix64(keys + slot)
    return keys.view(np.int64)


def probability_jaccard(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Compute the exact probability Jaccard similarity of two weighted sets.

    For weights x and y, this is the sum of ``1 / sum_j max(x_j / x_i, y_j / y_i)`` over the common elements i.
    With equal weights it reduces to the ordinary Jaccard similarity. Once the elements are sorted by x / y, the
    maximum is the y term up to i and the x term after it, so cumulative sums give every inner sum.
    """
    _, left_idx, right_idx = np.intersect1d(
        left[0], right[0], assume_unique=True, return_indices=True
    )
    x, y = left[1][left_idx], right[1][right_idx]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_suffix_sum = left[1].sum() - x.cumsum()
    y_prefix_sum = right[1].sum() - y.sum() + y.cumsum()
    return float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y)))


def merge_similar_classes(
    sets: ShingleSets, classes: np.ndarray, threshold: float
) -> np.ndarray:
    """Return each set's smallest class id after transitively merging classes linked by a similarity >= ``threshold``.

    Each set is compared with all later sets from other classes in one vectorised step. If the common shingles make
    up fractions s and t of two sets' weights, their similarity is at most 1 / (1 / s + 1 / t - 1). This upper bound
    limits the exact computation to little more than the pairs that actually merge two classes.
    """
    vocabulary, term_ids = np.unique(sets.shingles, return_inverse=True)
    classes = classes.copy()
    weighted_sets = sets.each()
    sizes = np.diff(sets.bounds)
    total_weights = np.bincount(sets.owners, sets.weights)
    query_weights = np.zeros(len(vocabulary))
    for i in range(len(sets)):
        candidates = i + np.flatnonzero(classes[i:] != classes[i])
        if not len(candidates):
            continue
        query_terms = term_ids[sets.bounds[i] : sets.bounds[i + 1]]
        positions = expand_ranges(sets.bounds[candidates], sizes[candidates])
        query_weights[query_terms] = weighted_sets[i][1]
        matched_weights = query_weights[term_ids[positions]]
        starts = sizes_to_offsets(sizes[candidates])[:-1]
        query_weights[query_terms] = 0
        s = np.add.reduceat(matched_weights, starts) / total_weights[i]
        t = (
            np.add.reduceat(sets.weights[positions] * (matched_weights > 0), starts)
            / total_weights[candidates]
        )
        for j in candidates[(s > 0) & (s * t >= threshold * (s + t - s * t))]:
            low, high = sorted((classes[i], classes[j]))
            if (
                low != high
                and probability_jaccard(weighted_sets[i], weighted_sets[j]) >= threshold
            ):
                classes[classes == high] = low
    return classes
