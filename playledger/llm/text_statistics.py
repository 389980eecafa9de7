"""Language-agnostic, document-level text statistics used as features by the quality rules."""

import unicodedata
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from playledger.llm.documents import iter_chunk_slices
from playledger.llm.words import (
    CharacterTable,
    TextBatch,
    Words,
    count_hashes_per_text,
    mix64,
)

STATISTICS = (
    "words",
    "mean_word_length",
    "words_per_line",
    "upper_share",
    "digit_share",
    "stop_share",
    "exclamation_share",
    "symbol_share",
    "stutter_share",
    "repeated_word_share",
    "repeated_pair_share",
    "repeated_line_share",
)

# Longer texts naturally repeat more words, so count repeats within tumbling windows to avoid length bias.
_WINDOW_WORDS = 256

_CHAR_CLASSES = ("lower", "upper", "digit", "space", "stop", "exclamation", "symbol")
_CHAR_CLASS_BY_CATEGORY = {"L": "lower", "M": "lower", "N": "digit"}


def _classify_char(character: str) -> str:
    if character.isspace():
        return "space"
    if character.isupper():
        return "upper"
    if character in ".,;:。，":
        return "stop"
    if character in "!?¡¿！？":
        return "exclamation"
    return _CHAR_CLASS_BY_CATEGORY.get(unicodedata.category(character)[0], "symbol")


_CHAR_CLASS_TABLE = CharacterTable(
    lambda character: _CHAR_CLASSES.index(_classify_char(character)), np.uint8
)


def _count_chars_by_class(batch: TextBatch) -> dict[str, np.ndarray]:
    row_offsets = np.arange(len(batch.bounds) - 1) * len(_CHAR_CLASSES)
    counts = np.zeros(len(row_offsets) * len(_CHAR_CLASSES), np.int64)
    for start, code_points in batch.stretches():
        chars_per_text = np.diff(batch.bounds.clip(start, start + len(code_points)))
        counts += np.bincount(
            np.repeat(row_offsets, chars_per_text) + _CHAR_CLASS_TABLE[code_points],
            minlength=len(counts),
        )
    return dict(zip(_CHAR_CLASSES, counts.reshape(-1, len(_CHAR_CLASSES)).T))


def _count_lines(text: str) -> tuple[int, int]:
    lines = list(filter(None, text.split("\n")))
    return len(lines), len(set(lines))


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def measure(texts: Sequence[str]) -> dict[str, np.ndarray]:
    """Compute the ``STATISTICS`` for a chunk of texts. A share with a zero denominator is 0.

    ``stutter_share`` counts words identical to the previous word. A line is repeated if it occurred earlier in
    the text, and a word or bigram is repeated if it occurred earlier in its window.
    """
    words = Words.of(texts)
    text_indices = words.owners
    char_counts = _count_chars_by_class(words.batch)
    num_letters = char_counts["lower"] + char_counts["upper"]
    num_non_space = sum(char_counts.values()) - char_counts["space"]
    num_lines, num_distinct_lines = np.array([_count_lines(text) for text in texts]).T

    def count_per_text(indices: np.ndarray) -> np.ndarray:
        return np.bincount(indices, minlength=len(texts))

    def compute_repeat_ratio(
        hashes: np.ndarray, hash_text_indices: np.ndarray
    ) -> np.ndarray:
        total = count_per_text(hash_text_indices)
        return _safe_ratio(
            total - count_per_text(count_hashes_per_text(hashes, hash_text_indices)[0]),
            total,
        )

    bigram_starts = np.flatnonzero(text_indices[1:] == text_indices[:-1])
    left = words.hashes[bigram_starts]
    right = words.hashes[bigram_starts + 1]
    window_hashes = mix64(
        (
            (np.arange(len(text_indices)) - words.bounds[text_indices]) // _WINDOW_WORDS
        ).view(np.uint64)
    )
    return {
        "words": words.counts.astype(float),
        "mean_word_length": _safe_ratio(
            num_letters + char_counts["digit"], words.counts
        ),
        "words_per_line": _safe_ratio(words.counts, num_lines),
        "upper_share": _safe_ratio(char_counts["upper"], num_letters),
        **{
            f"{name}_share": _safe_ratio(char_counts[name], num_non_space)
            for name in ("digit", "stop", "exclamation", "symbol")
        },
        "stutter_share": _safe_ratio(
            count_per_text(text_indices[bigram_starts[left == right]]), words.counts
        ),
        "repeated_word_share": compute_repeat_ratio(
            words.hashes + window_hashes, text_indices
        ),
        "repeated_pair_share": compute_repeat_ratio(
            mix64(left) + right + window_hashes[bigram_starts],
            text_indices[bigram_starts],
        ),
        "repeated_line_share": _safe_ratio(num_lines - num_distinct_lines, num_lines),
    }


def _compute_statistics(texts: pa.Array) -> pa.Array:
    chunk_stats = (
        measure(texts[chunk_slice].to_pylist())
        for chunk_slice in iter_chunk_slices(texts)
    )
    return pa.concat_arrays(
        [
            pa.RecordBatch.from_pydict(columns).to_struct_array()
            for columns in chunk_stats
        ]
    )


def text_statistics(text: Column) -> Column:
    """Return a struct column of the ``STATISTICS`` for ``text``, which must not be null."""
    schema = ", ".join(f"{name} double" for name in STATISTICS)
    # Marked non-deterministic only to stop the optimizer from inlining the UDF call into every rule of a filter.
    return arrow_udf(_compute_statistics, schema).asNondeterministic()(text)
