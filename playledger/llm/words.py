"""Vectorised tokenisation of text batches into hashed words.

A word is a case-insensitive sequence of letters, digits and combining marks. Chinese and Japanese are written
without spaces, so each of their characters counts as a word.
"""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

_SEGMENT_CHARS = 1 << 18
_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 1 << 64)
# Unicode name prefixes of Chinese and Japanese characters, and a flag bit above the code point range to mark them.
_UNSPACED_SCRIPTS = ("CJK", "HIRAGANA", "KATAKANA")
_SINGLE_CHAR_WORD_FLAG = 1 << 21


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive ranges with the given sizes, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Expand ranges with the given starts and sizes into a flat array of indices."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


class CharacterTable:
    """A lookup table for a per-character function, extended lazily to the highest code point seen."""

    def __init__(self, char_fn: Callable[[str], int], dtype: type):
        self._value_of = char_fn
        self._values = np.zeros(0, dtype)

    def __getitem__(self, code_points: np.ndarray) -> np.ndarray:
        missing = range(len(self._values), int(code_points.max(initial=0)) + 1)
        if missing:
            new_values = np.fromiter(
                map(self._value_of, map(chr, missing)), self._values.dtype
            )
            self._values = np.concatenate([self._values, new_values])
        return self._values.take(code_points)


class TextBatch:
    """Concatenated texts, each terminated by a newline. Offsets are in code points."""

    def __init__(self, texts: Sequence[str]):
        self.joined = "\n".join([*texts, ""])
        self.bounds = sizes_to_offsets([len(text) + 1 for text in texts])

    def stretches(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the offset and code points of whitespace-terminated segments, to limit memory use on long texts."""
        start = 0
        while start < len(self.joined):
            end = self.joined.find(" ", start + _SEGMENT_CHARS) + 1 or len(self.joined)
            yield start, np.frombuffer(
                self.joined[start:end].encode("utf-32-le"), np.uint32
            )
            start = end

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1


def _casefold_code_point(character: str) -> int:
    if unicodedata.category(character)[0] not in "LNM":
        return 0
    return ord(character.casefold()[0]) + _SINGLE_CHAR_WORD_FLAG * unicodedata.name(
        character, ""
    ).startswith(_UNSPACED_SCRIPTS)


_CASEFOLD_TABLE = CharacterTable(_casefold_code_point, np.uint32)


def _hash_words(
    offset: int, code_points: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the polynomial hash, start offset and end offset of each word.

    Letters are weighted by position and summed, then the sum is divided by the first letter's weight.
    """
    letters = _CASEFOLD_TABLE[code_points]
    is_letter = letters != 0
    can_join = is_letter & (letters < _SINGLE_CHAR_WORD_FLAG)
    is_boundary = np.concatenate([[True], ~(can_join[:-1] & can_join[1:]), [True]])
    starts = np.flatnonzero(is_letter & is_boundary[:-1])
    ends = np.flatnonzero(is_letter & is_boundary[1:]) + 1
    powers, inverses = (
        np.full(len(letters), base, np.uint64).cumprod()
        for base in (_HASH_BASE, _INVERSE_HASH_BASE)
    )
    powers *= letters
    sums = np.diff(powers.cumsum(out=powers)[ends - 1], prepend=np.uint64(0))
    return mix64(sums * inverses[starts]), starts + offset, ends + offset


@dataclass(frozen=True)
class Words:
    """A tokenised batch. The words of text ``i`` are at ``bounds[i]:bounds[i + 1]`` in the other arrays."""

    batch: TextBatch
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Words":
        """Tokenise one or more texts."""
        batch = TextBatch(texts)
        hashed_segments = [_hash_words(*segment) for segment in batch.stretches()]
        hashes, starts, ends = map(np.concatenate, zip(*hashed_segments))
        return cls(batch, hashes, starts, ends, np.searchsorted(starts, batch.bounds))

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def count_hashes_per_text(
    hashes: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, value and count of each distinct hash per text, sorted by text index and value.

    Hashes are truncated to their upper 52 bits. This leaves room to pack the index of up to 4,096 texts into
    the same integer, so a single sort is enough.
    """
    keys, counts = np.unique(
        text_indices.astype(np.uint64) << 52 | hashes >> 12, return_counts=True
    )
    return (keys >> 52).astype(np.int64), keys & ((1 << 52) - 1), counts
