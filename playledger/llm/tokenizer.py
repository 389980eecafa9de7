"""A published byte-level BPE vocabulary, read once and sent along with the tasks."""

import base64
import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import tiktoken

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# The pre-tokenization pattern that belongs to the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SEGMENT_CHARS = 8192


@dataclass(frozen=True)
class Tokenizer:
    """The contents of a rank file, with one Base64 token and its id per line."""

    rank_file: bytes
    split_pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str | None = None) -> "Tokenizer":
        """Read a rank file, by default ``DEFAULT_VOCABULARY`` in the folder that ``TOKENIZER_DIR`` names."""
        return cls(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
            ).read_bytes()
        )

    @property
    def end_of_text(self) -> int:
        """The first id after the vocabulary."""
        return len(self.rank_file.splitlines())

    @property
    def greatest_id(self) -> int:
        """The greatest id that encoding can give, even if the rank file has gaps."""
        return max([self.end_of_text, *map(int, self.rank_file.split()[1::2])])

    def encoding(self) -> tiktoken.Encoding:
        """The vocabulary, without special tokens, ready to encode and decode."""
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self.rank_file.splitlines())
        }
        return tiktoken.Encoding(
            "ranks",
            pat_str=self.split_pattern,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def encoder(self) -> Callable[[str], list[int]]:
        """A function from a text to its ids, followed by ``end_of_text``.

        Merging takes quadratic time in the length of an unbroken run, so texts are encoded in stretches.
        These end before a space, where a token ends anyway, unless a stretch has no space at all.
        """
        encoding = self.encoding()
        end_of_text = self.end_of_text

        def encode(text: str) -> list[int]:
            ids, start = [], 0
            while start < len(text):
                end = start + _SEGMENT_CHARS
                if end < len(text) and (space := text.rfind(" ", start, end)) > start:
                    end = space
                ids += encoding.encode_ordinary(text[start:end])
                start = end
            ids.append(end_of_text)
            return ids

        return encode
