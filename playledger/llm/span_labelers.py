"""Lightweight weak supervision labeling functions for candidate PII spans.

Each labeler votes positive (1), votes negative (-1) or abstains (0). Individual labelers may be noisy: their
accuracies are estimated from their agreement with each other.
"""

import re
from dataclasses import dataclass

from playledger.llm import gazetteers
from playledger.llm.span_candidates import Span, extract_digits, passes_luhn

_WORD = re.compile(r"[^\W_]+")
_CONTEXT_CHARS = 40
_CONTEXT_WORDS = 3

# The typical format of each kind.
_USUAL_FORMATS = {
    "email": re.compile(r"[\w.+-]+@[\w.-]+\.[A-Za-z]{2,}"),
    "ip": re.compile(r"[0-9]{2,3}(\.[0-9]{1,3}){3}"),
    "card": re.compile(r"[2-6][0-9]{3}([ -]?[0-9]{4}){3}"),
    "phone": re.compile(r"\+[0-9]{1,3}[ -].*"),
    "national_id": re.compile(r"[0-9]{3}-[0-9]{2}-[0-9]{4}"),
    "local_phone": re.compile(r"(\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}"),
    "secret": re.compile(r"(?=.*[a-z])(?=.*[A-Z])(?=(\D*+\d){3})[A-Za-z0-9]{32,}"),
}

# Matches a repeated word, a single repeated digit, or a common dummy value.
_PLACEHOLDER = re.compile(
    r"^(\w+) \1\b|^\W*+([0-9])(\2|\W)*+$|^123\W?45\W?678|xxxx|your[_-]", re.IGNORECASE
)

_SHAPES = (
    (re.compile("[A-ZÀ-Þ]+"), "X"),
    (re.compile("[a-zß-ÿ]+"), "x"),
    (re.compile("[0-9]+"), "9"),
)


@dataclass(frozen=True)
class Mention:
    """A candidate span's kind and text, with its lowercased words and context words."""

    kind: str
    text: str
    words: list[str]
    before: list[str]
    after: list[str]

    @classmethod
    def at(cls, document: str, span: Span) -> "Mention":
        """Build a mention from a span and its surrounding context in ``document``."""
        kind, start, end = span
        text = document[start:end]
        left_context = document[max(0, start - _CONTEXT_CHARS) : start]
        parts = text, left_context, document[end : end + _CONTEXT_CHARS]
        words, before, after = (_WORD.findall(part.lower()) for part in parts)
        return cls(kind, text, words, before[-_CONTEXT_WORDS:], after[:_CONTEXT_WORDS])

    def features(self) -> list[str]:
        """Return the span's features for the final classifier, excluding labeler votes."""
        shape = self.text
        for pattern, replacement in _SHAPES:
            shape = pattern.sub(replacement, shape)
        feature_names = [
            "any",
            f"shape={shape if len(shape) <= 12 else 'mixed'}",
            f"length={len(self.text).bit_length()}",
            *(f"word={word}" for word in self.words if word.isalpha()),
            *(
                f"before{distance}={word}"
                for distance, word in enumerate(reversed(self.before[-2:]))
            ),
            *(f"after={word}" for word in self.after[:1]),
        ]
        return [f"{self.kind}:{feature}" for feature in feature_names]


def usual_format(mention: Mention) -> int:
    """Vote positive if the span matches the typical format of its kind."""
    return int(
        mention.kind in _USUAL_FORMATS
        and bool(_USUAL_FORMATS[mention.kind].fullmatch(mention.text))
    )


def placeholder(mention: Mention) -> int:
    """Vote negative if the span matches a placeholder pattern."""
    return -bool(_PLACEHOLDER.search(mention.text))


def check_digits(mention: Mention) -> int:
    """Vote positive for a valid IBAN or Luhn checksum and negative for an invalid one."""
    if mention.kind == "bank_account":
        iban = mention.text.replace(" ", "")
        return (
            1
            if int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
            == 1
            else -1
        )
    if (
        mention.kind in ("card", "account_number")
        and len(digits := extract_digits(mention.text)) >= 13
    ):
        return 1 if passes_luhn(digits) else -1
    return 0


def known_opening(mention: Mention) -> int:
    """Vote positive if the span starts with a given name or access key prefix from the gazetteers."""
    if mention.kind == "secret":
        return int(mention.text.lower().startswith(gazetteers.KEY_PREFIXES))
    return int(mention.kind == "name" and mention.words[0] in gazetteers.GIVEN_NAMES)


def known_ending(mention: Mention) -> int:
    """Vote positive if the span contains a known street type or ends with a known family name or top-level domain."""
    if mention.kind == "address":
        return int(not gazetteers.STREET_WORDS.isdisjoint(mention.words))
    suffixes_by_kind = {
        "name": gazetteers.FAMILY_NAMES,
        "email": gazetteers.TOP_LEVEL_DOMAINS,
    }
    return int(mention.words[-1] in suffixes_by_kind.get(mention.kind, ()))


def common_word(mention: Mention) -> int:
    """Vote negative if a name or address contains a common word from the gazetteers."""
    return -(
        mention.kind in ("name", "address")
        and not gazetteers.NON_NAME_WORDS.isdisjoint(mention.words)
    )


def cue(mention: Mention) -> int:
    """Vote positive if the preceding context contains a cue word for the span's kind."""
    return int(not gazetteers.POSITIVE_CUES[mention.kind].isdisjoint(mention.before))


def counter_cue(mention: Mention) -> int:
    """Vote negative if the preceding context indicates a non-personal identifier."""
    return -(not gazetteers.NEGATIVE_CUES.isdisjoint(mention.before[-2:]))


LABELERS = (
    usual_format,
    placeholder,
    check_digits,
    known_opening,
    known_ending,
    common_word,
    cue,
    counter_cue,
)
