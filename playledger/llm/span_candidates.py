"""Candidate span generation for personal data (PII) detection.

Email addresses, IP addresses, card numbers and international phone numbers (``CERTAIN_KINDS``) are accepted once
they match and pass validation. The other patterns deliberately favour recall and leave the decision to the labelers.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

from playledger.llm.gazetteers import NON_NAME_WORDS, GIVEN_NAMES, TITLES

CERTAIN_KINDS = ("email", "ip", "card", "phone")

# (kind, start, exclusive end), with offsets in code points.
Span = tuple[str, int, int]

_EMAIL_LOCAL_CHARS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")

_CAPITALISED = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]++"
_CAPITALISED_RUN = re.compile(rf"{_CAPITALISED}(?:[ -]{_CAPITALISED})++")
_LINE_WITH_DIGIT = re.compile("[0-9].*")

# Patterns for the kinds that contain digits. If several match at the same position, the first takes precedence.
_NUMERIC_PATTERNS_BY_KIND = {
    "bank_account": r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
    "national_id": r"[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{9}",
    "birth_date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}",
    "local_phone": r"(?<![0-9] )(?:\([0-9]{2,5}\)|[0-9]{3,5})[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}(?! [0-9])",
    "account_number": r"[0-9]{6,20}",
    "address": rf"[0-9]{{1,5}}(?: {_CAPITALISED}){{2,4}}",
    "secret": r"(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{20,}+",
}
_NUMERIC_PATTERN = re.compile(
    r"(?<![\w-])(?:"
    + "|".join(
        f"(?P<{kind}>{pattern})" for kind, pattern in _NUMERIC_PATTERNS_BY_KIND.items()
    )
    + r")(?![\w-])"
)

KINDS = (*CERTAIN_KINDS, *_NUMERIC_PATTERNS_BY_KIND, "name")


def extract_digits(text: str) -> list[int]:
    """Return the ASCII digits in ``text`` as integers."""
    return list(map(int, _DIGIT.findall(text)))


def passes_luhn(digits: list[int]) -> bool:
    """Validate a card's Luhn checksum: with every second digit doubled, the digit sum must be a multiple of 10."""
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def _is_ip(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(len(octet) < 3 or len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card(text: str) -> bool:
    digits = extract_digits(text)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(text: str) -> bool:
    return 9 <= len(extract_digits(text)) <= 15


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans in linear time by scanning back from each "@". A single regex would rescan every long word."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        min_start = domain.start()
        if start < domain.start():
            yield "email", start, domain.end()
            min_start = domain.end()


def _find_lines_with_digits(text: str) -> list[tuple[int, int]]:
    """Return the offsets of lines with digits. Numeric patterns never span lines, and most prose lines have no digit."""
    return [
        (text.rfind("\n", 0, match.start()) + 1, match.end())
        for match in _LINE_WITH_DIGIT.finditer(text)
    ]


def _find_names(text: str) -> Iterator[Span]:
    """Yield short spans of capitalised words, starting at a given name if present and excluding any leading title."""
    for match in _CAPITALISED_RUN.finditer(text):
        words = match[0].lower().split(" ")
        name_start = next(
            (
                position
                for position, word in enumerate(words[:-1])
                if word in GIVEN_NAMES
            ),
            None,
        )
        if name_start is None:
            name_start = int(
                len(words) > 1
                and words[0] in TITLES
                or len(words) > 2
                and words[0] in NON_NAME_WORDS
            )
        if len(words) - name_start <= 4:
            yield "name", match.end() - len(" ".join(words[name_start:])), match.end()


def _drop_overlapping(
    existing_spans: list[Span], candidates: Iterator[Span]
) -> list[Span]:
    intervals = sorted(span[1:] for span in existing_spans)
    running_max_end = [0, *accumulate((end for _, end in intervals), max)]
    return [
        span
        for span in candidates
        if running_max_end[bisect_left(intervals, (span[2],))] <= span[1]
    ]


def find_candidate_spans(text: str) -> list[Span]:
    """Return the ``CERTAIN_KINDS`` spans, followed by other candidates that do not overlap an earlier span.

    Within each of the ``CERTAIN_KINDS``, matches are leftmost and non-overlapping.
    """
    spans = list(_find_emails(text))
    lines = _find_lines_with_digits(text)
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        matches = (match for line in lines for match in pattern.finditer(text, *line))
        spans += [(kind, *match.span()) for match in matches if is_valid(match[0])]
    numeric_matches = (
        match for line in lines for match in _NUMERIC_PATTERN.finditer(text, *line)
    )
    spans += _drop_overlapping(
        spans, ((match.lastgroup, *match.span()) for match in numeric_matches)
    )
    return spans + _drop_overlapping(spans, _find_names(text))
