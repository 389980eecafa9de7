"""Column expressions for parsing URLs and matching them against allow and block rules."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, struct, when

from playledger.llm.documents import ascii_lower

ALLOW = "allow"
BLOCK = "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first "://" and the next "/", "?" or "#"; empty if absent."""
    return ascii_lower(
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def extract_path(url: Column) -> Column:
    """Extract the path without the query or fragment; empty if the URL is null or has no "://"."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a ``path`` prefix on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


def match_longest_rule(host: Column, path: Column, rules: Iterable[UrlRule]) -> Column:
    """Return the longest matching rule as a (``rule``, ``verdict``) struct, or null. Block rules win ties."""
    matches = (
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(str(rule)).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK, str(rule))
        )
    )
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))
