"""URL classification from rules and host link analysis, using only DataFrame operations.

Trust is personalised PageRank from the trusted seeds: good hosts tend to link to good hosts. Distrust is
personalised PageRank from the blocked seeds on the reversed graph: a host is penalised for linking to bad hosts,
but not for being linked from them (Gyöngyi et al., "Combating web spam with TrustRank", 2004; Krishnan and Raj,
"Web spam detection with anti-trust rank", 2006).

A host's distrust is split among all hosts that link to it, so each member of a large link farm receives little. The
minimum score check therefore also uses *exposure*: the probability that a random walk along a host's outlinks ends
on a blocked seed without visiting a trusted one. Exposure is independent of how many other hosts link to the same
targets.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    split,
    transform,
    when,
    xxhash64,
)

from playledger.llm.documents import ascii_lower
from playledger.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    extract_host,
    match_longest_rule,
    extract_path,
)
from playledger.sources.scratch import materialize

_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)
_STEPS_PER_CHECKPOINT = 4
_EXPOSURE = "exposure"
_ROUNDING_ERROR = 1e-15


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for score propagation and host blocking.

    Each iteration propagates a ``damping`` fraction of a host's score. Iteration stops when no score's relative
    increase exceeds ``tolerance`` and no verdict can still change, or when no absolute increase exceeds
    ``tolerance * min_distrust``. A host is blocked if its distrust exceeds ``block_share`` of its combined trust and
    distrust, and its distrust or exposure is at least ``min_distrust``, on a scale where each seed contributes a
    score of 1. To limit skew, a host's links are salted into groups of about ``links_per_task``.
    """

    damping: float = 0.85
    tolerance: float = 0.005
    block_share: float = 0.5
    min_distrust: float = 1e-4
    links_per_task: int = 100_000


def build_host_graph(pages: DataFrame) -> DataFrame:
    """Return one edge per ``source`` and ``target`` host, with the number of linking pages as its ``weight``."""
    targets = array_distinct(
        transform(regexp_extract_all("html", lit(_LINKED_HOST_PATTERN)), ascii_lower)
    )
    links = pages.select(
        extract_host(col("url")).alias("source"), explode(targets).alias("target")
    )
    return links.groupBy("source", "target").agg(count("*").alias("weight"))


def find_seed_hosts(
    pages: DataFrame,
    links: DataFrame,
    rules: Sequence[UrlRule],
    blocked_words: Sequence[str],
) -> DataFrame:
    """Return the crawled or linked hosts whose verdict (``seed``) is known before propagation.

    A host is blocked if its name, split on dots and hyphens, contains one of ``blocked_words``. Any other host
    gets the verdict of the longest rule that covers its whole site.
    """
    hosts = (
        pages.select(extract_host(col("url")).alias("host"))
        .union(links.select("target"))
        .distinct()
    )
    has_blocked_word = arrays_overlap(
        split("host", "[.-]"), lit(list(blocked_words)).cast("array<string>")
    )
    seed = when(has_blocked_word, BLOCK).otherwise(
        match_longest_rule(col("host"), lit("/"), rules)["verdict"]
    )
    return hosts.withColumn("seed", seed).dropna()


def _to_exposure_seeds(df: DataFrame) -> DataFrame:
    return df.filter(col("seed") == BLOCK).withColumn("seed", lit(_EXPOSURE))


def _build_transitions(
    links: DataFrame, seeds: DataFrame, links_per_task: int
) -> tuple[DataFrame, DataFrame]:
    """Return each host's salt bucket count (``lots``) and its transition weight (``share``) to each ``neighbour``.

    Forward and reversed edges share one table, where ``seed`` identifies the score type they propagate. Exposure is
    a third type. It uses the same edges as distrust, but normalises them by the linking host's total outlink weight.
    """
    valid_links = links.filter(
        "source != target AND source != '' AND target != '' AND weight > 0"
    )
    forward, backward = (
        valid_links.select(lit(seed), *endpoints, "weight").toDF(
            "seed", "host", "neighbour", "weight"
        )
        for seed, endpoints in (
            (ALLOW, ("source", "target")),
            (BLOCK, ("target", "source")),
        )
    )
    edges = materialize(forward.union(backward))
    num_salts = ceil(count("*") / links_per_task).alias("lots")
    host_stats = materialize(
        edges.groupBy("seed", "host").agg(F.sum("weight").alias("total"), num_salts)
    )
    salt = pmod(xxhash64("neighbour"), "lots")
    share = col("weight") / col("total")
    salted_edges = materialize(
        edges.join(host_stats, ["seed", "host"]).withColumn("lot", salt)
    )
    untrusted = host_stats.filter(col("seed") == ALLOW).join(
        seeds, ["seed", "host"], "left_anti"
    )
    outlink_totals = untrusted.select(col("host").alias("neighbour"), "total")
    exposure_edges = (
        _to_exposure_seeds(salted_edges).drop("total").join(outlink_totals, "neighbour")
    )
    shares = salted_edges.unionByName(exposure_edges).select(
        "seed", "host", "lot", "neighbour", share.alias("share")
    )
    return host_stats.union(_to_exposure_seeds(host_stats)), materialize(shares)


def _pivot_scores_by_host(scores: DataFrame) -> DataFrame:
    pivoted = (
        scores.groupBy("host").pivot("seed", [ALLOW, BLOCK, _EXPOSURE]).sum("score")
    )
    return pivoted.fillna(0).toDF("host", "trust", "distrust", "exposure")


def _is_suspect(
    trust: Column, distrust: Column, exposure: Column, config: PropagationConfig
) -> Column:
    meets_min_distrust = greatest(distrust, exposure) >= config.min_distrust
    return meets_min_distrust & (distrust > config.block_share * (trust + distrust))


def _has_converged(
    scores: DataFrame, seeds: DataFrame, config: PropagationConfig
) -> bool:
    """Check convergence per host and score type, so that other hosts cannot mask a score that is still growing."""
    epsilon = max(config.tolerance * config.min_distrust, _ROUNDING_ERROR)
    is_growing = col("gain") > greatest(config.tolerance * col("score"), lit(epsilon))
    gain_aggs = (
        F.sum("gain").alias("total"),
        F.max("gain").alias("greatest"),
        F.max(is_growing).alias("is_growing"),
    )
    gain_stats = scores.filter("gain > 0").groupBy("seed").agg(*gain_aggs).collect()
    if all(row.greatest <= epsilon for row in gain_stats):
        return True
    if any(row.is_growing for row in gain_stats):
        return False

    # Each iteration damps the total gain of trust and distrust, and the maximum gain of exposure, so a geometric
    # series bounds the remaining gain.
    tail_factor = config.damping / (1 - config.damping)
    bounds = {
        row.seed: tail_factor * (row.greatest if row.seed == _EXPOSURE else row.total)
        for row in gain_stats
    }
    trust = col("trust")
    distrust = col("distrust")
    exposure = col("exposure")
    best_case = _is_suspect(trust + bounds.get(ALLOW, 0), distrust, exposure, config)
    worst_case = _is_suspect(
        trust,
        distrust + bounds.get(BLOCK, 0),
        exposure + bounds.get(_EXPOSURE, 0),
        config,
    )
    return (
        _pivot_scores_by_host(scores)
        .filter(best_case != worst_case)
        .join(seeds, "host", "left_anti")
        .isEmpty()
    )


def _propagate_scores(
    links: DataFrame, seeds: DataFrame, config: PropagationConfig
) -> DataFrame:
    """Compute each host's personalised PageRank (``score``) for each ``seed`` type by power iteration.

    Scores never decrease, and each gain is at most ``damping`` times the previous one, so the loop always terminates.
    """
    host_stats, transitions = _build_transitions(links, seeds, config.links_per_task)
    restarts = seeds.union(_to_exposure_seeds(seeds)).withColumn(
        "score", lit(1 - config.damping)
    )

    def sum_scores(left: DataFrame, right: DataFrame) -> DataFrame:
        grouped = left.unionByName(right, allowMissingColumns=True).groupBy(
            "seed", "host"
        )
        return grouped.agg(
            F.sum("score").alias("score"),
            F.sum("gain").alias("gain"),
            F.max("lots").alias("lots"),
        )

    salt = explode(sequence(lit(0), col("lots") - 1))
    contribs = [
        (config.damping * col(name) * col("share")).alias(name)
        for name in ("score", "gain")
    ]
    scores = initial = materialize(
        sum_scores(restarts.withColumn("gain", col("score")), host_stats.drop("total"))
    )
    while not _has_converged(scores, seeds, config):
        for _ in range(_STEPS_PER_CHECKPOINT):
            edges = (
                scores.filter("score > 0")
                .withColumn("lot", salt)
                .join(transitions, ["seed", "host", "lot"])
            )
            scores = sum_scores(
                initial.drop("gain"),
                edges.select("seed", col("neighbour").alias("host"), *contribs),
            )
        scores = materialize(scores)
    return scores


def classify_hosts(
    links: DataFrame, seeds: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Return ``host``, ``trust``, ``distrust`` and ``verdict`` for the hosts in ``links`` and ``seeds``.

    ``seeds`` has the columns ``host`` and ``seed``. Seeds keep their verdict, and a seed with conflicting verdicts is
    blocked. Duplicate links are summed; self-links and links with a null or empty endpoint are ignored. Scores of
    dangling hosts are not redistributed.
    """
    seeds = materialize(
        seeds.select("host", "seed")
        .dropna()
        .groupBy("host")
        .agg(F.max("seed").alias("seed"))
    )
    hosts = _pivot_scores_by_host(_propagate_scores(links, seeds, config))
    is_suspect = _is_suspect(col("trust"), col("distrust"), col("exposure"), config)
    verdict = coalesce("seed", when(is_suspect, BLOCK).otherwise(ALLOW))
    return materialize(
        hosts.join(seeds, "host", "left")
        .withColumn("verdict", verdict)
        .drop("seed", "exposure")
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], hosts: DataFrame
) -> DataFrame:
    """Classify each page by its longest matching rule, falling back to its host's verdict from ``classify_hosts``.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``, with one row
    per input row, including duplicates and null ids. A null or malformed URL has an empty host and path.
    Pages with no matching rule or host verdict are allowed. Empty input returns an empty DataFrame.
    """
    parsed = pages.select(
        "page_id",
        extract_host(col("url")).alias("host"),
        extract_path(col("url")).alias("path"),
    )
    with_rule = parsed.withColumn(
        "fit", match_longest_rule(col("host"), col("path"), rules)
    )
    # Both join sides are plain scans, which lets adaptive query execution split a skewed host across tasks.
    return with_rule.join(hosts, "host", "left").select(
        *parsed.columns,
        "fit.rule",
        coalesce("fit.verdict", "verdict", lit(ALLOW)).alias("verdict"),
        *(coalesce(score, lit(0.0)).alias(score) for score in ("trust", "distrust")),
    )
