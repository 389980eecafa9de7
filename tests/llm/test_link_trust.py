"""Test URL rules on handwritten cases and trust propagation against an exact linear solve. All hosts are fictional."""

import random

import numpy as np
import pytest

from playledger.llm.link_trust import (
    PropagationConfig,
    build_host_graph,
    classify_hosts,
)
from playledger.llm.queries import apply_crawl_policy
from tests.compare import collect_tuples
from tests.llm.corpus import collect_dict, table

PAGE_SCHEMA = "page_id long, url string, html string"


def personalised_pagerank(
    weights: np.ndarray, seeds: list[int], damping: float
) -> np.ndarray:
    transition_matrix = weights / weights.sum(axis=1, keepdims=True).clip(min=1)
    restart_vector = (1 - damping) * np.isin(range(len(weights)), seeds)
    return np.linalg.solve(
        np.eye(len(weights)) - damping * transition_matrix.T, restart_vector
    )


def test_scores_converge_to_exact_pagerank_when_hub_is_split(spark):
    randrange = random.Random(6).randrange
    edges = [(randrange(30), randrange(30), 1 + randrange(3)) for _ in range(60)] + [
        (0, target, 1) for target in range(30)
    ]
    weights = np.zeros((30, 30))
    for source, target, weight in edges:
        weights[source, target] += weight * (source != target)
    rows = [(str(source), str(target), weight) for source, target, weight in edges] + [
        (None, "1", 1),
        ("1", "", 1),
    ]
    seeds = [
        ("0", "allow"),
        ("1", "allow"),
        ("2", "allow"),
        ("2", "block"),
        ("3", "block"),
        (None, "block"),
    ]
    hosts_df = classify_hosts(
        table(spark, rows, "source string, target string, weight long"),
        table(spark, seeds, "host string, seed string"),
        PropagationConfig(damping=0.5, tolerance=1e-4, links_per_task=4),
    )
    results_by_host = collect_dict(hosts_df, "host", "trust", "distrust", "verdict")
    trust, distrust, verdicts = zip(*(results_by_host[str(host)] for host in range(30)))
    assert trust == pytest.approx(personalised_pagerank(weights, [0, 1], 0.5), abs=1e-4)
    assert distrust == pytest.approx(
        personalised_pagerank(weights.T, [2, 3], 0.5), abs=1e-4
    )
    score_verdicts = [
        "block" if d > t and d >= 1e-4 else "allow" for t, d in zip(trust, distrust)
    ]
    assert list(verdicts) == ["allow", "allow", "block", "block", *score_verdicts[4:]]


def blocked_hosts(spark, edges: list[tuple], seeds: list[tuple]) -> set[str]:
    hosts_df = classify_hosts(
        table(spark, edges, "source string, target string, weight long"),
        table(spark, seeds, "host string, seed string"),
    )
    return {
        host
        for host, verdict in collect_dict(hosts_df, "host", "verdict").items()
        if verdict == "block"
    }


def test_blocks_large_link_farms_even_behind_non_seed_hub(spark):
    farm_edges = [
        (f"{hub} farm {i}", hub, 1) for hub in ("bad", "hub") for i in range(5000)
    ]
    hub_edges = [("hub", "bad", 100_000)]
    benign_edges = [
        ("directory", "bad", 1),
        ("directory", "good", 10_000),
        ("good", "news", 1),
        ("news", "bad", 1),
    ]
    blocked = blocked_hosts(
        spark,
        farm_edges + hub_edges + benign_edges,
        [("bad", "block"), ("good", "allow")],
    )
    farm_hosts = {source for source, _, _ in farm_edges}
    assert len(blocked & farm_hosts) == 10_000
    assert blocked - farm_hosts == {"bad", "hub"}


def test_unrelated_seeds_do_not_stop_propagation_early(spark):
    chain = [(f"hop {i + 1}", f"hop {i}", 1) for i in range(10)]
    unrelated_seeds = [
        (f"{verdict} {i}", verdict)
        for verdict in ("allow", "block")
        for i in range(500)
    ]
    blocked = blocked_hosts(spark, chain, [("hop 0", "block"), *unrelated_seeds])
    assert sum(source in blocked for source, _, _ in chain) == 10


def test_crawl_policy_applies_url_rules_then_falls_back_to_link_trust(spark):
    casino_link_html = (
        "<A class=x HREF='//Casino.test/win'>win</a><a href='/local'>home</a>"
    )
    cases = [
        (
            "https://WWW.Example.com/en/a?b=/c#d",
            None,
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://m.example.com/en/",
            None,
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (
            "http://badexample.com/en/",
            casino_link_html,
            "badexample.com",
            "/en/",
            "com/",
            "allow",
        ),
        ("http://example.com?x=/en/", None, "example.com", "", None, "allow"),
        ("http://É.net/fr/x://y", "", "É.net", "/fr/x://y", "net/fr/", "block"),
        ("http://a.net:80/fr/", "", "a.net:80", "/fr/", None, "allow"),
        (
            "http://farm.test/",
            "x" * 1_000_000 + casino_link_html,
            "farm.test",
            "/",
            None,
            "block",
        ),
        (
            "http://feeder.test/",
            '<a href="http://farm.test">',
            "feeder.test",
            "/",
            None,
            "block",
        ),
        (
            "http://casino.test/",
            '<a href="https://victim.test/">',
            "casino.test",
            "/",
            None,
            "block",
        ),
        ("http://victim.test/", "", "victim.test", "/", None, "allow"),
        ("example.com/en/", casino_link_html, "", "", None, "allow"),
        (None, None, "", "", None, "allow"),
    ]
    cases_with_ids = [(None, cases[1]), (0, cases[0]), *enumerate(cases)]
    pages_df = table(
        spark, [(page_id, *case[:2]) for page_id, case in cases_with_ids], PAGE_SCHEMA
    )
    verdicts_df = apply_crawl_policy(pages_df, build_host_graph(pages_df))
    assert collect_tuples(
        verdicts_df, "page_id", "host", "path", "rule", "verdict"
    ) == [(page_id, *case[2:]) for page_id, case in cases_with_ids]


def test_empty_input_returns_no_rows(spark):
    pages_df = table(spark, [], PAGE_SCHEMA)
    assert apply_crawl_policy(pages_df, build_host_graph(pages_df)).collect() == []
