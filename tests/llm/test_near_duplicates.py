"""Test signatures against exact similarity and near-duplicate classes against a brute-force pairwise comparison."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from playledger.llm.components import merge_components
from playledger.llm.near_duplicates import (
    SimilarityConfig,
    _prune_unlinkable_pivots,
    drop_near_duplicates,
    find_near_duplicate_classes,
)
from playledger.llm.probminhash import (
    ShingleSets,
    probability_jaccard,
    compute_signatures,
)
from tests.compare import collect_tuples
from tests.llm.corpus import collect_dict, prose, table, words


def weighted_shingles(text: str) -> dict:
    tokens = re.findall(r"\w+", text.lower()) or [text]
    counts = Counter(
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def reference_similarity(x: dict, y: dict) -> float:
    shared_keys = [key for key in x if key in y]
    weights = Counter(
        (x.get(key, 0), y.get(key, 0)) for key in (x | y if shared_keys else ())
    )
    return sum(
        1 / sum(n * max(a / x[key], b / y[key]) for (a, b), n in weights.items())
        for key in shared_keys
    )


def reference_connected_components(nodes, edges) -> dict:
    root_by_node = {node: node for node in nodes}
    for edge in edges:
        min_root, max_root = sorted(root_by_node[node] for node in edge)
        root_by_node = {
            node: min_root if root == max_root else root
            for node, root in root_by_node.items()
        }
    return root_by_node


def replace_words(base_words: list[str], seed: int, num_edits: int) -> str:
    edit_positions = set(random.Random(seed).sample(range(len(base_words)), num_edits))
    return " ".join(
        f"x{seed}y{i}" if i in edit_positions else word
        for i, word in enumerate(base_words)
    )


@pytest.mark.parametrize("length, repeats", [(7, 0), (40, 0), (40, 30), (900, 300)])
def test_signature_collision_rate_approximates_exact_similarity(length, repeats):
    base = words(length, length)
    texts = [
        " ".join(base + base[:8] * repeats),
        " ".join([*base[:-1], "other", "end"]),
    ]
    shingle_sets = ShingleSets.of(texts, 5)
    exact_similarity = reference_similarity(*map(weighted_shingles, texts))
    assert probability_jaccard(*shingle_sets.each()) == pytest.approx(exact_similarity)
    left, right = compute_signatures(shingle_sets, 4096)
    assert np.mean(left == right) == pytest.approx(exact_similarity, abs=0.03)
    assert (compute_signatures(ShingleSets.of(texts[1:], 5), 4096) == right).all()


# With one slot per band, nearly all overlapping texts collide, producing mixed LSH buckets with many small blocks.
@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(bands=12, band_slots=1, block_shingles=4096)],
)
def test_classes_match_brute_force_pairwise_comparison(spark, similarity):
    base = words("base", 150)
    chain = words("chain", 400)
    passage = words("passage", 100)
    texts = [replace_words(base, seed, seed % 7) for seed in range(70)]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 200, 8)]
    texts += [" ".join(passage + words(seed, 3 + seed)) for seed in range(40)]
    texts += [prose(seed) for seed in range(20)] + [
        "",
        None,
        "?",
        "!",
        "a b",
        "A, b!",
        "a b c",
    ]
    # Threshold case: the second text has exactly eight of the first text's ten shingles.
    texts += ["a b c d e f g h i j k l m n", "a b c d e f g h i j k l"]
    random.Random(3).shuffle(texts)
    shingle_sets = [weighted_shingles(text or "") for text in texts]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if reference_similarity(shingle_sets[a], shingle_sets[b]) > 0.8 - 1e-9
    ]

    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    classes_df = find_near_duplicate_classes(table(spark, rows), similarity)
    expected = reference_connected_components(range(len(texts)), edges)
    assert collect_tuples(classes_df) == [
        (doc_id, root, doc_id == root) for doc_id, root in expected.items()
    ]


@pytest.mark.parametrize("rows_per_batch", [1, 3, 100])
def test_prunes_texts_sharing_only_a_passage_regardless_of_batch_size(
    spark, configured, rows_per_batch
):
    configured({"spark.sql.execution.arrow.maxRecordsPerBatch": rows_per_batch})
    # Each text has 96 shingles from the shared passage plus doc_id unique shingles.
    rows = [
        (
            doc_id,
            " ".join(words("passage", 100) + [f"x{doc_id}y{n}" for n in range(doc_id)]),
        )
        for doc_id in range(20, 30)
    ]
    texts_df = table(spark, rows).select("doc_id", "text")
    assignments_df = texts_df.selectExpr(
        "doc_id", "doc_id AS class_id", "nullif(doc_id, 29) AS lot"
    )
    assert collect_tuples(
        _prune_unlinkable_pivots(assignments_df, texts_df, SimilarityConfig()), "doc_id"
    ) == list(zip([20, 21, 22, 23, 24, 29]))


def test_deduplication_compares_full_text_and_keeps_one_complete_row_per_class(spark):
    opening, ending, other_ending = (prose(seed, 30_000) for seed in "abc")
    rows = [
        (1, opening + ending),
        (2, opening + other_ending),
        (3, f"{opening} Inserted. {ending}"),
    ]
    documents_df = table(spark, rows + [(4, None)] * 2)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns and collect_tuples(
        deduplicated_df, "doc_id"
    ) == [(1,), (2,), (4,)]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_classes(table(spark, [])).collect() == []


def test_merge_components_handles_long_paths_and_hubs(spark):
    nodes = random.Random(5).sample(range(200), 200)
    edges = [
        *zip(nodes[:150], nodes[1:150]),
        *((nodes[-1], node) for node in nodes[160:]),
    ]
    forest_df = merge_components(
        None,
        table(spark, edges, "left long, right long", partitions=16).select(
            "left", "right"
        ),
    )
    expected = reference_connected_components(nodes, edges)
    assert collect_dict(forest_df, "node", "root") == {
        node: root for node, root in expected.items() if node != root
    }
