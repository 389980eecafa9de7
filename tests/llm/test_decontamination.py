"""Test the latent-space contamination search against a brute-force scan of all document and item pairs."""

import random

import numpy as np
import pandas as pd
import pytest

from playledger.llm import latent_space
from playledger.llm.decontamination import (
    LeakSearchConfig,
    SubsequenceMatcher,
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from playledger.llm.latent_space import (
    PassageSplitter,
    fit_latent_space,
    right_singular_vectors,
)
from playledger.llm.words import Words
from tests.compare import collect_tuples
from tests.llm.corpus import collect_dict, prose, table, words

BENCHMARK_SCHEMA = "item_id long, text string, solution string"
BENCHMARK_ITEMS = [words(f"item {i}", 15 + i) for i in range(60)]


def longest_common_subsequence(left: list, right: list) -> int:
    lengths = [0] * (len(right) + 1)
    for element in left:
        prev_lengths = lengths[:]
        for j, other in enumerate(right):
            lengths[j + 1] = (
                prev_lengths[j] + 1
                if element == other
                else max(prev_lengths[j + 1], lengths[j])
            )
    return lengths[-1]


def wrap_in_prose(seed: int, tokens: list[str]) -> str:
    return " ".join([prose(seed, 20 + seed % 50), *tokens, prose(-seed, 40)])


def paraphrase(item: list[str], every: int) -> list[str]:
    return [
        f"synonym{i} indeed" if i % every == 1 else word.upper()
        for i, word in enumerate(item)
    ]


def test_bit_parallel_lcs_matches_dynamic_programming():
    rng = random.Random(2)
    for _ in range(200):
        left, right = (rng.choices(range(6), k=rng.randrange(1, 90)) for _ in "lr")
        assert SubsequenceMatcher(left).share_in(right) == longest_common_subsequence(
            left, right
        ) / len(left)


def test_distributed_svd_finds_leading_subspace(spark):
    rng = np.random.default_rng(0)
    terms = rng.integers(0, 12, (300, 8)) + 12 * rng.integers(0, 5, (300, 1))
    idf = np.append(0, rng.uniform(1, 1.3, 59))
    dense = np.array([np.bincount(row, minlength=60) for row in terms]) * idf / 2
    matrix_df = table(
        spark, [(row, 0.5) for row in terms.tolist()], "terms array<int>, scale double"
    )
    actual = right_singular_vectors(matrix_df, idf, rank=5)
    expected = np.linalg.svd(dense).Vh[:5]
    assert np.linalg.svd(expected @ actual).S == pytest.approx(1, abs=1e-3)


@pytest.mark.parametrize("common_terms", [4096, 15])
def test_latent_space_matches_dense_svd_of_all_passages(
    spark, monkeypatch, common_terms
):
    monkeypatch.setattr(latent_space, "_COMMON_TERMS", common_terms, raising=False)
    rng = random.Random(3)
    vocab = [f"word{i}" for i in range(19)]
    datasets = [
        [rng.choices([*vocab, "unknown"], k=rng.randrange(40)) for _ in range(size)]
        for size in (200, 30)
    ]
    passages = [
        [text[i : i + 8] for text in texts for i in range(0, max(len(text) - 4, 1), 4)]
        for texts in datasets
    ]
    counts = [
        np.array([[passage.count(word) for word in vocab] for passage in dataset])
        for dataset in passages
    ]
    idf = np.log(
        (sum(map(len, counts)) + 1) / np.count_nonzero(np.vstack(counts), axis=0)
    )
    normalized = [
        rows * idf / np.linalg.norm(rows * idf, axis=1, keepdims=True).clip(min=1e-9)
        for rows in counts
    ]
    expected = np.linalg.svd(
        np.vstack([rows / len(rows) ** 0.5 for rows in normalized]), full_matrices=False
    ).Vh[:4]

    corpus_df, queries_df = (
        table(spark, list(enumerate(map(" ".join, texts)))) for texts in datasets
    )
    splitter = PassageSplitter(pd.Index(Words.of(vocab).hashes), passage_words=8)
    actual = (
        fit_latent_space(
            corpus_df, queries_df, splitter, rank=4, fit_passages=50
        ).term_vectors[1:]
        / idf[:, None]
    )
    assert actual @ actual.T == pytest.approx(expected.T @ expected, abs=1e-4)


def test_low_rank_search_recall_against_full_scan(spark):
    texts = {i: prose(f"clean {i}", 120) for i in range(150)}
    for i, item in enumerate(BENCHMARK_ITEMS):
        texts |= {
            1000 + i: wrap_in_prose(i, item),
            2000 + i: wrap_in_prose(i, paraphrase(item, every=4)),
        }
    matchers = list(map(SubsequenceMatcher, BENCHMARK_ITEMS))
    expected = {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, matcher in enumerate(matchers)
        if matcher.share_in(text.lower().replace(".", "").split()) >= 0.7
    }
    benchmark_df = table(
        spark,
        [(i, " ".join(item)) for i, item in enumerate(BENCHMARK_ITEMS)],
        BENCHMARK_SCHEMA,
    )
    leaks_df = find_leaks(
        table(spark, list(texts.items())),
        benchmark_df,
        search=LeakSearchConfig(rank=48, fit_passages=500),
    )
    actual = set(collect_tuples(leaks_df, "doc_id", "item_id"))
    assert len(expected) >= 2 * len(BENCHMARK_ITEMS) and len(
        actual & expected
    ) >= 0.95 * len(expected)
    assert all(
        doc_id >= 1000 and doc_id % 1000 == item_id for doc_id, item_id in actual
    )


def test_handles_answers_multi_block_documents_and_edge_cases(spark):
    question = [f"term{i}" for i in range(30)]
    other_item = BENCHMARK_ITEMS[20]
    paraphrased = paraphrase(question, every=2)
    rows = [
        (1, wrap_in_prose(1, [*paraphrased, "Forty-two."])),
        (2, wrap_in_prose(2, paraphrased)),
        (3, wrap_in_prose(3, [*reversed(question), "forty two"])),
        (4, prose("long", 60_000) + " ".join(["", *other_item])),
        *[(5, " ".join(question + other_item))] * 2,
        *[(6, None), (7, ""), (None, " ".join(other_item))],
    ]
    items = [
        *[(10, " ".join(question), "forty two")] * 2,
        (11, " ".join(other_item), None),
        (12, None),
        (13, "?!"),
    ]
    docs_df = table(spark, rows)
    leaks_df = find_leaks(
        docs_df,
        table(spark, items, BENCHMARK_SCHEMA),
        "solution",
        LeakSearchConfig(block_chars=250),
    ).cache()

    report = collect_dict(
        contamination_report(docs_df, leaks_df), "doc_id", "contaminated", "item_ids"
    )
    clean = dict.fromkeys([2, 3, 6, 7], (False, []))
    assert report == clean | {1: (True, [10]), 4: (True, [11]), 5: (True, [10, 11])}
    start, end = collect_dict(leaks_df, "doc_id", "start", "end")[4]
    assert " ".join(other_item) in rows[3][1][start:end] and end - start < 1500
    filtered_df = drop_contaminated(docs_df, leaks_df)
    assert filtered_df.columns == docs_df.columns and collect_tuples(
        filtered_df, "doc_id"
    ) == list(zip(clean))


def find_contaminated_pairs(
    spark, texts: dict[int, str], items: list[list[str]], **settings
) -> set[tuple[int, int]]:
    benchmark_df = table(
        spark, [(i, " ".join(item)) for i, item in enumerate(items)], BENCHMARK_SCHEMA
    )
    leaks_df = find_leaks(
        table(spark, list(texts.items())),
        benchmark_df,
        search=LeakSearchConfig(**settings),
    )
    return set(collect_tuples(leaks_df, "doc_id", "item_id"))


def test_finds_short_items_in_large_benchmark_with_skewed_matches(spark):
    short_items = [words(f"short {i}", (6, 8, 10, 15)[i % 4]) for i in range(200)]
    items = short_items + [words(f"long {i}", 40) for i in range(800)]
    item_id_by_doc = dict(enumerate(range(200))) | dict.fromkeys(range(1000, 1200), 3)
    texts = {
        doc_id: wrap_in_prose(doc_id, items[item_id])
        for doc_id, item_id in item_id_by_doc.items()
    }
    texts |= {
        2000 + i: wrap_in_prose(i, [*item[:3], "other", *item[4:]])
        for i, item in enumerate(short_items)
    }
    actual = find_contaminated_pairs(spark, texts, items)
    assert len(actual & set(item_id_by_doc.items())) == len(item_id_by_doc)
    assert sum((2000 + i, i) in actual for i in range(200)) >= 195


def test_finds_exact_copies_regardless_of_cosine_similarity(spark):
    items = [[f"item{length}word{i}" for i in range(length)] for length in range(1, 41)]
    texts = {}
    for i, item in enumerate(items):
        texts |= {i: wrap_in_prose(i, item), 100 + i: " ".join(item)}
        texts[200 + i] = " ".join([prose(i, 50), *item]).upper()
    assert find_contaminated_pairs(spark, texts, items, min_cosine=2) == {
        (doc_id, doc_id % 100) for doc_id in texts
    }


def test_flags_excerpts_of_long_items_but_not_short_phrases(spark):
    long = words("long item", 300)
    medium = words("medium item", 59)
    texts = {
        1: wrap_in_prose(1, long[90:190]),
        2: wrap_in_prose(2, medium[:20]),
        3: wrap_in_prose(3, long[-13:]),
    }
    # These are consecutive chunks of the item, but a match must not span document boundaries.
    texts |= {
        100 + start: " ".join(long[start : start + 12]) for start in range(0, 300, 12)
    }
    assert find_contaminated_pairs(spark, texts, [long, medium]) == {
        (1, 0),
        (2, 1),
        (3, 0),
    }


def test_empty_corpus_or_benchmark_returns_no_leaks(spark):
    assert (
        find_leaks(
            table(spark, [(1, "a b")]), table(spark, [], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    assert (
        find_leaks(
            table(spark, []), table(spark, [(1, "a b")], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    assert (
        find_leaks(
            table(spark, [(1, "?")]), table(spark, [(1, "?")], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
