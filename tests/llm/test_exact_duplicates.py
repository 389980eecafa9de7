"""Test tree-merge exact deduplication against Python and SQL reference implementations."""

import random
from collections import defaultdict

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import left, lit

from playledger.llm import exact_duplicates, queries
from playledger.llm.exact_duplicates import (
    DigestCollisionError,
    drop_exact_duplicates,
    find_exact_duplicate_groups,
)
from tests.compare import assert_same_rows, executed_plans, collect_tuples
from tests.llm.corpus import table

LONG_TEXT = "x" * 1_000_000
EDGE_CASE_DOCUMENTS = [
    (-7, "Été"),
    (2**62, "été"),
    (3, "ÉTé"),
    (4, None),
    (5, ""),
    (6, LONG_TEXT + "a"),
    (7, LONG_TEXT + "b"),
    (8, LONG_TEXT + "A"),
]


@pytest.mark.parametrize("keep, fan_in", [("smallest", 2), ("largest", 3)])
def test_multi_level_merge_matches_python_reference(spark, keep, fan_in):
    choice = random.Random(1).choice
    rows = EDGE_CASE_DOCUMENTS + [
        (i, choice(["hot", "HOT", f"text {choice(range(150))}"]))
        for i in range(10, 400)
    ]
    rows += [rows[-1], (None, "hot")]
    groups = defaultdict(list)
    for doc_id, text in rows[:-1]:
        groups[(text or "").encode().lower()].append(doc_id)
    get_keep_id = min if keep == "smallest" else max
    expected = [
        (id, get_keep_id(ids), len(ids), id == get_keep_id(ids))
        for ids in groups.values()
        for id in ids
    ]

    with executed_plans(spark) as plans:
        groups_df = find_exact_duplicate_groups(
            table(spark, rows, partitions=7), keep, fan_in, entries_per_range=40
        )
        assert collect_tuples(
            groups_df, "doc_id", "keep_id", "group_size", "kept"
        ) == sorted(expected)
    assert not any(
        operator in plan
        for plan in plans
        for operator in ("EvalPython", "InArrow", "InPandas")
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = table(
        spark, [(1, "a"), (1, "a"), (2, "A"), (2, "b"), (None, "c"), (3, None)]
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_tuples(deduped_df, "doc_id", "text", "text_hash") == [
        (1, "a", "extra"),
        (2, "b", "extra"),
        (3, None, "extra"),
    ]


def test_raises_on_digest_collision(spark, monkeypatch):
    original_identity = exact_duplicates._identity
    monkeypatch.setattr(
        exact_duplicates,
        "_identity",
        lambda text: original_identity(left(text, lit(1))),
    )
    with pytest.raises(DigestCollisionError):
        find_exact_duplicate_groups(table(spark, [(1, "ab"), (2, "ac")]))


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicate_groups(table(spark, [])).collect() == []


def test_query_matches_sql_reference(spark, sample_data):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_data}/documents.parquet").create_view("documents")
    expected = pa.table(connection.sql(queries.EXACT_DUPLICATES_SQL))
    assert_same_rows(queries.exact_duplicates(spark, sample_data), expected)
