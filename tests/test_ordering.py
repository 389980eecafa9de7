"""Tests that compare the partitioned rank, quantile, lag, matching, funnel and sampling operators with brute force.

Partitions are deliberately small so that ties, matches and funnel steps often cross partition boundaries.
"""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, spark_partition_id

from playledger.operators import funnels, ordering, sampling
from playledger.operators.matching import MatchSpec, match_nearest
from playledger.sources.scratch import materialize
from playledger.vocabulary import TIME_US, USER
from tests.compare import collect_tuples


@pytest.fixture
def many_slices(configured):
    configured(
        {
            "spark.sql.shuffle.partitions": "90",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def make_df(spark, rows: list[tuple], *columns: str):
    return spark.createDataFrame(pa.table(list(map(list, zip(*rows))), names=columns))


def random_events(event_names: str, users: int, count: int, span: int) -> list[tuple]:
    rng = random.Random(1)
    return [
        (
            f"u{rng.randrange(users)}",
            rng.choice(event_names),
            rng.randrange(-span, span),
        )
        for _ in range(count)
    ]


def test_ranks_are_exact_when_ties_span_partitions(spark, many_slices):
    rng = random.Random(1)
    values = [rng.choice([0, 0, 0, 7, 7, rng.randrange(-20, 40)]) for _ in range(600)]
    ranked_df = ordering.rank_descending(
        make_df(spark, list(enumerate(values)), "id", "value"), "value", "id"
    )
    expected = [
        (key, value, 1 + sum(other > value for other in values), 600)
        for key, value in enumerate(values)
    ]
    assert collect_tuples(ranked_df) == expected


def test_hot_key_is_spread_across_tasks(spark, many_slices):
    name_expr = "if(id % 2 = 0, 'x', 'y') AS event_name"
    events = spark.range(20_000).selectExpr(
        f"'hot' AS {USER}", name_expr, f"id AS {TIME_US}", "0 AS value"
    )
    results = [
        ordering.rank_descending(events, "value", TIME_US),
        ordering.with_previous(events, [USER], [TIME_US]),
        match_nearest(
            events, [USER], "y", {"before": MatchSpec("x", -1, -9)}, cell_us=100
        ),
    ]
    for result in results:
        partition_sizes = Counter(
            row.task
            for row in result.withColumn("task", spark_partition_id()).collect()
        )
        assert max(partition_sizes.values()) < partition_sizes.total() / 3


def test_match_nearest_scales_beyond_configured_shuffle_partitions(spark, configured):
    configured({"spark.sql.shuffle.partitions": "1"})
    name_expr = "if(id % 2 = 0, 'x', 'y') AS event_name"
    # Materialize the input, or Spark would constant-fold the literal user ID out of the keys and shuffle again.
    events = materialize(
        spark.range(1_200_000).selectExpr(
            f"'hot' AS {USER}", name_expr, f"id AS {TIME_US}"
        )
    )
    matched_df = match_nearest(
        events, [USER], "y", {"before": MatchSpec("x", -1, -9)}, cell_us=100
    )
    correct_df = matched_df.filter(col("before") == col(TIME_US) - 1).select(
        spark_partition_id().alias("task")
    )
    partition_sizes = [
        size for _, size in collect_tuples(correct_df.groupBy("task").count())
    ]
    assert sum(partition_sizes) == 600_000 and max(partition_sizes) <= 250_000


def test_quantiles_match_numpy_in_every_group(spark, many_slices):
    rng = random.Random(2)
    sizes = {"hot": 900, None: 10, "pair": 2, "lone": 1}
    groups = {
        name: [rng.choice([5.0, rng.uniform(-9, 99)]) for _ in range(size)]
        for name, size in sizes.items()
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ] + [("void", None)]
    quantiles = {"least": 0, "median": 0.5, "high": 0.9, "most": 1}
    actual = ordering.compute_exact_quantiles(
        make_df(spark, rows, "group", "value"), "value", quantiles, by=["group"]
    ).collect()
    assert {row.group for row in actual} == set(groups)
    for group, *values in actual:
        assert values == pytest.approx(
            np.quantile(groups[group], list(quantiles.values())).tolist()
        )


def test_with_previous_crosses_partition_boundaries(spark, many_slices):
    rows = sorted(
        {
            (user, time, name)
            for user, name, time in random_events("ab", users=5, count=400, span=150)
        }
    )
    lagged_df = ordering.with_previous(
        make_df(spark, rows, "user", "time", "name"), ["user"], ["time", "name"]
    )
    expected = [
        (*row, prev[1:] if prev[0] == row[0] else None)
        for prev, row in zip([(None,), *rows], rows)
    ]
    assert collect_tuples(lagged_df) == expected


def test_match_nearest_agrees_with_brute_force(spark):
    rows = random_events("xyz", users=3, count=900, span=300)
    specs = {"before": MatchSpec("x", -2, -9), "after": MatchSpec("z", 0, 10)}
    matched_df = match_nearest(
        make_df(spark, rows, USER, "event_name", TIME_US),
        [USER],
        "y",
        specs,
        cell_us=10,
    )

    def find_times(user: str, name: str, start: int, end: int) -> list[int]:
        return [
            time
            for row_user, row_name, time in rows
            if (row_user, row_name) == (user, name) and start <= time <= end
        ]

    assert collect_tuples(matched_df) == [
        (
            user,
            t,
            max(find_times(user, "x", t - 9, t - 2), default=None),
            min(find_times(user, "z", t, t + 10), default=None),
        )
        for user, name, t in sorted(set(rows))
        if name == "y"
    ]


@pytest.mark.parametrize("steps", ["a", "ab", "abc", "abcd", "abcde", "edcba"])
def test_funnel_counts_match_brute_force(spark, many_slices, steps):
    rows = random_events("abcde", users=50, count=900, span=8)
    events_by_user = defaultdict(list)
    users_per_step = Counter()
    for user, name, time in rows:
        events_by_user[user].append((name, time))
    for user_events in events_by_user.values():
        step_time = -99
        for step in steps:
            step_time = min(
                (
                    time
                    for name, time in user_events
                    if name == step and time > step_time
                ),
                default=None,
            )
            if step_time is None:
                break
            users_per_step[step] += 1
    result = funnels.compute_funnel(
        make_df(spark, rows, USER, "event_name", TIME_US), list(steps)
    )
    assert collect_tuples(result, "event_name", "users") == sorted(
        users_per_step.items()
    )


def test_sample_size_is_exact_regardless_of_partitioning(spark):
    ids = sorted(
        map(str, range(3400)),
        key=lambda key: hashlib.md5(f"9|{key}".encode()).hexdigest(),
    )
    expected = list(enumerate(ids, start=1))

    def make_ids_df(num_partitions: int):
        return spark.range(3400, numPartitions=num_partitions).select(
            col("id").cast("string")
        )

    assert (
        collect_tuples(
            sampling.sample_by_fraction(make_ids_df(1), "id", 0.29, seed=9),
            "draw",
            "id",
        )
        == expected[:986]
    )
    assert (
        collect_tuples(
            sampling.sample_by_fraction(make_ids_df(5), "id", 0.00001, seed=9),
            "draw",
            "id",
        )
        == expected[:1]
    )
    assert (
        collect_tuples(
            sampling.sample_by_count(make_ids_df(7), "id", 5000, seed=9), "draw", "id"
        )
        == expected
    )


def test_small_stratified_sample_contains_only_payers(spark):
    players = spark.range(40).select(
        col("id").cast("string").alias(USER), (col("id") < 9).alias("is_payer")
    )
    sample = sampling.stratified_sample(players, size=3)
    assert (
        collect_tuples(sample, "is_payer", "in_payer_stratum", "in_general_stratum")
        == [(True, True, False)] * 5
    )
