"""Tests that compare column expressions with plain Python reference results."""

import hashlib
from datetime import date
from decimal import Decimal

from pyspark.sql.functions import col, explode, lit, when

from playledger.functions import dates, hashing, money


def evaluate(spark, *columns) -> list:
    return list(spark.range(1).select(*columns).first())


def test_parse_strict_date_accepts_only_valid_iso_dates(spark):
    invalid = [
        "2018-02-29",
        "2018-8-01",
        " 2018-08-01",
        "2018-08-01\n",
        "2018-08-01T00",
        "0000-01-01",
        "２０１８-08-01",
        "",
    ]
    parsed = evaluate(
        spark,
        *(dates.parse_strict_date(lit(text)) for text in ["2020-02-29", *invalid]),
    )
    assert parsed == [date(2020, 2, 29)] + [None] * len(invalid)


def test_dates_round_trip_through_shard_names(spark):
    days = dates.date_range(date(2019, 12, 25), date(2020, 3, 5))
    names = spark.range(1).select(
        explode(lit([dates.format_shard_name(day) for day in days])).alias("name")
    )
    assert [
        row[0] for row in names.select(dates.parse_shard_date("name")).collect()
    ] == days


def test_floor_division_is_exact_for_negative_and_large_values(spark):
    values = [0, 999, 1000, -1, -1000, -1001, 2**62 + 999]
    assert evaluate(spark, *(dates.floor_div(lit(v), 1000) for v in values)) == [
        v // 1000 for v in values
    ]


def test_session_ids_match_hashlib(spark):
    users = ["u1", "u2", "", "玩家"]
    digests = [
        hashlib.sha1(f"{user}|2024-01-01".encode()).hexdigest() for user in users
    ]
    ids = evaluate(
        spark, *(hashing.session_id(lit(user), lit(date(2024, 1, 1))) for user in users)
    )
    assert ids == [int(digest[:16], 16) % 2**63 for digest in digests]
    assert ids[:2] == [4889183380981814044, 2259240172516037617]


def test_money_rounds_half_away_from_zero(spark):
    assert evaluate(
        spark, *(money.to_cents(lit(usd)) for usd in (1.005, -1.005, 0.994))
    ) == [101, -101, 99]
    operands = [("2.01", 2), ("-2.01", 2), ("2.01", -2), ("3.01499999", 3), ("1", 0)]
    results = evaluate(
        spark,
        *(
            money.rounded_ratio(money.to_money(lit(Decimal(n))), lit(d), 2)
            for n, d in operands
        ),
    )
    assert results == [1.01, -1.01, -1.01, 1.0, None]


def test_totals_are_exact_beyond_double_precision(spark):
    amounts = spark.range(1001, numPartitions=7).select(
        when(col("id") == 0, 1e15).otherwise(1e-8).alias("usd")
    )
    assert amounts.agg(money.total("usd")).first()[0] == Decimal(
        "1000000000000000.00001"
    )
