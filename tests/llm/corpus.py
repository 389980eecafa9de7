"""Helpers for generating synthetic text and small test DataFrames."""

import random
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string"

# Column names used by the operators, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "bucket class_id count digest host identity kept label lot part rank root run salt score shard site statistics "
    "text_hash tokens verdict weight _root _slot"
).split()

_SYLLABLES = "ba ko ri su ten mal dor vi lu pe gan sto".split()
_VOCABULARY = [
    a + b + c + d
    for d in ("", "n", "é")
    for c in _SYLLABLES
    for b in _SYLLABLES
    for a in _SYLLABLES
]
_CUMULATIVE_WEIGHTS = list(
    accumulate(1 / rank for rank in range(1, len(_VOCABULARY) + 1))
)


def words(seed: object, count: int) -> list[str]:
    """Sample ``count`` synthetic words from a Zipf distribution to mimic natural language."""
    return random.Random(str(seed)).choices(
        _VOCABULARY, cum_weights=_CUMULATIVE_WEIGHTS, k=count
    )


def prose(seed: object, count: int = 80) -> str:
    """Generate a text of ``count`` synthetic words, grouped into ten-word sentences."""
    tokens = words(seed, count)
    return " ".join(
        " ".join(tokens[start : start + 10]).capitalize() + "."
        for start in range(0, count, 10)
    )


def table(
    spark: SparkSession,
    rows: list[tuple],
    schema: str = DOCUMENT_SCHEMA,
    partitions: int = 3,
) -> DataFrame:
    """Create a repartitioned DataFrame with extra columns whose names collide with those the operators use."""
    struct_type = StructType.fromDDL(schema)
    arrow = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    extra_columns = {
        name: lit("extra")
        for name in CONFLICTING_COLUMNS
        if name not in struct_type.names
    }
    return (
        spark.createDataFrame(arrow, struct_type)
        .repartition(partitions)
        .withColumns(extra_columns)
    )


def collect_dict(df: DataFrame, *columns: str) -> dict:
    """Collect a small DataFrame as a dict mapping the first given column to the second, or to a tuple of the rest."""
    return {
        row[0]: row[1] if len(row) == 2 else tuple(row[1:])
        for row in df.select(*columns).collect()
    }
