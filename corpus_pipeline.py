"""Pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory with the ``documents``, ``labels`` and
``benchmark`` tables. Every stage except the last filters rows and preserves all input columns, regardless of
their names. Null text is treated as empty, text is never truncated, and empty input produces empty output.

Usage: ``spark-submit corpus_pipeline.py CORPUS OUT`` writes the sequences to the new directory ``OUT``.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from playledger.llm.decontamination import drop_contaminated, find_leaks
from playledger.llm.exact_duplicates import drop_exact_duplicates
from playledger.llm.near_duplicates import drop_near_duplicates
from playledger.llm.packing import build_sequences
from playledger.llm.quality import drop_low_quality
from playledger.llm.queries import (
    QUALITY_THRESHOLD,
    SEQUENCE_COSTS,
    quality_rules,
    read_table,
)
from playledger.llm.tokenizer import Tokenizer
from playledger.session import start_session
from playledger.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by quality rules learned from ``labels``. Duplicates and null ids get no special handling."""
    return drop_low_quality(docs, quality_rules(spark, sf_dir), QUALITY_THRESHOLD)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest id. Null ids are dropped."""
    return drop_exact_duplicates(docs, keep="largest")


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster. Null ids are dropped."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows of documents that leak a benchmark item. Null ids are dropped."""
    return drop_contaminated(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens of documents with a non-null id into padded sequences. Duplicate rows are packed once."""
    return build_sequences(docs, Tokenizer.load(), SEQUENCE_COSTS)


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    corpus_dir, out_dir = sys.argv[1:]
    run(start_session(), corpus_dir).write.parquet(out_dir)
