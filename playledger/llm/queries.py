"""Queries that run each operator with production settings on a directory of Parquet tables.

Expects ``documents``, ``labels``, ``benchmark``, ``pages`` and ``conversations``, each stored as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from playledger.llm.chat import render_conversations
from playledger.llm.decontamination import contamination_report, find_leaks
from playledger.llm.exact_duplicates import find_exact_duplicate_groups
from playledger.llm.extraction import extract_articles
from playledger.llm.link_trust import (
    build_host_graph,
    classify_hosts,
    classify_urls,
    find_seed_hosts,
)
from playledger.llm.near_duplicates import find_near_duplicate_classes
from playledger.llm.packing import build_sequences, estimate_training_costs
from playledger.llm.personal_data import find_personal_data
from playledger.llm.quality import RuleEnsemble, fit_rule_ensemble, score_quality
from playledger.llm.span_candidates import CERTAIN_KINDS
from playledger.llm.tokenizer import Tokenizer
from playledger.llm.toxicity import fit_noisy_or, score_toxicity
from playledger.llm.training import is_held_out
from playledger.llm.urls import ALLOW, BLOCK, UrlRule
from playledger.sources.scratch import materialize

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
SEQUENCE_COSTS = estimate_training_costs([512, 1024, 2048, 4096, 8192])

# Crawl policy: URL rules, and the hostname keywords that mark a host as a blocked seed.
URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "warez",
)

# Reference implementation of ``exact_duplicates`` in DuckDB SQL.
EXACT_DUPLICATES_SQL = """
    SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept,
           sha256(lowered) AS text_sha256
    FROM (
        SELECT doc_id,
               translate(ifnull(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
        FROM documents
    )
    WINDOW same AS (PARTITION BY lowered)
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out())
        .select("doc_id", col(label_col).alias("label"))
    )


def _as_predictions(scores_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted,
        *scores_df.columns[2:],
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items, if any, each document leaks."""
    documents = read_table(spark, data_dir, "documents")
    return contamination_report(
        documents, find_leaks(documents, read_table(spark, data_dir, "benchmark"))
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_articles(read_table(spark, data_dir, "pages"))


def packed_sequences(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Pack documents into padded training sequences of 512 to 8,192 tokens, recording each segment's position."""
    return build_sequences(
        read_table(spark, data_dir, "documents"),
        Tokenizer.load(vocabulary_path),
        SEQUENCE_COSTS,
    )


def apply_crawl_policy(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to its host's link graph classification."""
    links = materialize(links)
    return classify_urls(
        pages,
        URL_RULES,
        classify_hosts(
            links, find_seed_hosts(pages, links, URL_RULES, BLOCKED_HOST_WORDS)
        ),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the crawl policy to each page, building the link graph from the pages' own hyperlinks."""
    pages = read_table(spark, data_dir, "pages")
    return apply_crawl_policy(pages, build_host_graph(pages))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and flagged sentences, holding out 20% of the labels."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_noisy_or(documents, _read_training_labels(spark, data_dir, "toxic"))
    return _as_predictions(score_toxicity(documents, model), TOXICITY_THRESHOLD)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and a 0.8 similarity threshold."""
    return find_near_duplicate_classes(read_table(spark, data_dir, "documents"))


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render logged conversations for training, excluding any that are a prefix of another."""
    return render_conversations(read_table(spark, data_dir, "conversations"))


def quality_rules(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Fit the quality rule ensemble on the labels in ``data_dir``, holding out 20% of them."""
    return fit_rule_ensemble(
        read_table(spark, data_dir, "documents"),
        _read_training_labels(spark, data_dir, "quality"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is of good quality."""
    scores_df = score_quality(
        read_table(spark, data_dir, "documents"), quality_rules(spark, data_dir)
    )
    return _as_predictions(scores_df, QUALITY_THRESHOLD)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to an exact-duplicate group, marking the latest (largest id) as the one to keep."""
    return find_exact_duplicate_groups(
        read_table(spark, data_dir, "documents"), keep="largest"
    ).drop("text_hash")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII as ``kind:start:end``, with counts and a digest of the ``CERTAIN_KINDS`` spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in CERTAIN_KINDS
        ),
        sha2(format_spans(filter_spans(*CERTAIN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
