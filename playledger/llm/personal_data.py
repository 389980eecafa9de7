"""Personal data (PII) detection using weak supervision, without labelled examples.

Regex, gazetteer and context labelers vote on every candidate span. Expectation-maximisation over the
vote pattern counts estimates each labeler's reliability, which is used to turn the votes into soft
labels. A logistic classifier is trained on these labels using the votes and each span's shape and context, so
it also recognises spans on which every labeler abstains (Ratner et al., "Data programming", 2016).
"""

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_min,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    exp,
    format_string,
    greatest,
    lit,
    sort_array,
    struct,
    substr,
    transform,
    upper,
    when,
    xxhash64,
)

from playledger.functions.rows import explode_records
from playledger.llm.documents import as_columns, select_texts_with_id, map_chunks
from playledger.llm.span_candidates import CERTAIN_KINDS, KINDS, find_candidate_spans
from playledger.llm.span_labelers import LABELERS, Mention
from playledger.llm.training import fit_logistic
from playledger.sources.scratch import materialize

_CANDIDATES_SCHEMA = "doc_id long, kind string, start long, end long, votes array<tinyint>, traits array<string>"
_SPAN_SORT_KEYS = ("start", "end", "kind")

# Prior on labeler accuracy, and its strength as a pseudo-count of observations.
_PRIOR_RELIABILITY = 0.85
_PRIOR_STRENGTH = 20
# Labelers are assumed to be better than chance but never perfect.
_RELIABILITY_RANGE = (0.7, 0.99)
# A candidate on which all labelers abstain is probably not personal data, but this is weak evidence.
_ABSTAIN_LABEL = 0.05
_ABSTAIN_WEIGHT = 0.1


def _apply_labelers(texts: DataFrame) -> DataFrame:
    def label_chunk(chunk: pa.RecordBatch) -> dict:
        rows = []
        for doc_id, text in zip(chunk["doc_id"].to_pylist(), chunk["text"].to_pylist()):
            for span in find_candidate_spans(text):
                mention = Mention.at(text, span)
                rows.append(
                    (
                        doc_id,
                        *span,
                        [labeler(mention) for labeler in LABELERS],
                        mention.features(),
                    )
                )
        return as_columns(rows, _CANDIDATES_SCHEMA)

    return materialize(map_chunks(texts, label_chunk, _CANDIDATES_SCHEMA))


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, tolerance: float = 1e-7
) -> np.ndarray:
    """Estimate each labeler's accuracy when it does not abstain, from distinct vote patterns and their counts.

    Assumes independent labeler errors and a uniform class prior for spans with votes. A single vote then
    carries no information about its labeler, so only patterns with multiple votes are used.
    """
    is_informative = np.count_nonzero(votes, axis=1) > 1
    votes = votes[is_informative]
    counts = counts[is_informative]
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    delta = np.inf
    while delta > tolerance:
        positive_prob = 1 / (
            1 + np.exp(-votes @ np.log(reliabilities / (1 - reliabilities)))
        )
        expected_correct = (counts * positive_prob) @ (votes > 0) + (
            counts * (1 - positive_prob)
        ) @ (votes < 0)
        updated = (expected_correct + _PRIOR_STRENGTH * _PRIOR_RELIABILITY) / (
            counts @ (votes != 0) + _PRIOR_STRENGTH
        )
        updated = updated.clip(*_RELIABILITY_RANGE)
        reliabilities, delta = updated, np.abs(updated - reliabilities).max()
    return reliabilities


def _with_soft_labels(candidates: DataFrame) -> DataFrame:
    """Add ``log_odds`` from the weighted votes. Collects at most 3 ** len(LABELERS) vote patterns to the driver."""
    patterns = sorted(candidates.groupBy("votes").count().collect())
    reliabilities = estimate_reliabilities(*map(np.array, zip(*patterns)))
    weights = np.log(reliabilities / (1 - reliabilities)).tolist()
    return candidates.withColumn(
        "log_odds", sum(col("votes")[i] * weight for i, weight in enumerate(weights))
    )


def _span_features() -> Column:
    """Build a span's features from its ``traits``, its labeler votes and their overall polarity."""
    vote_features = [
        when(col("votes")[i] != 0, concat(lit(f"{labeler.__name__}="), col("votes")[i]))
        for i, labeler in enumerate(LABELERS)
    ]
    polarity = when(col("log_odds") > 0, "for").when(array_min("votes") < 0, "against")
    return concat(
        "traits",
        array_compact(
            array(*vote_features, polarity, concat("kind", lit(":"), polarity))
        ),
    )


def _build_training_examples(labelled: DataFrame, max_examples: int) -> DataFrame:
    """Build weighted training examples.

    Each span appears with and without its vote features, so the classifier learns to predict from ``traits`` alone.
    """
    distinct = labelled.select("kind", "votes", "traits", "log_odds").distinct()
    sample = materialize(
        distinct.orderBy(xxhash64("votes", "traits")).limit(max_examples)
    )
    all_abstained = ~exists("votes", lambda vote: vote != 0)
    positive_prob = when(all_abstained, _ABSTAIN_LABEL).otherwise(
        1 / (1 + exp(-col("log_odds")))
    )
    weight = when(all_abstained, _ABSTAIN_WEIGHT).otherwise(1.0)
    feature_views = ((_span_features(), weight), (col("traits"), weight / 2))
    return sample.select(
        explode_records(
            {"evidence": features, "label": label, "weight": view_weight * label_prob}
            for features, view_weight in feature_views
            for label, label_prob in ((1.0, positive_prob), (0.0, 1 - positive_prob))
        )
    )


def _score_candidates(candidates: DataFrame, max_examples: int) -> DataFrame:
    if candidates.isEmpty():
        return candidates.withColumn("score", lit(0.0))
    labelled = _with_soft_labels(candidates)
    hasher = HashingTF(
        inputCol="evidence", outputCol="features", numFeatures=1 << 17, binary=True
    )
    # Fit without an intercept so that a span with only unseen features scores 0.5, regardless of class balance.
    classifier = fit_logistic(
        hasher.transform(_build_training_examples(labelled, max_examples)),
        penalty=0.5,
        intercept=False,
    )
    scored = classifier.transform(
        hasher.transform(labelled.withColumn("evidence", _span_features()))
    )
    return scored.withColumn("score", vector_to_array(col("probability"))[1])


def find_personal_data(
    documents: DataFrame, threshold: float = 0.6, max_examples: int = 50_000
) -> DataFrame:
    """Return one row per document with its ``doc_id`` and detected ``spans``, in ``KINDS`` order and then by position.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and the classifier's ``score``.
    Spans of ``CERTAIN_KINDS`` are always kept and may overlap; other spans must score at least ``threshold``.
    Labeler reliabilities are estimated from all candidates, and the classifier is trained on at most
    ``max_examples`` distinct ones.

    Texts are read once, in full, and never shuffled. A null or empty text has no spans. Rows with a null id
    are dropped, spans from duplicate rows are reported once, and empty input returns an empty DataFrame.
    """
    texts = select_texts_with_id(documents)
    scored = _score_candidates(_apply_labelers(texts), max_examples)
    accepted = scored.filter(
        col("kind").isin(*CERTAIN_KINDS) | (col("score") >= threshold)
    )
    rank = array_position(lit(list(KINDS)), col("kind")).alias("rank")
    ranked_span = struct(rank, "kind", "start", "end", "score")
    sorted_spans = transform(
        sort_array(collect_set(ranked_span)), lambda span: span.dropFields("rank")
    )
    spans_by_doc = accepted.groupBy("doc_id").agg(sorted_spans.alias("spans"))
    all_documents = (
        texts.select("doc_id").distinct().join(spans_by_doc, "doc_id", "left")
    )
    return all_documents.withColumn("spans", coalesce("spans", array()))


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with a ``[KIND]`` placeholder. Overlapping spans produce a single placeholder."""

    def make_state(redacted: Column, position: Column) -> Column:
        return struct(redacted.alias("done"), position.cast("int").alias("position"))

    def redact_span(state: Column, span: Column) -> Column:
        position = state["position"]
        placeholder = format_string("[%s]", upper(span["kind"]))
        segment = concat(
            text.substr(position + 1, span["start"] - position), placeholder
        )
        suffix = when(span["start"] >= position, segment).otherwise("")
        return make_state(
            concat(state["done"], suffix), greatest(position, span["end"])
        )

    def append_remainder(state: Column) -> Column:
        return concat(state["done"], substr(text, state["position"] + 1))

    sortable_spans = transform(
        spans,
        lambda span: struct(*(span[name].alias(name) for name in _SPAN_SORT_KEYS)),
    )
    return aggregate(
        sort_array(sortable_spans),
        make_state(lit(""), lit(0)),
        redact_span,
        append_remainder,
    )
