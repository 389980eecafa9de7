"""Document- and sentence-level toxicity detection, trained on document labels only (multiple-instance learning).

Each document is a bag of sentences. A logistic model predicts each sentence's toxicity probability from its
words, and a document is toxic if any of its sentences is (noisy-OR). Training maximises the likelihood of the
document labels, which concentrates the weight on the few words that toxic documents have in common.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, countDistinct, desc, sqrt

from playledger.llm.documents import map_chunks, select_texts
from playledger.llm.training import sample_labelled_documents
from playledger.llm.words import (
    CharacterTable,
    TextBatch,
    Words,
    sizes_to_offsets,
    mix64,
)
from playledger.sources.scratch import materialize

_IS_TERMINATOR = CharacterTable(lambda character: character in ".!?…", np.bool_)
_IS_BREAK = CharacterTable(lambda character: character in "\n。！？", np.bool_)
_IS_SPACE = CharacterTable(str.isspace, np.bool_)
# Minimum z-scores of a word's frequency in toxic documents for it to be a candidate and a strong indicator.
_SUSPECT_EXCESS = 3
_EVIDENT_EXCESS = 8
_LOWEST_BIAS = -15.0
_PATIENCE = 25


def _find_sentence_breaks(batch: TextBatch) -> np.ndarray:
    """Return the offsets of newlines, full-width terminators, and whitespace following any other terminator."""
    offsets = []
    for start, code_points in batch.stretches():
        is_break = _IS_BREAK[code_points]
        after_terminator = np.flatnonzero(_IS_TERMINATOR[code_points]) + 1
        is_break[after_terminator] |= _IS_SPACE[code_points[after_terminator]]
        offsets.append(np.flatnonzero(is_break) + start)
    return np.concatenate(offsets)


@dataclass(frozen=True)
class _Sentences:
    """The sentences with at least one word in a chunk of texts. Offsets are relative to the batch."""

    words: Words
    of_word: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "_Sentences":
        words = Words.of(texts)
        breaks = _find_sentence_breaks(words.batch)
        words_before = np.searchsorted(words.starts, breaks)
        word_counts = np.diff(words_before, prepend=0)
        non_empty = np.flatnonzero(word_counts)
        starts = words.starts[words_before[non_empty] - word_counts[non_empty]]
        sentence_ids = np.repeat(np.arange(len(non_empty)), word_counts[non_empty])
        return cls(
            words, sentence_ids, words.batch.text_at(starts), starts, breaks[non_empty]
        )

    def mentions(self, vocabulary: pd.Index) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence id, vocabulary term id) pairs as two arrays, sorted by sentence."""
        term_ids = vocabulary.get_indexer(self.words.hashes.view(np.int64))
        in_vocabulary = np.flatnonzero(term_ids >= 0)
        stride = len(vocabulary) + 1
        return np.divmod(
            np.unique(self.of_word[in_vocabulary] * stride + term_ids[in_vocabulary]),
            stride,
        )


@dataclass(frozen=True)
class NoisyOrModel:
    """A model where a sentence's log-odds are ``bias`` plus the weights of its distinct ``vocabulary`` words."""

    vocabulary: pd.Index
    weights: np.ndarray
    bias: float


def _select_candidate_words(
    examples: DataFrame, toxic_rate: float, max_words: int
) -> pd.Series:
    """Return the z-scores of the words most overrepresented in toxic documents, indexed by word hash.

    Toxic documents count once if a word's first occurrence in each has the same neighbouring words. Otherwise
    every rare word in a text with many near duplicates would get an inflated score.
    """

    def count_words(chunk: pa.RecordBatch) -> dict:
        words = Words.of(chunk["text"].to_pylist())
        text_indices = words.owners
        hashes = words.hashes.view(np.int64)
        is_first = ~pd.Series(hashes + text_indices).duplicated().to_numpy()
        is_toxic = chunk["label"].to_numpy()[text_indices] == 1
        contexts = (mix64(np.roll(words.hashes, 1)) + np.roll(words.hashes, -1)).view(
            np.int64
        )
        # Clear the context of each text's first and last word, since it includes a word from another text.
        contexts[
            (text_indices != np.roll(text_indices, 1))
            | (text_indices != np.roll(text_indices, -1))
        ] = contexts[:1] = contexts[-1:] = 0
        toxic_positions = np.flatnonzero(is_first & is_toxic)
        clean_hashes, clean_counts = np.unique(
            hashes[is_first & ~is_toxic], return_counts=True
        )
        return {
            "word": np.append(hashes[toxic_positions], clean_hashes),
            "context": pa.concat_arrays(
                [
                    pa.array(contexts[toxic_positions]),
                    pa.nulls(len(clean_hashes), pa.int64()),
                ]
            ),
            "clean": np.append(np.zeros(len(toxic_positions), np.int64), clean_counts),
        }

    counts_df = map_chunks(examples, count_words, "word long, context long, clean long")
    toxic_count = countDistinct("context")
    totals_df = counts_df.groupBy("word").agg(
        toxic_count.alias("toxic"), (toxic_count + F.sum("clean")).alias("documents")
    )
    expected = col("documents") * toxic_rate
    z_score = (col("toxic") - expected) / sqrt(expected * (1 - toxic_rate))
    candidates_df = totals_df.where(
        (col("toxic") >= 2) & (z_score >= _SUSPECT_EXCESS)
    ).select("word", z_score.alias("excess"))
    table = candidates_df.orderBy(desc("excess"), "word").limit(max_words).toArrow()
    return pd.Series(table["excess"].to_numpy(), table["word"].to_numpy())


@dataclass(frozen=True)
class _Bags:
    """Training documents as bags of sentences.

    Sentences with no vocabulary words all have the same score, so only their count is stored.
    """

    is_toxic: np.ndarray
    plain_sentences: np.ndarray
    bag_of_sentence: np.ndarray
    sentence_of_mention: np.ndarray
    term_of_mention: np.ndarray

    @classmethod
    def of(cls, examples: DataFrame, vocabulary: pd.Index) -> "_Bags":
        def extract_features(chunk: pa.RecordBatch) -> dict:
            sentences = _Sentences.of(chunk["text"].to_pylist())
            sentence_ids, term_ids = sentences.mentions(vocabulary)
            sentence_offsets = np.searchsorted(
                sentences.owners, np.arange(len(chunk) + 1)
            )
            mention_offsets = np.searchsorted(sentence_ids, sentence_offsets)
            return {
                "doc_id": chunk["doc_id"],
                "label": chunk["label"],
                "size": np.diff(sentence_offsets),
                "sentences": pa.ListArray.from_arrays(
                    mention_offsets,
                    sentence_ids - sentence_offsets[sentences.owners[sentence_ids]],
                ),
                "terms": pa.ListArray.from_arrays(mention_offsets, term_ids),
            }

        schema = (
            "doc_id long, label int, size long, sentences array<int>, terms array<int>"
        )
        table = (
            map_chunks(examples, extract_features, schema)
            .toArrow()
            .sort_by("doc_id")
            .combine_chunks()
        )
        bag_sizes = table["size"].to_numpy()
        bag_ids = pc.list_parent_indices(table["terms"]).to_numpy()
        global_sentence_ids = (
            sizes_to_offsets(bag_sizes)[bag_ids]
            + pc.list_flatten(table["sentences"]).to_numpy()
        )
        _, first_mentions, dense_sentence_ids = np.unique(
            global_sentence_ids, return_index=True, return_inverse=True
        )
        unmatched_counts = bag_sizes - np.bincount(
            bag_ids[first_mentions], minlength=len(bag_sizes)
        )
        term_ids = pc.list_flatten(table["terms"]).to_numpy().astype(np.int64)
        return cls(
            table["label"].to_numpy() == 1,
            unmatched_counts,
            bag_ids[first_mentions],
            dense_sentence_ids,
            term_ids,
        )

    def loss_and_gradient(self, params: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the labels' negative log-likelihood and its gradient at ``params`` (word weights, then the bias).

        A sentence's hazard is -log(1 - p). Hazards are summed per bag, and a bag is clean with probability exp(-sum).
        """
        weights, bias = params[:-1], params[-1]
        hazards = np.logaddexp(
            0,
            bias + np.bincount(self.sentence_of_mention, weights[self.term_of_mention]),
        )
        baseline_hazard = np.logaddexp(0, bias)
        bag_hazards = (
            np.bincount(self.bag_of_sentence, hazards, len(self.is_toxic))
            + self.plain_sentences * baseline_hazard
        )
        toxic_probs = np.maximum(-np.expm1(-bag_hazards), 1e-12)
        loss = np.where(self.is_toxic, -np.log(toxic_probs), bag_hazards).sum()

        bag_grad = np.where(self.is_toxic, 1 - 1 / toxic_probs, 1.0)
        sentence_grad = bag_grad[self.bag_of_sentence] * -np.expm1(-hazards)
        weight_grad = np.bincount(
            self.term_of_mention, sentence_grad[self.sentence_of_mention], len(weights)
        )
        bias_grad = sentence_grad.sum() + bag_grad @ self.plain_sentences * -np.expm1(
            -baseline_hazard
        )
        return loss, np.append(weight_grad, bias_grad)


def _fit_weights(
    bags: _Bags,
    is_strong_indicator: np.ndarray,
    penalty: float,
    tolerance: float = 1e-4,
) -> np.ndarray:
    """Fit non-negative word weights with a lasso penalty and return them followed by the bias.

    One toxic word per document is enough to explain the labels, so lasso would drop every word that only
    co-occurs with others. Strong indicators are therefore initialised with high weights and not penalised,
    so only clean documents can lower their weights.

    Uses resilient backpropagation (Rprop): each parameter's step size grows while its gradient keeps the same
    sign, so rare words converge as fast as frequent ones. Training ends when the loss stops improving.
    """
    lower_bounds = np.append(np.zeros(len(is_strong_indicator)), _LOWEST_BIAS)
    penalties = np.append(np.where(is_strong_indicator, 0, penalty), 0)
    params = np.append(np.where(is_strong_indicator, 3 - _LOWEST_BIAS, 0), -5.0)
    step_sizes = np.full(len(params), 0.1)
    prev_signs = np.zeros(len(params))
    best_params = params
    best_loss = np.inf
    stalled_iterations = 0
    while stalled_iterations < _PATIENCE:
        loss, gradient = bags.loss_and_gradient(params)
        loss = loss + penalties @ params
        signs = np.sign(gradient + penalties)
        stalled_iterations += 1
        if loss < best_loss - tolerance * (1 + loss):
            best_params = params
            best_loss = loss
            stalled_iterations = 0
        signs[(params <= lower_bounds) & (signs > 0)] = 0
        sign_flipped = signs * prev_signs < 0
        step_sizes = np.minimum(
            step_sizes
            * np.select([sign_flipped, signs * prev_signs > 0], [0.5, 1.2], 1.0),
            1.0,
        )
        prev_signs = np.where(sign_flipped, 0, signs)
        params = np.maximum(params - prev_signs * step_sizes, lower_bounds)
    return best_params


def fit_noisy_or(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    vocabulary_size: int = 4096,
    penalty: float = 0.3,
) -> NoisyOrModel:
    """Fit a model on the full texts of up to ``max_examples`` of ``labels`` (``doc_id``, ``label``; 1 means toxic).

    Spark counts words and reduces each example to the positions of the top ``vocabulary_size`` candidate
    words. Only these positions are collected to the driver for training. Null labels are ignored and texts
    are deduplicated. If either class has no examples, the model flags nothing as toxic.
    """
    sample_df = sample_labelled_documents(documents, labels, max_examples)
    examples = materialize(
        sample_df.groupBy("text", "label").agg(F.min("doc_id").alias("doc_id"))
    )
    toxic_rate = examples.agg(avg("label")).first()[0]
    if toxic_rate in (None, 0, 1):
        return NoisyOrModel(pd.Index([], dtype=np.int64), np.zeros(0), _LOWEST_BIAS)
    z_scores = _select_candidate_words(examples, toxic_rate, vocabulary_size)
    params = _fit_weights(
        _Bags.of(examples, z_scores.index),
        z_scores.to_numpy() >= _EVIDENT_EXCESS,
        penalty,
    )
    nonzero_indices = np.flatnonzero(params[:-1])
    return NoisyOrModel(
        z_scores.index[nonzero_indices], params[nonzero_indices], float(params[-1])
    )


def score_toxicity(
    documents: DataFrame, model: NoisyOrModel, sentence_threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``offending`` sentences for every input row, including duplicates and null ids.

    The score is the probability that any sentence in the full text is toxic, or 0 for a null or empty text.
    Each sentence scoring at least ``sentence_threshold`` is listed with its own ``score`` and its ``start``
    and exclusive ``end`` offsets in code points. No shuffle is required.
    """

    def score_chunk(chunk: pa.RecordBatch) -> dict:
        sentences = _Sentences.of(chunk["text"].to_pylist())
        sentence_ids, term_ids = sentences.mentions(model.vocabulary)
        hazards = np.logaddexp(
            0,
            model.bias
            + np.bincount(sentence_ids, model.weights[term_ids], len(sentences.owners)),
        )
        toxic_probs = 1 - np.exp(-hazards)
        flagged = np.flatnonzero(toxic_probs >= sentence_threshold)
        text_indices = sentences.owners[flagged]
        text_starts = sentences.words.batch.bounds[text_indices]
        fields = [
            sentences.starts[flagged] - text_starts,
            sentences.ends[flagged] - text_starts,
            toxic_probs[flagged],
        ]
        toxic_spans = pa.StructArray.from_arrays(fields, ["start", "end", "score"])
        return {
            "doc_id": chunk["doc_id"],
            "score": 1 - np.exp(-np.bincount(sentences.owners, hazards, len(chunk))),
            "offending": pa.ListArray.from_arrays(
                np.searchsorted(text_indices, np.arange(len(chunk) + 1)), toxic_spans
            ),
        }

    schema = "doc_id long, score double, offending array<struct<start: long, end: long, score: double>>"
    return map_chunks(select_texts(documents), score_chunk, schema)
