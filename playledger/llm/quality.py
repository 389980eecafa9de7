"""An interpretable, rule-based document quality classifier (RuleFit).

A random forest is trained on text statistics. Each root-to-node path becomes a conjunctive rule,
lasso logistic regression selects a sparse subset of the rules, and the selected rules are compiled
into one Spark expression (Friedman and Popescu, "Predictive learning via rule ensembles", 2008).
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, exp, expr, lit, when

from playledger.llm.documents import (
    map_batches,
    select_texts,
    unique_column_name,
    text_or_empty,
)
from playledger.llm.lasso import fit_lasso_to_patterns
from playledger.llm.text_statistics import STATISTICS, text_statistics
from playledger.llm.training import clean_labels
from playledger.operators.screening import prefilter_by_key_hash
from playledger.sources.scratch import materialize

_BRANCH = re.compile(r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE)
_EXAMPLES_PER_TASK = 50_000
_LABEL_SLOTS = 1 << 20

# (statistic name, operator, threshold), where the operator is "<=" or ">".
Condition = tuple[str, str, float]


@dataclass(frozen=True, order=True)
class Rule:
    """A conjunction of threshold conditions on text statistics."""

    conditions: tuple[Condition, ...]

    @classmethod
    def along(cls, path: Sequence[Condition]) -> "Rule":
        """Build a rule from a tree path, keeping only the tightest threshold per statistic and operator."""
        tightest = {}
        for statistic, op, threshold in path:
            pick_tighter = min if op == "<=" else max
            tightest[statistic, op] = pick_tighter(
                threshold, tightest.get((statistic, op), threshold)
            )
        return cls(
            tuple(sorted((*key, threshold) for key, threshold in tightest.items()))
        )

    def holds(self, stats_col: str) -> Column:
        """Return the rule as a predicate on the struct column named ``stats_col``."""
        predicates = (
            f"{stats_col}.{name} {op} {threshold!r}D"
            for name, op, threshold in self.conditions
        )
        return expr(" AND ".join(predicates))

    def __str__(self) -> str:
        return " and ".join(
            f"{name} {op} {threshold:.4g}" for name, op, threshold in self.conditions
        )


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log-odds of good quality are ``intercept`` plus the weights of the matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, stats_col: str) -> Column:
        """Return the probability of good quality as an expression on the struct column named ``stats_col``."""
        terms = (
            when(rule.holds(stats_col), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        return "\n".join(
            [
                f"{self.intercept:+.2f} always",
                *(f"{weight:+.2f} if {rule}" for rule, weight in ranked),
            ]
        )


def parse_tree_rules(debug_string: str) -> Iterator[Rule]:
    """Yield a rule for each branch in a Spark tree model's debug string, where indentation encodes depth."""
    path: list[tuple[int, Condition]] = []
    for indent, feature, op, threshold in _BRANCH.findall(debug_string):
        path = [node for node in path if node[0] < len(indent)]
        path.append((len(indent), (STATISTICS[int(feature)], op, float(threshold))))
        yield Rule.along([condition for _, condition in path])


def _build_training_examples(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``statistics`` for each labelled document.

    Statistics are computed on the prefiltered documents before the label join, so the text is never shuffled.
    """
    valid_labels = materialize(
        clean_labels(labels.select(col("doc_id").cast("long").alias("doc_id"), "label"))
    )
    texts = prefilter_by_key_hash(
        select_texts(documents), valid_labels, ["doc_id"], _LABEL_SLOTS
    )
    stats_df = texts.select("doc_id", text_statistics(col("text")).alias("statistics"))
    return materialize(
        stats_df.groupBy("doc_id")
        .agg(F.max("statistics").alias("statistics"))
        .join(valid_labels, "doc_id")
    )


def _generate_candidate_rules(
    examples: DataFrame, num_examples: int, num_trees: int, max_depth: int
) -> list[Rule]:
    # Bagging depends on partitioning and row order, so repartition and sort to be independent of the input layout.
    sorted_df = examples.repartition(
        math.ceil(num_examples / _EXAMPLES_PER_TASK), "doc_id"
    ).sortWithinPartitions("doc_id")
    features = array_to_vector(array("statistics.*")).alias("features")
    forest = RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=512,
        featureSubsetStrategy="0.5",
        minInstancesPerNode=2,
        seed=1,
    )
    return sorted(
        set(
            parse_tree_rules(
                forest.fit(sorted_df.select("label", features)).toDebugString
            )
        )
    )


def _count_rule_patterns(examples: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the ``count`` of examples per distinct ``pattern``, a bitmask of the label and the matching rules.

    Most candidate rules will be discarded, so they are evaluated in NumPy instead of compiled to Spark expressions.
    """
    conjunctions = [rule.conditions for rule in rules]

    def encode_patterns(batch: pa.RecordBatch) -> dict:
        columns = {name: batch[name].to_numpy() for name in batch.column_names}
        rule_masks = [
            np.all(
                [
                    (columns[name] > threshold) == (op == ">")
                    for name, op, threshold in conditions
                ],
                axis=0,
            )
            for conditions in conjunctions
        ]
        return {
            "pattern": [
                bits.tobytes()
                for bits in np.packbits([columns["label"] == 1, *rule_masks], axis=0).T
            ]
        }

    patterns_df = map_batches(
        examples.select("label", "statistics.*"),
        lambda batches: map(encode_patterns, batches),
        "pattern binary",
    )
    return materialize(patterns_df.groupBy("pattern").count())


def fit_rule_ensemble(
    documents: DataFrame,
    labels: DataFrame,
    *,
    num_trees: int = 24,
    max_depth: int = 5,
    penalty: float = 0.5,
) -> RuleEnsemble:
    """Fit a rule ensemble on all of ``labels`` (``doc_id``, ``label``; 1 means good quality).

    A higher lasso ``penalty`` selects fewer rules. Null labels are ignored, and documents are deduplicated by id,
    keeping the text with the most words.

    If either class has no examples, the ensemble has no rules and scores every text with the smoothed
    positive rate, which is 0.5 when there are no examples at all.
    """
    examples = _build_training_examples(documents, labels)
    num_good, num_bad = examples.agg(
        *(count_if(col("label") == label) for label in (1, 0))
    ).first()
    rules = (
        _generate_candidate_rules(examples, num_good + num_bad, num_trees, max_depth)
        if num_good and num_bad
        else []
    )
    if not rules:
        return RuleEnsemble(math.log((num_good + 1) / (num_bad + 1)), {})
    intercept, weights = fit_lasso_to_patterns(
        _count_rule_patterns(examples, rules), len(rules), penalty
    )
    return RuleEnsemble(
        intercept,
        {rule: float(weight) for rule, weight in zip(rules, weights) if weight},
    )


def score_quality(documents: DataFrame, ensemble: RuleEnsemble) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for every input row, including duplicates and null ids.

    Texts are never truncated. A null text is treated as empty, with 0 for every statistic.
    """
    stats_df = select_texts(documents).select(
        "doc_id", text_statistics(col("text")).alias("statistics")
    )
    return stats_df.select("doc_id", ensemble.score("statistics").alias("score"))


def drop_low_quality(
    documents: DataFrame, ensemble: RuleEnsemble, threshold: float
) -> DataFrame:
    """Return the rows whose ``score_quality`` score is at least ``threshold``, unchanged and without a shuffle."""
    stats_col = unique_column_name(documents, "statistics")
    stats_df = documents.withColumn(stats_col, text_statistics(text_or_empty()))
    return stats_df.filter(ensemble.score(stats_col) >= threshold).drop(stats_col)
