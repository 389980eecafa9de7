"""Helpers for selecting training data and fitting logistic regression models."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from playledger.llm.documents import select_texts
from playledger.sources.scratch import materialize

_MAX_ITERATIONS = 2000


def is_held_out() -> Column:
    """Return a predicate for the deterministic 20% of documents held out for classifier evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def clean_labels(labels: DataFrame) -> DataFrame:
    """Deduplicate to one ``label`` per ``doc_id``, dropping labels other than 0 and 1 and resolving conflicts to 1."""
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_examples`` valid labels, sampled by id hash.

    The limit keeps the labels small enough to broadcast, which avoids shuffling the text.
    """
    sampled_labels = materialize(
        clean_labels(labels).orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    return select_texts(documents).join(broadcast(sampled_labels), "doc_id")


def fit_logistic(
    examples: DataFrame, penalty: float, intercept: bool = True, tolerance: float = 1e-6
) -> LogisticRegressionModel:
    """Fit a logistic regression of ``label`` on ``features``, weighted by ``weight``. Raise if it does not converge.

    ``penalty`` is the L2 strength: the objective is the summed loss plus ``penalty / 2`` times the squared L2 norm.
    """
    total_weight = examples.agg(F.sum("weight")).first()[0]
    model = LogisticRegression(
        weightCol="weight",
        regParam=penalty / total_weight,
        fitIntercept=intercept,
        standardization=False,
        tol=tolerance,
        maxIter=_MAX_ITERATIONS,
    ).fit(examples)
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        raise ArithmeticError(
            f"the logistic fit did not settle in {_MAX_ITERATIONS} iterations"
        )
    return model
