"""Generalised linear models, trained with MLlib, stored as a single row and scored as a column expression."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    create_map,
    exp,
    expm1,
    greatest,
    lit,
    log1p,
)

from playledger.sources.scratch import cached

LABEL_COL = "label"

# The total ridge penalty is fixed, so it regularises small samples and has little effect on large ones.
_PRIOR_STRENGTH = 10.0
_MAX_ITERATIONS = 100

_INVERSE_LINKS = {
    "identity": lambda x: x,
    "logit": lambda x: 1 / (1 + exp(-x)),
    "log1p": lambda x: greatest(expm1(x), lit(0.0)),
}


@dataclass(frozen=True)
class LinearModel:
    """A model that predicts ``scale`` times the inverse link of a weighted sum of feature columns."""

    link: str
    intercept: float
    weights: Mapping[str, float] = field(default_factory=dict)
    scale: float = 1.0

    def predict(self) -> Column:
        """Return the prediction as an expression over the feature columns."""
        raw_score = sum(
            (col(name) * weight for name, weight in sorted(self.weights.items())),
            lit(self.intercept),
        )
        return _INVERSE_LINKS[self.link](raw_score) * self.scale

    def as_columns(self) -> list[Column]:
        """Serialise the model as literal columns for storage in a table."""
        weights = create_map(
            *(lit(item) for pair in self.weights.items() for item in pair)
        )
        return [
            lit(self.link).alias("link"),
            lit(self.intercept).alias("intercept"),
            weights.cast("map<string,double>").alias("weights"),
            lit(self.scale).alias("scale"),
        ]

    @classmethod
    def from_row(cls, row: Row) -> "LinearModel":
        """Load a model from a row written with ``as_columns``."""
        return cls(row.link, row.intercept, row.weights, row.scale)


def _profile_training_set(
    examples: DataFrame, features: Sequence[str]
) -> tuple[Row, list[str]]:
    """Return the training set's size and label statistics, and its varying features (none if the label is constant)."""
    profile = examples.agg(
        count("*").alias("size"),
        coalesce(avg(LABEL_COL), lit(0.0)).alias("mean"),
        *((F.max(name) > F.min(name)).alias(name) for name in (LABEL_COL, *features)),
    ).first()
    return profile, [name for name in features if profile[name] and profile[LABEL_COL]]


def _assemble_features(examples: DataFrame, features: Sequence[str]) -> DataFrame:
    return (
        VectorAssembler(inputCols=features, outputCol="features")
        .transform(examples)
        .select("features", LABEL_COL)
    )


def fit_chance(examples: DataFrame, features: Sequence[str]) -> LinearModel:
    """Fit a logistic regression on a 0/1 ``label``, or predict the base rate if the label or all features are constant.

    With so few features, iteratively reweighted least squares needs a few iterations where L-BFGS needs dozens.
    """
    profile, feature_cols = _profile_training_set(examples, features)
    if not feature_cols:
        return LinearModel("identity", profile.mean)
    reg_param = _PRIOR_STRENGTH / (profile.size * profile.mean * (1 - profile.mean))
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=reg_param, maxIter=_MAX_ITERATIONS, tol=1e-5
    )
    with cached(_assemble_features(examples, feature_cols)) as vectors:
        fitted = estimator.fit(vectors)
    if fitted.summary.numIterations >= _MAX_ITERATIONS:
        raise ArithmeticError(
            f"the logistic regression did not settle in {_MAX_ITERATIONS} passes"
        )
    return LinearModel(
        "logit",
        fitted.intercept,
        dict(zip(feature_cols, map(float, fitted.coefficients))),
    )


def fit_amount(examples: DataFrame, features: Sequence[str]) -> LinearModel:
    """Fit a ridge regression on the logarithm of a heavy-tailed ``label``.

    Without the log transform, a few whales would dominate the weights. Predictions are non-negative and
    rescaled to match the sum of the training labels, which the log model alone would underestimate.
    """
    profile, feature_cols = _profile_training_set(examples, features)
    if not feature_cols or profile.mean <= 0:
        return LinearModel("identity", max(profile.mean, 0.0))
    log_examples = examples.withColumn(LABEL_COL, log1p(greatest(LABEL_COL, lit(0.0))))
    fitted = LinearRegression(
        solver="normal", regParam=_PRIOR_STRENGTH / profile.size
    ).fit(_assemble_features(log_examples, feature_cols))
    model = LinearModel(
        "log1p",
        fitted.intercept,
        dict(zip(feature_cols, map(float, fitted.coefficients))),
    )
    return replace(
        model, scale=profile.mean / examples.agg(avg(model.predict())).first()[0]
    )
