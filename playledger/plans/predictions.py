"""Jobs that train, save and apply the player models."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from playledger.functions.money import cast_decimals_to_double
from playledger.models import clusters, predictors
from playledger.models.linear import LABEL_COL, LinearModel
from playledger.models.predictors import PREDICTION_COL, Predictor
from playledger.plans.warehouse import open_warehouse
from playledger.sources.scratch import materialize, resolve_output_dir
from playledger.sources.tables import StoredTable
from playledger.vocabulary import USER

log = logging.getLogger(__name__)


def open_model_table(spark: SparkSession, models_dir: str, name: str) -> StoredTable:
    """Return the single-row table holding a model's parameters and its holdout metrics (``quality``)."""
    return StoredTable(spark, f"{models_dir}/{name}_model")


def _load_examples(
    spark: SparkSession, data_dir: str, predictor: Predictor
) -> DataFrame:
    warehouse = open_warehouse(spark, data_dir)
    return predictor.examples(
        warehouse.player_days_with(predictors.feature_measures()), warehouse.horizon
    )


def _train_and_score(
    spark: SparkSession, data_dir: str, out_dir: str | None, predictor: Predictor
) -> DataFrame:
    """Train a model, save it with its holdout metrics, and return all examples with predictions."""
    examples = materialize(_load_examples(spark, data_dir, predictor))
    model = predictor.train(examples)
    scored_df = examples.withColumn(PREDICTION_COL, model.predict())
    table = open_model_table(spark, resolve_output_dir(spark, out_dir), predictor.name)
    table.replace(
        predictor.assess(scored_df).select(
            *model.as_columns(), struct("*").alias("quality")
        )
    )
    log.info(
        "%s on held-out players: %s",
        predictor.name,
        table.read().first().quality.asDict(),
    )
    return scored_df


def score_players(
    spark: SparkSession, data_dir: str, models_dir: str, model: str
) -> DataFrame:
    """Apply a saved model to every player with enough tenure, whether or not their outcome is known.

    ``model`` is ``day1_return``, ``payer_propensity`` or ``later_revenue``.
    """
    saved_model = LinearModel.from_row(
        open_model_table(spark, models_dir, model).read().first()
    )
    examples = _load_examples(spark, data_dir, predictors.PREDICTORS[model])
    return examples.select(USER, saved_model.predict().alias(PREDICTION_COL))


def _select_propensity_scores(scored_df: DataFrame, label_alias: str) -> DataFrame:
    labelled_df = scored_df.filter(col(LABEL_COL).isNotNull())
    return labelled_df.select(
        USER,
        "is_test",
        (col(LABEL_COL) > 0).alias(label_alias),
        col(PREDICTION_COL).alias("score"),
    )


def day1_return_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict day-1 retention from a player's first-day activity, to target re-engagement."""
    return _select_propensity_scores(
        _train_and_score(spark, data_dir, out_dir, predictors.DAY1_RETURN), "returned"
    )


def payer_propensity_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict purchase propensity on days 2 to 30 from a player's first two days, to target offers."""
    return _select_propensity_scores(
        _train_and_score(spark, data_dir, out_dir, predictors.PAYER_PROPENSITY),
        "bought",
    )


def ltv_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast each player's revenue on days 8 to 30 from their first week, to evaluate campaigns early."""
    scored_df = _train_and_score(spark, data_dir, out_dir, predictors.LATER_REVENUE)
    revenue_cols = [
        "early_usd",
        col(LABEL_COL).alias("later_usd"),
        col(PREDICTION_COL).alias("forecast_usd"),
    ]
    return cast_decimals_to_double(scored_df.select(USER, "is_test", *revenue_cols))


def player_clusters(
    spark: SparkSession, data_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Assign players to five clusters that separate ad-engaged non-payers from spenders and one-time players."""
    features = materialize(
        clusters.build_player_features(
            open_warehouse(spark, data_dir, marts_dir).user_days
        )
    )
    return cast_decimals_to_double(clusters.with_cluster(features))
