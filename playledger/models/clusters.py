"""K-means clustering of players by activity, ad views and spend."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count_if,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from playledger.functions.money import total
from playledger.operators.sampling import DEFAULT_SEED
from playledger.sources.scratch import materialize
from playledger.vocabulary import USER

CLUSTER_FEATURES = (
    "days_active",
    "gameplay_event_count",
    "ad_impression_count",
    "iap_revenue_usd",
)

_MAX_ITERATIONS = 500


def build_player_features(user_days: DataFrame) -> DataFrame:
    """Aggregate lifetime activity, ad impressions and spend per player."""
    return user_days.groupBy(USER).agg(
        count_if("is_active_today").alias("days_active"),
        F.sum("gameplay_event_count").alias("gameplay_event_count"),
        F.sum("ad_impression_count").alias("ad_impression_count"),
        total("iap_revenue_usd").alias("iap_revenue_usd"),
    )


def _nearest_centroid(
    point: Sequence[Column], centroids: Sequence[Sequence[float]]
) -> Column:
    distances = array(
        *(sum((x - c) ** 2 for x, c in zip(point, centroid)) for centroid in centroids)
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def with_cluster(
    features: DataFrame, k: int = 5, restarts: int = 2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a ``cluster`` column using k-means on the log-transformed, standardised features.

    Most players share a feature vector with many others, so training uses distinct points weighted by count.
    The lowest-cost model from ``restarts`` runs is used. Clusters are numbered from least to most active.
    """
    log_features = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in CLUSTER_FEATURES
    ]
    means, stddevs = features.agg(
        array(*map(avg, log_features)), array(*map(stddev_pop, log_features))
    ).first()
    if not any(stddevs):
        return features.withColumn("cluster", lit(0))
    point = [
        (x - mean) / stddev if stddev else lit(0.0)
        for x, mean, stddev in zip(log_features, means, stddevs)
    ]

    point_counts = (
        features.groupBy(array(*point).alias("point"))
        .count()
        .sortWithinPartitions("point")
    )
    points = materialize(
        point_counts.select(array_to_vector("point").alias("features"), "count")
    )
    # With few points, an initialisation step may add only one centroid, and MLlib fails if it finds too few.
    estimator = KMeans(
        k=min(k, points.count()),
        initSteps=k,
        weightCol="count",
        maxIter=_MAX_ITERATIONS,
    )
    models = [
        estimator.setSeed(seed + attempt).fit(points) for attempt in range(restarts)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= _MAX_ITERATIONS:
        raise ArithmeticError(
            f"the clusters did not settle in {_MAX_ITERATIONS} passes"
        )
    return features.withColumn(
        "cluster",
        _nearest_centroid(
            point, sorted(c.tolist() for c in best_model.clusterCenters())
        ),
    )
