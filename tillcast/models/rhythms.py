"""Cluster shops by weekday and hourly payment patterns so that similar shops can share a model."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillcast.concurrency import map_concurrently
from tillcast.functions.wide import double_literal, sum_sql
from tillcast.operators.counts import filter_countable_events
from tillcast.sources.readers import read_payments
from tillcast.sources.writers import materialize

_SLOTS = [
    *(f"weekday = {day}" for day in range(7)),
    *(f"hour = {hour}" for hour in range(24)),
]
# Convergence threshold: the maximum fraction of shops that may be closer to another cluster's mean.
_MAX_MISPLACED = 0.01


def rhythm_profiles(payments: DataFrame, min_payments: int = 100) -> DataFrame:
    """Build a ``profile`` for each shop with at least ``min_payments`` payments.

    The profile holds the fraction of payments on each of the 7 weekdays and in each of the 24 hours.
    """
    events = filter_countable_events(payments).withColumns(
        {"weekday": F.weekday("event_date"), "hour": F.hour("timestamp")}
    )
    fractions = F.expr(
        f"array({', '.join(f'count_if({slot}) / count(*)' for slot in _SLOTS)})"
    )
    profiles = events.groupBy("shop_id").agg(
        F.count("*").alias("pay_events"), fractions.alias("profile")
    )
    return profiles.filter(F.col("pay_events") >= min_payments)


def cluster_profiles(profiles: DataFrame, k: int = 6, restarts: int = 3) -> DataFrame:
    """Group shops into ``k`` non-empty clusters with k-means, or fewer if there are fewer distinct profiles.

    ``cluster_id`` is the smallest shop id in the cluster. ``squared_distance`` is measured to its mean profile.
    """
    profiles = materialize(profiles, "rhythm-profiles")
    if profiles.isEmpty():
        return profiles.selectExpr(
            "shop_id", "pay_events", "shop_id AS cluster_id", "0D AS squared_distance"
        )
    features = profiles.select(array_to_vector("profile").alias("features"))
    estimators = [KMeans(k=k, seed=seed, tol=1e-3) for seed in range(restarts)]
    models = map_concurrently(
        profiles.sparkSession, lambda estimator: estimator.fit(features), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    assigned, clusters = _run_kmeans(
        profiles, [centroid.tolist() for centroid in best_model.clusterCenters()], k
    )
    cluster_index = F.col("cluster")
    return assigned.select(
        "shop_id",
        "pay_events",
        F.lit([cluster.first_shop for cluster in clusters])[cluster_index]
        .cast("long")
        .alias("cluster_id"),
        _squared_distances([cluster.mean for cluster in clusters])[cluster_index].alias(
            "squared_distance"
        ),
    )


def _run_kmeans(
    profiles: DataFrame, centroids: list[list[float]], k: int
) -> tuple[DataFrame, list[Row]]:
    """Iterate to convergence with as many of the ``k`` clusters as possible, and return assignments and summaries.

    MLlib may leave a cluster empty. The profile farthest from its centroid then seeds a new one.
    Every iteration lowers the sum of squared distances, so only rounding errors can cause a cycle.
    """
    seen_centroids = []
    while centroids not in seen_centroids:
        seen_centroids.append(centroids)
        clusters = sorted(
            _summarise_clusters(_assign_clusters(profiles, centroids)).collect()
        )
        centroids = [centroids[cluster.cluster] for cluster in clusters]
        assigned = _assign_clusters(profiles, centroids)
        means = [cluster.mean for cluster in clusters]
        seed_candidates = [cluster.farthest for cluster in clusters if cluster.is_mixed]
        if len(clusters) < k and seed_candidates:
            centroids.append(max(seed_candidates).profile)
        elif _misplaced_share(assigned, means) <= _MAX_MISPLACED:
            return assigned, clusters
        else:
            centroids = means
    raise ArithmeticError(
        "the clusters do not settle, because the profiles differ by no more than rounding errors"
    )


def _assign_clusters(profiles: DataFrame, centroids: list[list[float]]) -> DataFrame:
    return profiles.withColumn("distances", _squared_distances(centroids)).selectExpr(
        "*",
        "array_min(distances) AS distance",
        "int(array_position(distances, distance)) - 1 AS cluster",
    )


def _misplaced_share(assigned: DataFrame, means: list[list[float]]) -> float:
    reassigned = _assign_clusters(
        assigned.selectExpr("profile", "cluster AS own"), means
    )
    return reassigned.selectExpr("avg(int(cluster <> own))").first()[0]


def _summarise_clusters(assigned: DataFrame) -> DataFrame:
    return assigned.groupBy("cluster").agg(
        F.min("shop_id").alias("first_shop"),
        F.expr(
            f"array({', '.join(f'avg(profile[{slot}])' for slot in range(len(_SLOTS)))}) AS mean"
        ),
        (F.min("profile") != F.max("profile")).alias("is_mixed"),
        F.max(F.struct("distance", "profile")).alias("farthest"),
    )


def _squared_distances(centroids: list[list[float]]) -> Column:
    diffs = (
        [
            f"(profile[{slot}] - {double_literal(value)})"
            for slot, value in enumerate(centroid)
        ]
        for centroid in centroids
    )
    return F.array(
        *(
            F.expr(sum_sql(f"{diff} * {diff}" for diff in centroid_diffs))
            for centroid_diffs in diffs
        )
    )


def shop_rhythm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group shops into up to six clusters by their weekday and hourly payment patterns."""
    return cluster_profiles(rhythm_profiles(read_payments(spark, data_dir)))
