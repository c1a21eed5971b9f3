"""Market and sentiment regime detection using k-means on standardized panel features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from marketpanel.functions.literals import typed_literal
from marketpanel.operators.panel import clean_rows
from marketpanel.research.samples import nullify_non_finite
from marketpanel.session import checkpoint
from marketpanel.sources.schemas import PANEL_KEY

REGIME_FEATURES = (
    "price_momentum_6",
    "realized_vol_6",
    "sentiment_mean",
    "controversy_score",
)

Centroids = list[list[float]]

_ROWS_PER_TASK = 100_000
_MIN_TASKS = 8
_MAX_TASKS = 20_000
_MAX_ITERATIONS = 200


def find_regimes(
    panel: DataFrame,
    features: Sequence[str] = REGIME_FEATURES,
    num_regimes: int = 4,
    tolerance: float = 0.005,
    seed: int = 7,
) -> DataFrame:
    """Return the regime and centroid distance of each clean row with complete features.

    Regimes are numbered by descending size. MLlib's k-means provides the initial centroids, which
    are refined until no regime is empty, each centroid is the mean of its rows, and the fraction
    of rows closer to another centroid is at most `tolerance`.
    """
    points, row_count = _standardize_features(
        clean_rows(nullify_non_finite(panel, features), *features), features
    )
    centroids = [[0.0] * len(features)]
    if row_count > 1:
        vectors = points.select(array_to_vector("point").alias("features"))
        model = KMeans(k=num_regimes, seed=seed, tol=5e-3, maxIter=50).fit(vectors)
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]

    for _ in range(_MAX_ITERATIONS):
        assigned = _assign_nearest_centroid(points, centroids, "cluster")
        cluster_stats = _collect_cluster_stats(assigned, len(features))
        means = [stats.mean for stats in cluster_stats]
        rank_by_cluster = {
            stats.cluster: rank for rank, stats in enumerate(cluster_stats, start=1)
        }
        regime_ids = [
            rank_by_cluster.get(cluster) for cluster in range(1, len(centroids) + 1)
        ]
        regime = F.element_at(typed_literal(regime_ids, "array<int>"), F.col("cluster"))
        labelled = _assign_nearest_centroid(
            assigned.withColumn("regime", regime), means or centroids, "nearest"
        )
        labelled = labelled.withColumn(
            "distance", F.sqrt(F.element_at("squares", F.col("regime")))
        )

        extra_centroids = (
            _farthest_point(labelled, cluster_stats) if len(means) < num_regimes else []
        )
        if (
            not extra_centroids
            and labelled.filter("regime != nearest").count() <= tolerance * row_count
        ):
            return labelled.select(
                *PANEL_KEY, F.col("regime").cast("bigint"), "distance"
            )
        centroids = means + extra_centroids
    raise RuntimeError(f"the regimes did not settle in {_MAX_ITERATIONS} passes")


def _standardize_features(
    df: DataFrame, features: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the features as z-score arrays, along with the row count.

    Rows are partitioned and sorted by key alone so that seeded sampling is reproducible.
    """
    stat_exprs = [
        F.array(F.avg(name), F.when(F.min(name) < F.max(name), F.stddev_samp(name)))
        for name in features
    ]
    row_count, *feature_stats = df.agg(F.count("*"), *stat_exprs).first()
    z_scores = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(features, feature_stats)
    ]
    num_partitions = min(max(row_count // _ROWS_PER_TASK, _MIN_TASKS), _MAX_TASKS)
    points = df.select(*PANEL_KEY, F.array(*z_scores).alias("point"))
    return (
        checkpoint(
            points.repartition(num_partitions, *PANEL_KEY).sortWithinPartitions(
                *PANEL_KEY
            )
        ),
        row_count,
    )


def _assign_nearest_centroid(
    points: DataFrame, centroids: Centroids, name: str
) -> DataFrame:
    """Add the squared distance to each centroid and the 1-based index of the nearest one."""
    distances_sql = ", ".join(
        " + ".join(
            f"pow(point[{axis}] - {value!r}D, 2)" for axis, value in enumerate(centroid)
        )
        for centroid in centroids
    )
    nearest = F.array_position("squares", F.array_min("squares")).cast("int")
    return points.withColumn("squares", F.expr(f"array({distances_sql})")).withColumn(
        name, nearest
    )


def _collect_cluster_stats(assigned: DataFrame, num_features: int) -> list[Row]:
    """Collect summary statistics for each non-empty cluster, largest first."""
    coords = [F.get("point", axis) for axis in range(num_features)]
    clusters = assigned.groupBy("cluster").agg(
        F.count("*").alias("size"),
        F.array(*(F.avg(coord) for coord in coords)).alias("mean"),
        F.array_max(F.array(*(F.min(coord) < F.max(coord) for coord in coords))).alias(
            "varies"
        ),
    )
    return sorted(clusters.collect(), key=lambda stats: (-stats.size, stats.cluster))


def _farthest_point(labelled: DataFrame, cluster_stats: Sequence[Row]) -> Centroids:
    """Select the point farthest from its centroid to reseed an empty regime.

    Return an empty list if every cluster has only one distinct point.
    """
    splittable_clusters = [stats.cluster for stats in cluster_stats if stats.varies]
    candidates = labelled.filter(F.col("cluster").isin(splittable_clusters))
    return [
        row.point for row in candidates.orderBy(F.desc("distance"), *PANEL_KEY).take(1)
    ]
