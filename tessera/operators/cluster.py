"""K-means clustering with Spark ML, distances to centroids, and a k sweep.

Centroids are model-sized (k by the feature count), so they travel inside
expressions as literals: assigning and measuring a row needs no join.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import euclidean
from tessera.tables import persist_ordered


#: Distinct vectors from which on a single fit keeps every core busy.
MANY_VECTORS = 2_000_000


def _fit(vec: DataFrame, k: int, seed: int, max_iter: int = 100, tol: float = 1e-7) -> KMeansModel:
    """K-means of persisted ``_vectors``.

    If its input is persisted, Spark ML unpacks all vectors anew in every iteration,
    which takes most of the time. A filtered input doesn't count as persisted, so
    Spark ML keeps its own unpacked copy until the fit is done.
    """
    learner = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="vec", weightCol="rows")
    return learner.fit(_unpersisted(vec))


def _unpersisted(vec: DataFrame) -> DataFrame:
    return vec.where("rows > 0")  # which holds for all of them


def _at_a_time(vec: DataFrame, parallelism: int) -> int:
    """Fits to run at the same time: on many vectors one, since each keeps a copy of them."""
    return max(1, parallelism) if vec.count() < MANY_VECTORS else 1


def _vectors(df: DataFrame, features: str) -> DataFrame:
    """Distinct vectors with their number of rows: repeated rows weigh, but cost nothing more."""
    distinct = df.groupBy(F.col(features).alias("f")).agg(F.count(F.lit(1)).cast("double").alias("rows"))
    return persist_ordered(distinct.select(array_to_vector("f").alias("vec"), "rows"))


def fit_kmeans(
    df: DataFrame, k: int = 2, seed: int = 42, max_iter: int = 100, tol: float = 1e-7, features: str = "features"
) -> KMeansModel:
    """K-means (k-means|| start) on the unscaled ``features`` array column,
    iterated until no centroid moves more than ``tol``.

    Near-identical rows can leave fewer than ``k`` distinct starting centres,
    giving fewer clusters; the default row solver handles that. The vectors
    are persisted for the iterations and released after.
    """
    vec = _vectors(df, features)
    try:
        return _fit(vec, k, seed, max_iter, tol)
    finally:
        vec.unpersist()


def centers(model: KMeansModel) -> list[list[float]]:
    return [[float(v) for v in c] for c in model.clusterCenters()]


def centers_frame(spark: SparkSession, model_or_centers) -> DataFrame:
    """``(cluster, center)`` rows for the centroids."""
    cs = centers(model_or_centers) if isinstance(model_or_centers, KMeansModel) else model_or_centers
    return spark.createDataFrame([(i, c) for i, c in enumerate(cs)], "cluster int, center array<double>")


def _centers_literal(cs: Sequence[Sequence[float]]) -> F.Column:
    return F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in cs])


def nearest(features: F.Column, cs: Sequence[Sequence[float]]) -> F.Column:
    """0-based index of the nearest centroid (Euclidean), ties to the lowest."""
    squared = F.transform(
        _centers_literal(cs),
        lambda c: F.aggregate(F.zip_with(features, c, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda a, v: a + v),
    )
    return (F.array_position(squared, F.array_min(squared)) - 1).cast("int")


def assign_clusters(df: DataFrame, cs: Sequence[Sequence[float]], features: str = "features") -> DataFrame:
    """Adds ``cluster``: the nearest centroid of each row."""
    return df.withColumn("cluster", nearest(F.col(features), cs))


def centroid_distance(df: DataFrame, cs: Sequence[Sequence[float]], features: str = "features") -> DataFrame:
    """Adds ``cluster`` and ``distance``, the Euclidean distance (not squared)
    to that nearest centroid."""
    assigned = assign_clusters(df, cs, features)
    center = F.element_at(_centers_literal(cs), F.col("cluster") + 1)
    return assigned.withColumn("distance", euclidean(F.col(features), center))


def _mean_distance(model: KMeansModel, vec: DataFrame) -> float:
    """Mean Euclidean distance from each row to its nearest centroid.

    The model's own assignment (compiled JVM code) picks the centroid; the
    distance to it is then computed exactly. Ties between centroids cannot
    change the distance, so this equals the mean of ``centroid_distance``
    while computing one distance per row instead of ``k``.
    """
    cs = centers(model)
    pred = model.setPredictionCol("_cluster").transform(vec)
    rows = pred.select(vector_to_array(F.col("vec")).alias("f"), F.col("_cluster").cast("int").alias("c"), "rows")
    center = F.element_at(_centers_literal(cs), F.col("c") + 1)
    total = F.sum(euclidean(F.col("f"), center) * F.col("rows")) / F.sum("rows")
    return float(rows.agg(total).first()[0])


def clustering_score(df: DataFrame, k: int, seed: int = 42, features: str = "features") -> tuple[float, KMeansModel]:
    """Fits k-means and returns the mean distance of rows to their nearest
    centroid (not squared, not a sum, not silhouette), with the model."""
    vec = _vectors(df, features)
    try:
        model = _fit(vec, k, seed)
        return _mean_distance(model, vec), model
    finally:
        vec.unpersist()


def sweep_k(
    df: DataFrame, ks: Sequence[int] = tuple(range(5, 41, 5)), seed: int = 42, parallelism: int = 4
) -> DataFrame:
    """``(k, score)`` for each k, as ``clustering_score`` gives it.

    The vectors are cached once for all fits, and up to ``parallelism`` fits
    run at the same time: a single small fit cannot keep every core busy
    through its many short passes. Each fit is seeded, so the result does not
    depend on the order in which fits finish.
    """
    spark = df.sparkSession
    vec = _vectors(df, "features")

    def score(k: int) -> tuple[int, float]:
        model = _fit(vec, int(k), seed)
        return int(k), _mean_distance(model, vec)

    try:
        with ThreadPoolExecutor(max_workers=_at_a_time(vec, parallelism)) as pool:
            rows = list(pool.map(score, ks))
    finally:
        vec.unpersist()
    return spark.createDataFrame(rows, "k int, score double")


def cluster_sizes_by_k(
    df: DataFrame, ks: Sequence[int] = tuple(range(5, 41, 5)), seed: int = 42, parallelism: int = 4
) -> DataFrame:
    """``(k, cluster, rows)``: how many rows each cluster holds for each k,
    with the same fits as ``sweep_k`` (one cache, a few fits at a time)."""
    vec = _vectors(df, "features")

    def sizes(k: int) -> DataFrame:
        model = _fit(vec, int(k), seed).setPredictionCol("cluster")
        counts = model.transform(vec).groupBy("cluster").agg(F.sum("rows").cast("bigint").alias("rows"))
        return counts.select(F.lit(int(k)).alias("k"), F.col("cluster").cast("int").alias("cluster"), "rows").collect()

    try:
        with ThreadPoolExecutor(max_workers=_at_a_time(vec, parallelism)) as pool:
            rows = [tuple(r) for part in pool.map(sizes, ks) for r in part]
    finally:
        vec.unpersist()
    return df.sparkSession.createDataFrame(rows, "k int, cluster int, rows bigint").orderBy("k", "cluster")


def cluster_label_counts(assigned: DataFrame) -> DataFrame:
    """Rows per (cluster, label), ordered by cluster then label."""
    return assigned.groupBy("cluster", "label").agg(F.count(F.lit(1)).alias("rows")).orderBy("cluster", "label")
