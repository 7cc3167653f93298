"""Clustering jobs over a table folder holding ``net_connections``.

Records become (label, 38 unscaled numbers). K-means is fitted for a given k
(2 by default) and judged by the mean Euclidean distance of rows to their
nearest centroid; the sweep repeats that for k = 5, 10, ..., 40. Labels are
only used to see how they fall into clusters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import anomaly, cluster
from tessera.operators.profiling import frequent_values, value_counts
from tessera.sources import connections as src
from tessera.tables import new_run_dir, read_table, write_table

SEED = 42
SWEEP = tuple(range(5, 41, 5))


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return src.labeled_mixed(read_table(spark, base_dir, "net_connections"))


def read_labeled_mixed(spark: SparkSession, base_dir: str) -> DataFrame:
    """(label, features) per connection record."""
    return _records(spark, base_dir)


def label_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per traffic label, largest first."""
    return value_counts(read_table(spark, base_dir, "net_connections"), "label", "rows")


def approx_label_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels holding at least 1% of records, with bounded-memory count estimates."""
    return frequent_values(read_table(spark, base_dir, "net_connections"), "label", min_share=0.01)


def _fitted(spark: SparkSession, base_dir: str, k: int, run_dir: str):
    data = _records(spark, base_dir)
    model = cluster.fit_kmeans(data, k, SEED)
    model.write().overwrite().save(f"{run_dir}/kmeans_{k}")
    return data, cluster.centers(model)


def train_kmeans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit and save 2-means; its centroids."""
    run_dir = new_run_dir(spark, "train_kmeans")
    _, cs = _fitted(spark, base_dir, 2, run_dir)
    return cluster.centers_frame(spark, cs)


def assign_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each record's nearest 2-means centroid."""
    data, cs = _fitted(spark, base_dir, 2, new_run_dir(spark, "assign_clusters"))
    return cluster.assign_clusters(data, cs).select("label", "cluster")


def centroid_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each record's nearest 2-means centroid and its distance to it."""
    data, cs = _fitted(spark, base_dir, 2, new_run_dir(spark, "centroid_distance"))
    return cluster.centroid_distance(data, cs).select("label", "cluster", "distance")


def clustering_score(spark: SparkSession, base_dir: str, k: int = 2) -> DataFrame:
    """Mean distance to the nearest centroid for one k-means fit."""
    data = _records(spark, base_dir)
    score, _ = cluster.clustering_score(data, k, SEED)
    return spark.createDataFrame([(k, score)], "k int, score double")


def sweep_k(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clustering score for k = 5, 10, ..., 40."""
    return cluster.sweep_k(_records(spark, base_dir), SWEEP, SEED)


def cluster_sizes_by_k(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per cluster for k = 5, 10, ..., 40, to see whether more clusters
    only split the dominant traffic."""
    return cluster.cluster_sizes_by_k(_records(spark, base_dir), SWEEP, SEED)


def cluster_label_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per (2-means cluster, label)."""
    data, cs = _fitted(spark, base_dir, 2, new_run_dir(spark, "cluster_label_counts"))
    return cluster.cluster_label_counts(cluster.assign_clusters(data, cs))


def connection_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 connections farthest from usual traffic, by scaled numbers and categories."""
    categories = ["c1", "c2", "c3"]
    rows = src.checked(read_table(spark, base_dir, "net_connections")).select("label", *categories, *src.FEATURES)
    far = anomaly.farthest_rows(rows, anomaly.coordinates(rows, src.FEATURES, categories), seed=SEED)
    return far.select("rank", "distance", "cluster", "label", *categories, F.array(*src.FEATURES).alias("features"))


def kdd_cluster_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The clustering study: label counts, a saved 2-means model with its
    centroids and cluster-label counts, and the k sweep; returns the
    cluster-label counts."""
    run_dir = out_dir or new_run_dir(spark, "kdd_cluster_report")
    data, cs = _fitted(spark, base_dir, 2, run_dir)
    write_table(value_counts(data, "label", "rows").coalesce(1), f"{run_dir}/label_counts")
    write_table(cluster.centers_frame(spark, cs), f"{run_dir}/centroids")
    counts = write_table(cluster.cluster_label_counts(cluster.assign_clusters(data, cs)).coalesce(1), f"{run_dir}/cluster_label_counts")
    write_table(cluster.sweep_k(data, SWEEP, SEED), f"{run_dir}/sweep_k")
    return counts.orderBy("cluster", "label")


LABEL_COUNTS_SQL = (
    "SELECT label, CAST(count(*) AS BIGINT) AS rows FROM net_connections GROUP BY label ORDER BY rows DESC, label"
)

READ_LABELED_MIXED_SQL = (
    "SELECT label, [" + ", ".join(src.FEATURES) + "]::DOUBLE[] AS features FROM net_connections"
)
