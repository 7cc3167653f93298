import numpy as np
import pytest

from tessera.operators import cluster
from tessera.operators.profiling import frequent_values
from tessera.plans import kdd as plans
from tests.oracle import assert_same, duck


@pytest.mark.parametrize(
    "name,sql,ordered",
    [("label_counts", plans.LABEL_COUNTS_SQL, True), ("read_labeled_mixed", plans.READ_LABELED_MIXED_SQL, False)],
)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, folder, name, sql, ordered):
    base = f"{data_root}/{folder}"
    assert_same(getattr(plans, name)(spark, base), duck(base, sql), ordered=ordered)


def test_distance_example(spark):
    df = spark.createDataFrame([([0.0, 0.0],), ([3.0, 4.0],)], "features array<double>")
    rows = cluster.centroid_distance(df, [[0.0, 0.0]]).collect()
    assert sorted(r.distance for r in rows) == [0.0, 5.0]
    assert sum(r.distance for r in rows) / 2 == 2.5


def test_nearest_ties_go_to_lowest(spark):
    df = spark.createDataFrame([([1.0],)], "features array<double>")
    assert cluster.assign_clusters(df, [[2.0], [0.0], [1.0], [1.0]]).first().cluster == 2
    assert cluster.assign_clusters(df, [[0.0], [2.0]]).first().cluster == 0


def test_blobs_are_recovered(spark):
    rng = np.random.default_rng(1)
    pts = []
    for b, centre in enumerate([(0, 0), (100, 0), (0, 100)]):
        for _ in range(50):
            pts.append((f"b{b}", [float(centre[0] + rng.normal()), float(centre[1] + rng.normal())]))
    df = spark.createDataFrame(pts, "label string, features array<double>")
    model = cluster.fit_kmeans(df, 3, seed=7)
    counts = cluster.cluster_label_counts(cluster.assign_clusters(df, cluster.centers(model))).collect()
    assert len(counts) == 3 and all(r.rows == 50 for r in counts)


def test_centroids_are_means_and_assignment_is_brute_force(spark, sf0001):
    data = plans.read_labeled_mixed(spark, sf0001)
    model = cluster.fit_kmeans(data, 3, seed=3)
    cs = np.array(cluster.centers(model))
    rows = cluster.centroid_distance(data, cs.tolist()).collect()
    x = np.array([r.features for r in rows])
    d = np.sqrt(((x[:, None, :] - cs[None, :, :]) ** 2).sum(-1))
    want = d.argmin(1)
    assert [r.cluster for r in rows] == want.tolist()
    assert np.allclose([r.distance for r in rows], d.min(1))
    for c in range(len(cs)):
        members = x[want == c]
        if len(members):
            assert np.allclose(members.mean(0), cs[c], rtol=1e-6, atol=1e-6)


def test_frequent_values_bounds(spark):
    # a skewed made-up label column: one value a third of rows, a long tail
    vals = ["hot"] * 3000 + [f"v{i % 40}" for i in range(5000)] + [f"rare{i}" for i in range(1000)]
    df = spark.createDataFrame([(v,) for v in vals], "label string").repartition(6)
    n = len(vals)
    true = {}
    for v in vals:
        true[v] = true.get(v, 0) + 1
    got = {r.label: r.rows for r in frequent_values(df, "label", min_share=0.05).collect()}
    for v, c in true.items():
        if c >= 0.05 * n:
            assert v in got
    for v, est in got.items():
        assert true[v] <= est <= true[v] + n / 20


def test_approx_label_counts_within_bounds(spark, sf001):
    exact = {r.label: r.rows for r in plans.label_counts(spark, sf001).collect()}
    n = sum(exact.values())
    got = {r.label: r.rows for r in plans.approx_label_counts(spark, sf001).collect()}
    for label, c in exact.items():
        if c >= 0.01 * n:
            assert label in got
    for label, est in got.items():
        assert exact[label] <= est <= exact[label] + 0.005 * n
        assert exact[label] >= 0.005 * n


def test_sweep_and_report(spark, sf0001):
    rows = plans.kdd_cluster_report(spark, sf0001).collect()
    assert {r.cluster for r in rows} <= {0, 1}
    total = spark.read.parquet(f"{sf0001}/net_connections.parquet").count()
    assert sum(r.rows for r in rows) == total


def test_clustering_score_equals_mean_centroid_distance(spark, sf0001):
    data = plans.read_labeled_mixed(spark, sf0001)
    score, model = cluster.clustering_score(data, 4, seed=5)
    exact = cluster.centroid_distance(data, cluster.centers(model)).agg({"distance": "avg"}).first()[0]
    assert score == pytest.approx(exact, rel=1e-9)
    sweep = {r.k: r.score for r in cluster.sweep_k(data, (4, 6), seed=5, parallelism=2).collect()}
    assert sweep[4] == pytest.approx(score, rel=1e-9)


def test_cluster_sizes_cover_every_row_for_each_k(spark, sf0001):
    data = plans.read_labeled_mixed(spark, sf0001)
    n = data.count()
    rows = cluster.cluster_sizes_by_k(data, (3, 5), seed=5, parallelism=2).collect()
    for k in (3, 5):
        sizes = [r for r in rows if r.k == k]
        assert sum(r.rows for r in sizes) == n
        assert 1 <= len(sizes) <= k and all(0 <= r.cluster < k for r in sizes)


def test_fits_keep_their_own_unpacked_vectors(spark):
    df = spark.createDataFrame([([float(i), float(i % 3)],) for i in range(60)], "features array<double>")
    vec = cluster._vectors(df, "features")
    assert vec.storageLevel.useMemory and not cluster._unpersisted(vec).storageLevel.useMemory
    vec.unpersist()


def test_many_vectors_are_fitted_once_at_a_time(spark, monkeypatch):
    assert cluster._at_a_time(spark.range(10), 4) == 4
    monkeypatch.setattr(cluster, "MANY_VECTORS", 10)
    assert cluster._at_a_time(spark.range(10), 4) == 1
