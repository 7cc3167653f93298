"""Laws the jobs promise, checked on the small tables."""

import pytest
from pyspark.sql import functions as F

from tessera.plans import cover, recommend
from tessera.tables import read_table


def test_listener_estimates_are_close_to_exact(spark, sf001):
    approx = {r.item_id: r.listeners for r in recommend.approx_item_listeners(spark, sf001).collect()}
    canonical = recommend.ingest_interactions(spark, sf001)
    exact = {r.item_id: r.n for r in canonical.groupBy("item_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    good = sum(1 for i, n in exact.items() if abs(approx[i] - n) <= max(0.05 * n, 3 if n < 1000 else 0))
    assert good >= 0.95 * len(exact)
    assert min(approx.values()) >= 1


def test_recommended_names_are_a_subset_of_recommendations(spark, sf0001):
    names = recommend.recommended_names(spark, sf0001).collect()
    recs = {(r.user_id, r.rank, r.item_id) for r in recommend.recommend_top_k(spark, sf0001).collect()}
    assert names and {(r.user_id, r.rank, r.item_id) for r in names} <= recs


def test_tree_grid_order_and_depth_law(spark, sf001):
    rows = cover.tune_tree(spark, sf001).collect()
    assert len(rows) == 8
    keys = [(-r.validation_accuracy, r.impurity, r.max_depth, r.max_bins) for r in rows]
    assert keys == sorted(keys)
    acc = {(r.impurity, r.max_depth, r.max_bins): r.validation_accuracy for r in rows}
    for imp in ("gini", "entropy"):
        for bins in (10, 300):
            assert acc[(imp, 1, bins)] < acc[(imp, 20, bins)]


def test_reports_refit_the_first_grid_row(spark, sf0001):
    rows = cover.covtype_tree_report(spark, sf0001).collect()
    assert len(rows) == 10 and [r.stage for r in rows].count("grid") == 8
    grid = [r for r in rows if r.stage == "grid"]
    refit = next(r for r in rows if r.stage == "refit")
    assert (refit.impurity, refit.max_depth, refit.max_bins) == (grid[0].impurity, grid[0].max_depth, grid[0].max_bins)
    cat = cover.covtype_categorical_report(spark, sf0001).collect()
    cgrid = [r for r in cat if r.stage == "grid"]
    crefit = next(r for r in cat if r.stage == "refit")
    assert len(cgrid) == 12
    assert (crefit.impurity, crefit.max_depth, crefit.max_bins) == (cgrid[0].impurity, cgrid[0].max_depth, cgrid[0].max_bins)


def test_set_aside_rows_complete_the_input(spark, sf001, scratch):
    kept = cover.assemble_features(spark, sf001, scratch).count()
    aside = spark.read.parquet(f"{scratch}/set_aside_count").first().set_aside_rows
    assert kept + aside == read_table(spark, sf001, "cover_rows").count()


def test_forest_beats_random_guess(spark, sf001):
    pred = cover.forest_report(spark, sf001)
    acc = pred.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    assert acc > cover.random_guess_accuracy(spark, sf001).first().accuracy
    assert pred.select("prediction").distinct().filter("prediction < 0 OR prediction > 6").count() == 0


@pytest.mark.parametrize("query", ["refit_and_test", "train_tree_categorical"])
def test_accuracies_are_shares(spark, sf0001, query):
    row = getattr(cover, query)(spark, sf0001).first().asDict()
    for k, v in row.items():
        if k.endswith("accuracy"):
            assert 0.0 <= v <= 1.0
