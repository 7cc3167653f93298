import numpy as np
import pytest

from tessera.operators import classify as clf
from tessera.operators import deep_trees
from tessera.tables import persist_ordered


@pytest.fixture(scope="module")
def noisy(spark):
    """Labels that follow the features only in part, so that trees grow deep."""
    rng = np.random.default_rng(5)
    rows = []
    for i in range(3000):
        a, b, w, s = rng.integers(0, 30), rng.integers(0, 500), rng.integers(0, 4), rng.integers(0, 40)
        label = int(a > 12) + 2 * int(s % 3 == 0) + int(w == 2) if rng.random() < 0.8 else rng.integers(0, 7)
        rows.append((i, float(a), float(b), float(w), float(s), float(label)))
    df = spark.createDataFrame(rows, "row_id long, a double, b double, w double, s double, label double")
    data = persist_ordered(clf.assemble(df, ["a", "b", "w", "s"], {"w": 4, "s": 40}))
    yield data
    data.unpersist()


def _nodes(model):
    return model.toDebugString.split("\n", 1)[1]


@pytest.mark.parametrize("impurity,bins", [("gini", 300), ("entropy", 40)])
def test_branches_grown_apart_give_the_same_tree(noisy, monkeypatch, impurity, bins):
    whole = clf.fit_tree(noisy, impurity, 14, bins)
    monkeypatch.setattr(clf, "WHOLE_ROWS", 0)
    monkeypatch.setattr(clf, "TOP_DEPTH", 3)
    apart = clf.fit_tree(noisy, impurity, 14, bins)
    assert apart.numNodes > 500 and apart.getMaxDepth() == 14
    assert _nodes(apart) == _nodes(whole)


def test_a_single_class_stays_a_leaf(noisy, monkeypatch):
    monkeypatch.setattr(clf, "WHOLE_ROWS", 0)
    assert clf.fit_tree(noisy.where("label = 1"), max_depth=12).numNodes == 1


def test_thresholds_are_middles_or_fill_bins_evenly():
    assert deep_trees.thresholds(np.array([1.0, 3.0, 3.0, 7.0]), 10).tolist() == [2.0, 5.0]
    assert deep_trees.thresholds(np.arange(100.0), 4).tolist() == [24.5, 49.5, 74.5]
    assert deep_trees.thresholds(np.array([4.0, 4.0]), 4).tolist() == []


def test_spark_grows_no_more_levels_than_tasks_need():
    assert [deep_trees.top_depth(n) for n in (50_000, 5_000_000, 40_000_000)] == [6, 6, 9]
    assert [deep_trees.top_depth(n, 20) for n in (50_000, 500_000, 5_000_000)] == [2, 3, 6]


def test_sorted_and_counted_groups_are_the_same():
    keys = np.array([7, 2, 7, 0, 2])
    for bound in (8, 1000):
        used, group = deep_trees._groups(keys, bound)
        assert used.tolist() == [0, 2, 7] and group.tolist() == [2, 1, 2, 0, 1]


def test_a_forest_is_saved_as_it_is(noisy, monkeypatch, scratch):
    monkeypatch.setattr(clf, "WHOLE_ROWS", 0)
    model = clf.fit_forest(noisy, num_trees=3, max_depth=12, path=f"{scratch}/forest")
    assert [_nodes(t) for t in type(model).load(f"{scratch}/forest").trees] == [_nodes(t) for t in model.trees]
