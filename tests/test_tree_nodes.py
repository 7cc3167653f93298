import pytest

from tessera.operators import classify as clf
from tessera.operators.tree_nodes import with_classes


@pytest.fixture(scope="module")
def examples(spark):
    rows = [(i, float(i % 11), float(i * i % 97), float(i % 4), float(i * 7 % 40), float(i * i % 7 if i % 5 else i % 3)) for i in range(900)]
    df = spark.createDataFrame(rows, "row_id long, a double, b double, w double, s double, label double")
    return clf.assemble(df, ["a", "b", "w", "s"], {"w": 4, "s": 40})


def test_rows_get_the_class_that_spark_gives(examples, monkeypatch):
    tree = clf.fit_tree(examples, max_depth=12)
    expected = {r.row_id: r.prediction for r in clf.predict_tree(tree, examples).collect()}
    monkeypatch.setattr(clf, "LARGE_TREE", 0)
    assert {r.row_id: r.prediction for r in clf.predict_tree(tree, examples).collect()} == expected
    forest = clf.fit_forest(examples, num_trees=4, max_depth=9, max_bins=40)
    for r in with_classes(forest, examples, "votes").limit(50).collect():
        assert r.votes == [t.predict(r.features) for t in forest.trees]
