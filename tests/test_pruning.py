import itertools
import os

from tessera.operators import classify as clf
from tessera.plans import cover


def _rows(spark, rows):
    df = spark.createDataFrame(rows, "row_id long, label double, a double, b double")
    return clf.assemble(df, ["a", "b"], num_classes=3)


def _errors(df):
    return df.where("prediction != label").count()


def _least(model, path, spark, validation):
    """Errors and leaves of the best of all prunings, each tried out."""
    nodes = {r.id: r for r in spark.read.parquet(f"{path}/data").collect()}
    points = [(r.features.toArray(), r.label) for r in validation.collect()]

    def wrong(i, rows):
        node = nodes[i]
        yield sum(label != node.prediction for _, label in rows), 1
        if node.leftChild >= 0:
            f, t = node.split.featureIndex, node.split.leftCategoriesOrThreshold[0]
            sides = [r for r in rows if r[0][f] <= t], [r for r in rows if r[0][f] > t]
            for x, y in itertools.product(set(wrong(node.leftChild, sides[0])), set(wrong(node.rightChild, sides[1]))):
                yield x[0] + y[0], x[1] + y[1]

    return min(wrong(0, points))


def test_pruned_cover_tree(spark, sf0001):
    full, pruned = cover.pruned_tree(spark, sf0001).orderBy("tree").collect()
    assert (full.tree, pruned.tree) == ("full", "pruned")
    assert pruned.leaves < full.leaves and pruned.validation_accuracy >= full.validation_accuracy
