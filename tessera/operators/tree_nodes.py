"""Scoring many rows with large trees.

A Spark ML tree is made of one Java object per node, and every task unpacks all of
them again before its first row. Deep trees have about as many nodes as there are
rows, so that takes longer than the scoring. Here a worker gets the nodes of all
trees once, as a few plain arrays, and moves a batch of rows down all trees at once.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tessera.tables import new_run_dir

#: Rows that move down the trees at a time.
ROWS = 2_000


def saved_at(model, path: str):
    """``model``, which is saved at ``path``, from where its nodes can be read."""
    model.nodes_path = path
    return model


def _arrays(spark, model) -> dict[str, np.ndarray]:
    """The nodes of all trees, one tree after another, each parent right before its left child."""
    path = getattr(model, "nodes_path", None)
    if path is None:
        path = f"{new_run_dir(spark, 'tree_nodes')}/model"
        model.write().save(path)
    nodes = spark.read.parquet(f"{path}/data")
    nodes = nodes.select("treeID", "nodeData.*") if hasattr(model, "trees") else nodes.withColumn("treeID", F.lit(0))
    split = F.col("split.leftCategoriesOrThreshold")
    listed = F.col("split.numCategories") >= 0
    table = nodes.select(
        "treeID", "id", "rightChild", F.col("prediction").cast("short").alias("class"), F.col("split.featureIndex").alias("feature"),
        F.when(~listed, F.get(split, 0)).alias("cut"), F.when(listed & (F.col("leftChild") >= 0), split.cast("array<int>")).alias("left"),
    ).toArrow()
    table = table.take(np.lexsort((table.column("id").to_numpy(), table.column("treeID").to_numpy())))
    column = lambda name: table.column(name).to_numpy()
    roots = np.flatnonzero(column("id") == 0)
    right = column("rightChild") + np.repeat(roots, np.diff(np.r_[roots, len(table)]))
    feature = np.where(column("rightChild") >= 0, column("feature"), -1)

    # A node that splits categories has, as its cut, its row in ``sides``: which values go left.
    left = table.column("left").combine_chunks()
    listed = np.flatnonzero(left.is_valid().to_numpy(zero_copy_only=False))
    left = left.take(pa.array(listed))
    values = left.flatten().to_numpy()
    sides = np.zeros((len(listed), int(values.max(initial=0)) + 2), dtype=bool)
    sides[np.repeat(np.arange(len(listed)), left.value_lengths().to_numpy()), values] = True
    cut = np.nan_to_num(column("cut").astype(float))
    cut[listed] = np.arange(len(listed))
    categories = np.zeros(model.numFeatures, dtype=bool)
    categories[feature[listed]] = True
    return {
        "roots": roots.astype(np.int32), "right": right.astype(np.int32), "feature": feature.astype(np.int32), "cut": cut,
        "class": column("class").astype(np.int16), "sides": np.packbits(sides, 1), "categories": categories,
    }


def _classes(x: np.ndarray, nodes: dict[str, np.ndarray], depths: Sequence[int]) -> np.ndarray:
    """For each row of ``x``, the class that each tree would give if it were cut off at each depth."""
    trees, sides = len(nodes["roots"]), nodes["sides"]
    at, row = np.tile(nodes["roots"], len(x)), np.repeat(np.arange(len(x)), trees)
    live, out = np.arange(len(at)), {}
    for depth in range(max(depths) + 1):
        if depth in depths:
            out[depth] = nodes["class"][at].reshape(-1, trees)
        live = live[nodes["feature"][at[live]] >= 0]
        here = at[live]
        feature, cut = nodes["feature"][here], nodes["cut"][here]
        value = x[row[live], feature]
        left = value <= cut
        listed = np.flatnonzero(nodes["categories"][feature])
        value = np.minimum(value[listed].astype(np.int64), 8 * sides.shape[1] - 1)
        left[listed] = sides[cut[listed].astype(np.int64), value >> 3] >> (7 - (value & 7)) & 1
        at[live] = np.where(left, here + 1, nodes["right"][here])
    return np.concatenate([out[d] for d in depths], 1)


def with_classes(model, df: DataFrame, name: str, depths: Sequence[int] | None = None) -> DataFrame:
    """Adds ``name``: an array of the class that each tree of ``model`` gives to the row's ``features``.

    With ``depths``, it has these for each depth in turn, as if the trees had been
    grown no deeper: every node keeps the class that it would have as a leaf.
    """
    depths = list(depths or [model.getMaxDepth()])
    shared = df.sparkSession.sparkContext.broadcast(_arrays(df.sparkSession, model))
    width = model.numFeatures

    def classes(features: pa.Array) -> pa.Array:
        x = features.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
        parts = [_classes(x[i : i + ROWS], shared.value, depths) for i in range(0, len(x), ROWS)]
        found = np.concatenate(parts) if parts else np.zeros((0, 1))
        return pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * found.shape[1], found.astype(float).ravel())

    return df.withColumn(name, arrow_udf(classes, "array<double>")(vector_to_array("features")))
