"""Deep decision trees over many rows: Spark ML grows the top, tasks grow the branches.

For each node, Spark ML sends statistics of every bin of every feature from every
partition. That suits the few large nodes at the top. Deep trees have nodes of
a few rows each, about as many as there are rows, and their mostly empty
statistics then take nearly all the time. So here the rows are shuffled once by
the branch that they fall into, and each task grows its branches from its own rows.

Splits are chosen as Spark ML does: the same bins, impurities and rules for
categories. The result is an ordinary Spark ML model.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.tree_nodes import saved_at
from tessera.tables import new_run_dir, write_table

#: Levels that Spark ML grows at most; branches hold the rest.
TOP_DEPTH = 10

#: Rows that a branch begins with, on average, unless there would be too few branches.
BRANCH_ROWS = 100_000

#: Branches of all trees together, at least, so that every core has some.
BRANCHES = 64

_NODE = (
    "id int, prediction double, impurity double, impurityStats array<double>, rawCount long, gain double, leftChild int, "
    "rightChild int, split struct<featureIndex:int,leftCategoriesOrThreshold:array<double>,numCategories:int>"
)


def top_depth(rows: int, trees: int = 1) -> int:
    """Levels to grow with Spark ML, which goes through all rows for each of them: no
    more than it takes to cut the rows into branches that fit into a task."""
    return max(1, math.ceil(math.log2(max(rows / BRANCH_ROWS, BRANCHES / trees))))


def thresholds(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Up to ``max_bins - 1`` cuts between the values: all, or evenly filled bins."""
    distinct, counts = np.unique(values, return_counts=True)
    middle = (distinct[:-1] + distinct[1:]) / 2
    if len(middle) < max_bins:
        return middle
    step = len(values) / max_bins
    cuts, filled, wanted = [], int(counts[0]), step
    for i, more in enumerate(counts[1:].tolist()):
        if abs(filled - wanted) < abs(filled + more - wanted):
            cuts.append(i)
            wanted += step
        filled += more
    return middle[cuts]


def _impurity(counts: np.ndarray, impurity: str) -> np.ndarray:
    """Gini impurity or entropy of class counts in the last axis, added up in Spark ML's
    order, so that equally good splits are told apart in the same way."""
    n = np.maximum(counts.sum(-1), 1)
    out = np.full(n.shape, 1.0 if impurity == "gini" else 0.0)
    for k in range(counts.shape[-1]):
        share = counts[..., k] / n
        out -= share * share if impurity == "gini" else share * (np.log(np.where(share > 0, share, 1)) / np.log(2))
    return out


def _groups(keys: np.ndarray, bound: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the place of each key among them; all are below ``bound``."""
    if bound > 4 * len(keys):
        return np.unique(keys, return_inverse=True)
    there = np.zeros(bound, dtype=bool)
    there[keys] = True
    return np.flatnonzero(there), (np.cumsum(there) - 1)[keys]


class _Best:
    """The best split so far of each node of a level."""

    def __init__(self, counts: np.ndarray, impurity: str, bins: int):
        self.counts, self.impurity = counts, impurity
        self.whole = _impurity(counts, impurity)
        self.gain = np.zeros(len(counts))
        self.feature = np.full(len(counts), -1)
        self.left = np.zeros((len(counts), bins), dtype=bool)  # which bins go left

    def _gain(self, nodes: np.ndarray, left: np.ndarray) -> np.ndarray:
        right = self.counts[nodes] - left
        a, b = left.sum(-1), right.sum(-1)
        gain = self.whole[nodes] - a / (a + b) * _impurity(left, self.impurity) - b / (a + b) * _impurity(right, self.impurity)
        return np.where((a > 0) & (b > 0), gain, -np.inf)

    def _take(self, nodes: np.ndarray, gain: np.ndarray, feature: int) -> np.ndarray:
        better = gain > self.gain[nodes]
        self.gain[nodes[better]], self.feature[nodes[better]] = gain[better], feature
        self.left[nodes[better]] = False
        return better

    def subsets(self, feature: int, arity: int, node: np.ndarray, bins: np.ndarray, y: np.ndarray, w: np.ndarray) -> None:
        """Tries every division of a few categories in two."""
        m, k = self.counts.shape
        per = np.bincount((node * arity + bins) * k + y, w, m * arity * k).reshape(m, arity, k)
        nodes = np.flatnonzero(per.any((1, 2)))
        for s in range(1, 2 ** (arity - 1)):
            chosen = [c for c in range(arity) if s >> c & 1]
            better = self._take(nodes, self._gain(nodes, per[nodes][:, chosen].sum(1)), feature)
            self.left[np.ix_(nodes[better], chosen)] = True

    def cuts(self, feature: int, categories: bool, node: np.ndarray, bins: np.ndarray, y: np.ndarray, w: np.ndarray) -> None:
        """Tries every cut of the bins in order; categories are ordered by their impurity."""
        if not len(node):
            return
        width, k = self.left.shape[1], self.counts.shape[1]
        used, group = _groups(node * width + bins, len(self.left) * width)
        per = np.bincount(group * k + y, w, len(used) * k).reshape(-1, k)
        at, bin_ = used // width, used % width
        if categories:
            order = np.lexsort((_impurity(per, self.impurity), at))
            per, bin_ = per[order], bin_[order]
        first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        sizes = np.diff(np.r_[first, len(at)])
        sums = np.cumsum(per, 0)
        left = sums - np.repeat(sums[first] - per[first], sizes, 0)
        gain = self._gain(at, left)
        top = np.maximum.reduceat(gain, first)
        place = np.where(gain == np.repeat(top, sizes), np.arange(len(at)), len(at))
        last = np.minimum.reduceat(place, first)
        better = self._take(at[first], top, feature)
        if categories:
            goes = (np.arange(len(at)) <= np.repeat(last, sizes)) & np.repeat(better, sizes)
            self.left[at[goes], bin_[goes]] = True
        else:
            self.left[at[first][better]] = np.arange(width) <= bin_[last[better]][:, None]


def grow(
    bins: np.ndarray, y: np.ndarray, w: np.ndarray, root: np.ndarray, levels: np.ndarray, classes: int, arity: dict[int, int],
    impurity: str, max_bins: int, per_node: int, rng: np.random.Generator,
) -> list[dict[str, np.ndarray]]:
    """Grows one branch per root, all of them level by level.

    ``bins`` has each row's bin per feature, ``root`` its branch and ``levels`` how deep
    each branch may grow. Returns, for each level, its nodes: class ``counts``,
    ``feature`` (-1: a leaf), the bins that go ``left`` as bits, and the ``child`` on the left
    in the next level, which the right one follows.
    """
    few = int(np.log2(max_bins // 2 + 1) + 1)  # categories that are divided in every way
    node, out, features = root, [], bins.shape[1]
    widest = int(bins.max()) + 1 if len(bins) else 1
    bins = np.ascontiguousarray(bins.T)
    widest = max([widest, *arity.values()])
    while True:
        m = len(levels)
        counts = np.bincount(node * classes + y, w, m * classes).reshape(m, classes)
        best = _Best(counts, impurity, widest)
        open_ = ((counts > 0).sum(-1) > 1) & (levels > 0)
        if open_.any():
            if per_node < features:
                tried = np.ascontiguousarray((rng.random((m, features)).argsort(1).argsort(1) < per_node).T)
            kept = np.flatnonzero(open_[node])
            bins, y, w, node = bins[:, kept], y[kept], w[kept], node[kept]
            for f in range(features):
                at = slice(None) if per_node == features else np.flatnonzero(tried[f][node])
                rows = node[at], bins[f][at].astype(np.int64), y[at], w[at]
                if f in arity and arity[f] <= few:
                    best.subsets(f, arity[f], *rows)
                else:
                    best.cuts(f, f in arity, *rows)
        split = np.flatnonzero(best.feature >= 0)
        child = np.full(m, -1)
        child[split] = 2 * np.arange(len(split))
        out.append({"counts": counts, "feature": best.feature, "left": np.packbits(best.left, 1), "child": child, "gain": best.gain})
        if not len(split):
            return out
        kept = np.flatnonzero(best.feature[node] >= 0)
        bins, y, w, node = bins[:, kept], y[kept], w[kept], node[kept]
        goes_left = best.left[node, bins[best.feature[node], np.arange(len(node))]]
        node = child[node] + ~goes_left
        levels = np.repeat(levels[split] - 1, 2)


def _numbered(levels: list[dict[str, np.ndarray]]) -> None:
    """Joins leaves that predict the same, and numbers each branch's nodes from 0, parents
    first and the left side before the right."""
    for here, below in zip(reversed(levels), [None, *reversed(levels[1:])]):
        here["class"] = here["counts"].argmax(1)
        here["size"] = np.ones(len(here["child"]), dtype=np.int64)
        s = np.flatnonzero(here["child"] >= 0)
        if len(s):
            a = here["child"][s]
            same = (below["size"][a] == 1) & (below["size"][a + 1] == 1) & (below["class"][a] == below["class"][a + 1])
            here["size"][s] += np.where(same, 0, below["size"][a] + below["size"][a + 1])
            here["child"][s[same]] = -1
    levels[0]["root"], levels[0]["id"] = np.arange(len(levels[0]["child"])), np.zeros(len(levels[0]["child"]), dtype=np.int64)
    for here, below in zip(levels, levels[1:]):
        below["root"], below["id"] = (np.full(len(below["child"]), -1) for _ in range(2))
        s = np.flatnonzero((here["child"] >= 0) & (here["root"] >= 0))
        a = here["child"][s]
        below["root"][a] = below["root"][a + 1] = here["root"][s]
        below["id"][a] = here["id"][s] + 1
        below["id"][a + 1] = here["id"][s] + 1 + below["size"][a]
        here["right"] = np.full(len(here["child"]), -1)
        here["right"][s] = below["id"][a + 1]


def _node_table(levels: list[dict[str, np.ndarray]], names: np.ndarray, cuts: list[np.ndarray], arity: dict[int, int], impurity: str) -> pa.Table:
    """The nodes as Spark ML saves them, with the ``branch`` that they belong to."""
    parts = []
    for x in levels:
        live = np.flatnonzero(x["root"] >= 0)
        inner = x["child"][live] >= 0
        feature = np.where(inner, x["feature"][live], -1)
        left, sides = np.unpackbits(x["left"][live], 1), []
        for i, (f, n) in enumerate(zip(feature.tolist(), left.sum(1, dtype=int).tolist())):
            if f < 0:
                sides.append([])
            elif f in arity:
                sides.append(np.flatnonzero(left[i, : arity[f]]).astype(float).tolist())
            else:
                sides.append([float(cuts[f][n - 1])])
        counts, ids = x["counts"][live], x["id"][live]
        split = pa.StructArray.from_arrays(
            [pa.array(feature, pa.int32()), pa.array(sides, pa.list_(pa.float64())), pa.array([arity.get(f, -1) for f in feature.tolist()], pa.int32())],
            ["featureIndex", "leftCategoriesOrThreshold", "numCategories"],
        )
        stats = pa.ListArray.from_arrays(np.arange(len(live) + 1, dtype=np.int32) * counts.shape[1], counts.ravel())
        columns = {
            "branch": pa.array(names[x["root"][live]], pa.int64()), "id": pa.array(ids, pa.int32()),
            "prediction": pa.array(x["class"][live].astype(float)), "impurity": pa.array(_impurity(counts, impurity)), "impurityStats": stats,
            "rawCount": pa.array(counts.sum(1).astype(np.int64)), "gain": pa.array(np.where(inner, x["gain"][live], -1.0)),
            "leftChild": pa.array(np.where(inner, ids + 1, -1), pa.int32()),
            "rightChild": pa.array(np.where(inner, x["right"][live], -1) if "right" in x else np.full(len(live), -1), pa.int32()), "split": split,
        }
        parts.append(pa.table(columns))
    return pa.concat_tables(parts)


def _depths(nodes: pd.DataFrame) -> np.ndarray:
    depth = np.zeros(len(nodes), dtype=np.int64)
    for i, (a, b) in enumerate(zip(nodes["leftChild"], nodes["rightChild"])):
        if a >= 0:
            depth[a] = depth[b] = depth[i] + 1
    return depth


def finish(top, train: DataFrame, arity: dict[int, int], max_depth: int, max_bins: int, impurity: str, per_node: int | None = None, seed: int = 42, path: str | None = None):
    """``top``, a fitted tree or forest, grown on to ``max_depth`` on the rows of ``train``.

    ``train`` has ``label`` and ``features`` and is persisted in a fixed order. ``arity``
    has the number of values of each feature that is a category. With ``per_node``, each
    node tries so many features, and each tree draws its rows with replacement, anew
    below the top. Bins of the branches come from a sample of ``max_bins`` squared
    rows, 10,000 at least, as in Spark ML. The model is saved at ``path``, a new folder.
    """
    spark, forest = train.sparkSession, hasattr(top, "trees")
    run_dir, features, classes = new_run_dir(spark, "deep_trees"), top.numFeatures, top.numClasses
    top.copy({top.maxDepth: max_depth}).write().save(f"{run_dir}/top")
    saved = spark.read.parquet(f"{run_dir}/top/data")
    nodes = saved.select("treeID", "nodeData.*") if forest else saved.select(F.lit(0).alias("treeID"), "*")
    shape = nodes.select("treeID", "id", "leftChild", "rightChild", "impurity").orderBy("treeID", "id").toPandas()
    trees = [t.reset_index(drop=True) for _, t in shape.groupby("treeID")]

    # A branch is named by its tree and by the number of the leaf that it grows from.
    stride = max(len(t) for t in trees)
    levels, names = [], []
    for n, t in enumerate(trees):
        leaf = np.flatnonzero(t["leftChild"] < 0)
        levels.append(np.where(t["impurity"][leaf] > 0, max_depth - _depths(t)[leaf], 0))
        names.append(n * stride + leaf)

    rows = train.count()
    share = min(1.0, max(max_bins**2, 10_000) / max(rows, 1))
    sample = (train if share == 1 else train.sample(share, seed)).select(vector_to_array("features").alias("f")).toArrow()
    values = sample.column("f").combine_chunks().flatten().to_numpy().reshape(-1, features)
    cuts = [np.arange(arity[f] - 1) + 0.0 if f in arity else thresholds(values[:, f], max_bins) for f in range(features)]
    tasks = min(max(1, sum(int((x > 0).sum()) for x in levels)), 2000)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for batch in batches:
            x = batch.column("f").flatten().to_numpy().reshape(-1, features)
            bins = np.stack([np.searchsorted(c, x[:, f]) for f, c in enumerate(cuts)], 1).astype(np.int16)
            leaf = batch.column("leaf").flatten().to_numpy().reshape(-1, len(trees)).astype(np.int64)
            label = batch.column("label").to_numpy().astype(np.int16)
            for n in range(len(trees)):
                times = rng.poisson(1.0, len(x)) if per_node else np.ones(len(x), dtype=np.int64)
                at = np.flatnonzero((levels[n][leaf[:, n]] > 0) & (times > 0))
                packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(2 * features), len(at), [None, pa.py_buffer(bins[at].tobytes())])
                yield pa.record_batch(
                    [pa.array(names[n][leaf[at, n]]), pa.array(label[at]), pa.array(times[at].astype(np.int16)), packed.cast(pa.binary())],
                    names=["branch", "label", "times", "bins"],
                )

    def grown(table: pa.Table) -> pa.Table:
        branch, root = np.unique(table.column("branch").to_numpy(), return_inverse=True)
        bins = np.frombuffer(b"".join(table.column("bins").to_pylist()), dtype=np.int16).reshape(-1, features)
        deep = np.array([levels[b // stride][np.searchsorted(names[b // stride], b)] for b in branch.tolist()])
        y, w = table.column("label").to_numpy().astype(np.int64), table.column("times").to_numpy().astype(float)
        rng = np.random.default_rng([seed, int(branch[0])])
        out = grow(bins, y, w, root, deep, classes, arity, impurity, max_bins, per_node or features, rng)
        _numbered(out)
        return _node_table(out, branch, cuts, arity, impurity)

    leaves = F.col("leaf") if forest else F.array("leaf")
    found = top.copy().setLeafCol("leaf").setPredictionCol("").setRawPredictionCol("").setProbabilityCol("").transform(train.select("label", "features"))
    if forest:
        leaves = vector_to_array("leaf")
    found = found.select(F.col("label").cast("double").alias("label"), vector_to_array("features").alias("f"), leaves.alias("leaf"))
    spread = found.mapInArrow(placed, "branch long, label short, times short, bins binary")
    grouped = spread.repartition(tasks, "branch").groupBy("branch")
    below = write_table(grouped.applyInArrow(grown, f"branch long, {_NODE}"), f"{run_dir}/branches")

    # Every branch takes the place of its leaf, and moves what comes after it.
    sizes = {r["branch"]: r["count"] for r in below.groupBy("branch").count().collect()}
    moves = []
    for n, t in enumerate(trees):
        size = np.array([sizes.get(n * stride + i, 1) for i in range(len(t))])
        start = np.cumsum(size) - size
        for i, (a, b) in enumerate(zip(t["leftChild"], t["rightChild"])):
            moves.append((n, i, n * stride + i, int(start[i]), int(start[a]) if a >= 0 else -1, int(start[b]) if b >= 0 else -1, n * stride + i in sizes))
    moved = spark.createDataFrame(moves, "treeID int, id int, branch long, start int, a int, b int, grown boolean")
    fields = ["prediction", "impurity", "impurityStats", "rawCount", "gain"]
    kept = nodes.join(F.broadcast(moved.where("NOT grown")), ["treeID", "id"])
    kept = kept.select("treeID", F.col("start").alias("id"), *fields, F.col("a").alias("leftChild"), F.col("b").alias("rightChild"), "split")
    shifted = [F.when(F.col(c) >= 0, F.col(c) + F.col("start")).otherwise(-1).alias(c) for c in ("leftChild", "rightChild")]
    new = below.join(F.broadcast(moved.select("treeID", "branch", "start")), "branch")
    whole = kept.unionByName(new.select("treeID", (F.col("id") + F.col("start")).alias("id"), *fields, *shifted, "split"))

    path = path or f"{run_dir}/whole"
    plain = [c for c in whole.columns if c != "treeID"]
    (whole.select("treeID", F.struct(*plain).alias("nodeData")) if forest else whole.select(*plain)).write.parquet(f"{path}/data")
    spark.read.text(f"{run_dir}/top/metadata").coalesce(1).write.text(f"{path}/metadata")
    if forest:
        spark.read.parquet(f"{run_dir}/top/treesMetadata").coalesce(1).write.parquet(f"{path}/treesMetadata")
    return saved_at(type(top).load(path), path)
