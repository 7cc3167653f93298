"""Decision trees and random forests with Spark ML, and grid search.

Features are packed with ``VectorAssembler``; categorical columns carry
nominal metadata (number of values), so trees split them as sets rather than
as ordered numbers. The label carries its class count, so a part missing a
class still yields a 7-class model.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.deep_trees import TOP_DEPTH, finish, top_depth
from tessera.operators.tree_nodes import saved_at, with_classes
from tessera.tables import persist_ordered

Params = tuple[str, int, int]

#: Up to so many rows, Spark ML grows deep trees whole; on more, only their top.
WHOLE_ROWS = 20_000

#: Nodes from which on a tree scores rows as arrays rather than as Spark ML's objects.
LARGE_TREE = 20_000


def nominal(col: str, num_values: int) -> F.Column:
    """``col`` with metadata declaring it a category of ``num_values`` values."""
    return F.col(col).alias(col, metadata={"ml_attr": {"type": "nominal", "num_vals": num_values, "name": col}})


def assemble(
    df: DataFrame,
    feature_cols: Sequence[str],
    categories: dict[str, int] | None = None,
    num_classes: int = 7,
    keep: Iterable[str] = ("row_id",),
) -> DataFrame:
    """``(keep..., label, features)`` with ``features`` a vector of the given
    columns in order. Columns named in ``categories`` are declared nominal
    with that many values; the label is declared to have ``num_classes``."""
    categories = categories or {}
    cols = [nominal(c, categories[c]) if c in categories else F.col(c).cast("double").alias(c) for c in feature_cols]
    prepared = df.select(*keep, nominal("label", num_classes), *cols)
    vec = VectorAssembler(inputCols=list(feature_cols), outputCol="features", handleInvalid="error")
    return vec.transform(prepared).select(*keep, "label", "features")


def assemble_array(df: DataFrame, array_col: str = "features", width: int | None = None, **kw) -> DataFrame:
    """``assemble`` for features held in one array column."""
    width = width or len(df.select(array_col).first()[0])
    names = [f"_f{i}" for i in range(width)]
    keep = list(kw.pop("keep", ("row_id",)))
    flat = df.select(*keep, "label", *[F.get(F.col(array_col), i).alias(n) for i, n in enumerate(names)])
    return assemble(flat, names, keep=keep, **kw)


def as_array(df: DataFrame, col: str = "features") -> DataFrame:
    """The vector column ``col`` as ``array<double>``."""
    return df.withColumn(col, vector_to_array(F.col(col)))


def _tree(impurity: str, max_depth: int, max_bins: int, seed: int) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(
        impurity=impurity, maxDepth=max_depth, maxBins=max_bins, seed=seed, cacheNodeIds=max_depth > 10,
        checkpointInterval=10, maxMemoryInMB=512,
    )


def _fit(learner: DecisionTreeClassifier | RandomForestClassifier, data: DataFrame, path: str | None = None):
    """``learner`` fitted on persisted ``data``; on many rows, deep branches are grown apart
    (``deep_trees``). The model is saved at ``path``, if given."""
    depth, bins = learner.getMaxDepth(), learner.getMaxBins()
    if depth <= TOP_DEPTH or (rows := data.count()) <= WHOLE_ROWS:
        model = learner.fit(data)
        if path:
            model.write().save(path)
            saved_at(model, path)
        return model
    trees = learner.getNumTrees() if isinstance(learner, RandomForestClassifier) else 1
    top = learner.copy({learner.maxDepth: min(TOP_DEPTH, top_depth(rows, trees)), learner.cacheNodeIds: False}).fit(data)
    attributes = data.schema["features"].metadata.get("ml_attr", {}).get("attrs", {})
    categories = {a["idx"]: a["num_vals"] for a in attributes.get("nominal", []) if "num_vals" in a}
    per_node = None
    if isinstance(learner, RandomForestClassifier):
        per_node = _features_per_node(learner.getFeatureSubsetStrategy(), top.numFeatures, trees)
    return finish(top, data, categories, depth, bins, learner.getImpurity(), per_node, learner.getSeed(), path)


def _features_per_node(subset: str, features: int, trees: int) -> int:
    if subset == "auto":
        subset = "sqrt" if trees > 1 else "all"
    named = {"all": features, "sqrt": math.sqrt(features), "log2": max(1, math.log2(features)), "onethird": features / 3}
    if subset in named:
        return math.ceil(named[subset])
    return min(features, int(subset)) if subset.isdigit() else math.ceil(float(subset) * features)


def fit_tree(train: DataFrame, impurity: str = "gini", max_depth: int = 4, max_bins: int = 100, seed: int = 42):
    """A 7-class (from label metadata) decision tree fitted on ``train``.

    Spark rejects ``max_bins`` below the largest category's number of values.
    """
    data = persist_ordered(train)
    try:
        return _fit(_tree(impurity, max_depth, max_bins, seed), data)
    finally:
        data.unpersist()


def fit_forest(
    train: DataFrame,
    num_trees: int = 20,
    impurity: str = "gini",
    max_depth: int = 30,
    max_bins: int = 300,
    subset: str = "auto",
    seed: int = 42,
    path: str | None = None,
) -> RandomForestClassificationModel:
    """A random forest; ``auto`` feature subsets mean the square root of the
    feature count at each split for classification. It is saved at ``path``, a new folder, if given."""
    data = persist_ordered(train)
    try:
        learner = RandomForestClassifier(
            numTrees=num_trees, impurity=impurity, maxDepth=max_depth, maxBins=max_bins,
            featureSubsetStrategy=subset, seed=seed, cacheNodeIds=True, checkpointInterval=10, maxMemoryInMB=512,
        )
        return _fit(learner, data, path)
    finally:
        data.unpersist()


def predict_tree(model: DecisionTreeClassificationModel, df: DataFrame) -> DataFrame:
    """Adds ``prediction`` (the tree's class) to ``df``."""
    if model.numNodes > LARGE_TREE:
        return with_classes(model, df, "_class").withColumn("prediction", F.get("_class", 0)).drop("_class")
    m = model.copy().setPredictionCol("prediction").setRawPredictionCol("").setProbabilityCol("")
    return m.transform(df)


def _equals(value: float):
    return lambda v: v == F.lit(value)


def majority(votes: Sequence[F.Column] | F.Column, num_classes: int = 7) -> F.Column:
    """The class named by most of the ``votes``, ties to the lowest. They are columns or one array column."""
    arr = votes if isinstance(votes, F.Column) else F.array(*votes)
    counts = F.array(*[F.size(F.filter(arr, _equals(float(c)))) for c in range(num_classes)])
    return (F.array_position(counts, F.array_max(counts)) - 1).cast("double")


def predict_vote(model: RandomForestClassificationModel, df: DataFrame, num_classes: int = 7) -> DataFrame:
    """Adds ``prediction``: the class predicted by most trees, ties to the
    lowest class. (Spark's own forest prediction averages class
    probabilities instead, which can pick another class.)

    The trees' votes are one array column, counted with array functions, so
    scoring is one pass.
    """
    return with_classes(model, df, "_votes").withColumn("prediction", majority(F.col("_votes"), num_classes)).drop("_votes")


def vote_agreement(model: RandomForestClassificationModel, df: DataFrame, num_classes: int = 7) -> DataFrame:
    """Adds ``prediction`` (majority vote) and ``agreement``: the share of
    trees voting for that class, a per-row measure of the forest's certainty."""
    out = with_classes(model, df, "_votes").withColumn("prediction", majority(F.col("_votes"), num_classes))
    agree = F.size(F.filter("_votes", lambda v: v == F.col("prediction"))) / F.size("_votes")
    return out.withColumn("agreement", agree).drop("_votes")


def tune_trees(
    train: DataFrame,
    validation: DataFrame,
    grid: Sequence[Params],
    seed: int = 42,
    with_train_accuracy: bool = False,
    parallelism: int = 4,
) -> DataFrame:
    """One tree per (impurity, max_depth, max_bins), fitted on the same train part
    and scored on the same validation part (and on the train part when
    asked). Returns one row per candidate.

    A node's split doesn't depend on how deep its tree may grow. So candidates that
    differ in depth only are one tree, grown to the largest of the depths and
    scored as cut off at each of them, all in one pass.

    Both parts are cached once; up to ``parallelism`` trees are fitted
    at the same time, since one small fit cannot keep every core busy.
    """
    spark = train.sparkSession
    train = persist_ordered(train)
    validation = persist_ordered(validation)
    both = train.withColumn("_part", F.lit("train")).unionByName(validation.withColumn("_part", F.lit("validation")))
    scoring = both if with_train_accuracy else validation.withColumn("_part", F.lit("validation"))
    depths: dict[tuple[str, int], list[int]] = {}
    for impurity, depth, bins in grid:
        depths.setdefault((impurity, bins), []).append(depth)

    def evaluate(candidate: tuple[str, int]) -> dict[Params, dict[str, float]]:
        (impurity, bins), at = candidate, sorted(set(depths[candidate]))
        scored = with_classes(_fit(_tree(impurity, at[-1], bins, seed), train), scoring, "_classes", at)
        right = [F.avg((F.get("_classes", i) == F.col("label")).cast("double")).alias(f"a{i}") for i in range(len(at))]
        rows = scored.groupBy("_part").agg(*right).collect()
        return {(impurity, depth, bins): {r["_part"]: r[f"a{i}"] for r in rows} for i, depth in enumerate(at)}

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            found = {k: v for part in pool.map(evaluate, depths) for k, v in part.items()}
    finally:
        train.unpersist()
        validation.unpersist()
    rows = [(*params, found[params].get("train"), found[params].get("validation")) for params in map(tuple, grid)]
    out = spark.createDataFrame(
        rows, "impurity string, max_depth int, max_bins int, train_accuracy double, validation_accuracy double"
    )
    return out if with_train_accuracy else out.drop("train_accuracy")
