"""Forest-cover classification jobs over a table folder holding ``cover_rows``.

Two studies share one seeded 80/10/10 split keyed by ``row_id``:

* raw features (54, all continuous): a first gini tree of depth 4 with its
  metrics, the random-guess baseline, a grid of 8 trees and a refit of the
  best on train plus validation scored on test;
* collapsed features (12, wilderness and soil as categories of 4 and 40
  values): a grid of 12 categorical trees reporting train and validation
  accuracy, a refit of the best, and a 20-tree forest voting per row.

The ``*_SQL`` constants state the deterministic results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import classify as clf
from tessera.operators import metrics
from tessera.operators.importance import feature_importance
from tessera.operators.pruning import prune
from tessera.operators.sampling import split_parts
from tessera.sources import cover as src
from tessera.tables import new_run_dir, read_table, write_table

SEED = 42
PARTS = ["train", "validation", "test"]
WEIGHTS = [0.8, 0.1, 0.1]
FIRST_TREE = ("gini", 4, 100)
RAW_GRID = [(i, d, b) for i in ("gini", "entropy") for d in (1, 20) for b in (10, 300)]
CATEGORICAL_GRID = [(i, d, b) for i in ("gini", "entropy") for d in (10, 20, 30) for b in (40, 300)]
REFIT_DEFAULT = ("entropy", 20, 300)
CATEGORICAL_DEFAULT = ("gini", 30, 300)


def _rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "cover_rows")


def split_of(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Adds ``part``: train, validation or test by a seeded hash of row_id."""
    return split_parts(df, ["row_id"], WEIGHTS, PARTS, seed)


def _raw_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split 54-feature examples with label metadata."""
    labeled = split_of(src.labeled_numeric(_rows(spark, base_dir)))
    return clf.assemble_array(labeled, "features", width=len(src.RAW_FEATURES), keep=("row_id", "part"))


def _collapsed_split(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Split 12-feature examples with category metadata; rows without a hot
    wilderness or soil position are set aside (written when ``run_dir`` is given)."""
    collapsed = src.collapse_one_hot(_rows(spark, base_dir))
    if run_dir:
        write_table(collapsed.filter(~src.has_categories()), f"{run_dir}/set_aside")
    kept = split_of(collapsed.filter(src.has_categories()))
    return clf.assemble(kept, src.COLLAPSED_FEATURES, src.CATEGORY_ARITIES, keep=("row_id", "part"))


def _part(df: DataFrame, *names: str) -> DataFrame:
    return df.filter(F.col("part").isin(*names))


def read_labeled_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled examples: 54 features in file order, label 0..6."""
    return src.labeled_numeric(_rows(spark, base_dir))


def collapse_one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 12-column form with wilderness and soil positions."""
    return src.collapse_one_hot(_rows(spark, base_dir))


def assemble_features(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Collapsed rows packed into a 12-value feature vector with categories
    declared; rows without a hot category are written aside with their count."""
    run_dir = out_dir or new_run_dir(spark, "assemble_features")
    collapsed = src.collapse_one_hot(_rows(spark, base_dir))
    aside = write_table(collapsed.filter(~src.has_categories()), f"{run_dir}/set_aside")
    write_table(aside.agg(F.count(F.lit(1)).alias("set_aside_rows")), f"{run_dir}/set_aside_count")
    assembled = clf.assemble(collapsed.filter(src.has_categories()), src.COLLAPSED_FEATURES, src.CATEGORY_ARITIES)
    return clf.as_array(assembled)


def split_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each row with its part: train 80%, validation 10%, test 10%."""
    return split_of(_rows(spark, base_dir).select("row_id", "cover_type"))


def union_splits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train and validation rows together, for refitting."""
    s = split_of(_rows(spark, base_dir).select("row_id", "cover_type"))
    return s.filter(F.col("part") == "train").unionByName(s.filter(F.col("part") == "validation"))


def class_priors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and share of rows per class."""
    return metrics.class_priors(src.checked_labels(_rows(spark, base_dir), keep=()))


def random_guess_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of guessing validation classes by training priors."""
    s = split_of(src.checked_labels(_rows(spark, base_dir)))
    return metrics.random_guess_accuracy(_part(s, "train"), _part(s, "validation"))


def _first_tree(examples: DataFrame, run_dir: str):
    model = clf.fit_tree(_part(examples, "train"), *FIRST_TREE, seed=SEED)
    model.write().overwrite().save(f"{run_dir}/first_tree")
    return model


def train_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit and save the first raw-feature tree; report size and validation accuracy."""
    run_dir = new_run_dir(spark, "train_tree")
    ex = write_table(_raw_examples(spark, base_dir), f"{run_dir}/examples")
    model = _first_tree(ex, run_dir)
    acc = metrics.accuracy(clf.predict_tree(model, _part(ex, "validation")))
    imp, depth, bins = FIRST_TREE
    return acc.select(
        F.lit(imp).alias("impurity"), F.lit(depth).alias("max_depth"), F.lit(bins).alias("max_bins"),
        F.lit(model.numNodes).alias("nodes"), F.lit(model.depth).alias("depth"),
        F.col("accuracy").alias("validation_accuracy"),
    )


def _first_tree_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "first_tree")
    ex = write_table(_raw_examples(spark, base_dir), f"{run_dir}/examples")
    model = _first_tree(ex, run_dir)
    return clf.predict_tree(model, _part(ex, "validation")).select("row_id", "label", "prediction")


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation rows per (actual, predicted) class for the first tree."""
    return metrics.confusion_matrix(_first_tree_predictions(spark, base_dir))


def accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation accuracy of the first tree."""
    return metrics.accuracy(_first_tree_predictions(spark, base_dir))


def class_precision_recall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-class precision and recall of the first tree on validation rows."""
    return metrics.class_precision_recall(_first_tree_predictions(spark, base_dir))


def train_tree_categorical(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit and save a categorical tree (gini, 30, 300); train and validation accuracy."""
    run_dir = new_run_dir(spark, "train_tree_categorical")
    ex = write_table(_collapsed_split(spark, base_dir, run_dir), f"{run_dir}/examples")
    imp, depth, bins = CATEGORICAL_DEFAULT
    model = clf.fit_tree(_part(ex, "train"), imp, depth, bins, seed=SEED)
    model.write().overwrite().save(f"{run_dir}/tree")
    acc = {r.part: r.accuracy for r in metrics.accuracy_by(clf.predict_tree(model, _part(ex, "train", "validation")), "part").collect()}
    return spark.createDataFrame(
        [(imp, depth, bins, acc.get("train"), acc.get("validation"))],
        "impurity string, max_depth int, max_bins int, train_accuracy double, validation_accuracy double",
    )


def _forest(spark: SparkSession, base_dir: str, run_dir: str):
    ex = write_table(_collapsed_split(spark, base_dir, run_dir), f"{run_dir}/examples")
    return ex, clf.fit_forest(_part(ex, "train"), seed=SEED, path=f"{run_dir}/forest")


def train_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit and save a 20-tree forest; its majority-vote validation accuracy."""
    ex, model = _forest(spark, base_dir, new_run_dir(spark, "train_forest"))
    acc = metrics.accuracy(clf.predict_vote(model, _part(ex, "validation")))
    return acc.select(F.lit(model.getNumTrees).cast("int").alias("num_trees"), F.col("accuracy").alias("validation_accuracy"))


def predict_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Majority-vote forest class for every assembled row."""
    ex, model = _forest(spark, base_dir, new_run_dir(spark, "predict_classes"))
    return clf.predict_vote(model, ex).select("row_id", "label", "prediction")


def forest_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The forest study: fit on train, write and return test-row predictions."""
    run_dir = new_run_dir(spark, "forest_report")
    ex, model = _forest(spark, base_dir, run_dir)
    pred = clf.predict_vote(model, _part(ex, "test")).select("row_id", "label", "prediction")
    return write_table(pred, f"{run_dir}/test_predictions")


def forest_feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test accuracy that the forest loses when one feature's values are exchanged among rows."""
    ex, model = _forest(spark, base_dir, new_run_dir(spark, "forest_feature_importance"))
    test = clf.as_array(_part(ex, "test").select("row_id", "label", "features"))
    return feature_importance(lambda rows: clf.predict_vote(model, rows), test, src.COLLAPSED_FEATURES, SEED)


def forest_tree_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per test row: the forest's vote and the share of its trees agreeing,
    to see where the forest is unsure."""
    ex, model = _forest(spark, base_dir, new_run_dir(spark, "forest_tree_agreement"))
    return clf.vote_agreement(model, _part(ex, "test")).select("row_id", "label", "prediction", "agreement")


def _ranked(grid: DataFrame, with_train: bool) -> DataFrame:
    order = [F.desc("validation_accuracy")]
    if with_train:
        order.append(F.desc("train_accuracy"))
    return grid.orderBy(*order, "impurity", "max_depth", "max_bins")


def tune_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """8 raw-feature trees ranked by validation accuracy."""
    run_dir = new_run_dir(spark, "tune_tree")
    ex = write_table(_raw_examples(spark, base_dir), f"{run_dir}/examples")
    return _ranked(clf.tune_trees(_part(ex, "train"), _part(ex, "validation"), RAW_GRID, SEED), False)


def tune_tree_categorical(spark: SparkSession, base_dir: str) -> DataFrame:
    """12 categorical trees with train and validation accuracy, best validation first."""
    run_dir = new_run_dir(spark, "tune_tree_categorical")
    ex = write_table(_collapsed_split(spark, base_dir, run_dir), f"{run_dir}/examples")
    grid = clf.tune_trees(_part(ex, "train"), _part(ex, "validation"), CATEGORICAL_GRID, SEED, with_train_accuracy=True)
    return _ranked(grid, True)


def pruned_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """A full-depth categorical tree before and after pruning by the validation part.

    One row for each: its leaves, and its accuracy on the validation part, which
    never falls, and on the test part, which neither the fit nor the pruning has seen.
    """
    run_dir = new_run_dir(spark, "pruned_tree")
    ex = write_table(_collapsed_split(spark, base_dir, run_dir), f"{run_dir}/examples")
    model = clf.fit_tree(_part(ex, "train"), *CATEGORICAL_DEFAULT, seed=SEED)
    pruned = prune(model, _part(ex, "validation"), f"{run_dir}/tree")
    held_out = _part(ex, "validation", "test")
    rows = []
    for name, leaves, scored in (
        ("full", (model.numNodes + 1) // 2, clf.predict_tree(model, held_out)),
        ("pruned", pruned.leaves, pruned.predict(held_out)),
    ):
        acc = {r.part: r.accuracy for r in metrics.accuracy_by(scored, "part").collect()}
        rows.append((name, leaves, acc.get("validation"), acc.get("test")))
    return spark.createDataFrame(rows, "tree string, leaves long, validation_accuracy double, test_accuracy double")


def _refit(ex: DataFrame, params, run_dir: str) -> tuple[float, float]:
    refit_rows = _part(ex, "train", "validation")
    model = clf.fit_tree(refit_rows, *params, seed=SEED)
    model.write().overwrite().save(f"{run_dir}/refit_tree")
    scored = clf.predict_tree(model, ex.withColumn("part", F.when(F.col("part") == "test", "test").otherwise("fit")))
    acc = {r.part: r.accuracy for r in metrics.accuracy_by(scored, "part").collect()}
    return acc.get("test"), acc.get("fit")


def refit_and_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refit (entropy, 20, 300) on train plus validation; test and fit accuracy."""
    run_dir = new_run_dir(spark, "refit_and_test")
    ex = write_table(_raw_examples(spark, base_dir), f"{run_dir}/examples")
    test_acc, fit_acc = _refit(ex, REFIT_DEFAULT, run_dir)
    return spark.createDataFrame(
        [(*REFIT_DEFAULT, test_acc, fit_acc)],
        "impurity string, max_depth int, max_bins int, test_accuracy double, fit_accuracy double",
    )


_REPORT_SCHEMA = "stage string, impurity string, max_depth int, max_bins int, accuracy double"


def covtype_tree_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The raw-feature study on one split: first tree and its metrics, the
    random-guess baseline, the grid, and a refit of the best grid row."""
    run_dir = out_dir or new_run_dir(spark, "covtype_tree_report")
    ex = write_table(_raw_examples(spark, base_dir), f"{run_dir}/examples")
    first = _first_tree(ex, run_dir)
    pred = write_table(clf.predict_tree(first, _part(ex, "validation")).select("label", "prediction"), f"{run_dir}/first_predictions")
    write_table(metrics.confusion_matrix(pred).coalesce(1), f"{run_dir}/first_confusion_matrix")
    first_acc = write_table(metrics.accuracy(pred), f"{run_dir}/first_accuracy").first()["accuracy"]
    write_table(metrics.class_precision_recall(pred).coalesce(1), f"{run_dir}/first_precision_recall")
    write_table(
        metrics.random_guess_accuracy(_part(ex, "train").select("label"), _part(ex, "validation").select("label")),
        f"{run_dir}/random_guess",
    )
    grid = write_table(
        _ranked(clf.tune_trees(_part(ex, "train"), _part(ex, "validation"), RAW_GRID, SEED), False).coalesce(1),
        f"{run_dir}/grid",
    )
    best = _ranked(grid, False).first()
    params = (best.impurity, best.max_depth, best.max_bins)
    test_acc, fit_acc = _refit(ex, params, run_dir)
    write_table(
        spark.createDataFrame([(*params, test_acc, fit_acc)], "impurity string, max_depth int, max_bins int, test_accuracy double, fit_accuracy double"),
        f"{run_dir}/refit",
    )
    rows = [("first", *FIRST_TREE, first_acc)]
    rows += [("grid", r.impurity, r.max_depth, r.max_bins, r.validation_accuracy) for r in grid.collect()]
    rows.append(("refit", *params, test_acc))
    return spark.createDataFrame(rows, _REPORT_SCHEMA)


def covtype_categorical_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The collapsed-feature study: grid of 12 categorical trees, then a refit
    of the best on train plus validation, scored on test."""
    run_dir = out_dir or new_run_dir(spark, "covtype_categorical_report")
    ex = write_table(_collapsed_split(spark, base_dir, run_dir), f"{run_dir}/examples")
    grid = clf.tune_trees(_part(ex, "train"), _part(ex, "validation"), CATEGORICAL_GRID, SEED, with_train_accuracy=True)
    grid = write_table(_ranked(grid, True).coalesce(1), f"{run_dir}/grid")
    best = _ranked(grid, True).first()
    params = (best.impurity, best.max_depth, best.max_bins)
    test_acc, _ = _refit(ex, params, run_dir)
    rows = [("grid", r.impurity, r.max_depth, r.max_bins, r.validation_accuracy) for r in grid.collect()]
    rows.append(("refit", *params, test_acc))
    return spark.createDataFrame(rows, _REPORT_SCHEMA)


# The same results as DuckDB statements over the raw tables, for the tests.

_RAW = ", ".join(src.RAW_FEATURES)
_PART = f"""CASE
  WHEN CAST('0x' || substr(md5(concat_ws(':', {SEED}, row_id)), 1, 8) AS BIGINT) / 4294967296.0 < 0.8 THEN 'train'
  WHEN CAST('0x' || substr(md5(concat_ws(':', {SEED}, row_id)), 1, 8) AS BIGINT) / 4294967296.0 < 0.9 THEN 'validation'
  ELSE 'test' END"""


def _first_hot_sql(cols: list[str]) -> str:
    return f"CAST(coalesce(list_position([{', '.join(cols)}], 1.0), 0) - 1 AS DOUBLE)"


READ_LABELED_NUMERIC_SQL = f"SELECT row_id, cover_type - 1 AS label, [{_RAW}]::DOUBLE[] AS features FROM cover_rows"

COLLAPSE_ONE_HOT_SQL = (
    f"SELECT row_id, {', '.join(src.NUMERIC)}, {_first_hot_sql(src.WILDERNESS)} AS wilderness, "
    f"{_first_hot_sql(src.SOIL)} AS soil, cover_type - 1 AS label FROM cover_rows"
)

ASSEMBLE_FEATURES_SQL = (
    f"SELECT row_id, label, [{', '.join(src.COLLAPSED_FEATURES)}]::DOUBLE[] AS features "
    f"FROM ({COLLAPSE_ONE_HOT_SQL}) WHERE wilderness >= 0 AND soil >= 0"
)

SPLIT_DATASET_SQL = f"SELECT row_id, cover_type, {_PART} AS part FROM cover_rows"

UNION_SPLITS_SQL = f"SELECT * FROM ({SPLIT_DATASET_SQL}) WHERE part IN ('train', 'validation')"

CLASS_PRIORS_SQL = (
    "SELECT cover_type - 1 AS label, CAST(count(*) AS BIGINT) AS rows, count(*) / sum(count(*)) OVER () AS prior "
    "FROM cover_rows GROUP BY cover_type ORDER BY label"
)

RANDOM_GUESS_ACCURACY_SQL = f"""
WITH s AS (SELECT cover_type - 1 AS label, {_PART} AS part FROM cover_rows),
pri AS (SELECT part, label, count(*) / sum(count(*)) OVER (PARTITION BY part) AS prior FROM s GROUP BY part, label)
SELECT coalesce(sum(a.prior * b.prior), 0.0) AS accuracy
FROM pri a JOIN pri b ON a.label = b.label AND a.part = 'train' AND b.part = 'validation'"""
