from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.operators import classify as clf
from tessera.plans import cover as plans
from tessera.sources import cover as src
from tests.oracle import assert_same, duck

ORACLE_CASES = [
    ("read_labeled_numeric", plans.READ_LABELED_NUMERIC_SQL, False),
    ("collapse_one_hot", plans.COLLAPSE_ONE_HOT_SQL, False),
    ("assemble_features", plans.ASSEMBLE_FEATURES_SQL, False),
    ("split_dataset", plans.SPLIT_DATASET_SQL, False),
    ("union_splits", plans.UNION_SPLITS_SQL, False),
    ("class_priors", plans.CLASS_PRIORS_SQL, True),
    ("random_guess_accuracy", plans.RANDOM_GUESS_ACCURACY_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", ORACLE_CASES)
def test_matches_duckdb(spark, sf001, name, sql, ordered):
    assert_same(getattr(plans, name)(spark, sf001), duck(sf001, sql), ordered=ordered)


@pytest.mark.parametrize("name,sql,ordered", ORACLE_CASES)
def test_odd_tables_match_duckdb(spark, odd, name, sql, ordered):
    assert_same(getattr(plans, name)(spark, odd), duck(odd, sql), ordered=ordered)


def test_one_hot_positions(spark):
    base = {c: 0.0 for c in src.RAW_FEATURES}
    a = dict(base, row_id=1, cover_type=7.0, w1=1.0, w2=1.0, soil3=1.0)
    b = dict(base, row_id=2, cover_type=1.0, w0=1.0)
    df = spark.createDataFrame([a, b]).select("row_id", *src.RAW_FEATURES, "cover_type")
    got = {r.row_id: (r.wilderness, r.soil, r.label) for r in src.collapse_one_hot(df).collect()}
    assert got == {1: (1.0, 3.0, 6.0), 2: (0.0, -1.0, 0.0)}


def test_bad_class_fails(spark):
    row = dict({c: 0.0 for c in src.RAW_FEATURES}, row_id=1, cover_type=8.0)
    with pytest.raises(Exception):
        src.labeled_numeric(spark.createDataFrame([row])).collect()


def _categorical_examples(spark, n=400):
    rows = []
    for i in range(n):
        w, s = i % 4, (i * 7) % 40
        label = 6.0 if s % 5 == 0 else float((w + (i % 11 >= 5) * 3) % 6)
        rows.append((i, float(i % 11), float(i % 13), float(w), float(s), label))
    df = spark.createDataFrame(rows, "row_id bigint, n0 double, n1 double, wilderness double, soil double, label double")
    return clf.assemble(df, ["n0", "n1", "wilderness", "soil"], {"wilderness": 4, "soil": 40})


def test_too_few_bins_for_categories_fails(spark):
    with pytest.raises(Exception):
        clf.fit_tree(_categorical_examples(spark), "gini", 5, 10)


def test_forest_vote_is_the_mode_of_its_trees(spark):
    ex = _categorical_examples(spark)
    forest = clf.fit_forest(ex, num_trees=5, max_depth=3, max_bins=40, seed=3)
    got = {r.row_id: r.prediction for r in clf.predict_vote(forest, ex).collect()}
    for r in ex.limit(60).collect():
        votes = Counter(t.predict(r.features) for t in forest.trees)
        top = max(votes.values())
        assert got[r.row_id] == min(c for c, v in votes.items() if v == top)


def test_majority_counts_votes_not_probabilities(spark):
    # Trees voting 1, 1, 0 (with class-1 probabilities 0.6, 0.6, 0.0) give 1.
    row = spark.range(1).select(
        clf.majority([F.lit(1.0), F.lit(1.0), F.lit(0.0)]).alias("a"),
        clf.majority([F.lit(2.0), F.lit(5.0)]).alias("tie"),
    ).first()
    assert (row.a, row.tie) == (1.0, 2.0)


def test_first_tree_beats_random_guess(spark, sf001):
    tree = plans.train_tree(spark, sf001).first()
    guess = plans.random_guess_accuracy(spark, sf001).first().accuracy
    assert tree.depth <= 4 and tree.validation_accuracy > guess


def test_agreement_is_share_of_trees_voting_the_majority(spark):
    ex = _categorical_examples(spark)
    forest = clf.fit_forest(ex, num_trees=5, max_depth=3, max_bins=40, seed=3)
    rows = clf.vote_agreement(forest, ex).collect()
    for r in rows[:60]:
        votes = [t.predict(r.features) for t in forest.trees]
        assert r.agreement == pytest.approx(votes.count(r.prediction) / len(votes))
        assert r.agreement >= 1 / 7
