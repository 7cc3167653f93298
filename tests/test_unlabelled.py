import os

import numpy as np
import pytest

from tessera.operators import unlabelled
from tessera.plans import linkage


def test_planted_probabilities_are_recovered():
    rng = np.random.default_rng(4)
    matches, others, share, n = np.array([0.95, 0.9, 0.8, 0.99, 0.7]), np.array([0.1, 0.3, 0.05, 0.5, 0.2]), 0.1, 400_000
    is_match = rng.random(n) < share
    rows = (rng.random((n, 5)) < np.where(is_match[:, None], matches, others)).astype(float)
    rows[rng.random((n, 5)) < 0.2] = np.nan
    patterns, counts = np.unique(np.nan_to_num(rows, nan=-1), axis=0, return_counts=True)
    patterns[patterns == -1] = np.nan
    found = unlabelled.fit_mixture(patterns, counts.astype(float))
    assert found.share == pytest.approx(share, abs=0.01)
    assert np.allclose(found.matches, matches, atol=0.02) and np.allclose(found.others, others, atol=0.01)
    assert counts @ found.probability(patterns) / n == pytest.approx(found.share, abs=1e-9)


def test_flagged_matches_are_found_without_flags(spark, sf001, scratch):
    got = linkage.link_without_flags(spark, sf001, scratch)
    assert got.columns == ["path", "line_no", "id_1", "id_2", "probability"]
    found = {(r.path, r.line_no) for r in got.collect()}
    flagged = {(r.path, r.line_no) for r in linkage.ingest_match_pairs(spark, sf001).where("matched").collect()}
    assert len(found & flagged) > 0.9 * len(flagged) and len(found & flagged) > 0.8 * len(found)
    assert spark.read.parquet(os.path.join(scratch, "learned")).count() == 9


def test_odd_pairs(spark):
    schema = "a double, b double, flag boolean"
    none, learned = unlabelled.match_without_labels(spark.createDataFrame([], schema), ["a", "b"])
    assert none.count() == learned.count() == 0
    rows = [(None, None, True), (1.0, 0.9, None), (0.0, None, True), (0.2, 0.89999, False)] * 3
    scored, _ = unlabelled.match_without_labels(spark.createDataFrame(rows, schema), ["a", "b"])
    assert scored.count() == 12 and all(0 <= r.probability <= 1 for r in scored.collect())
