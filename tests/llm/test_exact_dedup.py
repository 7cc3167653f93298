import hashlib
import random

import numpy as np
import pytest

from tessera.llm import exact_dedup
from tessera.llm.fuse_filter import build
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("n", [0, 1, 2, 10, 1000, 100_000])
def test_filter_has_every_key_and_few_others(n):
    keys = np.random.default_rng(n).integers(-(2**62), 2**62, n)
    f = build(np.concatenate([keys, keys[: n // 2]]))
    assert f.contains(keys).all()
    others = np.random.default_rng(99).integers(-(2**62), 2**62, 50_000)
    assert f.contains(others).mean() < 0.01
    assert len(f.fingerprints) <= 1.4 * n + 40


def test_same_groups_as_one_window(spark, sf0001, odd):
    for base in (sf0001, odd):
        assert_same(exact_dedup.exact_duplicates(spark, base), duck(base, exact_dedup.EXACT_DUPLICATES_SQL))


def test_odd_rows(spark):
    rows = [(1, "A b"), (2, "a B"), (3, None), (4, ""), (5, "É"), (6, "é"), (6, "é"), (None, "x"), (None, "a b"), (7, "w " * 200_000)]
    rng = random.Random(3)
    rng.shuffle(rows)
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, keep_id int")
    got = sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.deduplicate(df).collect()), key=str)
    want = [(1, 2, 3, False), (2, 2, 3, True), (3, 4, 2, False), (4, 4, 2, True), (5, 5, 1, True), (6, 6, 2, True), (6, 6, 2, True), (7, 7, 1, True), (None, None, 1, True), (None, 2, 3, False)]
    assert got == sorted(want, key=str)
    digest = {r.doc_id: r.text_sha256 for r in exact_dedup.deduplicate(df).collect()}
    assert digest[5] == hashlib.sha256("É".encode()).hexdigest()
    assert exact_dedup.deduplicate(df.limit(0)).count() == 0


def test_a_large_batch_on_an_empty_snapshot_is_shared_by_tasks(spark, monkeypatch, scratch):
    monkeypatch.setattr(exact_dedup, "SHARD_KEYS", 50)
    df = spark.createDataFrame([(i, f"text {i % 700}") for i in range(1_000)], "doc_id long, text string")
    for archived in (0, 10, 900):
        digested = exact_dedup.digests(df)
        snapshot = exact_dedup.write_snapshot(digested.where(f"doc_id < {archived}"), f"{scratch}/{archived}")
        got = exact_dedup.match_batch(digested.where(f"doc_id >= {archived}"), snapshot).collect()
        assert sorted((r.keep_id, r.group_size) for r in got) == sorted((i + 700, 2) if i < 300 else (i, 1) for i in range(700))
