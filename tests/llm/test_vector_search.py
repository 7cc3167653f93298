import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import vector_search


def _plain(rows, every, k=10):
    kept = [(i, [math.floor(x * 1024) for x in v]) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, a in kept:
        if q % every == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in kept if i != q)
            out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def test_equal_to_all_products(spark, odd, sf0001):
    for base in (odd, sf0001):
        rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(os.path.join(base, "embeddings.parquet")).collect()]
        assert sorted(map(tuple, vector_search.nearest_vectors(spark, base).collect())) == _plain(rows, 100)


@pytest.mark.parametrize("rows", [0, 1, 2, 5, 3000])
def test_clusters_ties_and_odd_vectors(spark, monkeypatch, rows):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 100)
    rng = np.random.default_rng(rows)
    centres = rng.normal(size=(5, 6)) * 3
    data = [(i, [float(np.float32(x)) for x in centres[i % 5] + rng.normal(size=6) * 0.01 * (i % 3)]) for i in range(rows)]
    if rows > 5:
        data += [(9001, None), (9002, [None] * 6), (9003, [math.nan] * 6), (9004, [math.inf] + [0.0] * 5), (9005, []), (9006, [1.0, 2.0]), (None, [1.0] * 6)]
    df = spark.createDataFrame([(i, v, 1) for i, v in data], "vec_id long, embedding array<float>, score int")
    got = vector_search.top_k(df.select("vec_id", vector_search.scaled(F.col("embedding")).alias("vector")), F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, got.collect())) == _plain(data, 50)


def test_repeated_rows_and_ids_with_several_vectors(spark):
    rng = np.random.default_rng(7)
    rows = [(i, [float(x) for x in rng.integers(-50, 50, 4)]) for i in range(60)]
    rows += [rows[0], rows[0], rows[20], *rows[30:40], (20, [9.0, -40.0, 3.0, 30.0]), (33, [40.0, 40.0, -40.0, 1.0])]
    want = []
    for q in (0, 20, 40):
        best = {}
        for i, a in rows:
            for j, b in rows:
                if i == q != j:
                    best[j] = max(best.get(j, -math.inf), sum(x * y for x, y in zip(a, b)))
        want += [(q, r + 1, j, s) for r, (j, s) in enumerate(sorted(best.items(), key=lambda x: (-x[1], x[0]))[:10])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    assert sorted(map(tuple, vector_search.top_k(df, F.col("vec_id") % 20 == 0).collect())) == want
