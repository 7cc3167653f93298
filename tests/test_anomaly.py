import random

import numpy as np
from pyspark.sql import functions as F

from tessera.operators import anomaly
from tessera.plans import kdd
from tessera.tables import read_table


def test_coordinates_are_scaled_numbers_and_categories(spark, sf0001):
    rows = read_table(spark, sf0001, "net_connections")
    numbers, categories = ["f0", "f4", "f5", "f25", "f40"], ["c1", "c3"]
    got = rows.select("*", anomaly.coordinates(rows, numbers, categories).alias("at")).toPandas()
    plain = got[numbers].to_numpy(float)
    spread = plain.std(0)
    want = [np.where(spread > 0, (plain - plain.mean(0)) / np.where(spread > 0, spread, 1), 0)]
    want += [(got[c].to_numpy()[:, None] == np.array(sorted(set(got[c])))[None]).astype(float) for c in categories]
    assert np.allclose(np.stack(got["at"]), np.concatenate(want, axis=1), atol=1e-9)


def test_rare_rows_are_far_even_as_a_cluster(spark):
    rng = random.Random(5)
    usual = [(rng.gauss(c, 0.1), rng.gauss(-c, 0.1), "xyz"[c % 3], "a") for c in range(5) for _ in range(200)]
    rare = [(1000.0, 0.0, "x", "far")] * 3 + [(0.0, 300.0, "q", "far")]
    df = spark.createDataFrame(usual + rare, "n double, m double, c string, label string")
    runs = []
    for layout in (df.coalesce(1), df.repartition(7)):
        got = anomaly.farthest_rows(layout, anomaly.coordinates(layout, ["n", "m"], ["c"]), k=8, most=10).collect()
        assert [r.rank for r in got] == list(range(1, 11)) and [r.label for r in got] == ["far"] * 4 + ["a"] * 6
        assert all(a.distance >= b.distance for a, b in zip(got, got[1:]))
        runs.append([r.distance for r in got])
    assert runs[0] == runs[1]
    none = df.limit(0)
    assert anomaly.farthest_rows(none, anomaly.coordinates(none, ["n"], ["c"])).count() == 0


def test_the_largest_transfer_comes_first(spark, sf001):
    rows = read_table(spark, sf001, "net_connections")
    got = kdd.connection_anomalies(spark, sf001).orderBy("rank").collect()
    assert [r.rank for r in got] == list(range(1, 101))
    assert max(got[0].features) == rows.agg(F.greatest(*[F.max(c) for c in kdd.src.FEATURES])).first()[0] > 6e8
