import random

from tessera.operators.graph import connected_components


def _plain(pairs):
    comp = {}
    for a, b in pairs:
        comp.setdefault(a, {a})
        comp.setdefault(b, {b})
        if comp[a] is not comp[b]:
            merged = comp[a] | comp[b]
            for n in merged:
                comp[n] = merged
    return {n: min(c) for n, c in comp.items()}


def test_components_of_chains_stars_and_random_edges(spark):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(1000, 1000 + i) for i in range(1, 40)]
    noise = [(rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)]
    pairs = chain + star + noise + [(7, 7), (5, 3), (3, 5)]
    rng.shuffle(pairs)
    df = spark.createDataFrame([*pairs, (None, 4)], "a long, b long")
    got = {r.node: r.component for r in connected_components(df, "a", "b").collect()}
    assert got == _plain(pairs)


def test_components_of_strings_and_of_no_edges(spark):
    df = spark.createDataFrame([("b", "c"), ("a", "b"), ("é", "z")], "a string, b string")
    got = {r.node: r.component for r in connected_components(df, "a", "b").collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "é": "z", "z": "z"}
    assert connected_components(df.limit(0), "a", "b").count() == 0
