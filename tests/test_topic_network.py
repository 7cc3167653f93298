import random
from itertools import combinations

import pytest

from tessera.operators import topics
from tessera.plans import citations


def _plain(lists):
    """Tests every pair of topics there is."""
    sets = [set(t or []) for t in lists]
    total, links = len(sets), []
    for a, b in combinations(sorted(set().union(*sets), key=str.encode), 2):
        na, nb, both = sum(a in s for s in sets), sum(b in s for s in sets), sum(a in s and b in s for s in sets)
        if both >= 2 and both * total > na * nb and na < total and nb < total:
            chi = total * (both * total - na * nb) ** 2 / (na * nb * (total - na) * (total - nb))
            if chi > 19.5:
                links.append((a, b, both, chi))
    group = {t: t for link in links for t in link[:2]}
    for _ in group:
        for a, b, *_ in links:
            group[a] = group[b] = min(group[a], group[b], key=str.encode)
    return sorted((a, b, n, pytest.approx(chi), group[a]) for a, b, n, chi in links)


def test_equal_to_testing_every_pair(spark, sf0001):
    lists = [r.topics for r in citations.extract_major_topics(spark, sf0001).collect()]
    assert sorted(map(tuple, citations.topic_network(spark, sf0001).collect())) == _plain(lists)
    rng = random.Random(3)
    names = ["", "A", "a", "é", "😀", "ﬀ", "b c"]
    lists = [rng.choice([["", "A", "A"], ["é", "😀", "a"], ["é", "a"], ["ﬀ", "😀"], [], None, [rng.choice(names)], ["b c"]]) for _ in range(300)]
    df = spark.createDataFrame([(t,) for t in lists], "topics array<string>")
    want = _plain(lists)
    assert len(want) > 3 and sorted(map(tuple, topics.topic_network(df).collect())) == want
    assert topics.topic_network(df.limit(0)).count() == 0
