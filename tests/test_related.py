import random

import pytest
from tessera.plans import recommend
from tests.oracle import assert_same, duck


def _plain(rows, k, least):
    """Compares all pairs of items."""
    users = {}
    for u, i in rows:
        if u is not None and i is not None:
            users.setdefault(i, set()).add(u)
    out = []
    for i, a in users.items():
        found = [(-len(a & b) / len(a | b), j, len(a & b)) for j, b in users.items() if i != j and len(a & b) >= least]
        out += [(i, r, j, c, -s) for r, (s, j, c) in enumerate(sorted(found)[:k], 1)]
    return sorted(out)


def test_equal_to_sql(spark, sf001, odd):
    for base in (sf001, odd):
        assert_same(recommend.similar_items(spark, base), duck(base, recommend.SIMILAR_ITEMS_SQL))
