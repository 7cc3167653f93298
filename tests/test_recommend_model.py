import numpy as np
import pytest


@pytest.fixture(scope="module")
def taste_groups(spark):
    """Two disjoint user groups, each playing most of its own item block;
    ids beyond 32 bits on both sides."""
    rows = []
    big = 2**33
    rng = np.random.default_rng(0)
    for g in range(2):
        for u in range(30):
            user = big + g * 1000 + u
            for i in range(20):
                if rng.random() < 0.7:
                    rows.append((user, big + g * 100 + i, int(rng.integers(1, 50))))
    return spark.createDataFrame(rows, "user_id bigint, item_id bigint, plays bigint")


def test_grid_row_equals_mean_auc_of_same_model(spark, sf0001):
    from tessera.plans import recommend as plans

    grid = plans.tune_als(spark, sf0001, grid=[(50, 1.0, 40.0), (10, 1.0, 1.0)]).collect()
    assert len(grid) == 2 and grid[0].mean_auc >= grid[1].mean_auc
    row = next(r for r in grid if r.rank == 50)
    single = plans.mean_auc_als(spark, sf0001).first()
    assert row.mean_auc == pytest.approx(single.mean_auc, abs=1e-6)
