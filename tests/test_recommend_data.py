import hashlib

import pytest
from pyspark.sql import functions as F
from tessera.plans import recommend as plans
from tessera.sources import plays as src
from tests.oracle import assert_same, duck

ORACLE_CASES = [
    ("ingest_item_names", plans.INGEST_ITEM_NAMES_SQL, False),
    ("ingest_aliases", plans.INGEST_ALIASES_SQL, False),
    ("ingest_interactions", plans.INGEST_INTERACTIONS_SQL, False),
    ("user_history", plans.USER_HISTORY_SQL, False),
    ("user_history_names", plans.USER_HISTORY_NAMES_SQL, False),
    ("item_popularity", plans.ITEM_POPULARITY_SQL, False),
    ("distinct_items", plans.DISTINCT_ITEMS_SQL, False),
    ("take_users", plans.TAKE_USERS_SQL, False),
    ("top_items", plans.TOP_ITEMS_SQL, True),
    ("split_interactions", plans.SPLIT_INTERACTIONS_SQL, False),
    ("popularity_scores", plans.POPULARITY_SCORES_SQL, False),
    ("sample_negatives", plans.SAMPLE_NEGATIVES_SQL, False),
    ("mean_auc_popularity", plans.MEAN_AUC_POPULARITY_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", ORACLE_CASES)
def test_matches_duckdb(spark, sf001, name, sql, ordered):
    assert_same(getattr(plans, name)(spark, sf001), duck(sf001, sql), ordered=ordered)


@pytest.mark.parametrize("name,sql,ordered", ORACLE_CASES[:10])
def test_odd_tables_match_duckdb(spark, odd, name, sql, ordered):
    assert_same(getattr(plans, name)(spark, odd), duck(odd, sql), ordered=ordered)


def _lines(spark, values):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], "line_no bigint, value string")


def test_item_name_rules(spark):
    lines = _lines(spark, ["7\t A\tB ", "8\t", "9", "x\tC", " 10\tD", "+11\tE\x01", "99999999999999999999\tF"])
    got = sorted((r.item_id, r.name) for r in src.parse_item_names(lines).collect())
    assert got == [(7, "A\tB"), (8, ""), (11, "E")]


def test_alias_rules_and_one_hop(spark):
    aliases = src.parse_aliases(_lines(spark, ["\t5", "3\t2", "2\t1", "4\t9", "4\t6"]))
    assert sorted(tuple(r) for r in aliases.collect()) == [(2, 1), (3, 2), (4, 9)]
    plays = spark.createDataFrame([(1, 3, 1), (1, 2, 1), (1, 1, 1)], "user_id bigint, item_id bigint, plays bigint")
    out = sorted(r.item_id for r in src.canonical_interactions(plays, aliases).collect())
    assert out == [1, 1, 2]


# malformed alias lines made up for the test
@pytest.mark.parametrize("bad", ["x\t5", "5", "5\t", "5\ty"])
def test_bad_alias_line_fails(spark, bad):
    with pytest.raises(Exception):
        src.parse_aliases(_lines(spark, ["1\t2", bad])).collect()


def test_null_play_field_fails(spark):
    plays = spark.createDataFrame([(1, None, 1)], "user_id bigint, item_id bigint, plays bigint")
    aliases = spark.createDataFrame([], "alias_id bigint, item_id bigint")
    with pytest.raises(Exception):
        src.canonical_interactions(plays, aliases).collect()


def test_split_is_stable_and_near_weights(spark, sf001):
    s1 = plans.split_interactions(spark, sf001)
    counts = {r.part: r["count"] for r in s1.groupBy("part").count().collect()}
    share = counts["test"] / sum(counts.values())
    assert 0.09 <= share <= 0.11
    s2 = plans.split_interactions_of(s1.drop("part").repartition(7), seed=plans.SEED)
    assert s1.exceptAll(s2).count() == 0
    s3 = plans.split_interactions_of(s1.drop("part"), seed=7)
    assert s1.exceptAll(s3).count() > 0
