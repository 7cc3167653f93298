from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.operators import linkage as lk
from tessera.operators import profiling as prof
from tessera.plans import linkage as plans
from tessera.sources import pairs as src
from tessera.tables import read_table
from tests.oracle import assert_same, duck
from tests.test_graph import _plain

ORACLE_CASES = [
    ("drop_header_lines", plans.DROP_HEADER_LINES_SQL, False),
    ("ingest_match_pairs", plans.INGEST_MATCH_PAIRS_SQL, False),
    ("match_counts", plans.MATCH_COUNTS_SQL, True),
    ("column_stats", plans.COLUMN_STATS_SQL, False),
    ("column_stats_by_class", plans.COLUMN_STATS_BY_CLASS_SQL, False),
    ("class_contrast", plans.CLASS_CONTRAST_SQL, False),
    ("match_scores", plans.MATCH_SCORES_SQL, False),
    ("threshold_counts", plans.THRESHOLD_COUNTS_SQL, False),
    ("cutoff_precision_recall", plans.CUTOFF_PRECISION_RECALL_SQL, False),
    ("linkage_report", plans.LINKAGE_REPORT_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", ORACLE_CASES)
def test_matches_duckdb(spark, sf001, name, sql, ordered):
    assert_same(getattr(plans, name)(spark, sf001), duck(sf001, sql), ordered=ordered)


@pytest.mark.parametrize("name,sql,ordered", ORACLE_CASES[:6])
def test_odd_tables_match_duckdb(spark, odd, name, sql, ordered):
    assert_same(getattr(plans, name)(spark, odd), duck(odd, sql), ordered=ordered)


def _lines(spark, values, path="linkage/b.csv"):
    return spark.createDataFrame([(path, i + 1, v) for i, v in enumerate(values)], "path string, line_no bigint, value string")


HEADER = '"id_1","id_2","a","b","c","d","e","f","g","h","i","is_match"'


def test_header_repeated_mid_file_is_dropped(spark):
    lines = _lines(spark, [HEADER, "1,2,1,?,1,?,1,1,1,1,1,TRUE", HEADER, "3,4,0,0,0,0,0,0,0,0,0,false"])
    out = src.parse_pairs(lines).orderBy("line_no").collect()
    assert [r.line_no for r in out] == [2, 4]
    assert [r.matched for r in out] == [True, False]


def test_missing_markers_become_null(spark):
    lines = _lines(spark, ["1,2,?,,NaN,0.5,1,1,1,1,1,True"])
    r = src.parse_pairs(lines).first()
    assert (r.s0, r.s1, r.s2, r.s3) == (None, None, None, 0.5)


# malformed pair lines made up for the test
@pytest.mark.parametrize(
    "bad",
    [
        "1,2,1,1,1,1,1,1,1,1,1",  # 11 fields
        "1,2,1,1,1,1,1,1,1,1,1,TRUE,x",  # 13 fields
        "1,2,x,1,1,1,1,1,1,1,1,TRUE",  # bad score
        " 1,2,1,1,1,1,1,1,1,1,1,TRUE",  # padded id
        "1,2,1,1,1,1,1,1,1,1,1,yes",  # bad flag
        "99999999999999999999,2,1,1,1,1,1,1,1,1,1,TRUE",  # id beyond 64 bits
    ],
)
def test_malformed_line_fails_even_when_columns_are_pruned(spark, bad):
    lines = _lines(spark, ["1,2,1,1,1,1,1,1,1,1,1,TRUE", bad])
    with pytest.raises(Exception):
        prof.value_counts(src.parse_pairs(lines), "matched").collect()


def test_stats_of_column_with_missing_value(spark):
    df = spark.createDataFrame([(1.0, None), (3.0, None), (None, None)], "a double, b double")
    rows = {r.feature: r for r in prof.column_stats(df, ["a", "b"]).collect()}
    a, b = rows["a"], rows["b"]
    assert (a.n, a.missing, a.mean, a.stddev, a.min, a.max) == (2, 1, 2.0, 1.0, 1.0, 3.0)
    assert (b.n, b.missing, b.mean, b.stddev, b.min, b.max) == (0, 3, None, None, None, None)


def test_stats_by_class_do_not_depend_on_partitioning(spark):
    df = spark.createDataFrame([(True, 1.0), (False, 2.0), (False, None), (True, 5.0)], "m boolean, a double")
    one = sorted(prof.column_stats_by(df.coalesce(1), ["a"], "m").collect())
    many = sorted(prof.column_stats_by(df.repartition(7), ["a"], "m").collect())
    assert one == many


def test_score_with_missing_last_name_reaches_cutoff(spark):
    lines = _lines(spark, ["1,2,0,0,?,0,0,1,1,1,1,TRUE"])
    scored = lk.match_scores(src.parse_pairs(lines))
    assert scored.first().score == 4.0
    out = lk.threshold_counts(scored, [4.0]).collect()
    assert [(r.cutoff, r.matched, r.pairs) for r in out] == [(4.0, True, 1)]


def test_cutoffs_are_monotone(spark, sf0001):
    rows = plans.cutoff_precision_recall(spark, sf0001).orderBy("cutoff").collect()
    assert len(rows) == 11
    assert rows[0].recall == 1.0
    for a, b in zip(rows, rows[1:]):
        assert a.flagged >= b.flagged and a.true_pos >= b.true_pos


def test_quantiles_are_within_rank_error(spark, sf001):
    got = {r.feature: r for r in plans.approx_score_quantiles(spark, sf001).collect()}
    exact = plans.ingest_match_pairs(spark, sf001).toPandas()
    for f in src.SCORE_COLUMNS:
        col = exact[f].dropna().sort_values().to_numpy()
        r = got[f]
        if len(col) == 0:
            assert (r.q25, r.q50, r.q75) == (None, None, None)
            continue
        assert r.q25 <= r.q50 <= r.q75
        n = len(col)
        for p, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            lo = (col < v).sum()
            hi = (col <= v).sum()
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_report_side_outputs_equal_standalone_reports(spark, odd, scratch):
    plans.linkage_report(spark, odd, scratch)
    for name, sql in [
        ("match_counts", plans.MATCH_COUNTS_SQL),
        ("column_stats", plans.COLUMN_STATS_SQL),
        ("column_stats_by_class", plans.COLUMN_STATS_BY_CLASS_SQL),
        ("class_contrast", plans.CLASS_CONTRAST_SQL),
        ("threshold_counts", plans.THRESHOLD_COUNTS_SQL),
    ]:
        written = spark.read.parquet(f"{scratch}/{name}")
        expected = duck(odd, sql)
        assert_same(written.select(*expected.columns), expected)


def test_score_histogram_matches_duckdb(spark, sf001):
    assert_same(plans.score_histogram(spark, sf001), duck(sf001, plans.SCORE_HISTOGRAM_SQL))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_malformed_lines_are_set_aside_with_their_fault(spark, data_root, folder, scratch):
    base = f"{data_root}/{folder}"
    faults = plans.quarantine_pair_deliveries(spark, base, scratch)
    assert_same(faults, duck(base, plans.QUARANTINE_PAIR_DELIVERIES_SQL))
    lines = read_table(spark, base, "pair_deliveries")
    headers = lines.where(F.col("value").contains("id_1")).count()
    assert headers + faults.count() + spark.read.parquet(f"{scratch}/pairs").count() == lines.count()


@pytest.mark.parametrize("cutoff", [4.0, 2.0])
def test_entities_are_the_components_of_linked_records(spark, sf001, cutoff):
    pairs = plans.match_scores(spark, sf001).collect()
    component = _plain([(p.id_1, p.id_2) for p in pairs if p.score >= cutoff] + [(i, i) for p in pairs for i in (p.id_1, p.id_2)])
    size = Counter(component.values())
    got = plans.resolve_entities(spark, sf001, cutoff).collect()
    assert sorted(map(tuple, got)) == sorted((i, c, size[c]) for i, c in component.items())
