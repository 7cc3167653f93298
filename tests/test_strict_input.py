"""Rows here are deliberately malformed, made up for the tests."""

import pytest
from pyspark.sql import functions as F

from tessera.functions import all_finite
from tessera.operators import cluster
from tessera.operators.topics import major_topics
from tessera.sources.connections import FEATURES, labeled_mixed
from tessera.sources.files import read_lines
from tessera.sources.pairs import parse_pairs, sort_out_pairs
from tessera.sources.plays import parse_aliases, parse_item_names


@pytest.mark.parametrize("end", ["\r", "\n", "\u2028"])
def test_a_line_end_belongs_to_the_last_field(spark, end):
    pair = spark.createDataFrame([("f", 1, "1,2" + ",1" * 9 + ",TRUE" + end)], "path string, line_no long, value string")
    with pytest.raises(Exception, match="malformed"):
        parse_pairs(pair).collect()
    alias = spark.createDataFrame([(1, "4\t5" + end)], "line_no long, value string")
    with pytest.raises(Exception, match="malformed"):
        parse_aliases(alias).collect()


def test_features_must_be_finite(spark):
    for bad in (float("nan"), float("inf"), None):
        row = spark.createDataFrame([("a.", *[1.0] * (len(FEATURES) - 1), bad)], "label string, " + ", ".join(f"{c} double" for c in FEATURES))
        with pytest.raises(Exception, match="non-finite"):
            labeled_mixed(row).collect()


def test_markup_after_an_attribute_with_a_bracket(spark):
    xml = '<R><DescriptorName N="a>b" MajorTopicYN="Y">D<i>x</i>E</DescriptorName><DescriptorName MajorTopicYN="Y">F</DescriptorName></R>'
    got = major_topics(spark.createDataFrame([("f", 1, xml)], "path string, record_no int, xml string")).first()
    assert list(got.topics) == ["DxE", "F"]


def test_clusters_do_not_depend_on_the_layout(spark):
    rows = [("x", [float(i * i % 97), float(i % 13)]) for i in range(2000)]
    df = spark.createDataFrame(rows, "label string, features array<double>")
    scores = [cluster.clustering_score(df.repartition(n), 7, 3)[0] for n in (1, 5)]
    assert scores[0] == pytest.approx(scores[1], rel=1e-12)
    assert cluster.sweep_k(df.repartition(3), (7,), 3).first().score == pytest.approx(scores[0], rel=1e-12)


def test_zero_padded_ids_beyond_nineteen_digits(spark):
    # made-up lines: the first id has 23 digits, and fits 64 bits only in the first line
    rest = ",7" + ",1" * 9 + ",TRUE"
    good, bad = "0" * 21 + "12" + rest, "1" * 23 + rest
    assert parse_pairs(spark.createDataFrame([("a", 1, good)], "path string, line_no long, value string")).first().id_1 == 12
    pairs, faults = sort_out_pairs(spark.createDataFrame([("a", 1, good), ("a", 2, bad)], "path string, line_no long, value string"))
    assert [r.line_no for r in pairs.collect()] == [1] and [(r.line_no, r.fault) for r in faults.collect()] == [(2, "id")]


def test_only_the_last_line_end_ends_a_text(spark, scratch):
    names = parse_item_names(spark.createDataFrame([(1, "5\t abc \u0085")], "line_no long, value string"))
    assert names.first().name == "abc \u0085"
    with open(f"{scratch}/a.txt", "w") as f:
        f.write("a\n\n")
    assert [r.value for r in read_lines(spark, scratch, line_numbers=True).orderBy("line_no").collect()] == ["a", ""]


def test_all_finite_sees_every_column(spark):
    rows = [(1.0, 2), (-1e308, 0), (None, 1), (1.0, None), (float("nan"), 1), (float("-inf"), 1)]
    found = spark.createDataFrame(rows, "a double, b int").select(F.coalesce(all_finite(["a", "b"]), F.lit(False)).alias("ok"))
    assert [r.ok for r in found.collect()] == [True, True, False, False, False, False]
