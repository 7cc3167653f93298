"""Round trips: tables rendered to text files in a fresh folder and read back."""

import os

import pytest
from pyspark.sql import functions as F
from tessera.plans import citations, linkage, recommend
from tessera.sources import files
from tessera.sources.citations import read_xml_records
from tessera.tables import read_table


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_pair_files_round_trip(spark, sf0001, scratch):
    table = read_table(spark, sf0001, "pair_lines").toPandas()
    for path, grp in table.groupby("path"):
        _write(os.path.join(scratch, path), "\n".join(grp.sort_values("line_no")["value"]) + "\n")
    got = files.read_pair_files(spark, os.path.join(scratch, "linkage", "*", "*.csv"), line_numbers=True)
    pieces = files.read_pair_files(spark, os.path.join(scratch, "linkage", "*", "*.csv"))
    assert _rows(pieces.groupBy("id_1", "id_2").count()) == _rows(got.groupBy("id_1", "id_2").count())
    got = got.withColumn("path", F.regexp_extract("path", r"(linkage/.*)$", 1))
    want = linkage.ingest_match_pairs(spark, sf0001)
    assert _rows(got.select(*want.columns)) == _rows(want)


def test_name_and_alias_files_round_trip(spark, sf0001, scratch):
    for table, reader, plan in [
        ("item_name_lines", files.read_item_name_files, recommend.ingest_item_names),
        ("alias_lines", files.read_alias_files, recommend.ingest_aliases),
    ]:
        lines = read_table(spark, sf0001, table).orderBy("line_no").toPandas()
        _write(os.path.join(scratch, table, "part.txt"), "\n".join(lines["value"]) + "\n")
        numbered = {"line_numbers": True} if table == "item_name_lines" else {}
        got = reader(spark, os.path.join(scratch, table), **numbered)
        want = plan(spark, sf0001)
        assert _rows(got) == _rows(want.select(*got.columns))


def test_interaction_files(spark, scratch):
    _write(os.path.join(scratch, "ok", "a.txt"), "1 2 3\n4 5 6\n")
    assert _rows(files.read_interaction_files(spark, os.path.join(scratch, "ok"))) == [(1, 2, 3), (4, 5, 6)]
    # malformed play lines made up for the test
    for bad in ["1 2\n", "1 2 x\n", "1  2 3\n", "1 2 3 4\n"]:
        _write(os.path.join(scratch, "bad", "a.txt"), bad)
        with pytest.raises(Exception):
            files.read_interaction_files(spark, os.path.join(scratch, "bad")).collect()


def test_xml_files_round_trip(spark, sf0001, scratch):
    table = read_table(spark, sf0001, "citation_files").toPandas()
    for r in table.itertuples(index=False):
        _write(os.path.join(scratch, "xml", os.path.basename(r.path)), r.content)
    got = read_xml_records(files.read_xml_files(spark, os.path.join(scratch, "xml")))
    got = got.withColumn("path", F.regexp_extract("path", r"([^/]+)$", 1))
    want = citations.read_xml_records(spark, sf0001).withColumn("path", F.regexp_extract("path", r"([^/]+)$", 1))
    assert _rows(got) == _rows(want)


def test_empty_file_has_no_lines(spark, scratch):
    _write(os.path.join(scratch, "e", "empty.txt"), "")
    _write(os.path.join(scratch, "e", "two.txt"), "a\r\nb")
    got = sorted((os.path.basename(r.path), r.line_no, r.value) for r in files.read_lines(spark, os.path.join(scratch, "e"), line_numbers=True).collect())
    assert got == [("two.txt", 1, "a"), ("two.txt", 2, "b")]


def test_lines_without_numbers_use_the_splittable_reader(spark, scratch):
    _write(os.path.join(scratch, "s", "a.txt"), "x\ny\n")
    rows = files.read_lines(spark, os.path.join(scratch, "s")).collect()
    assert sorted(r.value for r in rows) == ["x", "y"] and all(r.line_no is None for r in rows)


def test_one_file_is_read_in_pieces(spark, scratch):
    lines = [f"{i} é" * (i % 50) for i in range(20_000)]
    _write(os.path.join(scratch, "p", "a.txt"), "\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        read = files.read_lines(spark, os.path.join(scratch, "p"))
        assert read.select(F.spark_partition_id()).distinct().count() > 5
        assert sorted(r.value for r in read.collect()) == sorted(lines)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_a_malformed_line_without_number_is_named(spark, scratch):
    # a malformed play line made up for the test
    _write(os.path.join(scratch, "m", "a.txt"), "1 2 3\n1 2 x\n")
    with pytest.raises(Exception, match=r"malformed play line .*a\.txt: 1 2 x"):
        files.read_interaction_files(spark, os.path.join(scratch, "m")).collect()


@pytest.mark.parametrize("piece", ["1000000", "150"])
def test_xml_records_across_pieces(spark, scratch, piece):
    # made-up records: with line breaks, other letters, longer than a piece, and one without attributes
    start, end = "<MedlineCitation ", "</MedlineCitation>"
    records = [f"{start}n='{i}'>{'é漢' * (i % 40)}\r\n{end}" for i in range(200)]
    texts = {
        "a.xml": "<?xml?>\n<MedlineCitationSet>" + "\n".join(records) + "</MedlineCitationSet>\n",
        "b.xml": "<MedlineCitation>" + end + records[7] + records[7],
        "c.xml": "<MedlineCitationSet/>",
        "d.xml": "",
        "e.xml": "﻿" + records[3],
    }
    for name, text in texts.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", piece)
    try:
        got = files.read_xml_record_files(spark, scratch).collect()
        want = [("a.xml", r) for r in records] + [("b.xml", records[7])] * 2 + [("e.xml", records[3])]
        assert sorted((os.path.basename(r.path), r.xml) for r in got) == sorted(want)
        with open(os.path.join(scratch, "f.xml"), "w", encoding="utf-8") as f:
            f.write(records[0] + start + "n='cut'>")
        with pytest.raises(ValueError, match="f.xml"):
            files.read_xml_record_files(spark, scratch)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
