import xml.etree.ElementTree as ET
from collections import Counter

import pytest

from tessera.operators import topics as ops
from tessera.plans import citations as plans
from tessera.sources.citations import read_xml_records
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_records_match_duckdb(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_same(plans.read_xml_records(spark, base), duck(base, plans.READ_XML_RECORDS_SQL))


def _brute_topics(xml):
    root = ET.fromstring(xml)
    return ["".join(e.itertext()) for e in root.iter("DescriptorName") if e.get("MajorTopicYN") == "Y"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_topics_equal_full_parse_of_every_record(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    records = plans.read_xml_records(spark, base).collect()
    want = {(r.path, r.record_no): _brute_topics(r.xml) for r in records}
    got = {(r.path, r.record_no): list(r.topics) for r in plans.extract_major_topics(spark, base).collect()}
    assert got == want
    counts = {r.topic: (r.records, r.mentions) for r in plans.major_topic_counts(spark, base).collect()}
    records_with = Counter(t for ts in want.values() for t in set(ts))
    mentions = Counter(t for ts in want.values() for t in ts)
    assert counts == {t: (records_with[t], mentions[t]) for t in mentions}
    approx = plans.approx_distinct_topics(spark, base).first().topics
    assert abs(approx - len(mentions)) <= 0.02 * len(mentions)


def _files(spark, *contents):
    return spark.createDataFrame([(f"f{i}.xml", c) for i, c in enumerate(contents)], "path string, content string")


def test_edge_cases(spark):
    # made-up citation records for the test
    content = (
        '<?xml version="1.0"?>\n<MedlineCitationSet>\n'
        '<MedlineCitation Owner="X"><MeshHeadingList>'
        '<MeshHeading><DescriptorName MajorTopicYN="Y">A &amp; B</DescriptorName></MeshHeading>'
        '<MeshHeading><DescriptorName MajorTopicYN="Y">D<i>x</i>E</DescriptorName>'
        '<QualifierName MajorTopicYN="Y">q</QualifierName></MeshHeading>'
        '<MeshHeading><DescriptorName MajorTopicYN="N">minor</DescriptorName></MeshHeading>'
        '</MeshHeadingList></MedlineCitation>\n'
        "<MedlineCitation><DescriptorName MajorTopicYN=\"Y\">skipped</DescriptorName></MedlineCitation>\n"
        '<MedlineCitation Status="Y"><DescriptorName MajorTopicYN="Y">a<![CDATA[b]]>c</DescriptorName>'
        '<DescriptorName MajorTopicYN="Y"></DescriptorName><DescriptorName MajorTopicYN="Y">Ünï</DescriptorName>'
        "</MedlineCitation>\n"
        '<MedlineCitation Owner="Z"><PMID>1</PMID></MedlineCitation>\n'
        "</MedlineCitationSet>\n"
    )
    records = read_xml_records(_files(spark, content))
    rows = records.orderBy("record_no").collect()
    assert [r.record_no for r in rows] == [1, 2, 3]
    assert rows[0].xml.startswith('<MedlineCitation Owner="X">') and rows[0].xml.endswith("</MedlineCitation>")
    topics = [list(r.topics) for r in ops.major_topics(records).orderBy("record_no").collect()]
    assert topics == [["A & B", "DxE"], ["abc", "", "Ünï"], []]


def test_truncated_record_fails(spark):
    # a truncated file made up for the test
    content = '<MedlineCitationSet><MedlineCitation Owner="X"><PMID>1</PMID></MedlineCitation><MedlineCitation Owner="Y">'
    with pytest.raises(Exception):
        read_xml_records(_files(spark, content)).collect()


def test_malformed_record_fails(spark):
    # a malformed record made up for the test
    content = '<MedlineCitation Owner="X"><DescriptorName MajorTopicYN="Y">a</Descriptor></MedlineCitation>'
    with pytest.raises(Exception):
        ops.major_topics(read_xml_records(_files(spark, content))).collect()


def test_job_rewrites_same_rows(spark, sf0001, scratch):
    first = plans.citation_topics_job(spark, sf0001, scratch).count()
    second = plans.citation_topics_job(spark, sf0001, scratch).count()
    assert first == second == plans.read_xml_records(spark, sf0001).count()
