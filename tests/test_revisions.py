import itertools
import os
import re
import xml.etree.ElementTree as ET
from collections import Counter

from tessera.operators import revisions
from tessera.plans import citations
from tessera.streaming import jobs, sinks


def _plain(files):
    """One record after another, in order of path."""
    now, broken = {}, []
    for path, content in sorted(files, key=lambda f: f[0].encode()):
        at = 0
        while at < len(content):
            begin = content.find("<MedlineCitation ", at)
            for block in re.findall("(?s)<DeleteCitation>.*?</DeleteCitation>", content[at : begin if begin >= 0 else None]):
                for pmid in re.findall(r"<PMID[^>]*>(\d+)<", block):
                    now.pop(int(pmid), None)
            end = content.find("</MedlineCitation>", begin)
            if begin < 0 or end < 0:
                broken += [path] * (begin >= 0)
                break
            at = end + len("</MedlineCitation>")
            try:
                record = ET.fromstring(content[begin:at])
                topics = ["".join(d.itertext()) for d in record.iter("DescriptorName") if d.get("MajorTopicYN") == "Y"]
                now[int(record.find("PMID").text)] = (path, topics)
            except ET.ParseError:
                broken.append(path)
    return sorted((k, *v) for k, v in now.items()), sorted(broken)


def test_equal_to_reading_one_record_after_another(spark, sf001, odd, scratch):
    for i, base in enumerate((sf001, odd)):
        rows = spark.read.parquet(os.path.join(base, "citation_deliveries.parquet")).select("path", "content").distinct().collect()
        want, broken = _plain([tuple(r) for r in rows])
        got = citations.current_citations(spark, base, f"{scratch}/{i}")
        assert want and sorted(map(tuple, got.collect())) == want
        aside = spark.read.parquet(f"{scratch}/{i}/set_aside")
        assert broken and sorted(r.path for r in aside.select("path", "place").distinct().collect()) == broken


def _record(pmid, topic, more=""):
    return f'<MedlineCitation a="1"><PMID>{pmid}</PMID><X><PMID>9</PMID><DescriptorName MajorTopicYN="Y">{topic}</DescriptorName>{more}</X></MedlineCitation>'


# files made up for the test, some of them broken
FILES = [
    ("a", f"<Set>{_record(1, 'one')}{_record(2, 'two')}{_record(3, 'x & y')}</Set>"),
    ("b", f"<Set>{_record(1, 'uno')}<DeleteCitation><PMID>2</PMID><PMID>77</PMID></DeleteCitation>{_record(4, '')}</Set>"),
    ("c", f"<Set>{_record(2, '<i>t</i>wo')}{_record('none', 'x')}<DeleteCitation>\n<PMID Version='1'> 4 </PMID></DeleteCitation><MedlineCitation a='2'><PMID>1</PMID>"),
    ("d", ""),
    ("e", None),
]


def test_any_order_and_batches_give_the_same(spark):
    want = [(1, "b", ["uno"]), (2, "c", ["two"])]
    df = {name: spark.createDataFrame([(name, text)], "path string, content string") for name, text in FILES}
    for order in itertools.islice(itertools.permutations("abcde"), 0, 120, 31):
        state = spark.createDataFrame([], revisions.CHANGES)
        for batch in (order[:2], order[2:]):
            files = df[batch[0]]
            for name in batch[1:]:
                files = files.unionByName(df[name])
            changes = revisions.read_changes(files)
            state = revisions.last_changes(state.unionByName(changes.select(*state.columns)))
        assert sorted(map(tuple, revisions.current(state).collect())) == want
    faults = revisions.set_aside(revisions.read_changes(df["a"].unionByName(df["c"]))).collect()
    assert sorted((r.path, r.fault[:8]) for r in faults) == [("a", "not well"), ("c", "no PMID"), ("c", "no end t")]


def test_topic_numbers_follow_late_files_across_restarts(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "snapshot_writer", lambda *a: sinks.snapshot_writer(*a, every=2))
    landing, table, checkpoint = (f"{scratch}/{d}" for d in ("landing", "table", "checkpoint"))
    more = [("f", f"{_record(5, 'two')}{_record(6, 'two')}"), ("g", "<DeleteCitation><PMID>6</PMID></DeleteCitation>")]
    arrived = {}
    for name in "gcafbed":
        arrived[name] = dict(FILES + more)[name]
        spark.createDataFrame([(name, None, arrived[name])], jobs.CITATION_FILES).coalesce(1).write.mode("append").parquet(landing)
        got = jobs.current_topics(spark, landing, table, checkpoint)
        files = spark.createDataFrame(list(arrived.items()), "path string, content string")
        now = revisions.current(revisions.last_changes(revisions.read_changes(files))).collect()
        assert {r.topic: r.citations for r in got.collect()} == dict(Counter(t for r in now for t in set(r.topics)))
    assert sorted(r.path for r in spark.read.parquet(f"{table}/set_aside").collect()) == ["a", "c", "c"]
