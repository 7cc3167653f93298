import os

import pandas as pd
import pytest

from tessera.sources import pairs as pair_src
from tessera.streaming import jobs, sinks


def _drop(landing, name, rows, columns, mtime):
    os.makedirs(landing, exist_ok=True)
    path = os.path.join(landing, name)
    pd.DataFrame(rows, columns=columns).to_parquet(path, index=False)
    os.utime(path, (mtime, mtime))


HEADER = '"id_1","id_2","a","b","c","d","e","f","g","h","i","is_match"'
COLS = ["path", "line_no", "value"]


def test_pairs_stream_resumes_without_loss_or_duplicates(spark, scratch):
    landing, table, ckpt = (os.path.join(scratch, d) for d in ("landing", "pairs", "ckpt"))
    # the header of b.csv arrives in a later file than its data
    _drop(landing, "1.parquet", [("a.csv", 1, HEADER), ("a.csv", 2, "1,2,1,?,1,?,1,1,1,1,1,TRUE")], COLS, 1000)
    _drop(landing, "2.parquet", [("b.csv", 2, "3,4,0,0,0,0,0,0,0,0,0,false")], COLS, 1001)
    first = jobs.ingest_match_pairs(spark, landing, table, ckpt, files_per_batch=1)
    assert sorted((r.path, r.line_no) for r in first.collect()) == [("a.csv", 2), ("b.csv", 2)]
    _drop(landing, "3.parquet", [("b.csv", 1, HEADER), ("b.csv", 3, "5,6,?,?,?,?,?,?,?,?,?,True")], COLS, 1002)
    again = jobs.ingest_match_pairs(spark, landing, table, ckpt, files_per_batch=1)
    keys = sorted((r.path, r.line_no) for r in again.collect())
    assert keys == [("a.csv", 2), ("b.csv", 2), ("b.csv", 3)]
    lines = spark.read.parquet(landing)
    batch = pair_src.parse_pairs(lines)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, batch.select(*again.columns).collect()))


def test_pairs_stream_stops_on_malformed_line(spark, scratch):
    # an 11-field line made up for the test
    landing, table, ckpt = (os.path.join(scratch, d) for d in ("landing", "pairs", "ckpt"))
    _drop(landing, "1.parquet", [("a.csv", 1, "1,2,1,1,1,1,1,1,1,1,1")], COLS, 1000)
    with pytest.raises(Exception):
        jobs.ingest_match_pairs(spark, landing, table, ckpt)


def test_label_counts_keep_running_totals(spark, scratch):
    landing, table, ckpt = (os.path.join(scratch, d) for d in ("landing", "counts", "ckpt"))
    _drop(landing, "1.parquet", [("a.",), ("b.",), ("a.",)], ["label"], 1000)
    jobs.label_counts(spark, landing, "label string", table, ckpt)
    _drop(landing, "2.parquet", [("a.",), ("c.",)], ["label"], 1001)
    out = jobs.label_counts(spark, landing, "label string", table, ckpt)
    assert sorted(map(tuple, out.collect())) == [("a.", 3), ("b.", 1), ("c.", 1)]
    again = jobs.label_counts(spark, landing, "label string", table, ckpt)
    assert sorted(map(tuple, again.collect())) == [("a.", 3), ("b.", 1), ("c.", 1)]


def test_popularity_resolves_aliases_per_batch(spark, scratch):
    landing, table, ckpt = (os.path.join(scratch, d) for d in ("landing", "pop", "ckpt"))
    aliases = spark.createDataFrame([(3, 2), (2, 1)], "alias_id bigint, item_id bigint")
    cols = ["user_id", "item_id", "plays"]
    _drop(landing, "1.parquet", [(1, 3, 5), (1, 1, 1)], cols, 1000)
    jobs.item_popularity(spark, landing, aliases, table, ckpt)
    _drop(landing, "2.parquet", [(2, 2, 7), (2, 2, 7)], cols, 1001)
    out = jobs.item_popularity(spark, landing, aliases, table, ckpt)
    assert sorted(map(tuple, out.collect())) == [(1, 15), (2, 5)]


def test_crash_between_write_and_commit_writes_each_line_once(spark, scratch):
    landing, table, ckpt = (os.path.join(scratch, d) for d in ("landing", "pairs", "ckpt"))
    _drop(landing, "1.parquet", [("a.csv", 1, "1,2,1,1,1,1,1,1,1,1,1,TRUE")], COLS, 1000)
    _drop(landing, "2.parquet", [("a.csv", 2, "3,4,0,0,0,0,0,0,0,0,0,FALSE")], COLS, 1001)
    write = sinks.batch_writer(table)
    crashed = []

    def write_then_crash(batch, batch_id):
        write(batch, batch_id)
        if batch_id == 1 and not crashed:
            crashed.append(batch_id)
            raise RuntimeError("made-up crash after the batch was written")

    lines = spark.readStream.schema(jobs.PAIR_LINES).option("maxFilesPerTrigger", 1).parquet(landing)
    with pytest.raises(Exception):
        sinks.run_until_caught_up(pair_src.parse_pairs(lines), table, ckpt, sink=write_then_crash)
    out = jobs.ingest_match_pairs(spark, landing, table, ckpt, files_per_batch=1)
    assert sorted((r.path, r.line_no) for r in out.collect()) == [("a.csv", 1), ("a.csv", 2)]


def test_citation_stream_takes_late_files(spark, scratch):
    landing, table, ckpt = (os.path.join(scratch, d) for d in ("landing", "topics", "ckpt"))
    cols = ["path", "received_at", "content"]
    rec = '<MedlineCitation Owner="X"><DescriptorName MajorTopicYN="Y">{}</DescriptorName></MedlineCitation>'
    # made-up citation files; f2 is named before f3 but arrives after it
    _drop(landing, "1.parquet", [("f1.xml", pd.Timestamp("2026-01-01"), rec.format("A"))], cols, 1000)
    _drop(landing, "2.parquet", [("f3.xml", pd.Timestamp("2026-01-02"), rec.format("C"))], cols, 1001)
    jobs.citation_topics(spark, landing, table, ckpt)
    _drop(landing, "3.parquet", [("f2.xml", pd.Timestamp("2026-01-09"), rec.format("B") + rec.format("D"))], cols, 1002)
    out = jobs.citation_topics(spark, landing, table, ckpt)
    got = sorted((r.path, r.record_no, list(r.topics)) for r in out.collect())
    assert got == [("f1.xml", 1, ["A"]), ("f2.xml", 1, ["B"]), ("f2.xml", 2, ["D"]), ("f3.xml", 1, ["C"])]


def test_snapshots_change_no_totals(spark, scratch):
    landing, table, ckpt = (os.path.join(scratch, d) for d in ("landing", "counts", "ckpt"))
    want = {}
    sink = sinks.snapshot_writer(table, lambda s, before: sinks.read_latest(s, table, "label string, rows bigint", ["label"], before), every=2)
    for i in range(7):
        label = "ab"[i % 2]
        want[label] = i
        sink(spark.createDataFrame([(label, i)], "label string, rows bigint"), i)
        assert {r.label: r["rows"] for r in sinks.read_latest(spark, table, "label string, rows bigint", ["label"]).collect()} == want
    assert {r.batch_id for r in sinks.since_snapshot(spark, table, "label string, rows bigint").collect()} == {5, 6}
