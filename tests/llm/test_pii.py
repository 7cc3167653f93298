import hashlib
import os
import re

from pyspark.sql import functions as F

from tessera.llm import pii

# All addresses and numbers here are made up for the test.
ODD = [
    "a@b.c_d@e.f x..y%@h-1.co.uk. @no a@b a@b..c",
    "1.2.3.4.5.6.7.8 256.1.1.1 0001.02.3.255 1.2.3 99999999999999999999999999999999999999999.1.1.1",
    "é😀 4111 1111 1111 1111, 4111-1111-1111-1112 4111111111111111000000000",
    "+1 (234) 567-8901) +12 34 +49.123.456.7890.12345678",
    "1" * 60_000 + " " + "a" * 60_000,
    "1 " * 40_000,
    "",
    None,
]


def _luhn(digits):
    twice = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in twice) % 10 == 0


def plain(text):
    out = []

    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    rules = [
        ("email", r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+" if len(text or "") > 10_000 else r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)" if len(text or "") > 10_000 else r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    ]
    for k, (kind, pattern, good) in enumerate(rules):
        out += [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text or "") if good(m)]
    return ",".join(s for _, _, s in sorted(out))


def test_equal_to_plain_search(spark, odd, scratch):
    spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, spans string").write.parquet(f"{scratch}/documents.parquet")
    for base in (odd, scratch):
        texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(base, "documents.parquet")).collect()}
        got = pii.document_personal_data(spark, base).collect()
        assert len(got) == len(texts)
        for r in got:
            want = plain(texts[r.doc_id])
            assert r.base_sha256 == hashlib.sha256(want.encode()).hexdigest(), (r.doc_id, r.spans[:300], want)
            assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [want.count(f"{k}:") for k in pii.BASE]
            assert set(want.split(",")) - {""} <= set(r.spans.split(","))


def test_words_that_disclose_an_entity_are_generalised(spark):
    rows = [(i, f"ask Zorblax the clerk at zb@example.com or call the desk {i}") for i in range(4)]
    rows += [(100 + i, f"ask the clerk or call the desk {i}") for i in range(60)] + [(None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = pii.personal_data(docs).drop("row")
    clean = docs.join(found, "doc_id").select("doc_id", pii.sanitised(F.col("text"), F.col("spans")).alias("text")).collect()
    texts = {r.doc_id: r.text for r in clean}
    assert texts[2] == "ask [TERM] the clerk at [EMAIL] or call the desk 2"
    assert texts[103] == "ask the clerk or call the desk 3"
    assert found.count() == 65 and pii.personal_data(docs.limit(0)).count() == 0


def test_a_telling_word_is_found_at_any_distance_and_without_its_entity(spark):
    far = "the desk is open and the clerk will help. " * 30
    # İ has a lower-case form of two characters; the names and addresses are made up for the test.
    rows = [(i, f"Ask Zorblax or İlkmaz, {far} write to zb.qux@example.com {'now ' * i}") for i in range(5)]
    rows += [(10, f"Zorblax, ZORBLAX and unZorblaxed. {far}")] + [(100 + i, f"{far} call {i}") for i in range(80)]
    # Copies are no further evidence: this text's rare words stay.
    rows += [(1000 + i, "Quorvex sat by the pond, hp@example.com") for i in range(9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [s.found for s in r.spans if s.kind == "term"] for r in pii.personal_data(docs).collect()}
    assert found[10] == ["Zorblax", "ZORBLAX"] and all(set(found[i]) >= {"Zorblax", "İlkmaz"} for i in range(5))
    assert not any("zb" in w or "qux" in w for i in range(5) for w in found[i])
    assert all(not found[i] for i in found if i >= 100)


def test_words_of_a_text_are_moved_once(spark, capsys):
    # The addresses are made up for the test.
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = spark.createDataFrame([(i, ["word"], [("email", 0, 3, "a@b.c", "a@b.c")]) for i in range(4)], f"line long, words array<string>, spans {pii.SPAN}")
        counted = pii._counted(found, found.select("line").where("line > 0"), 3, 10.0)
        counted.explain("formatted")
        assert len(re.findall(r"\) Exchange\nInput \[\d+\]: \[[^\]]*\bterms#", capsys.readouterr().out)) == 1
        assert sorted((r.entity is None, r.n) for r in counted.collect()) == [(False, 3), (True, 3)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
