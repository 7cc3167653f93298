import os
import random

import pytest
from pyspark.sql import functions as F

from tessera.llm import toxicity


@pytest.fixture(scope="module")
def model(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    return toxicity.fit(docs, labels.where(~toxicity.held_out(labels.doc_id)))


def test_held_out_labels_are_predicted(spark, sf001):
    got = toxicity.document_toxicity(spark, sf001).join(spark.read.parquet(os.path.join(sf001, "labels.parquet")), "doc_id").collect()
    test = [r for r in got if r.held_out]
    assert len(test) > 50
    wrong = [(r.doc_id, r.toxic, r.score) for r in test if r.toxic != r.predicted]
    assert len(wrong) <= 0.1 * len(test), wrong


def test_disguised_words_are_read(model):
    # Insults here are made up from the labelled words, in disguise.
    for word, want in (("1d10t", "idiot"), ("stuuuupid", "stupid"), ("p4th3tic", "pathetic"), ("m0r0n", "moron")):
        assert model.letters.read(word) == want
    for text in ("of the 1d10t and", "in m o r o n the", "the $tup1d of", "p.a.t.h.e.t.i.c", "WORTHLEEESSS"):
        own = toxicity.stems([text.encode()], model.letters)[0]
        assert model.score(own) >= 0.3, text


def test_odd_rows(spark, model):
    rows = [(1, None, 1), (2, "", 1), (None, "the idiot", 1), (3, "漢字 😀 привет", 1), (3, "x" * 300_000, 1), (4, "the and " * 100_000, 1), (5, "0" * 10_000, 1)]
    got = toxicity.score_documents(spark.createDataFrame(rows, "doc_id long, text string, score int"), model).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    assert all((r.score >= 0.3) == (r.doc_id is None) for r in got)
    assert toxicity.score_documents(spark.createDataFrame(rows[:1], "doc_id long, text string, score int").limit(0), model).count() == 0


def test_no_labels_still_give_a_model(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    empty = toxicity.fit(docs.limit(0), spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_documents(docs, empty).first().score < 0.3


def test_scores_keep_their_meaning_with_many_labels(spark):
    # Made-up words: each document has four of its own, and toxic ones share another.
    own = F.regexp_replace(F.translate(F.md5(F.col("id").cast("string")), "0123456789abcdef", "bcdfghjklmnpqrst"), "(.{8})", "$1 ")
    rows = spark.range(36_000).select(F.col("id").alias("doc_id"), (F.col("id") % 6 == 0).cast("int").alias("toxic"), own.alias("own"))
    docs = rows.select("doc_id", F.concat("own", F.when(F.col("toxic") == 1, "zorblax").otherwise("meadow")).alias("text"))
    many = toxicity.fit(docs, rows.select("doc_id", "toxic"))
    unknown, bad = (many.score(toxicity.stems([t], many.letters)[0]) for t in (b"harmless", b"a zorblax"))
    assert unknown == pytest.approx(1 / 6, abs=0.01) and bad > 0.9


def test_short_words_and_other_scripts_tell(spark):
    # Insults and harmless texts are made up for the test.
    pairs = [("bcdfghjk", " zob ", " zab ", "zob"), ("今天气很好我们一起去公园散步", "坏蛋", "好人", "他是坏蛋吗"), ("бвгджзкл", " гадина ", " радость ", "ГАДИНА"), ("วนอากาศดมหลยงพรถ", "คนเลว", "คนใจ", "เขาเป็นคนเลวมาก")]
    rows = []
    for i in range(240):
        rng, (letters, bad, good, _), toxic = random.Random(i), pairs[i % 4], int(i % 12 < 4)
        before, after = ("".join(rng.choices(letters, k=12)) for _ in range(2))
        rows.append((i, before + (bad if toxic else good) + after, toxic))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    fitted = toxicity.fit(df.select("doc_id", "text"), df.select("doc_id", "toxic"))
    score = lambda text: fitted.score(toxicity.stems([text.encode()], fitted.letters)[0])
    unknown = score("")
    for _, _, clean, word in pairs:
        assert score(word) > unknown + 0.3 and score(clean) == unknown, word
    assert score("z o b") > unknown + 0.3 and score("z0b") > unknown + 0.3
