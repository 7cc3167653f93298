import hashlib
import os
import random

import pytest

from tessera.llm import piece_bpe, worker


@pytest.fixture(scope="module")
def encoder():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], piece_bpe.MODEL), "rb") as f:
        return piece_bpe.Encoder(f.read())


def test_ids_are_those_of_the_library(encoder):
    rng = random.Random(11)
    parts = ["the", "don't", " ", "   ", "\n", "é", "漢字", "123", "!?", "▁", "a" * 20, "😀", "\t", "<s>", "<0x0A>", "\x00", "²", "ation", "执", "=====", " " * 40]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(0, 30)))
        assert encoder.encode(text).tolist() == encoder.library.encode(text)
        text = "".join(chr(rng.randrange(32, rng.choice([127, 0x3000]))) for _ in range(40))
        assert encoder.encode(text).tolist() == encoder.library.encode(text)
    for text in ("ab" * 50_000, "ﷺ" * 1000, " " * 777):
        assert encoder.encode(text).tolist() == encoder.library.encode(text)


def test_pairs_are_judged_as_merging_does(encoder):
    rng, pieces = random.Random(12), sorted(encoder.edges)
    for _ in range(20_000):
        a, b = rng.choice(pieces), rng.choice(pieces)
        assert encoder.may_follow(a, b) == (encoder.merged(a + b)[0] == [a, b])


def test_forgetting_changes_nothing(encoder, monkeypatch):
    monkeypatch.setattr(worker, "REMEMBERED", 5)
    text = "some words, and some more of these words: нет, 漢 123"
    assert encoder.encode(text).tolist() == encoder.library.encode(text)


def test_documents_of_all_kinds(spark, encoder, odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], piece_bpe.MODEL)
    texts = ["", None, "a b", "x" * 40_000, " word" * 30_000, "a b"]
    df = spark.createDataFrame([(None if i == 2 else i, t, "n") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = piece_bpe.decode_documents(piece_bpe.encode_documents(df, path), path).collect()
    assert sorted(r.text for r in rows) == sorted(t or "" for t in texts)
    assert piece_bpe.encode_documents(df.limit(0), path).count() == 0
    documents = spark.read.parquet(os.path.join(odd, "documents.parquet")).collect()
    got = {r.doc_id: r for r in piece_bpe.piece_digests(spark, odd).collect()}
    assert len(got) == len({r.doc_id for r in documents})
    for r in documents[:300]:
        ids = encoder.library.encode(r.text or "")
        want = [len(ids), *(hashlib.sha256(t.encode()).hexdigest() for t in (",".join(map(str, ids)), encoder.library.decode(ids)))]
        assert [got[r.doc_id].n_tokens, got[r.doc_id].ids_sha256, got[r.doc_id].decoded_sha256] == want
