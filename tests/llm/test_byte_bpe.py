import hashlib
import os
import random

import numpy as np
import pytest

from tessera.llm import byte_bpe


@pytest.fixture(scope="module")
def codec():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS), "rb") as f:
        return byte_bpe._codec(f.read())


def test_tree_equals_whole_encoding(codec):
    encode, pieces = codec
    rng = random.Random(8)
    parts = ["the", "don't", "'re", " ", "  ", "\n", " \n ", "é", "漢字", "123", "!?", " ", "　", "a" * 50, "😀", "\t", "<|endoftext|>", "́", "\x1c", "\r\n"]
    for _ in range(300):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(0, 200)))
        ids = byte_bpe.encode_tree(text, encode, pieces, leaf=rng.choice([2, 3, 5, 9, 30]))
        assert ids == encode(text)
        assert byte_bpe.decode_tree(np.array(ids, dtype=np.int64), pieces, leaf=3) == text.encode()


def test_documents_of_all_kinds(spark, codec, odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS)
    texts = ["", None, "a b", "x" * 40_000, "word " * 30_000, "a b"]
    df = spark.createDataFrame([(None if i == 2 else i, t, "n") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = byte_bpe.decode_documents(byte_bpe.encode_documents(df, path), path).collect()
    assert sorted(bytes(r.bytes).decode() for r in rows) == sorted(t or "" for t in texts)
    assert sorted(map(repr, byte_bpe.encode_documents(df, path, with_bytes=True).collect())) == sorted(map(repr, rows))
    assert byte_bpe.encode_documents(df.limit(0), path).count() == 0
    source = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(odd, "documents.parquet")).collect()}
    got = byte_bpe.token_digests(spark, odd).collect()
    assert len(got) == spark.read.parquet(os.path.join(odd, "documents.parquet")).count()
    for r in got[:200]:
        ids = codec[0](source[r.doc_id])
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, dtype="<u4").tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(source[r.doc_id].encode()).hexdigest()
