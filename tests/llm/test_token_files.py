import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm import token_files
from tessera.llm.token_files import Boundaries


@pytest.mark.parametrize("n, step", [(0, 1), (1, 1), (5, 0), (1000, 3), (5000, 700)])
def test_boundaries_round_trip(n, step):
    ends = np.cumsum(np.random.default_rng(n).integers(0, step + 1, n))
    b = Boundaries.of(ends)
    if n:
        assert (b.all() == ends).all()
        assert [b.select(i) for i in range(0, n, 7)] == ends[::7].tolist()
        assert 8 * (len(b.low) + len(b.high)) <= n * (3 + max(0, np.log2(max(1, ends[-1]) / n))) + 24


def _expected(rows):
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER))
    t.encode_special_tokens = True
    start, out = 0, []
    for name, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        ids = np.array([*t.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        out.append((name, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    return out


def test_files_hold_what_the_library_encodes(spark, odd):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(os.path.join(odd, "documents.parquet")).collect()]
    got = token_files.token_file_index(spark, odd).collect()
    assert sorted(map(tuple, got), key=lambda r: r[1]) == _expected(rows)


def test_odd_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT_IDS", 50)
    texts = ["", None, "İSTANBUL Straße ΟΔΟΣ", "á é̀ ́x", "<|endoftext|> don't!!", "tab\tand space x\x1cy", "x" * 3000, "n\nn \r\n n", "word, word. " * 300]
    rows = [(5 - i if i != 3 else None, t) for i, t in enumerate(texts)] + [(5, "again")]
    df = spark.createDataFrame([(a, b, "x") for a, b in rows], "doc_id long, text string, ids string")
    file = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)
    token_files.write_token_files(df, file, f"{scratch}/a")
    got = token_files.read_token_files(spark, f"{scratch}/a").collect()
    assert sorted(((r.doc_id, r.start, r.n_tokens, zlib.crc32(bytes(r.ids))) for r in got), key=lambda r: r[1]) == _expected(rows)
    token_files.write_token_files(df.limit(0), file, f"{scratch}/b")
    assert token_files.read_token_files(spark, f"{scratch}/b").count() == 0
