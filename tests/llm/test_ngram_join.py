import os
import random
import re

import pytest

import corpus_pipeline
from tessera.llm import ngram_join
from tests.test_graph import _plain


def _sets(texts, words):
    out = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        out.append({tuple(w[i : i + words]) for i in range(len(w) - words + 1)} or ({tuple(w)} if w else set()))
    return out


def _check(rows, docs, words, percent):
    """Against all pairs of documents."""
    ids, sets = [d[0] for d in docs], _sets([d[1] for d in docs], words)
    by_word = {}
    for i, s in enumerate(sets):
        for x in s:
            by_word.setdefault(x, []).append(i)
    links, near = [(i, i) for i in ids], {}
    for i, s in enumerate(sets):
        for j in {j for x in s for j in by_word[x] if j < i}:
            if 100 * len(s & sets[j]) >= percent * len(s | sets[j]):
                links.append((ids[i], ids[j]))
                if s != sets[j]:
                    near.setdefault(ids[i], set()).add(frozenset(sets[j]))
                    near.setdefault(ids[j], set()).add(frozenset(s))
    component = _plain(links)
    want = sorted((i, len(s), component[i], len(near.get(i, ()))) for i, s in zip(ids, sets))
    assert sorted(map(tuple, rows)) == want


def test_equal_to_all_pairs(spark, odd):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(os.path.join(odd, "documents.parquet")).select("doc_id", "text").collect()]
    _check(ngram_join.near_duplicate_documents(spark, odd).collect(), docs, 4, 85)


@pytest.mark.parametrize("room", [400_000, 2_000])
def test_chains_of_near_copies_in_small_and_large_groups(spark, monkeypatch, room):
    monkeypatch.setattr(ngram_join, "GROUP_SHINGLES", room)
    rng = random.Random(room)
    text = [f"w{i}" for i in range(90)]
    docs = [(0, None), (1, ""), (2, " \t "), (3, "a b"), (4, "A  b"), (5, "b a"), (6, "é É"), (7, "É É")]
    for i in range(8, 200):
        if i % 60 == 0:
            text = [f"v{i}x{k}" for k in range(rng.randrange(5, 120))]
        text = list(text)
        text[rng.randrange(len(text))] = f"n{i}"
        docs.append((i, " ".join(text)))
    df = spark.createDataFrame([(a, b, 0) for a, b in docs], "doc_id long, text string, set int")
    _check(ngram_join.near_duplicates(df).collect(), docs, 5, 80)


def test_empty_table(spark):
    assert ngram_join.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_near_copies_without_an_id_or_sharing_one(spark):
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join([*words[: 100 - i], *[f"n{k}" for k in range(i)]]) for i in range(0, 30, 6)]
    # Only the texts in the middle link the first and the last.
    for ids in ([3, None, None, None, 4], [3, 7, 7, 7, 4]):
        docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
        got = ngram_join.near_duplicates(docs).collect()
        assert len(got) == 5 and {r.component_id for r in got} == {3} and sorted(r.n_links for r in got) == [1, 1, 2, 2, 2]
        assert [r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()] == [3]
    nameless = spark.createDataFrame([(None, t) for t in [*texts, "another text", None]], "doc_id long, text string")
    assert corpus_pipeline.drop_near_copies(spark, nameless, "").count() == 3
