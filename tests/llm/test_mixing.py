import heapq
import re
from collections import Counter, defaultdict

from tessera.llm.mixing import mix, mixed_documents, source_mix


def _targets(sizes):
    total, names = sum(sizes.values()), sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (1, 2, 3)[i % 3] for i, s in enumerate(names)}
    full = set()
    while True:
        open_ = [s for s in names if s not in full]
        share = (total - sum(3 * sizes[s] for s in full)) / (sum(weight[s] for s in open_) or 1)
        more = {s for s in open_ if weight[s] * share >= 3 * sizes[s]}
        if not more:
            return {s: 3 * sizes[s] if s in full else weight[s] * share for s in names}
        full |= more


def _check(rows):
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 3 * r.size
    want = _targets(dict(sizes))
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert abs(r.target - want[r.source]) <= 1e-6 * max(1, want[r.source])
    assert all(abs(taken[s] - want[s]) <= 1 for s in want)


def test_sources_get_their_targets(spark, sf0001, odd):
    for base in (sf0001, odd):
        rows = source_mix(spark, base).collect()
        _check(rows)
        assert sorted((r.doc_id, r.taken) for r in rows) == sorted((r.doc_id, r.taken) for r in source_mix(spark, base).collect())


def test_words_are_taken_as_a_plain_queue_serves_them(spark, sf0001):
    """One word at a time over all sources, by virtual time, until time 1."""
    rows = source_mix(spark, sf0001).collect()
    queues = defaultdict(list)
    for i, r in enumerate(rows):
        if r.size:
            queues[r.source].append((r.finish, i))
    waiting, served, taken = [], Counter(), Counter()
    for source, queue in queues.items():
        queue.sort()
        end = 0
        for finish, i in queue:
            end += rows[i].size
            assert abs(finish - end / rows[i].target) < 1e-9
        words = [i for _, i in queue for _ in range(rows[i].size)] * 3
        waiting.append((0.5 / rows[queue[0][1]].target, source or "", words, rows[queue[0][1]].target))
    heapq.heapify(waiting)
    while waiting:
        time, source, words, target = heapq.heappop(waiting)
        if time <= 1 + 1e-12:
            taken[words[served[source]]] += 1
            served[source] += 1
            if served[source] < len(words):
                heapq.heappush(waiting, ((served[source] + 0.5) / target, source, words, target))
    assert [r.taken for r in rows] == [taken[i] for i in range(len(rows))]
    assert abs(sum(taken.values()) - sum(r.size for r in rows)) <= len(queues)


def test_odd_rows_and_the_mix_itself(spark):
    rows = [(i, " ".join([f"w{i}"] * (i % 7)), "big" if i % 3 else "é", 0) for i in range(60)]
    rows += [(60, None, "big", 0), (61, "one two", None, 0), (61, "one two", None, 0), (None, "a\tb \n c", "z", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, taken int")
    got = mix(df).collect()
    assert len(got) == len(rows)
    _check(got)
    whole = {r[0]: r[1] for r in rows}
    words = defaultdict(int)
    for r in mixed_documents(df).collect():
        assert whole[r.doc_id].startswith(r.text)
        words[r.source] += len(re.findall(r"[^\x20\x09-\x0D]+", r.text))
    taken = defaultdict(int)
    for r in got:
        taken[r.source] += r.taken
    assert {s: n for s, n in words.items() if s} == {s: n for s, n in taken.items() if s and n}
    assert mix(df.limit(0)).count() == 0 and mixed_documents(df.limit(0)).count() == 0
