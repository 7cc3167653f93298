"""Near-duplicate documents: an exact Jaccard join of word-shingle sets.

The join rests on a token-group matrix. Similar documents are put into groups,
and each group has the union of its members' shingles. How many of a query's
shingles are in that union bounds its overlap with every member, so only groups
whose bound reaches the threshold are opened and compared member by member.

1. Equal sets are one *set* from here on, so copies cost nothing further.
2. Two sets over the threshold must share several of their rarest shingles.
   Rarity comes from a fixed number of counters over all shingles of all
   documents. Only sets that share enough go on; for most corpora these are few.
3. Those sets are grouped by a shared rare shingle and by size, into groups of
   limited total size, however many documents look alike.
4. Each task compares one group with itself or with the sets of one other group
   that share a rare shingle with it.
5. Links are joined to components. No pairs of documents are ever listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shingles import set_name, shingle_sets
from tessera.llm.worker import slices
from tessera.operators.graph import connected_components
from tessera.tables import new_run_dir, read_table, write_table

#: Counters of shingle frequency: what is broadcast, whatever the corpus.
COUNTERS = 1 << 18

#: Per cent of a set's shingles that it must share beyond the first.
MORE = 5

#: Shingles of all members of a group, but for one larger member.
GROUP_SHINGLES = 400_000

#: Bits that mark the texts to compare: 64 to a row, which is what is broadcast.
MARKS = 1 << 24

#: Bytes of text whose shingles are made at once; they take about 50 times as much memory.
TEXT_BYTES = 1_000_000


def _counters(docs: DataFrame, words: int) -> np.ndarray:
    """How often shingles with the same last bits occur in all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for _, texts in slices(batch, most=TEXT_BYTES):
                every = np.concatenate(shingle_sets(texts, words))
                total += np.bincount((every % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(at.astype(np.int32)), pa.array(total[at])], names=["counter", "n"])

    counted = docs.select("text").mapInArrow(run, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(COUNTERS, dtype=np.int64)
    out[counted["counter"].to_numpy(dtype=np.int64)] = counted["n"].to_numpy(dtype=np.int64)
    return out


def _named_sets(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, the name of the ``set`` and the ``text_hash`` of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch, most=TEXT_BYTES):
                sets = shingle_sets(texts, words)
                yield pa.record_batch([rows.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array([set_name(s) for s in sets], pa.int64()), rows.column("text_hash")], names=["doc_id", "n_shingles", "set", "text_hash"])

    hashed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return hashed.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, set long, text_hash long")


def _rare_shingles(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``shingle`` and ``set``: the rarest shingles of every set.

    Of n shingles, a similar set shares at least ``percent`` per cent, so of the
    n - ceil(n * percent / 100) + m that rank first in both, it shares m.
    """
    counters = docs.sparkSession.sparkContext.broadcast(_counters(docs, words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies within a task count once
        for batch in batches:
            for _, texts in slices(batch, most=TEXT_BYTES):
                names, kept = [], []
                for s in shingle_sets(texts, words):
                    name = set_name(s)
                    if not len(s) or name in seen:
                        continue
                    if len(seen) < 1_000_000:
                        seen.add(name)
                    order = np.lexsort((s, counters.value[(s % np.uint64(COUNTERS)).astype(np.int64)]))
                    first = s[order[: len(s) - -(-percent * len(s) // 100) + 1 + MORE * len(s) // 100]]
                    kept.append(first.view(np.int64))
                    names.append(np.full(len(first), name))
                if kept:
                    yield pa.record_batch([pa.array(np.concatenate(v)) for v in (kept, names)], names=["shingle", "set"])

    return docs.select("text").mapInArrow(run, "shingle long, set long")


def _likely(texts: DataFrame, chosen: DataFrame) -> DataFrame:
    """``texts`` without most of those whose ``text_hash`` is not in ``chosen``.

    Every chosen hash marks one of ``MARKS`` bits, so other texts go before any
    shuffle. With very many chosen ones more of the others stay; they find no partner later.
    """
    place = F.pmod("text_hash", F.lit(MARKS))
    slot, bit = F.shiftright(place, 6).alias("slot"), F.expr(f"shiftleft(1L, cast(pmod(text_hash, {MARKS}) & 63 AS int))")
    marks = chosen.groupBy(slot).agg(F.bit_or(bit).alias("marks"))
    return texts.withColumn("slot", slot).join(F.broadcast(marks), "slot").where(F.col("marks").bitwiseAND(bit) != 0).drop("slot", "marks")


def _overlaps(members: list[np.ndarray], queries: list[np.ndarray], percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each query, the members it is linked with. Bounds come first."""
    sizes = np.array([len(m) for m in members])
    union, column = np.unique(np.concatenate(members), return_inverse=True)
    owner = np.repeat(np.arange(len(members)), sizes)[np.argsort(column, kind="stable")]
    first = np.concatenate([[0], np.cumsum(np.bincount(column, minlength=len(union)))])
    for i, q in enumerate(queries):
        at = np.minimum(np.searchsorted(union, q), len(union) - 1)
        at = at[union[at] == q]
        if len(at) * (100 + percent) < percent * (len(q) + sizes.min()):
            continue  # no member can share enough: the group stays closed
        counts = first[at + 1] - first[at]
        where = np.repeat(first[at] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
        common = np.bincount(owner[where], minlength=len(members))
        yield i, np.flatnonzero(common * (100 + percent) >= percent * (len(q) + sizes))


def _compare(words: int, percent: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        """Links of one task: each set with its number of links here and one
        set of every part of the group that it is linked with."""
        texts = pa.RecordBatch.from_pandas(rows[["text"]], preserve_index=False)
        rows["shingles"] = [s for _, some in slices(texts, most=TEXT_BYTES) for s in shingle_sets(some, words)]
        rows = rows.drop_duplicates("set").sort_values("set").reset_index(drop=True)
        inside, sets, tokens = rows["inside"].to_numpy(dtype=bool), rows["set"].to_numpy(), rows["shingles"].tolist()
        member = np.flatnonzero(inside)
        query = np.flatnonzero(~inside)
        own = len(query) == 0
        query = member if own else query
        a, b, links = [], [], np.zeros(len(rows), dtype=np.int64)
        part = np.arange(len(rows))
        if len(member):
            for i, hit in _overlaps([tokens[m] for m in member], [tokens[q] for q in query], percent):
                q, hit = query[i], member[hit]
                hit = hit[hit != q]
                links[q] += len(hit)
                if not own:
                    links[hit] += 1
                for p in np.unique(part[hit]):
                    if p != part[q]:
                        a.append(sets[q])
                        b.append(sets[p])
                        part[part == p] = part[q]
        counted = np.flatnonzero(links)
        return pd.DataFrame(
            {"a": [*a, *sets[counted]], "b": [*b, *sets[counted]], "links": [*[0] * len(a), *links[counted]]}, columns=["a", "b", "links"]
        ).astype("int64")

    return run


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` per document.

    Two documents are linked when their sets of ``words``-word shingles have a
    Jaccard similarity of ``percent`` per cent or more. ``component_id`` is the
    smallest doc_id that links reach, directly or through others; ``n_links``
    counts the other distinct sets linked with a document's own.

    Null and blank texts have no shingles and are linked with nothing. Rows
    sharing a doc_id are separate documents of that id. A null doc_id never
    names a component unless all its members have none. Only ``doc_id`` and
    ``text`` are read; an empty table gives no rows.
    """
    run = new_run_dir(docs.sparkSession, "ngram-join")
    named = write_table(_named_sets(docs, words), f"{run}/named")

    # Both uses of the rare shingles share one shuffle by shingle.
    rare = _rare_shingles(docs, words, percent).repartition("shingle")
    shared = rare.groupBy("shingle").agg(F.min("set").alias("lead"), F.max("set").alias("last")).where("lead < last").drop("last")
    rows = write_table(rare.join(shared, "shingle").distinct(), f"{run}/shared")

    sizes = named.where("n_shingles > 0").groupBy("set").agg(F.max("n_shingles").alias("n"))
    # The smallest set that may be similar has this many shingles to share.
    enough = 1 + F.floor(F.ceil(F.col("n") * percent / 100) * MORE / 100)
    band = F.floor(F.log("n") / F.log(F.lit(100 / percent)))
    seeded = rows.groupBy("set").agg(F.min("lead").alias("seed"), F.count("*").alias("common")).join(sizes, "set").where(F.col("common") >= enough)
    # Sets hand their seed on once more, so that a family rarely has two.
    known = rows.select("shingle", "set").join(seeded.select("set", "n", "seed"), "set")
    handed = known.join(known.groupBy("shingle").agg(F.min("seed").alias("least")), "shingle")
    seeded = handed.groupBy("set", "n").agg(F.min("least").alias("seed")).withColumn("band", band)
    seeded = write_table(seeded, f"{run}/seeded")
    room = seeded.groupBy("seed", "band").agg(F.ceil(F.sum("n") / GROUP_SHINGLES).alias("parts"))
    grouped = seeded.join(room, ["seed", "band"]).withColumn("group", F.xxhash64("seed", "band", F.pmod(F.xxhash64("set"), F.col("parts"))))
    grouped = write_table(grouped.select("set", "n", "group"), f"{run}/groups")

    placed = rows.select("shingle", "set").join(grouped, "set")
    matrix = placed.groupBy("shingle", "group").agg(F.min("n").alias("least"), F.max("n").alias("most"))
    fits = (F.col("least") * percent <= F.col("n") * 100) & (F.col("n") * percent <= F.col("most") * 100)
    across = (
        placed.join(matrix.withColumnRenamed("group", "other"), "shingle").where((F.col("group") < F.col("other")) & fits).select("set", "group", "other").distinct()
    )
    across = write_table(across, f"{run}/across")
    pairs = across.select("group", "other").distinct()
    work = (
        grouped.select("set", "group", F.col("group").alias("other"), F.lit(True).alias("inside"))
        .unionByName(across.withColumn("inside", F.lit(False)))
        .unionByName(grouped.select("set", F.col("group").alias("other")).join(pairs, "other").select("set", "group", "other", F.lit(True).alias("inside")))
    )

    # Each set goes to its tasks as one of its texts, which is shorter than its shingles. Texts
    # are fetched by their hash, once each: a doc_id may be null or name many texts.
    chosen = named.join(grouped.select("set"), "set").groupBy("set").agg(F.min("text_hash").alias("text_hash"))
    chosen = write_table(chosen, f"{run}/chosen")
    once = _likely(docs.select(F.xxhash64("text").alias("text_hash"), "text"), chosen).groupBy("text_hash").agg(F.first("text").alias("text"))
    texts = work.join(chosen, "set").join(once, "text_hash").drop("text_hash")
    found = write_table(texts.groupBy("group", "other").applyInPandas(_compare(words, percent), "a long, b long, links long"), f"{run}/links")
    parts = connected_components(found.where("a != b"), "a", "b")
    counts = found.groupBy(F.col("a").alias("set")).agg(F.sum("links").alias("n_links"))

    whole = named.where("n_shingles > 0").groupBy("set").agg(F.min("doc_id").alias("least")).join(parts, F.col("set") == F.col("node"), "left")
    whole = write_table(whole.select("set", "least", F.coalesce("component", "set").alias("component")), f"{run}/sets")
    smallest = whole.groupBy("component").agg(F.min("least").alias("component_id"))
    answer = whole.join(smallest, "component").join(counts, "set", "left").select("set", "component_id", "n_links")
    return named.join(answer, "set", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of all documents that share 85 per cent of their 4-word shingles."""
    return near_duplicates(read_table(spark, base_dir, "documents"), words=4, percent=85)
