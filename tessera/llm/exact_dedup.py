"""Exact duplicates of texts, new batches screened against archived snapshots.

A *snapshot* is an immutable table of the texts archived so far: one row per
distinct text with its digest, its length, the document kept and the number of
copies, plus one static filter per shard of digests. A new batch is first
grouped by digest on its own. Its distinct digests then pass the filters: what
a filter rejects is certainly new and needs no join; the rest joins the exact
rows of the snapshot, where whole digests and lengths decide.

Texts are equal when they are identical after lower-casing A-Z only. The check
is on SHA-256 digests and byte lengths, so texts themselves are never moved.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.fuse_filter import FuseFilter, build
from tessera.tables import new_run_dir, read_table, write_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Distinct texts that share one filter: what a task holds at once.
SHARD_KEYS = 200_000


@dataclass(frozen=True)
class Snapshot:
    texts: DataFrame  # digest, n_bytes, keep_id, group_size, key, shard
    filters: DataFrame  # shard, seed, segment, span, fingerprints
    shards: int


def normalised(text: Column) -> Column:
    """The text in which duplicates are identical; a null text is empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``digest`` and ``n_bytes`` of every document."""
    one = docs.select("doc_id", normalised(F.col("text")).alias("text"))
    return one.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), F.octet_length("text").alias("n_bytes"))


def _groups(digested: DataFrame) -> DataFrame:
    return digested.groupBy("digest", "n_bytes").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))


def _keyed(groups: DataFrame, shards: int) -> DataFrame:
    key = F.conv(F.substring(F.hex("digest"), 1, 15), 16, 10).cast("bigint")
    return groups.withColumn("key", key).withColumn("shard", F.pmod("key", F.lit(shards)).cast("int"))


def _filter_of(shard: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    f = build(rows["key"].to_numpy())
    return pd.DataFrame([[shard[0], f.seed, f.segment, f.span, f.fingerprints]], columns=["shard", "seed", "segment", "span", "fingerprints"])


def write_snapshot(digested: DataFrame, path: str) -> Snapshot:
    """Archives the documents of ``digested`` (see ``digests``) below ``path``."""
    groups = write_table(_groups(digested), f"{path}/groups")
    shards = 1 + groups.count() // SHARD_KEYS
    texts = _keyed(groups, shards)
    made = texts.select("shard", "key").groupBy("shard").applyInPandas(
        _filter_of, "shard int, seed int, segment int, span long, fingerprints binary"
    )
    return Snapshot(texts, write_table(made, f"{path}/filters"), shards)


def _screen(filters: Iterator[pd.DataFrame] | pd.DataFrame, incoming: pd.DataFrame) -> pd.DataFrame:
    keys = incoming["key"].to_numpy(dtype=np.int64)
    seen = np.zeros(len(keys), dtype=bool)
    for f in filters.itertuples():
        seen |= FuseFilter(f.seed, f.segment, f.span, f.fingerprints).contains(keys)
    return pd.DataFrame({"key": np.unique(keys[seen])})


def match_batch(batch: DataFrame, snapshot: Snapshot) -> DataFrame:
    """All distinct texts of snapshot and batch together: ``digest``,
    ``n_bytes``, ``keep_id`` (the largest doc_id) and ``group_size``.
    """
    new = _keyed(_groups(batch), snapshot.shards)
    # A batch much larger than the snapshot has many digests per filter: several tasks then share one.
    parts = 1 + batch.count() // (snapshot.shards * SHARD_KEYS)
    filters = snapshot.filters.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    keys = new.select("shard", F.pmod(F.xxhash64("key"), F.lit(parts)).cast("int").alias("part"), "key")
    positive = filters.groupBy("shard", "part").cogroup(keys.groupBy("shard", "part")).applyInPandas(_screen, "key long")
    flagged = new.join(positive.withColumn("maybe", F.lit(True)), "key", "left")
    columns = ["digest", "n_bytes", "keep_id", "group_size"]
    old = flagged.where("maybe").select("digest", "n_bytes", F.col("keep_id").alias("new_keep"), F.col("group_size").alias("new_size"), F.lit(True).alias("in_batch"))
    archived = snapshot.texts.join(old, ["digest", "n_bytes"], "full").select(
        "digest",
        "n_bytes",
        F.greatest("keep_id", "new_keep").alias("keep_id"),
        (F.coalesce("group_size", F.lit(0)) + F.coalesce("new_size", F.lit(0))).alias("group_size"),
    )
    return archived.unionByName(flagged.where("maybe IS NULL").select(columns))


def deduplicate(docs: DataFrame, arrived: Column | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``
    and ``text_sha256``.

    Of equal texts the largest doc_id stays. Null texts count as empty, and so
    are copies of each other. Rows that share a doc_id are one document: they
    stay or go together. A null doc_id stays only if its text has no other.
    Only ``doc_id`` and ``text`` are read; an empty table gives no rows.

    ``arrived`` tells which documents form the new batch; the others are
    archived first. By default half of them are, by a hash of the id. The
    result doesn't depend on it.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "exact-dedup")
    arrived = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0 if arrived is None else arrived
    marked = write_table(digests(docs).withColumn("arrived", arrived), f"{run}/digests")
    snapshot = write_snapshot(marked.where("NOT arrived"), f"{run}/snapshot")
    groups = match_batch(marked.where("arrived"), snapshot)
    return marked.join(groups, ["digest", "n_bytes"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which of all documents stay after exact deduplication."""
    return deduplicate(read_table(spark, base_dir, "documents"))


#: The same groups by one window over the normalised text.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept, sha256(t) AS text_sha256
FROM (SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS t
      FROM documents)
WINDOW w AS (PARTITION BY t)
"""
