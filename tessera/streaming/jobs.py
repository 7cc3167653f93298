"""Streaming versions of the ingest and counting jobs.

Each job watches a landing folder of Parquet files in the raw table's schema,
processes whatever has arrived (oldest files first) and stops; calling it
again with the same checkpoint folder resumes after the last finished batch.
Stateless jobs append each batch once; running totals are kept in Spark's
state store, which lives in the checkpoint folder and survives restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import revisions
from tessera.operators import topics as topic_ops
from tessera.sources import pairs as pair_src
from tessera.sources import plays as play_src
from tessera.sources.citations import read_xml_records
from tessera.streaming.sinks import batch_writer, read_appended, read_latest, run_until_caught_up, since_snapshot, snapshot_writer

PAIR_LINES = "path string, line_no bigint, value string"
USER_PLAYS = "user_id bigint, item_id bigint, plays bigint"
CITATION_FILES = "path string, received_at timestamp, content string"

PAIRS = (
    "path string, line_no bigint, id_1 bigint, id_2 bigint, "
    + ", ".join(f"{c} double" for c in pair_src.SCORE_COLUMNS)
    + ", matched boolean"
)
POPULARITY = "item_id bigint, total_plays bigint"
LABEL_COUNTS = "label string, rows bigint"
CURRENT_TOPICS = "topic string, citations bigint"
TOPICS = "path string, record_no int, topics array<string>"


def _watch(spark: SparkSession, landing_dir: str, schema: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _run_totals(totals: DataFrame, table_dir: str, checkpoint_dir: str, schema: str, keys: list[str]) -> None:
    """Runs a stream of running totals; each batch writes those it changed."""
    sink = snapshot_writer(table_dir, lambda spark, before: read_latest(spark, table_dir, schema, keys, before))
    run_until_caught_up(totals, table_dir, checkpoint_dir, output_mode="update", sink=sink)


def ingest_match_pairs(
    spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Parses arriving pair lines into the typed pairs table.

    Header lines are dropped line by line, so a header arriving apart from
    its file's data is still recognised. A malformed line fails the batch and
    stops the stream; nothing of that batch is committed.
    """
    lines = _watch(spark, landing_dir, PAIR_LINES, files_per_batch)
    run_until_caught_up(pair_src.parse_pairs(lines), table_dir, checkpoint_dir)
    return read_appended(spark, table_dir, PAIRS)


def item_popularity(
    spark: SparkSession,
    landing_dir: str,
    aliases: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keeps total plays per canonical item as play rows arrive.

    ``aliases`` is the parsed alias table, joined to every batch (one hop).
    Totals are a streaming aggregation whose state is checkpointed; each
    batch writes the totals it changed.
    """
    plays = _watch(spark, landing_dir, USER_PLAYS, files_per_batch)
    canonical = play_src.canonical_interactions(plays, aliases)
    totals = canonical.groupBy("item_id").agg(F.sum("plays").alias("total_plays"))
    _run_totals(totals, table_dir, checkpoint_dir, POPULARITY, ["item_id"])
    return read_latest(spark, table_dir, POPULARITY, ["item_id"])


def label_counts(
    spark: SparkSession, landing_dir: str, schema: str, table_dir: str, checkpoint_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Keeps record counts per traffic label as connection records arrive."""
    rows = _watch(spark, landing_dir, schema, files_per_batch)
    counts = rows.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    _run_totals(counts, table_dir, checkpoint_dir, LABEL_COUNTS, ["label"])
    return read_latest(spark, table_dir, LABEL_COUNTS, ["label"])


def citation_topics(
    spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Extracts major topics from citation files as they arrive, oldest
    first, late files included; each file's records are appended once."""
    files = _watch(spark, landing_dir, CITATION_FILES, files_per_batch)
    topics = topic_ops.major_topics(read_xml_records(files.select("path", "content")))
    run_until_caught_up(topics, table_dir, checkpoint_dir)
    return read_appended(spark, table_dir, TOPICS)


def current_topics(
    spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Keeps the number of current citations per major topic while files arrive.

    Which citations remain follows ``revisions``: a late file never undoes a change
    that comes after it by path. Each batch writes, below ``table_dir``, the last
    change of every citation that it names (``changes``), the records that can't be
    read (``set_aside``), and by how much it changed the number of each topic
    (``topics``). Their sums, as returned here, can be read after every batch with
    ``read_current_topics``.
    """
    changes_dir, topics_dir = f"{table_dir}/changes", f"{table_dir}/topics"

    def merged(spark: SparkSession, before: int) -> DataFrame:
        return revisions.last_changes(since_snapshot(spark, changes_dir, revisions.CHANGES, before))

    write_topics = snapshot_writer(topics_dir, lambda spark, before: _topic_sums(spark, topics_dir, before))
    write_changes = snapshot_writer(changes_dir, merged)

    def sink(batch: DataFrame, batch_id: int) -> None:
        changes = revisions.read_changes(batch.select("path", "content")).persist()
        batch_writer(f"{table_dir}/set_aside")(revisions.set_aside(changes), batch_id)
        named = changes.where("pmid IS NOT NULL").select("pmid").distinct()
        before = merged(batch.sparkSession, batch_id).join(named, "pmid", "left_semi").persist()
        after = revisions.last_changes(before.unionByName(changes.select(*before.columns))).persist()
        each = [d.select(F.explode(F.array_distinct("topics")).alias("topic"), F.lit(n).alias("change")) for d, n in ((before, -1), (after, 1))]
        moved = each[0].unionByName(each[1]).groupBy("topic").agg(F.sum("change").alias("citations")).where("citations != 0")
        write_topics(moved, batch_id)
        write_changes(after, batch_id)
        for df in (after, before, changes):
            df.unpersist()

    files = _watch(spark, landing_dir, CITATION_FILES, files_per_batch)
    run_until_caught_up(files, table_dir, checkpoint_dir, sink=sink)
    return read_current_topics(spark, table_dir)


def _topic_sums(spark: SparkSession, topics_dir: str, before: int | None = None) -> DataFrame:
    rows = since_snapshot(spark, topics_dir, CURRENT_TOPICS, before)
    return rows.groupBy("topic").agg(F.sum("citations").alias("citations")).where("citations != 0")


def read_current_topics(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(topic, citations)`` as of the last batch of ``current_topics``."""
    return _topic_sums(spark, f"{table_dir}/topics")
