"""Exactly-once table sinks for micro-batch streams.

Each micro-batch is written to its own folder ``<table>/batch_id=<n>`` with
overwrite. Spark records which input files make up batch ``n`` in the query's
checkpoint before running it, so after a crash the same batch is re-run with
the same input and overwrites the same folder: nothing is lost or doubled.
Readers drop the ``batch_id`` column, or for running aggregates keep each
key's row from its latest batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def batch_writer(table_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/batch_id={batch_id}")

    return write


def run_until_caught_up(
    stream: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    output_mode: str = "append",
    name: str | None = None,
    sink: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Processes every input available now (in as many micro-batches as the
    source's per-trigger limits give), then stops; raises if a batch fails.
    Running it again later resumes from the checkpoint. ``sink`` replaces the
    default per-batch folder writer."""
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(sink or batch_writer(table_dir))
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    return query


def read_appended(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """All rows appended by a stream, with the columns of ``schema``; none if no batch came yet."""
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    try:
        return spark.read.schema(schema).parquet(table_dir).select(*cols)
    except Exception as err:  # no batch written yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise


def since_snapshot(spark: SparkSession, table_dir: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows of the last whole snapshot and of the batches after it, with their
    ``batch_id``; only those of batches before ``before`` if given."""
    schema = f"{schema}, batch_id bigint"
    rows = read_appended(spark, table_dir, schema)
    rows = rows if before is None else rows.where(F.col("batch_id") < before)
    newest = rows.agg(F.max("batch_id")).first()[0]
    # A snapshot is written before the next batch is, so it is whole once that is there.
    snapshots = read_appended(spark, f"{table_dir.rstrip('/')}_snapshots", schema).where(F.col("batch_id") < F.lit(newest))
    last = snapshots.agg(F.max("batch_id")).first()[0]
    return rows if last is None else snapshots.where(F.col("batch_id") == last).unionByName(rows.where(F.col("batch_id") > last))


def snapshot_writer(
    table_dir: str, merged: Callable[[SparkSession, int], DataFrame], every: int = 20
) -> Callable[[DataFrame, int], None]:
    """A ``batch_writer`` that before every ``every``-th batch writes what
    ``merged(spark, batch_id)`` makes of the batches before it, so that reading
    costs one snapshot and at most ``every`` batches however long the stream runs."""
    write = batch_writer(table_dir)

    def write_both(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % every == 0:
            batch_writer(f"{table_dir.rstrip('/')}_snapshots")(merged(batch.sparkSession, batch_id), batch_id - 1)
        write(batch, batch_id)

    return write_both


def read_latest(spark: SparkSession, table_dir: str, schema: str, keys: Sequence[str], before: int | None = None) -> DataFrame:
    """For a running aggregate written in update mode: each key's row from the
    latest batch that changed it."""
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    values = [c for c in cols if c not in keys]
    rows = since_snapshot(spark, table_dir, schema, before)
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])
