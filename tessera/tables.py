"""Reading named tables and choosing where jobs write.

A *table folder* holds one Parquet dataset per table, named ``<table>.parquet``.
Jobs write their outputs below a *run folder*; by default that is a fresh
folder inside the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
so that written tables survive the loss of any executor.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from the table folder ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no folder configured, a fresh temporary folder is
    set as the checkpoint folder. On a cluster the setting is required, since a
    machine-local folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-ckpt-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` inside the shared folder."""
    root = shared_dir(spark)
    path = f"{root}/tessera-runs/{job}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return a DataFrame reading it back.

    Reading back cuts the lineage: later steps start from the written files
    rather than recomputing the plan.

    A table that is there already is replaced only once the new one is whole: a
    failed run leaves it as it was. The old table is kept beside the new one,
    under its name with ``-before-`` and a run id.
    """
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if mode != "overwrite" or not files.exists(place):
        df.write.mode(mode).parquet(path)
        return spark.read.parquet(path)
    run = uuid.uuid4().hex[:12]
    df.write.parquet(f"{path}-new-{run}")
    for old, new in ((path, f"{path}-before-{run}"), (f"{path}-new-{run}", path)):
        if not files.rename(jvm.org.apache.hadoop.fs.Path(old), jvm.org.apache.hadoop.fs.Path(new)):
            raise RuntimeError(f"could not move {old} to {new}")
    return spark.read.parquet(path)


@contextmanager
def unused_files_deleted(spark: SparkSession, seconds: float = 15) -> Iterator[None]:
    """Keeps Spark's shuffle files from piling up during a long iterative job.

    Spark deletes them once the driver's garbage collector finds that nothing refers
    to them, which by default may take half an hour. Here it looks every few seconds.
    """
    done = threading.Event()

    def collect() -> None:
        while not done.wait(seconds):
            spark.sparkContext._jvm.System.gc()

    thread = threading.Thread(target=collect, daemon=True)
    thread.start()
    try:
        yield
    finally:
        done.set()
        thread.join()


def persist_ordered(df: DataFrame, partition_rows: int = 250_000) -> DataFrame:
    """``df`` persisted in an order and partitions that only its rows decide.

    Learners sample by partition and row order. Rows are dealt out and sorted by
    a hash of all their columns, so the same rows and seed give the same model
    on any number of cores and from any files. There are at least 8 partitions, and
    one for every ``partition_rows`` rows. The caller unpersists the result.
    """
    partitions = max(8, df.count() // partition_rows)
    key = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    ordered = df.withColumn("_key", key).repartition(partitions, "_key").sortWithinPartitions("_key").drop("_key").persist()
    ordered.count()
    return ordered
