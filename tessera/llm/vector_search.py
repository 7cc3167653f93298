"""Exact top-k inner-product search with a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance from it, which cuts
the space into rings around pivots. A ring's distances and a query's distance
from the pivot bound, by the triangle inequality, how near the query any vector
of the ring can be. A search first opens the nearest rings until they hold enough
vectors, which gives a score to beat, and then only rings that may beat it.

Inner products become distances by one more coordinate, which gives all vectors
the same length: the nearest vector is then the one of largest inner product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.tables import new_run_dir, read_table, write_table

#: Pivots, rings per pivot, and vectors from which pivots are chosen, at most.
PIVOTS, RINGS, SAMPLE_ROWS = 128, 64, 10_000

#: Vectors, and queries, multiplied at once.
BLOCK_ROWS, QUERY_ROWS = 2048, 256


@dataclass(frozen=True)
class Index:
    pivots: np.ndarray  # with the added coordinate
    length2: float  # squared length of all vectors with it
    rings: pd.DataFrame  # cell, pivot, near, far, rows

    def distances(self, vectors: np.ndarray, added: np.ndarray) -> np.ndarray:
        """Distance of every vector from every pivot."""
        full = np.concatenate([vectors, added[:, None]], axis=1)
        d2 = (full**2).sum(1)[:, None] + (self.pivots**2).sum(1)[None] - 2 * full @ self.pivots.T
        return np.sqrt(np.maximum(d2, 0))

    def best_scores(self, queries: np.ndarray) -> np.ndarray:
        """The largest inner product that each query may have in each ring."""
        d = self.distances(queries, np.zeros(len(queries)))[:, self.rings["pivot"].to_numpy(dtype=np.int64)]
        apart = np.maximum(0, np.maximum(d - self.rings["far"].to_numpy(), self.rings["near"].to_numpy() - d))
        size2 = (queries**2).sum(1)[:, None] + self.length2
        return (size2 - apart**2) / 2 + 1e-9 * size2 + 1e-6  # the margin covers rounding


def _cut(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``."""
    return (b.slice(i, rows) for b in batches for i in range(0, b.num_rows, rows))


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    """Arrays as rows of a matrix, short ones filled with zeros."""
    out = np.zeros((len(column), dims))
    sizes = np.diff(column.offsets.to_numpy())
    at = np.arange(dims)[None, :] < sizes[:, None]
    out[at] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _added(vectors: np.ndarray, length2: float) -> np.ndarray:
    return np.sqrt(np.maximum(0, length2 - (vectors**2).sum(1)))


def _choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Centres of a few rounds of k-means over the sample."""
    centres = sample[np.linspace(0, len(sample) - 1, count).astype(int)]
    for _ in range(5):
        near = ((centres**2).sum(1)[None] - 2 * sample @ centres.T).argmin(1)
        filled = np.unique(near)
        centres[filled] = np.stack([sample[near == c].mean(0) for c in filled])
    return centres


def scaled(embedding: Column, scale: int = 1024) -> Column:
    """Components times ``scale``, rounded down; null if any is null or not finite."""
    finite = F.forall(embedding, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` largest inner products.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers as
    doubles. Queries are its rows with ``is_query``; a query is compared with all
    rows but those of its own id. Each id is ranked once: if it or the query has
    several rows, the largest of their products counts. Ties go to the smaller id,
    and a query with fewer others gets all of them. Rows with a null id or vector take no part;
    missing last components are zero. Scores are exact up to 2**53.
    """
    spark = vectors.sparkSession
    run = new_run_dir(spark, "vector-search")
    schema = "query_id long, rank int, vec_id long, score long"
    base = write_table(vectors.where("vec_id IS NOT NULL AND vector IS NOT NULL").select(F.col("vec_id").cast("long"), "vector", is_query.alias("is_query")), f"{run}/vectors")
    size2 = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    rows, dims, length2 = base.agg(F.count("*"), F.max(F.size("vector")), F.max(size2)).first()
    if not rows or not dims:
        rows, dims, length2 = rows, dims or 1, length2 or 0.0
    if rows < 2:
        return spark.createDataFrame([], schema)

    drawn = base.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").toArrow().column(0).combine_chunks()
    sample = _matrix(drawn, dims)
    sample = np.concatenate([sample, _added(sample, length2)[:, None]], axis=1)
    plain = Index(_choose_pivots(sample, min(PIVOTS, len(sample), 1 + rows // 2000)), length2, pd.DataFrame())

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _cut(batches, BLOCK_ROWS):
            m = _matrix(batch.column("vector"), dims)
            d = plain.distances(m, _added(m, length2))
            yield pa.record_batch(
                [batch.column("vec_id"), pa.array([v.tobytes() for v in m], pa.binary()), batch.column("is_query"), pa.array(d.argmin(1).astype(np.int32)), pa.array(d.min(1))],
                names=["vec_id", "vector", "is_query", "pivot", "distance"],
            )

    index = write_table(base.mapInArrow(keyed, "vec_id long, vector binary, is_query boolean, pivot int, distance double"), f"{run}/index")
    rings = min(RINGS, 1 + rows // (1000 * len(plain.pivots)))
    # At most PIVOTS rows of RINGS numbers: small whatever the table's size.
    # They are written, as approximate percentiles may differ each time they are computed.
    cuts = write_table(index.groupBy("pivot").agg(F.percentile_approx("distance", [(i + 1) / rings for i in range(rings)], 10_000).alias("cuts")), f"{run}/cuts")
    ring = F.least(F.size(F.filter("cuts", lambda c: c < F.col("distance"))), F.lit(rings - 1))
    celled = index.join(F.broadcast(cuts), "pivot").withColumn("cell", F.col("pivot") * rings + ring)
    summary = celled.groupBy("cell", "pivot").agg(F.min("distance").alias("near"), F.max("distance").alias("far"), F.count("*").alias("rows"))
    found = Index(plain.pivots, length2, summary.orderBy("cell").toPandas())
    parts = F.broadcast(summary.select("cell", F.ceil(F.col("rows") / BLOCK_ROWS).alias("parts")))

    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["vec_id"].to_numpy(dtype="<i8")
        return pd.DataFrame({"cell": rows["cell"].iloc[:1], "ids": [ids.tobytes()], "block": [b"".join(rows["vector"])]})

    blocks = celled.join(parts, "cell").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")))
    blocks = write_table(blocks.select("cell", "part", "vec_id", "vector").groupBy("cell", "part").applyInPandas(packed, "cell int, ids binary, block binary"), f"{run}/blocks")

    def visits(first: bool):
        """Rings to open: the nearest with enough vectors, or the others that may still matter."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            cells, sizes = found.rings["cell"].to_numpy(dtype=np.int32), found.rings["rows"].to_numpy(dtype=np.int64)
            for batch in _cut(batches, QUERY_ROWS):
                q = np.stack([np.frombuffer(v.as_py()) for v in batch.column("vector")])
                best, least = found.best_scores(q), np.nan_to_num(batch.column("least").to_numpy(zero_copy_only=False).astype(float), nan=-np.inf)
                order = np.argsort(-best, axis=1, kind="stable")
                before = np.cumsum(sizes[order], axis=1) - sizes[order]
                nearest = np.zeros(best.shape, dtype=bool)
                np.put_along_axis(nearest, order, before <= k, axis=1)
                who, where = np.nonzero(nearest if first else ~nearest & (best >= least[:, None]))
                yield pa.record_batch([pa.array(cells[where]), *[batch.column(c).take(pa.array(who)) for c in ("vec_id", "vector", "least")]], names=["cell", "vec_id", "vector", "least"])

        return run

    def bundled(rows: pd.DataFrame) -> pd.DataFrame:
        least = rows["least"].astype(float).fillna(-np.inf).to_numpy()
        return pd.DataFrame({"cell": rows["cell"].iloc[:1], "query_ids": [rows["vec_id"].to_numpy(dtype="<i8").tobytes()], "least": [least.tobytes()], "queries": [b"".join(rows["vector"])]})

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                v = {name: batch.column(name)[row].as_py() for name in ("ids", "block", "query_ids", "least", "queries")}
                ids, names, least = np.frombuffer(v["ids"], "<i8"), np.frombuffer(v["query_ids"], "<i8"), np.frombuffer(v["least"])
                scores = np.frombuffer(v["queries"]).reshape(len(names), dims) @ np.frombuffer(v["block"]).reshape(len(ids), dims).T
                out, repeats = [], len(np.unique(ids)) < len(ids)
                for i, name in enumerate(names):
                    at = np.flatnonzero((scores[i] >= least[i]) & (ids != name))
                    at = at[np.lexsort((ids[at], -scores[i][at]))]
                    if repeats:
                        at = at[np.sort(np.unique(ids[at], return_index=True)[1])]
                    at = at[:k]
                    out.append((np.full(len(at), name), ids[at], scores[i][at].astype(np.int64)))
                yield pa.record_batch([pa.array(np.concatenate([o[c] for o in out])) for c in range(3)], names=["query_id", "vec_id", "score"])

    def search(queries: DataFrame, first: bool) -> DataFrame:
        opened = queries.select("vec_id", "vector", "least").mapInArrow(visits(first), "cell int, vec_id long, vector binary, least long")
        share = F.pmod(F.xxhash64("vec_id"), F.lit(1 + rows // (100 * QUERY_ROWS)))
        bundles = opened.withColumn("share", share).groupBy("cell", "share").applyInPandas(bundled, "cell int, query_ids binary, least binary, queries binary")
        return bundles.join(blocks, "cell").drop("cell").mapInArrow(scored, "query_id long, vec_id long, score long")

    def leading(found: DataFrame) -> DataFrame:
        once = found.repartition("query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        ranked = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        return once.withColumn("rank", ranked).where(F.col("rank") <= k)

    queries = index.where("is_query").select("vec_id", "vector").distinct()
    near = write_table(leading(search(queries.withColumn("least", F.lit(None).cast("long")), True)), f"{run}/near")
    least = near.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"))
    rest = search(queries.join(least, "vec_id", "left"), False)
    return leading(near.drop("rank").unionByName(rest)).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    table = read_table(spark, base_dir, "embeddings")
    return top_k(table.select("vec_id", scaled(F.col("embedding")).alias("vector")), F.col("vec_id") % 100 == 0)
