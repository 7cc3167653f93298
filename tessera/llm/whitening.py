"""Whitening of vectors of whole numbers by their exact covariance.

Cross-products of whole numbers need no multiplication of rows: each dimension,
shifted to start at zero, is a handful of bits per row, and the bits of one place
and of many rows are packed into words. Two dimensions' cross-product is then the
number of ones that their words share, weighted by the places. These sums are exact
for any number of rows and in any order, so the covariance, and with it every
component, depends on the vectors alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.vector_search import scaled
from tessera.tables import new_run_dir, read_table, write_table

#: Rows whose bits are packed at once, a multiple of 64, and rows projected at once.
BLOCK_ROWS, PROJECTED_ROWS = 4096, 2048

#: Sums are sent as two numbers, the lower one of this many bits, as a decimal has 38 digits.
LOW_BITS = 60


def cross_products(rows: np.ndarray) -> np.ndarray:
    """The exact cross-products of all pairs of columns of whole numbers, as Python integers."""
    least = rows.min(0)
    shifted = (rows - least).astype(np.uint64)
    shifted = np.concatenate([shifted, np.ones((len(rows), 1), np.uint64)], axis=1)  # counts the rows, and sums each column
    shifted = np.ascontiguousarray(np.pad(shifted, ((0, -len(rows) % 64), (0, 0))).T)
    places = range(int(shifted.max()).bit_length())
    words = [np.packbits((shifted >> np.uint64(p)).astype(np.uint8) & 1, axis=1).view(np.uint64) for p in places]
    total = np.zeros((len(shifted),) * 2, dtype=object if 2 * len(places) > 48 else np.int64)
    for p in places:
        for q in places[: p + 1]:
            shared = np.bitwise_count(words[p][:, None] & words[q][None]).sum(2, dtype=np.int64).astype(total.dtype)
            total += (shared if p == q else shared + shared.T) * 2 ** (p + q)
    total = total.astype(object)
    sums, base = total[-1, :-1], least.astype(object)
    return total[:-1, :-1] + np.outer(base, sums) + np.outer(sums, base) + len(rows) * np.outer(base, base)


@dataclass(frozen=True)
class Whitening:
    """What whitens a vector: ``count`` fitted vectors, their ``sums``, and the components with their variances."""

    count: int
    sums: np.ndarray  # Python integers
    components: np.ndarray  # one per column, by falling variance
    variances: np.ndarray
    explained: np.ndarray

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """``count`` times the rows' distance from the mean, exact."""
        largest = self.count * int(np.abs(rows).max(initial=0)) + int(np.abs(self.sums).max())
        kind = np.int64 if largest**2 * rows.shape[1] < 2**63 else object
        return rows.astype(kind) * self.count - self.sums.astype(kind)

    def whitened(self, centred: np.ndarray) -> np.ndarray:
        """Coordinates of unit variance; NaN where the fitted vectors don't vary."""
        spread = np.where(self.variances > 1e-12 * self.variances.max(initial=0), self.variances, np.nan)
        return (centred / self.count).astype(float) @ self.components / np.sqrt(spread)


def _fitted(products: np.ndarray, most: int) -> Whitening:
    """From the cross-products of all columns, the last of which is one in every row."""
    count, sums = int(products[-1, -1]), products[-1, :-1]
    covariance = ((count * products[:-1, :-1] - np.outer(sums, sums)) / count**2).astype(float)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = np.maximum(values[::-1][:most], 0), vectors[:, ::-1][:, :most]
    vectors = vectors * np.sign(vectors[np.abs(vectors).argmax(0), np.arange(vectors.shape[1])])
    return Whitening(count, sums, vectors, values, values / max(np.trace(covariance), 1e-300))


def _packed(rows: np.ndarray) -> list[bytes]:
    """Rows as bytes, each in the narrowest integers that hold it, so that equal rows are equal bytes."""
    size = np.maximum(rows, ~rows).max(1)
    narrow = {w: rows.astype(f"<i{w}") for w in (1, 2, 4, 8)}
    widths = np.select([size < 2**7, size < 2**15, size < 2**31], [1, 2, 4], 8)
    return [narrow[w][i].tobytes() for i, w in enumerate(widths.tolist())]


def _unpacked(column: pa.Array, dims: int) -> np.ndarray:
    return np.stack([np.frombuffer(v, f"<i{len(v) // dims}").astype(np.int64) for v in column.to_pylist()])


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin in range(0, batch.num_rows, size):
            yield batch.slice(begin, size)


def whiten(vectors: DataFrame, most: int = 16) -> DataFrame:
    """Whitened coordinates: one row for every row of ``vectors`` and each of the first ``most`` components.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers below
    2**62 as doubles. The components are fitted to its distinct vectors. Rows with a
    null vector are left out; missing last entries are zero; repeated rows and null
    ids are kept. Columns: ``vec_id``, ``component`` (from 1), ``n`` (distinct
    vectors), ``deviation`` (sum over the dimensions of the squares of n * x - sum, null from 10**38),
    ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (the largest entry by which the covariance of the whitened
    vectors differs from the identity). Where the vectors don't vary along a
    component, ``whitened`` is null.

    The driver receives one number per pair of dimensions.
    """
    spark, run = vectors.sparkSession, new_run_dir(vectors.sparkSession, "whitening")
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {id_type}, component int, n long, deviation decimal(38,0), whitened double, explained double"
    held = vectors.where("vector IS NOT NULL").select("vec_id", "vector")
    dims = held.agg(F.max(F.size("vector"))).first()[0]
    if not dims:
        return spark.createDataFrame([], schema).withColumn("identity_error", F.lit(None).cast("double"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _blocks(batches, PROJECTED_ROWS):
            whole = rows.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, dims).astype(np.int64)
            yield pa.record_batch([rows.column("vec_id"), pa.array(_packed(whole), pa.binary())], names=["vec_id", "x"])

    full = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(dims) - F.size("vector")))
    packed = write_table(held.select("vec_id", full.alias("vector")).mapInArrow(pack, f"vec_id {id_type}, x binary"), f"{run}/rows")
    distinct = write_table(packed.select("x").distinct(), f"{run}/distinct")
    first, second = np.triu_indices(dims + 1)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims + 1, dims + 1), dtype=object)
        for rows in _blocks(batches, BLOCK_ROWS):
            whole = _unpacked(rows.column("x"), dims)
            total += cross_products(np.concatenate([whole, np.ones((len(whole), 1), np.int64)], axis=1))
        sums = total[first, second].tolist()
        high, low = ([Decimal(f(s)) for s in sums] for f in (lambda s: s >> LOW_BITS, lambda s: s & (1 << LOW_BITS) - 1))
        kind = pa.decimal128(38, 0)
        yield pa.record_batch([pa.array(first), pa.array(second), pa.array(high, kind), pa.array(low, kind)], names=["i", "j", "high", "low"])

    parts = distinct.mapInArrow(multiply, "i long, j long, high decimal(38,0), low decimal(38,0)")
    products = np.zeros((dims + 1, dims + 1), dtype=object)
    for i, j, high, low in parts.groupBy("i", "j").agg(F.sum("high"), F.sum("low")).collect():
        products[i, j] = products[j, i] = (int(high) << LOW_BITS) + int(low)
    model = _fitted(products, most)
    size = len(model.variances)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for rows in _blocks(batches, PROJECTED_ROWS):
            w = np.nan_to_num(model.whitened(model.centred(_unpacked(rows.column("x"), dims))))
            w = np.concatenate([w, np.ones((len(w), 1))], axis=1)
            total += w.T @ w
        yield pa.record_batch([pa.array([total.ravel().tolist()], pa.list_(pa.float64()))], names=["total"])

    totals = distinct.mapInArrow(spread, "total array<double>").select(F.posexplode("total")).groupBy("pos").agg(F.sum("col")).collect()
    total = np.array([value for _, value in sorted(map(tuple, totals))]).reshape(size + 1, size + 1) / model.count
    varied = ~np.isnan(model.whitened(np.zeros((1, dims)))[0])
    error = np.abs(total[:-1, :-1] - np.outer(total[-1, :-1], total[-1, :-1]) - np.eye(size))[np.ix_(varied, varied)].max(initial=0)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _blocks(batches, PROJECTED_ROWS):
            centred = model.centred(_unpacked(rows.column("x"), dims))
            deviation = [Decimal(d) if d < 10**38 else None for d in (centred**2).sum(1).tolist()]
            each = pa.array(np.repeat(np.arange(rows.num_rows), size))
            columns = {
                "vec_id": rows.column("vec_id").take(each),
                "component": pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), rows.num_rows)),
                "n": pa.array(np.full(len(each), model.count)),
                "deviation": pa.array(deviation, pa.decimal128(38, 0)).take(each),
                "whitened": pa.array(model.whitened(centred).ravel(), from_pandas=True),
                "explained": pa.array(np.tile(model.explained, rows.num_rows)),
            }
            yield pa.record_batch(list(columns.values()), names=list(columns))

    return packed.mapInArrow(project, schema).withColumn("identity_error", F.lit(float(error)))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 16 whitened coordinates of every embedding, in steps of 1/64."""
    table = read_table(spark, base_dir, "embeddings")
    found = whiten(table.select("vec_id", scaled(F.col("embedding"), 64).alias("vector")))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
