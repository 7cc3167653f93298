"""Rows far from usual ones: k-means over scaled numbers and categories.

All numbers that depend on the whole table (means, deviations) are sums of decimals,
which are the same in any order. So the same rows get the same coordinates, and
with a seed the same clusters, on any number of cores.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators import cluster


def _exact_mean(value: Column) -> Column:
    """Mean of values within [-1, 1]."""
    return F.sum(value.cast("decimal(38,20)")).cast("double") / F.count(value)


def _one_hot(category: Column, values: Sequence[str]) -> Column:
    return F.transform(F.array(*map(F.lit, values)), lambda v: category.eqNullSafe(v).cast("double"))


def coordinates(rows: DataFrame, numbers: Sequence[str], categories: Sequence[str]) -> Column:
    """An array: each number less its mean, over its population standard deviation
    (0 where all are equal), then 0 or 1 for each distinct value of each category.

    Two passes over ``rows``. The driver receives the distinct values of the
    categories, whose number is that of the coordinates.
    """
    finest = rows.agg(
        *[F.max(F.abs(c)).alias(f"m{i}") for i, c in enumerate(numbers)],
        *[F.sort_array(F.collect_set(c)).alias(f"v{i}") for i, c in enumerate(categories)],
    ).first()
    sizes = [float(finest[f"m{i}"] or 0) or 1.0 for i in range(len(numbers))]
    means = rows.agg(*[_exact_mean(F.col(c) / s) for c, s in zip(numbers, sizes)]).first()
    off = [F.col(c) / s - F.lit(m or 0.0) for c, s, m in zip(numbers, sizes, means)]  # within [-2, 2]
    spread = rows.agg(*[_exact_mean(o * o / 4) for o in off]).first()
    scaled = [o / (2 * v**0.5) if v else F.lit(0.0) for o, v in zip(off, spread)]
    held = [_one_hot(F.col(c), finest[f"v{i}"]) for i, c in enumerate(categories) if finest[f"v{i}"]]
    return F.concat(F.array(*scaled), *held)


def farthest_rows(rows: DataFrame, place: Column, k: int = 40, usual_share: float = 0.01, most: int = 100, seed: int = 42) -> DataFrame:
    """The ``most`` rows of ``rows`` farthest from usual ones, with ``rank``, ``distance`` and ``cluster``.

    K-means groups all rows by ``place``, an array of numbers. Clusters with at least
    ``usual_share`` of the rows are usual (with a share up to 1 / ``k`` there is always
    one); ``distance`` is that from the nearest centre of a usual cluster. So rare rows stay
    far even where they have a cluster of their own. Repeated rows have one rank each.
    """
    placed = rows.withColumn("_place", place)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema) + ", distance double, cluster int"
    if placed.isEmpty():
        return rows.sparkSession.createDataFrame([], "rank int, " + schema)
    model = cluster.fit_kmeans(placed, k, seed, features="_place")
    model.setFeaturesCol("_vector").setPredictionCol("cluster")
    sizes = model.transform(placed.select(array_to_vector("_place").alias("_vector"))).groupBy("cluster").count().collect()
    usual = np.array(sorted(r.cluster for r in sizes if r["count"] >= usual_share * sum(s["count"] for s in sizes)), dtype=np.int32)
    centres = np.array(cluster.centers(model))[usual]
    columns = rows.columns

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                at = batch.column("_place").flatten().to_numpy().reshape(batch.num_rows, -1)
                apart = np.stack([np.sqrt(((at - c) ** 2).sum(1)) for c in centres], axis=1)
                near = apart.argmin(1)
                distance = apart[np.arange(len(at)), near]
                far = pa.array(np.argsort(-distance, kind="stable")[:most])
                out = [batch.column(c) for c in columns] + [pa.array(distance), pa.array(usual[near])]
                yield pa.record_batch([c.take(far) for c in out], names=[*columns, "distance", "cluster"])

    far = placed.mapInArrow(measure, schema).orderBy(F.desc("distance")).limit(most)
    return far.select(F.row_number().over(Window.orderBy(F.desc("distance"))).alias("rank"), "*")
