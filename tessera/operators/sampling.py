"""Seeded, partition-independent splits and dense ordered indexes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import seeded_unit


def split_parts(
    df: DataFrame, keys: Sequence[str], weights: Sequence[float], names: Sequence[str], seed: int, part_col: str = "part"
) -> DataFrame:
    """Adds ``part``: each row goes to one named part with the given weights.

    The part is a function of the seed and the key columns only (a hash, see
    ``seeded_unit``), so rows sharing a key share a part and the split is the
    same for any partitioning, row order or re-execution after a lost task.
    Unlike ``randomSplit`` it needs no sort and no cache to be repeatable.
    """
    if len(weights) != len(names):
        raise ValueError("one weight per part name")
    total = float(sum(weights))
    u = seeded_unit(seed, *keys)
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = F.lit(names[-1])
    for bound, name in reversed(list(zip(bounds, names[:-1]))):
        expr = F.when(u < F.lit(bound), F.lit(name)).otherwise(expr)
    return df.withColumn(part_col, expr)


def ordered_index(df: DataFrame, col: str, idx_col: str = "idx", buckets: int = 1024) -> DataFrame:
    """Distinct values of ``col`` with a dense 0-based index in ascending order.

    A global ``row_number`` would sort every value in one task. Instead,
    approximate quantiles of ``col`` cut the values into up to ``buckets``
    ordered ranges (a binary search per row); the distinct values of each
    range are ranked on their own, and each rank is shifted by the number of
    values in the ranges before it, from a table of at most ``buckets`` rows
    that is broadcast. The result equals the global ascending rank.

    Ranges are found on the value as a double; that mapping keeps order, so
    ids beyond 2**53 that share a double only share a range.
    """
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.agg(F.percentile_approx(F.col(col).cast("double"), probs, 10 * buckets).alias("b")).first()["b"] or []
    splits = [float("-inf")] + sorted(set(bounds) - {float("-inf"), float("inf")}) + [float("inf")]
    values = df.select(col).distinct().withColumn("_v", F.col(col).cast("double"))
    bucketed = Bucketizer(splits=splits, inputCol="_v", outputCol="bucket").transform(values).drop("_v")
    ranked = bucketed.withColumn("rn", F.row_number().over(Window.partitionBy("bucket").orderBy(col)) - 1)
    sizes = ranked.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"))
    offsets = sizes.select(
        "bucket",
        F.coalesce(
            F.sum("size").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("offset"),
    )
    return ranked.join(F.broadcast(offsets), "bucket").select(col, (F.col("offset") + F.col("rn")).cast("long").alias(idx_col))
