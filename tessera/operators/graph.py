"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.tables import new_run_dir, write_table


def _signature(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return row[0], int(row[1] or 0)


def _to_minimum(edges: DataFrame) -> DataFrame:
    """Every edge (u, v) with the smallest neighbour of u, u itself included.

    The minimum is an aggregate joined back, not a list of neighbours, so a
    node with very many edges never has to fit in one row or one task.
    """
    least = edges.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    return edges.join(least, "u")


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` for every node that occurs in an edge.

    ``component`` is the smallest node of the component. Nodes may be of any
    type that has an order. Edges may repeat, run either way or join a node to
    itself; an edge with a null end is ignored. An empty table of edges gives
    an empty result.

    Two steps alternate until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller ones. Each step keeps at
    most as many edges as before, and a handful of rounds is enough even for
    long chains. The edges of each round are written to the shared folder, so
    a lost executor costs one round at most.
    """
    run = new_run_dir(edges.sparkSession, "components")
    start = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u IS NOT NULL AND v IS NOT NULL")
    now = write_table(start.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), f"{run}/0")
    before, step = None, 0
    while (seen := _signature(now)) != before:
        before, step = seen, step + 1
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_minimum(both).where("v > u OR u = v").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _to_minimum(large)
        now = write_table(
            small.select("u", F.col("m").alias("v")).unionByName(small.select(F.col("v").alias("u"), F.col("m").alias("v"))).distinct(),
            f"{run}/{step}",
        )
    return now.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
