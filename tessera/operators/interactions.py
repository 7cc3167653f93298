"""Summaries of user-item interactions: histories, popularity, catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def user_history(plays: DataFrame, user: int) -> DataFrame:
    """Distinct item ids one user has played (ids as given, aliases unresolved).

    The user filter is pushed down to the Parquet scan.
    """
    return plays.filter(F.col("user_id") == F.lit(user)).select("item_id").distinct()


def user_history_names(plays: DataFrame, names: DataFrame, user: int) -> DataFrame:
    """Name rows of the items one user has played: one row per name line."""
    return names.join(user_history(plays, user), "item_id", "left_semi").select("item_id", "name")


def item_popularity(interactions: DataFrame) -> DataFrame:
    """Total plays (not listeners) per canonical item.

    Partial sums are taken before the shuffle, so an item played on many rows
    moves one row per task.
    """
    return interactions.groupBy("item_id").agg(F.sum("plays").alias("total_plays"))


def distinct_items(interactions: DataFrame) -> DataFrame:
    """The catalogue: distinct canonical item ids."""
    return interactions.select("item_id").distinct()


def take_users(plays: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` lowest distinct user ids (Spark keeps only ``n`` per task)."""
    return plays.select("user_id").distinct().orderBy("user_id").limit(n)


def approx_item_listeners(interactions: DataFrame, precision: int = 12) -> DataFrame:
    """Approximate distinct listeners per canonical item (HyperLogLog sketch).

    A sketch has at most 2**``precision`` small counters, and only a few bytes
    for an item with few listeners, whose count is exact or nearly so.
    """
    return interactions.groupBy("item_id").agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", precision)).alias("listeners"))


def first_name_per_item(names: DataFrame) -> DataFrame:
    """The name on each item's lowest-numbered name line."""
    return names.groupBy("item_id").agg(F.min_by("name", "line_no").alias("name"))


def top_items(popularity: DataFrame, names: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` items with most plays (ties to the smaller id), ranked 1..k,
    with the name of the item's first name line (NULL when it has none)."""
    best = popularity.orderBy(F.desc("total_plays"), F.asc("item_id")).limit(k)
    top = popularity.sparkSession.createDataFrame(best.collect(), best.schema)  # k rows, used twice
    named = top.join(first_name_per_item(names).join(top.select("item_id"), "item_id", "left_semi"), "item_id", "left")
    ranked = named.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("total_plays"), F.asc("item_id"))).cast("int")
    )
    return ranked.select("rank", "item_id", "total_plays", "name")
