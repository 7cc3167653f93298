"""Profiles of numeric columns: counts, moments, missing values, quantiles.

Each profile is one aggregation over the input, however many columns it
covers; the wide one-row result is reshaped into one row per column with
``inline``. Missing means NULL (readers turn NaN into NULL).
"""

from __future__ import annotations

import math

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def value_counts(df: DataFrame, col: str, count_col: str = "count") -> DataFrame:
    """Rows per value of ``col``, largest count first, ties by value."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(count_col)).orderBy(F.desc(count_col), F.asc(col))


def _stats_struct(c: str) -> F.Column:
    v = F.col(c)
    return F.struct(
        F.lit(c).alias("feature"),
        F.count(v).alias("n"),
        F.count_if(v.isNull()).alias("missing"),
        F.avg(v).alias("mean"),
        F.stddev_pop(v).alias("stddev"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )


_STAT_COLUMNS = ["feature", "n", "missing", "mean", "stddev", "min", "max"]


def column_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: present count ``n``, ``missing`` count, mean, population
    standard deviation, min and max of the present values.

    With no present value, the statistics are NULL.
    """
    wide = df.agg(F.array(*[_stats_struct(c) for c in cols]).alias("stats"))
    return wide.select(F.inline("stats")).select(*_STAT_COLUMNS)


def column_stats_by(df: DataFrame, cols: Sequence[str], by: str) -> DataFrame:
    """``column_stats`` for each value of ``by``, in one grouped aggregation.

    Results never depend on partitioning: an empty partition or a group absent
    from a partition contributes nothing.
    """
    wide = df.groupBy(by).agg(F.array(*[_stats_struct(c) for c in cols]).alias("stats"))
    return wide.select(by, F.inline("stats")).select(by, *_STAT_COLUMNS)


def class_contrast(df: DataFrame, cols: Sequence[str], flag: str) -> DataFrame:
    """Per column: total missing count and mean over rows with ``flag`` true
    minus mean over rows with ``flag`` false (NULL when either side has no
    present value)."""
    structs = [
        F.struct(
            F.lit(c).alias("feature"),
            F.count_if(F.col(c).isNull()).alias("missing"),
            (F.avg(F.when(F.col(flag), F.col(c))) - F.avg(F.when(~F.col(flag), F.col(c)))).alias("mean_diff"),
        )
        for c in cols
    ]
    return df.agg(F.array(*structs).alias("s")).select(F.inline("s"))


def approx_quantiles(
    df: DataFrame, cols: Sequence[str], probabilities: Sequence[float] = (0.25, 0.5, 0.75), accuracy: int = 1000
) -> DataFrame:
    """Approximate quantiles of each column's present values.

    Uses Spark's mergeable quantile summaries, so memory per column is bounded
    by ``accuracy`` whatever the row count; each returned value is an actual
    value whose rank is within ``n / accuracy`` of the requested rank.
    Output columns are ``feature`` and ``q<percent>`` per probability.
    """
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    names = [f"q{round(p * 100):02d}" for p in probabilities]
    structs = []
    for c in cols:
        q = F.percentile_approx(F.col(c), probs, accuracy)
        structs.append(F.struct(F.lit(c).alias("feature"), *[F.get(q, i).alias(n) for i, n in enumerate(names)]))
    return df.agg(F.array(*structs).alias("s")).select(F.inline("s"))


def moments_by(df: DataFrame, cols: Sequence[str], by: str, extra: Sequence[F.Column] = ()) -> DataFrame:
    """Per (``by`` value, column): ``rows``, ``n``, ``missing``, ``mean``,
    ``m2`` (sum of squared deviations), ``min`` and ``max`` in one
    aggregation, plus any ``extra`` named aggregates per ``by`` value. The
    moments merge exactly across groups (see ``stats_from_moments``), so
    several profiles can share one scan."""
    structs = [
        F.struct(
            F.lit(c).alias("feature"),
            F.count(F.col(c)).alias("n"),
            F.count_if(F.col(c).isNull()).alias("missing"),
            F.avg(F.col(c)).alias("mean"),
            (F.var_pop(F.col(c)) * F.count(F.col(c))).alias("m2"),
            F.min(F.col(c)).alias("min"),
            F.max(F.col(c)).alias("max"),
        )
        for c in cols
    ]
    grouped = df.groupBy(by).agg(F.count(F.lit(1)).alias("rows"), *extra, F.array(*structs).alias("s"))
    return grouped.select(by, "rows", *[c for c in grouped.columns if c not in (by, "rows", "s")], F.inline("s"))


def stats_from_moments(moments: DataFrame, by: str | None = None) -> DataFrame:
    """``column_stats`` rows from ``moments_by`` rows: per group when ``by`` is
    given, else merged over all groups (pooled mean and sum of squares)."""
    keys = [by, "feature"] if by else ["feature"]
    if by:
        merged = moments
    else:
        pooled = moments.groupBy("feature").agg(
            F.sum("n").alias("n_all"),
            (F.sum(F.col("mean") * F.col("n")) / F.sum("n")).alias("mean_all"),
        )
        joined = moments.join(pooled, "feature")
        merged = joined.groupBy("feature").agg(
            F.first("n_all").alias("n"),
            F.sum("missing").alias("missing"),
            F.first("mean_all").alias("mean"),
            F.sum(
                F.coalesce(F.col("m2"), F.lit(0.0))
                + F.col("n") * F.pow(F.coalesce(F.col("mean") - F.col("mean_all"), F.lit(0.0)), 2)
            ).alias("m2"),
            F.min("min").alias("min"),
            F.max("max").alias("max"),
        )
    return merged.select(
        *keys,
        F.col("n").cast("bigint").alias("n"),
        F.col("missing").cast("bigint").alias("missing"),
        F.when(F.col("n") > 0, F.col("mean")).alias("mean"),
        F.when(F.col("n") > 0, F.sqrt(F.greatest(F.col("m2"), F.lit(0.0)) / F.col("n"))).alias("stddev"),
        "min",
        "max",
    )


def contrast_from_moments(moments: DataFrame, flag: str) -> DataFrame:
    """``class_contrast`` rows from ``moments_by(df, cols, flag)`` rows."""
    return moments.groupBy("feature").agg(
        F.sum("missing").cast("bigint").alias("missing"),
        (F.max(F.when(F.col(flag), F.col("mean"))) - F.max(F.when(~F.col(flag), F.col("mean")))).alias("mean_diff"),
    )


def frequent_values(df: DataFrame, col: str, min_share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Values of ``col`` with at least ``min_share`` of the rows, and estimated ``rows``.

    One sketch of at most ``tracked`` counters per task, whatever the number of
    distinct values. No estimate is under the true count.
    """
    most = math.ceil(1 / min_share)
    found = df.where(F.col(col).isNotNull()).agg(F.expr(f"approx_top_k(`{col}`, {most}, {max(tracked, most)})").alias("top"), F.count(F.lit(1)).alias("n"))
    return found.select("n", F.explode("top").alias("t")).where(F.col("t.count") >= min_share * F.col("n")).select(F.col("t.item").alias(col), F.col("t.count").alias("rows"))
