"""Scoring compared record pairs and judging score cutoffs as match rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.graph import connected_components

DEFAULT_SCORE_COLUMNS = ("s2", "s5", "s6", "s7", "s8")
"""Last name, birth day, birth month, birth year and postcode."""

DEFAULT_CUTOFFS = (4.0, 2.0)


def match_score(cols: Sequence[str] = DEFAULT_SCORE_COLUMNS) -> F.Column:
    """Sum of the chosen score columns, a missing score counting as 0."""
    total = F.lit(0.0)
    for c in cols:
        total = total + F.coalesce(F.col(c), F.lit(0.0))
    return total


def match_scores(pairs: DataFrame, cols: Sequence[str] = DEFAULT_SCORE_COLUMNS) -> DataFrame:
    """One row per pair with its ids, flag and ``score``."""
    return pairs.select("path", "line_no", "id_1", "id_2", "matched", match_score(cols).alias("score"))


def threshold_counts(scored: DataFrame, cutoffs: Sequence[float] = DEFAULT_CUTOFFS) -> DataFrame:
    """Per (cutoff, matched): pairs whose score reaches the cutoff (inclusive).

    One pass: each cutoff is a conditional count inside a single grouped
    aggregation, so rows are never multiplied by the number of cutoffs.
    A (cutoff, matched) with no passing pair has no row.
    """
    counts = [
        F.struct(F.lit(float(c)).alias("cutoff"), F.count_if(F.col("score") >= F.lit(float(c))).alias("pairs"))
        for c in cutoffs
    ]
    grouped = scored.groupBy("matched").agg(F.array(*counts).alias("c"))
    return grouped.select("matched", F.inline("c")).filter(F.col("pairs") > 0).select("cutoff", "matched", "pairs")


def entities(scored: DataFrame, cutoff: float = 4.0) -> DataFrame:
    """``record_id``, ``entity_id`` and ``records`` for every record in a pair.

    Pairs whose score reaches ``cutoff`` link their records; records joined by
    links, directly or through others, are one entity, named by its smallest
    record id and holding ``records`` records. A record without links is its
    own entity.
    """
    linked = connected_components(scored.where(F.col("score") >= cutoff), "id_1", "id_2")
    records = scored.select(F.explode(F.array("id_1", "id_2")).alias("record_id")).distinct()
    placed = records.join(linked, F.col("record_id") == F.col("node"), "left")
    placed = placed.select("record_id", F.coalesce("component", "record_id").alias("entity_id"))
    return placed.join(placed.groupBy("entity_id").agg(F.count("*").alias("records")), "entity_id").select("record_id", "entity_id", "records")


def cutoff_grid(low: float = 0.0, high: float = 5.0, step: float = 0.5) -> list[float]:
    n = int(round((high - low) / step))
    return [low + i * step for i in range(n + 1)]


def cutoff_precision_recall(scored: DataFrame, cutoffs: Sequence[float] | None = None) -> DataFrame:
    """Each cutoff as a match rule: pairs flagged, true matches among them,
    precision (NULL when nothing is flagged) and recall (NULL when there is
    no match at all). One aggregation over the scored pairs."""
    cutoffs = cutoff_grid() if cutoffs is None else list(cutoffs)
    score, matched = F.col("score"), F.col("matched")
    per_cutoff = [
        F.struct(
            F.lit(float(c)).alias("cutoff"),
            F.count_if(score >= F.lit(float(c))).alias("flagged"),
            F.count_if((score >= F.lit(float(c))) & matched).alias("true_pos"),
        )
        for c in cutoffs
    ]
    wide = scored.agg(F.array(*per_cutoff).alias("c"), F.count_if(matched).alias("positives"))
    rows = wide.select(F.inline("c"), "positives")
    return rows.select(
        "cutoff",
        "flagged",
        "true_pos",
        F.when(F.col("flagged") > 0, F.col("true_pos") / F.col("flagged")).alias("precision"),
        F.when(F.col("positives") > 0, F.col("true_pos") / F.col("positives")).alias("recall"),
    )


def score_histogram(scored: DataFrame, width: float = 0.5) -> DataFrame:
    """Pairs per (matched, score bin): ``bin_low`` is the bin's lower edge,
    bins are ``width`` wide and closed below. One grouped aggregation."""
    low = (F.floor(F.col("score") / F.lit(width)) * F.lit(width)).alias("bin_low")
    return scored.groupBy("matched", low).agg(F.count(F.lit(1)).alias("pairs"))
