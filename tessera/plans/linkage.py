"""Record-linkage jobs over a table folder holding ``pair_lines``.

Each job takes ``(spark, base_dir)``: it reads the raw pair lines, parses them
(fail-fast) and computes one report. ``linkage_report`` runs the whole study,
writes the typed pairs table once and derives every report from that table.

The ``*_SQL`` constants state the same results in DuckDB SQL over the raw
tables; the tests compare each job with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import linkage as lk
from tessera.operators import profiling as prof
from tessera.operators.unlabelled import match_without_labels
from tessera.sources import pairs as src
from tessera.tables import new_run_dir, read_table, write_table


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "pair_lines").select("path", "line_no", "value")


def _pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return src.parse_pairs(_lines(spark, base_dir))


def drop_header_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw pair lines without the header lines."""
    return src.drop_header_lines(_lines(spark, base_dir))


def ingest_match_pairs(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the raw lines and write the typed pairs table; returns it as read back.

    A malformed line fails the write, leaving no committed output.
    """
    out_dir = out_dir or new_run_dir(spark, "ingest_match_pairs")
    return write_table(_pairs(spark, base_dir), f"{out_dir}/pairs")


def match_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs per match flag, largest count first."""
    return prof.value_counts(_pairs(spark, base_dir), "matched", "pairs")


def column_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, missing, mean, population stddev, min and max of each score."""
    return prof.column_stats(_pairs(spark, base_dir), src.SCORE_COLUMNS)


def column_stats_by_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """``column_stats`` for matches and non-matches separately."""
    return prof.column_stats_by(_pairs(spark, base_dir), src.SCORE_COLUMNS, "matched")


def class_contrast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per score: total missing and match mean minus non-match mean."""
    return prof.class_contrast(_pairs(spark, base_dir), src.SCORE_COLUMNS, "matched")


def match_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pair with its match score (s2 + s5 + s6 + s7 + s8, missing as 0)."""
    return lk.match_scores(_pairs(spark, base_dir))


def threshold_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matching and non-matching pairs reaching cutoffs 4.0 and 2.0."""
    return lk.threshold_counts(lk.match_scores(_pairs(spark, base_dir)))


def cutoff_precision_recall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagged pairs, true matches, precision and recall for cutoffs 0 to 5."""
    return lk.cutoff_precision_recall(lk.match_scores(_pairs(spark, base_dir)))


def approx_score_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles of each score, within 1% of rank."""
    return prof.approx_quantiles(_pairs(spark, base_dir), src.SCORE_COLUMNS)


def score_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Match-score distribution per match flag in bins of 0.5, for choosing a
    cutoff before judging it."""
    return lk.score_histogram(lk.match_scores(_pairs(spark, base_dir)))


def link_without_flags(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pairs that match by their scores alone, learned without match flags.

    The learned share of matches and agreement probabilities are written to ``out_dir/learned``.
    """
    out_dir = out_dir or new_run_dir(spark, "link_without_flags")
    scored, learned = match_without_labels(_pairs(spark, base_dir), src.SCORE_COLUMNS)
    write_table(learned.coalesce(1), f"{out_dir}/learned")
    return scored.where("probability >= 0.5").select("path", "line_no", "id_1", "id_2", "probability")


def resolve_entities(spark: SparkSession, base_dir: str, cutoff: float = 4.0) -> DataFrame:
    """Records joined into entities by their match scores, directly or through
    chains of other records. The lines are parsed once, into a written table."""
    scored = lk.match_scores(_pairs(spark, base_dir)).select("id_1", "id_2", "score")
    return lk.entities(write_table(scored, f"{new_run_dir(spark, 'resolve_entities')}/scored"), cutoff)


def quarantine_pair_deliveries(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest delivered pair files in spite of malformed lines.

    Writes the typed pairs to ``out_dir/pairs`` and the lines set aside to
    ``out_dir/faults``, each with its fault, so that the sender can mend them.
    Returns the lines set aside.
    """
    out_dir = out_dir or new_run_dir(spark, "quarantine_pair_deliveries")
    pairs, faults = src.sort_out_pairs(read_table(spark, base_dir, "pair_deliveries"))
    write_table(pairs, f"{out_dir}/pairs")
    return write_table(faults, f"{out_dir}/faults")


def linkage_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole linkage study.

    Parses once into a written pairs table, then makes one pass over it: a
    single aggregation per match flag gives counts, score moments and cutoff
    counts. The match counts, the score statistics overall and by flag, the
    class contrast and the cutoff counts are all derived from that small
    table and written beside the pairs. Returns the cutoff counts.
    """
    out_dir = out_dir or new_run_dir(spark, "linkage_report")
    pairs = write_table(_pairs(spark, base_dir), f"{out_dir}/pairs")
    scored = pairs.withColumn("score", lk.match_score())
    cuts = [F.count_if(F.col("score") >= F.lit(c)).alias(f"cut_{i}") for i, c in enumerate(lk.DEFAULT_CUTOFFS)]
    moments = prof.moments_by(scored, src.SCORE_COLUMNS, "matched", extra=cuts)
    summary = write_table(moments.coalesce(1), f"{out_dir}/profile")
    per_flag = summary.select("matched", "rows", *[f"cut_{i}" for i in range(len(lk.DEFAULT_CUTOFFS))]).distinct()
    write_table(
        per_flag.select("matched", F.col("rows").alias("pairs")).orderBy(F.desc("pairs"), "matched").coalesce(1),
        f"{out_dir}/match_counts",
    )
    write_table(prof.stats_from_moments(summary).coalesce(1), f"{out_dir}/column_stats")
    write_table(prof.stats_from_moments(summary, "matched").coalesce(1), f"{out_dir}/column_stats_by_class")
    write_table(prof.contrast_from_moments(summary, "matched").coalesce(1), f"{out_dir}/class_contrast")
    cutoff_rows = F.array(
        *[
            F.struct(F.lit(float(c)).alias("cutoff"), F.col(f"cut_{i}").alias("pairs"))
            for i, c in enumerate(lk.DEFAULT_CUTOFFS)
        ]
    )
    thresholds = per_flag.select("matched", F.inline(cutoff_rows)).filter(F.col("pairs") > 0)
    return write_table(thresholds.select("cutoff", "matched", "pairs").coalesce(1), f"{out_dir}/threshold_counts")


# The same results as DuckDB statements over the raw tables, for the tests.

_PAIRS_CTE = """
WITH body AS (
  SELECT path, line_no, string_split(value, ',') AS f FROM pair_lines WHERE NOT contains(value, 'id_1')
), pairs AS (
  SELECT path, line_no, CAST(f[1] AS BIGINT) AS id_1, CAST(f[2] AS BIGINT) AS id_2,
    CASE WHEN f[3] IN ('?', '', 'NaN') THEN NULL ELSE CAST(f[3] AS DOUBLE) END AS s0,
    CASE WHEN f[4] IN ('?', '', 'NaN') THEN NULL ELSE CAST(f[4] AS DOUBLE) END AS s1,
    CASE WHEN f[5] IN ('?', '', 'NaN') THEN NULL ELSE CAST(f[5] AS DOUBLE) END AS s2,
    CASE WHEN f[6] IN ('?', '', 'NaN') THEN NULL ELSE CAST(f[6] AS DOUBLE) END AS s3,
    CASE WHEN f[7] IN ('?', '', 'NaN') THEN NULL ELSE CAST(f[7] AS DOUBLE) END AS s4,
    CASE WHEN f[8] IN ('?', '', 'NaN') THEN NULL ELSE CAST(f[8] AS DOUBLE) END AS s5,
    CASE WHEN f[9] IN ('?', '', 'NaN') THEN NULL ELSE CAST(f[9] AS DOUBLE) END AS s6,
    CASE WHEN f[10] IN ('?', '', 'NaN') THEN NULL ELSE CAST(f[10] AS DOUBLE) END AS s7,
    CASE WHEN f[11] IN ('?', '', 'NaN') THEN NULL ELSE CAST(f[11] AS DOUBLE) END AS s8,
    lower(f[12]) = 'true' AS matched
  FROM body
), scored AS (
  SELECT *, coalesce(s2, 0) + coalesce(s5, 0) + coalesce(s6, 0) + coalesce(s7, 0) + coalesce(s8, 0) AS score
  FROM pairs
)
"""

_SCORES = ["s0", "s1", "s2", "s3", "s4", "s5", "s6", "s7", "s8"]

DROP_HEADER_LINES_SQL = "SELECT path, line_no, value FROM pair_lines WHERE NOT contains(value, 'id_1')"

INGEST_MATCH_PAIRS_SQL = _PAIRS_CTE + (
    "SELECT path, line_no, id_1, id_2, s0, s1, s2, s3, s4, s5, s6, s7, s8, matched FROM pairs"
)

MATCH_COUNTS_SQL = _PAIRS_CTE + (
    "SELECT matched, CAST(count(*) AS BIGINT) AS pairs FROM pairs GROUP BY matched ORDER BY pairs DESC, matched"
)

COLUMN_STATS_SQL = _PAIRS_CTE + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, CAST(count({c}) AS BIGINT) AS n, CAST(count(*) - count({c}) AS BIGINT) AS missing, "
    f"avg({c}) AS mean, stddev_pop({c}) AS stddev, min({c}) AS min, max({c}) AS max FROM pairs"
    for c in _SCORES
)

COLUMN_STATS_BY_CLASS_SQL = _PAIRS_CTE + "\nUNION ALL\n".join(
    f"SELECT matched, '{c}' AS feature, CAST(count({c}) AS BIGINT) AS n, "
    f"CAST(count(*) - count({c}) AS BIGINT) AS missing, avg({c}) AS mean, stddev_pop({c}) AS stddev, "
    f"min({c}) AS min, max({c}) AS max FROM pairs GROUP BY matched"
    for c in _SCORES
)

CLASS_CONTRAST_SQL = _PAIRS_CTE + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, CAST(count(*) - count({c}) AS BIGINT) AS missing, "
    f"avg(CASE WHEN matched THEN {c} END) - avg(CASE WHEN NOT matched THEN {c} END) AS mean_diff FROM pairs"
    for c in _SCORES
)

MATCH_SCORES_SQL = _PAIRS_CTE + "SELECT path, line_no, id_1, id_2, matched, score FROM scored"

THRESHOLD_COUNTS_SQL = _PAIRS_CTE + (
    "SELECT c.cutoff, s.matched, CAST(count(*) AS BIGINT) AS pairs "
    "FROM scored s JOIN (VALUES (4.0::DOUBLE), (2.0::DOUBLE)) c(cutoff) ON s.score >= c.cutoff "
    "GROUP BY c.cutoff, s.matched"
)

LINKAGE_REPORT_SQL = THRESHOLD_COUNTS_SQL

CUTOFF_PRECISION_RECALL_SQL = _PAIRS_CTE + (
    "SELECT c.cutoff, CAST(count_if(s.score >= c.cutoff) AS BIGINT) AS flagged, "
    "CAST(count_if(s.score >= c.cutoff AND s.matched) AS BIGINT) AS true_pos, "
    "CASE WHEN count_if(s.score >= c.cutoff) > 0 "
    "THEN count_if(s.score >= c.cutoff AND s.matched) / count_if(s.score >= c.cutoff) END AS precision, "
    "CASE WHEN count_if(s.matched) > 0 THEN count_if(s.score >= c.cutoff AND s.matched) / count_if(s.matched) END "
    "AS recall "
    "FROM scored s CROSS JOIN (SELECT i * 0.5 AS cutoff FROM range(11) t(i)) c GROUP BY c.cutoff"
)

SCORE_HISTOGRAM_SQL = _PAIRS_CTE + (
    "SELECT matched, floor(score / 0.5) * 0.5 AS bin_low, CAST(count(*) AS BIGINT) AS pairs "
    "FROM scored GROUP BY matched, bin_low"
)

QUARANTINE_PAIR_DELIVERIES_SQL = r"""
WITH body AS (
  SELECT path, line_no, value, string_split(value, ',') AS f FROM pair_deliveries WHERE NOT contains(value, 'id_1')
), judged AS (
  SELECT path, line_no, value, CASE
    WHEN len(f) <> 12 THEN 'fields'
    WHEN NOT regexp_full_match(f[1] || ',' || f[2], '[0-9]+,[0-9]+')
      OR TRY_CAST(f[1] AS BIGINT) IS NULL OR TRY_CAST(f[2] AS BIGINT) IS NULL THEN 'id'
    WHEN NOT regexp_full_match(array_to_string(f[3:11], ','),
      '((([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)|\?|NaN)?(,|$)){9}') THEN 'score'
    WHEN lower(f[12]) NOT IN ('true', 'false') THEN 'flag' END AS fault
  FROM body
)
SELECT path, line_no, value, fault FROM judged WHERE fault IS NOT NULL"""
