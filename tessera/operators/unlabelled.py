"""Matching pairs found without labels, by a mixture of two groups.

Within a group, each score agrees with its own probability, independently of the
others. So all that counts of a pair is its pattern: which scores agree, disagree or
are missing. Spark counts the patterns in one pass; the probabilities are then learned
from the counts by expectation-maximisation, whose work depends on the number of
patterns only.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EDGE = 1e-12  # keeps logarithms finite


@dataclass(frozen=True)
class Mixture:
    share: float  # of matches among all pairs
    matches: np.ndarray  # probability of each score to agree in a match
    others: np.ndarray

    def probability(self, patterns: np.ndarray) -> np.ndarray:
        """Chance of a match for rows of 1 (agrees), 0 (disagrees) or NaN (missing)."""
        return np.exp(_joint(patterns, self)[0] - np.logaddexp(*_joint(patterns, self)))


def _joint(patterns: np.ndarray, m: Mixture) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of each pattern together with either group."""
    out = []
    for share, agree in ((m.share, m.matches), (1 - m.share, m.others)):
        agree = np.clip(agree, _EDGE, 1 - _EDGE)
        each = np.where(patterns == 1, np.log(agree), np.where(patterns == 0, np.log1p(-agree), 0))
        out.append(np.log(max(share, _EDGE)) + each.sum(1))
    return out[0], out[1]


def _climb(patterns: np.ndarray, counts: np.ndarray, chance: np.ndarray, rounds: int) -> tuple[float, Mixture]:
    """The mixture of highest likelihood that can be reached from first chances of a match."""
    known, agrees, before = ~np.isnan(patterns), patterns == 1, None
    for _ in range(rounds):
        rates = []
        for weight in (counts * chance, counts * (1 - chance)):
            total = weight @ known
            rates.append(np.where(total > 0, weight @ agrees / np.where(total > 0, total, 1), 0.5))
        now = Mixture(float(counts @ chance / counts.sum()), *rates)
        place = np.array([now.share, *now.matches, *now.others])
        if before is not None and np.abs(place - before).max() < 1e-13:
            break
        before, chance = place, now.probability(patterns)
    return float(counts @ np.logaddexp(*_joint(patterns, now))), now


def fit_mixture(patterns: np.ndarray, counts: np.ndarray, starts: int = 8, rounds: int = 20_000) -> Mixture:
    """The most likely mixture over counted patterns; matches are the group that agrees more.

    Several starts guard against a local maximum: one from the share of agreeing
    scores, the others from it and one score each or a random direction.
    """
    agreeing = np.nan_to_num(np.nanmean(np.where(np.isnan(patterns).all(1, keepdims=True), 0.5, patterns), axis=1), nan=0.5)
    rng, found = np.random.default_rng(0), []
    for i in range(starts):
        pull = agreeing if i == 0 else (np.nan_to_num(patterns, nan=0.5) - 0.5) @ rng.normal(0.5, 1, patterns.shape[1])
        cut = np.quantile(pull, rng.uniform(0.3, 0.9) if i else 0.7)
        found.append(_climb(patterns, counts, np.where(pull >= cut, 0.9, 0.1), 300))
    best = max(found, key=lambda f: f[0])[1]
    _, best = _climb(patterns, counts, best.probability(patterns), rounds)
    if best.matches.sum() >= best.others.sum():
        return best
    return Mixture(1 - best.share, best.others, best.matches)


def agreement(scores: Sequence[str], least: float) -> Column:
    """One character per score: 1 from ``least`` on, 0 below, - where missing."""
    return F.concat(*[F.when(F.col(s).isNull(), "-").when(F.col(s) >= least, "1").otherwise("0") for s in scores])


def match_without_labels(pairs: DataFrame, scores: Sequence[str], least: float = 0.9) -> tuple[DataFrame, DataFrame]:
    """``pairs`` with the ``probability`` that each is a match, and what was learned.

    A score agrees from ``least`` on; a null says nothing. Repeated pairs count each
    time. The second result has one row per score: ``score``, ``share`` (of matches
    among all pairs), ``agrees_in_matches`` and ``agrees_in_others``. Without pairs both are empty.

    The driver receives one count per pattern, at most 3 to the power of the number of scores.
    """
    spark, kept = pairs.sparkSession, pairs.withColumn("_pattern", agreement(scores, least))
    counted = kept.groupBy("_pattern").count().orderBy("_pattern").collect()
    learned = "score string, share double, agrees_in_matches double, agrees_in_others double"
    if not counted:
        return pairs.withColumn("probability", F.lit(None).cast("double")), spark.createDataFrame([], learned)
    patterns = np.array([[{"1": 1.0, "0": 0.0}.get(c, np.nan) for c in r[0]] for r in counted])
    model = fit_mixture(patterns, np.array([float(r[1]) for r in counted]))
    chances = spark.createDataFrame([(r[0], float(p)) for r, p in zip(counted, model.probability(patterns))], "_pattern string, probability double")
    rates = [(s, model.share, float(a), float(b)) for s, a, b in zip(scores, model.matches, model.others)]
    return kept.join(F.broadcast(chances), "_pattern").drop("_pattern"), spark.createDataFrame(rates, learned)
