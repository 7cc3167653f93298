"""Roles of conversation turns, recovered where they are missing, and their rendering.

A conversation is read as a hidden Markov model: the roles are hidden; seen are
each turn's speaker marker (its role field, or a name before a colon at the start
of its text) and features of its lines (length, a question at the end, the first
turn). Transition and feature probabilities come from all turns with a marker.
Viterbi finds the likeliest roles of the whole conversation, so turns without a
marker are placed by what surrounds them, and a lone wrong marker can be outvoted.

A raw transcript, several speakers in one text without a role, is first cut at
the lines that name a speaker.

Conversations of any length are decoded whole. Long ones are cut into stretches:
each gives the best score from every role before it to every role at its end,
these small tables are combined in order, and then every stretch is decoded
between the roles now known on both sides. Only markers and features take part;
texts are joined to their roles at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.tables import new_run_dir, read_table, write_table

ROLES = ["system", "user", "assistant"]

#: Names that mark a speaker, by role.
NAMES = {
    "system": ["system", "developer", "instruction"],
    "user": ["user", "human", "customer", "question", "q", "prompter"],
    "assistant": ["assistant", "ai", "bot", "agent", "answer", "a", "model", "gpt"],
}
SPEAKER = r"\s*(?:#+\s*|<\|)?(" + "|".join(n for names in NAMES.values() for n in names) + r")\s*(?:\|>|:)\s*"
MARKER = r"(?i)^" + SPEAKER
NEXT_SPEAKER = r"(?i)\r?\n(?=" + SPEAKER + ")"

#: Turns that one task decodes together, as a few bytes each.
STRETCH = 65_536

#: How often a marker names the true role.
TRUST = 0.98

#: Row of the transition table for the first turn, which follows no role.
START = 3


def _role_of(name: Column) -> Column:
    known = F.lower(F.trim(name))
    return F.coalesce(*[F.when(known.isin(names), F.lit(i)) for i, names in enumerate(NAMES.values())])


def _seen(turns: DataFrame) -> DataFrame:
    """The turns with their ``marker``, ``feature`` and ``body`` (the text without
    its marker), one row per speaker; ``line`` names a row."""
    text = F.coalesce(F.col("text"), F.lit(""))
    spoken = F.when(F.col("role").isNull(), F.split(text, NEXT_SPEAKER, -1)).otherwise(F.array(text))
    one = turns.select("conv_id", "turn", "role", F.posexplode(spoken).alias("part", "text"))
    body = F.when(F.col("role").isNull(), F.regexp_replace("text", MARKER, "")).otherwise(F.col("text"))
    marker = F.coalesce(_role_of(F.col("role")), _role_of(F.regexp_extract("text", MARKER, 1)), F.lit(-1))
    size = F.least(F.floor(F.log2(F.length("text") + 1)), F.lit(15))
    opens = (F.col("turn") == 0) & (F.col("part") == 0)
    feature = size * 4 + F.when(F.rtrim("text").endswith("?"), 2).otherwise(0) + F.when(opens, 1).otherwise(0)
    return one.select(
        "conv_id", "turn", "part", marker.cast("int").alias("marker"), feature.cast("int").alias("feature"), body.alias("body"),
        F.monotonically_increasing_id().alias("line"),
    )


def _with(rows: DataFrame, other: DataFrame, number: str) -> DataFrame:
    """``rows`` with the columns of ``other`` for the same conversation (null too) and ``number``."""
    other = other.withColumnsRenamed({"conv_id": "_conv", number: "_number"})
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col(number) == F.col("_number"))
    return rows.join(other, same, "left").drop("_conv", "_number")


def _placed(seen: DataFrame, path: str, stretch: int) -> DataFrame:
    """Each row's ``place`` in its conversation, its ``stretch`` and the ``size`` of the conversation.

    All rows are sorted over many tasks. A conversation's pieces, at most one per
    task, are counted and added up, so no task sorts a whole long conversation.
    """
    # Repeated turns differ by their line alone, which lets them go to several tasks.
    key = ["conv_id", "turn", "part", "marker", "feature", "body_hash", "line"]
    ordered = seen.withColumn("body_hash", F.xxhash64("body")).select(key).repartitionByRange(*key).sortWithinPartitions(*key)
    ordered = ordered.select("conv_id", "marker", "feature", "line", F.monotonically_increasing_id().alias("at"), F.spark_partition_id().alias("piece"))
    ordered = write_table(ordered, path)
    pieces = ordered.groupBy("conv_id", "piece").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    whole = Window.partitionBy("conv_id")
    before = F.sum("n").over(whole.orderBy("piece")) - F.col("n") - F.col("first")
    pieces = pieces.select("conv_id", "piece", before.alias("shift"), F.sum("n").over(whole).alias("size"))
    placed = _with(ordered, pieces, "piece").select("conv_id", "line", "marker", "feature", "size", (F.col("at") + F.col("shift")).alias("place"))
    return placed.withColumn("stretch", F.floor(F.col("place") / stretch))


def _fit(placed: DataFrame, stretch: int) -> tuple[np.ndarray, np.ndarray]:
    """Log probabilities: role after role (row ``START``: at the start), and feature by role."""
    rows = placed.select("conv_id", "stretch", "place", "marker", "feature", F.lit(False).alias("again"))
    # The last turn of a stretch is seen again before the first of the next.
    last = rows.where(F.col("place") % stretch == stretch - 1).withColumn("stretch", F.col("stretch") + 1).withColumn("again", F.lit(True))
    before = F.lag("marker").over(Window.partitionBy("conv_id", "stretch").orderBy("place"))
    steps = rows.unionByName(last).withColumn("before", F.coalesce(before, F.lit(START))).where("NOT again AND marker >= 0")
    follow, shown = np.ones((4, 3)), np.ones((3, 64))
    for r in steps.groupBy("before", "marker", "feature").count().collect():  # at most 5 x 3 x 64 rows
        shown[r.marker, r.feature] += r["count"]
        if r.before >= 0:
            follow[r.before, r.marker] += r["count"]
    return np.log(follow / follow.sum(1, keepdims=True)), np.log(shown / shown.sum(1, keepdims=True))


def viterbi(follow: np.ndarray, shown: np.ndarray, enter: int = START, leave: int | None = None) -> list[int]:
    """The likeliest roles after role ``enter``, given each turn's log probability
    by role; with ``leave``, the likeliest that end in that role."""
    best, back = follow[enter] + shown[0], []
    for row in shown[1:]:
        step = best[:, None] + follow[:3]
        back.append(step.argmax(0))
        best = step.max(0) + row
    path = [int(best.argmax()) if leave is None else leave]
    for b in reversed(back):
        path.append(int(b[path[-1]]))
    return path[::-1]


def passage(follow: np.ndarray, shown: np.ndarray) -> np.ndarray:
    """The best score of a stretch from each role before it (or the start) to each at its end."""
    best = follow + shown[0]
    for row in shown[1:]:
        best = (best[:, :, None] + follow[:3]).max(1) + row
    return best


def borders(passages: list[np.ndarray]) -> tuple[list[int], list[int]]:
    """The role before and the role at the end of each stretch on the likeliest path of all."""
    best = [passages[0][START]]
    for p in passages[1:]:
        best.append((best[-1][:, None] + p[:3]).max(0))
    leave = [int(best[-1].argmax())]
    for score, p in zip(best[-2::-1], passages[:0:-1]):
        leave.append(int((score + p[:3, leave[-1]]).argmax()))
    leave.reverse()
    return [START, *leave[:-1]], leave


def _stretches(batches: Iterator[pa.RecordBatch], stretch: int) -> Iterator[tuple[pa.Table, list[int]]]:
    """Rows of whole stretches, and where each of these begins and ends."""
    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        starts = np.flatnonzero(held["place"].to_numpy() % stretch == 0)
        if len(starts) > 1:  # the last one may go on in the next batch
            yield held.slice(0, starts[-1]), starts.tolist()
            held = held.slice(starts[-1])
    if held is not None and len(held):
        yield held, [*np.flatnonzero(held["place"].to_numpy() % stretch == 0).tolist(), len(held)]


def recover_roles(turns: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """``conv_id``, ``turn``, ``part``, ``role`` and ``rendered`` of every turn.

    ``turns`` has ``conv_id``, ``turn``, ``role`` (null or unknown where
    missing) and ``text``. ``rendered`` is the turn as ``<|role|>``, its text
    and ``<|end|>``, each on a line. A text without a role that names several
    speakers at line starts gives a row for each, numbered by ``part`` from 0.
    A null text is empty, turns without a number come first, repeated turns stay,
    and turns without a conversation are one. Other columns are not read; an
    empty table gives no rows. ``stretch`` sets the memory of a task, and at most
    which of several equally likely paths is taken.
    """
    run = new_run_dir(turns.sparkSession, "transcripts")
    seen = write_table(_seen(turns), f"{run}/seen")
    placed = write_table(_placed(seen, f"{run}/ordered", stretch), f"{run}/placed")
    follow, shown = _fit(placed, stretch)
    marked = np.log(np.full((3, 3), (1 - TRUST) / 2) + np.eye(3) * (TRUST - (1 - TRUST) / 2))

    def odds(marker: np.ndarray, feature: np.ndarray) -> np.ndarray:
        return shown[:, feature].T + np.where(marker[:, None] >= 0, marked[np.maximum(marker, 0)], 0)

    def passage_of(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        scores = passage(follow, odds(rows["marker"].to_numpy(), rows["feature"].to_numpy()))
        return rows[["conv_id", "stretch"]].head(1).assign(scores=[scores.ravel()])

    def borders_of(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("stretch")
        enter, leave = borders([s.reshape(4, 3) for s in rows["scores"]])
        return rows[["conv_id", "stretch"]].assign(enter=enter, leave=leave)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in _stretches(batches, stretch):
            scores = odds(table["marker"].to_numpy(), table["feature"].to_numpy())
            enter, leave = table["enter"].to_numpy(), table["leave"].to_numpy()
            roles = [ROLES[r] for a, b in zip(cuts, cuts[1:]) for r in viterbi(follow, scores[a:b], enter[a], None if leave[a] < 0 else int(leave[a]))]
            yield pa.record_batch([table["line"].combine_chunks(), pa.array(roles, pa.string())], names=["line", "role"])

    conv = placed.schema["conv_id"].dataType.simpleString()
    long = placed.where(F.col("size") > stretch).select("conv_id", "stretch", "place", "marker", "feature")
    # One row per stretch: a conversation of a billion turns has 15,259.
    passages = long.groupBy("conv_id", "stretch").applyInPandas(passage_of, f"conv_id {conv}, stretch long, scores array<double>")
    known = write_table(passages.groupBy("conv_id").applyInPandas(borders_of, f"conv_id {conv}, stretch long, enter int, leave int"), f"{run}/borders")
    between = _with(placed, known, "stretch").fillna({"enter": START, "leave": -1})
    ordered = between.repartition("conv_id", "stretch").sortWithinPartitions("conv_id", "stretch", "place")
    roles = ordered.mapInArrow(decode, "line long, role string")
    return seen.join(roles, "line").select(
        "conv_id", "turn", "part", "role", F.format_string("<|%s|>\n%s\n<|end|>", "role", "body").alias("rendered")
    )


def rendered_conversations(spark: SparkSession, base_dir: str) -> DataFrame:
    """All conversations, every turn with a role and rendered."""
    return recover_roles(read_table(spark, base_dir, "conversations"))
