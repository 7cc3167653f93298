"""Listening data: item names, item aliases and user play counts.

Names and aliases arrive as raw text lines (``id<TAB>name`` and
``alias<TAB>canonical``); play counts arrive as typed rows whose item may be
an alias id. The readers keep the rules of the original files: a name line
without a tab or with a bad id is skipped, while a bad alias or play row fails
the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import malformed_line, strip_control

_INTEGER = r"^[+-]?[0-9]+\z"


def _integer(text: F.Column) -> F.Column:
    """``text`` as a bigint when it is an optional sign and digits that fit 64 bits, else NULL."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_item_names(lines: DataFrame) -> DataFrame:
    """``(line_no, item_id, name)`` from raw ``id<TAB>name`` lines.

    The line is cut at its first tab; a line with no tab, or whose id part is
    not an optional sign and digits fitting 64 bits (no padding), is dropped.
    The name is the rest of the line without leading and trailing characters
    at or below U+0020; inner tabs stay and an empty name is kept. An id on
    two lines gives two rows.
    """
    tab = F.instr(F.col("value"), "\t")
    cut = lines.select(
        "line_no",
        F.when(tab > 0, F.substring(F.col("value"), F.lit(1), tab - 1)).alias("id_text"),
        F.when(tab > 0, F.expr("substring(value, instr(value, '\t') + 1)")).alias("rest"),
    )
    return cut.select("line_no", _integer(F.col("id_text")).alias("item_id"), strip_control(F.col("rest")).alias("name")).filter(
        F.col("item_id").isNotNull()
    )


def parse_aliases(lines: DataFrame) -> DataFrame:
    """``(alias_id, item_id)``, one row per distinct alias id.

    Each line is split on tabs into the alias and its target. A line with an
    empty alias is skipped; a non-integer alias or target, or a missing
    target, fails the job. An alias on several lines keeps its largest
    target, so line order never matters. Chains are not followed.
    """
    fields = lines.select("line_no", "value", F.split(F.col("value"), "\t", -1).alias("f"))
    alias_text, target_text = F.get(F.col("f"), 0), F.get(F.col("f"), 1)
    kept = fields.filter(alias_text != "")
    checked = kept.filter(
        F.when(_integer(alias_text).isNotNull() & _integer(target_text).isNotNull(), F.lit(True)).otherwise(
            malformed_line("alias", "line_no")
        )
    )
    typed = checked.select(_integer(alias_text).alias("alias_id"), _integer(target_text).alias("item_id"))
    return typed.groupBy("alias_id").agg(F.max("item_id").alias("item_id"))


def checked_plays(plays: DataFrame) -> DataFrame:
    """``user_plays`` rows, failing the job on a NULL user, item or count."""
    ok = F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & F.col("plays").isNotNull()
    return plays.select("user_id", "item_id", "plays").filter(
        F.when(ok, F.lit(True)).otherwise(F.raise_error(F.lit("play row with a missing field")))
    )


def canonical_interactions(plays: DataFrame, aliases: DataFrame) -> DataFrame:
    """``(user_id, raw_item_id, item_id, plays)``: one row per play row.

    ``item_id`` is the alias target when the delivered id is an alias, else
    the delivered id: exactly one hop. Rows that become equal are not merged.
    The alias table is one row per alias, so the left join never multiplies
    rows; Spark broadcasts it when its measured size allows and otherwise
    shuffles both sides on the item id.
    """
    a = aliases.select(F.col("alias_id").alias("raw_item_id"), F.col("item_id").alias("target"))
    p = checked_plays(plays).withColumnRenamed("item_id", "raw_item_id")
    joined = p.join(a, "raw_item_id", "left")
    return joined.select(
        "user_id", "raw_item_id", F.coalesce(F.col("target"), F.col("raw_item_id")).alias("item_id"), "plays"
    )
