"""Places of pattern matches in texts, by Spark's own functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<kind:string,start:bigint,stop:bigint,found:string,part:string>>"


def matches(text: Column, kind: str, pattern: str | Column, group: int = 0) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` in ``text``, in order.

    Each has its ``kind``, ``start`` and ``stop`` in code points (the end not
    included), the text ``found`` and the text of a ``group`` as ``part``.
    Splitting at the pattern gives the texts between matches, whose lengths
    place the matches. A text without a match isn't split.
    """
    pattern = F.lit(pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    part = F.regexp_extract_all(text, pattern, F.lit(group))
    between = F.transform(F.split(text, pattern, -1), lambda t: F.length(t).cast("bigint"))
    zipped = F.arrays_zip(found.alias("found"), part.alias("part"), F.slice(between, F.lit(1), F.size(found)).alias("gap"))
    placed = F.aggregate(
        zipped,
        F.struct(F.lit(0).cast("bigint").alias("at"), F.lit(None).cast(SPAN).alias("out")),
        lambda s, m: F.struct(
            (s["at"] + m["gap"] + F.length(m["found"])).alias("at"),
            F.concat(
                F.coalesce(s["out"], F.array().cast(SPAN)),
                F.array(
                    F.struct(
                        F.lit(kind).alias("kind"),
                        (s["at"] + m["gap"]).alias("start"),
                        (s["at"] + m["gap"] + F.length(m["found"])).alias("stop"),
                        m["found"].alias("found"),
                        m["part"].alias("part"),
                    )
                ),
            ).alias("out"),
        ),
    )["out"]
    return F.when(F.regexp_like(text, pattern), placed).otherwise(F.array().cast(SPAN))


def written(spans: Column, kinds: list[str]) -> Column:
    """``kind:start:end`` of all spans, comma-joined, by start and then kind as listed."""
    order = F.array(*[F.lit(k) for k in kinds])
    keyed = F.transform(spans, lambda s: F.struct(s["start"], F.array_position(order, s["kind"]), s["stop"], s["kind"].alias("kind")))
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")
