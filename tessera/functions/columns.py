"""Column expressions built only from Spark built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_hash(seed: int, *keys: Column | str, digits: int = 8) -> Column:
    """A bigint in [0, 16**digits) from the seed and the key columns.

    It is the first hex digits of ``md5('<seed>:<k1>:<k2>...')``. The value
    depends only on the seed and the keys, never on partitioning or row order,
    and it can be recomputed outside Spark from the same text.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[F.col(k) if isinstance(k, str) else k for k in keys])
    return F.conv(F.substring(F.md5(text), 1, digits), 16, 10).cast("bigint")


def seeded_unit(seed: int, *keys: Column | str) -> Column:
    """A double in [0, 1) from the seed and the key columns (see ``unit_hash``)."""
    return unit_hash(seed, *keys) / F.lit(float(2**32))


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL, so that missing values have one representation."""
    return F.when(~F.isnan(c), c)


def strip_control(c: Column) -> Column:
    """Removes leading and trailing characters at or below U+0020.

    ``trim`` removes only spaces; names may also be padded with tabs and other
    control characters.
    """
    return F.regexp_replace(c, r"^[\x00-\x20]+|[\x00-\x20]+\z", "")


def all_finite(cols: list[str]) -> Column:
    """True when every column has a finite number; false or null otherwise.

    One loop over an array: a condition that spells out dozens of columns becomes a
    method too long for Java to compile, and then takes longer than all else.
    """
    return F.forall(F.array(*[F.col(c).cast("double") for c in cols]), lambda x: x - x == 0)


def first_hot_position(cols: list[str]) -> Column:
    """0-based position of the first column equal to 1.0, or -1 when none is."""
    return (F.array_position(F.array(*[F.col(c) for c in cols]), F.lit(1.0)) - 1).cast("double")


def malformed_line(what: str, *place: str) -> Column:
    """Fails the job when evaluated, naming the line by the columns ``place``, NULL ones left out, and its start."""
    where = F.concat_ws(":", *[F.col(c).cast("string") for c in place])
    start = F.coalesce(F.substring("value", 1, 200), F.lit("null"))
    return F.raise_error(F.concat(F.lit(f"malformed {what} line "), where, F.lit(": "), start))


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equal-length numeric arrays, as a double."""
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
        F.lit(0.0),
        lambda acc, v: acc + v,
    )


def euclidean(a: Column, b: Column) -> Column:
    """Euclidean distance between two equal-length numeric arrays."""
    return F.sqrt(
        F.aggregate(
            F.zip_with(a, b, lambda x, y: (x - y) * (x - y)),
            F.lit(0.0),
            lambda acc, v: acc + v,
        )
    )
