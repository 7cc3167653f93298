"""Forest-cover observations as labelled examples.

A row holds ten measurements (``n0..n9``), a 4-wide one-hot wilderness group
(``w0..w3``), a 40-wide one-hot soil group (``soil0..soil39``) and the cover
class 1..7. Labels become 0-based. The one-hot groups can be kept as 54 raw
features or collapsed to their hot position, giving 12 features of which two
are categories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import all_finite, first_hot_position

NUMERIC = [f"n{i}" for i in range(10)]
WILDERNESS = [f"w{i}" for i in range(4)]
SOIL = [f"soil{i}" for i in range(40)]
RAW_FEATURES = NUMERIC + WILDERNESS + SOIL
COLLAPSED_FEATURES = NUMERIC + ["wilderness", "soil"]
CATEGORY_ARITIES = {"wilderness": 4, "soil": 40}
NUM_CLASSES = 7


def checked_rows(rows: DataFrame) -> DataFrame:
    """Rows with every feature present and finite and the class in 1..7;
    any other row fails the job."""
    ok = F.col("cover_type").isin([float(c) for c in range(1, NUM_CLASSES + 1)]) & all_finite(RAW_FEATURES)
    return rows.filter(
        F.when(ok, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("bad cover row "), F.col("row_id").cast("string")))
        )
    )


def checked_labels(rows: DataFrame, keep: tuple[str, ...] = ("row_id",)) -> DataFrame:
    """``(keep..., label)`` reading only the class column: label = class - 1,
    failing the job on a class outside 1..7. For jobs that need no features."""
    ok = F.col("cover_type").isin([float(c) for c in range(1, NUM_CLASSES + 1)])
    checked = rows.filter(
        F.when(ok, F.lit(True)).otherwise(F.raise_error(F.concat(F.lit("bad cover class in row "), F.col("row_id").cast("string"))))
    )
    return checked.select(*keep, label())


def label() -> F.Column:
    return (F.col("cover_type") - 1).alias("label")


def labeled_numeric(rows: DataFrame) -> DataFrame:
    """``(row_id, label, features)``: the 54 values in file order, label 0..6."""
    return checked_rows(rows).select(
        "row_id", label(), F.array(*[F.col(c).cast("double") for c in RAW_FEATURES]).alias("features")
    )


def collapse_one_hot(rows: DataFrame) -> DataFrame:
    """The 12-feature form: wilderness and soil become the 0-based position of
    their first hot column (-1 when none is hot); other columns are copied."""
    return checked_rows(rows).select(
        "row_id",
        *NUMERIC,
        first_hot_position(WILDERNESS).alias("wilderness"),
        first_hot_position(SOIL).alias("soil"),
        label(),
    )


def has_categories() -> F.Column:
    """True when both collapsed categories have a hot position."""
    return (F.col("wilderness") >= 0) & (F.col("soil") >= 0)
