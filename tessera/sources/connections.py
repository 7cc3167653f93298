"""Network connection records as (label, unscaled numeric features).

A record has a duration ``f0``, three text fields (protocol, service, state
flag), 37 further numbers ``f4..f40`` and a traffic label with a trailing dot.
The text fields are dropped; the label is kept verbatim.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import all_finite

FEATURES = ["f0"] + [f"f{i}" for i in range(4, 41)]


def checked(rows: DataFrame) -> DataFrame:
    """``rows`` with the 38 numbers as doubles; a missing or non-finite one fails the job."""
    kept = rows.filter(F.when(all_finite(FEATURES), F.lit(True)).otherwise(F.raise_error(F.lit("connection record with a missing or non-finite feature"))))
    return kept.withColumns({c: F.col(c).cast("double") for c in FEATURES})


def labeled_mixed(rows: DataFrame) -> DataFrame:
    """``(label, features)`` with the 38 numbers (see ``checked``) in column order."""
    return checked(rows).select("label", F.array(*FEATURES).alias("features"))
