"""Compared record pairs from raw CSV lines.

Each input row is one line of a pair file: ``id_1,id_2,s0,...,s8,flag``. Files
start with a header line and may repeat it anywhere, so a header is any line
containing a marker text. Every other line must parse; a malformed line fails
the job instead of being skipped, so bad deliveries are noticed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import malformed_line, nan_to_null

SCORE_COLUMNS = [f"s{i}" for i in range(9)]
"""The nine comparison scores: first name, second first name, last name,
second last name, sex, birth day, birth month, birth year, postcode."""

HEADER_MARKER = "id_1"

_NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_SCORE = rf"(?:{_NUMBER}|\?|NaN)?"
LINE_PATTERN = rf"^[0-9]+,[0-9]+(?:,{_SCORE}){{9}},(?i:true|false)\z"
"""A valid pair line: two unsigned integer ids, nine scores (a number, ``?``,
``NaN`` or nothing) and a true/false flag in any case."""
_MISSING = ["?", "", "NaN"]


def drop_header_lines(lines: DataFrame, marker: str = HEADER_MARKER, value_col: str = "value") -> DataFrame:
    """Rows of ``lines`` whose value does not contain ``marker`` anywhere."""
    return lines.filter(~F.col(value_col).contains(marker))


def valid_line(value: F.Column) -> F.Column:
    """True when a line has the pair layout and both ids fit 64 bits.

    It reads the raw line only, so when Spark pushes the check below the
    parsing projection it still costs one regular-expression match per line.
    Ids of up to 18 digits always fit; only longer ones are range-checked.
    """
    first, second = F.split_part(value, F.lit(","), F.lit(1)), F.split_part(value, F.lit(","), F.lit(2))
    long_id = value.rlike(r"^(?:[0-9]{19}|[0-9]+,[0-9]{19})")
    fits = first.try_cast("bigint").isNotNull() & second.try_cast("bigint").isNotNull()
    return F.coalesce(value.rlike(LINE_PATTERN) & F.when(long_id, fits).otherwise(F.lit(True)), F.lit(False))


def parse_pairs(lines: DataFrame, marker: str = HEADER_MARKER) -> DataFrame:
    """Typed pairs from raw lines ``(path, line_no, value)``.

    Header lines are dropped. The rest are split on commas into exactly 12
    fields: two non-negative 64-bit ids, nine scores where ``?``, an empty field
    or ``NaN`` mean missing (NULL), and a ``true``/``false`` flag in any case.
    Any other line raises an error when the job runs. Validation is a filter,
    so it runs on every line even when later steps select few columns; each
    line is split once, in the projection after it.
    """
    body = drop_header_lines(lines, marker)
    return _typed(body.filter(F.when(valid_line(F.col("value")), F.lit(True)).otherwise(malformed_line("pair", "path", "line_no"))))


def line_fault(value: F.Column) -> F.Column:
    """What is wrong with a pair line, or NULL when it parses.

    The first that applies of ``fields`` (not exactly 12 between commas), ``id``
    (not digits only, or beyond 64 bits), ``score`` (neither a number nor a
    missing mark) and ``flag`` (neither true nor false). White space belongs to
    its field; a NULL line has a ``fields`` fault.
    """
    fields = F.split(value, ",", -1)

    def is_id(i: int) -> F.Column:
        return F.get(fields, i).rlike(r"^[0-9]+\z") & F.get(fields, i).try_cast("bigint").isNotNull()

    fault = (
        F.when(value.isNull() | (F.size(fields) != len(SCORE_COLUMNS) + 3), "fields")
        .when(~(is_id(0) & is_id(1)), "id")
        .when(~F.forall(F.slice(fields, 3, len(SCORE_COLUMNS)), lambda s: s.rlike(rf"^{_SCORE}\z")), "score")
        .when(~F.get(fields, len(SCORE_COLUMNS) + 2).rlike(r"^(?i:true|false)\z"), "flag")
    )
    return F.when(~valid_line(value), F.coalesce(fault, F.lit("fields")))


def sort_out_pairs(lines: DataFrame, marker: str = HEADER_MARKER) -> tuple[DataFrame, DataFrame]:
    """Typed pairs, as ``parse_pairs`` gives them, and the malformed lines
    ``(path, line_no, value, fault)`` that would have made it fail."""
    body = drop_header_lines(lines, marker).select("path", "line_no", "value", line_fault(F.col("value")).alias("fault"))
    # A line without text holds no marker either, but is no header.
    empty = lines.where("value IS NULL").select("path", "line_no", "value", F.lit("fields").alias("fault"))
    return _typed(body.where("fault IS NULL")), body.where("fault IS NOT NULL").unionByName(empty)


def _typed(lines: DataFrame) -> DataFrame:
    """Valid pair lines, each split once into its typed fields."""
    split = lines.select("path", "line_no", F.split(F.col("value"), ",", -1).alias("fields"))
    fields = F.col("fields")
    scores = [
        nan_to_null(F.when(~F.get(fields, i + 2).isin(_MISSING), F.get(fields, i + 2).cast("double"))).alias(name)
        for i, name in enumerate(SCORE_COLUMNS)
    ]
    return split.select(
        "path",
        "line_no",
        F.get(fields, 0).cast("bigint").alias("id_1"),
        F.get(fields, 1).cast("bigint").alias("id_2"),
        *scores,
        (F.lower(F.get(fields, 11)) == "true").alias("matched"),
    )
