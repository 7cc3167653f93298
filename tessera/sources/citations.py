"""Citation records cut from XML update files.

Each input row is one whole file (``path``, ``content``). A record runs from
an occurrence of the start tag ``<MedlineCitation`` followed by a space to the
next ``</MedlineCitation>``. A bare ``<MedlineCitation>`` without attributes
does not start a record, and the ``<MedlineCitationSet>`` wrapper is not one.
A start tag with no end tag after it means a truncated file and fails the job.

Cutting uses only Spark's string and array functions on each file row, so
files are cut in parallel with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START_TAG = "<MedlineCitation "
END_TAG = "</MedlineCitation>"


def read_xml_records(files: DataFrame, start_tag: str = START_TAG, end_tag: str = END_TAG) -> DataFrame:
    """``(path, record_no, xml)``: one row per record, numbered from 1 within
    its file, with the record text unchanged."""
    tail = F.substring_index(F.col("content"), end_tag, -1)
    checked = files.filter(
        F.when(F.instr(tail, start_tag) == 0, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("truncated citation record in "), F.col("path")))
        )
    )
    checked = checked.select("path", F.split(F.col("content"), f"\\Q{end_tag}\\E", -1).alias("chunks"))
    body = F.slice(F.col("chunks"), 1, F.size(F.col("chunks")) - 1)
    records = F.filter(
        F.transform(
            body,
            lambda c: F.when(
                F.locate(start_tag, c) > 0, F.concat(F.substr(c, F.locate(start_tag, c)), F.lit(end_tag))
            ),
        ),
        lambda x: x.isNotNull(),
    )
    exploded = checked.select("path", F.posexplode(records).alias("pos", "xml"))
    return exploded.select("path", (F.col("pos") + 1).cast("int").alias("record_no"), "xml")
