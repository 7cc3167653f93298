"""Citations kept current through revisions and withdrawals.

Delivered files are a log of changes. A change is a citation record, which replaces
an earlier one of its ``PMID``, or a withdrawal, a ``PMID`` listed in a
``DeleteCitation`` element outside the records. Changes take effect in order of the
file's path, then of the place in the file, whenever the file arrives. So the last
change of every citation, withdrawals included, is all that later files need to
be merged with, and files may come in any order and in any batches.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tessera.operators.topics import topics_of
from tessera.sources.citations import END_TAG, START_TAG

WITHDRAWALS = r"(?s)<DeleteCitation[\s>].*?</DeleteCitation>"
PMID = r"<PMID(?:\s[^>]*)?>\s*([0-9]+)\s*</PMID>"

CHANGES = "pmid bigint, path string, place bigint, topics array<string>"
SET_ASIDE = "path string, place bigint, fault string, xml string"


def _read(xml: str | None) -> tuple[int | None, list[str] | None, str | None]:
    """PMID, major topics and fault of a record."""
    if xml is None:
        return None, None, None
    try:
        root = ET.fromstring(xml)
    except ET.ParseError as err:
        return None, None, f"not well-formed: {err}"
    number = (root.findtext("PMID") or "").strip()
    if not (number.isascii() and number.isdigit() and int(number) < 2**63):
        return None, None, "no PMID"
    return int(number), topics_of(root), None


def _read_records(xml: pd.Series) -> pd.DataFrame:
    read = [_read(x) for x in xml]
    return pd.DataFrame({
        "pmid": pd.array([r[0] for r in read], dtype="Int64"),
        "topics": pd.Series([r[1] for r in read], dtype=object),
        "fault": pd.Series([r[2] for r in read], dtype=object),
    })


def read_changes(files: DataFrame) -> DataFrame:
    """``(path, place, pmid, topics, fault, xml)``: every change in ``files`` of ``(path, content)``.

    ``topics`` is null for a withdrawal. A record that is not well-formed, has no
    end tag or no number in its own ``PMID`` element has a ``fault`` and its text in
    ``xml``, and changes nothing. A file without content has no changes.
    """
    chunks = F.split("content", f"\\Q{END_TAG}\\E", -1)
    chunk = files.select("path", F.size(chunks).alias("n"), F.posexplode(chunks).alias("i", "chunk"))
    begin = F.locate(START_TAG, F.col("chunk"))
    outside = F.when(begin > 0, F.substr("chunk", F.lit(1), begin - 1)).otherwise(F.col("chunk"))
    ended = F.col("i") < F.col("n") - 1
    record = F.when(begin > 0, F.concat(F.substr("chunk", begin), F.when(ended, END_TAG).otherwise("")))
    withdrawn = F.regexp_extract_all(F.array_join(F.regexp_extract_all(outside, F.lit(WITHDRAWALS), F.lit(0)), ""), F.lit(PMID), F.lit(1))
    changes = F.concat(
        F.transform(withdrawn, lambda p: F.struct(F.lit(0).alias("late"), p.alias("withdrawn"), F.lit(None).cast("string").alias("xml"))),
        F.when(record.isNotNull(), F.array(F.struct(F.lit(1).alias("late"), F.lit(None).cast("string").alias("withdrawn"), record.alias("xml")))).otherwise(F.array()),
    )
    each = chunk.select("path", "i", ended.alias("ended"), F.explode(changes).alias("c"))
    each = each.select("path", (2 * F.col("i") + F.col("c.late")).cast("bigint").alias("place"), "ended", "c.withdrawn", "c.xml")
    read_records = pandas_udf(_read_records, "pmid bigint, topics array<string>, fault string")
    read = each.withColumn("r", read_records(F.when(F.col("ended"), F.col("xml"))))
    fault = F.when(F.col("xml").isNotNull() & ~F.col("ended"), "no end tag").otherwise(F.col("r.fault"))
    pmid = F.coalesce(F.col("r.pmid"), F.col("withdrawn").try_cast("bigint"))
    return read.select("path", "place", pmid.alias("pmid"), F.col("r.topics").alias("topics"), fault.alias("fault"), F.when(fault.isNotNull(), F.col("xml")).alias("xml"))


def last_changes(changes: DataFrame) -> DataFrame:
    """The last change of each citation, withdrawals included (columns of ``CHANGES``)."""
    last = F.max_by(F.struct("path", "place", "topics"), F.struct("path", "place"))
    return changes.where("pmid IS NOT NULL").groupBy("pmid").agg(last.alias("c")).select("pmid", "c.*")


def current(last: DataFrame) -> DataFrame:
    """``(pmid, path, topics)`` of the citations that remain."""
    return last.where("topics IS NOT NULL").select("pmid", "path", "topics")


def set_aside(changes: DataFrame) -> DataFrame:
    return changes.where("fault IS NOT NULL").select("path", "place", "fault", "xml")
