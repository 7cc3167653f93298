"""Readers for the raw text files behind the tables.

``read_lines`` gives ``(path, line_no, value)`` rows, the shape every line
parser here takes, from a file, a folder or a glob on any Hadoop file
system. Large files are read in several pieces at once. Line numbers need each
file read whole (one task per file), which suits files of delivery size; ask for
them with ``line_numbers=True``. The typed readers below parse those lines with
the same rules as the table jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import malformed_line
from tessera.sources import cover as cover_src
from tessera.sources import pairs as pair_src
from tessera.sources import plays as play_src
from tessera.sources.citations import END_TAG, START_TAG
from tessera.sources.connections import FEATURES as CONNECTION_FEATURES
from tessera.tables import new_run_dir, write_table


def read_lines(spark: SparkSession, path: str, line_numbers: bool = False) -> DataFrame:
    """``(path, line_no, value)``: one row per line, without its line end.

    A final line end does not make an extra empty line; an empty file has no
    lines. Without line numbers, ``line_no`` is NULL, a lone carriage return
    ends a line too, and folders named ``column=value`` add their columns.
    """
    if not line_numbers:
        df = spark.read.text(path)
        folders = [c for c in df.columns if c not in ("path", "line_no", "value")]
        return df.select(F.col("_metadata.file_path").alias("path"), F.lit(None).cast("bigint").alias("line_no"), "value", *folders)
    whole = spark.read.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("path"), "value")
    body = F.regexp_replace(F.col("value"), r"\r?\n\z", "")
    parts = F.when(F.col("value") == "", F.array().cast("array<string>")).otherwise(F.split(body, r"\r?\n", -1))
    lines = whole.select("path", F.posexplode(parts).alias("pos", "value"))
    return lines.select("path", (F.col("pos") + 1).cast("bigint").alias("line_no"), "value")


def read_xml_files(spark: SparkSession, path: str) -> DataFrame:
    """``(path, content)``: each XML file whole, for ``read_xml_records``."""
    return spark.read.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content"))


def read_xml_record_files(spark: SparkSession, path: str, start_tag: str = START_TAG, end_tag: str = END_TAG) -> DataFrame:
    """``(path, xml)``: records cut as by ``read_xml_records``, large files in several pieces at once.

    Spark reads a file up to each end tag, wherever it cuts the file, so a record may be
    longer than a piece. The records are written to the shared folder first, as only
    the whole file tells whether its last record ends; a start tag without an end tag
    fails the job. Folders named ``column=value`` add their columns.
    """
    chunks = spark.read.text(path, lineSep=end_tag)
    folders = [c for c in chunks.columns if c not in ("path", "value")]
    begin = F.locate(start_tag, F.col("value"))
    cut = chunks.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_size").alias("size"),
        F.struct(F.col("_metadata.file_block_start").alias("piece"), F.monotonically_increasing_id().alias("row")).alias("place"),
        F.octet_length("value").cast("bigint").alias("bytes"),
        F.when(begin > 0, F.concat(F.substr("value", begin), F.lit(end_tag))).alias("xml"),
        *folders,
    )
    written = write_table(cut, f"{new_run_dir(spark, 'xml-records')}/chunks")
    files = written.groupBy("path").agg(
        F.max_by(F.col("xml").isNotNull(), "place").alias("begun"),
        (F.sum("bytes") + F.count("*") * len(end_tag.encode()) > F.max("size")).alias("open"),
    )
    truncated = files.where("begun AND open").select("path").first()
    if truncated:
        raise ValueError(f"truncated record in {truncated.path}")
    return written.where("xml IS NOT NULL").select("path", "xml", *folders)


def read_pair_files(spark: SparkSession, path: str, line_numbers: bool = False) -> DataFrame:
    """Typed pairs from comma-separated pair files (see ``parse_pairs``)."""
    return pair_src.parse_pairs(read_lines(spark, path, line_numbers))


def read_item_name_files(spark: SparkSession, path: str, line_numbers: bool = False) -> DataFrame:
    """Item names from ``id<TAB>name`` files (see ``parse_item_names``)."""
    return play_src.parse_item_names(read_lines(spark, path, line_numbers).select("line_no", "value"))


def read_alias_files(spark: SparkSession, path: str) -> DataFrame:
    """Aliases from ``alias<TAB>canonical`` files (see ``parse_aliases``)."""
    return play_src.parse_aliases(read_lines(spark, path).select("line_no", "value"))


def parse_interactions(lines: DataFrame) -> DataFrame:
    """``(user_id, item_id, plays)`` from lines of exactly three
    space-separated integers that fit 64 bits; any other line fails the job.

    The check is one pattern on the raw line (a 19-digit field is also
    range-checked), so the line is split once, after the check.
    """
    value = F.col("value")
    shape = value.rlike(r"^[+-]?[0-9]{1,19} [+-]?[0-9]{1,19} [+-]?[0-9]{1,19}\z")
    parts = [F.split_part(value, F.lit(" "), F.lit(i)) for i in (1, 2, 3)]
    fits = parts[0].try_cast("bigint").isNotNull() & parts[1].try_cast("bigint").isNotNull() & parts[2].try_cast("bigint").isNotNull()
    ok = F.coalesce(shape & F.when(value.rlike("[0-9]{19}"), fits).otherwise(F.lit(True)), F.lit(False))
    checked = lines.filter(
        F.when(ok, F.lit(True)).otherwise(
            malformed_line("play", "path", "line_no")
        )
    )
    fields = checked.select(F.split(F.col("value"), " ", -1).alias("f"))
    return fields.select(*[F.get(F.col("f"), i).cast("bigint").alias(n) for i, n in enumerate(["user_id", "item_id", "plays"])])


def read_interaction_files(spark: SparkSession, path: str) -> DataFrame:
    """Play counts from space-separated ``user item count`` files."""
    return parse_interactions(read_lines(spark, path))


_NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def _numbers(lines: DataFrame, names: list[str], texts: set[int], what: str) -> DataFrame:
    """Comma-separated lines with exactly ``len(names)`` fields; fields whose
    index is in ``texts`` are kept as strings, the others must be decimal
    numbers. Checked with one pattern per line, then split once."""
    field = [r"[^,]*" if i in texts else _NUMBER for i in range(len(names))]
    pattern = "^" + ",".join(field) + r"\z"
    checked = lines.filter(
        F.when(F.coalesce(F.col("value").rlike(pattern), F.lit(False)), F.lit(True)).otherwise(
            malformed_line(what, "path", "line_no")
        )
    )
    fields = checked.select("value", F.split(F.col("value"), ",", -1).alias("f"))
    cols = [
        F.get(F.col("f"), i).alias(n) if i in texts else F.get(F.col("f"), i).cast("double").alias(n)
        for i, n in enumerate(names)
    ]
    return fields.select("value", *cols)


def read_cover_files(spark: SparkSession, path: str) -> DataFrame:
    """Cover rows from 55-field CSV files (54 features, then the class).

    Files carry no row id, so ``row_id`` is a 64-bit hash of the line: stable
    across runs, file names and partitionings, and the key used to split rows,
    so that copies of a row fall into the same part. Then use ``labeled_numeric`` or ``collapse_one_hot``.
    """
    names = cover_src.RAW_FEATURES + ["cover_type"]
    parsed = _numbers(read_lines(spark, path), names, set(), "cover")
    return parsed.select(F.xxhash64("value").alias("row_id"), *names)


def read_connection_files(spark: SparkSession, path: str) -> DataFrame:
    """Connection records from 42-field CSV files: a number, three text
    fields, 37 numbers and the label (see ``labeled_mixed``)."""
    names = ["f0", "c1", "c2", "c3"] + CONNECTION_FEATURES[1:] + ["label"]
    texts = {1, 2, 3, len(names) - 1}
    return _numbers(read_lines(spark, path), names, texts, "connection").drop("value")
