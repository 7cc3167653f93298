"""Citation topic jobs over a table folder holding ``citation_files``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import revisions
from tessera.operators import topics as ops
from tessera.sources.citations import read_xml_records as cut_records
from tessera.tables import new_run_dir, read_table, write_table


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return cut_records(read_table(spark, base_dir, "citation_files").select("path", "content"))


def read_xml_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per citation record cut from the files."""
    return _records(spark, base_dir)


def extract_major_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered major-topic list per record."""
    return ops.major_topics(_records(spark, base_dir))


def citation_topics_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cut records, extract topics and write the topic table to
    ``out_dir/topics``, replacing an earlier run's table there (a fresh run
    folder when ``out_dir`` is not given)."""
    out_dir = out_dir or new_run_dir(spark, "citation_topics_job")
    return write_table(ops.major_topics(_records(spark, base_dir)), f"{out_dir}/topics", mode="overwrite")


def major_topic_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records and mentions per major topic, most frequent first."""
    return ops.major_topic_counts(ops.major_topics(_records(spark, base_dir)))


def approx_distinct_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct major topics."""
    return ops.approx_distinct_topics(ops.major_topics(_records(spark, base_dir)))


def topic_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per major topic and creation year, to see which topics grow."""
    records = _records(spark, base_dir)
    year = F.trim(F.xpath_string("xml", F.lit("/*/DateCreated/Year"))).try_cast("int")
    return ops.topic_trend(ops.major_topics(records.withColumn("year", year)))


def topic_network(spark: SparkSession, base_dir: str) -> DataFrame:
    """Major topics that occur together more often than by chance, with the groups they form."""
    return ops.topic_network(ops.major_topics(_records(spark, base_dir)))


def current_citations(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the delivered files, with revisions and withdrawals, into one row per citation.

    Writes the citations to ``out_dir/current`` and the records that can't be read,
    with their path, to ``out_dir/set_aside`` (in a fresh run folder when not given).
    """
    out_dir = out_dir or new_run_dir(spark, "current_citations")
    files = read_table(spark, base_dir, "citation_deliveries").select("path", "content")
    changes = write_table(revisions.read_changes(files), f"{out_dir}/changes")
    write_table(revisions.set_aside(changes), f"{out_dir}/set_aside")
    return write_table(revisions.current(revisions.last_changes(changes)), f"{out_dir}/current")


READ_XML_RECORDS_SQL = """
WITH f AS (SELECT path, string_split(content, '</MedlineCitation>') AS chunks FROM citation_files),
b AS (SELECT path, chunks[1:len(chunks) - 1] AS body FROM f),
c AS (SELECT path, unnest(body) AS chunk, generate_subscripts(body, 1) AS i FROM b),
r AS (SELECT path, i, substr(chunk, strpos(chunk, '<MedlineCitation ')) || '</MedlineCitation>' AS xml
      FROM c WHERE strpos(chunk, '<MedlineCitation ') > 0)
SELECT path, CAST(row_number() OVER (PARTITION BY path ORDER BY i) AS INTEGER) AS record_no, xml FROM r"""
