"""Major topics of citation records and counts over them.

A record's major topics are the texts of its ``DescriptorName`` elements (at
any depth) whose ``MajorTopicYN`` attribute is exactly ``Y``, in document
order. An element's text is all its character content: children's text and
CDATA included, entities decoded, whitespace and case kept.

Most records hold only plain-text headings; Spark's ``xpath`` reads those
inside the JVM. ``xpath`` returns one item per text node, so a heading with
inline markup, a CDATA section or no text at all would be split or lost;
those few records, recognised by one XPath test, go through an
Arrow-batched ElementTree function instead. Both paths fail on malformed XML.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tessera.operators.graph import connected_components
from tessera.tables import new_run_dir, write_table

ELEMENT = "DescriptorName"
_NOT_PLAIN = f"boolean(//{ELEMENT}[@MajorTopicYN='Y'][* or count(node()) != 1])"
_XPATH = f"//{ELEMENT}[@MajorTopicYN='Y']/text()"


def topics_of(record: ET.Element) -> list[str]:
    """Major topics of a parsed record."""
    return ["".join(el.itertext()) for el in record.iter(ELEMENT) if el.get("MajorTopicYN") == "Y"]


def _topics_batch(xml: pd.Series) -> pd.Series:
    return xml.map(lambda x: None if x is None else topics_of(ET.fromstring(x)))


def needs_full_parse(xml: F.Column) -> F.Column:
    """True when a major heading is not plain text (markup, CDATA, empty)."""
    return F.xpath_boolean(xml, F.lit(_NOT_PLAIN)) | (F.instr(xml, "<![CDATA[") > 0)


def major_topics(records: DataFrame, xml_col: str = "xml") -> DataFrame:
    """Replaces ``xml`` by ``topics``, the record's ordered major-topic list
    (empty when it has none)."""
    xml = F.col(xml_col)
    marked = records.withColumn("_full_parse", needs_full_parse(xml))
    slow = F.col("_full_parse")
    full = pandas_udf(_topics_batch, "array<string>")(F.when(slow, xml))
    fast = F.coalesce(F.expr(f'xpath({xml_col}, "{_XPATH}")'), F.array().cast("array<string>"))
    return marked.withColumn("topics", F.when(slow, full).otherwise(fast)).drop(xml_col, "_full_parse")


def topic_mentions(topics: DataFrame) -> DataFrame:
    """One row per (record, topic occurrence)."""
    return topics.select("path", "record_no", F.explode("topics").alias("topic"))


def major_topic_counts(topics: DataFrame) -> DataFrame:
    """Per distinct topic: ``records`` holding it and total ``mentions``, most
    records first. Counts are combined per record before the shuffle by
    topic, and partially per task, so a very common topic stays cheap."""
    per_record = topic_mentions(topics).groupBy("path", "record_no", "topic").agg(F.count(F.lit(1)).alias("m"))
    return (
        per_record.groupBy("topic")
        .agg(F.count(F.lit(1)).alias("records"), F.sum("m").alias("mentions"))
        .orderBy(F.desc("records"), F.asc("topic"))
    )


def topic_network(topics: DataFrame, min_records: int = 2, min_chi_squared: float = 19.5) -> DataFrame:
    """``(topic_a, topic_b, records, chi_squared, component)``: topics that occur together more often than by chance.

    ``topics`` has one list per record; repeats within a list count once, and lists may
    be empty. Two topics are linked if at least ``min_records`` records hold both, more
    than by chance, and the chi-squared statistic of their two-by-two table is over
    ``min_chi_squared`` (19.5: about 1 in 100,000 by chance). ``component`` names
    the group of topics that links connect by its first topic.

    Pairs are made within a record, so the work grows with the records and with the
    square of a record's topics, never with that of all topics.
    """
    run = new_run_dir(topics.sparkSession, "topic-network")
    each = write_table(topics.select(F.array_sort(F.array_distinct(F.coalesce("topics", F.array()))).alias("t")), f"{run}/topics")
    total = each.count()
    held = each.select(F.explode("t").alias("topic")).groupBy("topic").agg(F.count("*").cast("double").alias("held"))
    rest = F.transform("t", lambda a, i: F.struct(a.alias("topic_a"), F.slice("t", i + 2, F.size("t")).alias("after")))
    pairs = each.select(F.explode(rest).alias("p")).select("p.topic_a", F.explode("p.after").alias("topic_b"))
    together = pairs.groupBy("topic_a", "topic_b").agg(F.count("*").alias("records")).where(F.col("records") >= min_records)
    a, b = (held.select(F.col("topic").alias(f"topic_{x}"), F.col("held").alias(x)) for x in "ab")
    more = F.col("records") * F.lit(float(total)) - F.col("a") * F.col("b")
    chance = F.col("a") * F.col("b") * (total - F.col("a")) * (total - F.col("b"))
    counted = together.join(a, "topic_a").join(b, "topic_b").where((more > 0) & (chance > 0))
    counted = counted.withColumn("chi_squared", total * more * more / chance).where(F.col("chi_squared") > min_chi_squared)
    links = write_table(counted.select("topic_a", "topic_b", "records", "chi_squared"), f"{run}/links")
    groups = connected_components(links, "topic_a", "topic_b").withColumnRenamed("node", "topic_a")
    return links.join(groups, "topic_a").select("topic_a", "topic_b", "records", "chi_squared", "component")


def topic_trend(topics: DataFrame) -> DataFrame:
    """``records`` per distinct topic and ``year`` of its record."""
    each = topics.select("year", F.explode(F.array_distinct("topics")).alias("topic"))
    return each.groupBy("topic", "year").agg(F.count(F.lit(1)).alias("records"))


def approx_distinct_topics(topics: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated number of distinct topic texts (HyperLogLog++, fixed memory)."""
    return topic_mentions(topics).agg(F.approx_count_distinct("topic", rsd).alias("topics"))
