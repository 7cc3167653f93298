"""Personal data in texts, and the words that give it away.

Addresses, card and phone numbers are found by their form. A word can disclose
them too: where a rare surname or project name mostly occurs together with one e-mail
address, removing the address alone protects nobody. How strongly a word reveals
an entity is estimated from all texts: the share of the texts with the word that
also have the entity, and the bits of information it gives about it. Words
beyond both thresholds are generalised wherever they stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.spans import SPAN, count_of, matches, written
from tessera.tables import new_run_dir, read_table, write_table

BASE = ["email", "ip", "card", "phone"]
KINDS = [*BASE, "term"]

# A match can only begin where its run of characters does, or where the last
# match ended. Saying so keeps long runs without a match cheap.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Every second digit from the right counts double, less 9 if over 9."""
    value = lambda c: F.ascii(c) - 48
    each = F.transform(
        F.split(F.reverse(digits), ""), lambda c, i: F.when(i % 2 == 0, value(c)).otherwise(value(c) * 2 - F.when(value(c) > 4, 9).otherwise(0))
    )
    return F.aggregate(each, F.lit(0), lambda s, x: s + x) % 10 == 0


def find_personal_data(text: Column) -> Column:
    """Spans of e-mail and IP addresses, card numbers and phone numbers."""
    size = lambda s: F.length(_digits(s["found"]))
    return F.concat(
        matches(text, "email", EMAIL),
        F.filter(matches(text, "ip", IP), lambda s: s["found"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
        F.filter(matches(text, "card", CARD), lambda s: F.when(size(s).between(14, 19), _passes_luhn(_digits(s["found"]))).otherwise(False)),
        F.filter(matches(text, "phone", PHONE), lambda s: size(s).between(10, 15)),
    )


def _counted(found: DataFrame, chosen: DataFrame, least_docs: int, most_docs: float) -> DataFrame:
    """``term`` (a word's hash), ``entity`` and ``n``: texts with the word and the entity,
    or, where ``entity`` is null, with the word at all. ``chosen`` has the ``line`` of one copy of each text.

    Entities in too few texts, or in so many that no word can tell much about
    them, are left out before any word is counted with them. Words are by far the most
    to move, so they are moved once, to the entities of their texts.
    """
    named = found.where(F.size("spans") > 0).select("line", "spans").join(chosen, "line", "left_semi")
    mentions = named.select("line", F.explode(F.array_distinct(F.transform("spans", lambda s: F.xxhash64(F.lower(s["found"]))))).alias("entity"))
    protected = mentions.groupBy("entity").agg(F.count("*").alias("n")).where(F.col("n").between(least_docs, most_docs)).select("entity")
    by_text = mentions.join(protected, "entity").groupBy("line").agg(F.collect_list("entity").alias("entities"))
    none = F.array(F.lit(None).cast("bigint"))
    terms = F.array_distinct(F.transform("words", lambda w: F.xxhash64(F.lower(w))))
    texts = found.select("line", terms.alias("terms")).join(chosen.join(by_text, "line", "left"), "line")
    together = texts.select(
        F.explode("terms").alias("term"), F.concat(none, F.coalesce("entities", F.array().cast("array<bigint>"))).alias("entities")
    )
    return together.select("term", F.explode("entities").alias("entity")).groupBy("term", "entity").agg(F.count("*").alias("n")).where(F.col("n") >= least_docs)


def personal_data(docs: DataFrame, least_docs: int = 3, share: float = 0.5, bits: float = 3.0) -> DataFrame:
    """``doc_id``, ``row`` and ``spans`` of every document.

    A word is a ``term`` span wherever it stands, also in documents without the
    entity, if at least ``least_docs`` different texts have it together with one
    entity, these are at least ``share`` of all texts with the word, and it tells
    ``bits`` bits about the entity. Copies of a text count once. Words inside an
    entity belong to it. ``row`` names a document by its id and text. A null text
    is empty; rows are kept as they are, repeated or with a null doc_id; other
    columns are not read.
    """
    run = new_run_dir(docs.sparkSession, "pii")
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_hash"))
    words = F.filter(F.array_distinct(F.split(F.regexp_replace("text", EMAIL, " "), r"\P{L}+")), lambda w: F.length(w) >= 3)
    found = texts.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "text_hash", find_personal_data(F.col("text")).alias("spans"), words.alias("words"))
    found = write_table(found.withColumn("line", F.monotonically_increasing_id()), f"{run}/found")

    # Counting goes by one of the copies of a text and by hashes of its words, to move little.
    chosen = write_table(found.groupBy("text_hash").agg(F.min("line").alias("line")).select("line"), f"{run}/chosen")
    total = max(1, chosen.count())
    counted = write_table(_counted(found, chosen, least_docs, total / 2**bits), f"{run}/counted")
    with_term = counted.where("entity IS NULL").select("term", F.col("n").alias("with_term"))
    pairs = counted.where("entity IS NOT NULL").withColumnRenamed("n", "both")
    with_entity = found.select("text_hash", F.explode("spans.found").alias("found")).select("text_hash", F.xxhash64(F.lower("found")).alias("entity"))
    with_entity = with_entity.distinct().groupBy("entity").agg(F.count("*").alias("with_entity"))
    told = pairs.join(with_term, "term").where(F.col("both") >= share * F.col("with_term")).join(with_entity, "entity")
    surprise = F.log2(F.col("both") * F.lit(float(total)) / (F.col("with_entity") * F.col("with_term")))
    telling = write_table(told.where(surprise >= bits).select("term").distinct(), f"{run}/telling")

    # Only texts with such words are searched for their places.
    said = found.select("text_hash", F.explode("words").alias("word")).join(telling, F.xxhash64(F.lower("word")) == F.col("term"), "left_semi")
    said = write_table(said.groupBy("text_hash").agg(F.collect_set("word").alias("said")), f"{run}/said")
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join("said", "|"), F.lit(r")(?!\p{L})"))
    placed = texts.join(said, "text_hash").select("text_hash", matches(F.col("text"), "term", pattern).alias("terms"))
    placed = write_table(placed.dropDuplicates(["text_hash"]), f"{run}/terms")
    outside = F.filter("terms", lambda t: ~F.exists("spans", lambda s: (s["start"] <= t["start"]) & (t["stop"] <= s["stop"])))
    return found.join(placed, "text_hash", "left").select("doc_id", "row", F.concat("spans", F.coalesce(outside, F.array().cast(SPAN))).alias("spans"))


def sanitised(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; of spans that
    overlap, the one that starts first."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind"))))
    part = lambda a, b: F.substring(text, (a + 1).cast("int"), (b - a).cast("int"))
    done = F.aggregate(
        ordered,
        F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out")),
        lambda s, x: F.when(x["start"] < s["at"], s).otherwise(
            F.struct(x["stop"].alias("at"), F.concat(s["out"], part(s["at"], x["start"]), F.lit("["), F.upper(x["kind"]), F.lit("]")).alias("out"))
        ),
    )
    return F.concat(done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text)))


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in all documents, with the words that disclose it."""
    base = F.filter("spans", lambda s: s["kind"].isin(BASE))
    return personal_data(read_table(spark, base_dir, "documents")).select(
        "doc_id",
        *[count_of(F.col("spans"), k).alias(f"n_{k}") for k in BASE],
        F.sha2(written(base, KINDS), 256).alias("base_sha256"),
        written(F.col("spans"), KINDS).alias("spans"),
    )
