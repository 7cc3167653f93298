"""Secrets in every version of every text, each version scanned once.

Texts are content-addressed: a *blob* is a distinct text, named by its SHA-256
digest. A ledger records which blobs were scanned under which version of the
rules. A run scans only blobs new to the ledger, or all again under new rules,
and joins findings back to every document that holds the blob. Copies and
versions seen before cost no scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.spans import SPAN, count_of, matches, written
from tessera.tables import new_run_dir, read_table

RULES_VERSION = "1"
BASE = ["assign", "access", "hex"]
KINDS = [*BASE, "private_key", "url_password"]

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)"""
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"[0-9a-f]{24,}+"
PRIVATE_KEY = r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+"
URL_PASSWORD = r"[a-z][a-z0-9+]{1,20}://[^\s:/@]{1,100}:[^\s:/@]{1,200}@"


def find_secrets(text: Column) -> Column:
    """Spans of all kinds: a named value of six characters or more, an access
    key id, a long hexadecimal number, a private key block, and a password in
    an address."""
    named = F.filter(matches(text, "assign", ASSIGN, 2), lambda s: F.length(s["part"]) >= 6)
    return F.concat(
        named, matches(text, "access", ACCESS), matches(text, "hex", HEX), matches(text, "private_key", PRIVATE_KEY), matches(text, "url_password", URL_PASSWORD)
    )


def _ledger(spark: SparkSession, path: str) -> DataFrame:
    schema = f"blob string, rules string, spans {SPAN}"
    empty = spark.createDataFrame([], schema)
    empty.write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def scan(docs: DataFrame, ledger: str, rules: str = RULES_VERSION) -> DataFrame:
    """``doc_id``, ``blob`` and ``spans`` of every document.

    ``ledger`` is a folder that grows by the blobs scanned in this run; give
    the same folder again to scan only what is new. A null text is empty. Rows
    are kept as they are, also repeated ones or those with a null doc_id; other
    columns are not read. One run at a time may add to a ledger.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("blob", F.sha2("text", 256))
    known = _ledger(spark, ledger).where(F.col("rules") == rules)
    # One document stands for each new blob. Copies drop out while still in
    # their own task, so a text that a third of all documents share moves once
    # per task.
    new = texts.select("blob", "text").join(known.select("blob"), "blob", "left_anti").groupBy("blob").agg(F.first("text").alias("text"))
    new.select("blob", F.lit(rules).alias("rules"), find_secrets(F.col("text")).alias("spans")).write.mode("append").parquet(ledger)
    found = _ledger(spark, ledger).where((F.col("rules") == rules) & (F.size("spans") > 0)).select("blob", "spans").dropDuplicates(["blob"])
    return texts.select("doc_id", "blob").join(found, "blob", "left").withColumn("spans", F.coalesce("spans", F.array().cast(SPAN)))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in all documents, starting from an empty ledger."""
    found = scan(read_table(spark, base_dir, "documents"), f"{new_run_dir(spark, 'secrets')}/ledger")
    base = F.filter("spans", lambda s: s["kind"].isin(BASE))
    return found.select(
        "doc_id",
        *[count_of(F.col("spans"), k).alias(f"n_{k}") for k in BASE],
        F.sha2(written(base, KINDS), 256).alias("base_sha256"),
        written(F.col("spans"), KINDS).alias("spans"),
    )
