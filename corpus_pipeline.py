"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is what the stage
before it kept and ``sf_dir`` the folder of all tables. All but the last return
rows with the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import byte_bpe, exact_dedup, mixing, ngram_join, toxicity
from tessera.tables import new_run_dir, read_table, write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted from ``labels``, doesn't reject."""
    return toxicity.keep_clean(docs, toxicity.fit(docs, read_table(spark, sf_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one of largest id, of all with the same text."""
    return _only(docs, exact_dedup.deduplicate(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one of smallest id, of each group of near copies.

    Documents are told apart by id and text, as an id may be null or repeat.
    """
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"))
    found = ngram_join.near_duplicates(docs.select(name.alias("doc_id"), "text")).where("doc_id <=> component_id")
    return docs.join(found.select(F.col("doc_id").alias("_chosen")), name.eqNullSafe(F.col("_chosen")), "left_semi")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sources mixed to their target weights; a document may repeat."""
    return mixing.mixed_documents(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS)
    decoded = byte_bpe.encode_documents(docs, ranks, with_bytes=True)
    return decoded.select("doc_id", "n_tokens", "ids", F.col("bytes").cast("string").alias("text"))


def _only(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    ids = chosen.select(F.col("doc_id").alias("_chosen"))
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["_chosen"]), "left_semi")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("byte-level BPE", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written before the next stage reads it."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{i}")
    return docs
