"""Mixing document sources to target weights by weighted fair queueing.

Each source is a queue of its documents in a shuffled order. A document's
virtual finish time is the number of its source's words up to its end, divided
by the source's target. Taking documents of all sources in the order of that
time serves every source in proportion to its target at any moment, and at the
total budget, which is time 1, every source has had exactly its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.tables import new_run_dir, read_table, write_table

#: Characters that separate words: space, and tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"

#: Documents of a source whose words are summed in one task.
RUN_ROWS = 20_000


def _positions(sources: DataFrame, path: str) -> DataFrame:
    """``sources`` with their 0-based ``position`` in code point order, null last.

    Rows are numbered within sorted ranges, then shifted by the rows of the
    ranges before, so no task has to see all sources.
    """
    ranges = sources.repartitionByRange(F.col("source").asc_nulls_last()).sortWithinPartitions(F.col("source").asc_nulls_last())
    numbered = write_table(
        ranges.withColumn("range", F.spark_partition_id()).withColumn("nth", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)), path
    )
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = numbered.groupBy("range").count().withColumn("shift", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    return numbered.join(shifts, "range").withColumn("position", F.col("shift") + F.col("nth")).drop("range", "nth", "shift")


def _targets(sources: DataFrame, repeats: int) -> DataFrame:
    """``target`` words per source: the total shared by weight, no source above
    ``repeats`` times its own size, the excess shared again by weight."""
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    share, capped = None, -1
    limit = F.col("source_size") * F.lit(float(repeats))
    while True:
        full = F.lit(False) if share is None else F.col("weight") * F.lit(share) >= limit
        row = sources.agg(
            F.sum(F.when(full, limit).otherwise(0.0)), F.sum(F.when(~full, F.col("weight")).otherwise(0)), F.count_if(full)
        ).first()
        if row[2] == capped or not row[1]:
            break
        capped, share = row[2], (total - row[0]) / row[1]
    by_weight = F.col("weight") * F.lit(float(share or 0.0))
    return sources.withColumn("target", F.least(by_weight, limit).cast("double"))


def mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), repeats: int = 3, seed: int = 42) -> DataFrame:
    """What the mix takes of every document: ``doc_id``, ``source``, ``size``,
    ``source_size``, ``target``, ``taken`` and ``finish``.

    Sources take the weights in turn, in code point order with null last. The
    budget is the number of words of all documents. ``taken`` counts words,
    repeats included: at most ``repeats`` times ``size``. A source needing more
    than its own words starts over; the document at the budget's end is taken in
    part. ``finish`` is the virtual time at which a document is first complete.

    The order within a source is a hash of the seed and the id, or the text of a
    row without one, so reruns agree for any partitioning. Rows that share a doc_id are separate documents. A
    null or blank text has no words and is never taken. Other columns are not
    read; an empty table gives no rows.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "mixing")
    sized = docs.select(
        "doc_id",
        "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))).alias("place"),
    )
    sized = write_table(sized, f"{run}/sizes")
    totals = write_table(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows")), f"{run}/sources")
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (F.col("position") % len(weights) + 1).cast("int"))
    targets = write_table(_targets(_positions(totals, f"{run}/order").withColumn("weight", weight), repeats), f"{run}/targets")

    # A source's shuffled queue is cut into runs by place; sums of whole runs
    # come first, so no task orders more than one run of any source.
    runs = (F.col("rows") / RUN_ROWS).cast("long") + 1
    unit = F.shiftrightunsigned("place", 11) / F.lit(float(2**53))
    queued = sized.join(
        targets.select(F.col("source").alias("s"), "source_size", "target", "rows"), F.col("source").eqNullSafe(F.col("s"))
    ).withColumn("run", F.least(F.floor(unit * runs), runs - 1))
    starts = queued.groupBy("s", "run").agg(F.sum("size").alias("run_size"))
    earlier = Window.partitionBy("s").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select(F.col("s").alias("s2"), F.col("run").alias("run2"), F.coalesce(F.sum("run_size").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("s", "run").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    ended = queued.withColumn("in_run", F.sum("size").over(within)).join(
        starts, F.col("s").eqNullSafe(F.col("s2")) & (F.col("run") == F.col("run2"))
    ).withColumn("end", F.col("start") + F.col("in_run"))
    # Words taken up to time 1: the budget less what was served before the
    # document, once for every pass over the source.
    budget = F.round("target").cast("long")
    passes = [
        F.greatest(F.lit(0), F.least(F.col("size"), budget - F.col("source_size") * n - (F.col("end") - F.col("size")))) for n in range(repeats)
    ]
    return ended.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        sum(passes[1:], passes[0]).cast("long").alias("taken"),
        F.when(F.col("target") > 0, F.col("end") / F.col("target")).alias("finish"),
    )


def _first_words(text: Column, count: Column) -> Column:
    """The text up to the end of its ``count``-th word."""
    pieces = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    return F.array_join(F.slice(pieces, F.lit(1), count.cast("int")), "")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: rows of ``docs`` in order of virtual finish time.

    A document taken several times is there several times; one taken in part
    ends after its last word taken; one of which nothing is taken, such as a
    blank one, is not there. Columns are those of ``docs``; ``n_chars``, if
    there, follows the text. Rows that share a doc_id are one document here: each
    is taken as often as the one taken most.
    """
    pass_time = F.col("source_size") / F.col("target")
    share = mix(docs, **options).where("taken > 0").groupBy(F.col("doc_id").alias("_id")).agg(
        F.max(F.struct("taken", "size", "finish", pass_time.alias("again"))).alias("_mix")
    )
    left = docs.join(share, F.col("doc_id").eqNullSafe(F.col("_id")))
    times = F.ceil(F.col("_mix.taken") / F.col("_mix.size")).cast("int")
    copies = left.withColumn("_copy", F.explode(F.sequence(F.lit(1), times)))
    words = F.col("_mix.taken") - (F.col("_copy") - 1) * F.col("_mix.size")
    text = F.when(words >= F.col("_mix.size"), F.col("text")).otherwise(_first_words(F.col("text"), words))
    result = copies.withColumn("text", text).withColumn("_time", F.col("_mix.finish") + (F.col("_copy") - 1) * F.col("_mix.again"))
    if "n_chars" in docs.columns:
        result = result.withColumn("n_chars", F.length("text").cast("long"))
    return result.repartitionByRange("_time").sortWithinPartitions("_time").select(*docs.columns)


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a mix of all documents to source weights 1, 2, 3 takes of each."""
    return mix(read_table(spark, base_dir, "documents"))
