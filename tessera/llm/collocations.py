"""Phrases whose words occur together far more often than by chance.

Phrases are counted in streams by length: words first, then pairs of frequent words,
then longer phrases of frequent pairs, as no phrase is more frequent than its
parts. What is frequent travels to the tasks as a bit array of bounded size; a
wrong bit only lets a phrase be counted that is then found to be rare.

The counts are put in order twice: by first words, where a phrase follows its
own beginnings, and by last words, where it follows its own endings. One walk through
each order, holding only the phrases that the current one continues, gives the
counts of all parts into which a phrase can be cut, and tells which phrases always
go on with the same word. A walk can start anywhere, as each stretch of
the order also gets the few phrases that continue into it. So no stretch is larger for a common first word.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.worker import Remembered, slices
from tessera.tables import new_run_dir, read_table, write_table

#: Distinct phrases that a task counts before it hands them on, and phrases walked through in one task.
COUNTED, STRETCH = 300_000, 1_000_000

#: Bits of the array of frequent phrases: 16 for each, within these powers of two (16 MB at most).
BITS = 16, 27

#: Ends a piece of text: no byte of UTF-8.
_END = b"\xff"
_LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + _END * 10)

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: bytes) -> list[bytes]:
    """Words in lower case (A to Z only), with a mark between pieces."""
    return text.translate(_LETTERS).replace(_END, b" " + _END + b" ").split()


def _hashes(lang: str) -> Remembered:
    """Hash of each word of a language."""
    start = hashlib.blake2b(f"{lang}\0".encode(), digest_size=8)

    def one(word: bytes) -> int:
        h = start.copy()
        h.update(word)
        return int.from_bytes(h.digest(), "little")

    return Remembered(one)


def _places(hashes: np.ndarray, words: int, bits: int) -> np.ndarray:
    """Place in the bit array of every run of ``words`` words."""
    runs = max(0, len(hashes) - words + 1)
    place = hashes[:runs].copy()
    for i in range(1, words):
        place = place * _FACTOR + hashes[i : i + runs]
    return (place ^ place >> np.uint64(29)) * _FACTOR >> np.uint64(64 - bits)


def _frequent_bits(phrases: DataFrame, words: int) -> np.ndarray:
    """A bit array that holds every one of ``phrases``, all of ``words`` words."""
    bits = int(min(max(np.ceil(np.log2(16 * phrases.count() + 1)), BITS[0]), BITS[1]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, Remembered] = {}
        for batch in batches:
            out = []
            for lang, phrase in zip(batch.column("lang").to_pylist(), batch.column("phrase").to_pylist()):
                table = known.setdefault(lang, _hashes(lang))
                hashes = np.array([table[w] for w in phrase.encode().split(b" ")], np.uint64)
                out.append(int(_places(hashes, words, bits)[0]))
            yield pa.record_batch([pa.array(out, pa.int64())], names=["place"])

    places = phrases.select("lang", "phrase").mapInArrow(run, "place long")
    slots = places.groupBy(F.shiftright("place", 6).alias("slot")).agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 AS int))")).alias("mask")).toArrow()
    out = np.zeros(2 ** (bits - 6), np.int64)
    out[slots.column("slot").to_numpy()] = slots.column("mask").to_numpy()
    return out.view(np.uint64)


def _counts(docs: DataFrame, lengths: range, known: int = 0, frequent: np.ndarray | None = None) -> DataFrame:
    """``lang``, ``phrase`` and ``count`` of all phrases of ``lengths`` words whose runs of ``known`` words are all in ``frequent``.

    The null phrase stands for all words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        hashes: dict[str, Remembered] = {}
        counts: dict[str, Counter] = {}

        def counted() -> pa.RecordBatch:
            langs = np.repeat(np.array(list(counts), dtype=object), [len(c) for c in counts.values()])
            phrases = pa.array([p for c in counts.values() for p in c], pa.binary()).cast(pa.string())
            sizes = pa.array([n for c in counts.values() for n in c.values()], pa.int64())
            counts.clear()
            return pa.record_batch([pa.array(langs, pa.string()), phrases, sizes], names=["lang", "phrase", "count"])

        for batch in batches:
            for rows, texts in slices(batch, most=1_000_000):
                together: dict[str, list[bytes]] = {}
                for lang, text in zip(rows.column("lang").to_pylist(), texts):
                    together.setdefault(lang, []).append(text)
                for lang, parts in together.items():
                    words, count = split_words(_END.join(parts)), counts.setdefault(lang, Counter())
                    if bits is None:
                        count.update(words)
                        marks = count.pop(_END, 0)
                        count[None] += len(words) - marks
                    else:
                        _count_runs(words, hashes.setdefault(lang, _hashes(lang)), bits, lengths, known, count)
                if sum(map(len, counts.values())) >= COUNTED:
                    yield counted()
        yield counted()

    found = docs.mapInArrow(run, "lang string, phrase string, count long")
    return found.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))


def _count_runs(words: list[bytes], hashes: Remembered, bits: np.ndarray, lengths: range, known: int, count: Counter) -> None:
    each, text = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)), np.array(words, dtype=object)
    place, inside = _places(each, known, len(bits).bit_length() + 5), each != np.uint64(hashes[_END])
    fits = (bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
    for i in range(known):
        fits &= inside[i : i + len(fits)]
    for length in range(known + 1, lengths.stop):
        fits = fits[:-1] & fits[1:]
        if length in lengths:
            at = np.flatnonzero(fits)
            count.update(map(b" ".join, zip(*(text[at + i].tolist() for i in range(length)))))


def _walked(phrases: DataFrame, order: Column, name: str) -> DataFrame:
    """``phrases`` with the counts of all shorter phrases that one begins with, shortest first, as ``name``.

    ``order`` is an array of words, all of whose beginnings are in the table too.
    Stretches of the order are cut at phrases drawn by a hash. A stretch also gets
    the phrases before it that continue into it: one of each length at most.
    """
    keyed = phrases.withColumn("_key", F.concat(F.array("lang"), order))
    stretches, cuts = 1 + phrases.count() // STRETCH, []
    if stretches > 1:
        drawn = keyed.orderBy(F.xxhash64("_key")).select("_key").limit(min(10_000, 30 * stretches)).collect()
        drawn = sorted(r[0] for r in drawn)
        cuts = [drawn[i * len(drawn) // stretches] for i in range(1, stretches)]
    places = F.array(*[F.array(*map(F.lit, c)) for c in cuts]) if cuts else F.array().cast("array<array<string>>")
    home = F.size(F.filter(places, lambda c: c <= F.col("_key")))
    last = F.size(F.filter(places, lambda c: F.slice(c, 1, F.size("_key")) <= F.col("_key")))
    spread = keyed.withColumn("_home", home).withColumn("_stretch", F.explode(F.sequence("_home", last)))
    columns = phrases.columns
    ordered = spread.repartition(stretches, "_stretch").sortWithinPartitions("_stretch", "_key")

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretch, path = None, []
        for batch in batches:
            found, kept = [], []
            for here, at, key, count in zip(*(batch.column(c).to_pylist() for c in ("_stretch", "_home", "_key", "count"))):
                if here != stretch:
                    stretch, path = here, []
                while path and key[: len(path[-1][0])] != path[-1][0]:
                    path.pop()
                found.append([c for _, c in path])
                kept.append(here == at)
                path.append((key, count))
            out = [*batch.select(columns).columns, pa.array(found, pa.list_(pa.int64()))]
            yield pa.record_batch(out, names=[*columns, name]).filter(pa.array(kept, pa.bool_()))

    return ordered.mapInArrow(walk, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in phrases.schema) + f", {name} array<long>")


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of two to ``longest`` words of every language.

    ``docs`` has ``text`` and ``lang``. A text is cut at punctuation and line ends, and the pieces into words at
    spaces and tabs; A to Z are lowered. Phrases with at least ``least`` occurrences (``a``)
    are scored by 1000 * a * n / (l * r), rounded down, where ``n`` counts all words of the language and
    ``l`` and ``r`` the two parts of the phrase at the cut of lowest score, the first one of
    equals. A phrase that always continues with the same word, or always follows the same one, is
    left to the longer phrase. Ranks go by score, then ``a``, then the phrase's bytes.

    A null text is empty, a null language is ``und``. Repeated rows count each time;
    other columns are not read. A table without frequent phrases gives no rows.
    """
    run = new_run_dir(docs.sparkSession, "collocations")
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    frequent = F.col("phrase").isNull() | (F.col("count") >= least)
    words = write_table(_counts(texts, range(1, 2)).where(frequent), f"{run}/1")
    totals, words = words.where("phrase IS NULL").select("lang", F.col("count").alias("n")), words.where("phrase IS NOT NULL")
    pairs = write_table(_counts(texts, range(2, 3), 1, _frequent_bits(words, 1)).where(frequent), f"{run}/2")
    longer = write_table(_counts(texts, range(3, longest + 1), 2, _frequent_bits(pairs, 2)).where(frequent), f"{run}/3")

    split = F.split("phrase", " ", -1)
    phrases = words.unionByName(pairs).unionByName(longer)
    walked = _walked(_walked(phrases, split, "firsts"), F.reverse(split), "lasts")
    parted = write_table(walked.where(F.size("firsts") > 0).withColumn("words", split), f"{run}/parts")

    def goes_on(counts: str, begin: int) -> DataFrame:
        """Shorter phrases that occur only within one of these."""
        same = parted.where((F.size("words") > 2) & (F.element_at(counts, -1) == F.col("count")))
        return same.select("lang", F.array_join(F.slice("words", begin, F.size("words") - 1), " ").alias("phrase"))

    within = goes_on("firsts", 1).unionByName(goes_on("lasts", 2)).distinct()
    score = "cast(1000 * cast(count AS decimal(17,0)) * cast(n AS decimal(17,0)) div (cast(firsts[k - 1] AS decimal(19,0)) * cast(lasts[size(lasts) - k] AS decimal(19,0))) AS long)"
    cuts = F.expr(f"array_min(transform(sequence(1, size(firsts)), k -> struct({score} AS score, k, firsts[k - 1] AS l, lasts[size(lasts) - k] AS r)))")
    scored = parted.join(within, ["lang", "phrase"], "left_anti").join(totals, "lang").withColumn("cut", cuts)
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("count"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= most)
    return ranked.select("lang", "rank", "phrase", F.col("count").alias("a"), "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best phrases of every language of the documents."""
    return collocations(read_table(spark, base_dir, "documents"))
