"""Token-id files with compact document boundaries.

A file row is a *segment*: the ids of a run of documents one after another,
and the documents' ends in Elias-Fano form. Ends rise, so each is cut into low
bits, stored as they are, and high bits, stored as a bit vector with one set bit
per document: about two bits a document more than the least possible, against
64 for a table of offsets. Sampled positions of set bits find any end without
reading the vector from its start.

Segments are Parquet rows, so any store that Spark can write to will do. Files
are numbered in document order.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.worker import slices, worker_cache
from tessera.tables import new_run_dir, read_table

TOKENIZER = "word_bpe_49k.json"

#: Ids in a segment, but for a longer last document.
SEGMENT_IDS = 1_000_000

#: Words whose ids a worker remembers.
KNOWN_WORDS = 700_000

#: Every so many-th set bit has its position stored.
SAMPLED = 256


@dataclass(frozen=True)
class Boundaries:
    """A rising sequence of numbers in Elias-Fano form."""

    count: int
    width: int  # low bits of each number
    low: bytes
    high: bytes
    samples: bytes  # positions of every SAMPLED-th set bit

    @staticmethod
    def of(ends: np.ndarray) -> Boundaries:
        n = len(ends)
        if n == 0:
            return Boundaries(0, 0, b"", b"", b"")
        ends = ends.astype(np.int64)
        width = max(0, int(max(1, ends[-1]) // n).bit_length() - 1)
        low = (ends[:, None] >> np.arange(width)) & 1
        ones = (ends >> width) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1, dtype=np.uint8)
        high[ones] = 1
        return Boundaries(n, width, np.packbits(low.astype(np.uint8)).tobytes(), np.packbits(high).tobytes(), ones[::SAMPLED].astype("<u4").tobytes())

    def all(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, dtype=np.uint8)))[: self.count]
        bits = np.unpackbits(np.frombuffer(self.low, dtype=np.uint8))[: self.count * self.width].reshape(self.count, self.width)
        return ((ones - np.arange(self.count)) << self.width) + bits.astype(np.int64) @ (1 << np.arange(self.width, dtype=np.int64))

    def select(self, i: int) -> int:
        """The ``i``-th number, from 0, by way of the nearest sample."""
        at = int(np.frombuffer(self.samples, dtype="<u4")[i // SAMPLED])
        vector, byte, left = np.frombuffer(self.high, dtype=np.uint8), at // 8, i % SAMPLED
        first = np.unpackbits(vector[byte : byte + 1])[at % 8 :]
        while True:
            ones = np.flatnonzero(first)
            if left < len(ones):
                one = at + int(ones[left])
                break
            left, byte = left - len(ones), byte + 1
            at, first = 8 * byte, np.unpackbits(vector[byte : byte + 1])
        low = np.unpackbits(np.frombuffer(self.low, dtype=np.uint8)[i * self.width // 8 : ((i + 1) * self.width + 7) // 8])
        low = low[i * self.width % 8 :][: self.width].astype(np.int64)
        return ((one - i) << self.width) + int(low @ (1 << np.arange(self.width, dtype=np.int64)))


class WordIds(dict):
    """Ids of a word, little-endian, from the tokenizer when first asked for."""

    def __init__(self, tokenizer, kind: str) -> None:
        super().__init__()
        self.tokenizer, self.kind = tokenizer, kind

    def __missing__(self, word: bytes) -> bytes:
        if word[-1:] in (b".", b",") and word[-2:-1].isalpha():  # a letter and a mark never share a token
            return self[word[:-1]] + self[word[-1:]]
        ids = np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, dtype=self.kind).tobytes()
        if len(self) < KNOWN_WORDS:
            self[word] = ids
        return ids


def _word_ids(tokenizer_json: str) -> WordIds:
    cache, key = worker_cache(), f"words-{hashlib.sha256(tokenizer_json.encode()).hexdigest()}"
    if key not in cache:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        cache[key] = WordIds(tokenizer, "<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
    return cache[key]


SEGMENT = (
    "part int, segment int, part_start long, n_ids long, id_bytes int, doc_ids array<{id}>, "
    "count int, width int, low binary, high binary, samples binary, ids binary"
)


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 2) -> None:
    """Writes the ids of all documents, in ascending doc_id order, to ``path``.

    Ids are those of the tokenizers library without special tokens, followed by
    ``end_id``. The tokenizer must ignore case and break texts at spaces and
    line feeds, which lets each worker encode a word once and remember it. A
    null text is empty, a null doc_id comes first, and rows that share a
    doc_id stay separate, in order of their text. Other columns are not read.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(model.value)
        end = np.array([end_id], dtype=words.kind).tobytes()
        part, segment, start = TaskContext.get().partitionId(), 0, 0
        names, ids, size = [], [], 0

        def row() -> pa.RecordBatch:
            per = len(end)
            b = Boundaries.of(np.cumsum([len(i) // per for i in ids]))
            values = [part, segment, start, size // per, per, names, b.count, b.width, b.low, b.high, b.samples, b"".join(ids)]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.list_(kind), pa.int32(), pa.int32(), *[pa.binary()] * 4]
            return pa.record_batch([pa.array([v], k) for v, k in zip(values, kinds)], names=columns)

        for batch in batches:
            kind = batch.schema.field("doc_id").type
            for rows, texts in slices(batch):
                for name, text in zip(rows.column("doc_id").to_pylist(), texts):
                    names.append(name)
                    ids.append(b"".join(map(words.__getitem__, text.lower().replace(b"\n", b" ").split(b" "))) + end)
                    size += len(ids[-1])
                    if size >= SEGMENT_IDS * len(end):
                        yield row()
                        start += size // len(end)
                        segment, names, ids, size = segment + 1, [], [], 0
        if names:
            yield row()

    schema = SEGMENT.format(id=docs.schema["doc_id"].dataType.simpleString())
    columns = [c.split()[0] for c in schema.split(", ")]
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, schema).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids`` of every document in the files at ``path``.

    ``start`` counts the ids of all documents before it. ``ids`` are
    little-endian unsigned 32-bit integers.
    """
    segments = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file: the files' number bounds what is ordered and broadcast.
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                s = {name: batch.column(name)[i] for name in batch.schema.names}
                v = {name: s[name].as_py() for name in ("begin", "id_bytes", "count", "width", "low", "high", "samples", "ids")}
                ends = Boundaries(v["count"], v["width"], v["low"], v["high"], v["samples"]).all()
                starts = np.concatenate([[0], ends[:-1]])
                ids = np.frombuffer(v["ids"], dtype=f"<u{v['id_bytes']}").astype("<u4")
                yield pa.record_batch(
                    [s["doc_ids"].values, pa.array(starts + v["begin"]), pa.array(ends - starts), pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    kind = segments.schema["doc_ids"].dataType.elementType.simpleString()
    placed = segments.join(F.broadcast(parts), "part").withColumn("begin", F.col("before") + F.col("part_start"))
    return placed.drop("part", "segment", "part_start", "n_ids", "before").mapInArrow(run, f"doc_id {kind}, start long, n_tokens long, ids binary")


def token_file_index(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes token files of all documents, reads them back and gives each document's place and checksum.

    ``tokenizer_dir`` holds the tokenizer; by default the environment variable
    ``TOKENIZER_DIR`` names it.
    """
    path = f"{new_run_dir(spark, 'token-files')}/segments"
    write_token_files(read_table(spark, base_dir, "documents"), os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
