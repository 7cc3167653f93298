"""Byte-level BPE encoding and decoding of texts of any length.

A text is encoded as a tree: long texts are halved until the halves are small,
these are encoded on their own, and neighbours are joined going up. Joining
keeps both token lists but for a window around the seam, which is encoded
anew. The window grows until it starts and ends at a change from a visible
character to a space: no piece of the split pattern crosses such a change and
no piece looks back over it, so the tokens outside are certain to be those of the
whole text. Decoding joins the halves' bytes the same way.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.worker import slices, worker_cache
from tessera.tables import read_table

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_multi_50k.tiktoken"

#: Characters encoded at once at the leaves of the tree.
LEAF_CHARS = 400

#: A visible character before a space or line feed.
CUT = re.compile(r"\S(?=[ \n])")

Encode = Callable[[str], list[int]]


def _codec(ranks: bytes) -> tuple[Encode, list[bytes]]:
    """The encoder and the bytes of every id, built once per worker."""
    cache, key = worker_cache(), f"bpe-{hashlib.sha256(ranks).hexdigest()}"
    if key not in cache:
        import tiktoken

        pairs = [line.split() for line in ranks.splitlines() if line]
        table = {base64.b64decode(token): int(rank) for token, rank in pairs}
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        pieces = [b""] * (max(table.values()) + 1)
        for token, rank in table.items():
            pieces[rank] = token
        cache[key] = encoding.encode_ordinary, pieces
    return cache[key]


def _sure_cuts(text: str, begin: int, end: int) -> list[int]:
    """First and last place within a range where a visible character is followed by a space."""
    places = [m.end() for m in CUT.finditer(text, max(begin, 1) - 1, end)]
    return [places[0], places[-1]] if places else []


def _kept(ids: list[int], pieces: list[bytes], size: int, from_end: bool) -> list[int]:
    """``ids`` without those that make up ``size`` bytes at one end."""
    n = len(ids)
    while size > 0:
        n -= 1
        size -= len(pieces[ids[n if from_end else len(ids) - 1 - n]])
    return ids[:n] if from_end else ids[len(ids) - n :]


def encode_tree(text: str, encode: Encode, pieces: list[bytes], leaf: int = LEAF_CHARS) -> list[int]:
    """The ids of ``text``, equal to ``encode(text)``."""
    if len(text) <= max(leaf, 2) or not CUT.search(text):  # without a sure change every window is the whole text
        return encode(text)
    middle = len(text) // 2
    left, right = encode_tree(text[:middle], encode, pieces, leaf), encode_tree(text[middle:], encode, pieces, leaf)
    reach, begin, end = 32, None, None
    while (begin is None and reach < 2 * middle) or (end is None and reach < 2 * (len(text) - middle)):
        reach *= 2
        if begin is None and (cuts := _sure_cuts(text, middle - reach, middle)):
            begin = cuts[1]
        if end is None and (cuts := _sure_cuts(text, middle + 1, min(len(text), middle + reach))):
            end = cuts[0]
    begin, end = begin or 0, end or len(text)
    head = _kept(left, pieces, len(text[begin:middle].encode()), True)
    tail = _kept(right, pieces, len(text[middle:end].encode()), False)
    return head + encode(text[begin:end]) + tail


def decode_tree(ids: np.ndarray, pieces: list[bytes], leaf: int = 65_536) -> bytes:
    """The bytes of ``ids``."""
    if len(ids) <= leaf:
        return b"".join([pieces[i] for i in ids.tolist()])
    middle = len(ids) // 2
    return decode_tree(ids[:middle], pieces, leaf) + decode_tree(ids[middle:], pieces, leaf)


def encode_documents(docs: DataFrame, rank_file: str, with_bytes: bool = False) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` of every document.

    ``ids`` are little-endian unsigned 32-bit integers in a binary value. Ids
    are those of the tiktoken library without special tokens: their names in a
    text are ordinary text. A null text is empty and has no ids. Rows are kept
    as they are, repeated or with a null doc_id; other columns are not read.
    ``rank_file`` is read once on the driver and shipped to the tasks.
    ``with_bytes`` adds what ``decode_documents`` does, in the same Python workers.
    """
    with open(rank_file, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, pieces = _codec(ranks.value)
        for batch in batches:
            for rows, texts in slices(batch):
                ids = [np.array(encode_tree(t.decode(), encode, pieces), dtype="<u4") for t in texts]
                columns = {"doc_id": rows.column("doc_id"), "n_tokens": pa.array([len(i) for i in ids], pa.int64()), "ids": pa.array([i.tobytes() for i in ids], pa.binary())}
                if with_bytes:
                    columns["bytes"] = pa.array([decode_tree(i, pieces) for i in ids], pa.binary())
                yield pa.record_batch(list(columns.values()), names=list(columns))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens long, ids binary" + ", bytes binary" * with_bytes)


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``encoded`` (see ``encode_documents``) with ``bytes``, the UTF-8 text that the ids stand for."""
    with open(rank_file, "rb") as f:
        ranks = encoded.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _codec(ranks.value)[1]
        for batch in batches:
            for rows, ids in slices(batch, "ids"):
                texts = [decode_tree(np.frombuffer(i, dtype="<u4"), pieces) for i in ids]
                yield pa.record_batch([*rows.columns, pa.array(texts, pa.binary())], names=[*rows.schema.names, "bytes"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{columns}, bytes binary")


def token_digests(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document.

    ``tokenizer_dir`` holds the rank file; by default the environment variable
    ``TOKENIZER_DIR`` names it.
    """
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS)
    encoded = encode_documents(read_table(spark, base_dir, "documents"), rank_file)
    return decode_documents(encoded, rank_file).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256")
    )
