"""SentencePiece encoding and decoding of texts of any length.

Byte-pair merging gives every prefix of a text one last token, and a token may
follow another exactly if merging the two alone leaves both as they are. So one
walk through the text fills a table: an automaton names the pieces that end at
each character, and the one that may follow the last token of the prefix before
it is the last token here. Reading the table backwards gives the ids. The work
grows with the length of a text, also where it has no spaces.

Where every piece of the model lies within one word, texts are cut into words
first, and the ids of short ones are remembered.
"""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.worker import Remembered, slices, worker_cache
from tessera.tables import read_table

MODEL = "piece_bpe_32k.model"

#: Latin letters or other characters with the spaces before them; spaces are written as "▁".
WORDS = re.compile("▁*[A-Za-zÀ-ÖØ-öø-ɏ]+|▁*[^▁A-Za-zÀ-ÖØ-öø-ɏ]+|▁+")


class Encoder:
    """Ids of texts by a BPE model without user-defined symbols."""

    def __init__(self, model: bytes):
        import ahocorasick
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        sp, size = self.library, self.library.get_piece_size()
        plain = [i for i in range(size) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        self.scores = {sp.id_to_piece(i): sp.get_score(i) for i in plain}
        self.ids = {sp.id_to_piece(i): (i,) for i in plain}
        self.known = Remembered(self.word_ids)
        self.bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.pairs = Remembered(lambda pair: self.may_follow(*pair))
        self.edges = {}
        self.automaton = ahocorasick.Automaton()
        for piece in set(self.scores) | set("".join(self.scores)):
            whole, *edges = self.merged(piece)
            if whole == [piece]:
                self.automaton.add_word(piece, (len(piece), piece))
                self.edges[piece] = edges
        self.automaton.make_automaton()
        self.words = WORDS if all(map(WORDS.fullmatch, self.scores)) else re.compile("(?s:.+)")

    def merged(self, text: str) -> tuple[list[str], list, list]:
        """Pieces of a short text by the rule itself: the pair of best score is merged, the first one of equals.

        Also gives the first and the last parts that the text had on the way, each
        with the score of the merge that ended it.
        """
        parts, first, last = list(text), [], []
        while True:
            joined = [(self.scores.get(a + b), -i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            found = [j for j in joined if j[0] is not None]
            if not found:
                return parts, [*first, (parts[0], -math.inf)], [*last, (parts[-1], -math.inf)]
            score, i = max(found)
            if i == 0:
                first.append((parts[0], score))
            if -i == len(parts) - 2:
                last.append((parts[-1], score))
            parts[-i : 2 - i] = [parts[-i] + parts[1 - i]]

    def may_follow(self, before: str, piece: str) -> bool:
        """Whether merging both pieces' characters gives the two of them.

        It does unless, at some moment, the last part of one and the first part of
        the other make a pair that is merged before either grows on its own.
        """
        if before not in self.edges:  # a character that no piece holds
            return True
        ends, starts = self.edges[before][1], self.edges[piece][0]
        i = j = 0
        while i < len(ends) and j < len(starts):
            (end, end_score), (start, start_score) = ends[i], starts[j]
            score = self.scores.get(end + start)
            if score is not None and score > end_score and score >= start_score:
                return False
            if end_score >= start_score:
                i += 1
            else:
                j += 1
        return True

    def last_pieces(self, word: str) -> list[str]:
        """For every prefix of ``word``, its last piece."""
        last, pairs = list(word), self.pairs  # a character that no piece holds stands alone
        done = -1
        for end, (size, piece) in self.automaton.iter(word):
            if end != done and (size > end or pairs[last[end - size], piece]):
                last[end], done = piece, end
        return last

    def word_ids(self, word: str) -> bytes:
        """Ids of ``word`` as 32-bit integers."""
        last, end, ids, out = self.last_pieces(word), len(word), self.ids, []
        while end:
            piece = last[end - 1]
            out.append(ids.get(piece) or self.fallback(piece))
            end -= len(piece)
        return np.array([i for ids in reversed(out) for i in ids], dtype=np.int32).tobytes()

    def fallback(self, character: str) -> tuple[int, ...]:
        """Ids of a character outside the vocabulary: its bytes, if the model has them."""
        ids = tuple(self.bytes[b] for b in character.encode())
        unknown = self.library.unk_id()
        return (unknown,) if unknown in ids else ids

    def encode(self, text: str) -> np.ndarray:
        words = self.words.findall(self.library.normalize(text))
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), dtype=np.int32)


def encoder(model: bytes) -> Encoder:
    """The encoder of a model file's content, built once per worker."""
    cache, key = worker_cache(), f"pieces-{hashlib.sha256(model).hexdigest()}"
    if key not in cache:
        cache[key] = Encoder(model)
    return cache[key]


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` (an array) of every document.

    Ids are those of the sentencepiece library without begin and end ids. A null
    or empty text has no ids. Rows are kept as they are, repeated or with a null
    doc_id; other columns are not read. ``model_file`` is read once on the driver
    and shipped to the tasks.
    """
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(model.value).encode
        for batch in batches:
            for rows, texts in slices(batch, most=1_000_000):
                ids = [encode(t.decode()) for t in texts]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.record_batch([rows.column("doc_id"), pa.ListArray.from_arrays(ends, np.concatenate(ids))], names=["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>")


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` (see ``encode_documents``) with ``text``, what the ids stand for."""
    with open(model_file, "rb") as f:
        model = encoded.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = encoder(model.value).library
        for batch in batches:
            for begin in range(0, batch.num_rows, 100):
                rows = batch.slice(begin, 100)
                texts = [library.decode(ids.as_py() or []) for ids in rows.column("ids")]
                yield pa.record_batch([*rows.columns, pa.array(texts, pa.string())], names=[*rows.schema.names, "text"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{columns}, text string")


def piece_digests(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document.

    ``tokenizer_dir`` holds the model file; by default the environment variable
    ``TOKENIZER_DIR`` names it.
    """
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL)
    encoded = encode_documents(read_table(spark, base_dir, "documents"), model_file)
    return decode_documents(encoded, model_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
