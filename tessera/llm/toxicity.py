"""Toxic documents, found even where words are disguised.

Disguised words are read as the output of a noisy channel: letters replaced by
look-alikes (``1d10t``), repeated (``idiooot``) or spaced out (``i d i o t``).
For each suspicious word, a lattice of possible letters is searched by Viterbi
for the reading that is likeliest under a letter-trigram model of the whole
corpus. Readings count beside the words as written.

A document's score rests on word stems that labelled toxic documents have far
more often than others: the first letters of words, and short words as a whole.
Scripts that don't part words by spaces, or have words of one to three
characters, give every short sequence of characters instead.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.worker import slices, worker_cache
from tessera.tables import new_run_dir, read_table, write_table

#: Letters that a look-alike may stand for.
LOOK_ALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}

#: Bytes of text read at once; reading takes about eighty times as much memory.
SLICE = 500_000

SYMBOLS = 64  # 0: no letter; 1-26: a-z; 27-59: other Latin letters; 60-63: letters of other scripts
STEMS = (4, 5, 6, 7, 8, 10)  # letters of a stem; shorter words are stems as a whole
SEQUENCES = (1, 2, 3, 4, 5, 6)  # characters of a stem in the scripts of ``DENSE``

#: First and last code points of scripts without spaces between words, or with very short words:
#: Thai to Myanmar, Hangul, Khmer, kana, and Chinese characters.
DENSE = [(0xE00, 0x109F), (0x1100, 0x11FF), (0x1780, 0x17FF), (0x3040, 0x318F), (0x31F0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xAC00, 0xD7A3), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x323AF)]


def _symbol_table() -> np.ndarray:
    table = np.zeros(0x250, dtype=np.int64)
    for c in range(0x41, 0x250):
        if chr(c).isalpha():
            low = ord(chr(c).lower()[0])
            table[c] = low - 0x60 if low < 0x7B else low - 0xDF + 27 if 0xDF <= low <= 0xFF else 60
    return table


SYMBOL_OF = _symbol_table()

#: Small letters of the code points that may be capitals.
SMALL = np.array([ord(chr(c).lower()[0]) for c in range(0x2000)], dtype=np.int32)


def _symbols(codes: np.ndarray) -> np.ndarray:
    """The symbol of every code point."""
    out = SYMBOL_OF[np.minimum(codes, 0x24F)]
    far = codes >= 0x250
    if far.any():
        mark = ((codes >= 0x2000) & (codes < 0x2C00)) | ((codes >= 0x3000) & (codes < 0x3040)) | ((codes >= 0x1F000) & (codes < 0x20000))
        mark |= ((codes >= 0xFF00) & (codes < 0xFF21)) | ((codes >= 0xFF5B) & (codes < 0xFF66)) | (codes >= 0xE0000)
        out[far] = np.where(mark[far], 0, 61 + codes[far] % 3)
    return out


def _codes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, a line feed after each, and the start of each text."""
    codes = np.frombuffer(b"\n".join([*texts, b""]).decode().encode("utf-32-le"), dtype="<u4").astype(np.int64)
    sizes = [len(t.decode()) + 1 for t in texts]
    return codes, np.cumsum([0, *sizes[:-1]])


@dataclass(frozen=True)
class LetterModel:
    """Log probabilities of a letter after two others."""

    logs: np.ndarray  # [symbol, symbol, symbol]
    name: str  # a digest of ``logs``

    def read(self, word: str) -> str:
        """The likeliest reading of a disguised word: Viterbi over the lattice
        of possible letters, the last two letters being the state."""
        word = word.lower()
        runs: list[tuple[str, int]] = []
        for c in word:
            runs = [*runs[:-1], (c, runs[-1][1] + 1)] if runs and runs[-1][0] == c else [*runs, (c, 1)]
        best: dict[tuple[int, int], tuple[float, str]] = {(0, 0): (0.0, "")}
        for c, n in runs:
            options = [o * k for o in LOOK_ALIKES.get(c, c) for k in ((1, 2) if n > 2 else (n,))]
            spelled = [(letters, _symbols(np.array([ord(v) for v in letters])).tolist()) for letters in options]
            cost = 1.0 * (c in LOOK_ALIKES)
            after: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (score, text) in best.items():
                for letters, symbols in spelled:
                    x, y, total = a, b, score - cost
                    for s in symbols:
                        total += self.logs[x, y, s]
                        x, y = y, s
                    if (x, y) not in after or after[x, y][0] < total:
                        after[x, y] = total, text + letters
            best = after
        return max((score + self.logs[a, b, 0], text) for (a, b), (score, text) in best.items())[1]


def letter_model(docs: DataFrame) -> LetterModel:
    """The trigram model of all letters of all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS**3, dtype=np.int64)
        for batch in batches:
            for _, texts in slices(batch, most=SLICE):
                s = _symbols(_codes(texts)[0])
                total += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(at), pa.array(total[at])], names=["trigram", "n"])

    counted = docs.select("text").mapInArrow(run, "trigram long, n long").groupBy("trigram").agg(F.sum("n").alias("n")).toPandas()
    table = np.full(SYMBOLS**3, 0.01)
    table[counted["trigram"].to_numpy(dtype=np.int64)] += counted["n"].to_numpy(dtype=np.float64)
    table = table.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    logs = np.log(table / table.sum(axis=2, keepdims=True))
    return LetterModel(logs, hashlib.blake2b(logs.tobytes(), digest_size=16).hexdigest())


def _disguised(codes: np.ndarray, symbols: np.ndarray) -> list[tuple[int, str]]:
    """Start and letters of words with look-alikes or repeats, or spaced out."""
    alike = np.isin(codes, [ord(c) for c in LOOK_ALIKES])
    part = (symbols > 0) | alike
    edge = np.diff(part.astype(np.int8), prepend=0, append=0)
    begin, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    if not len(begin):
        return []
    letters = np.concatenate([[0], np.cumsum(symbols > 0)])
    odd = np.concatenate([[0], np.cumsum(alike)])
    thrice = np.zeros(len(codes) + 1, dtype=np.int64)
    thrice[3:] = np.cumsum((codes[2:] == codes[1:-1]) & (codes[1:-1] == codes[:-2]) & (symbols[2:] > 0))
    known = letters[end] - letters[begin]
    strange = (known > 0) & (end - begin > 1) & ((odd[end] > odd[begin]) | (thrice[end] > thrice[np.minimum(begin + 2, end)]))
    out = [(b, "".join(map(chr, codes[b:e].tolist()))) for b, e in zip(begin[strange].tolist(), end[strange].tolist())]
    # Runs of single letters with one character between each two.
    single = end - begin == 1
    near = single[1:] & single[:-1] & (begin[1:] - begin[:-1] == 2)
    step = np.diff(near.astype(np.int8), prepend=0, append=0)
    for a, b in zip(np.flatnonzero(step == 1).tolist(), np.flatnonzero(step == -1).tolist()):
        if letters[end[b]] > letters[begin[a]]:
            out.append((int(begin[a]), "".join(chr(codes[begin[k]]) for k in range(a, b + 1))))
    return out


def _hashes(letters: np.ndarray, begin: np.ndarray, sizes: tuple[int, ...]) -> np.ndarray:
    """Hashes of the letters from ``begin`` on; column i has the first ``sizes[i]``, or 0 if a 0 comes before.

    A run of letters that is shorter than all ``sizes`` is hashed as a whole.
    """
    columns, code, alive = [], np.zeros(len(begin), dtype=np.int64), np.ones(len(begin), dtype=bool)
    short = np.zeros(len(begin), dtype=np.int64)
    for k in range(max(sizes)):
        c = letters[np.minimum(begin + k, len(letters) - 1)]
        if 0 < k < sizes[0]:
            short = np.where(alive & (c == 0), code, short)
        alive &= c > 0
        code = (code + c) * 0x2545F4914F6CDD1D
        code ^= (code >> 29) & 0x7FFFFFFFF
        if k + 1 in sizes:
            columns.append(np.where(alive, code, 0))
    columns[0] = np.where(short != 0, short, columns[0])
    return np.stack(columns, axis=1)


def _stems(codes: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where stems begin, in order, and the stems there; 0 is none."""
    letters = np.where(symbols > 0, np.where(codes < len(SMALL), SMALL[np.minimum(codes, len(SMALL) - 1)], codes), 0)
    dense = np.zeros(len(codes), dtype=bool)
    far = np.flatnonzero(codes >= DENSE[0][0])
    for first, last in DENSE if len(far) else []:
        dense[far] |= (codes[far] >= first) & (codes[far] <= last)
    dense &= symbols > 0
    spaced = np.where(dense, 0, letters)
    begin = np.flatnonzero((spaced > 0) & (np.concatenate([[0], spaced[:-1]]) == 0))
    found = _hashes(spaced, begin, STEMS)
    if not dense.any():
        return begin, found
    at = np.flatnonzero(dense)
    both = np.concatenate([begin, at])
    order = np.argsort(both, kind="stable")
    return both[order], np.concatenate([found, _hashes(np.where(dense, letters, 0), at, SEQUENCES)])[order]


def stems(texts: list[bytes], model: LetterModel) -> list[np.ndarray]:
    """The distinct stems of every text, those of its disguised words included."""
    codes, starts = _codes(texts)
    symbols = _symbols(codes)
    begin, found = _stems(codes, symbols)
    owner = np.searchsorted(starts, begin, side="right") - 1
    cache = worker_cache().setdefault("readings", {})
    extra: dict[int, list[np.ndarray]] = {}
    for at, word in _disguised(codes, symbols):
        key = model.name, word
        if key not in cache:
            if len(cache) > 200_000:
                cache.clear()
            restored = np.array([ord(c) for c in model.read(word)] + [10])
            cache[key] = _stems(restored, _symbols(restored))[1].ravel()
        extra.setdefault(int(np.searchsorted(starts, at, side="right")) - 1, []).append(cache[key])
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    out = []
    for i in range(len(texts)):
        own = np.unique(np.concatenate([found[bounds[i] : bounds[i + 1]].ravel(), *extra.get(i, [])]))
        out.append(own[own != 0])
    return out


def _look(own: np.ndarray) -> int:
    """A number that near copies mostly share: three stems of least hash."""
    if not len(own):
        return -1
    least = [int((own.astype(np.uint64) * np.uint64(m)).min()) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
    return hash(tuple(least))


@dataclass(frozen=True)
class ToxicityModel:
    letters: LetterModel
    prior: float  # log odds of a document without any telling stem
    stems: np.ndarray  # sorted
    weights: np.ndarray

    def score(self, own: np.ndarray) -> float:
        """0 to 1 from a document's distinct stems: its strongest three count."""
        at = np.minimum(np.searchsorted(self.stems, own), max(0, len(self.stems) - 1))
        hit = self.weights[at[self.stems[at] == own]] if len(self.stems) else np.zeros(0)
        return 1 / (1 + math.exp(-(self.prior + np.sort(hit)[-3:].sum())))


def fit(docs: DataFrame, labels: DataFrame, impure: float = 0.06, least: float = 1.5, most: int = 20_000) -> ToxicityModel:
    """Fits the classifier from rows of ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most ``most`` labelled ids are used, drawn from both classes alike by a hash
    of the id, and only one of the documents that look like copies. So the classes
    keep their true shares, and scores mean the same for any number of labels. A stem's weight is its log odds ratio between the
    classes less its standard error. Stems don't count if they have more than
    ``impure`` clean documents for each toxic one, if they are too rare to be no
    chance, or with a weight under ``least``.
    """
    run_dir = new_run_dir(docs.sparkSession, "toxicity")
    letters = letter_model(docs)
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known = write_table(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most), f"{run_dir}/labels")
    shared = docs.sparkSession.sparkContext.broadcast(letters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch, most=SLICE):
                own = stems(texts, shared.value)
                look = [_look(o) for o in own]
                yield pa.record_batch([rows.column("toxic"), pa.array(look), pa.array([o.tolist() for o in own], pa.list_(pa.int64()))], names=["toxic", "look", "stems"])

    labelled = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").drop("doc_id")
    read = write_table(labelled.mapInArrow(run, "toxic int, look long, stems array<long>"), f"{run_dir}/stems").dropDuplicates(["look", "toxic"])
    totals = {r.toxic: r["count"] for r in read.groupBy("toxic").count().collect()}
    bad, good = totals.get(1, 0), totals.get(0, 0)
    counted = read.select("toxic", F.explode("stems").alias("stem")).groupBy("stem").agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))
    a, b = F.col("a"), F.col("b")
    ratio = F.log((a + 0.5) / (bad - a + 0.5)) - F.log((b + 0.5) / (good - b + 0.5))
    # Fewer than one document would have a stem of so many toxic ones by chance.
    enough = max(2, math.ceil(math.log(bad + good + 1) / math.log((bad + good + 2) / (bad + 1))))
    weighed = counted.where((a >= enough) & (b <= impure * a)).select("stem", (ratio - F.sqrt(1 / (a + 0.5) + 1 / (b + 0.5))).alias("weight"))
    telling = weighed.where(F.col("weight") >= least).orderBy("stem").toPandas()
    return ToxicityModel(letters, math.log((bad + 1) / (good + 9)), telling["stem"].to_numpy(dtype=np.int64), telling["weight"].to_numpy(dtype=np.float64))


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``docs``.

    Nulls, blanks and texts without telling words get the score of a document
    about which nothing is known. Rows that share a doc_id are scored each;
    other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch, most=SLICE):
                scores = [shared.value.score(own) for own in stems(texts, shared.value.letters)]
                yield pa.record_batch([rows.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def keep_clean(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs``, with all columns, whose score is under ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch, most=SLICE):
                clean = [shared.value.score(own) < threshold for own in stems(texts, shared.value.letters)]
                yield rows.filter(pa.array(clean, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from fitting, for a fair test."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, base_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of all documents, by labels of three quarters of the ids."""
    docs = read_table(spark, base_dir, "documents")
    model = fit(docs, read_table(spark, base_dir, "labels").where(~held_out(F.col("doc_id"))))
    return score_documents(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
