"""Help for Python code that runs inside tasks."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator

import pyarrow as pa


REMEMBERED, WORD_SIZE = 500_000, 40


def worker_cache() -> dict:
    """A dictionary that lives as long as the Python worker, across tasks.

    Functions are shipped to tasks by value, so their module's own globals are
    new in every task; a module entry of the interpreter is not.
    """
    name = "tessera_worker_cache"
    return sys.modules.setdefault(name, types.ModuleType(name)).__dict__


class Remembered(dict):
    """Results of a function of words, computed once while they are remembered.

    At most ``REMEMBERED`` results of words of up to ``WORD_SIZE`` characters are kept at a time.
    """

    def __init__(self, function: Callable):
        super().__init__()
        self.function = function

    def __missing__(self, word):
        result = self.function(word)
        if len(self) >= REMEMBERED:
            self.clear()
        if len(word) <= WORD_SIZE:
            self[word] = result
        return result


def slices(batch: pa.RecordBatch, text: str = "text", most: int = 4_000_000) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cuts a batch into row ranges of about ``most`` bytes of text, so that
    memory depends on neither the batch size nor the length of most texts.

    Gives each range with its texts as UTF-8; a null text is empty.
    """
    column = batch.column(text)
    begin, size, rows = 0, 0, []
    for i in range(len(column)):
        value = column[i].as_buffer() if column[i].is_valid else None
        rows.append(value.to_pybytes() if value is not None else b"")
        size += len(rows[-1])
        if size >= most:
            yield batch.slice(begin, len(rows)), rows
            begin, size, rows = i + 1, 0, []
    if rows:
        yield batch.slice(begin, len(rows)), rows
