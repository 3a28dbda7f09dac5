"""Text helpers shared by the corpus operators.

The helpers work on UTF-8 bytes where they can: ``bytes.split()`` cuts at
exactly the six ASCII white-space characters, and one ``translate`` call maps
case and punctuation for a whole text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Texts handled together by the vectorised operators, in words: bounds a task's memory whatever the batch holds.
CHUNK_WORDS = 300_000

LOWER_ASCII = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def crc_bucket(doc_id: Column, buckets: int) -> Column:
    """A stable bucket of a document id: the CRC-32 of its decimal text, modulo ``buckets``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % buckets


def chunks(texts: Iterable[list[bytes]], most: int = CHUNK_WORDS) -> Iterator[list[list[bytes]]]:
    """Gather word lists into runs of about ``most`` words, one run at a time; a longer text stands alone."""
    part, size = [], 0
    for words in texts:
        if part and size + len(words) > most:
            yield part
            part, size = [], 0
        part.append(words)
        size += len(words)
    if part:
        yield part


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive runs of rows, one run per entry of ``lengths``; an empty run sums to zero."""
    out = np.zeros((len(lengths), *values.shape[1:]), dtype=np.float64)
    full = lengths > 0
    if full.any():
        starts = (np.cumsum(lengths) - lengths)[full]
        out[full] = np.add.reduceat(values, starts, axis=0)
    return out


class WordScores:
    """Scores of single words, each computed once and kept while the worker lives.

    ``compute`` maps a list of distinct words to an array with one row each.
    At most ``limit`` words are kept; beyond that the table starts anew.
    """

    def __init__(self, compute: Callable[[list[bytes]], np.ndarray], width: int, limit: int = 200_000):
        self.compute, self.limit = compute, limit
        self.rows: dict[bytes, int] = {}
        self.values = np.zeros((0, width))

    def sums(self, texts: Iterable[list[bytes]]) -> np.ndarray:
        """The summed scores of each text's words, one row per text."""
        out = [self._sums(part) for part in chunks(texts)]
        return np.concatenate(out) if out else np.zeros((0, self.values.shape[1]))

    def _sums(self, texts: list[list[bytes]]) -> np.ndarray:
        words = list(chain.from_iterable(texts))
        new = set(words).difference(self.rows)
        if new and len(self.rows) + len(new) > self.limit:
            self.rows, self.values, new = {}, self.values[:0], set(words)
        if new:
            fresh = sorted(new)
            self.rows.update(zip(fresh, range(len(self.rows), len(self.rows) + len(fresh))))
            self.values = np.concatenate([self.values, self.compute(fresh)])
        at = np.fromiter(map(self.rows.__getitem__, words), dtype=np.int64, count=len(words))
        return segment_sums(self.values[at], np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)))
