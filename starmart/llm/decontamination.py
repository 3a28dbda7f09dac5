"""Find and remove documents that contain passages of benchmark items.

Each shard of documents gets a suffix array over its words.  A binary search
for every suffix of every benchmark item then gives all verbatim matches and
where they lie, without comparing documents and items pair by pair.  Only
stretches made of benchmark vocabulary enter the array: no other place can
begin a match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import chunks, free_name

WINDOW_WORDS = 10
# Benchmark text searched for in one pass, in bytes; a larger benchmark takes more passes over the documents.
BLOCK_BYTES = 64 * 1024 * 1024

# Letters (A-Z in lower case), digits and all characters beyond ASCII form words.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))

MATCH_TYPE = "struct<n_words:bigint,spans:array<struct<start:bigint,end:bigint>>,items:array<string>>"
MATCH_ARROW = pa.struct([("n_words", pa.int64()),
                         ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                         ("items", pa.list_(pa.string()))])


def match_words(text: str | None) -> list[bytes]:
    """The words compared between documents and benchmark items."""
    return (text or "").encode().translate(WORD_BYTES).split()


@dataclass
class Suffixes:
    """The benchmark suffixes to look for, as word numbers, grouped by the length that makes a match.

    ``wanted`` maps a match length to its distinct word sequences and, for
    each, the items it occurs in.
    """

    vocabulary: dict[bytes, int]
    wanted: dict[int, tuple[np.ndarray, list[list[str]]]]


def benchmark_suffixes(items: list[tuple[str | None, str | None]], window: int = WINDOW_WORDS) -> Suffixes:
    """Number the words of (item id, text) rows and list every suffix by the ``window`` words it starts with.

    An item shorter than the window is matched as a whole; an item without words never matches.
    """
    vocabulary: dict[bytes, int] = {}
    sequences: dict[int, dict[tuple[int, ...], set[str]]] = {}
    for item, text in items:
        numbers = [vocabulary.setdefault(word, len(vocabulary) + 1) for word in match_words(text)]
        length = min(window, len(numbers))
        for start in range(len(numbers) - length + 1 if numbers else 0):
            sequences.setdefault(length, {}).setdefault(tuple(numbers[start:start + length]), set()).add(str(item))
    return Suffixes(vocabulary, {length: (np.array(list(found), dtype=np.int64), [sorted(ids) for ids in found.values()])
                                 for length, found in sequences.items()})


def suffix_array(numbers: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``numbers`` in the order of the suffixes that start there, compared over ``depth`` entries or more.

    Ranks over k entries are paired to ranks over 2k until they settle.
    """
    rank, reach = numbers, 1
    while reach < depth:
        ahead = np.zeros_like(rank)
        ahead[:-reach] = rank[reach:]
        distinct, rank = np.unique(rank * (rank.max(initial=0) + 1) + ahead, return_inverse=True)
        if len(distinct) == len(rank):
            break
        reach *= 2
    return np.argsort(rank, kind="stable")


def _bound(numbers: np.ndarray, suffixes: np.ndarray, wanted: np.ndarray, after: bool) -> np.ndarray:
    """Binary search: for each wanted sequence the first suffix not before it, or with ``after`` the first beyond it."""
    low, high = np.zeros(len(wanted), dtype=np.int64), np.full(len(wanted), len(suffixes))
    steps = np.arange(wanted.shape[1])
    while (open_ := low < high).any():
        middle = (low + high) // 2
        seen = numbers[suffixes[np.minimum(middle, len(suffixes) - 1)][:, None] + steps]
        differ = seen != wanted
        first = differ.argmax(axis=1)
        row = np.arange(len(wanted))
        smaller = np.where(differ.any(axis=1), seen[row, first] < wanted[row, first], after)
        low = np.where(open_ & smaller, middle + 1, low)
        high = np.where(open_ & ~smaller, middle, high)
    return low


def find_matches(texts: list[list[bytes]], suffixes: Suffixes) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[list[str]]]:
    """All places where a wanted sequence occurs in a shard of texts.

    Returns the place (a word's position in the joined texts), the match
    length, the matched sequence's number, and the items of each sequence.
    """
    places, sizes, which, items = [], [], [], []
    words = chain.from_iterable(texts)
    total = sum(map(len, texts))
    numbers = np.fromiter(map(suffixes.vocabulary.get, words, repeat(0)), dtype=np.int64, count=total)
    # No match crosses into the next text: a zero follows each.
    numbers = np.insert(numbers, np.cumsum([len(t) for t in texts]), 0)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], numbers > 0, [0]])))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= min(suffixes.wanted, default=0)
    # Stretches of known words long enough to match, each with the zero after it.
    mark = np.zeros(len(numbers) + 1, dtype=np.int64)
    mark[starts[long]] += 1
    mark[np.minimum(ends[long] + 1, len(numbers))] -= 1
    origin = np.flatnonzero(np.cumsum(mark)[:-1] > 0)
    if len(origin):
        depth = max(suffixes.wanted)
        kept = numbers[origin]
        array = suffix_array(kept, depth)
        padded = np.concatenate([kept, np.zeros(depth, dtype=np.int64)])
        for length, (wanted, owners) in suffixes.wanted.items():
            low, high = (_bound(padded, array, wanted, after) for after in (False, True))
            hits = high - low
            at = np.arange(hits.sum()) - np.repeat(np.cumsum(hits) - hits, hits) + np.repeat(low, hits)
            places.append(origin[array[at]])
            sizes.append(np.full(len(at), length))
            which.append(np.repeat(np.arange(len(wanted)), hits) + len(items))
            items += owners
    join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, dtype=np.int64)
    return join(places), join(sizes), join(which), items


def match_texts(texts: list[list[bytes]], suffixes: Suffixes) -> list[tuple[list[tuple[int, int]], list[str]]]:
    """For each text its longest matched stretches, as (first word, word after the last), and the items they come from."""
    places, sizes, which, items = find_matches(texts, suffixes)
    firsts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    owner = np.searchsorted(firsts, places, side="right") - 1
    order = np.lexsort((places, owner))
    out: list[tuple[list[tuple[int, int]], list[str]]] = [([], []) for _ in texts]
    found: dict[int, set[int]] = {}
    for text, start, size, sequence in zip(*(x[order].tolist() for x in (owner, places - firsts[owner], sizes, which))):
        spans = out[text][0]
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], start + size))
        else:
            spans.append((start, start + size))
        found.setdefault(text, set()).add(sequence)
    for text, sequences in found.items():
        out[text][1].extend(sorted({item for s in sequences for item in items[s]}))
    return out


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and adjoining (start, end) spans joined, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def benchmark_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[list[tuple[str | None, str | None]]]:
    """The benchmark's (item id, text) rows in blocks of about ``block_bytes``, dealt by a hash of the text."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where(F.col("text").isNotNull())
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // block_bytes + 1
    for block in range(blocks):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()]


def search(text: Column, before: Column, suffixes: Broadcast) -> Column:
    """The matches of ``text`` with one block of the benchmark, joined with those found ``before``."""

    @F.arrow_udf(returnType=MATCH_TYPE)
    def searched(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        found = ((len(words), *matches) for part in chunks(match_words(t.as_py()) for t in texts)
                 for words, matches in zip(part, match_texts(part, suffixes.value)))
        rows = []
        for n_words, spans, items, old in ((*new, old) for new, old in zip(found, earlier.to_pylist())):
            if old and old["spans"]:
                spans = merge_spans([*spans, *((s["start"], s["end"]) for s in old["spans"])])
                items = sorted({*items, *old["items"]})
            rows.append({"n_words": n_words, "spans": [{"start": a, "end": b} for a, b in spans], "items": items})
        return pa.array(rows, MATCH_ARROW)

    return searched(text, before)


def with_matches(docs: DataFrame, benchmark: DataFrame, name: str, window: int = WINDOW_WORDS,
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with a column ``name``: the number of words, the matched stretches and the ids of the items matched.

    Null and empty texts have no words and no matches; an empty benchmark
    matches nothing.  Item ids are given as text, a null id as ``None``.
    Every pass over the documents holds one block of the benchmark in memory.
    """
    out = docs.withColumn(name, F.lit(None).cast(MATCH_TYPE))
    context = docs.sparkSession.sparkContext
    for block in benchmark_blocks(benchmark, block_bytes):
        shared = context.broadcast(benchmark_suffixes(block, window))
        out = out.withColumn(name, search(F.col("text"), F.col(name), shared))
    return out


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit``, the matched ``spans`` and ``items``."""
    found = with_matches(docs.select("doc_id", "text"), benchmark, "matches", window)
    hit = F.aggregate("matches.spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.select("doc_id", "matches.n_words", hit.alias("n_hit"), "matches.spans", "matches.items")


def keep_uncontaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs`` without any benchmark passage, all columns unchanged."""
    matches = free_name(docs, "matches")
    found = with_matches(docs, benchmark, matches, window)
    return found.where(F.size(f"{matches}.spans") == 0).select(*(F.col(f"`{c}`") for c in docs.columns))
