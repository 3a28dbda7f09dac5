"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Two fingerprints within a few bits of each other share a point that lies in a
small Hamming ball around both.  Every fingerprint is therefore entered under
the points of its balls, segment by segment, and those that meet are checked
and linked.  An entry's key holds the other segments' bits too, so a table
bucket can only hold the fingerprints around one point: a large group of near
copies is spread over many small buckets and is never compared pair by pair.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.components import components
from starmart.llm.text import LOWER_ASCII, free_name, segment_sums
from starmart.sources.sinks import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
BITS = 64
SEGMENT_BITS = 32

# One bit of every byte of a 64-bit hash: shifted hashes add up in eight byte-wide counters at once.
LANES = np.uint64(0x0101010101010101)
LANE_LIMIT = 255


def shingle_hashes(text: str | None, size: int) -> list[int]:
    """XXH64 of every run of ``size`` words, repeats included; a shorter text is one run, an empty one has none."""
    words = (text or "").encode().translate(LOWER_ASCII).split()
    if not words:
        return []
    if len(words) <= size:
        return [xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)]
    line = b" ".join(words)
    starts = np.cumsum([0, *map(len, words)]) + np.arange(len(words) + 1)
    digest = xxhash.xxh64_intdigest
    return [digest(line[a:b], HASH_SEED) for a, b in zip(starts.tolist(), (starts[size:] - 1).tolist())]


def majority_bits(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each run of hashes, the 64-bit number whose bits are set in over half of them."""
    # Sum runs of at most 255 hashes in byte lanes, then those sums per text.
    parts = -(-lengths // LANE_LIMIT)
    sizes = np.full(parts.sum(), LANE_LIMIT)
    full = lengths > 0
    sizes[(np.cumsum(parts) - 1)[full]] = (lengths - (parts - 1) * LANE_LIMIT)[full]
    starts = np.cumsum(sizes) - sizes
    out = np.zeros(len(lengths), dtype=np.uint64)
    if not len(starts):
        return out
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & LANES, starts)
        counts = segment_sums(lanes.view(np.uint8).reshape(-1, 8).astype(np.float64), parts)
        majority = (2 * counts > lengths[:, None]).astype(np.uint8)
        out |= majority.reshape(-1).view("<u8") << np.uint64(bit)
    return out


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash fingerprint of ``text`` as a 64-bit integer; 0 for null texts and texts without words."""

    @F.arrow_udf(returnType=T.LongType())
    def simhash(texts: pa.Array) -> pa.Array:
        out, start = [], 0
        while start < len(texts) or not out:
            hashes, lengths = [], []
            while start < len(texts) and len(hashes) < 300_000:
                own = shingle_hashes(texts[start].as_py(), shingle_words)
                hashes += own
                lengths.append(len(own))
                start += 1
            out.append(majority_bits(np.array(hashes, dtype=np.uint64), np.array(lengths, dtype=np.int64)))
        return pa.array(np.concatenate(out).view(np.int64))

    return simhash(text)


def ball(radius: int) -> list[int]:
    """Bit patterns (as signed 64-bit integers) of at most ``radius`` flips, ordered by the segments they touch."""
    flips = [c for r in range(radius + 1) for c in combinations(range(BITS), r)]
    flips.sort(key=lambda c: [bit // SEGMENT_BITS for bit in c])
    return [int(np.array(sum(1 << bit for bit in c), dtype=np.uint64).view(np.int64)) for c in flips]


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links that connect all fingerprints at most ``max_bits`` bits apart, as columns ``a`` and ``b``.

    ``fingerprints`` has one column, ``fp``, of distinct values.  Stored
    entries use a ball of half the distance, look-ups one of the other half;
    each fingerprint that meets a stored one is linked to the bucket's first,
    which keeps connections whole with one link per entry.
    """
    stored, looked_up = ball(max_bits // 2), ball(-(-max_bits // 2))
    near = set(stored)
    entries = fingerprints.select("fp", F.explode(F.array(*(F.struct(F.lit(p).alias("flip"), F.lit(p in near).alias("stored"))
                                                            for p in looked_up))).alias("e"))
    bucket = Window.partitionBy("point")
    return (entries.select("fp", F.col("fp").bitwiseXOR(F.col("e.flip")).alias("point"), "e.stored")
            .select("fp", F.min(F.when(F.col("stored"), F.col("fp"))).over(bucket).alias("first"))
            .where("first != fp AND bit_count(first ^ fp) <= " + str(int(max_bits)))
            .select(F.col("first").alias("a"), F.col("fp").alias("b")).distinct())


def duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fp``, ``component`` (its group) and ``component_id``, the smallest ``doc_id`` there.

    Documents are linked when their fingerprints differ in ``max_bits`` bits
    at most.  Null ids are ignored when a group's smallest id is sought.
    Texts without words all have fingerprint 0 and form a group.
    """
    prints = materialize(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fp")), "fingerprints")
    classes = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    reached = components(fingerprint_links(classes.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    classes = classes.join(reached, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    smallest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = classes.join(smallest, "component").select("fp", "component", "component_id")
    return prints.join(classes, "fp").select("doc_id", "fp", "component", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group the document with the smallest ``doc_id`` stays.

    Where several rows have one ``doc_id``, each is judged by its own text, and
    one of those that tie stays.  Rows without a ``doc_id`` stay.
    """
    groups = materialize(duplicate_groups(docs, shingle_words, max_bits), "groups")
    repeated = materialize(groups.groupBy("doc_id").count().where("doc_id IS NOT NULL AND count > 1").select("doc_id"), "repeated_ids")
    removed = groups.where("doc_id != component_id").select("doc_id").distinct()
    if repeated.isEmpty():
        kept = docs.join(removed, "doc_id", "left_anti")
    else:
        fp, group, first = (free_name(docs, name) for name in ("fp", "group", "first"))
        of_print = groups.select(F.col("fp").alias(fp), F.col("component").alias(group), F.col("component_id").alias(first)).distinct()
        judged = docs.join(repeated, "doc_id", "left_semi").withColumn(fp, fingerprint(F.col("text"), shingle_words)).join(of_print, fp)
        kept = (docs.join(removed.unionByName(repeated), "doc_id", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))
                .unionByName(judged.where(F.col("doc_id") == F.col(first)).dropDuplicates([group])
                             .select(*(F.col(f"`{c}`") for c in docs.columns))))
    return kept.select(*(F.col(f"`{c}`") for c in docs.columns))
