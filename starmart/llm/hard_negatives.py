"""Hard negatives for contrastive training: rows of another label that score almost as high as a true match.

Scores are exact integer inner products, found with the Four Russians'
method.  A query's components are summed once for all 256 subsets of every
eight dimensions.  The index holds each vector as bit planes: for every binary
digit, one byte per eight dimensions.  A byte looks up the sum of the query's
components where that digit is set; the digits' sums are shifted and added.

Queries are taken in blocks of bounded size, and each block passes over the
whole index twice: for the best positives, then for the negatives that fit them.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import fresh_work_path
from starmart.sources.sinks import materialize

# Components become floor(SCALE * x).
SCALE = 256
POSITIVES = 5
NEGATIVES = 5
# A negative scores at least this many hundredths of the positive's score, and no more than the positive.
LEAST_PERCENT = 80
# Queries scored in one pass over the index, and index rows scored together.
BLOCK_QUERIES = 2048
BLOCK_ROWS = 128
# Dimensions that one table lookup covers.
GROUP = 8

NO_SCORE = np.iinfo(np.int64).min
MINED = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")


class Queries(NamedTuple):
    """The rows searched for, one entry each, and their integer components."""

    row: np.ndarray
    vec_id: np.ndarray
    label: np.ndarray
    values: np.ndarray


class Searches(NamedTuple):
    """Which scores each search takes (both ends included), of rows with the query's label or with any other."""

    query: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    keep: int


def bit_planes(values: np.ndarray, digits: int) -> np.ndarray:
    """Rows of integers as bytes: per binary digit (two's complement, lowest first), one byte for every eight columns."""
    planes = (values[:, None, :] >> np.arange(digits)[None, :, None]) & 1
    return np.packbits(planes.astype(np.uint8), axis=2, bitorder="little")


def subset_sums(queries: np.ndarray) -> np.ndarray:
    """For every eight columns, the sums over all 256 subsets of them: shape (groups, 256, queries)."""
    padded = np.pad(queries, ((0, 0), (0, -queries.shape[1] % GROUP)))
    columns = padded.T.reshape(-1, GROUP, len(queries))
    sums = np.zeros((len(columns), 1, len(queries)), dtype=np.int64)
    for place in range(GROUP):
        sums = np.concatenate([sums, sums + columns[:, place, None, :]], axis=1)
    return sums


def scores(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Inner products of index rows (as bit planes) with all queries (as subset sums), one row per index row."""
    total = np.zeros((len(planes), sums.shape[2]), dtype=np.int64)
    for digit in reversed(range(planes.shape[1])):
        part = sum(table[planes[:, digit, group]] for group, table in enumerate(sums))
        # The highest digit of a two's complement number counts as negative.
        total = (total << 1) + part if digit < planes.shape[1] - 1 else -part
    return total


class Best:
    """The highest scores of each search so far; equal scores go to the smaller id."""

    def __init__(self, searches: int, keep: int):
        self.keep = keep
        self.search, self.vec_id, self.score = (np.zeros(0, dtype=np.int64) for _ in range(3))
        # What a row has to reach to count.
        self.enough = np.full(searches, NO_SCORE + 1)

    def add(self, found: np.ndarray, ids: np.ndarray) -> None:
        """Take in the scores of further rows, one column per search."""
        row, search = np.nonzero(found >= self.enough)
        if not len(row):
            return
        search, vec_id, score = (np.concatenate(pair) for pair in (
            (self.search, search), (self.vec_id, ids[row]), (self.score, found[row, search])))
        order = np.lexsort((vec_id, ~score, search))
        search = search[order]
        place = np.arange(len(search)) - np.searchsorted(search, search)
        kept = place < self.keep
        self.search, self.vec_id, self.score = search[kept], vec_id[order][kept], score[order][kept]
        last = place[kept] == self.keep - 1
        self.enough[self.search[last]] = self.score[last]


def index_vectors(vectors: DataFrame, is_query: Column, scale: int = SCALE) -> tuple[DataFrame, int]:
    """The searchable rows as bit planes, written to shared storage, and the number of binary digits.

    Rows without a label or vector, and those with a null, NaN or infinite
    component, are left out.  Shorter vectors count as filled up with zeros.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    values = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = (vectors.where(F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
            .select("vec_id", "label", values.alias("values"), F.coalesce(is_query, F.lit(False)).alias("is_query")))
    size, low, high = rows.agg(F.max(F.size("values")), F.min(F.array_min("values")), F.max(F.array_max("values"))).first()
    width, digits = size or 1, max((low or 0), (high or 0), key=abs).bit_length() + 1
    filled = F.concat("values", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("values")))

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["values"].flatten().to_numpy().reshape(-1, width)
            planes = pa.array([row.tobytes() for row in bit_planes(values, digits)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, planes], [*batch.schema.names, "planes"])

    numbered = rows.withColumn("values", filled).withColumn("row", F.monotonically_increasing_id())
    fields = ", ".join(f"`{name}` {kind}" for name, kind in numbered.dtypes)
    packed = numbered.mapInArrow(pack, fields + ", planes binary")
    return materialize(packed.withColumn("values", F.when(F.col("is_query"), F.col("values"))), "vector_index"), digits


def search(index: DataFrame, digits: int, queries: Queries, wanted: Searches) -> DataFrame:
    """The best rows of the whole index for each search: ``search`` (its number), ``vec_id``, ``score`` and ``rank``."""

    def score_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, top = subset_sums(queries.values), Best(len(wanted.query), wanted.keep)
        for whole in batches:
            for start in range(0, len(whole), BLOCK_ROWS):
                rows = whole.slice(start, BLOCK_ROWS)
                row, ids, labels = (rows[name].to_numpy(zero_copy_only=False)[:, None] for name in ("row", "vec_id", "label"))
                planes = np.frombuffer(b"".join(rows["planes"].to_pylist()), dtype=np.uint8).reshape(len(rows), digits, -1)
                fits = ((labels == queries.label) == wanted.same_label) & (row != queries.row)
                found = np.where(fits, scores(planes, sums), NO_SCORE)[:, wanted.query]
                top.add(np.where((found >= wanted.low) & (found <= wanted.high), found, NO_SCORE), ids[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(top.search), pa.array(top.vec_id), pa.array(top.score)], ["search", "vec_id", "score"])

    found = index.select("row", "vec_id", "label", "planes").mapInArrow(score_rows, "search long, vec_id long, score long")
    ranked = Window.partitionBy("search").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= wanted.keep)


def negatives_of(index: DataFrame, digits: int, queries: Queries, positives: int, negatives: int, least_percent: int) -> DataFrame:
    """Hard negatives of one block of queries."""
    every = np.arange(len(queries.row))
    any_score = np.full(len(every), NO_SCORE + 1), np.full(len(every), np.iinfo(np.int64).max)
    matches = search(index, digits, queries, Searches(every, *any_score, True, positives)).toPandas()
    query, score = matches["search"].to_numpy(), matches["score"].to_numpy()
    found = search(index, digits, queries, Searches(query, -(-least_percent * score // 100), score, False, negatives))
    matches = matches.assign(anchor_id=queries.vec_id[query], search=range(len(matches)))
    known = index.sparkSession.createDataFrame(
        list(matches[["search", "anchor_id", "vec_id", "score"]].itertuples(index=False, name=None)),
        "search long, anchor_id long, positive_id long, positive_score long")
    return found.join(F.broadcast(known), "search").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def hard_negatives(vectors: DataFrame, is_query: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least_percent: int = LEAST_PERCENT, scale: int = SCALE) -> DataFrame:
    """For each row of ``vectors`` (``vec_id``, ``embedding``, ``label``) that ``is_query``, its hard negatives.

    The query's positives are the ``positives`` other rows of its label that
    score highest.  For each of them, the ``negatives`` best rows of other
    labels are returned whose score is between ``least_percent`` hundredths of
    the positive's and all of it.  Equal scores go to the smaller ``vec_id``.
    A repeated row is a row of its own: it can be the positive of its twin.
    Without queries or matches there are no rows.
    """
    spark = vectors.sparkSession
    index, digits = index_vectors(vectors, is_query, scale)
    asked = index.where("is_query")
    blocks = -(-asked.count() // BLOCK_QUERIES)
    path = fresh_work_path(spark, "hard_negatives")
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("row"), F.lit(blocks)) == block).select("row", "vec_id", "label", "values").toPandas()
        if len(rows):
            queries = Queries(*(rows[name].to_numpy() for name in ("row", "vec_id", "label")), np.stack(rows["values"]))
            negatives_of(index, digits, queries, positives, negatives, least_percent).write.parquet(posixpath.join(path, f"block={block}"))
    return spark.read.parquet(path).drop("block") if blocks else spark.createDataFrame([], MINED)
