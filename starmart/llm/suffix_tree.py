"""Language-model scores of texts from a probabilistic suffix tree.

A state of the tree is a context of one or two preceding words.  A context
becomes a state only if it is frequent enough and its next words differ clearly
from what its suffix predicts.  A text is scored word by word, each by the
longest state that fits; what a state has not seen often is left to its suffix,
down to the word frequencies of the whole corpus.

The finished tree is a table of weights of runs of one to three words: a text's
score is the sum over all its runs.  The tree grows with the corpus, so it is
fitted by Spark; tasks hold its most frequent runs, and all others are joined.
Texts are scored one part of the corpus after another, so that the runs to be
joined never lie on the disks all at once.  Words and runs are known by 64-bit
hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.text import LOWER_ASCII, chunks, segment_sums
from starmart.session import fresh_work_path, settings
from starmart.sources.sinks import materialize, temporary_table

# How often a context must occur to become a state, and a word after it to be listed there.
MIN_CONTEXT = 20
MIN_NEXT = 2
# Log-likelihood (natural) that a state must gain over its suffix in the training text.
MIN_GAIN = 20.0
# Tokens' worth of weight that a state leaves to its suffix.
PRIOR = 5.0
# The most frequent words and runs of words, looked up in memory by every task; all others are joined.
FREQUENT_RUNS = 2_000_000
# Runs of words counted together by one task.
COUNTED_RUNS = 2_000_000
# Rows that a task hands over at once.
BATCH_ROWS = 50_000
# A corpus of more training tokens is scored in so many parts, each of which needs the disks for itself only.
SCORED_AT_ONCE = 1_000_000
PARTS = 4
# Training tokens for each bucket of the stored tree: bounds the runs that one task looks up there.
BUCKET_TOKENS = 2_000_000
# Bits that tell which runs may be in a table, so that most others need no join.
FILTER_BITS = 2**27
# Where a key has the numbers of its own bits.
FILTER_SHIFTS = (28, 34, 40, 46)
# Bytes of text handled together.
CHUNK_BYTES = 1_000_000
# Each stored table is complete, so what was shuffled for it is removed at once and does not add up on the disks.
FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

# Stands for the end of a text: white space never occurs inside a word.
END = b"\n"
# The same between joined texts: no UTF-8 text has this byte.
END_MARK = b" \xff "
BLANKS = bytes(c in b" \t\n\v\f\r" for c in range(256))
# The first 0 to 8 bytes of a number.
FIRST_BYTES = np.array([2 ** (8 * n) - 1 for n in range(9)], dtype=np.uint64)
# Longer words are hashed one by one.
LONG_WORD = 64

SCORED_TYPE = T.StructType([
    T.StructField("n_tokens", T.LongType()), T.StructField("n_known", T.LongType()), T.StructField("base", T.DoubleType()),
    T.StructField("model", T.DoubleType()), T.StructField("runs", T.ArrayType(T.LongType())),
])


def tokens(text: str | None) -> list[bytes]:
    """The lower-case (A-Z) words of a text and one end token; a null text has the end only."""
    return [*(text or "").encode().translate(LOWER_ASCII).split(), END]


def mixed(numbers: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned ``numbers`` over the whole result; different numbers stay different."""
    numbers = (numbers ^ (numbers >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    numbers = (numbers ^ (numbers >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return numbers ^ (numbers >> np.uint64(32))


def token_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The numbers that stand for the :func:`tokens` of all ``texts``, and how many tokens each text has."""
    data = b"".join([b" ", *(part for text in texts for part in (text, END_MARK)), b" " * 8]).translate(LOWER_ASCII)
    blank = np.frombuffer(data.translate(BLANKS), dtype=bool)
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    # The eight bytes from each place on, as one number.
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    keys = mixed(mixed(sizes.astype(np.uint64)) ^ (eights[starts] & FIRST_BYTES[np.minimum(sizes, 8)]))
    longer = np.flatnonzero(sizes > 8)
    for at in range(8, LONG_WORD, 8):
        left = sizes[longer] - at
        keys[longer] = mixed(keys[longer] ^ (eights[starts[longer] + at] & FIRST_BYTES[np.minimum(left, 8)]))
        longer = longer[left > 8]
    for i in longer.tolist():
        keys[i] = xxhash.xxh64_intdigest(data[starts[i]:starts[i] + sizes[i]])
    ends = np.flatnonzero(np.frombuffer(data, dtype=np.uint8)[starts] == END_MARK[1])
    return keys.view(np.int64), np.diff(ends, prepend=-1)


END_KEY = token_keys([b""])[0][0]


def numbered(texts: Iterable[pa.Scalar]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """:func:`token_keys` of ``texts``, some texts at a time."""
    return map(token_keys, chunks(((text.as_py() or "").encode() for text in texts), CHUNK_BYTES))


def run_keys(prefix: np.ndarray, suffix: np.ndarray, size: int) -> np.ndarray:
    """The numbers of runs of ``size`` words, from those of the runs without their last and without their first word."""
    turn, bits = np.uint64(11 * size), prefix.view(np.uint64)
    return ((bits << turn) | (bits >> (np.uint64(64) - turn))).view(np.int64) ^ suffix


def run_key(size: int) -> Column:
    """:func:`run_keys` of the columns ``prefix`` and ``suffix``."""
    return F.expr(f"(shiftleft(prefix, {11 * size}) | shiftrightunsigned(prefix, {64 - 11 * size})) ^ suffix")


def runs(keys: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The word before each word, the keys of the two-word runs that end there, and where three-word runs end.

    A text begins after the end of another one.
    """
    starts = np.cumsum(lengths) - lengths
    before = np.roll(keys, 1)
    before[starts] = END_KEY
    inner = np.ones(len(keys), dtype=bool)
    inner[starts] = False
    return before, run_keys(before, keys, 2), np.flatnonzero(inner)


def batches_of(names: list[str], *columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Long ``columns`` in small batches, since Spark takes each as a whole."""
    for at in range(0, len(columns[0]), BATCH_ROWS):
        yield pa.RecordBatch.from_arrays([pa.array(column[at:at + BATCH_ROWS]) for column in columns], names)


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each token occurs in ``docs``: ``key`` and ``n``, counted within tasks before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, held = [], 0
        for batch in batches:
            for keys, _ in numbered(batch["text"]):
                seen.append(keys)
                held += len(keys)
                if held > COUNTED_RUNS:
                    yield from packed(seen)
                    seen, held = [], 0
        if seen:
            yield from packed(seen)

    def packed(seen: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        return batches_of(["key", "n"], *np.unique(np.concatenate(seen), return_counts=True))

    return docs.select("text").mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))


@contextmanager
def shared(spark: SparkSession, value: Any) -> Iterator[Broadcast]:
    """``value`` for all tasks that run within the block; every machine then removes its copy."""
    broadcast = spark.sparkContext.broadcast(value)
    try:
        yield broadcast
    finally:
        broadcast.destroy()


def key_filters(table: DataFrame, *least: int) -> list[np.ndarray]:
    """For each count in ``least``, four bits for every ``key`` of ``table`` whose ``n`` is at least that.

    The number of bits is fixed, so a large table sets those of other keys too.
    """
    own = F.expr(" | ".join(f"shiftleft(1L, cast(shiftright(key, {by}) & 63L AS int))" for by in FILTER_SHIFTS))
    found = (table.groupBy(F.expr(f"shiftright(key & {FILTER_BITS - 1}L, 6)").alias("at"))
             .agg(*(F.coalesce(F.bit_or(F.when(F.col("n") >= n, own)), F.lit(0)).alias(f"bits_{n}") for n in least)).toArrow())
    filters = []
    for n in least:
        bits = np.zeros(FILTER_BITS // 64, dtype=np.int64)
        bits[found["at"].to_numpy()] = found[f"bits_{n}"].to_numpy()
        filters.append(bits)
    return filters


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the table of :func:`key_filters` may have ``keys``; a no is certain."""
    found = bits[(keys & (FILTER_BITS - 1)) >> 6]
    held = found >> ((keys >> FILTER_SHIFTS[0]) & 63)
    for by in FILTER_SHIFTS[1:]:
        held &= found >> ((keys >> by) & 63)
    return held & 1 == 1


def run_counts(docs: DataFrame, size: int, filters: Broadcast, shares: int, share: int) -> DataFrame:
    """How often each run of ``size`` words (2 or 3) follows a frequent context: ``prefix``, ``suffix`` and ``n``.

    ``filters`` tell which shorter runs occur ``MIN_CONTEXT`` and ``MIN_NEXT`` times.  Runs seen less than
    ``MIN_NEXT`` times are left out; a few after other contexts may be in.
    Only runs whose ``suffix`` is ``share`` modulo ``shares``, a power of two, are counted.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, held = [], 0
        contexts, repeated = filters.value
        for batch in batches:
            for keys, lengths in numbered(batch["text"]):
                before, two, inner = runs(keys, lengths)
                prefix, suffix = (before, keys) if size == 2 else (two[inner - 1], two[inner])
                # A run is no more frequent than its end.
                kept = may_hold(contexts, prefix) & may_hold(repeated, suffix) & (suffix & (shares - 1) == share)
                seen.append((prefix[kept], suffix[kept]))
                held += len(seen[-1][0])
                if held > COUNTED_RUNS:
                    yield from packed(seen)
                    seen, held = [], 0
        if held:
            yield from packed(seen)

    def packed(seen: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        prefix, suffix = map(np.concatenate, zip(*seen))
        # Runs with the same end stand together, which compresses well.
        order = np.argsort((suffix & -2**32) | (prefix & (2**32 - 1)))
        prefix, suffix = prefix[order], suffix[order]
        first = np.flatnonzero(np.append(True, (prefix[1:] != prefix[:-1]) | (suffix[1:] != suffix[:-1])))
        return batches_of(["prefix", "suffix", "n"], prefix[first], suffix[first], np.diff(first, append=len(prefix)))

    return (docs.select("text").mapInArrow(count, "prefix bigint, suffix bigint, n bigint").repartition("suffix")
            .groupBy("suffix", "prefix").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_NEXT))


def find_states(listed: DataFrame, contexts: DataFrame) -> DataFrame:
    """The contexts whose next words diverge from their suffix's prediction.

    ``listed`` has the runs with ``expected``, the suffix's prediction;
    ``contexts`` has those that are one word shorter (``key`` and ``n``).
    Returns ``prefix``, ``total``, its count, and ``left``, the weight that the state leaves to its suffix.
    """
    weight = F.col("total") + PRIOR
    # The sum of n * ln(n / weight / expected), taken apart so that each context is joined once.
    return (listed.groupBy("prefix").agg(F.sum(F.col("n") * F.log(F.col("n") / F.col("expected"))).alias("gain"),
                                         F.sum("n").alias("told"), F.sum("expected").alias("foretold"))
            .join(contexts.where(F.col("n") >= MIN_CONTEXT).select(F.col("key").alias("prefix"), F.col("n").alias("total")), "prefix")
            .where(F.col("gain") - F.col("told") * F.log(weight) >= MIN_GAIN)
            .select("prefix", "total", ((1 - F.col("told") / weight) / F.greatest(1 - F.col("foretold"), F.lit(1e-9))).alias("left")))


def fit_tree(docs: DataFrame, counts: DataFrame, total: int, new: int, table: str, buckets: int) -> DataFrame:
    """Fit the tree to the texts of ``docs``: ``key`` of a run of words, its ``weight`` (log10) and its count ``n``.

    A word has the weight of its frequency beyond that of an unknown one, and
    its count also as ``word_n``, which is 0 for longer runs.  A state's own run
    has the weight that it leaves to its suffix; the run with a listed next
    word has what that word gains beyond it.

    The tree is stored as ``table``, in ``buckets`` by key: joins need not shuffle it again.
    """
    none = F.lit(0).cast("long").alias("word_n")
    tree = [counts.select("key", F.log10(F.col("n") / new).alias("weight"), "n", F.col("n").alias("word_n"))]
    contexts, expected = counts, counts.select(F.col("key").alias("suffix"), (F.col("n") / F.lit(float(total + new))).alias("expected"))
    for size in (2, 3):
        with shared(docs.sparkSession, key_filters(contexts, MIN_CONTEXT, MIN_NEXT)) as filters:
            # Most runs have two words; half of them at a time take half the disks.
            shares = 2 if size == 2 else 1
            listed = reduce(DataFrame.unionAll, [materialize(run_counts(docs, size, filters, shares, share).join(expected, "suffix"), "runs")
                                                 for share in range(shares)])
        states = materialize(find_states(listed, contexts), "states")
        grown = listed.join(states, "prefix", "left")
        chance = F.col("n") / (F.col("total") + PRIOR)
        # A state's own run is one word shorter than those that it lists.
        tree[-1] = tree[-1].unionAll(states.select(F.col("prefix").alias("key"), F.log10("left").alias("weight"), F.col("total").alias("n"), none))
        tree.append(grown.where("left IS NOT NULL")
                    .select(run_key(size).alias("key"), F.log10(chance / F.col("expected") / F.col("left")).alias("weight"), "n", none))
        contexts = listed.select(run_key(size).alias("key"), "n")
        expected = grown.select(run_key(size).alias("suffix"), F.coalesce(chance, "expected").alias("expected"))
    # One after another, when all runs are counted: each step then has the disks for itself.
    for part in tree:
        merged = part.repartition(buckets, "key").groupBy("key").agg(
            F.sum("weight").alias("weight"), F.max("n").alias("n"), F.max("word_n").alias("word_n"))
        merged.write.format("parquet").mode("append").bucketBy(buckets, "key").saveAsTable(table)
    return docs.sparkSession.table(table)


@dataclass
class FrequentRuns:
    """Sorted keys of the tree's most frequent runs (ending with an unreachable one), their weights and word counts, and a filter of the others."""

    keys: np.ndarray
    weights: np.ndarray
    word_counts: np.ndarray
    others: np.ndarray

    def look_up(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The weights and word counts of ``wanted``, 0 for runs not held here, and which of those may be among the others."""
        # Sorted keys are found much faster.
        order = np.argsort(wanted)
        at = np.empty_like(order)
        at[order] = np.searchsorted(self.keys[:-1], wanted[order])
        held = self.keys[at] == wanted
        at[~held] = len(self.keys) - 1
        return self.weights[at], self.word_counts[at], ~held & may_hold(self.others, wanted)


def split_tree(tree: DataFrame) -> tuple[FrequentRuns, DataFrame]:
    """The most frequent runs of ``tree``, to be held in memory, and the table of all others."""
    sizes = tree.groupBy("n").count().toPandas().sort_values("n", ascending=False)
    beyond = sizes["n"][sizes["count"].cumsum() > FREQUENT_RUNS]
    most = int(beyond.iloc[0]) if len(beyond) else 0
    held = tree.where(F.col("n") > most).select("key", "weight", "word_n").toArrow()
    keys = held["key"].to_numpy()
    order = np.argsort(keys)
    counts, others = held["word_n"].to_numpy()[order], tree.where(F.col("n") <= most)
    return FrequentRuns(np.append(keys[order], np.iinfo(np.int64).max), np.append(held["weight"].to_numpy()[order], 0.0),
                        np.append(counts, 0).astype(np.min_scalar_type(counts.max(initial=0))), *key_filters(others, 0)), others


def scored(text: Column, tree: Broadcast) -> Column:
    """Sums over the frequent words and runs of ``text``, and the words and runs still to be looked up."""

    @F.arrow_udf(returnType=SCORED_TYPE)
    def score(batch: pa.Array) -> pa.Array:
        sums, lengths, others = [np.zeros((0, 4))], [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        for keys, sizes in numbered(batch):
            _, two, inner = runs(keys, sizes)
            # One row per word: the runs of one, two and three words that end there; a text's first word ends none of three.
            ending = np.stack([keys, two, np.full_like(two, np.iinfo(np.int64).max)], axis=1)
            ending[inner, 2] = run_keys(two[inner - 1], two[inner], 3)
            gains, counts, open_ = (found.reshape(ending.shape) for found in tree.value.look_up(ending.ravel()))
            open_[np.cumsum(sizes) - sizes, 2] = False
            known = counts[:, 0].astype(np.float64)
            sums.append(segment_sums(np.stack([known > 0, np.log10(known + 1), gains.sum(axis=1), open_.sum(axis=1)], axis=1), sizes))
            lengths.append(sizes)
            others.append(ending[open_])
        n_tokens, (n_known, base, model, n_open) = np.concatenate(lengths), np.concatenate(sums).T
        ends = pa.array(np.append(0, np.cumsum(n_open.astype(np.int64))), pa.int32())
        return pa.StructArray.from_arrays(
            [pa.array(n_tokens), pa.array(n_known.astype(np.int64)), pa.array(base), pa.array(model),
             pa.ListArray.from_arrays(ends, pa.array(np.concatenate(others)))], names=SCORED_TYPE.names)

    return score(text)


def whole_scores(rows: DataFrame, others: DataFrame, total: int, distinct: int, new: int) -> DataFrame:
    """The scores of texts from their sums over frequent runs, ``rows``, and the table of all ``others``."""
    # The runs of a bucket fit in memory, so neither side need be sorted.
    joined = (rows.select("row", F.explode("runs").alias("key")).hint("shuffle_hash").join(others, "key").groupBy("row")
              .agg(F.sum("weight").alias("more_model"), F.sum(F.log10(F.col("word_n") + 1)).alias("more_base"),
                   F.count_if(F.col("word_n") > 0).alias("more_known")))

    def whole(found: str, more: str) -> Column:
        return F.col(found) + F.coalesce(more, F.lit(0))

    return rows.join(joined, "row", "left").select(
        "doc_id", "n_tokens", whole("n_known", "more_known").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (whole("base", "more_base") - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"),
        (whole("model", "more_model") + F.col("n_tokens") * F.log10(F.lit(new / (total + new)))).alias("score"))


def score_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every row of ``docs`` with a tree and word frequencies learnt from the texts of ``training``.

    The model's words are those of the training texts and one unknown word,
    which gets the weight of all words seen once.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens that occur in
    training), ``train_tokens``, ``base_score`` (add-one word frequencies) and
    ``score`` (the model), both log10-probabilities of the whole text.  Null
    texts are scored as empty ones, repeated rows each on their own.
    """
    spark = docs.sparkSession
    scores = fresh_work_path(spark, "scores")
    with settings(spark, FREE_SHUFFLES), temporary_table(spark, "suffix_tree") as table:
        counts = materialize(word_counts(training), "word_counts")
        total, distinct, single = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1)).first()
        new = max(single, 1)
        parts, buckets = 1, 1
        if total > SCORED_AT_ONCE:
            # With fewer buckets than partitions, Spark would shuffle the tree for each join.
            parts, buckets = PARTS, max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // BUCKET_TOKENS)
        # Which runs count as frequent decides only where they are looked up.
        frequent, others = split_tree(fit_tree(training, counts, total, new, table, buckets))
        with shared(spark, frequent) as held:
            for part in range(parts):
                own = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) == part)
                with temporary_table(spark, "scored") as scored_part:
                    (own.select("doc_id", F.monotonically_increasing_id().alias("row"), scored(F.col("text"), held).alias("s"))
                     .select("doc_id", "row", "s.*").write.format("parquet").saveAsTable(scored_part))
                    whole_scores(spark.table(scored_part), others, total, distinct, new).write.mode("append").parquet(scores)
    return spark.read.parquet(scores)
