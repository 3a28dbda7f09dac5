"""Language identification with one character language model per language.

The models are interpolated Kneser-Ney n-gram models over the letters of
words.  All languages share one sorted array of n-gram hashes per order, with
one column of weights per language, so a text is scored against every language
in one look-up.  The language with the lowest cross-entropy per letter wins; a
text that even its best language finds far less likely than its own held-back
texts is not accepted.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.text import WordScores, free_name

ORDER = 4
DISCOUNT = 0.75
SAMPLE_DOCS = 400
# A text counts as typical up to this multiple of the largest deviation among the held-back texts.
SLACK = 2.5
# Letters beyond which a text's cross-entropy is taken as settled.
SETTLED = 100

# ASCII letters in lower case; every other ASCII character ends a word; bytes of other characters stay.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))

UNDETERMINED = "und"
PREDICTION_TYPE = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType()),
                                T.StructField("entropy", T.DoubleType()), T.StructField("n_letters", T.LongType()),
                                T.StructField("accepted", T.BooleanType())])


def letter_words(text: str | None) -> list[bytes]:
    """The lower-case words of a text, without digits and ASCII punctuation; none if it has no letter at all."""
    text = (text or "").lower()
    words = text.encode().translate(LETTERS).split()
    if not words or text.isascii() or any(map(str.isalpha, text)):
        return words
    return []


@dataclass
class Grams:
    """The n-grams of one order: sorted hashes, and per language the direct weight and the weight left to shorter ones."""

    hashes: np.ndarray
    direct: np.ndarray
    left: np.ndarray


@dataclass
class LanguageModels:
    """Everything prediction needs; ``typical`` and ``largest`` describe each language's held-back texts."""

    languages: list[str]
    orders: list[Grams]
    floor: np.ndarray
    typical: np.ndarray
    largest: np.ndarray


def gram_hashes(words: list[bytes], order: int = ORDER) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Letters of the words with a blank on both sides, as positions and hashes.

    Returns, for every character of ``" word "``, its word, its place in it,
    and for each length 1 to ``order`` the hash of the n-gram that ends there
    (meaningful from place length - 1 on).
    """
    codes = np.frombuffer((" " + "  ".join(w.decode(errors="replace") for w in words) + " ").encode("utf-32-le"),
                          dtype=np.uint32).astype(np.uint64)
    sizes = np.fromiter((len(w.decode(errors="replace")) + 2 for w in words), dtype=np.int64, count=len(words))
    word = np.repeat(np.arange(len(words)), sizes)
    place = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    grams, factor = [], 1
    running = np.zeros(len(codes), dtype=np.uint64)
    for length in range(1, order + 1):
        factor = factor * 0x9E3779B97F4A7C15 % 2**64
        shifted = np.zeros_like(codes)
        shifted[length - 1:] = codes[:len(codes) - length + 1]
        running = running + (shifted + np.uint64(1)) * np.uint64(factor)
        grams.append(running)
    return word, place, grams


def find(sorted_hashes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row of each wanted hash in a sorted array, and whether it is there."""
    at = np.minimum(np.searchsorted(sorted_hashes, wanted), len(sorted_hashes) - 1)
    return at, sorted_hashes[at] == wanted


def fit_grams(langs: list[str], words: list[bytes], counts: list[int], languages: list[str]) -> tuple[list[Grams], np.ndarray]:
    """Interpolated Kneser-Ney weights from words with their languages and counts.

    The highest order uses how often an n-gram was seen, shorter ones in how
    many different longer n-grams they end, except at the start of a word,
    where nothing longer exists and occurrences count.
    """
    column = {lang: i for i, lang in enumerate(languages)}
    lang = np.array([column[name] for name in langs])
    weight = np.array(counts, dtype=np.float64)
    word, place, hashes = gram_hashes(words)
    lang, weight = lang[word], weight[word]
    width = len(languages)
    orders: list[Grams] = []
    for length in range(1, ORDER + 1):
        # From a word's second character on; its leading blank is context only.
        here = (place >= length - 1) & (place >= 1)
        keys, row = np.unique(hashes[length - 1][here], return_inverse=True)
        cell = row * width + lang[here]
        seen = np.bincount(cell, weight[here], len(keys) * width).reshape(-1, width)
        if length < ORDER:
            longer = (place >= length) & (place >= 1)
            # A longer n-gram and a language in one number; the n-gram it ends with follows from either place it occurs.
            both = hashes[length][longer] ^ (lang[longer].astype(np.uint64) << np.uint64(48))
            _, one = np.unique(both, return_index=True)
            kind_cell = np.searchsorted(keys, hashes[length - 1][longer][one]) * width + lang[longer][one]
            ends = np.bincount(kind_cell, minlength=len(keys) * width).reshape(-1, width).astype(np.float64)
            seen = np.where(ends > 0, ends, seen)
        # The context of each n-gram: the n-gram one shorter that ends one character earlier.
        first = np.zeros(len(keys), dtype=np.int64)
        first[row] = np.flatnonzero(here)
        context = hashes[length - 2][first - 1] if length > 1 else np.zeros(len(keys), dtype=np.uint64)
        contexts, of = np.unique(context, return_inverse=True)
        total = np.zeros((len(contexts), width))
        kinds_after = np.zeros((len(contexts), width))
        np.add.at(total, of, seen)
        np.add.at(kinds_after, of, seen > 0)
        direct = np.where(seen > 0, (seen - DISCOUNT).clip(0) / np.maximum(total[of], 1), 0)
        left = np.where(total > 0, DISCOUNT * kinds_after / np.maximum(total, 1), 1.0)
        orders.append(Grams(keys, direct.astype(np.float32), np.ones((len(keys), width), np.float32)))
        if length == 1:
            floor = left[0]
        else:
            # A word's leading blank is a context without an n-gram of its own: it gets a row.
            shorter = orders[length - 2]
            missing = np.setdiff1d(contexts, shorter.hashes)
            joined = np.concatenate([shorter.hashes, missing])
            order = np.argsort(joined)
            pad = np.zeros((len(missing), width), np.float32)
            shorter.hashes = joined[order]
            shorter.direct = np.concatenate([shorter.direct, pad])[order]
            shorter.left = np.concatenate([shorter.left, pad + 1])[order]
            at, there = find(shorter.hashes, contexts)
            shorter.left[at[there]] = left[there]
    return orders, floor / max(len(orders[0].hashes), 2)


def word_log_probabilities(orders: list[Grams], floor: np.ndarray, words: list[bytes]) -> np.ndarray:
    """Natural log-probability of each word per language, and the number of characters predicted, as the last column."""
    word, place, hashes = gram_hashes(words, len(orders))
    before = None
    chance = np.broadcast_to(floor, (len(word), len(floor))).astype(np.float64)
    for length, grams in enumerate(orders, 1):
        at, there = find(grams.hashes, hashes[length - 1])
        there &= place >= length - 1
        if before is not None:
            context, known = before
            left = np.ones_like(chance)
            left[1:][known[:-1]] = orders[length - 2].left[context[:-1][known[:-1]]]
            usable = place >= length - 1
            chance = np.where(usable[:, None], chance * left, chance)
        chance = chance + np.where(there[:, None], grams.direct[at], 0)
        before = at, there
    told = place >= 1
    out = np.zeros((len(words), len(floor) + 1))
    starts = np.flatnonzero(place == 0)
    out[:, :-1] = np.add.reduceat(np.where(told[:, None], np.log(np.maximum(chance, 1e-30)), 0), starts, axis=0)
    out[:, -1] = np.add.reduceat(told.astype(np.float64), starts)
    return out


def entropies(scores: WordScores, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Cross-entropy per character in every language, and the characters counted, for each text."""
    sums = scores.sums(map(letter_words, texts))
    size = sums[:, -1]
    return -sums[:, :-1] / np.maximum(size, 1)[:, None], size


def deviations(best: np.ndarray, size: np.ndarray, typical: np.ndarray) -> np.ndarray:
    """How far cross-entropies lie above what is typical; short texts, which scatter more, count for less."""
    return (best - typical) * np.sqrt(np.minimum(size, SETTLED) / SETTLED)


def fit(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageModels:
    """Fit the models on about ``sample_docs`` labelled texts per language, chosen by a hash of the text.

    ``labelled`` has ``text`` and ``lang``; rows without either are left out.
    A fifth of the sample is held back to learn how likely typical texts are.
    The sample's bound keeps its word counts small enough for one machine.
    """
    labelled = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("lang", "text")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModels([], [], *(np.zeros(0),) * 3)
    languages = sorted(sizes)
    # Texts whose hash falls under the language's share of 2^31; the sample grows to its bound and no further.
    share = F.coalesce(*(F.when(F.col("lang") == lang, F.lit(math.ceil(2**31 * min(1.0, sample_docs / n))))
                         for lang, n in sizes.items()))
    draw = F.xxhash64("text", F.lit("sample"))
    sample = labelled.where(F.pmod(draw, F.lit(2**31)) < share).withColumn("held", F.pmod(F.shiftright(draw, 32), F.lit(5)) == 0)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[tuple[str, bytes], int] = {}
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                for word in letter_words(text):
                    counts[lang, word] = counts.get((lang, word), 0) + 1
            yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in counts], pa.string()),
                                              pa.array([k[1] for k in counts], pa.binary()),
                                              pa.array(list(counts.values()), pa.int64())], ["lang", "word", "n"])

    kept = sample.where(~F.col("held")) if max(sizes.values()) >= 20 else sample
    words = (kept.select("lang", "text").mapInArrow(count_words, "lang string, word binary, n bigint")
             .groupBy("lang", "word").agg(F.sum("n").alias("n")).toArrow())
    if not words.num_rows:
        return LanguageModels([], [], *(np.zeros(0),) * 3)
    orders, floor = fit_grams(*(words[c].to_pylist() for c in ("lang", "word", "n")), languages)
    models = LanguageModels(languages, orders, floor, np.zeros(len(languages)), np.full(len(languages), np.inf))
    held = sample.where("held").select("lang", predict(F.col("text"), models).alias("p")).where(F.col("p.lang") == F.col("lang"))
    rows = held.select("lang", "p.entropy", "p.n_letters").toPandas()
    for i, lang in enumerate(languages):
        own = rows[rows["lang"] == lang]
        if len(own) >= 10:
            models.typical[i] = own["entropy"].median()
            models.largest[i] = SLACK * deviations(own["entropy"], own["n_letters"], models.typical[i]).max()
    return models


def predict(text: Column, models: LanguageModels) -> Column:
    """Predict the language of ``text``: a struct of ``lang``, ``score``, ``entropy``, ``n_letters`` and ``accepted``.

    ``score`` is the winner's share among the languages, from 0 to 1.  Null
    texts and texts without a letter are ``und`` with score 0, and accepted is
    false; so is every text when there was nothing to learn from.
    """
    shared = text_models(models)

    @partial(F.arrow_udf, returnType=PREDICTION_TYPE)
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        m = shared.value
        scores = WordScores(partial(word_log_probabilities, m.orders, m.floor), len(m.languages) + 1)
        names = np.array([*m.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            if not m.languages:
                best, share, low, size = (np.zeros(len(batch)) for _ in range(4))
                winner, ok = np.full(len(batch), -1), np.zeros(len(batch), bool)
            else:
                per_letter, size = entropies(scores, (t.as_py() for t in batch))
                best = per_letter.argmin(axis=1)
                low = per_letter.min(axis=1)
                share = 1 / np.exp(np.clip((low[:, None] - per_letter) * np.minimum(size, SETTLED)[:, None], -50, 0)).sum(axis=1)
                ok = (size > 0) & (deviations(low, size, m.typical[best]) <= m.largest[best])
                winner = np.where(size > 0, best, -1)
            yield pa.StructArray.from_arrays(
                [pa.array(names[winner], pa.string()), pa.array(np.where(winner >= 0, share, 0.0)), pa.array(low * 1.0),
                 pa.array(size.astype(np.int64)), pa.array(ok)], names=PREDICTION_TYPE.names)

    return predicted(text)


def text_models(models: LanguageModels):
    """The models as a broadcast variable; their size is bounded by the training sample."""
    from pyspark.sql import SparkSession
    return SparkSession.getActiveSession().sparkContext.broadcast(models)


def identify(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and the fields of :func:`predict`; only ``text`` decides."""
    return docs.select("doc_id", predict(F.col("text"), models).alias("p")).select("doc_id", "p.*")


def keep_identified(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """The rows of ``docs`` whose language is recognised, all columns unchanged; all rows if no language was learnt."""
    if not models.languages:
        return docs
    guess = free_name(docs, "guess")
    return (docs.withColumn(guess, predict(F.col("text"), models)).where(F.col(f"{guess}.accepted"))
            .select(*(F.col(f"`{c}`") for c in docs.columns)))
