"""Grade texts with an ordinal regression on hashed text features.

All grades share one weight per feature; ordered thresholds cut the resulting
score into grades.  The model gives the expected grade and the probability of
reaching a wanted grade, by which texts are selected.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEATURES = 2 ** 20
SAMPLE_DOCS = 8_000
# Features seen in fewer sample texts teach nothing that holds for other texts.
MIN_TEXTS = 4
# Chi-squared value from which a feature's texts count as graded unlike the others.
MIN_CHI_SQUARED = 40.0
# In a small sample, where no feature can reach that value: a value per text in the sample from which it counts as well.
CHI_SQUARED_PER_TEXT = 0.25
STEM_BYTES = 6
STEPS = 150
RATE = 0.05
PENALTY = 1e-4

# Words of letters and digits on one side, runs of punctuation on the other; bytes beyond ASCII belong to words.
WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
MARKS = bytes(32 if c <= 32 or 48 <= c <= 57 or 65 <= c <= 90 or 97 <= c <= 122 or c >= 128 else c for c in range(256))

GRADE_TYPE = T.StructType([T.StructField("expected_grade", T.DoubleType()), T.StructField("tail_probability", T.DoubleType())])


def text_features(text: str | None) -> set[bytes]:
    """The distinct features of a text: its words and their beginnings, punctuation runs, and shares of repeats, marks and capitals."""
    raw = (text or "").encode()
    words = raw.translate(WORDS).split()
    found = set(words)
    found.update([b" " + word[:STEM_BYTES] for word in found])
    marks = raw.translate(MARKS).split()
    found.update(marks)
    tokens = raw.split()
    n = len(tokens)
    if n:
        # Shares in tenths, as features that no word can be.
        found.add(b" repeated %d" % (10 * sum(map(bytes.__eq__, tokens, tokens[1:])) // n))
        found.add(b" distinct %d" % (10 * len(set(tokens)) // n))
        found.add(b" marks %d" % (10 * len(marks) // n))
        found.add(b" capitals %d" % (10 * sum(map(bytes.isupper, tokens)) // n))
    return found


def feature_number(feature: bytes) -> int:
    """The slot of a feature among the hashed weights."""
    return zlib.crc32(feature) % FEATURES


@dataclass
class GradeModel:
    """Hashed weights and the thresholds between grades 0, 1, 2, ..."""

    weights: np.ndarray
    thresholds: np.ndarray


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_thresholded(slots: np.ndarray, lengths: np.ndarray, grades: np.ndarray, n_grades: int) -> GradeModel:
    """Maximum likelihood of the cumulative-link model P(grade >= k) = sigmoid(score - threshold k), by Adam steps.

    ``slots`` holds the texts' feature slots one after another, ``lengths`` how many each text has.
    """
    by_grade = np.bincount(slots * n_grades + np.repeat(grades, lengths), minlength=FEATURES * n_grades).reshape(-1, n_grades)
    texts = by_grade.sum(axis=1)
    expected = np.maximum(texts[:, None] * np.bincount(grades, minlength=n_grades) / len(grades), 1e-9)
    needed = min(MIN_CHI_SQUARED, CHI_SQUARED_PER_TEXT * len(grades))
    seen = (texts >= MIN_TEXTS) & (((by_grade - expected) ** 2 / expected).sum(axis=1) >= needed)
    text = np.repeat(np.arange(len(lengths)), lengths)[seen[slots]]
    used, column = np.unique(slots[seen[slots]], return_inverse=True)
    # Thresholds as a first one and positive gaps, which keeps them ordered.
    shares = np.array([(grades >= k).mean() for k in range(1, n_grades)]).clip(0.01, 0.99)
    thresholds = np.maximum.accumulate(-np.log(shares / (1 - shares)) + 1e-3 * np.arange(n_grades - 1))
    values = np.concatenate([np.zeros(len(used)), thresholds[:1], np.log(np.diff(thresholds) + 1e-3)])
    first, second = np.zeros_like(values), np.zeros_like(values)
    n = len(used)
    for step in range(1, STEPS + 1):
        cuts = np.concatenate([[-np.inf], values[n] + np.concatenate([[0], np.cumsum(np.exp(values[n + 1:]))]), [np.inf]])
        score = np.bincount(text, values[:n][column], len(lengths))
        above, below = sigmoid(score - cuts[grades]), sigmoid(score - cuts[grades + 1])
        chance = np.maximum(above - below, 1e-12)
        up, down = above * (1 - above) / chance, below * (1 - below) / chance
        slope = up - down
        by_cut = np.bincount(grades, -up, n_grades + 1) + np.bincount(grades + 1, down, n_grades + 1)
        cut_slope = by_cut[1:n_grades]
        gaps = np.exp(values[n + 1:]) * np.cumsum(cut_slope[::-1])[::-1][1:]
        gradient = -np.concatenate([np.bincount(column, slope[text], n), [cut_slope.sum()], gaps]) / len(lengths)
        gradient[:n] += PENALTY * values[:n]
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient ** 2
        values -= RATE * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    weights = np.zeros(FEATURES, dtype=np.float32)
    weights[used] = values[:n]
    return GradeModel(weights, values[n] + np.concatenate([[0], np.cumsum(np.exp(values[n + 1:]))]))


def fit(graded: DataFrame, n_grades: int, sample_docs: int = SAMPLE_DOCS) -> GradeModel:
    """Learn from about ``sample_docs`` rows of ``graded`` (``text``, ``grade`` from 0), chosen by a hash of the text.

    Rows without a grade are left out, and a text repeated with the same grade
    counts once.  The bound keeps the sample's feature numbers small enough for
    one machine.
    """
    graded = graded.where(F.col("grade").between(0, n_grades - 1))
    share = min(1.0, sample_docs / max(1, graded.count()))
    sample = graded.where(F.pmod(F.xxhash64("text", F.lit("grade")), F.lit(2**31)) < share * 2**31)
    sample = sample.select("text", "grade").distinct()

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = [sorted({feature_number(f) for f in text_features(t.as_py())}) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["grade"], pa.array(slots, pa.list_(pa.int32()))], ["grade", "slots"])

    rows = (sample.select(F.col("grade").cast("int").alias("grade"), "text")
            .mapInArrow(number, "grade int, slots array<int>").toArrow())
    if not rows.num_rows:
        return GradeModel(np.zeros(FEATURES, dtype=np.float32), np.arange(n_grades - 1, dtype=np.float64))
    slots = rows["slots"].combine_chunks()
    return fit_thresholded(slots.flatten().to_numpy().astype(np.int64), np.diff(slots.offsets.to_numpy()).astype(np.int64),
                           rows["grade"].to_numpy().astype(np.int64), n_grades)


class FeatureWeights(dict):
    """Weights of features seen by this worker; once full, further ones are hashed each time."""

    def __init__(self, weights: np.ndarray, limit: int = 200_000):
        super().__init__()
        self.weights, self.limit = weights, limit

    def __missing__(self, feature: bytes) -> float:
        weight = float(self.weights[feature_number(feature)])
        if len(self) < self.limit:
            self[feature] = weight
        return weight


def grade(text: Column, model: GradeModel, wanted: int) -> Column:
    """Expected grade of ``text`` and its probability of grade ``wanted`` or more; null texts are graded as empty ones."""
    from pyspark.sql import SparkSession
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.arrow_udf(returnType=GRADE_TYPE)
    def graded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = FeatureWeights(shared.value.weights)
        for batch in batches:
            scores = np.array([sum(map(weights.__getitem__, text_features(t.as_py()))) for t in batch], dtype=np.float64)
            reach = sigmoid(scores[:, None] - shared.value.thresholds)
            yield pa.StructArray.from_arrays([pa.array(reach.sum(axis=1)), pa.array(reach[:, wanted - 1])], names=GRADE_TYPE.names)

    return graded(text)


def grade_documents(docs: DataFrame, model: GradeModel, wanted: int, min_probability: float = 0.5) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``expected_grade``, ``tail_probability`` and ``kept``."""
    return (docs.select("doc_id", grade(F.col("text"), model, wanted).alias("g")).select("doc_id", "g.*")
            .withColumn("kept", F.col("tail_probability") >= min_probability))
