"""Hard negatives against scoring every pair in plain numpy."""

import math

import numpy as np
from pyspark.sql import functions as F

from starmart.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def brute_force(rows, every):
    rows = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label, _ in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, anchor in enumerate(rows):
        if anchor[0] is None or anchor[0] % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(anchor[1], v)), i, label) for b, (i, v, label) in enumerate(rows) if b != a)
        for p, positive, _ in [s for s in scored if s[2] == anchor[2]][:5]:
            fits = [s for s in scored if s[2] != anchor[2] and -80 * p <= -100 * s[0] <= -100 * p][:5]
            out += [(anchor[0], positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(fits, 1)]
    return sorted(out)


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(mining, "BLOCK_QUERIES", 20)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 19))
    # Made-up vectors: clusters, many equal ones, and rows that cannot take part.
    rows = [(i, [float(x) for x in centres[i % 6] + rng.normal(scale=0.4, size=19)], int(rng.integers(3)), "own") for i in range(400)]
    rows += [(i, [float(x) for x in centres[0]], i % 3, "own") for i in range(400, 460)]
    rows += [(460, None, 1, ""), (470, [1.0] * 19, None, ""), (480, [math.nan] * 19, 1, ""), (490, [math.inf] + [0.0] * 18, 1, ""),
             (500, [None] + [1.0] * 18, 1, None), (510, [0.0] * 19, 2, None), (520, [-40.0] * 19, 0, None), (530, [1.5] * 7, 0, None)]
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = mining.hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 10)


def test_nothing_to_find(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mining.hard_negatives(empty, F.lit(True)).count() == 0
    lone = spark.createDataFrame([(1, [1.0], 1, ""), (2, [1.0], 2, "")], SCHEMA)
    assert mining.hard_negatives(lone, F.lit(True)).count() == 0
    # A vector without components scores 0 with all others.
    bare = spark.createDataFrame([(1, [1.0], 1, ""), (2, [1.0], 2, ""), (3, [], 2, "")], SCHEMA)
    assert list(map(tuple, mining.hard_negatives(bare, F.lit(True)).collect())) == [(3, 2, 1, 1, 0, 0)]
