"""Exact duplicate groups against grouping in plain Python."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starmart.llm import exact_duplicates

# Made-up rows: hot texts, near copies that must stay apart, nulls, repeated rows and ids, a very long text.
ROWS = ([(i, "same text") for i in range(300)] + [(i, f"text {i % 40}") for i in range(300, 500)]
        + [(500, None), (501, ""), (502, " "), (503, "Same text"), (504, "same text "), (None, "lost id"), (None, "lost id"),
           (None, "same text"), (505, "twice"), (505, "twice"), (505, "other"), (506, "é" * 100_000), (507, "é" * 100_000)])


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    out = []
    for ids in groups.values():
        keep = max((i for i in ids if i is not None), default=None)
        ordered = sorted(ids, key=lambda i: i != keep)
        out += [(i, keep, len(ids), place == 0) for place, i in enumerate(ordered)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("digest", [exact_duplicates.sha256, lambda text: F.substring(F.sha2(text, 256), 1, 1)],
                         ids=["whole digest", "digests shared by different texts"])
@pytest.mark.parametrize("hot_rows", [50, 1000])
def test_groups_equal_texts(spark, digest, hot_rows):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").repartition(7).withColumn("digest", F.lit("own column"))
    found = exact_duplicates.exact_groups(docs, digest, hot_rows)
    assert sorted(map(tuple, found.drop("digest").collect()), key=repr) == expected(ROWS)


def test_empty_table(spark):
    assert exact_duplicates.exact_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
