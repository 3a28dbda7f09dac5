"""The suffix tree grows with the corpus, and its working files do not pile up.  All texts are made up for the tests."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from starmart.llm import suffix_tree


def test_contexts_count_by_their_own_evidence(spark, monkeypatch):
    """Fifty repetitions teach a word order, however much other text there is; joined runs count like those in memory."""
    filler = " ".join(f"w{i}" for i in range(600_000))
    training = spark.createDataFrame([(i, "green ideas sleep furiously") for i in range(50)] + [(50, filler)], "doc_id long, text string")
    texts = spark.createDataFrame([(0, "green ideas sleep furiously"), (1, "sleep green furiously ideas")], "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in suffix_tree.score_documents(texts, training).collect()}
    assert scores[0] > scores[1] + 5
    # Every next word is certain but for the prior: 50 of 55 each time, after the end of another text 50 of 56.
    assert scores[0] > -1
    monkeypatch.setattr(suffix_tree, "FREQUENT_RUNS", 0)
    joined = {r["doc_id"]: r["score"] for r in suffix_tree.score_documents(texts, training).collect()}
    assert joined == pytest.approx(scores)


def shuffle_files(spark) -> set[str]:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.startswith("shuffle_")}


def test_fitting_leaves_no_shuffled_rows_on_disk(spark):
    texts = spark.createDataFrame([(i, "green ideas sleep furiously") for i in range(50)], "doc_id long, text string")
    before = shuffle_files(spark)
    found = suffix_tree.score_documents(texts, texts)
    until = time.monotonic() + 10
    while (left := shuffle_files(spark) - before) and time.monotonic() < until:
        time.sleep(0.2)
    assert not left
    assert found.count() == 50


def test_parts_are_scored_alike_and_leave_nothing_behind(spark, monkeypatch):
    """The runs to be looked up are joined and removed part by part, not left to whoever reads the scores."""
    texts = spark.createDataFrame([(i, f"green ideas sleep furiously w{i % 7} w{i % 5}") for i in range(60)] + [(7, None), (None, "green ideas")],
                                  "doc_id long, text string")
    whole = sorted(map(str, suffix_tree.score_documents(texts, texts).select("doc_id", "n_tokens", "n_known", F.round("base_score", 6),
                                                                             F.round("score", 6)).collect()))
    monkeypatch.setattr(suffix_tree, "FREQUENT_RUNS", 0)
    monkeypatch.setattr(suffix_tree, "SCORED_AT_ONCE", 0)
    tables, steps = spark.catalog.listTables(), []
    score_part = suffix_tree.whole_scores
    monkeypatch.setattr(suffix_tree, "whole_scores", lambda rows, *rest: steps.append(rows.count()) or score_part(rows, *rest))
    found = suffix_tree.score_documents(texts, texts)
    assert sum(steps) == 62 and max(steps) < 40
    assert spark.catalog.listTables() == tables
    before = shuffle_files(spark)
    rows = found.select("doc_id", "n_tokens", "n_known", F.round("base_score", 6), F.round("score", 6)).collect()
    assert shuffle_files(spark) <= before
    assert sorted(map(str, rows)) == whole


def test_every_word_has_its_own_number():
    texts = ["", "Aa aA\tb\x0bb", "a\0 a \0a", "é É ünï\u00a0x", *("x" * n + " " + "x" * (n - 1) + "y" for n in (7, 8, 9, 16, 17, 63, 64, 65, 72, 500))]
    keys, lengths = suffix_tree.token_keys([text.encode() for text in texts])
    words = [suffix_tree.tokens(text) for text in texts]
    assert lengths.tolist() == [len(own) for own in words]
    pairs = set(zip([word for own in words for word in own], keys.tolist()))
    assert len(pairs) == len({word for word, _ in pairs}) == len({key for _, key in pairs})
