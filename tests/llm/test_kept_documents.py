"""What the corpus stages keep when ids repeat or labels are missing, on made-up documents."""

import os

import pytest

import corpus_pipeline
from starmart.llm import language_id, near_duplicates

STORIES = [" ".join(f"{word}{i}" for word in "the ship left its harbour early and sailed far beyond every known island that year".split()) for i in range(9)]


def test_rows_with_one_id_are_judged_by_their_texts(spark):
    a, b, c = STORIES[:3]
    rows = [(1, a, "x"), (2, a, "x"), (2, b, "x"), (2, b, "x"), (2, c, "x"), (3, c, "x"), (None, a, "x")]
    kept = near_duplicates.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string, fp string"))
    assert kept.columns == ["doc_id", "text", "fp"]
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([(1, a, "x"), (2, b, "x"), (2, c, "x"), (None, a, "x")], key=repr)


def test_unlabelled_documents_stay(spark):
    docs = spark.createDataFrame([(i, text, None) for i, text in enumerate(STORIES)], "doc_id long, text string, lang string")
    assert language_id.keep_identified(docs, language_id.fit(docs)).count() == len(STORIES)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary")
def test_pipeline_keeps_clean_documents(spark, tmp_path):
    rows = [(i, text, None) for i, text in enumerate(STORIES)] + [(100, STORIES[0], None), (5, STORIES[1], None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("item", STORIES[8])], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert sorted(r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()) == list(range(8))
