"""Ready-made runs of the corpus operators over a folder of tables.

Each function reads its tables from ``root`` (``documents``, ``benchmark``,
``labels``, one Parquet table each) and runs one operator with its production
settings over every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (decontamination, exact_duplicates, grading, language_id, licenses, near_duplicates, packing,
                          quality_rules, sharding, suffix_tree)
from starmart.llm.text import crc_bucket
from starmart.sources.tables import read_table


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measurements, failed rules and the verdict of the standard policy for every document."""
    ledger = quality_rules.rule_ledger(read_table(spark, root, "documents"))
    base_failed = quality_rules.rejected(F.col("failures"), "basic")
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base_failed.alias("base_failed"),
                         (~base_failed & ~quality_rules.rejected(F.col("failures"), "standard")).alias("kept"),
                         "n_lines", "failures")


def trainable(docs: DataFrame) -> DataFrame:
    """The documents that language models may learn from: two thirds, by a checksum of the document id."""
    return docs.where(crc_bucket(F.col("doc_id"), 3) != 1)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document; documents in the held-out third are never learnt from."""
    docs = read_table(spark, root, "documents")
    found = language_id.identify(docs, language_id.fit(trainable(docs)))
    return found.select("doc_id", (crc_bucket(F.col("doc_id"), 3) == 1).alias("held_out"), F.col("lang").alias("lang_pred"),
                        "score", "entropy", "n_letters", "accepted")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies it belongs to."""
    groups = near_duplicates.duplicate_groups(read_table(spark, root, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    found = decontamination.contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "spans")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 4096 tokens."""
    return packing.pack(read_table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes, equal texts together."""
    sharded = sharding.shard_documents(read_table(spark, root, "documents"), 16)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Every licence notice in the documents, with the licence it is most like."""
    return licenses.license_notices(read_table(spark, root, "documents"))


def document_grades(spark: SparkSession, root: str) -> DataFrame:
    """The expected grade of every document, learnt from the labels: 0 for toxic, 1 for poor and 2 for good texts."""
    docs = read_table(spark, root, "documents")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    graded = docs.select("doc_id", "text").join(read_table(spark, root, "labels").select("doc_id", grade.alias("grade")), "doc_id")
    return grading.grade_documents(docs, grading.fit(graded, n_grades=3), wanted=2)


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability under a suffix tree and under word frequencies; a seventh is never learnt from."""
    docs = read_table(spark, root, "documents")
    held_out = crc_bucket(F.col("doc_id"), 7) == 2
    found = suffix_tree.score_documents(docs, docs.where(F.coalesce(~held_out, F.lit(True))))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                        "base_score", "score")


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays of those with the same text."""
    groups = exact_duplicates.exact_groups(read_table(spark, root, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
