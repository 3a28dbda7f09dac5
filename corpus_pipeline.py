"""From raw documents to training sequences, as a chain of stages.

Each stage takes the documents that the one before kept and is written to
shared storage before the next begins, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import decontamination, language_id, near_duplicates, packing, quality_rules
from starmart.llm.queries import trainable
from starmart.session import fresh_work_path
from starmart.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass every rule of the standard quality policy."""
    return quality_rules.keep_good_quality(docs)


def language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in a language that the labelled ones among them teach."""
    return language_id.keep_identified(docs, language_id.fit(trainable(docs)))


def near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.keep_one_per_group(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontamination.keep_uncontaminated(docs, read_table(spark, root, "benchmark"))


def sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The remaining documents as token pieces packed into training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality", quality),
    ("language", language),
    ("near_copies", near_copies),
    ("benchmark_passages", benchmark_passages),
    ("sequences", sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root`` and return the packed sequences."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = fresh_work_path(spark, "corpus", name)
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
