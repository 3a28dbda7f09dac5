"""Groups of documents with exactly the same text, found without gathering a group in one task.

Copies are merged in three steps: within each task, then within salted parts
of a digest, then over the parts.  Every step groups by the text itself beside
its digest, so different texts never merge, whatever the digest.  Only digests
with very many rows are salted; all others are complete after the second step,
and their texts are shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.sources.sinks import materialize

# Parts that the copies of a very frequent text are dealt to.
SALTS = 64
# A digest is salted from this many rows on, or from this share of all rows if that is more; so at most
# 1 / HOT_SHARE digests are ever sent to every task.
HOT_ROWS = 1000
HOT_SHARE = 1e-4


def sha256(text: Column) -> Column:
    """SHA-256 of the UTF-8 text, in lower-case hexadecimal digits."""
    return F.sha2(text, 256)


def merge_copies(texts: DataFrame, hot: DataFrame) -> DataFrame:
    """One row per different text: ``digest``, ``keep_id`` (its largest ``doc_id``) and ``group_size``.

    ``hot`` holds the digests to salt.  Partial aggregation merges the copies
    within a task; the texts of salted parts are written for the last step.
    """
    merged = [F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")]
    dealt = (texts.join(F.broadcast(hot.withColumn("salted", F.lit(True))), "digest", "left")
             .withColumn("part", F.when(F.col("salted"), F.spark_partition_id() % SALTS)))
    parts = dealt.groupBy("digest", "part", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    parts = materialize(parts.withColumn("text", F.when(F.col("part").isNotNull(), F.col("text"))), "salted_parts")
    whole = parts.where("part IS NULL").select("digest", "keep_id", "group_size")
    return whole.unionByName(parts.where("part IS NOT NULL").groupBy("digest", "text").agg(*merged).drop("text"))


def exact_groups(docs: DataFrame, digest: Callable[[Column], Column] = sha256, hot_rows: int = HOT_ROWS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``digest``, ``keep_id``, ``group_size`` and ``kept``.

    Of equal texts the row with the largest ``doc_id`` is kept; null ids come
    last.  Where a row is repeated with its id, one of the repeats is kept.
    A null text counts as empty.  An empty table gives no rows.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", digest(F.col("text")))
    rows = materialize(texts.groupBy("digest", "doc_id").agg(F.count("*").alias("repeats")), "digests")
    per_digest = rows.groupBy("digest").agg(F.sum("repeats").alias("n"))
    total = rows.agg(F.coalesce(F.sum("repeats"), F.lit(0))).first()[0]
    hot = materialize(per_digest.where(F.col("n") >= max(hot_rows, int(total * HOT_SHARE))).select("digest"), "hot_digests")
    groups = materialize(merge_copies(texts, hot), "text_groups")

    # Different texts that share a digest have to be told apart by their text once more.
    shared = groups.groupBy("digest").count().where("count > 1").select("digest")
    sure = groups.join(shared, "digest", "left_anti")
    few = F.broadcast(sure.join(F.broadcast(hot), "digest", "left_semi"))
    out = (rows.join(few, "digest").unionByName(
        rows.join(F.broadcast(hot), "digest", "left_anti").join(sure, "digest")))
    if not shared.isEmpty():
        alike = texts.join(shared, "digest", "left_semi")
        of_text = alike.groupBy("digest", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        out = out.unionByName(alike.groupBy("digest", "text", "doc_id").agg(F.count("*").alias("repeats"))
                              .join(of_text, ["digest", "text"]).drop("text"))
    repeat = F.explode(F.sequence(F.lit(1).cast("long"), "repeats")).alias("repeat")
    return (out.select("doc_id", "digest", "keep_id", "group_size", repeat)
            .select("doc_id", "digest", "keep_id", "group_size",
                    (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)).alias("kept")))
