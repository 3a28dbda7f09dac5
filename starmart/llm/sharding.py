"""Deal documents into shards of near-equal size, equal texts always together.

The shards are contiguous runs of text groups in hash order; a group too large
to share gets its own.  Their capacity is
the smallest for which a greedy walk over the group sizes needs no more shards
than there are, found by binary search; the walk's cuts are the shard borders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.sources.sinks import materialize

# Text groups whose sizes are weighed against each other.  The list of sizes stays this short for any number of texts.
GROUPS = 2 ** 16
# Parts of a shard that are numbered side by side.
CELLS = 4096


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of ``text`` plus one for the end of the record; a null text has no bytes."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def _walk(sizes: Column, capacity: Column) -> Column:
    """Fill shards in order up to ``capacity``; ``cuts`` are the groups that begin a new shard."""
    start = F.struct(F.array().cast("array<int>").alias("cuts"), F.lit(0).cast("long").alias("fill"))
    return F.aggregate(sizes, start, lambda at, group: F.when(
        at["fill"] + group["size"] <= capacity,
        F.struct(at["cuts"].alias("cuts"), (at["fill"] + group["size"]).alias("fill"))).otherwise(
        F.struct(F.concat(at["cuts"], F.array(group["group"])).alias("cuts"), group["size"].alias("fill"))))


def lone_groups(sizes: DataFrame, shards: int) -> list[int]:
    """Groups above the fair share of what is left without them, largest first; each gets a shard of its own."""
    rest = sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    alone: list[int] = []
    for row in sizes.orderBy(F.desc("size"), "group").limit(shards - 1).collect():
        if row["size"] * (shards - len(alone)) <= rest:
            break
        alone.append(row["group"])
        rest -= row["size"]
    return alone


def shard_cuts(sizes: DataFrame, shards: int) -> list[int]:
    """The groups that begin a new shard when ``sizes`` (``group``, ``size``) fill ``shards`` of the smallest capacity."""
    listed = sizes.agg(F.array_sort(F.collect_list(F.struct("group", "size"))).alias("sizes"),
                       F.coalesce(F.max("size"), F.lit(0)).alias("largest"),
                       F.coalesce(F.ceil(F.sum("size") / shards), F.lit(0)).alias("fair"))

    def halve(at: Column, _: Column) -> Column:
        middle = F.floor((at["low"] + at["high"]) / 2).cast("long")
        enough = F.size(_walk(F.col("sizes"), middle)["cuts"]) < shards
        return (F.when(at["low"] >= at["high"], at)
                .when(enough, F.struct(at["low"].alias("low"), middle.alias("high")))
                .otherwise(F.struct((middle + 1).alias("low"), at["high"].alias("high"))))

    # No group exceeds the capacity, and a fair share plus the largest group always suffices.
    bounds = F.struct(F.greatest("largest", "fair").alias("low"), (F.col("largest") + F.col("fair")).alias("high"))
    capacity = listed.select(F.aggregate(F.sequence(F.lit(1), F.lit(62)), bounds, halve)["high"]).first()[0]
    # The capacity goes back in as a number: as an expression it would be searched anew for every group.
    return list(listed.select(_walk(F.col("sizes"), F.lit(capacity))["cuts"]).first()[0])


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``, its place there from 0.

    Null texts count as empty ones.  Repeated rows share a shard and get a
    slot each.  The documents are read once; borders and places follow from
    the small table of sizes.
    """
    text = F.coalesce("text", F.lit(""))
    sized = materialize(docs.select("doc_id", text_bytes(F.col("text")).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                                    F.pmod(F.xxhash64(text), F.lit(GROUPS)).cast("int").alias("group"),
                                    F.pmod(F.xxhash64("doc_id", F.lit("cell")), F.lit(CELLS)).cast("int").alias("cell")), "sizes")
    sizes = materialize(sized.groupBy("group").agg(F.sum("size").alias("size")), "group_sizes")
    alone = lone_groups(sizes, shards)
    cuts = shard_cuts(sizes.where(~F.col("group").isin(alone)), shards - len(alone))
    shard = sum((F.when(F.col("group") >= cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    for number, group in enumerate(alone):
        shard = F.when(F.col("group") == group, shards - 1 - number).otherwise(shard)
    placed = sized.select("doc_id", "size", "text_crc32", shard.cast("int").alias("shard"), "cell")
    # Places before a cell, from at most CELLS counts per shard; that table is small enough to send to every task.
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("shard", "cell").agg(F.count("*").alias("n"))
               .select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    own = Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32")
    return (placed.withColumn("place", F.row_number().over(own) - 1).join(F.broadcast(offsets), ["shard", "cell"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place")).alias("slot")))
