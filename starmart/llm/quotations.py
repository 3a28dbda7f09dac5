"""Link quotations in messages to the originals and order conversations by reply.

Quoted lines start with ``>``, one for each level.  Each quoted line is
normalised, hashed and looked up among what was said before; the message of
which most lines are quoted is the one replied to.  Following the replies upwards gives every
message its thread and depth, and the text without quotes is what it adds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.sources.sinks import materialize

QUOTE_MARKS = r"^(?:[ \t]*>)+"
# Turns of a conversation that are searched together for a line.
BLOCK_TURNS = 1000


def quote_level(line: Column) -> Column:
    """How often ``line`` is quoted: the number of ``>`` it starts with, blanks between them allowed."""
    return F.length(F.regexp_replace(F.regexp_extract(line, QUOTE_MARKS, 0), r"[^>]", ""))


def passage_hash(line: Column) -> Column:
    """A hash of a line's words in lower case; NULL for lines without letters or digits."""
    words = F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " "))
    return F.when(words != "", F.sha2(words, 256))


def without_quotes(text: Column) -> Column:
    """``text`` without its quoted lines."""
    return F.trim(F.array_join(F.filter(F.split(text, "\n"), lambda line: ~line.rlike(QUOTE_MARKS)), "\n"))


def earlier_speakers(passages: DataFrame) -> DataFrame:
    """Adds ``first`` and ``latest`` to ``passages``: the earlier turns of the conversation that first and last said the passage.

    ``said`` is the turn where the message says it itself.  Turns are searched
    in blocks, so a line that everybody repeats is spread over the cluster.
    """
    blocks = passages.withColumn("block", F.floor(F.col("turn") / BLOCK_TURNS))
    key = ["conv_id", "passage"]
    here = Window.partitionBy(*key, "block").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*key).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (blocks.groupBy(*key, "block").agg(F.min("said").alias("low"), F.max("said").alias("high"))
               .select(*key, "block", F.min("low").over(before).alias("low"), F.max("high").over(before).alias("high")))
    return (blocks.withColumns({"first": F.min("said").over(here), "latest": F.max("said").over(here)}).join(carried, [*key, "block"])
            .withColumns({"first": F.coalesce("low", "first"), "latest": F.coalesce("latest", "high")}).drop("block", "low", "high"))


def quotation_links(messages: DataFrame) -> DataFrame:
    """The message each message replies to: ``conv_id``, ``turn``, ``parent_turn`` and ``lines``, how many it quotes of it.

    Only earlier messages of the same conversation are originals.  Those that
    said a quoted line first or last are compared by how many of the quoted
    lines they say; of equals the latest is the parent.  Directly quoted lines
    decide; where none has an original, the next deeper level gives the
    nearest ancestor instead.
    """
    lines = (messages.where("text IS NOT NULL AND conv_id IS NOT NULL AND turn IS NOT NULL")
             .select("conv_id", "turn", F.explode(F.split("text", "\n")).alias("line")))
    level = F.col("level")
    passages = materialize(
        lines.select("conv_id", "turn", quote_level(F.col("line")).alias("level"),
                     passage_hash(F.regexp_replace("line", QUOTE_MARKS, "")).alias("passage"))
        .where("passage IS NOT NULL").groupBy("conv_id", "passage", "turn")
        .agg(F.max(F.when(level == 0, F.col("turn"))).alias("said"), F.collect_list(F.when(level > 0, level)).alias("levels")), "passages")
    quoted = (earlier_speakers(passages).where("latest IS NOT NULL")
              .select("conv_id", "turn", "passage", "first", "latest", F.explode("levels").alias("level")))
    compared = (quoted.groupBy("conv_id", "turn", "level")
                .agg(F.collect_list("passage").alias("passages"),
                     F.array_union(F.collect_set("first"), F.collect_set("latest")).alias("originals"))
                .select("conv_id", "turn", "level", "passages", F.explode("originals").alias("original"))
                .select("conv_id", "turn", "level", "original", F.explode("passages").alias("passage")))
    said = passages.where("said IS NOT NULL").select("conv_id", "passage", F.col("said").alias("original"))
    return (compared.join(said, ["conv_id", "original", "passage"])
            .groupBy("conv_id", "turn", "level", "original").agg(F.count("*").alias("lines"))
            .groupBy("conv_id", "turn").agg(F.max(F.struct((-level).alias("near"), "lines", "original")).alias("parent"))
            .select("conv_id", "turn", F.col("parent.original").alias("parent_turn"), "parent.lines"))


def reply_threads(messages: DataFrame, links: DataFrame) -> DataFrame:
    """For each message its thread's first ``turn`` (``root_turn``) and its ``depth`` in replies.

    Every pass doubles how far up each message looks, so a chain of n replies
    takes about log2(n) passes; each is written to shared storage.
    """
    turns = messages.select("conv_id", "turn").where("conv_id IS NOT NULL AND turn IS NOT NULL").distinct()
    up = (turns.join(links, ["conv_id", "turn"], "left")
          .select("conv_id", "turn", F.coalesce("parent_turn", "turn").alias("root_turn"),
                  F.col("parent_turn").isNotNull().cast("long").alias("depth")))
    climbed = -1
    while True:
        up = materialize(up, "threads")
        total = up.agg(F.coalesce(F.sum("depth"), F.lit(0))).first()[0]
        if total == climbed:
            return up
        climbed = total
        above = up.select("conv_id", F.col("turn").alias("root_turn"), F.col("root_turn").alias("top"), F.col("depth").alias("more"))
        up = (up.join(above, ["conv_id", "root_turn"])
              .select("conv_id", "turn", F.col("top").alias("root_turn"), (F.col("depth") + F.col("more")).alias("depth")))


def reply_ordered(messages: DataFrame) -> DataFrame:
    """One row per row of ``messages`` (``conv_id``, ``turn``, ``role``, ``text``), with quotes taken out of ``text``.

    Adds ``parent_turn`` (NULL if nothing earlier is quoted), ``root_turn`` and
    ``depth``; sorted by ``conv_id``, ``root_turn``, ``depth`` and ``turn``, a
    conversation reads thread by thread with replies after what they answer.
    Messages without a conversation or turn stand alone with depth 0; null
    texts stay null; repeated rows stay.
    """
    links = materialize(quotation_links(messages), "quotations")
    threads = reply_threads(messages, links).join(links.drop("lines"), ["conv_id", "turn"], "left")
    return (messages.select("conv_id", "turn", "role", without_quotes(F.col("text")).alias("text"))
            .join(threads, ["conv_id", "turn"], "left")
            .select("conv_id", "turn", "role", "text", "parent_turn", F.coalesce("root_turn", "turn").alias("root_turn"),
                    F.coalesce("depth", F.lit(0)).alias("depth")))
