"""Connected components of a graph given as a table of links, for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.sinks import materialize


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Hang every neighbour (only larger ones if ``large``, else smaller ones and the node itself) on the smallest."""
    if large:
        links = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    hung = links.join(least, "a")
    if large:
        return hung.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    ends = F.explode(F.array("a", "b")).alias("a")
    return hung.select(ends, F.col("least").alias("b")).where(F.col("a") != F.col("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: columns ``node`` and ``component``.

    ``links`` has two columns of comparable values; direction, repeats and
    self-links do not matter.  The star contractions alternate until every
    component is one star; the number of passes grows with the logarithm of
    the longest chain, and each pass is written to shared storage, so a lost
    executor costs one pass at most.
    """
    a, b = links.columns
    links = materialize(links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b").distinct(), "links")
    state = None
    while True:
        links = materialize(_star(_star(links, large=True), large=False), "links")
        # Stable stars: as many links as before and the same sum over all of them.
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
