"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfs.llm.tables import stored


def components(links: DataFrame, folder: str) -> DataFrame:
    """The component of every node in ``links`` (a, b): node and root, the
    smallest node that can be reached.

    In turn, each node's larger neighbours and then its smaller ones are linked to
    the smallest node around it, until every component is a star. The number of
    rounds grows with the logarithm of the longest path. A node with many links
    only ever takes part as many small rows.
    """
    links = stored(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                   .where("node != root").distinct(), f"{folder}/links")
    before, turn = None, 0
    while (now := _fingerprint(links)) != before:
        before, turn = now, turn + 1
        both = links.union(links.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("low")).withColumn("low", F.least("node", "low"))
        large = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("low").alias("root")) \
            .where("node != root").distinct()
        least = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(least, "node")
        links = stored(small.select("node", F.col("low").alias("root"))
                       .union(small.select(F.col("root"), F.col("low")).where("root != low")).distinct(),
                       f"{folder}/turn-{turn}")
    roots = links.select("root").distinct()
    return links.union(roots.select("root", "root"))


def _fingerprint(links: DataFrame) -> tuple:
    """Count and order-free digest of the links."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
