"""Connected components of graphs that are too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyrow.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (a, b): the least node that links lead to.

    Alternates two steps that keep the components and flatten them into stars: link a
    node's larger neighbours to its least one, then all its smaller neighbours.  Each
    round is checkpointed, so a lost executor costs one round at most.  Self-links
    and repeated links do no harm.
    """
    checkpoint_root(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    before = _mark(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b")
        links = small.unionByName(least.withColumnRenamed("root", "b")).distinct().checkpoint()
        after = _mark(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _mark(links: DataFrame) -> tuple:
    """A digest of a set of links; it changes when the set does."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
