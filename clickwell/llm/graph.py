"""Connected components of an undirected graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from clickwell.llm.stored import stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its lowest reachable node, of every node in ``edges`` (``a`` and ``b``, long).

    Each round links all higher neighbours of a node to its lowest one, then
    the lower ones too. Rounds grow with the logarithm of the graph's size;
    each is stored, so a lost executor repeats one round at most.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        joined = large.join(low, "a")
        small = joined.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(low.select("a", F.col("low").alias("b")))
        new = stored(small.distinct())
        # Contracted graphs are stars: their edges don't change any more.
        if not new.exceptAll(edges).head(1) and not edges.exceptAll(new).head(1):
            return new.select(F.col("a").alias("node"), F.col("b").alias("component")).union(new.select("b", "b").distinct())
        edges = new
