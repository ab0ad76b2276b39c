"""Connected groups of linked items, for links that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from durastream.llm.frames import saved


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node of its group) for every node of the links (``a``, ``b``).

    Two steps alternate: each node's larger neighbours, then its smaller ones, are linked to the smallest
    node it knows.  Every group ends as a star around its smallest node, after a number of steps that grows with
    the logarithm of its size.  A node with very many links is spread by its neighbours' keys.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = edges.select(F.col("b").alias("a"), F.col("a").alias("node")).join(least, "a")
        large = larger.select(F.col("node").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
        edges = saved(small.select("e.*").where("a > b").distinct(), "links")
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionAll(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
