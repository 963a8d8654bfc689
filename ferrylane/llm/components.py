"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrylane.llm.text import stored


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a`` and ``b``).

    A component is named by its smallest node. Each round hangs every node's
    larger neighbours, and then its smaller ones, on the smallest node around it.
    The graph turns into stars in a number of rounds that grows with the logarithm
    of its size. Links and nodes stay on the executors throughout.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        around = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.where("b > a").join(around, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        hung = larger.distinct()
        low = hung.groupBy("a").agg(F.min("b").alias("low"))
        smaller = hung.join(low, "a")
        next_edges = stored(
            smaller.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(low.select("a", F.col("low").alias("b"))).distinct()
        )
        before, after = _checksum(edges), _checksum(next_edges)
        edges = next_edges
        if before == after:
            break
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
