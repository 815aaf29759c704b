"""Connected components of large graphs by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Join every node's neighbours to the smallest of them and itself."""
    if larger_only:  # neighbours on both sides, but only larger ones move
        edges = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    moved = edges.join(least, "a")
    if larger_only:
        moved = moved.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
    return moved.filter(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``, integers).

    The component is its smallest node. Large and small star steps alternate
    until nothing changes; each step shuffles edges only, and the number of
    steps grows with the logarithm of the graph's size. Needs a checkpoint folder.
    """
    edges = edges.filter(F.col("a") != F.col("b")).distinct().checkpoint()
    state = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
        edges = _star(_star(edges, larger_only=True), larger_only=False).checkpoint()
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
