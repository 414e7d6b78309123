"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyband.llm.staging import Stage


def connected_components(edges: DataFrame, stage: Stage) -> DataFrame:
    """Smallest reachable node of every node that has an edge.

    ``edges`` holds columns ``a`` and ``b`` of one ordered type. Returns
    ``node`` and ``root``. The method alternates large-star and small-star
    steps (Kiveris et al., "Connected components in MapReduce and beyond"):
    each links a node's neighbours to the smallest of them, so paths shrink
    until every component is a star around its smallest node. Minima are
    aggregated before the shuffle, and a node with very many neighbours meets
    only its own minimum in a join, whose large partitions can be split.
    """
    edges = stage(
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges-0")
    before, step = None, 0
    while (now := _digest(edges)) != before:
        before, step = now, step + 1
        edges = stage(_small_star(_large_star(edges)), f"edges-{step}")
    roots = edges.select("b").distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        roots.select(F.col("b").alias("node"), F.col("b").alias("root")))


def _digest(edges: DataFrame) -> tuple:
    h = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(h.cast("decimal(38,0)")), F.bit_xor(h)).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(low.select("a", F.col("low").alias("b"))).distinct()
