"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregate.workspace import join_path, materialize


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (``a``, ``b``: comparable ids).

    Every round first links each node's larger neighbours to its smallest
    neighbour, then each node's smaller neighbours to the smallest of them, until
    nothing changes; the graph is then one star per component. Rounds grow with
    the logarithm of the longest path. Every round is written under ``folder``,
    so lineage stays short and a lost executor costs one round. Only a row count
    and a checksum come to the driver. Self-loops are allowed; nulls are not.
    """
    loops = edges.where("a = b").select(F.col("a").alias("node"), F.col("b").alias("component"))
    links = _distinct(edges)
    seen, turn = None, 0
    while True:
        links = materialize(_small_star(_large_star(links)), join_path(folder, f"round-{turn}"))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen, turn = state, turn + 1
    members = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return members.unionByName(roots).unionByName(loops).groupBy("node").agg(F.min("component").alias("component"))


def _distinct(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    joined = links.join(lowest, "a")
    moved = joined.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(lowest.withColumnRenamed("low", "b")).distinct()
