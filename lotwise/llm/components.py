"""Connected components of an undirected graph of 64-bit node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.session import work_root


def _hook(edges: DataFrame, upward: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node around it.

    ``upward`` moves the larger neighbours of every node; otherwise every edge is first
    pointed at its smaller end and the smaller neighbours, with the node itself, move. The
    smallest node comes from an aggregate that is joined back, so that a node with very
    many neighbours is never gathered in one task.
    """
    if upward:
        near = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    joined = near.join(least, "a")
    if upward:
        moved = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a``, ``b``), named by its smallest node.

    Alternating moves to the smallest neighbour turn every component into a star in a
    number of rounds that grows with the logarithm of the graph. Each round is written to
    the shared checkpoint folder, so a lost executor costs one round at most. Loops and
    repeated edges are ignored; an empty graph gives no rows.
    """
    work_root(edges.sparkSession)
    edges = edges.select("a", "b").where("a <> b").distinct().checkpoint()

    def mark(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    seen = mark(edges)
    while seen[0]:
        edges = _hook(_hook(edges, upward=True), upward=False).checkpoint()
        now = mark(edges)
        if now == seen:
            break
        seen = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
