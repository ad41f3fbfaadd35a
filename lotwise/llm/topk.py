"""Exact top-k search by inner product: tiled matrix products, then a tree of merges."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of one shard, queries of one block, and lists that one merge joins.
SHARD, QUERIES, FAN_IN = 8192, 2048, 32
#: Rows of a tile that are multiplied at once.
ROWS = 128


def best_of_tile(queries: pd.DataFrame, shard: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` highest products of each query with a shard, ties to the smaller id.

    Products of integers stay exact in double precision below 2 ** 53.
    """
    columns = {"query_id": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0, np.int64)}
    if queries.empty or shard.empty:
        return pd.DataFrame(columns)
    shard = shard.sort_values("vec_id")
    ids, held = shard["vec_id"].to_numpy(), np.stack(shard["vector"].to_numpy()).astype(np.float64).T
    parts = []
    for at in range(0, len(queries), ROWS):
        part = queries.iloc[at:at + ROWS]
        own = part["query_id"].to_numpy()
        scores = np.stack(part["vector"].to_numpy()).astype(np.float64) @ held
        scores[own[:, None] == ids] = -np.inf
        if scores.shape[1] > k:
            # Everything above the k-th highest score counts, and of its equals the first.
            edge = np.partition(scores, -k, axis=1)[:, -k, None]
            above = scores > edge
            room = k - above.sum(axis=1, keepdims=True)
            equal = scores == edge
            chosen = above | equal & (equal.cumsum(axis=1) <= room)
        else:
            chosen = np.ones(scores.shape, bool)
        row, column = np.nonzero(chosen & np.isfinite(scores))
        parts.append(pd.DataFrame({"query_id": own[row], "vec_id": ids[column],
                                   "score": scores[row, column].astype(np.int64)}))
    return pd.concat(parts)


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` vectors of the highest inner product.

    ``vector`` is an array of integers; both tables are cut into blocks by a hash of their
    key, and every pair of a query block and a shard is one tile of a task's work. A tile
    returns at most ``k`` rows for each query, and these lists are merged in steps of
    ``FAN_IN``. A vector is never compared with a query of the same key, and vectors of
    different length are never compared. Rows with a null key or vector take no part; of
    queries that repeat a key one counts, while vectors that repeat one are all candidates.
    """
    width = F.size("vector").alias("width")
    asked = (queries.select(F.col(key).cast("long").alias("query_id"), F.col(vector).alias("vector")).dropna()
             .groupBy("query_id").agg(F.min("vector").alias("vector")))
    held = vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).alias("vector")).dropna()
    blocks, shards = -(-asked.count() // QUERIES) or 1, -(-held.count() // SHARD) or 1
    left = asked.select("*", width, F.pmod(F.xxhash64("query_id"), F.lit(blocks)).alias("block"),
                        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"))
    right = held.select("*", width, F.pmod(F.xxhash64("vec_id", "vector"), F.lit(shards)).alias("shard"),
                        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
    tile = ["width", "block", "shard"]

    def best(place: tuple, some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        return best_of_tile(some, others, k).assign(part=place[2])

    found = (left.groupBy(*tile).cogroup(right.groupBy(*tile))
             .applyInPandas(best, "query_id long, vec_id long, score long, part long"))
    while True:
        shards = -(-shards // FAN_IN)
        found = found.withColumn("part", F.floor(F.col("part") / FAN_IN))
        order = Window.partitionBy("query_id", "part").orderBy(F.desc("score"), "vec_id")
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        if shards == 1:
            return found.select("query_id", "rank", "vec_id", "score")


def scaled(vector: str, factor: float) -> Column:
    """Each component as ``floor(factor * x)``; null where a component is null or not finite."""
    x = F.col(vector)
    sound = F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    return F.when(sound, F.transform(x, lambda v: F.floor(v.cast("double") * factor)))
