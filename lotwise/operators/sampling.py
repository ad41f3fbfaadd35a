"""Reproducible splits and folds: hash draws and exact per-group ranks without one-task windows.

A row's draw is a hash of its identity and a seed, so it never depends on
partitioning or on the run. Exact counts per group (an 80/20 split with
exactly floor(0.8 n) training rows, folds whose sizes differ by at most one)
need each row's rank among its group's draws. A window over the whole group
would put a group, possibly a third of the data, into one task. Instead the
draws are cut into fine buckets of about ``BUCKET_ROWS`` rows; a bucket's first
rank is the count of the group's rows in earlier buckets (a small table of
bucket counts), and rows are ranked by a window only within their bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SEED = 20240601
BUCKET_ROWS = 4096


def uniform_draw(identity: str, seed: int = SEED) -> Column:
    """A number in [0, 1) fixed by the row's identity column and the seed."""
    h = F.xxhash64(F.col(identity), F.lit(seed))
    return F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52)


def bernoulli_split(df: DataFrame, identity: str, test_share: float = 0.2, seed: int = SEED) -> DataFrame:
    """Add ``split``: 'test' with probability ``test_share`` by the row's draw, else 'train'."""
    return df.withColumn("split", F.when(uniform_draw(identity, seed) < test_share, "test").otherwise("train"))


def exact_rank(df: DataFrame, group: str, identity: str, seed: int = SEED) -> DataFrame:
    """Add ``_rank`` (0-based position by draw within ``group``) and ``_n`` (the group's size).

    Ties of the draw are broken by the identity column, so ranks are a
    permutation of 0..n-1 within each group.
    """
    draw = uniform_draw(identity, seed)
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    # One row per group; groups are segments of a fixed, small level set.
    rows = df.withColumn("_u", draw).join(F.broadcast(sizes), group)
    n_buckets = F.greatest(F.lit(1), F.ceil(F.col("_n") / float(BUCKET_ROWS)))
    rows = rows.withColumn("_b", F.floor(F.col("_u") * n_buckets).cast("bigint"))
    counts = rows.groupBy(group, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    # About n / BUCKET_ROWS rows per group, so this window stays small at any scale.
    prefix = counts.withColumn(
        "_start",
        F.sum("_bn").over(Window.partitionBy(group).orderBy("_b")
                          .rowsBetween(Window.unboundedPreceding, -1))).fillna(0, ["_start"])
    within = Window.partitionBy(group, "_b").orderBy("_u", identity)
    ranked = rows.join(prefix.select(group, "_b", "_start"), [group, "_b"])
    ranked = ranked.withColumn("_rank", (F.col("_start") + F.row_number().over(within) - 1).cast("bigint"))
    return ranked.drop("_u", "_b", "_start")


def stratified_split(df: DataFrame, group: str, identity: str, train_share: float = 0.8,
                     seed: int = SEED) -> DataFrame:
    """Add ``split``: exactly floor(train_share * n) 'train' rows per group, the rest 'test'."""
    ranked = exact_rank(df, group, identity, seed)
    train = F.col("_rank") < F.floor(F.col("_n") * train_share)
    return ranked.withColumn("split", F.when(train, "train").otherwise("test")).drop("_rank", "_n")


def assign_folds(df: DataFrame, group: str, identity: str, k: int = 5, seed: int = SEED + 1) -> DataFrame:
    """Add ``fold`` in 1..k: folds of a group differ in size by at most one."""
    ranked = exact_rank(df, group, identity, seed)
    return ranked.withColumn("fold", (F.pmod(F.col("_rank"), F.lit(k)) + 1).cast("int")).drop("_rank", "_n")
