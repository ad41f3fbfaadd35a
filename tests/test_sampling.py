"""Splits and folds: exact counts, reproducibility and independence from partitioning."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from lotwise.operators import sampling


def _rows(spark, n_per_group=(1, 7, 250, 9000)):
    parts = []
    start = 0
    for g, n in enumerate(n_per_group):
        parts.append(spark.range(start, start + n).withColumn("grp", F.lit(f"g{g}")))
        start += n
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumnRenamed("id", "ingest_seq")


def test_stratified_split_exact_and_stable(spark):
    rows = _rows(spark)
    a = sampling.stratified_split(rows, "grp", "ingest_seq")
    counts = {(r["grp"], r["split"]): r["count"] for r in a.groupBy("grp", "split").count().collect()}
    for g, n in zip(("g0", "g1", "g2", "g3"), (1, 7, 250, 9000)):
        assert counts.get((g, "train"), 0) == math.floor(0.8 * n)
        assert counts.get((g, "test"), 0) == n - math.floor(0.8 * n)
    b = sampling.stratified_split(rows.repartition(13), "grp", "ingest_seq")
    assert sorted(a.collect()) == sorted(b.collect())


def test_folds_balanced(spark):
    rows = _rows(spark)
    folds = sampling.assign_folds(rows, "grp", "ingest_seq", 5)
    sizes = {}
    for r in folds.groupBy("grp", "fold").count().collect():
        sizes.setdefault(r["grp"], []).append(r["count"])
    assert len(sizes["g2"]) == 5 and max(sizes["g2"]) - min(sizes["g2"]) <= 1
    assert len(sizes["g3"]) == 5 and max(sizes["g3"]) - min(sizes["g3"]) <= 1
    assert folds.count() == rows.count()


def test_bernoulli_split_share(spark):
    rows = _rows(spark, (20000,))
    t = sampling.bernoulli_split(rows, "ingest_seq", 0.2).filter("split = 'test'").count()
    assert abs(t - 4000) <= 3 * math.sqrt(0.16 * 20000)
    again = sampling.bernoulli_split(rows.repartition(5), "ingest_seq", 0.2).filter("split = 'test'").count()
    assert again == t
