"""Lookup batches: every key once, full batches but one, numbered without gaps."""

from __future__ import annotations

import math

import pytest

from lotwise.operators import enrich


def _check(rows, size):
    vins = [r["vin"] for r in rows]
    assert len(vins) == len(set(vins))
    by_batch = {}
    for r in rows:
        by_batch.setdefault(r["batch_no"], []).append(r)
    n = len(vins)
    assert sorted(by_batch) == list(range(1, math.ceil(n / size) + 1))
    sizes = sorted(len(v) for v in by_batch.values())
    assert all(s == size for s in sizes[1:])
    assert not sizes or 1 <= sizes[0] <= size
    for members in by_batch.values():
        text = ";".join(sorted(m["vin"] for m in members))
        assert {m["batch_text"] for m in members} == {text}
    return n


@pytest.mark.parametrize("n,size,shards", [(0, 3, 4), (1, 3, 4), (3, 3, 4), (10, 3, 4), (101, 7, 16), (50, 50, 1)])
def test_key_batches_shapes(spark, n, size, shards):
    keys = spark.range(n).selectExpr("concat('V', lpad(CAST(id AS STRING), 6, '0')) AS vin")
    rows = enrich.key_batches(keys, size=size, shards=shards).collect()
    assert _check(rows, size) == n
