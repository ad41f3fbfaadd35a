"""Exact quantiles agree with numpy for groups of every size."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotwise.operators import quantiles

FRACTIONS = (0.0, 0.25, 0.5, 0.75, 1.0)


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_quantiles_of_small_large_and_tied_groups(spark, monkeypatch, accuracy):
    monkeypatch.setattr(quantiles, "ACCURACY", accuracy)
    rng = np.random.default_rng(5)
    groups = {f"g{n}": rng.normal(0, 100, n) for n in (1, 2, 3, 4, 5, 7, 10, 999, 20_000)}
    groups |= {"tied": rng.integers(0, 3, 5000).astype(float), "same": np.full(800, 7.0),
               "hot": np.concatenate([np.full(3000, 1.0), rng.normal(0, 1, 3001)])}
    rows = [(g, float(v), None if i % 3 else int(v)) for g, vs in groups.items() for i, v in enumerate(vs)]
    rows += [("none", None, None), (None, 1.0, 1)]
    df = spark.createDataFrame(rows, "g string, v double, w int").repartition(7)
    got = {r.g: r for r in quantiles.exact_quantiles(df, "g", ["v", "w"], FRACTIONS).collect()}
    assert got.keys() == groups.keys()
    for g, vs in groups.items():
        ints = [int(v) for v in vs[::3]]
        for have, want in ((got[g].v, np.quantile(vs, FRACTIONS)), (got[g].w, np.quantile(ints, FRACTIONS))):
            assert all(math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12) for a, b in zip(have, want))


def test_a_column_without_values_gives_nulls(spark):
    df = spark.createDataFrame([("a", 1.0, None), ("a", 2.0, None)], "g string, v double, w double")
    assert [tuple(r) for r in quantiles.exact_quantiles(df, "g", ["v", "w"]).collect()] == [("a", [1.5], [None])]
    assert quantiles.exact_quantiles(df.where(F.lit(False)), "g", ["v"]).count() == 0
