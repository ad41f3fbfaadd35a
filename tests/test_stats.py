"""Student's t quantiles, the forecast trend band and report text."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from lotwise.functions.report import dollars_text, fixed_text, percent_text
from lotwise.functions.stats import student_t_quantile
from lotwise.plans.models import class_scores, trend_band


def test_t_quantiles():
    assert math.isclose(student_t_quantile(0.975, 1), 12.706204736174707, rel_tol=1e-9)
    assert math.isclose(student_t_quantile(0.975, 10), 2.228138851986274, rel_tol=1e-9)
    assert math.isclose(student_t_quantile(0.975, 88), 1.9872898646909385, rel_tol=1e-7)
    assert math.isclose(student_t_quantile(0.025, 5), -2.570581835636314, rel_tol=1e-9)


def test_trend_band_matches_closed_form(spark):
    rng = np.random.default_rng(3)
    x = np.arange(100, 190)
    y = 20000 + 15 * x + rng.normal(0, 300, len(x))
    df = spark.createDataFrame([("A", int(a), float(b)) for a, b in zip(x, y)], "tier string, d int, p double")
    got = {r["d"]: r for r in trend_band(df, "d", "p").collect()}
    b, a = np.polyfit(x, y, 1)
    fit = a + b * x
    s = math.sqrt(((y - fit) ** 2).sum() / (len(x) - 2))
    sxx = ((x - x.mean()) ** 2).sum()
    t = student_t_quantile(0.975, len(x) - 2)
    for xi, fi in zip(x, fit):
        half = t * s * math.sqrt(1 / len(x) + (xi - x.mean()) ** 2 / sxx)
        assert math.isclose(got[xi]["fit"], fi, rel_tol=1e-9)
        assert math.isclose(got[xi]["lower"], fi - half, rel_tol=1e-9)
        assert math.isclose(got[xi]["upper"], fi + half, rel_tol=1e-9)


def test_report_text(spark):
    df = spark.createDataFrame([(2342.16, 20.3712, 0.32614), (1234567.5, 9.999, None), (2.5, 0.005, 1.0)],
                               "d double, p double, r double")
    got = df.select(dollars_text(F.col("d")), percent_text(F.col("p")), fixed_text(F.col("r"))).collect()
    assert [tuple(r) for r in got] == [("$2,342", "20.37%", "0.3261"), ("$1,234,568", "10.00%", "NA"),
                                       ("$2", "0.01%", "1.0000")]


def test_class_scores(spark):
    levels = ["Budget", "Affordable", "Mid-Range", "Premium", "Exotic"]
    counts = {("Budget", "Budget"): 8, ("Affordable", "Budget"): 2, ("Affordable", "Affordable"): 10,
              ("Budget", "Affordable"): 5}
    m = spark.createDataFrame([(p, a, counts.get((p, a), 0)) for p in levels for a in levels],
                              "predicted string, actual string, n bigint")
    got = {r["tier"]: r for r in class_scores(m).collect()}
    assert (got["Budget"]["precision"], got["Budget"]["recall"]) == (round(8 / 13, 3), 0.8)
    assert got["Budget"]["f1"] == round(2 * (8 / 13) * 0.8 / (8 / 13 + 0.8), 3)
    assert (got["Exotic"]["precision"], got["Exotic"]["recall"], got["Exotic"]["f1"]) == (0.0, 0.0, 0.0)
