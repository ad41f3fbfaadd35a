"""Linear price models, the encoding they share with the forests, and the jobs built on them."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from lotwise.plans import  linear, models
from lotwise.sources.tables import read_table


def test_feature_matrix_is_standardised_on_training_rows(spark, small_dir):
    rows = models.tier_feature_matrix(spark, small_dir).collect()
    assert rows and all(len(r.features) == len(r.feature_names) for r in rows)
    for tier in {r.tier for r in rows}:
        first = [r.features[0] for r in rows if r.tier == tier and r.split == "train"]
        mean = sum(first) / len(first)
        assert abs(mean) < 1e-9 and math.isclose(sum(x * x for x in first) / (len(first) - 1), 1, rel_tol=1e-6)


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return f"{data_root}/sf0.01"


def test_large_tiers_beat_the_mean_price(spark, mid_dir, tmp_path):
    metrics = linear.train_linear_models(read_table(spark, mid_dir, "listings"), str(tmp_path / "out")).collect()
    split = {(r.tier, r.split): r["count"] for r in models.holdout_split(spark, mid_dir).groupBy("tier", "split").count().collect()}
    assert any(m.n_train + m.n_test >= 1000 for m in metrics)
    for m in metrics:
        assert (m.n_train, m.n_test) == (split[m.tier, "train"], split[m.tier, "test"])
        assert m.n_train + m.n_test < 1000 or m.rmse < m.mean_rmse
    forecast = spark.read.parquet(str(tmp_path / "out" / "forecast"))
    assert forecast.count() == 90 * len(metrics) and forecast.where("not predicted_price > 0").count() == 0


def test_no_eligible_tier_gives_no_models(spark, small_dir, tmp_path):
    few = read_table(spark, small_dir, "listings").limit(30)
    assert linear.train_linear_models(few, str(tmp_path / "out")).count() == 0


def test_curves_cover_every_request_and_start_at_its_day(spark, small_dir):
    requests = read_table(spark, small_dir, "valuation_requests")
    curve = linear.depreciation_curve(spark, small_dir)
    assert curve.count() == 91 * requests.count()
    day = curve.where("day = 0").join(requests.select("request_id", "days_since_start", F.col("miles").alias("m")), "request_id")
    assert day.where("date <> date_add(date'2026-02-10', days_since_start) or not (miles <=> m)").count() == 0
    assert curve.where("predicted_price <= 0 or isnan(predicted_price)").count() == 0


def test_backtest_judges_only_later_sales(spark, mid_dir):
    rows = linear.valuation_backtest(spark, mid_dir).collect()
    assert {r.block for r in rows} == {1, 2, 3}
    assert all(r.rmse < r.mean_rmse for r in rows if r.n_train >= 1000 and r.n_test >= 1000)
