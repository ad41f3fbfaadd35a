"""Tier models end to end on the small tables, with small forests to keep the test quick."""

from __future__ import annotations

import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from lotwise.plans import models, segments
from lotwise.sources.tables import read_table


@pytest.fixture(scope="module")
def trained(spark, small_dir, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("tier-models"))
    listings = read_table(spark, small_dir, "listings")
    metrics = models.train_tier_models(spark, listings, out, trees=12, grid_mtry=(3, 6), grid_min_n=(2, 10))
    return out, metrics


def test_metrics_cover_eligible_tiers(spark, small_dir, trained):
    out, metrics = trained
    eligible = {r["tier"]: r for r in segments.eligible_segments(spark, small_dir).collect()}
    rows = {r["tier"]: r for r in metrics.collect()}
    assert set(rows) == {t for t, r in eligible.items() if r["eligible"]}
    for tier, r in rows.items():
        assert r["n_train"] + r["n_test"] == eligible[tier]["n_complete"]
        assert r["rmse"] > 0 and r["mae"] > 0 and r["mape"] > 0
    skipped = {r["tier"] for r in spark.read.parquet(f"{out}/skipped").collect()}
    assert skipped == {t for t, r in eligible.items() if not r["eligible"]}


def test_holdout_predictions_reproduce_metrics(spark, trained):
    out, metrics = trained
    preds = spark.read.parquet(f"{out}/holdout_predictions")
    assert preds.filter(~(F.col("predicted_price") > 0) | F.isnan("predicted_price")).count() == 0
    for m in metrics.collect():
        rows = [(r["actual_price"], r["predicted_price"]) for r in preds.filter(F.col("tier") == m["tier"]).collect()]
        assert len(rows) == m["n_test"]
        rmse = math.sqrt(sum((a - p) ** 2 for a, p in rows) / len(rows))
        assert math.isclose(rmse, m["rmse"], rel_tol=1e-9)


def test_tuning_grid_and_selection(spark, trained):
    out, _ = trained
    tuning = spark.read.parquet(f"{out}/tuning").collect()
    by_tier = {}
    for r in tuning:
        by_tier.setdefault(r["tier"], []).append(r)
    for tier, rows in by_tier.items():
        assert len(rows) == 4
        chosen = [r for r in rows if r["selected"]]
        assert len(chosen) == 1
        assert chosen[0]["mean_rmse"] == min(r["mean_rmse"] for r in rows)


def test_a_fresh_load_repeats_the_written_predictions(spark, trained):
    out, _ = trained
    manifest = spark.read.parquet(f"{out}/manifest").collect()
    rows = spark.read.parquet(f"{out}/rows").filter("split = 'test'")
    written = {r["ingest_seq"]: r["predicted_price"] for r in spark.read.parquet(f"{out}/holdout_predictions").collect()}
    fresh = {}
    for m in manifest:
        scored = PipelineModel.load(m["path"]).transform(rows.filter(F.col("tier") == m["tier"]))
        fresh |= {r["ingest_seq"]: math.exp(r["prediction"]) for r in scored.select("ingest_seq", "prediction").collect()}
    assert fresh.keys() == written.keys() and fresh
    assert all(math.isclose(fresh[k], written[k], rel_tol=1e-9) for k in fresh)


def test_importance_sums_to_one(spark, trained):
    out, _ = trained
    imp = spark.read.parquet(f"{out}/importance")
    for r in imp.groupBy("tier").agg(F.sum("importance").alias("s"), F.min("importance").alias("lo")).collect():
        assert math.isclose(r["s"], 1.0, rel_tol=1e-9) and r["lo"] >= 0


def test_forecast_and_valuation_use_saved_models(spark, small_dir, trained):
    out, _ = trained
    grid = segments.forecast_feature_grid(spark, small_dir)
    fc = models.forecast(spark, grid, out)
    trained_tiers = {r["tier"] for r in spark.read.parquet(f"{out}/manifest").collect()}
    counts = {r["tier"]: r["count"] for r in fc.groupBy("tier").count().collect()}
    assert counts == {t: 90 for t in trained_tiers}
    assert fc.columns[-1] == "predicted_price"
    assert fc.filter(~(F.col("predicted_price") > 0)).count() == 0
    req = read_table(spark, small_dir, "valuation_requests")
    valued = {r["request_id"]: r for r in models.value_requests(spark, req, out).collect()}
    assert len(valued) == req.count()
    for r in valued.values():
        assert r["has_model"] == (r["tier"] in trained_tiers)
        if not r["has_model"]:
            assert r["predicted_price"] is None
        elif r["predicted_price"] is not None:
            assert r["predicted_price"] % 100 == 0


def test_classifier_confusion_matrix(spark, small_dir, tmp_path):
    listings = read_table(spark, small_dir, "listings")
    matrix = models.train_tier_classifier(spark, listings, str(tmp_path), trees=12).collect()
    assert len(matrix) == 25
    split = models.stratified_split(spark, small_dir)
    test_counts = {r["tier"]: r["count"] for r in split.filter("split = 'test'").groupBy("tier").count().collect()}
    actual = {}
    for r in matrix:
        actual[r["actual"]] = actual.get(r["actual"], 0) + r["n"]
    assert {t: n for t, n in actual.items() if n} == test_counts
    assert all(r["n"] == 0 for r in matrix if "Exotic" in (r["predicted"], r["actual"]))


@pytest.fixture(scope="module")
def matrix(spark, small_dir, tmp_path_factory):
    """Confusion matrix of a small forest."""
    out = str(tmp_path_factory.mktemp("tier-classifier"))
    return models.train_tier_classifier(spark, read_table(spark, small_dir, "listings"), out, trees=9)


def test_class_scores_follow_from_the_trained_matrix(spark, monkeypatch, matrix):
    monkeypatch.setattr(models, "_confusion", lambda *_: matrix)
    n = {(r["predicted"], r["actual"]): r["n"] for r in matrix.collect()}
    scores = {r["tier"]: r for r in models.tier_class_scores(spark, "").collect()}
    assert scores.keys() == {actual for _, actual in n}
    for tier, r in scores.items():
        predicted = sum(k for (p, _), k in n.items() if p == tier)
        actual = sum(k for (_, a), k in n.items() if a == tier)
        assert r["precision"] == pytest.approx(n[tier, tier] / max(predicted, 1), abs=6e-4)
        assert r["recall"] == pytest.approx(n[tier, tier] / max(actual, 1), abs=6e-4)


def test_the_classifier_beats_the_most_common_tier(spark, monkeypatch, matrix):
    monkeypatch.setattr(models, "_confusion", lambda *_: matrix)
    result = models.tier_classifier_accuracy(spark, "").first()
    actual = [r["n"] for r in matrix.groupBy("actual").agg(F.sum("n").alias("n")).collect()]
    assert result["n_test"] == sum(actual)
    assert result["accuracy"] > max(actual) / sum(actual)
