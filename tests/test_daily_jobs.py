"""Jobs over the feed, compared with SQL, and how they carry on from day to day."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotwise.functions.geo import haversine_miles
from lotwise.operators import places, trends
from lotwise.plans import history, linear, lookups, models, race, refresh
from lotwise.sources import search
from lotwise.sources.tables import read_table


def test_lookups_carry_on_from_a_stored_day(spark, small_dir, tmp_path):
    listings, replies = read_table(spark, small_dir, "listings"), read_table(spark, small_dir, "vin_replies")
    store, day = str(tmp_path / "store"), dt.date(2026, 5, 1)
    lookups.update_lookups(listings, replies, store, through=day)
    before = {r.vin for r in spark.read.parquet(f"{store}/known").collect()}
    assert lookups.lookup_report(spark, store).agg(F.max("day")).first()[0] <= day
    for _ in range(2):  # the second time there is no new day
        lookups.update_lookups(listings, replies, store)
    asked = spark.read.parquet(f"{store}/asked")
    assert before and not before & {r.vin for r in asked.where(F.col("day") > day).collect()}
    assert asked.groupBy("day", "batch_no").count().where("count > 50").count() == 0
    assert sorted(lookups.lookup_report(spark, store).collect()) == sorted(lookups.daily_vin_lookups(spark, small_dir).collect())


def test_a_failing_call_ends_no_other(spark):
    def send(request):
        """A made-up search service."""
        if request == "broken":
            raise TimeoutError("no answer")
        return 200, '{"listings": [{"id": "%s", "price": 5}]}' % request

    calls = spark.createDataFrame([(1, "20260301", 0, "a"), (2, "20260301", 50, "broken"), (3, "20260302", 0, "c")],
                                  "page_id long, from_str string, start_offset int, request string")
    got = search.fetch(calls, search.one_by_one(send)).orderBy("page_id").collect()
    assert [(r.page_id, r.status, r.id, r.price) for r in got] == [
        (1, "listing", "a", 5), (2, "http_error", None, None), (3, "listing", "c", 5)]


def test_circles_near_a_pole_and_the_date_line(spark):
    points = [(lat + 0.25, lon + 0.5) for lat in (-89, -60, 0, 66, 88, 89) for lon in range(-180, 180, 7)] + [(0.2, 179.9), (0.2, -179.9)]
    rows = spark.createDataFrame(points, "latitude double, longitude double")
    got = places.within(rows, rows, 120)
    a, b = rows.toDF("centre_lat", "centre_lon"), rows
    want = a.crossJoin(b).where(haversine_miles(F.col("centre_lat"), F.col("centre_lon"), F.col("latitude"), F.col("longitude")) <= 120)
    assert sorted(got.collect()) == sorted(want.collect())


def test_merging_the_same_history_again_adds_nothing(spark, small_dir, tmp_path):
    old, new = read_table(spark, small_dir, "listing_export"), read_table(spark, small_dir, "listing_pages")
    first = history.merge_history(old, new, str(tmp_path / "t")).count()
    assert history.merge_history(old, new, str(tmp_path / "t")).count() == first
    latest = history.resume_after(old).first().resume_from
    assert latest == old.agg(F.max(F.to_date(F.left("last_seen_date", F.lit(10)))) + F.expr("interval 1 day")).first()[0]


def test_exchange_keeps_every_value_and_finds_the_driver(spark, data_root):
    folder = linear._trained(spark, f"{data_root}/sf0.01")
    test = spark.read.parquet(f"{folder}/rows").where("split = 'test'")
    moved = linear.exchanged(test, ["make", "miles"])
    for c in ("make", "miles"):
        one = moved.where(F.col("predictor") == c)
        assert one.select("tier", c).exceptAll(test.select("tier", c)).count() == 0 and one.count() == test.count()
        assert one.join(test.select("ingest_seq", F.col(c).alias("old")), "ingest_seq").where(F.col(c) != F.col("old")).count()
    rows = linear.price_driver_importance(spark, f"{data_root}/sf0.01").collect()
    big = {r.tier for r in spark.read.parquet(f"{folder}/metrics").where("n_train + n_test >= 1000").collect()}
    assert len(rows) == 9 * len({r.tier for r in rows}) and big
    assert all(max(r.added_error for r in rows if r.tier == t) > 0 for t in big)


def test_models_that_never_lead_drop_out():
    scores = {"a": [1.0, 2.0, 1.0], "b": [2.0, 1.9, 2.0], "c": [1.1, 2.1, 1.2]}
    assert race.still_racing(scores) == ["a", "b"]


def test_race_saves_a_winner_for_each_tier(spark, small_dir, tmp_path):
    listings = read_table(spark, small_dir, "listings")
    scores = race.race_models(listings, str(tmp_path), folds=3).collect()
    tiers = {r.tier for r in scores}
    assert tiers and len(scores) == 3 * len(tiers) and sum(r.selected for r in scores) == len(tiers)
    assert all(r.mean_rmse == min(s.mean_rmse for s in scores if s.tier == r.tier) for r in scores if r.selected)
    priced = models.predict_with_models(spark, str(tmp_path), models.holdout_rows(listings))
    assert priced.where("predicted_price > 0").count() == priced.count()


def test_race_encodes_a_fold_once_for_all_contenders(spark, monkeypatch):
    rows = spark.range(80).selectExpr(
        "'Budget' AS tier", "int(id % 2 + 1) AS fold", "9 - id / 100 AS label", "int(2000 + id % 20) AS year", "id * 1000.0 AS miles",
        "id % 30 AS dom_active", "id % 20 AS dos_active", "id AS days_since_start", "int(id % 12 + 1) AS sold_month",
        "int(id % 52 + 1) AS sold_week", "if(id % 3 = 0, 'FORD', 'KIA') AS make", "if(id % 5 = 0, 'SUV', 'Sedan') AS body_simple")
    encodings, stages = [], race.forest.encoding_stages
    monkeypatch.setattr(race.forest, "encoding_stages", lambda *a, **b: encodings.append(1) or stages(*a, **b))
    scores = race.race(rows, "Budget", folds=1)
    assert {name: len(own) for name, own in scores.items()} == dict.fromkeys(race.CONTENDERS, 1)
    assert len(encodings) == 1


def test_daily_update_ends_in_a_forecast(spark, data_root):
    rows = refresh.daily_forecast_update(spark, f"{data_root}/odd").collect()
    tiers = {r.tier for r in rows}
    assert tiers and len({(r.tier, r.days_since_start) for r in rows}) == len(rows) == 90 * len(tiers)
    assert all(0 < r.predicted_price < math.inf for r in rows)


def test_accuracy_is_the_diagonal_of_the_confusion_matrix(spark, monkeypatch):
    matrix = spark.createDataFrame([("a", "a", 6), ("a", "b", 1), ("b", "a", 1), ("b", "b", 2)], "predicted string, actual string, n long")
    monkeypatch.setattr(models, "_confusion", lambda *_: matrix)
    assert tuple(models.tier_classifier_accuracy(spark, "").first()) == (10, 0.8)


def test_linear_valuation_prices_by_the_routed_tier(spark, data_root):
    folder = f"{data_root}/sf0.01"
    tier = {r.request_id: r.tier for r in models.tier_routing(spark, folder).collect()}
    rows = linear.linear_valuation(spark, folder).collect()
    assert {r.request_id: r.tier for r in rows} == tier
    assert all(r.predicted_price % 100 == 0 and r.has_model for r in rows if r.predicted_price is not None)


def test_local_smooth_agrees_with_weighted_least_squares(spark):
    random = np.random.default_rng(5)
    x = random.integers(0, 60, 300).astype(float)
    y = 0.05 * (x - 20) ** 2 + random.normal(0, 3, 300)
    rows = spark.createDataFrame([("t", *p) for p in zip(x.tolist(), y.tolist())], "tier string, x double, y double")
    for r in trends.loess(rows, "x", "y", points=9).collect():
        away = np.abs(x - r.x_point)
        near = np.sort(away)[int(0.75 * len(x)) - 1]
        weight = np.where(away < near, (1 - (away / near) ** 3) ** 3, 0)
        fit = np.polyfit(x - r.x_point, y, 2, w=np.sqrt(weight))
        assert math.isclose(fit[2], r.fitted, rel_tol=1e-6)


def test_outlook_reads_metrics_and_trend(spark, data_root):
    for r in linear.price_outlook_report(spark, f"{data_root}/sf0.01").collect():
        assert r.rmse_text.startswith("$") and r.mape_text.endswith("%") and r.end_lower <= r.end_fit <= r.end_upper
        assert math.isfinite(r.daily_change)
