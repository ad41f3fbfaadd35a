"""Linear price models: one regularised regression of the log price per tier.

They use the rows, split and encoding of the price forests, but a fit is a single pass over
the rows, so the jobs stay cheap however many listings there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwise.functions.report import dollars_text, fixed_text, percent_text
from lotwise.functions.text import normalize_make
from lotwise.functions.tiers import MODELLED_TIERS, route_tier
from lotwise.operators import forest, segments
from lotwise.plans import models
from lotwise.plans.modelling import modelling_set
from lotwise.plans.segments import feature_grid
from lotwise.session import run_folder
from lotwise.sources.csv_files import export_csv
from lotwise.sources.tables import read_table

#: Weight of the squared coefficients; it only steadies the fit of rare levels.
PENALTY = 0.001
#: Rows among which a predictor's values are exchanged at once.
EXCHANGED_AT_ONCE = 10_000
#: The day from which valuation requests count their ``days_since_start``.
REQUEST_EPOCH = dt.date(2026, 2, 10)


def fit_tiers(train: DataFrame, out_dir: str) -> None:
    """Fit one model for each tier in ``train`` and save it with its encoding.

    Writes ``models/<tier>`` and a ``manifest`` under ``out_dir``.
    """
    spark = train.sparkSession

    def fit(tier: str):
        def run():
            own = train.where(F.col("tier") == tier)
            model, numeric, categorical = forest.fit_pipeline(
                own, models.REG_NUMERIC, models.REG_CATEGORICAL,
                lambda width: LinearRegression(regParam=PENALTY, standardization=False, solver="normal"))
            model.save(f"{out_dir}/models/{tier}")
            return tier, f"{out_dir}/models/{tier}", forest.feature_names(model, numeric, categorical)
        return run

    tiers = sorted(r.tier for r in train.select("tier").distinct().collect())  # four at most
    fitted = forest.run_parallel([fit(tier) for tier in tiers])
    spark.createDataFrame(fitted, "tier string, path string, features array<string>").write.parquet(f"{out_dir}/manifest")


def train_linear_models(listings: DataFrame, out_dir: str) -> DataFrame:
    """Fit and save one linear price model per eligible tier; returns the holdout metrics.

    Writes under ``out_dir``: ``rows`` (complete rows with their split), ``skipped`` (tiers with
    too few), ``models/<tier>``, ``manifest``, ``metrics`` and ``forecast`` (the forward grid with
    ``predicted_price``). ``mean_rmse`` is the error of pricing every vehicle at its tier's mean.
    """
    spark, out_dir = listings.sparkSession, out_dir.rstrip("/")
    modelled = modelling_set(listings, keep=("body_type", "last_seen_date"))
    segments.eligible_segments(modelled).where("not eligible").write.parquet(f"{out_dir}/skipped")
    models.split_rows(modelled).write.parquet(f"{out_dir}/rows")
    rows = spark.read.parquet(f"{out_dir}/rows")

    fit_tiers(rows.where("split = 'train'"), out_dir)

    priced = models.predict_with_models(spark, out_dir, rows.where("split = 'test'"))
    means = rows.groupBy("tier").agg(F.count_if(F.col("split") == "train").alias("n_train"),
                                     F.count_if(F.col("split") == "test").alias("n_test"),
                                     F.avg(F.when(F.col("split") == "train", F.col("price"))).alias("mean_price"))
    scored = priced.join(F.broadcast(means), "tier")  # one row for each tier
    flat = scored.groupBy("tier").agg(F.sqrt(F.avg((F.col("price") - F.col("mean_price")) ** 2)).alias("mean_rmse"))
    metrics = (means.drop("mean_price").join(forest.dollar_metrics(priced, ["tier"], actual="price").drop("n"), "tier", "left")
               .join(flat, "tier", "left"))
    metrics.select("tier", "n_train", "n_test", "rmse", "mae", "mape", "rsq", "mean_rmse").write.parquet(f"{out_dir}/metrics")
    models.forecast(spark, feature_grid(modelled), out_dir).write.parquet(f"{out_dir}/forecast")
    return spark.read.parquet(f"{out_dir}/metrics")


def _trained(spark: SparkSession, data_dir: str) -> str:
    """The folder of this listings table's models, trained on first use."""
    return models.trained_once(spark, data_dir, "linear_models", lambda _, listings, out: train_linear_models(listings, out))


def linear_price_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout accuracy in dollars of each tier's linear model, beside that of the mean price."""
    return spark.read.parquet(f"{_trained(spark, data_dir)}/metrics")


def linear_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valuation requests routed by rules and priced by the linear model of their tier."""
    return models.value_requests(spark, read_table(spark, data_dir, "valuation_requests"), _trained(spark, data_dir))


def linear_price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tier's typical vehicle priced 90 days ahead by its linear model."""
    return spark.read.parquet(f"{_trained(spark, data_dir)}/forecast")


def forecast_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 90-day forecast as CSV, verify the round trip, return the rows read back."""
    return export_csv(linear_price_forecast(spark, data_dir).coalesce(1), f"{run_folder(spark, 'forecast_csv')}/forecast")


def depreciation_curve(spark: SparkSession, data_dir: str, days: int = 90, miles_per_day: float = 40.0) -> DataFrame:
    """What each requested vehicle is worth on its day and the next ``days``, driven on as usual."""
    make_norm = normalize_make("make")
    day = F.col("day")
    aged = (read_table(spark, data_dir, "valuation_requests")
            .withColumn("tier", route_tier("year", make_norm, "miles")).withColumn("make", make_norm)
            .withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(days))))
            .withColumn("miles", F.col("miles") + miles_per_day * day)
            .withColumn("dom_active", F.col("dom_active") + day)
            .withColumn("days_since_start", F.col("days_since_start") + day)
            .withColumn("date", F.date_add(F.lit(REQUEST_EPOCH), F.col("days_since_start")))
            .withColumn("sold_month", F.month("date"))
            .withColumn("sold_week", (F.floor((F.dayofyear("date") - 1) / 7) + 1).cast("int")))
    priced = models.predict_with_models(spark, _trained(spark, data_dir), aged)
    return priced.select("request_id", "day", "date", "tier", "miles", "predicted_price")


def exchanged(rows: DataFrame, predictors: list[str], key: str = "ingest_seq", group: str = "tier") -> DataFrame:
    """``rows`` once for each predictor, named in ``predictor``, with its values exchanged at random within each group.

    Rows are dealt to hash buckets of about ``EXCHANGED_AT_ONCE``. In each one the values move on by
    one place in an order hashed for the predictor, so every value occurs as often as before.
    """
    # One count for each group.
    sizes = rows.groupBy(group).agg(F.ceil(F.count("*") / EXCHANGED_AT_ONCE).alias("_buckets"))
    dealt = rows.join(F.broadcast(sizes), group).withColumn("_bucket", F.pmod(F.xxhash64(key), F.col("_buckets")))
    bucket = Window.partitionBy(group, "_bucket")
    for i, c in enumerate(predictors):
        order = bucket.orderBy(F.xxhash64(F.lit(i), key), key)
        every = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        last = F.row_number().over(order) == F.count("*").over(bucket)
        dealt = dealt.withColumn(f"_new_{c}", F.when(last, F.first(c).over(every)).otherwise(F.lead(c).over(order)))
    named = dealt.withColumn("predictor", F.explode(F.array(*map(F.lit, predictors))))
    return named.select("predictor", *[
        F.when(F.col("predictor") == c, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in predictors else F.col(c)
        for c in rows.columns])


def driver_importance(spark: SparkSession, trained: str) -> DataFrame:
    """How much each predictor's exchange adds to the holdout error of the saved models under ``trained``."""
    test = spark.read.parquet(f"{trained}/rows").where("split = 'test'")
    priced = models.predict_with_models(spark, trained, exchanged(test, list(segments.REGRESSION_FEATURES)))
    errors = priced.groupBy("tier", "predictor").agg(
        F.sqrt(F.avg((F.col("price") - F.col("predicted_price")) ** 2)).alias("permuted_rmse"))
    # One row for each tier.
    known = F.broadcast(spark.read.parquet(f"{trained}/metrics").select("tier", "rmse"))
    return errors.join(known, "tier").select("tier", "predictor", "rmse", "permuted_rmse",
                                             (F.col("permuted_rmse") - F.col("rmse")).alias("added_error"))


def price_driver_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which vehicle traits drive each tier's prices, by the saved linear models."""
    return driver_importance(spark, _trained(spark, data_dir))


def outlook(metrics: DataFrame, forecast: DataFrame, band: DataFrame) -> DataFrame:
    """Each tier's model accuracy as text, beside the slope and the end of its forecast's trend line."""
    slope = forecast.groupBy("tier").agg(F.regr_slope("predicted_price", "days_since_start").alias("daily_change"))
    end = band.groupBy("tier").agg(F.max(F.struct("days_since_start", "fit", "lower", "upper")).alias("end"))
    return metrics.join(slope, "tier", "left").join(end, "tier", "left").select(
        "tier", dollars_text(F.col("rmse")).alias("rmse_text"), dollars_text(F.col("mae")).alias("mae_text"),
        percent_text(F.col("mape")).alias("mape_text"), fixed_text(F.col("rsq")).alias("rsq_text"), "daily_change",
        F.col("end.fit").alias("end_fit"), F.col("end.lower").alias("end_lower"), F.col("end.upper").alias("end_upper"))


def price_outlook_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closing report per tier; the trend line and its band for all days are written beside it."""
    trained, run = _trained(spark, data_dir), run_folder(spark, "price_outlook")
    forecast = spark.read.parquet(f"{trained}/forecast")
    models.trend_band(forecast, "days_since_start", "predicted_price").write.parquet(f"{run}/trend_band")
    return outlook(spark.read.parquet(f"{trained}/metrics"), forecast, spark.read.parquet(f"{run}/trend_band"))


def valuation_backtest(spark: SparkSession, data_dir: str, days: int = 90, block_days: int = 30) -> DataFrame:
    """How well models trained on older sales price the last ``days`` of sales, by routed tier and block of days."""
    out = run_folder(spark, "valuation_backtest")
    complete = segments.complete_rows(modelling_set(read_table(spark, data_dir, "listings")))
    last = complete.where(F.col("tier").isin(*MODELLED_TIERS)).select(F.max("days_since_start")).scalar()
    rows = complete.where(F.col("tier").isin(*MODELLED_TIERS)).withColumn("after", F.col("days_since_start") - (last - days))
    rows.withColumn("label", F.ln("price")).write.parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")

    means = rows.where("after <= 0").groupBy("tier").agg(F.count("*").alias("n_train"), F.avg("price").alias("mean_price"))
    means = means.where(F.col("n_train") >= segments.MIN_TRAINING_ROWS)
    # One row for each tier.
    fit_tiers(rows.where("after <= 0").join(F.broadcast(means.select("tier")), "tier", "left_semi"), out)
    judged = rows.where("after > 0").withColumn("tier", route_tier("year", normalize_make("make"), "miles"))
    priced = (models.predict_with_models(spark, out, judged).where("has_model").join(F.broadcast(means), "tier")
              .withColumn("block", F.ceil(F.col("after") / block_days).cast("int")))
    groups = ["tier", "block", "n_train"]
    flat = priced.groupBy(*groups).agg(F.sqrt(F.avg((F.col("price") - F.col("mean_price")) ** 2)).alias("mean_rmse"))
    return (forest.dollar_metrics(priced, groups, actual="price").withColumnRenamed("n", "n_test").join(flat, groups)
            .select("tier", "block", "n_train", "n_test", "rmse", "mae", "mape", "mean_rmse"))
