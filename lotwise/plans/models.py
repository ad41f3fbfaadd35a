"""Per-tier price models, the tier classifier, valuation and the 90-day forecast.

Training is one job, ``train_tier_models``: it writes the regression rows with
their split, the cross-validated grid, one saved model per eligible tier, a
manifest, holdout predictions, metrics and importances under one folder. The
query functions below train the first time they meet a listings table and read
the written tables afterwards, so valuation and forecasting load the saved
models instead of retraining.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException
from pyspark.ml.functions import vector_to_array

from lotwise.functions.report import dollars_text, fixed_text, percent_text, round_to
from lotwise.functions.stats import student_t_quantile
from lotwise.functions.text import normalize_make
from lotwise.functions.tiers import (EXOTIC_MAKES, GERMAN_LUXURY, GERMAN_PREMIUM, MARKET_TIERS, route_tier,
                                     tier_ordinal)
from lotwise.operators import branches, forest, sampling, segments
from lotwise.plans import imputation
from lotwise.plans.modelling import modelling_set
from lotwise.session import run_folder, work_root
from lotwise.sources.tables import read_table

REG_NUMERIC = ["year", "miles", "dom_active", "dos_active", "days_since_start", "sold_month", "sold_week"]
REG_CATEGORICAL = ["make", "body_simple"]
CLS_NUMERIC = ["year", "miles", "dom_active", "sold_month"]
CLS_CATEGORICAL = ["make", "body_simple"]

# The tuning grid of the price forests: features tried per split and minimum node size.
GRID_MTRY = (3, 6, 9)
GRID_MIN_N = (2, 6, 10)
N_FOLDS = 5
PRICE_TREES = 500
CLASSIFIER_TREES, CLASSIFIER_MTRY, CLASSIFIER_MIN_N = 300, 8, 5


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def split_rows(modelled: DataFrame) -> DataFrame:
    """Complete rows of the eligible tiers with the log-price label and a reproducible 80/20
    'train'/'test' split drawn from ``ingest_seq``."""
    return sampling.bernoulli_split(segments.eligible_rows(modelled).withColumn("label", F.ln("price")), "ingest_seq", 0.2)


def holdout_rows(listings: DataFrame) -> DataFrame:
    """The split rows of a listings table."""
    return split_rows(modelling_set(listings))


def folded_rows(split_rows: DataFrame, k: int = N_FOLDS) -> DataFrame:
    """Training rows with a fold in 1..k; fold sizes within a tier differ by at most one."""
    return sampling.assign_folds(split_rows.filter(F.col("split") == "train"), "tier", "ingest_seq", k)


def _price_fit(train: DataFrame, mtry: int, min_n: int, trees: int, max_depth: int):
    return forest.fit_pipeline(
        train, REG_NUMERIC, REG_CATEGORICAL,
        lambda width: forest.forest_regressor(mtry, min_n, width, trees, max_depth))


def tune_forests(folded: DataFrame, tiers: list[str], grid_mtry=GRID_MTRY, grid_min_n=GRID_MIN_N,
                 k: int = N_FOLDS, trees: int = PRICE_TREES, max_depth: int = forest.MAX_DEPTH,
                 parallelism: int = 8) -> DataFrame:
    """Cross-validated grid of each tier: mean log-scale RMSE and R-squared, and the selected setting.

    Every (tier, fold, setting) fit refits the encoding on its four training
    folds; the fits are independent and run concurrently.
    """
    spark = folded.sparkSession

    def task(tier, fold, mtry, min_n):
        def run():
            rows = folded.filter(F.col("tier") == tier)
            model, _, _ = _price_fit(rows.filter(F.col("fold") != fold), mtry, min_n, trees, max_depth)
            scored = model.transform(rows.filter(F.col("fold") == fold))
            r = scored.agg(F.sqrt(F.avg((F.col("label") - F.col("prediction")) ** 2)).alias("rmse"),
                           (F.corr("label", "prediction") ** 2).alias("rsq")).first()
            return (tier, mtry, min_n, fold, r["rmse"], r["rsq"])
        return run

    tasks = [task(t, f, m, n) for t in tiers for f in range(1, k + 1) for m in grid_mtry for n in grid_min_n]
    results = forest.run_parallel(tasks, parallelism)
    scores = spark.createDataFrame(results, "tier string, mtry int, min_n int, fold int, rmse double, rsq double")
    agg = scores.groupBy("tier", "mtry", "min_n").agg(F.avg("rmse").alias("mean_rmse"),
                                                      F.avg("rsq").alias("mean_rsq"))
    best = agg.groupBy("tier").agg(F.min(F.struct("mean_rmse", "mtry", "min_n")).alias("_b"))
    out = agg.join(best, "tier").withColumn(
        "selected", (F.col("mtry") == F.col("_b.mtry")) & (F.col("min_n") == F.col("_b.min_n")))
    return out.select("tier", "mtry", "min_n", "mean_rmse", "mean_rsq", "selected")


def train_tier_models(spark: SparkSession, listings: DataFrame, out_dir: str, trees: int = PRICE_TREES,
                      grid_mtry=GRID_MTRY, grid_min_n=GRID_MIN_N, k: int = N_FOLDS,
                      max_depth: int = forest.MAX_DEPTH, parallelism: int = 8) -> DataFrame:
    """Tune, refit and save one price model per eligible tier; returns the holdout metrics.

    Writes under ``out_dir``: ``rows`` (regression rows with split and fold),
    ``tuning``, ``models/<tier>``, ``manifest``, ``holdout_predictions``,
    ``metrics``, ``importance`` and ``skipped`` (tiers with too few complete rows).
    """
    out_dir = out_dir.rstrip("/")
    modelled = modelling_set(listings)
    split = split_rows(modelled)
    folds = folded_rows(split, k)
    rows = split.join(folds.select("ingest_seq", "fold"), "ingest_seq", "left")
    # Every fit reads these rows again; a written table cuts the lineage once.
    rows.write.parquet(f"{out_dir}/rows")
    rows = spark.read.parquet(f"{out_dir}/rows")
    eligibility = segments.eligible_segments(modelled)
    eligibility.filter(~F.col("eligible")).write.parquet(f"{out_dir}/skipped")
    tiers = [r["tier"] for r in eligibility.filter("eligible").select("tier").collect()]

    tuning = tune_forests(rows.filter(F.col("split") == "train"), tiers, grid_mtry, grid_min_n, k, trees,
                          max_depth, parallelism)
    tuning.write.parquet(f"{out_dir}/tuning")
    chosen = {r["tier"]: (r["mtry"], r["min_n"]) for r in
              spark.read.parquet(f"{out_dir}/tuning").filter("selected").collect()}

    def refit(tier):
        def run():
            mtry, min_n = chosen[tier]
            train = rows.filter((F.col("tier") == tier) & (F.col("split") == "train"))
            model, num_used, cat_used = _price_fit(train, mtry, min_n, trees, max_depth)
            path = f"{out_dir}/models/{tier}"
            model.save(path)
            names = forest.feature_names(model, num_used, cat_used)
            importance = model.stages[-1].featureImportances.toArray().tolist()
            return tier, path, mtry, min_n, names, importance
        return run

    fitted = forest.run_parallel([refit(t) for t in tiers], parallelism)
    manifest = spark.createDataFrame(
        [(t, p, m, n, names) for t, p, m, n, names, _ in fitted],
        "tier string, path string, mtry int, min_n int, features array<string>")
    manifest.write.parquet(f"{out_dir}/manifest")
    spark.createDataFrame(
        [(t, f, float(v)) for t, _, _, _, names, imp in fitted for f, v in zip(names, imp)],
        "tier string, feature string, importance double").write.parquet(f"{out_dir}/importance")

    preds = spark.createDataFrame([], "ingest_seq long, tier string, actual_price double, predicted_price double")
    for tier, path, *_ in fitted:
        test = rows.filter((F.col("tier") == tier) & (F.col("split") == "test"))
        part = PipelineModel.load(path).transform(test).select(
            "ingest_seq", "tier", F.col("price").alias("actual_price"),
            F.exp("prediction").alias("predicted_price"))
        preds = preds.unionByName(part)
    preds.write.parquet(f"{out_dir}/holdout_predictions")
    preds = spark.read.parquet(f"{out_dir}/holdout_predictions")
    counts = rows.groupBy("tier").agg(F.count_if(F.col("split") == "train").alias("n_train"),
                                      F.count_if(F.col("split") == "test").alias("n_test"))
    metrics = forest.dollar_metrics(preds, ["tier"]).drop("n").join(counts, "tier")
    metrics.select("tier", "n_train", "n_test", "rmse", "mae", "mape", "rsq") \
        .write.parquet(f"{out_dir}/metrics")
    return spark.read.parquet(f"{out_dir}/metrics")


def _fingerprint(spark: SparkSession, data_dir: str) -> str:
    listings = read_table(spark, data_dir, "listings")
    r = listings.agg(F.count(F.lit(1)).alias("n"),
                     F.sum(F.xxhash64(*listings.columns).cast("decimal(38,0)")).alias("h")).first()
    settings = (REG_NUMERIC, REG_CATEGORICAL, GRID_MTRY, GRID_MIN_N, N_FOLDS, PRICE_TREES, CLASSIFIER_TREES,
                CLASSIFIER_MTRY, CLASSIFIER_MIN_N, forest.MAX_DEPTH, forest.MAX_BINS, forest.RARE_SHARE, forest.SEED)
    text = f"{os.path.abspath(data_dir) if '://' not in data_dir else data_dir}|{r['n']}|{r['h']}|{settings}"
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def trained_once(spark: SparkSession, data_dir: str, job: str, train: Callable) -> str:
    """The folder of a finished training on this listings table; ``train`` runs if there is none.

    Every training has a folder of its own and is listed only once it has finished, so sessions
    that share the work folder never read or replace each other's unfinished models.
    """
    done = f"{work_root(spark)}/trained/{job}/{_fingerprint(spark, data_dir)}"
    if not _exists(spark, done):
        out = run_folder(spark, job)
        train(spark, read_table(spark, data_dir, "listings"), out)
        spark.createDataFrame([(out,)], "folder string").write.parquet(f"{done}/run={os.path.basename(out)}")
    return spark.read.parquet(done).agg(F.min("folder")).first()[0]


def model_dir(spark: SparkSession, data_dir: str) -> str:
    """The trained-model folder of this listings table, trained on first use."""
    return trained_once(spark, data_dir, "price_forests", train_tier_models)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each eligible tier's complete rows split 80/20 into 'train' and 'test'."""
    return holdout_rows(read_table(spark, data_dir, "listings")).select("ingest_seq", "tier", "split")


def cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tier's training rows assigned to five folds."""
    split = holdout_rows(read_table(spark, data_dir, "listings"))
    return folded_rows(split).select("ingest_seq", "tier", "fold")


def classifier_rows(listings: DataFrame) -> DataFrame:
    """Modelling rows with the tier and every classifier predictor present."""
    return modelling_set(listings).filter(segments.all_present(["tier", *CLS_NUMERIC, *CLS_CATEGORICAL]))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classifier rows split so that exactly floor(0.8 n) rows of each tier train."""
    rows = classifier_rows(read_table(spark, data_dir, "listings"))
    return sampling.stratified_split(rows, "tier", "ingest_seq").select("ingest_seq", "tier", "split")


def forest_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated mean RMSE and R-squared of the nine forest settings per tier."""
    return spark.read.parquet(f"{model_dir(spark, data_dir)}/tuning")


def tier_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout accuracy in dollars of each eligible tier's tuned forest."""
    return spark.read.parquet(f"{model_dir(spark, data_dir)}/metrics")


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dollar predictions of the tier models for every holdout row."""
    return spark.read.parquet(f"{model_dir(spark, data_dir)}/holdout_predictions")


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of each encoded predictor in each tier's final model."""
    return spark.read.parquet(f"{model_dir(spark, data_dir)}/importance")


def metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The holdout metrics as report text."""
    m = tier_model_training(spark, data_dir)
    return m.select("tier", dollars_text(F.col("rmse")).alias("rmse_text"),
                    dollars_text(F.col("mae")).alias("mae_text"),
                    percent_text(F.col("mape")).alias("mape_text"), fixed_text(F.col("rsq")).alias("rsq_text"))


def _manifest(spark: SparkSession, models: str) -> list:
    # One row per trained tier.
    return spark.read.parquet(f"{models}/manifest").collect()


def feature_matrix(rows: DataFrame) -> DataFrame:
    """Each tier's rows encoded and standardised by what its training rows hold."""
    out = rows.sparkSession.createDataFrame(
        [], "ingest_seq long, tier string, split string, feature_names array<string>, features array<double>")
    for tier in sorted(r.tier for r in rows.select("tier").distinct().collect()):  # four tiers at most
        own = rows.filter(F.col("tier") == tier)
        encoding, names = forest.fit_encoding(own.filter(F.col("split") == "train"), REG_NUMERIC, REG_CATEGORICAL)
        out = out.unionByName(encoding.transform(own).select(
            "ingest_seq", "tier", "split", F.array(*map(F.lit, names)).alias("feature_names"),
            vector_to_array("features").alias("features")))
    return out


def tier_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tier's encoded, standardised predictors of its complete rows."""
    path = run_folder(spark, "split_rows")
    holdout_rows(read_table(spark, data_dir, "listings")).write.parquet(path)
    return feature_matrix(spark.read.parquet(path))


def predict_with_models(spark: SparkSession, models: str, rows: DataFrame, numeric=REG_NUMERIC) -> DataFrame:
    """Rows with a ``tier`` column priced by that tier's saved model; null without a model or
    when a numeric predictor is null. Adds ``has_model`` and ``predicted_price`` (dollars)."""
    manifest = _manifest(spark, models)
    trained = [m["tier"] for m in manifest]
    out = rows.filter(~F.col("tier").isin(*trained) | F.col("tier").isNull()).select(
        *rows.columns, F.lit(False).alias("has_model"), F.lit(None).cast("double").alias("predicted_price"))
    for m in manifest:
        part = PipelineModel.load(m["path"]).transform(rows.filter(F.col("tier") == m["tier"]))
        price = F.when(segments.all_present(numeric), F.exp("prediction"))
        out = out.unionByName(part.select(*rows.columns, F.lit(True).alias("has_model"),
                                          price.alias("predicted_price")))
    return out


def tier_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market tier whose model should price each valuation request."""
    req = read_table(spark, data_dir, "valuation_requests")
    make_norm = normalize_make("make")
    return req.select("request_id", make_norm.alias("make_norm"),
                      route_tier("year", make_norm, "miles").alias("tier"))


def _in_list(names) -> str:
    return ", ".join(f"'{n}'" for n in names)


# The routing rules in SQL, as a check of ``tier_routing``; a CASE with a null
# comparison falls through just as the rules say.
TIER_ROUTING_SQL = f"""
WITH r AS (
  SELECT request_id, upper(trim(make, ' ' || chr(9) || chr(13) || chr(10))) AS make_norm, year, miles
  FROM valuation_requests)
SELECT request_id, make_norm, CASE
  WHEN make_norm IN ({_in_list(GERMAN_LUXURY)}) AND year >= 2022 THEN 'Mid-Range'
  WHEN make_norm = 'PORSCHE' AND year >= 2023 THEN 'Premium'
  WHEN miles > 100000 OR (year < 2015 AND miles > 80000) THEN 'Budget'
  WHEN make_norm IN ({_in_list(EXOTIC_MAKES)}) THEN 'Premium'
  WHEN make_norm IN ({_in_list(GERMAN_PREMIUM)}) AND year >= 2020 THEN 'Mid-Range'
  ELSE 'Affordable' END AS tier
FROM r"""


def value_requests(spark: SparkSession, requests: DataFrame, models: str) -> DataFrame:
    """Route each request to a tier and price it with the saved tier model, to the nearest 100 dollars."""
    make_norm = normalize_make("make")
    rows = requests.select("request_id", "year", make_norm.alias("make"), "body_simple", "miles",
                           "dom_active", "dos_active", "days_since_start", "sold_month", "sold_week",
                           route_tier("year", make_norm, "miles").alias("tier"))
    priced = predict_with_models(spark, models, rows)
    return priced.select("request_id", "tier", "has_model",
                         round_to(F.col("predicted_price"), 100).alias("predicted_price"))


def routed_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valuation requests routed by rules and priced by the saved tier models."""
    return value_requests(spark, read_table(spark, data_dir, "valuation_requests"), model_dir(spark, data_dir))


def forecast(spark: SparkSession, grid: DataFrame, models: str) -> DataFrame:
    """The forward grid priced by each tier's saved model; tiers without a model drop out."""
    priced = predict_with_models(spark, models, grid)
    return priced.filter("has_model").select(*grid.columns, "predicted_price")


def price_forecast_90d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trained tier's typical vehicle priced 90 days ahead."""
    from lotwise.plans.segments import forecast_feature_grid
    return forecast(spark, forecast_feature_grid(spark, data_dir), model_dir(spark, data_dir))


def write_price_forecast(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the forecast table and a CSV copy (header, predicted_price last) under ``out_dir``."""
    fc = price_forecast_90d(spark, data_dir)
    fc.write.parquet(f"{out_dir.rstrip('/')}/forecast")
    stored = spark.read.parquet(f"{out_dir.rstrip('/')}/forecast")
    stored.orderBy("tier", "days_since_start").write.option("header", True) \
        .csv(f"{out_dir.rstrip('/')}/forecast_csv")
    return stored


def trend_band(rows: DataFrame, x: str, y: str, by: str = "tier", level: float = 0.95) -> DataFrame:
    """Per group, the least-squares fit at every row and its confidence band for the mean."""
    g = rows.groupBy(by).agg(F.count(F.lit(1)).alias("_n"), F.avg(x).alias("_mx"), F.avg(y).alias("_my"),
                             F.regr_slope(y, x).alias("_b"), F.regr_sxx(y, x).alias("_sxx"))
    g = g.withColumn("_a", F.col("_my") - F.col("_b") * F.col("_mx"))
    # Distinct group sizes: at most one per group, a handful of scalars.
    tq = [(n, student_t_quantile(1 - (1 - level) / 2, n - 2)) for n in
          sorted({r["_n"] for r in g.select("_n").collect() if r["_n"] > 2})]
    tq_df = rows.sparkSession.createDataFrame(tq or [(0, None)], "_n bigint, _t double")
    fitted = rows.join(F.broadcast(g), by).withColumn("fit", F.col("_a") + F.col("_b") * F.col(x))
    resid = fitted.groupBy(by).agg(F.sum((F.col(y) - F.col("fit")) ** 2).alias("_sse"))
    out = fitted.join(F.broadcast(resid), by).join(F.broadcast(tq_df), "_n", "left")
    s = F.sqrt(F.col("_sse") / (F.col("_n") - 2))
    half = F.col("_t") * s * F.sqrt(1 / F.col("_n") + (F.col(x) - F.col("_mx")) ** 2 / F.col("_sxx"))
    return out.select(by, x, "fit", (F.col("fit") - half).alias("lower"), (F.col("fit") + half).alias("upper"))


def forecast_trend_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tier, the straight-line trend of the forecast with its 95% confidence band."""
    return trend_band(price_forecast_90d(spark, data_dir), "days_since_start", "predicted_price")


def knn_vs_forest(spark: SparkSession, models: str) -> DataFrame:
    """Neighbour valuation against the tier forests on the same holdout rows, metrics per method."""
    rows = spark.read.parquet(f"{models}/rows")
    donors = rows.filter(F.col("split") == "train")
    test = rows.filter(F.col("split") == "test")
    knn = imputation.knn_valuation(donors, test, rid="ingest_seq")
    knn_scored = test.select("ingest_seq", "tier", F.col("price").alias("actual_price")).join(
        knn.select("ingest_seq", F.col("knn_price").alias("predicted_price")), "ingest_seq") \
        .filter(F.col("predicted_price").isNotNull())
    forest_scored = spark.read.parquet(f"{models}/holdout_predictions")
    both = forest_scored.withColumn("method", F.lit("forest")).unionByName(
        knn_scored.withColumn("method", F.lit("knn")))
    return forest.dollar_metrics(both, ["tier", "method"])


def knn_vs_forest_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout accuracy of the neighbour valuation and of the tier forests."""
    return knn_vs_forest(spark, model_dir(spark, data_dir))


def train_tier_classifier(spark: SparkSession, listings: DataFrame, out_dir: str,
                          trees: int = CLASSIFIER_TREES, mtry: int = CLASSIFIER_MTRY,
                          min_n: int = CLASSIFIER_MIN_N, max_depth: int = forest.MAX_DEPTH) -> DataFrame:
    """Fit the tier classifier on a stratified 80% and write its 5 x 5 confusion matrix on the rest."""
    out_dir = out_dir.rstrip("/")
    rows = sampling.stratified_split(classifier_rows(listings), "tier", "ingest_seq")
    rows = rows.withColumn("label", (tier_ordinal("tier") - 1).cast("double"))
    # Few bytes, but every row takes much work: spread them over all cores.
    rows = rows.repartition(4 * spark.sparkContext.defaultParallelism, "ingest_seq").sortWithinPartitions("ingest_seq")
    rows.withColumn("row_id", F.monotonically_increasing_id()).write.parquet(f"{out_dir}/classifier_rows")
    rows = spark.read.parquet(f"{out_dir}/classifier_rows")
    branches.fit_forest(rows.filter(F.col("split") == "train"), CLS_NUMERIC, CLS_CATEGORICAL, f"{out_dir}/classifier",
                        trees, mtry, min_n, max_depth)
    test = rows.filter(F.col("split") == "test")
    scored = test.join(branches.classify(test, f"{out_dir}/classifier"), "row_id")
    levels = F.array(*[F.lit(t) for t in MARKET_TIERS])
    pairs = scored.select(F.element_at(levels, F.col("prediction") + 1).alias("predicted"),
                          F.col("tier").alias("actual"))
    counts = pairs.groupBy("predicted", "actual").agg(F.count(F.lit(1)).alias("n"))
    grid = spark.createDataFrame([(p, a) for p in MARKET_TIERS for a in MARKET_TIERS],
                                 "predicted string, actual string")
    # 25 level pairs at most on each side.
    matrix = grid.join(F.broadcast(counts), ["predicted", "actual"], "left").select(
        "predicted", "actual", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    matrix.write.parquet(f"{out_dir}/confusion")
    return spark.read.parquet(f"{out_dir}/confusion")


def _confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{trained_once(spark, data_dir, 'tier_classifier', train_tier_classifier)}/confusion")


def tier_classifier_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix of the tier classifier on its stratified holdout."""
    return _confusion(spark, data_dir)


def class_scores(matrix: DataFrame) -> DataFrame:
    """Precision, recall and F1 per level from a confusion matrix, rounded to 3 places."""
    tp = matrix.filter(F.col("predicted") == F.col("actual")).select(F.col("actual").alias("tier"),
                                                                       F.col("n").alias("tp"))
    pred = matrix.groupBy(F.col("predicted").alias("tier")).agg(F.sum("n").alias("np"))
    act = matrix.groupBy(F.col("actual").alias("tier")).agg(F.sum("n").alias("na"))
    t = tp.join(pred, "tier").join(act, "tier")
    precision = F.when(F.col("np") > 0, F.col("tp") / F.col("np")).otherwise(0.0)
    recall = F.when(F.col("na") > 0, F.col("tp") / F.col("na")).otherwise(0.0)
    t = t.select("tier", precision.alias("p"), recall.alias("r"))
    f1 = F.when(F.col("p") + F.col("r") > 0, 2 * F.col("p") * F.col("r") / (F.col("p") + F.col("r"))).otherwise(0.0)
    return t.select("tier", F.bround("p", 3).alias("precision"), F.bround("r", 3).alias("recall"),
                    F.bround(f1, 3).alias("f1"))


def tier_class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of the tier classifier per tier level."""
    return class_scores(_confusion(spark, data_dir))


def tier_classifier_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-row count and overall accuracy of the tier classifier."""
    m = _confusion(spark, data_dir)
    return m.agg(F.sum("n").cast("bigint").alias("n_test"),
                 (F.sum(F.when(F.col("predicted") == F.col("actual"), F.col("n")).otherwise(0))
                  / F.sum("n")).alias("accuracy"))
