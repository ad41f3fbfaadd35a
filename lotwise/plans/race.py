"""A race of price models: several kinds are scored on the same folds, and those that fall behind drop out."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.operators import forest
from lotwise.plans import linear, models
from lotwise.session import run_folder
from lotwise.sources.tables import read_table

#: What takes part: each makes an estimator for a number of encoded predictors.
CONTENDERS: dict[str, Callable] = {
    "linear": lambda width: LinearRegression(regParam=linear.PENALTY, standardization=False, solver="normal"),
    "forest": lambda width: forest.forest_regressor(width // 3, 6, width, trees=20, max_depth=8).setMaxBins(64),
    "boosted": lambda width: GBTRegressor(maxIter=10, maxDepth=4, maxBins=64, seed=forest.SEED),
}
#: Folds that every contender is scored on before the first may drop out.
HEAT = 3


def still_racing(scores: dict[str, list[float]]) -> list[str]:
    """The contenders that beat the leader, the one with the lowest mean so far, on some fold, and the leader."""
    leader = min(scores, key=lambda name: (sum(scores[name]), name))
    return [name for name, own in scores.items() if name == leader or any(a <= b for a, b in zip(own, scores[leader]))]


def race(folded: DataFrame, tier: str, folds: int = models.N_FOLDS) -> dict[str, list[float]]:
    """Each contender's error of the log price on the folds it was scored on, for one tier."""
    own = folded.where(F.col("tier") == tier)

    def score(names: list[str], fold: int) -> list[float]:
        train = own.where(F.col("fold") != fold)
        encoding, features = forest.fit_encoding(train, models.REG_NUMERIC, models.REG_CATEGORICAL)
        # Every contender reads the training rows several times; kept, they are encoded once for all.
        encoded = encoding.transform(train).select("features", "label").persist()
        try:
            scored = encoding.transform(own.where(F.col("fold") == fold)).select("features", "label")
            for name in names:
                scored = CONTENDERS[name](len(features)).setPredictionCol(name).fit(encoded).transform(scored)
            return list(scored.agg(*[F.sqrt(F.avg((F.col("label") - F.col(name)) ** 2)) for name in names]).first())
        finally:
            encoded.unpersist()

    scores: dict[str, list[float]] = {name: [] for name in CONTENDERS}
    racing = list(CONTENDERS)
    for fold in range(1, folds + 1):
        for name, error in zip(racing, score(racing, fold)):
            scores[name].append(error)
        if HEAT <= fold < folds:
            racing = still_racing({name: scores[name] for name in racing})
    return scores


def race_models(listings: DataFrame, out_dir: str, folds: int = models.N_FOLDS) -> DataFrame:
    """Race all contenders in every eligible tier, then refit and save each tier's winner.

    Writes under ``out_dir``: ``rows`` with their folds, ``scores``, ``models/<tier>`` and a ``manifest``, so
    that the winners price vehicles as other saved models do. Returns the scores.
    """
    spark = listings.sparkSession
    models.folded_rows(models.holdout_rows(listings), folds).write.parquet(f"{out_dir}/rows")
    rows = spark.read.parquet(f"{out_dir}/rows")
    tiers = sorted(r.tier for r in rows.select("tier").distinct().collect())  # four at most

    def run(tier: str):
        def go():
            scores = race(rows, tier, folds)
            means = {name: sum(own) / len(own) for name, own in scores.items()}
            winner = min((name for name in scores if len(scores[name]) == folds), key=lambda name: (means[name], name))
            model, numeric, categorical = forest.fit_pipeline(
                rows.where(F.col("tier") == tier), models.REG_NUMERIC, models.REG_CATEGORICAL, CONTENDERS[winner])
            model.save(f"{out_dir}/models/{tier}")
            return ([(tier, name, len(own), means[name], name == winner) for name, own in scores.items()],
                    (tier, f"{out_dir}/models/{tier}", forest.feature_names(model, numeric, categorical)))
        return go

    done = forest.run_parallel([run(tier) for tier in tiers])
    spark.createDataFrame([saved for _, saved in done], "tier string, path string, features array<string>").write.parquet(
        f"{out_dir}/manifest")
    spark.createDataFrame([row for scores, _ in done for row in scores],
                          "tier string, model string, folds_scored int, mean_rmse double, selected boolean").write.parquet(
        f"{out_dir}/scores")
    return spark.read.parquet(f"{out_dir}/scores")


def price_model_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which kind of price model suits each tier."""
    return race_models(read_table(spark, data_dir, "listings"), run_folder(spark, "model_race"))
