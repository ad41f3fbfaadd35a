"""Per-tier statistics of the modelling set: eligibility, profiles, modes and series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.tiers import MODELLED_TIERS, simplify_body
from lotwise.operators.fence import tier_levels
from lotwise.operators.quantiles import exact_quantiles

# Predictors of the price models, and the label they explain.
REGRESSION_FEATURES = ("year", "make", "body_simple", "miles", "dom_active", "dos_active",
                       "days_since_start", "sold_month", "sold_week")
CLASSIFIER_FEATURES = ("year", "make", "body_simple", "miles", "dom_active", "sold_month")
MIN_TRAINING_ROWS = 100


def all_present(cols) -> Column:
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return cond


def complete_rows(modelled: DataFrame, label: str = "price", features=REGRESSION_FEATURES) -> DataFrame:
    """Rows with the label and every predictor present."""
    return modelled.filter(all_present([label, *features]))


def eligible_segments(modelled: DataFrame, min_rows: int = MIN_TRAINING_ROWS) -> DataFrame:
    """The four modelled tiers, their complete-row counts and whether they can be trained."""
    counts = complete_rows(modelled).groupBy("tier").agg(F.count(F.lit(1)).alias("n_complete"))
    levels = tier_levels(modelled.sparkSession, MODELLED_TIERS)
    # At most four aggregate rows, so the broadcast is bounded.
    out = levels.join(F.broadcast(counts), "tier", "left").select(
        "ord", "tier", F.coalesce("n_complete", F.lit(0)).cast("bigint").alias("n_complete"))
    return out.withColumn("eligible", F.col("n_complete") >= min_rows).orderBy("ord")


def eligible_rows(modelled: DataFrame, min_rows: int = MIN_TRAINING_ROWS) -> DataFrame:
    """Complete rows of the tiers that have at least ``min_rows`` of them."""
    complete = complete_rows(modelled)
    ok = eligible_segments(modelled, min_rows).filter("eligible").select("tier")
    return complete.join(F.broadcast(ok), "tier", "left_semi")


def group_mode(df: DataFrame, by: str, col: str, order: str = "ingest_seq") -> DataFrame:
    """Most frequent non-null value per group; a tie goes to the value seen first.

    Two hash aggregates: counts per (group, value), then the best value per
    group by (count desc, first arrival) packed in a struct, so no group is
    ever collected into one task.
    """
    counts = (df.filter(F.col(col).isNotNull()).groupBy(by, col)
              .agg(F.count(F.lit(1)).alias("_n"), F.min(order).alias("_first")))
    best = counts.groupBy(by).agg(F.min(F.struct((-F.col("_n")).alias("k"), F.col("_first").alias("f"),
                                                 F.col(col).alias("v"))).alias("_b"))
    return best.select(by, F.col("_b.v").alias(col))


def segment_profile(modelled_with_body: DataFrame, tiers=MODELLED_TIERS) -> DataFrame:
    """Typical vehicle per modelled tier: medians, modal make and modal fenced body type."""
    rows = modelled_with_body.filter(F.col("tier").isin(*tiers))
    measures = ["miles", "dom_active", "dos_active", "year"]
    medians = exact_quantiles(rows, "tier", measures).select("tier", *[F.col(c)[0].alias(f"median_{c}") for c in measures])
    counts = rows.groupBy("tier").agg(F.count(F.lit(1)).alias("n_rows"))
    make = group_mode(rows, "tier", "make").withColumnRenamed("make", "modal_make")
    body = group_mode(rows, "tier", "body_type").withColumnRenamed("body_type", "modal_body_type")
    return (counts.join(medians, "tier", "left").join(make, "tier", "left").join(body, "tier", "left")
            .select("tier", "n_rows", "median_miles", "median_dom_active", "median_dos_active", "median_year",
                    "modal_make", "modal_body_type", simplify_body("modal_body_type").alias("body_simple")))


def daily_price_series(modelled: DataFrame, start: Column) -> DataFrame:
    """Per tier and sale day: count, mean, minimum and maximum price."""
    rows = modelled.filter(F.col("days_since_start").isNotNull())
    return rows.groupBy("tier", "days_since_start").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("price").alias("mean_price"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price")).select(
        "tier", "days_since_start", F.date_add(start, F.col("days_since_start")).alias("day"),
        "n_rows", "mean_price", "min_price", "max_price")


def rare_make_pooling(complete: DataFrame, threshold: float = 0.02) -> DataFrame:
    """Per tier, each make's share of complete rows and whether it keeps its own level."""
    counts = complete.groupBy("tier", "make").agg(F.count(F.lit(1)).alias("n"))
    totals = complete.groupBy("tier").agg(F.count(F.lit(1)).alias("_total"))
    # One row per tier, so the broadcast is bounded by the tier count.
    out = counts.join(F.broadcast(totals), "tier").withColumn("share", F.col("n") / F.col("_total"))
    return out.select("tier", "make", "n", "share",
                      F.when(F.col("share") >= threshold, F.col("make")).otherwise(F.lit("other")).alias("pooled_make"))


def forecast_grid(profiles: DataFrame, last_day: Column, start: Column, horizon: int = 90,
                  miles_per_day: float = 40.0) -> DataFrame:
    """The forward feature grid: each profile aged one day and ``miles_per_day`` per step."""
    steps = profiles.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_h"))
    dss = (last_day + F.col("_h")).cast("int")
    date = F.date_add(start, dss)
    return steps.select(
        dss.alias("days_since_start"), date.alias("date"),
        (F.col("median_miles") + F.lit(miles_per_day) * F.col("_h")).alias("miles"),
        (F.col("median_dom_active") + F.col("_h")).alias("dom_active"),
        F.col("median_dos_active").alias("dos_active"), F.col("median_year").alias("year"),
        F.col("modal_make").alias("make"), "body_simple",
        F.month(date).cast("int").alias("sold_month"),
        (F.floor((F.dayofyear(date) - 1) / 7) + 1).cast("int").alias("sold_week"), "tier")
