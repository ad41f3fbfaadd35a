"""Distribution and trend statistics per tier: histograms, lines, box plots and a LOESS smooth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lotwise.operators.quantiles import exact_quantiles


def histogram(values: DataFrame, col: str, bins: int = 60) -> DataFrame:
    """Equal-width bins over [min, max], left-closed, the maximum in the last bin; empty bins kept.

    The bounds are scalar subqueries; the counts are one hash aggregate of at
    most ``bins`` groups.
    """
    lo = values.select(F.min(col)).scalar()
    hi = values.select(F.max(col)).scalar()
    width = (hi - lo) / F.lit(float(bins))
    idx = F.when(hi == lo, F.lit(1)).otherwise(
        F.least(F.floor((F.col(col) - lo) / width) + 1, F.lit(bins))).cast("int")
    counts = values.filter(F.col(col).isNotNull()).groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = values.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    # The count table has at most ``bins`` rows, so the broadcast is bounded.
    out = grid.join(F.broadcast(counts), "bin", "left")
    return out.select("bin", (lo + (F.col("bin") - 1) * width).alias("lower"), (lo + F.col("bin") * width).alias("upper"),
                      F.coalesce("n", F.lit(0)).cast("bigint").alias("n")).orderBy("bin")


def linear_trend(df: DataFrame, x: str, y: str, by: str = "tier") -> DataFrame:
    """Per-group least-squares line of y on x; null when under two rows or x is constant."""
    rows = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    agg = rows.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"), F.regr_slope(y, x).alias("_s"), F.regr_intercept(y, x).alias("_i"),
        F.min(x).alias("_lo"), F.max(x).alias("_hi"))
    ok = (F.col("n") >= 2) & (F.col("_lo") < F.col("_hi"))
    return agg.select(by, "n", F.when(ok, F.col("_s")).alias("slope"), F.when(ok, F.col("_i")).alias("intercept"))


def box_stats(df: DataFrame, col: str = "price", by: str = "tier", coef: float = 1.5) -> DataFrame:
    """Quartiles (linear interpolation), IQR, whiskers within ``coef`` IQR, and outlier count."""
    rows = df.filter(F.col(col).isNotNull())
    q = rows.groupBy(by).agg(F.count(F.lit(1)).alias("n")).join(
        exact_quantiles(rows, by, [col], (0.25, 0.5, 0.75)).withColumnRenamed(col, "_q"), by)
    q = q.select(by, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    # One row per group, so the broadcast is bounded by the number of tiers.
    joined = rows.join(F.broadcast(q), by)
    lo_fence = F.col("q1") - coef * F.col("iqr")
    hi_fence = F.col("q3") + coef * F.col("iqr")
    whiskers = joined.groupBy(by).agg(
        F.min(F.when(F.col(col) >= lo_fence, F.col(col))).alias("lower_whisker"),
        F.max(F.when(F.col(col) <= hi_fence, F.col(col))).alias("upper_whisker"))
    out = joined.join(F.broadcast(whiskers), by).groupBy(
        by, "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker").agg(
        F.count_if((F.col(col) < F.col("lower_whisker")) | (F.col(col) > F.col("upper_whisker"))).alias("n_outliers"))
    return out.select(by, "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker",
                      F.col("n_outliers").cast("bigint"))


def approx_quartiles(df: DataFrame, col: str = "price", by: str = "tier", accuracy: int = 10000) -> DataFrame:
    """Sketch quartiles per group in bounded memory; the count stays exact."""
    agg = df.filter(F.col(col).isNotNull()).groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(col, [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return agg.select(by, "n", F.col("_q")[0].cast("double").alias("q1"), F.col("_q")[1].cast("double").alias("median"),
                      F.col("_q")[2].cast("double").alias("q3"))


def loess(df: DataFrame, x: str, y: str, by: str = "tier", span: float = 0.75, points: int = 80,
          min_rows: int = 3) -> DataFrame:
    """Local quadratic smooth of y over x at evenly spaced points, with tricube weights.

    Rows are pre-aggregated to (group, x) sums, which are bounded by the number
    of distinct x values (sale days), then joined to the evaluation grid. The
    bandwidth is the distance covering ``span`` of the rows; the weighted normal
    equations are solved in closed form. With fewer than three distinct
    weighted x values the fit falls back to a weighted line, then a weighted
    mean; a zero bandwidth gives the mean y at the point itself.
    """
    rows = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        by, F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y"))
    per_x = rows.groupBy(by, "_x").agg(F.count(F.lit(1)).cast("double").alias("_c"), F.sum("_y").alias("_sy"))
    stats = rows.groupBy(by).agg(F.count(F.lit(1)).alias("_n"), F.min("_x").alias("_lo"), F.max("_x").alias("_hi"))
    stats = stats.filter(F.col("_n") >= min_rows)
    grid = stats.select(by, "_n", "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
    grid = grid.withColumn("x_point", F.col("_lo") + (F.col("point") - 1) * (F.col("_hi") - F.col("_lo")) / (points - 1))
    pairs = grid.join(per_x, by).withColumn("_d", F.abs(F.col("_x") - F.col("x_point")))
    key = [by, "point"]
    w = Window.partitionBy(*key).orderBy("_d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pairs = pairs.withColumn("_cum", F.sum("_c").over(w))
    q = F.floor(span * F.col("_n"))
    band = pairs.filter(F.col("_cum") >= q).groupBy(*key).agg(F.min("_d").alias("_h"))
    pairs = pairs.join(band, key)
    t = F.col("_x") - F.col("x_point")
    wt = F.when(F.col("_d") < F.col("_h"), F.pow(1 - F.pow(F.col("_d") / F.col("_h"), 3), 3)).otherwise(0.0)
    pairs = pairs.withColumn("_w", wt).withColumn("_t", t)
    s = lambda k: F.sum(F.col("_w") * F.col("_c") * F.pow(F.col("_t"), k))
    ty = lambda k: F.sum(F.col("_w") * F.col("_sy") * F.pow(F.col("_t"), k))
    m = pairs.groupBy(by, "point", "x_point", "_h").agg(
        s(0).alias("s0"), s(1).alias("s1"), s(2).alias("s2"), s(3).alias("s3"), s(4).alias("s4"),
        ty(0).alias("t0"), ty(1).alias("t1"), ty(2).alias("t2"),
        F.count_if(F.col("_w") > 0).alias("_k"),
        F.sum(F.when(F.col("_d") == 0, F.col("_sy"))).alias("_sy0"),
        F.sum(F.when(F.col("_d") == 0, F.col("_c"))).alias("_c0"))
    c = F.col
    det3 = (c("s0") * (c("s2") * c("s4") - c("s3") * c("s3")) - c("s1") * (c("s1") * c("s4") - c("s3") * c("s2"))
            + c("s2") * (c("s1") * c("s3") - c("s2") * c("s2")))
    num3 = (c("t0") * (c("s2") * c("s4") - c("s3") * c("s3")) - c("s1") * (c("t1") * c("s4") - c("s3") * c("t2"))
            + c("s2") * (c("t1") * c("s3") - c("s2") * c("t2")))
    det2 = c("s0") * c("s2") - c("s1") * c("s1")
    num2 = c("t0") * c("s2") - c("t1") * c("s1")
    fitted = (F.when(c("_h") == 0, c("_sy0") / c("_c0"))
              .when(c("_k") >= 3, num3 / det3)
              .when(c("_k") == 2, num2 / det2)
              .otherwise(c("t0") / c("s0")))
    return m.select(by, c("point").cast("int").alias("point"), "x_point", fitted.alias("fitted"))
