"""Exact quantiles of groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: The sketch that brackets a quantile misses its rank by at most one part in so many.
ACCURACY = 10_000


def exact_quantiles(rows: DataFrame, by: str, columns: list[str], fractions: tuple = (0.5,)) -> DataFrame:
    """``by`` and, for each column, an array of its quantiles at ``fractions``, interpolated linearly.

    A sketch first brackets each quantile. Values below and above the bracket are only counted,
    which happens before the shuffle, and those inside are ranked; they are about one in 2,500.
    So no task holds a group's values, however large the group is. ``by`` names few groups.
    Nulls are skipped, a column without values gives nulls, and rows without a group are left out.
    """
    margin = 2 / ACCURACY
    around = [min(max(f + side, 0.0), 1.0) for f in fractions for side in (-margin, margin)]
    values = rows.select(by, *[F.col(c).cast("double").alias(c) for c in columns])
    brackets = values.groupBy(by).agg(*[F.percentile_approx(c, around, ACCURACY).alias(f"{c}__bracket") for c in columns])

    def placed(c: str, i: int) -> Column:
        low, high = F.col(f"{c}__bracket")[2 * i], F.col(f"{c}__bracket")[2 * i + 1]
        side = F.when(F.col(c) < low, -1).when(F.col(c) > high, 1).otherwise(0)
        return F.struct(F.lit(c).alias("name"), F.lit(i).alias("part"), side.alias("side"),
                        F.when(side == 0, F.col(c)).alias("inside"), F.col(c).alias("value"))

    keys = [by, "name", "part"]
    # One row for each group.
    spread = values.join(F.broadcast(brackets), by).select(
        by, F.inline(F.array(*[placed(c, i) for c in columns for i in range(len(fractions))])))
    counted = (spread.where(F.col("value").isNotNull()).groupBy(*keys, "side", "inside")
               .agg(F.count("*").alias("n"), F.min("value").alias("least"), F.max("value").alias("most")))
    group = Window.partitionBy(*keys)
    fraction = F.array(*map(F.lit, fractions))[F.col("part")]
    ranked = (counted.withColumn("upto", F.sum("n").over(group.orderBy("side", "inside").rowsBetween(
                  Window.unboundedPreceding, Window.currentRow)))
              .withColumn("place", fraction * (F.sum("n").over(group) - 1))
              # A quantile may lie between the bracket and the value next to it.
              .withColumn("value", F.when(F.col("side") < 0, F.col("most")).otherwise(F.col("least"))))
    low, high = F.floor("place"), F.ceil("place")
    found = ranked.groupBy(*keys, "place").agg(
        F.min(F.when(F.col("upto") > low, F.col("value"))).alias("lower"),
        F.min(F.when(F.col("upto") > high, F.col("value"))).alias("upper"))
    value = F.when(low == high, F.col("lower")).otherwise(
        (high - F.col("place")) * F.col("lower") + (F.col("place") - low) * F.col("upper"))
    found = found.select(*keys, value.alias("value"))
    return found.groupBy(by).agg(*[
        F.array(*[F.max(F.when((F.col("name") == c) & (F.col("part") == i), F.col("value")))
                  for i in range(len(fractions))]).alias(c) for c in columns])
