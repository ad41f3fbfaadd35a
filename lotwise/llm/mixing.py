"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

from math import pi

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Draws are multiples of 2 ** -53, so terms beyond this many deviations above the mean never decide one.
DEVIATIONS = 12
#: Sources whose rates are sent to every executor at most; a longer list is joined by a shuffle.
FEW_SOURCES = 10_000


def tempered_rates(docs: DataFrame, by: str = "source", text: str = "text", temperature: float = 0.5,
                   epochs: float = 1.0) -> DataFrame:
    """``by, rate``: how often each source's documents should appear on average.

    A source's target weight is its number of characters to the power ``temperature``, so
    that values under 1 lift small sources. Over all sources the mix has ``epochs`` times
    the characters of the input. A source without any text keeps rate ``epochs``.
    """
    sizes = docs.groupBy(F.col(by).alias("name")).agg(F.sum(F.coalesce(F.length(text), F.lit(0))).alias("chars"))
    total = sizes.agg(F.sum("chars").alias("chars"), F.sum(F.pow("chars", F.lit(temperature))).alias("powers")).first()
    wanted = F.pow("chars", F.lit(temperature)) / F.lit(total.powers or 1) * F.lit(total.chars or 0)
    return sizes.select(F.col("name").alias(by),
                        F.when(F.col("chars") > 0, epochs * wanted / F.col("chars")).otherwise(epochs).alias("rate"))


def poisson_steps(rate: Column) -> Column:
    """The distribution function of a Poisson variable at 0, 1, 2, ... as an array.

    Terms are kept as logarithms, so that large rates do not underflow. For these the steps far
    below the mean are 0, and the first term that counts comes from Stirling's series.
    """
    last = F.ceil(rate + DEVIATIONS * F.sqrt(rate) + 2 * DEVIATIONS).cast("int")
    first = F.when(rate < 400, 0).otherwise(F.floor(rate - DEVIATIONS * F.sqrt(rate))).cast("int")
    log_factorial = F.when(first > 0, first * F.log(first) - first + F.log(2 * pi * first) / 2 + 1 / (12 * first)).otherwise(0.0)
    term = first * F.log(rate) - rate - log_factorial
    start = F.struct(term.alias("term"), F.array(F.exp(term)).alias("steps"))

    def add(held: Column, k: Column) -> Column:
        term = held["term"] + F.log(rate) - F.log(k)
        return F.struct(term.alias("term"), F.concat(held["steps"], F.array(
            F.element_at(held["steps"], -1) + F.exp(term))).alias("steps"))

    return F.concat(F.array_repeat(F.lit(0.0), first), F.aggregate(F.sequence(first + 1, last), start, add)["steps"])


def mix(docs: DataFrame, rates: DataFrame, by: str = "source", key: str = "doc_id", text: str = "text",
        seed: int = 42) -> DataFrame:
    """The documents, each repeated a Poisson number of times, in an order shuffled over the whole table.

    ``rates`` gives the mean number of copies for each value of ``by``. The number for a
    document inverts the Poisson distribution at a point hashed from ``seed``, its key and
    its text, so a rerun or a repeated task draws the same mix. Documents of a source that
    ``rates`` lacks, or whose rate is null or not above 0, are left out. Null sources match a
    null in ``rates``. The columns are those of ``docs``.
    """
    steps = rates.where(F.col("rate") > 0).select(F.col(by).alias("__name"), poisson_steps(F.col("rate")).alias("__steps"))
    if rates.limit(FEW_SOURCES + 1).count() <= FEW_SOURCES:
        steps = F.broadcast(steps)
    point = F.xxhash64(F.lit(seed), F.col(key), F.col(text))
    drawn = (docs.withColumn("__point", point)
             .join(steps, F.col(by).eqNullSafe(F.col("__name")))
             .withColumn("__at", (F.shiftrightunsigned("__point", 11) + 0.5) / F.lit(2.0**53))
             .withColumn("__copies", F.size(F.filter("__steps", lambda step: step < F.col("__at"))))
             .where("__copies > 0"))
    copied = (drawn.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
              .withColumn("__place", F.xxhash64(F.lit(seed + 1), F.col("__point"), F.col("__copy"))))
    return (copied.select(*docs.columns, "__place").repartition("__place").sortWithinPartitions("__place")
            .drop("__place"))
