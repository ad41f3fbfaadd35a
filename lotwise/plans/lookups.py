"""Daily VIN lookups against a stored VIN dimension that grows by each day's answers."""

from __future__ import annotations

import datetime as dt
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.operators import enrich
from lotwise.operators.merge import read_stored
from lotwise.session import run_folder
from lotwise.sources import decoder
from lotwise.sources.tables import read_table

#: Hash shards that number one day's VINs.
SHARDS = 64


def _kept(spark: SparkSession, store: str, name: str) -> DataFrame | None:
    """A stored table without the rows of updates that never finished."""
    runs, rows = read_stored(spark, f"{store}/runs"), read_stored(spark, f"{store}/{name}")
    return None if runs is None or rows is None else rows.join(F.broadcast(runs.select("run").distinct()), "run", "left_semi")


def update_lookups(listings: DataFrame, replies: DataFrame, store: str, through: dt.date | None = None) -> None:
    """Run the lookups of every landing day after the last one in ``store``, up to day ``through``.

    ``store`` holds ``known``, the VIN dimension with the day of each VIN's first answer; ``asked``,
    the VINs of each day's lookup in batches; and ``runs``, the days done. Only replies of
    the new days are read, and only VINs without an answer from an earlier day are asked for.
    All three are appended to, ``runs`` last, so an update that stops midway leaves no trace.
    """
    spark, run = listings.sparkSession, uuid4().hex
    runs, before = read_stored(spark, f"{store}/runs"), _kept(spark, store, "known")
    last = runs.agg(F.max("day")).first()[0] if runs is not None else None
    landed, sent = F.to_date("fetched_at"), F.to_date("sent_at")

    # One value for each calendar day.
    days = sorted(r.day for r in listings.select(landed.alias("day")).distinct().collect()
                  if r.day and (last is None or r.day > last) and (through is None or r.day <= through))
    if not days:
        return
    fresh = replies.where((sent <= days[-1]) & (F.lit(True) if last is None else sent > last))
    answered = (decoder.decoded_results(fresh).select("reply_id", F.col("r.VIN").alias("vin"))
                .join(fresh.select("reply_id", sent.alias("known_day")), "reply_id").groupBy("vin").agg(F.min("known_day").alias("known_day")))
    known = decoder.vin_dimension(fresh).join(answered, "vin")
    if before is not None:
        known = known.join(before.select("vin"), "vin", "left_anti")
    known.withColumn("run", F.lit(run)).write.mode("append").parquet(f"{store}/known")

    known = spark.read.parquet(f"{store}/known").where(F.col("run") == run).select("vin", "known_day")
    if before is not None:
        known = known.unionByName(before.select("vin", "known_day"))
    needed = (enrich.needs_enrichment(listings).where(F.col("vin").isNotNull() & (landed <= days[-1]))
              .groupBy("vin").agg(F.min(landed).alias("first_day")))
    due = F.filter(F.array(*map(F.lit, days)), lambda day: (day >= F.col("first_day")) & F.coalesce(day <= F.col("known_day"), F.lit(True)))
    asked = needed.join(known, "vin", "left").select("vin", F.explode(due).alias("day"))
    (enrich.numbered_batches(asked, "vin", shards=SHARDS, by=("day",)).withColumn("run", F.lit(run))
     .write.mode("append").parquet(f"{store}/asked"))
    spark.createDataFrame([(day, run) for day in days], "day date, run string").coalesce(1).write.mode("append").parquet(f"{store}/runs")


def lookup_report(spark: SparkSession, store: str) -> DataFrame:
    """For each day with a lookup: VINs asked for the first time and again, batches, and VINs known by its end."""
    runs, asked, known = read_stored(spark, f"{store}/runs"), _kept(spark, store, "asked"), _kept(spark, store, "known")
    first = asked.groupBy("vin").agg(F.min("day").alias("first_day"))
    daily = asked.join(first, "vin").groupBy("day").agg(
        F.count_if(F.col("day") == F.col("first_day")).alias("new_vins"),
        F.count_if(F.col("day") > F.col("first_day")).alias("retried_vins"), F.max("batch_no").cast("long").alias("batches"))
    learned = known.groupBy("known_day").agg(F.count("*").alias("n"))
    # Both sides have one row for each calendar day at most.
    so_far = runs.join(F.broadcast(learned), F.col("known_day") <= F.col("day"), "left").groupBy("day").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("known_vins"))
    none = F.lit(0).cast("long")
    return so_far.join(daily, "day", "left").select(
        "day", *[F.coalesce(c, none).alias(c) for c in ("new_vins", "retried_vins", "batches")], "known_vins")


def daily_vin_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lookups of all landing days, run on a new store."""
    store = run_folder(spark, "vin_lookups")
    update_lookups(read_table(spark, data_dir, "listings"), read_table(spark, data_dir, "vin_replies"), store)
    return lookup_report(spark, store)


DAILY_VIN_LOOKUPS_SQL = f"""
WITH days AS (SELECT DISTINCT CAST(fetched_at AS DATE) AS day FROM listings),
need AS (SELECT vin, min(CAST(fetched_at AS DATE)) AS first_day FROM listings
         WHERE vin IS NOT NULL AND (make IS NULL OR year IS NULL OR body_type IS NULL) GROUP BY vin),
answers AS (SELECT CAST(sent_at AS DATE) AS day, unnest(json_extract_string(body, '$.Results[*].VIN')) AS vin
            FROM vin_replies WHERE {decoder.USABLE_SQL}),
known AS (SELECT vin, min(day) AS known_day FROM answers WHERE vin <> '' GROUP BY vin),
asked AS (SELECT d.day, count_if(d.day = n.first_day) AS new_vins, count_if(d.day > n.first_day) AS retried_vins
          FROM days d JOIN need n ON n.first_day <= d.day LEFT JOIN known k ON k.vin = n.vin
          WHERE k.known_day IS NULL OR k.known_day >= d.day GROUP BY d.day)
SELECT day, CAST(coalesce(new_vins, 0) AS BIGINT) AS new_vins, CAST(coalesce(retried_vins, 0) AS BIGINT) AS retried_vins,
       CAST(ceil(coalesce(new_vins + retried_vins, 0) / 50) AS BIGINT) AS batches,
       (SELECT count(*) FROM known k WHERE k.known_day <= days.day) AS known_vins
FROM days LEFT JOIN asked USING (day)"""
