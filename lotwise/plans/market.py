"""Market segmentation jobs: dedup, fence, tiers and the modelling set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwise.functions.calendar import sighting_columns
from lotwise.operators import dedup, fence
from lotwise.plans.modelling import fenced_rows
from lotwise.sources.tables import read_table


def deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.sighting_dedup(read_table(spark, data_dir, "listings"))


def fenced(spark: SparkSession, data_dir: str) -> DataFrame:
    return fence.quality_fence(deduplicated(spark, data_dir))


def modelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return fence.model_ready(fenced(spark, data_dir))


def sighting_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """First landed row per (vin, last_seen_at)."""
    return deduplicated(spark, data_dir)


def sighting_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sighting timestamps, fractional days on market and calendar fields of every landed row."""
    listings = read_table(spark, data_dir, "listings")
    cols = sighting_columns()
    return listings.select("ingest_seq", *[cols[c].alias(c) for c in (
        "last_seen_date", "first_seen_date", "days_on_market", "sold_month", "sold_week", "sold_dow",
        "sold_quarter")])


def quality_fence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised, fenced and tiered listings."""
    return fenced(spark, data_dir)


def model_ready_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fenced non-Exotic rows with days since start and body class."""
    return modelled(spark, data_dir)


def tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, median price and median mileage per market tier."""
    return fence.tier_summary(fenced_rows(read_table(spark, data_dir, "listings")))


def approx_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tier summary with sketch medians (rank error about 0.1%)."""
    return fence.tier_summary(fenced(spark, data_dir), approx_accuracy=1000)


def exotic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fenced Exotic count and the ten dearest."""
    return fence.exotic_report(fenced(spark, data_dir))


def body_simplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw body type with its count and simplified class."""
    return fence.body_simplification(read_table(spark, data_dir, "listings"))


def stage_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts from landing to the modelling set."""
    listings = read_table(spark, data_dir, "listings")
    d = dedup.sighting_dedup(listings)
    f = fence.quality_fence(d)
    m = fence.model_ready(f)
    parts = [(1, "landed", listings, len(listings.columns)), (2, "deduplicated", d, len(d.columns)),
             (3, "fenced", f, len(f.columns)), (4, "modelled", m, len(m.columns))]
    out = None
    for ord_, stage, df, ncols in parts:
        part = df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(ord_).alias("ord"), F.lit(stage).alias("stage"), "n_rows", F.lit(ncols).alias("n_columns"))
        out = part if out is None else out.unionByName(part)
    return out


def repeat_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each resale of a vehicle beside its sale before: days between, price change and miles driven."""
    sales = deduplicated(spark, data_dir).where("vin is not null and last_seen_at is not null")
    earlier = Window.partitionBy("vin").orderBy("last_seen_at")

    def change(c: str):
        return F.col(c) - F.lag(c).over(earlier)

    return sales.select(
        "vin", "ingest_seq", F.lag("ingest_seq").over(earlier).alias("previous_seq"),
        (change("last_seen_at") / 86400).alias("days_between"), change("price").alias("price_change"),
        change("miles").alias("miles_driven")).where("previous_seq is not null")


def sighting_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales whose first landing had another price or mileage than the last landing that had one."""
    landed = read_table(spark, data_dir, "listings").where("vin is not null and last_seen_at is not null")

    def latest(c: str):
        return F.max(F.when(F.col(c).isNotNull(), F.struct("ingest_seq", c)))[c]

    sales = landed.groupBy("vin", "last_seen_at").agg(
        F.count("*").alias("landings"), F.min(F.struct("ingest_seq", "price", "miles")).alias("first"),
        latest("price").alias("latest_price"), latest("miles").alias("latest_miles"))
    changed = ~F.col("first.price").eqNullSafe(F.col("latest_price")) | ~F.col("first.miles").eqNullSafe(F.col("latest_miles"))
    return sales.where(changed).select("first.ingest_seq", "vin", "last_seen_at", "landings", "first.price", "latest_price",
                                       "first.miles", "latest_miles")


def like_for_like_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly change of sold prices, raw and for vehicles of the same make, year and body class."""
    rows = fence.model_ready(fenced_rows(read_table(spark, data_dir, "listings")), keep=("last_seen_date",))
    month, kind = F.trunc("last_seen_date", "MM"), ["make", "year", "body_simple"]
    kinds = (rows.where("last_seen_date is not null").groupBy(month.alias("month"), *kind)
             .agg(F.count("*").alias("n"), F.sum("price").alias("total")))
    earlier = kinds.select(F.add_months("month", 1).alias("month"), *kind, F.col("n").alias("old_n"), F.col("total").alias("old_total"))
    matched = kinds.join(earlier, ["month", *kind]).groupBy("month").agg(
        F.sum("old_n").alias("n_matched"), F.sum("old_total").alias("before"),
        F.sum(F.col("old_n") * F.col("total") / F.col("n")).alias("after"))
    months = kinds.groupBy("month").agg(F.sum("n").alias("n_sold"), (F.sum("total") / F.sum("n")).alias("mean_price"))
    previous = months.select(F.add_months("month", 1).alias("month"), F.col("mean_price").alias("old_mean"))
    return months.join(previous, "month", "left").join(matched, "month", "left").select(
        "month", "n_sold", "mean_price", (100 * (F.col("mean_price") / F.col("old_mean") - 1)).alias("raw_change"),
        F.coalesce("n_matched", F.lit(0)).alias("n_matched"), (100 * (F.col("after") / F.col("before") - 1)).alias("like_change"))


SIGHTING_CORRECTIONS_SQL = """
WITH s AS (SELECT min(ingest_seq) AS ingest_seq, vin, last_seen_at, count(*) AS landings,
                  arg_min(struct_pack(p := price, m := miles), ingest_seq) AS first_landing,
                  arg_max(price, ingest_seq) FILTER (price IS NOT NULL) AS latest_price,
                  arg_max(miles, ingest_seq) FILTER (miles IS NOT NULL) AS latest_miles
           FROM listings WHERE vin IS NOT NULL AND last_seen_at IS NOT NULL GROUP BY vin, last_seen_at)
SELECT ingest_seq, vin, last_seen_at, landings, first_landing.p AS price, latest_price, first_landing.m AS miles, latest_miles
FROM s WHERE price IS DISTINCT FROM latest_price OR miles IS DISTINCT FROM latest_miles"""
LIKE_FOR_LIKE_SQL = f"""
WITH {fence.MODEL_CTE},
r AS (SELECT date_trunc('month', f.last_seen_date)::DATE AS month, m.* FROM model m JOIN fence f USING (ingest_seq)
      WHERE f.last_seen_date IS NOT NULL),
k AS (SELECT month, make, year, body_simple, avg(price) AS mean FROM r GROUP BY ALL),
t AS (SELECT month, count(*) AS n_sold, avg(price) AS mean_price FROM r GROUP BY month),
l AS (SELECT k.month, count(*) AS n_matched, 100 * (sum(k.mean) / sum(r.price) - 1) AS like_change
      FROM r JOIN k ON k.month = r.month + INTERVAL 1 MONTH AND k.make = r.make AND k.year = r.year
                   AND k.body_simple = r.body_simple GROUP BY k.month)
SELECT t.month, t.n_sold, t.mean_price, 100 * (t.mean_price / p.mean_price - 1) AS raw_change,
       coalesce(n_matched, 0) AS n_matched, like_change
FROM t LEFT JOIN t p ON t.month = p.month + INTERVAL 1 MONTH LEFT JOIN l ON l.month = t.month"""
REPEAT_SALES_SQL = f"""
WITH {fence.DEDUP_CTE}
SELECT vin, ingest_seq, lag(ingest_seq) OVER w AS previous_seq,
       (last_seen_at - lag(last_seen_at) OVER w) / 86400.0 AS days_between,
       price - lag(price) OVER w AS price_change, miles - lag(miles) OVER w AS miles_driven
FROM dedup WHERE vin IS NOT NULL AND last_seen_at IS NOT NULL
WINDOW w AS (PARTITION BY vin ORDER BY last_seen_at)
QUALIFY previous_seq IS NOT NULL"""
