"""Quality fence, market tiers and the modelling set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lotwise.functions.calendar import epoch_to_date, week_block
from lotwise.functions.text import normalize_make, trim_ws
from lotwise.functions.tiers import MARKET_TIERS, market_tier, simplify_body
from lotwise.operators.quantiles import exact_quantiles

FENCE_COLUMNS = ("ingest_seq", "vin", "year", "make", "body_type", "price", "miles", "dom_active",
                 "dos_active", "last_seen_date", "sold_month", "sold_week", "tier")
MODEL_COLUMNS = ("ingest_seq", "tier", "price", "year", "make", "body_simple", "miles", "dom_active",
                 "dos_active", "days_since_start", "sold_month", "sold_week")


def cap_upper(c, limit: float):
    """Cap at ``limit`` while keeping null (``least`` would turn null into the cap)."""
    return F.when(c > limit, F.lit(float(limit))).otherwise(c)


def quality_fence(deduped: DataFrame, min_price: float = 3000, min_miles: float = 1,
                  min_year: int = 1990, dom_cap: float = 365) -> DataFrame:
    """Normalise make and body, keep complete and plausible rows, cap days on market, tier by price.

    All bounds are inclusive. The filter sits on raw columns, so Catalyst pushes
    the null and range checks into the Parquet scan.
    """
    kept = deduped.filter(
        F.col("price").isNotNull() & F.col("miles").isNotNull() & F.col("year").isNotNull()
        & F.col("make").isNotNull() & F.col("body_type").isNotNull()
        & (F.col("price") >= min_price) & (F.col("miles") >= min_miles) & (F.col("year") >= min_year)
    )
    seen = epoch_to_date("last_seen_at")
    out = kept.select(
        "ingest_seq", "vin", "year",
        normalize_make("make").alias("make"),
        trim_ws("body_type").alias("body_type"),
        "price", "miles",
        cap_upper(F.col("dom_active"), dom_cap).alias("dom_active"),
        "dos_active",
        seen.alias("last_seen_date"),
    )
    return out.select(
        *out.columns,
        F.month("last_seen_date").cast("int").alias("sold_month"),
        week_block(F.col("last_seen_date")).alias("sold_week"),
        market_tier("price").alias("tier"),
    )


def model_ready(fenced: DataFrame, exclude: str = "Exotic", keep: tuple = ()) -> DataFrame:
    """Fenced rows of the modelled tiers, with days since the first sale and body class.

    The first sale date is a scalar subquery over the same rows, so no
    single-partition window is needed. ``keep`` names extra fenced columns to
    carry along (such as the fenced body type).
    """
    rows = fenced.filter(F.col("tier") != exclude)
    start = rows.select(F.min("last_seen_date")).scalar()
    return rows.select(
        "ingest_seq", "tier", "price", "year", "make",
        simplify_body("body_type").alias("body_simple"),
        "miles", "dom_active", "dos_active",
        F.datediff("last_seen_date", start).cast("int").alias("days_since_start"),
        "sold_month", "sold_week", *keep,
    )


def first_sale_date(modelled_or_fenced: DataFrame):
    """Earliest sale date of the modelling set, as a scalar subquery column."""
    rows = modelled_or_fenced.filter(F.col("tier") != "Exotic")
    return rows.select(F.min("last_seen_date")).scalar()


def tier_levels(spark: SparkSession, tiers=MARKET_TIERS) -> DataFrame:
    """The declared tier levels with their 1-based order."""
    return spark.createDataFrame([(i + 1, t) for i, t in enumerate(tiers)], "ord int, tier string")


def tier_summary(fenced: DataFrame, approx_accuracy: int | None = None) -> DataFrame:
    """Rows, median price and median mileage per market tier, empty tiers included.

    Exact medians read the rows three times, so pass a written table. With
    ``approx_accuracy`` the medians come from a quantile sketch instead (rank error
    about 1 / accuracy), which takes a single pass.
    """
    if approx_accuracy is None:
        counts = fenced.groupBy("tier").agg(F.count(F.lit(1)).alias("n_rows"))
        medians = exact_quantiles(fenced, "tier", ["price", "miles"]).select(
            "tier", F.col("price")[0].alias("median_price"), F.col("miles")[0].alias("median_miles"))
        agg = counts.join(F.broadcast(medians), "tier", "left")  # one row per tier
    else:
        agg = fenced.groupBy("tier").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.percentile_approx("price", 0.5, approx_accuracy).cast("double").alias("median_price"),
            F.percentile_approx("miles", 0.5, approx_accuracy).cast("double").alias("median_miles"))
    levels = tier_levels(fenced.sparkSession)
    # The aggregate has one row per tier, so broadcasting it is bounded by the tier count.
    return (levels.join(F.broadcast(agg), "tier", "left")
            .select("ord", "tier", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                    "median_price", "median_miles")
            .orderBy("ord"))


def ranked_top(df: DataFrame, order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows by ``order`` with a 1-based rank.

    The limit runs as a distributed top-k (TakeOrderedAndProject); the rank is
    then numbered over at most k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_col), *top.columns)


def exotic_report(fenced: DataFrame, k: int = 10) -> DataFrame:
    """Count of fenced Exotic rows and the k dearest, ties by arrival."""
    exotic = fenced.filter(F.col("tier") == "Exotic")
    count = exotic.select(F.count(F.lit(1))).scalar()
    top = ranked_top(exotic.select("ingest_seq", "year", "make", "body_type", "price", "miles"),
                     [F.desc("price"), F.asc("ingest_seq")], k)
    return top.select(*top.columns, count.alias("exotic_count"))


def body_simplification(listings: DataFrame) -> DataFrame:
    """Each distinct raw body type (null is one row), its row count and body class."""
    return (listings.groupBy("body_type").agg(F.count(F.lit(1)).alias("n"))
            .select("body_type", simplify_body("body_type").alias("body_simple"), "n"))


# DuckDB text of the same steps, used as an independent check of the Spark plans.
_WS = "' ' || chr(9) || chr(13) || chr(10)"
DEDUP_CTE = """dedup AS (
  SELECT * FROM listings
  QUALIFY row_number() OVER (PARTITION BY vin, last_seen_at ORDER BY ingest_seq) = 1)"""
FENCE_CTE = DEDUP_CTE + f""",
fence0 AS (
  SELECT ingest_seq, vin, year, upper(trim(make, {_WS})) AS make, trim(body_type, {_WS}) AS body_type,
         price, miles, CASE WHEN dom_active > 365 THEN 365.0 ELSE dom_active END AS dom_active,
         dos_active, DATE '1970-01-01' + CAST(floor(last_seen_at / 86400) AS INTEGER) AS last_seen_date
  FROM dedup
  WHERE price IS NOT NULL AND miles IS NOT NULL AND year IS NOT NULL AND make IS NOT NULL
    AND body_type IS NOT NULL AND price >= 3000 AND miles >= 1 AND year >= 1990),
fence AS (
  SELECT *, CAST(month(last_seen_date) AS INTEGER) AS sold_month,
         CAST(floor((dayofyear(last_seen_date) - 1) / 7) + 1 AS INTEGER) AS sold_week,
         CASE WHEN price >= 100000 THEN 'Exotic' WHEN price >= 50000 THEN 'Premium'
              WHEN price >= 30000 THEN 'Mid-Range' WHEN price >= 15000 THEN 'Affordable'
              ELSE 'Budget' END AS tier
  FROM fence0)"""
BODY_SIMPLE_SQL = """CASE
  WHEN contains({c}, 'SUV') OR contains({c}, 'Multi-Purpose') THEN 'SUV'
  WHEN contains({c}, 'Sedan') OR contains({c}, 'Saloon') THEN 'Sedan'
  WHEN contains({c}, 'Pickup') THEN 'Pickup'
  WHEN contains({c}, 'Hatchback') OR contains({c}, 'Liftback') OR contains({c}, 'Notchback') THEN 'Hatchback'
  WHEN contains({c}, 'Coupe') THEN 'Coupe'
  WHEN contains({c}, 'Convertible') OR contains({c}, 'Cabriolet') THEN 'Convertible'
  WHEN contains({c}, 'Van') OR contains({c}, 'Minivan') OR contains({c}, 'Cargo') THEN 'Van'
  WHEN contains({c}, 'Wagon') THEN 'Wagon'
  WHEN contains({c}, 'Crossover') OR contains({c}, 'CUV') THEN 'SUV'
  ELSE 'Other' END"""
MODEL_CTE = FENCE_CTE + f""",
model AS (
  SELECT ingest_seq, tier, price, year, make, {BODY_SIMPLE_SQL.format(c='body_type')} AS body_simple,
         miles, dom_active, dos_active,
         CAST(datediff('day', (SELECT min(last_seen_date) FROM fence WHERE tier <> 'Exotic'), last_seen_date) AS INTEGER)
           AS days_since_start,
         sold_month, sold_week, body_type AS fenced_body_type
  FROM fence WHERE tier <> 'Exotic')"""

QUALITY_FENCE_SQL = "WITH " + FENCE_CTE + "\nSELECT * FROM fence"
MODEL_READY_SQL = "WITH " + MODEL_CTE + """
SELECT ingest_seq, tier, price, year, make, body_simple, miles, dom_active, dos_active,
       days_since_start, sold_month, sold_week FROM model"""
TIER_SUMMARY_SQL = "WITH " + FENCE_CTE + """,
levels AS (SELECT * FROM (VALUES (1, 'Budget'), (2, 'Affordable'), (3, 'Mid-Range'), (4, 'Premium'),
                                 (5, 'Exotic')) t(ord, tier))
SELECT l.ord, l.tier, CAST(count(f.tier) AS BIGINT) AS n_rows,
       median(f.price) AS median_price, median(f.miles) AS median_miles
FROM levels l LEFT JOIN fence f ON f.tier = l.tier
GROUP BY l.ord, l.tier ORDER BY l.ord"""
EXOTIC_REPORT_SQL = "WITH " + FENCE_CTE + """
SELECT CAST(row_number() OVER (ORDER BY price DESC, ingest_seq) AS INTEGER) AS rank,
       ingest_seq, year, make, body_type, price, miles,
       CAST((SELECT count(*) FROM fence WHERE tier = 'Exotic') AS BIGINT) AS exotic_count
FROM fence WHERE tier = 'Exotic'
ORDER BY price DESC, ingest_seq LIMIT 10"""
BODY_SIMPLIFICATION_SQL = f"""
SELECT body_type, {BODY_SIMPLE_SQL.format(c='body_type')} AS body_simple, CAST(count(*) AS BIGINT) AS n
FROM listings GROUP BY body_type"""
STAGE_SHAPES_SQL = "WITH " + MODEL_CTE + """
SELECT * FROM (VALUES
  (1, 'landed', (SELECT CAST(count(*) AS BIGINT) FROM listings), 28),
  (2, 'deduplicated', (SELECT CAST(count(*) AS BIGINT) FROM dedup), 28),
  (3, 'fenced', (SELECT CAST(count(*) AS BIGINT) FROM fence), 13),
  (4, 'modelled', (SELECT CAST(count(*) AS BIGINT) FROM model), 12)) t(ord, stage, n_rows, n_columns)"""
