"""Per-tier statistics and trends of the modelling set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.operators import fence, segments, trends
from lotwise.plans.modelling import fenced_rows, modelling_set
from lotwise.sources.tables import read_table


def _modelled(spark: SparkSession, data_dir: str, keep: tuple = ()) -> DataFrame:
    return modelling_set(read_table(spark, data_dir, "listings"), keep)


def eligible_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete-row counts of the four modelled tiers and whether each can be trained."""
    return segments.eligible_segments(_modelled(spark, data_dir))


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typical vehicle of each modelled tier."""
    return segments.segment_profile(_modelled(spark, data_dir, keep=("body_type",)))


def daily_tier_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily price count, mean, minimum and maximum per tier."""
    fenced = fenced_rows(read_table(spark, data_dir, "listings"))
    return segments.daily_price_series(fence.model_ready(fenced), fence.first_sale_date(fenced))


def rare_make_pooling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tier, which makes keep their own level and which pool into 'other'."""
    return segments.rare_make_pooling(segments.complete_rows(_modelled(spark, data_dir)))


def feature_grid(modelled: DataFrame, horizon: int = 90) -> DataFrame:
    """The forward grid of each eligible tier, from rows that keep ``body_type`` and ``last_seen_date``."""
    ok = segments.eligible_segments(modelled).filter("eligible").select("tier")
    profiles = segments.segment_profile(modelled).join(F.broadcast(ok), "tier", "left_semi")
    last_day = modelled.select(F.max("days_since_start")).scalar()
    start = modelled.select(F.min("last_seen_date")).scalar()
    return segments.forecast_grid(profiles, last_day, start, horizon)


def forecast_feature_grid(spark: SparkSession, data_dir: str, horizon: int = 90) -> DataFrame:
    """The 90-day forward feature grid of each eligible tier's typical vehicle."""
    return feature_grid(_modelled(spark, data_dir, keep=("body_type", "last_seen_date")), horizon)


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sold prices of the modelling set over 60 equal-width bins."""
    return trends.histogram(_modelled(spark, data_dir).select("price"), "price", 60)


def log_price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural log of sold prices over 60 equal-width bins."""
    return trends.histogram(_modelled(spark, data_dir).select(F.ln("price").alias("v")), "v", 60)


def price_mileage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tier, the least-squares line of price on mileage."""
    return trends.linear_trend(_modelled(spark, data_dir), "miles", "price")


def price_dom_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tier, the least-squares line of price on capped days on market."""
    return trends.linear_trend(_modelled(spark, data_dir), "dom_active", "price")


def price_date_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tier, a local quadratic smooth of price over sale date at 80 points."""
    return trends.loess(_modelled(spark, data_dir), "days_since_start", "price")


def tier_price_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tier, quartiles, whiskers and outlier count of price."""
    return trends.box_stats(_modelled(spark, data_dir), "price")


def approx_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tier, sketch quartiles of price with an exact count."""
    return trends.approx_quartiles(_modelled(spark, data_dir), "price")


# DuckDB text of the same statistics.
_COMPLETE = ("price IS NOT NULL AND year IS NOT NULL AND make IS NOT NULL AND body_simple IS NOT NULL AND "
             "miles IS NOT NULL AND dom_active IS NOT NULL AND dos_active IS NOT NULL AND "
             "days_since_start IS NOT NULL AND sold_month IS NOT NULL AND sold_week IS NOT NULL")
ELIGIBLE_SEGMENTS_SQL = "WITH " + fence.MODEL_CTE + f""",
levels AS (SELECT * FROM (VALUES (1, 'Budget'), (2, 'Affordable'), (3, 'Mid-Range'), (4, 'Premium')) t(ord, tier)),
c AS (SELECT tier, count(*) AS n FROM model WHERE {_COMPLETE} GROUP BY tier)
SELECT l.ord, l.tier, CAST(coalesce(c.n, 0) AS BIGINT) AS n_complete, coalesce(c.n, 0) >= 100 AS eligible
FROM levels l LEFT JOIN c ON c.tier = l.tier"""
RARE_MAKE_POOLING_SQL = "WITH " + fence.MODEL_CTE + f""",
c AS (SELECT tier, make, count(*) AS n FROM model WHERE {_COMPLETE} GROUP BY tier, make),
t AS (SELECT tier, sum(n) AS total FROM c GROUP BY tier)
SELECT c.tier, c.make, CAST(c.n AS BIGINT) AS n, c.n / t.total AS share,
       CASE WHEN c.n / t.total >= 0.02 THEN c.make ELSE 'other' END AS pooled_make
FROM c JOIN t USING (tier)"""
DAILY_TIER_PRICE_SERIES_SQL = "WITH " + fence.MODEL_CTE + """
SELECT tier, days_since_start,
       CAST((SELECT min(last_seen_date) FROM fence WHERE tier <> 'Exotic') + days_since_start AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS n_rows, avg(price) AS mean_price, min(price) AS min_price, max(price) AS max_price
FROM model WHERE days_since_start IS NOT NULL GROUP BY tier, days_since_start"""
_MODE = """(SELECT {c} FROM (SELECT {c}, count(*) AS k, min(ingest_seq) AS f FROM model m2
            WHERE m2.tier = m.tier AND {c} IS NOT NULL GROUP BY {c}) ORDER BY k DESC, f LIMIT 1)"""
_PROFILE_CTE = fence.MODEL_CTE.replace("body_type AS fenced_body_type", "body_type")
_PROFILE_SELECT = f"""
SELECT tier, CAST(count(*) AS BIGINT) AS n_rows, median(miles) AS median_miles, median(dom_active) AS median_dom_active,
       median(dos_active) AS median_dos_active, CAST(median(year) AS DOUBLE) AS median_year,
       {_MODE.format(c='make')} AS modal_make, {_MODE.format(c='body_type')} AS modal_body_type,
       {fence.BODY_SIMPLE_SQL.format(c=_MODE.format(c='body_type'))} AS body_simple
FROM model m"""
SEGMENT_PROFILE_SQL = "WITH " + _PROFILE_CTE + _PROFILE_SELECT + " GROUP BY tier"
# Each eligible tier's profile aged one day and 40 miles per step over a 90-day horizon.
FORECAST_FEATURE_GRID_SQL = "WITH " + _PROFILE_CTE + f""",
ok AS (SELECT tier FROM model WHERE {_COMPLETE} GROUP BY tier HAVING count(*) >= 100),
prof AS ({_PROFILE_SELECT} WHERE tier IN (SELECT tier FROM ok) GROUP BY tier),
lim AS (SELECT max(days_since_start) AS last_day,
               (SELECT min(last_seen_date) FROM fence WHERE tier <> 'Exotic') AS start FROM model),
g AS (SELECT prof.*, r.h, CAST(lim.last_day + r.h AS INTEGER) AS dss,
             CAST(lim.start + CAST(lim.last_day + r.h AS INTEGER) AS DATE) AS d
      FROM prof CROSS JOIN lim CROSS JOIN range(1, 91) r(h))
SELECT dss AS days_since_start, d AS date, median_miles + 40 * h AS miles, median_dom_active + h AS dom_active,
       median_dos_active AS dos_active, median_year AS year, modal_make AS make, body_simple,
       CAST(month(d) AS INTEGER) AS sold_month, CAST(floor((dayofyear(d) - 1) / 7) + 1 AS INTEGER) AS sold_week, tier
FROM g"""
_HIST = """WITH {cte}, v AS (SELECT {expr} AS v FROM model),
b AS (SELECT min(v) AS lo, max(v) AS hi FROM v),
c AS (SELECT CASE WHEN b.hi = b.lo THEN 1 ELSE least(CAST(floor((v.v - b.lo) / ((b.hi - b.lo) / 60.0)) AS INTEGER) + 1, 60) END AS bin,
             count(*) AS n FROM v, b WHERE v.v IS NOT NULL GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, b.lo + (g.bin - 1) * ((b.hi - b.lo) / 60.0) AS lower,
       b.lo + g.bin * ((b.hi - b.lo) / 60.0) AS upper, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM range(1, 61) g(bin) CROSS JOIN b LEFT JOIN c ON c.bin = g.bin"""
PRICE_HISTOGRAM_SQL = _HIST.format(cte=fence.MODEL_CTE, expr="price")
LOG_PRICE_HISTOGRAM_SQL = _HIST.format(cte=fence.MODEL_CTE, expr="ln(price)")
_TREND = "WITH " + fence.MODEL_CTE + """
SELECT tier, CAST(count(*) AS BIGINT) AS n,
       CASE WHEN count(*) >= 2 AND min({x}) < max({x}) THEN regr_slope(price, {x}) END AS slope,
       CASE WHEN count(*) >= 2 AND min({x}) < max({x}) THEN regr_intercept(price, {x}) END AS intercept
FROM model WHERE price IS NOT NULL AND {x} IS NOT NULL GROUP BY tier"""
PRICE_MILEAGE_TREND_SQL = _TREND.format(x="miles")
PRICE_DOM_TREND_SQL = _TREND.format(x="dom_active")
TIER_PRICE_BOXPLOT_SQL = "WITH " + fence.MODEL_CTE + """,
q AS (SELECT tier, count(*) AS n, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
             quantile_cont(price, 0.75) AS q3 FROM model GROUP BY tier),
w AS (SELECT q.*, q3 - q1 AS iqr,
             (SELECT min(price) FROM model m WHERE m.tier = q.tier AND price >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
             (SELECT max(price) FROM model m WHERE m.tier = q.tier AND price <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
      FROM q)
SELECT tier, CAST(n AS BIGINT) AS n, q1, median, q3, iqr, lower_whisker, upper_whisker,
       CAST((SELECT count(*) FROM model m WHERE m.tier = w.tier AND (price < lower_whisker OR price > upper_whisker))
            AS BIGINT) AS n_outliers
FROM w"""
