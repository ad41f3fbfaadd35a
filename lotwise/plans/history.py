"""A first run on top of an older listings file that has other columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.operators.audit import EXPORT_TYPED_SCAN_SQL, export_typed_scan
from lotwise.operators.merge import merge_append, read_stored
from lotwise.plans.ingest import LISTING_INGEST_SQL
from lotwise.schema import FEED_COLUMNS, SIGHTING_COLUMNS
from lotwise.session import run_folder
from lotwise.sources import pages
from lotwise.sources.tables import read_table
from lotwise.streaming.ingest import sighting_rows

COLUMNS = ("origin", "line_no", "page_id", "position", *FEED_COLUMNS, *SIGHTING_COLUMNS, "affordability_tier")


def merge_history(history: DataFrame, replies: DataFrame, table: str) -> DataFrame:
    """Take over an older listings file, then add the listings of search replies that it lacks.

    The stored table at ``table`` has the columns of both and is created if there is none. Rows
    that it already holds never change, so merging the same input again adds nothing.
    """
    old = export_typed_scan(history).withColumns({
        "origin": F.lit("history"), "page_id": F.lit(None).cast("long"), "position": F.lit(None).cast("int")})
    new = sighting_rows(pages.page_listings(replies)).withColumns({
        "origin": F.lit("fetched"), "line_no": F.lit(None).cast("long"), "affordability_tier": F.lit(None).cast("string")})
    merge_append(old.select(*COLUMNS), table, ["line_no"])
    merge_append(new.select(*COLUMNS), table, ["page_id", "position"])
    return read_stored(history.sparkSession, table).select(*COLUMNS)


def resume_after(history: DataFrame) -> DataFrame:
    """``resume_from``: the day after the last sighting of an older listings file."""
    return export_typed_scan(history).agg(F.date_add(F.max(F.to_date("last_seen_date")), 1).alias("resume_from"))


def older_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table after a first run over the older file and all search replies."""
    run, history = run_folder(spark, "older_history"), read_table(spark, data_dir, "listing_export")
    resume_after(history).write.parquet(f"{run}/resume")
    return merge_history(history, read_table(spark, data_dir, "listing_pages"), f"{run}/listings")


_SHARED = ", ".join((*FEED_COLUMNS, *SIGHTING_COLUMNS))
OLDER_HISTORY_MERGE_SQL = f"""
WITH h AS ({EXPORT_TYPED_SCAN_SQL}), f AS ({LISTING_INGEST_SQL}),
both_sources AS (
  SELECT 'history' AS origin, line_no, CAST(NULL AS BIGINT) AS page_id, CAST(NULL AS INTEGER) AS position, {_SHARED},
         affordability_tier FROM h
  UNION ALL SELECT 'fetched', NULL, page_id, position, {_SHARED}, NULL FROM f)
SELECT * FROM both_sources QUALIFY row_number() OVER (
  PARTITION BY vin, last_seen_at ORDER BY origin DESC, line_no, page_id, position) = 1"""
