"""Audit jobs over the stored listings file and the landed listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwise.operators import audit
from lotwise.sources.tables import read_table


def _export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_export")


def listing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape, summaries, missingness, frequencies, extremes and price buckets in one long report."""
    return audit.audit_report(_export(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, max, median and mean of price, miles, days on market and year."""
    return audit.numeric_summary(_export(spark, data_dir))


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-field count and percent per column that has any."""
    return audit.missing_report(_export(spark, data_dir))


def audit_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequencies of body type, affordability tier and seller type as written."""
    return audit.value_counts(_export(spark, data_dir))


def top_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most common makes as written."""
    return audit.top_categories(_export(spark, data_dir), "make", 10)


def top_priced(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten dearest listings of the file."""
    return audit.top_priced(_export(spark, data_dir))


def classic_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles built in 1985 or earlier: count and the ten dearest."""
    return audit.classic_vehicles(_export(spark, data_dir))


def cheap_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings under 3,000 dollars: count and the first eight in file order."""
    return audit.cheap_listings(_export(spark, data_dir))


def price_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts over six fixed price buckets."""
    return audit.price_buckets(_export(spark, data_dir))


def export_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored file's text under a fixed typed schema."""
    return audit.export_typed_scan(_export(spark, data_dir))


def column_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count of every landed listings column."""
    return audit.null_counts(read_table(spark, data_dir, "listings"))


# Null counts of every listings column in table order, as a check of ``column_null_counts``.
COLUMN_NULL_COUNTS_SQL = """
WITH u AS (
  UNPIVOT (SELECT sum(CASE WHEN COLUMNS(*) IS NULL THEN 1 ELSE 0 END) FROM listings)
  ON COLUMNS(*) INTO NAME column_name VALUE null_count)
SELECT CAST(c.ordinal_position AS INTEGER) AS position, u.column_name, CAST(u.null_count AS BIGINT) AS null_count
FROM u JOIN information_schema.columns c ON c.table_name = 'listings' AND c.column_name = u.column_name"""
