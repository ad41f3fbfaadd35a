"""Parquet tables of the marketplace feed, read by name from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("listings", "listing_pages", "vin_replies", "listing_export",
          "valuation_requests", "zip_points")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the feed; Catalyst prunes its columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))
