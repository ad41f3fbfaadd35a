"""The daily update, from new search replies to the cleaned listings table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.operators import enrich
from lotwise.operators.audit import null_counts
from lotwise.operators.merge import read_stored
from lotwise.plans import feed, linear
from lotwise.plans.imputation import clean_listings
from lotwise.plans.ingest import pages_source
from lotwise.session import run_folder, work_root
from lotwise.sources import decoder
from lotwise.sources.tables import read_table
from lotwise.streaming import ingest

#: A page holds fewer listings than 2 to this power.
POSITION_BITS = 20


def refresh_listings(spark: SparkSession, pages: str, replies: DataFrame, store: str, out: str,
                     file_pattern: str | None = None, today: dt.date | None = None) -> DataFrame:
    """Take in the replies that are new in folder ``pages`` and write the cleaned table of all stored listings.

    ``store`` keeps what lasts from day to day: ``listings`` as they came, ``page_outcomes`` and the
    stream's ``progress``. The first run creates it. ``out`` is a new folder for this day's results:

    * ``fetch_plan``: the days that were still to be fetched before this run;
    * ``failed_pages``: all replies so far that could not be used, and whether their request is still due;
    * ``listings``: gaps filled from decoded VINs and similar listings, raw price and miles beside them;
    * ``null_counts`` of that table, ``vins_to_decode`` that still lack a make, year or body type, and
      ``failed_replies`` of the decoder.

    Filled values are never stored as known, so a rerun with the same input gives the same table.
    """
    work_root(spark)
    table = f"{store}/listings"
    resume = feed.resume_point(spark, read_stored(spark, table), today)
    feed.fetch_windows(resume, today).write.parquet(f"{out}/fetch_plan")

    stored = ingest.run_ingest(spark, pages, table, f"{store}/progress", f"{store}/page_outcomes", file_pattern)
    ingest.failed_so_far(spark, f"{store}/page_outcomes").write.parquet(f"{out}/failed_pages")
    arrival = F.shiftleft("page_id", POSITION_BITS) + F.col("position")
    enriched = enrich.enrich_fill(stored.withColumn("ingest_seq", arrival), decoder.vin_dimension(replies)).checkpoint()
    clean_listings(enriched).write.parquet(f"{out}/listings")

    clean = spark.read.parquet(f"{out}/listings")
    null_counts(clean).write.parquet(f"{out}/null_counts")
    enrich.vins_to_decode(clean).write.parquet(f"{out}/vins_to_decode")
    decoder.failed_replies(replies).write.parquet(f"{out}/failed_replies")
    return clean


def update_forecast(spark: SparkSession, pages: str, replies: DataFrame, store: str, out: str, models: str,
                    file_pattern: str | None = None, today: dt.date | None = None) -> DataFrame:
    """The whole daily job: ``refresh_listings``, then new price models and their forecast for 90 days.

    ``models`` is a new folder. It receives the tier models with their holdout ``metrics``, the
    ``forecast`` and the tiers ``skipped`` for too few rows. Filled values count like known ones.
    """
    clean = refresh_listings(spark, pages, replies, store, out, file_pattern, today)
    linear.train_linear_models(clean, models)
    return spark.read.parquet(f"{models}/forecast")


def daily_forecast_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast after a first run over every stored search and decoder reply."""
    run = run_folder(spark, "daily_forecast")
    return update_forecast(spark, pages_source(data_dir), read_table(spark, data_dir, "vin_replies"), f"{run}/store",
                           f"{run}/out", f"{run}/models")


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned listings after a first run over every stored search and decoder reply."""
    run = run_folder(spark, "daily_refresh")
    clean = refresh_listings(spark, pages_source(data_dir), read_table(spark, data_dir, "vin_replies"), f"{run}/store",
                             f"{run}/out")
    return clean.select("page_id", "position", "vin", "last_seen_at", "year", "make", "body_type", "miles", "price",
                        "filled_columns", "miles_imputed", "price_imputed", "affordability_tier")
