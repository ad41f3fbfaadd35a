"""The modelling set, deduplicated and fenced once for all the steps of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lotwise.operators import dedup, fence
from lotwise.session import run_folder


def fenced_rows(listings: DataFrame) -> DataFrame:
    """Deduplicated, quality-fenced listings, written to the shared work folder and read back.

    The jobs take counts, dates and ratios from these rows before they use them; each of
    those would otherwise repeat the deduplication.
    """
    path = run_folder(listings.sparkSession, "fenced_listings")
    fence.quality_fence(dedup.sighting_dedup(listings)).write.parquet(path)
    return listings.sparkSession.read.parquet(path)


def modelling_set(listings: DataFrame, keep: tuple = ()) -> DataFrame:
    """Rows of the modelled tiers with their predictors; ``keep`` names extra columns."""
    return fence.model_ready(fenced_rows(listings), keep=keep)
