"""First-arrival deduplication by a business key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: list[str], order: str | list[str] = "ingest_seq") -> DataFrame:
    """The whole row with the lowest ``order`` per key; null keys compare equal.

    The winner is found with a hash aggregate of ``min(order)``, whose partial
    (map-side) step collapses a hot key before the shuffle, and the rows are
    then kept by a semi-join on the unique ``order`` column. A window over the
    key would send every row of a hot key to one task instead. ``order`` may be
    several columns that together are unique; they are compared left to right.
    The winners are as many as the keys, so they are never broadcast.
    """
    order = [order] if isinstance(order, str) else list(order)
    first = F.min(F.struct(*order)) if len(order) > 1 else F.min(order[0])
    winners = df.groupBy(*keys).agg(first.alias("_winner"))
    if len(order) > 1:
        winners = winners.select(*[F.col(f"_winner.{c}").alias(c) for c in order])
    else:
        winners = winners.select(F.col("_winner").alias(order[0]))
    return df.join(winners.hint("merge"), on=order, how="left_semi")


def sighting_dedup(listings: DataFrame) -> DataFrame:
    """One row per (vin, last_seen_at): the first landed row, unchanged."""
    return keep_first(listings, ["vin", "last_seen_at"]).select(*listings.columns)


SIGHTING_DEDUP_SQL = """
SELECT * FROM listings
QUALIFY row_number() OVER (PARTITION BY vin, last_seen_at ORDER BY ingest_seq) = 1
"""
