"""Sighting times and calendar features, computed in UTC.

Dates come from epoch arithmetic, so the results do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def epoch_to_timestamp(c: Column | str) -> Column:
    """Unix seconds as a timestamp."""
    return F.timestamp_seconds(F.col(c) if isinstance(c, str) else c)


def epoch_to_date(c: Column | str) -> Column:
    """The UTC calendar date of unix seconds."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(F.floor(c / SECONDS_PER_DAY).cast("int"))


def days_on_market(last: Column | str, first: Column | str) -> Column:
    """Fractional days between the first and last sighting; may be negative."""
    last = F.col(last) if isinstance(last, str) else last
    first = F.col(first) if isinstance(first, str) else first
    return (last - first).cast("double") / F.lit(float(SECONDS_PER_DAY))


def week_block(date: Column) -> Column:
    """Week number as 7-day blocks from 1 January (1..53), not the ISO week."""
    return (F.floor((F.dayofyear(date) - 1) / 7) + 1).cast("int")


def weekday_label(date: Column) -> Column:
    """English three-letter weekday, Sun..Sat."""
    return F.date_format(date, "E")


def calendar_columns(epoch: Column | str) -> dict[str, Column]:
    """sold_month, sold_week, sold_dow and sold_quarter of an epoch-seconds column."""
    d = epoch_to_date(epoch)
    return {
        "sold_month": F.month(d).cast("int"),
        "sold_week": week_block(d),
        "sold_dow": weekday_label(d),
        "sold_quarter": F.quarter(d).cast("int"),
    }


def sighting_columns(last: str = "last_seen_at", first: str = "first_seen_at") -> dict[str, Column]:
    """The derived columns the ingest stores beside each sighting."""
    cols = {
        "last_seen_date": epoch_to_timestamp(last),
        "first_seen_date": epoch_to_timestamp(first),
        "days_on_market": days_on_market(last, first),
    }
    cal = calendar_columns(last)
    cols.update({k: cal[k] for k in ("sold_month", "sold_week", "sold_dow", "sold_quarter")})
    return cols
