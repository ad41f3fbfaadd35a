"""Report text: dollars with banker's rounding, percent and R-squared with fixed decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dollars_text(c: Column) -> Column:
    """Whole dollars, halves to even, with comma separators: 2342.16 gives '$2,342'."""
    return F.when(c.isNotNull(), F.concat(F.lit("$"), F.format_number(F.bround(c, 0), 0)))


def percent_text(c: Column, places: int = 2) -> Column:
    """Fixed decimals and a percent sign: 20.3712 gives '20.37%'."""
    return F.when(c.isNotNull(), F.concat(F.format_string(f"%.{places}f", c), F.lit("%")))


def fixed_text(c: Column, places: int = 4, missing: str = "NA") -> Column:
    """Fixed decimals, or the missing marker for null."""
    return F.when(c.isNotNull(), F.format_string(f"%.{places}f", c)).otherwise(F.lit(missing))


def round_to(c: Column, step: float) -> Column:
    """Round to the nearest multiple of step, halves to even."""
    return F.bround(c / step, 0) * step
