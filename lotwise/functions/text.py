"""Text cleaning: missing tokens, trimming and lenient number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace trimmed from text fields: space, tab, carriage return, line feed.
WHITESPACE = " \t\r\n"

# Text that the stored listings file uses for a missing field.
MISSING_TOKENS = ("", "NA", "None", "nan")

_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INTEGER = r"^[+-]?[0-9]+$"
_DIGITS = r"^[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Trim spaces, tabs, CR and LF from both ends (plain ``trim`` keeps tabs)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def is_missing(c: Column | str, tokens=MISSING_TOKENS) -> Column:
    """True for null or for a field that is exactly one of the missing tokens."""
    c = _col(c)
    return c.isNull() | c.isin(*tokens)


def tokens_to_null(c: Column | str, tokens=MISSING_TOKENS) -> Column:
    """The field, or null when it is a missing token."""
    c = _col(c)
    return F.when(~is_missing(c, tokens), c)


def parse_decimal(c: Column | str) -> Column:
    """Trimmed text as a double when it is a plain decimal number, else null.

    Text such as 'NaN' or 'Infinity' is rejected rather than cast.
    """
    t = trim_ws(tokens_to_null(c))
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def parse_integer(c: Column | str, dtype: str = "bigint") -> Column:
    """Trimmed text as an integer when it is an optionally signed digit run."""
    t = trim_ws(tokens_to_null(c))
    return F.when(t.rlike(_INTEGER), t.try_cast(dtype))


def strict_year(c: Column | str) -> Column:
    """A model year that is digits only after trimming ('2015.0' and '-1' give null)."""
    t = trim_ws(tokens_to_null(c))
    return F.when(t.rlike(_DIGITS), t.try_cast("int"))


def parse_utc_timestamp(c: Column | str) -> Column:
    """ISO-8601 UTC text such as 2026-07-31T19:09:25Z as a timestamp, else null."""
    t = trim_ws(tokens_to_null(c))
    return F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"))


def normalize_make(c: Column | str) -> Column:
    """Make upper-cased and trimmed, so ' bmw\t' and 'BMW' agree."""
    return F.upper(trim_ws(c))
