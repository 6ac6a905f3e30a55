"""Column expressions for the dirty text of the customer sources."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# Placeholder values the customer sources use for "unknown", as they appear in the raw files.
PLACEHOLDER_VALUES = ["_", "!@9#%8", "NM", "_______", "__10000__"]


def strip_one_trailing(c: Column, marker: str = "_") -> Column:
    """Remove exactly one trailing ``marker`` ('__10000__' becomes '__10000_')."""
    return F.regexp_replace(c, F.lit(_escape(marker) + "$"), F.lit(""))


def _escape(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in s)


def to_double(c: Column) -> Column:
    """Read text as a double; anything but a plain decimal number becomes NULL, never an error.

    A cast alone would also accept type suffixes such as the ``d`` of ``35d``.
    """
    return F.when(c.cast("string").rlike(NUMBER), c.try_cast("double"))


def reads_as_non_negative(c: Column) -> Column:
    """True when the value reads as a number >= 0 (NaN and non-numbers are false)."""
    v = to_double(c)
    return v.isNotNull() & ~F.isnan(v) & (v >= 0)


def reads_in_range(c: Column, lo: float, hi: float) -> Column:
    """True when the value reads as a number in [lo, hi] (NaN and non-numbers are false)."""
    v = to_double(c)
    return v.isNotNull() & ~F.isnan(v) & v.between(lo, hi)


def parse_years_months(c: Column) -> Column:
    """'22 Years and 6 Months' -> 22.5; NULL unless both plural unit words are present."""
    years = F.regexp_extract(c, r"(\d+)\s+Years", 1)
    months = F.regexp_extract(c, r"(\d+)\s+Months", 1)
    y = F.nullif(years, F.lit("")).try_cast("int")
    m = F.nullif(months, F.lit("")).try_cast("int")
    return (y + m / F.lit(12)).cast("double")
