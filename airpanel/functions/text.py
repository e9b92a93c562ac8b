"""Column expressions for the messy text of the health tables.

All of them are built from JVM-side functions, so they stay inside whole-stage code
generation and never ship rows to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# the word "county" in any letter case, with the white space around it
_COUNTY_WORD = r"(?iU)\s*county\s*"
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# a plain decimal number: optional sign, digits with an optional fraction, optional exponent
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_DIGITS = r"^[0-9]+$"


def strip_space(c: Column) -> Column:
    """Remove white space (any Unicode space) at both ends."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def title_case(c: Column) -> Column:
    """Upper-case a letter that starts the text or follows a non-letter; lower-case the rest.

    Spark's ``initcap`` only splits on spaces ("O'dell"); this follows letters instead
    ("O'Dell", "Bay-Ridge").
    """
    chars = F.split(c, "")
    titled = F.transform(
        chars,
        lambda ch, i: F.when(
            (i == 0) | ~F.coalesce(F.get(chars, i - 1).rlike(r"^\p{L}$"), F.lit(False)),
            F.upper(ch),
        ).otherwise(F.lower(ch)),
    )
    return F.when(c.isNull(), None).otherwise(F.array_join(titled, ""))


def normalize_county(c: Column) -> Column:
    """One spelling for a county name: drop the word 'county', trim, title case."""
    return title_case(strip_space(F.regexp_replace(c, _COUNTY_WORD, "")))


def period_bounds(c: Column) -> tuple[Column, Column]:
    """First and last year of a period text such as '2014\\u20132016', '2015 - 2016' or '2023'.

    Each run of non-digits becomes one '-', dashes at the ends are dropped; the first number
    is the start, the second (or the start again) the end, further numbers are ignored.
    """
    cleaned = F.regexp_replace(F.regexp_replace(c, r"[^0-9]+", "-"), r"^-+|-+$", "")
    parts = F.split(cleaned, "-")
    start = F.get(parts, 0).try_cast("int")
    end = F.coalesce(F.get(parts, 1).try_cast("int"), start)
    return start, end


def period_years(c: Column) -> Column:
    """Array of every year of the period; empty for a reversed period, null without digits."""
    start, end = period_bounds(c)
    return F.when(end >= start, F.sequence(start, end)).otherwise(F.array().cast("array<int>"))


def decimal_or_null(c: Column) -> Column:
    """Text read as a decimal number after trimming; anything else (commas, NaN, words) is null."""
    t = strip_space(c)
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def count_or_null(c: Column) -> Column:
    """Text read as a whole count when it is only digits after trimming, else null."""
    t = strip_space(c)
    return F.when(t.rlike(_DIGITS), t.try_cast("bigint"))


def nan_to_null(c: Column) -> Column:
    """NaN marks a missing value in the sources; Spark would let it poison avg/max."""
    return F.nanvl(c, F.lit(None).cast("double"))


def source_group(c: Column) -> Column:
    """Source group of a yearly file path: the text between 'daily_' and the last '_'."""
    return F.regexp_extract(c, r"daily_(.*)_", 1)


def source_year(c: Column) -> Column:
    """Year of a yearly file path: the four digits before '.csv' (null when absent)."""
    y = F.regexp_extract(c, r"([0-9]{4})\.csv", 1)
    return F.when(y != "", y.try_cast("int"))
