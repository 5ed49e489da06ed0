"""Date expressions for ordinal (YYYYDDD) ledger dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = "0123456789"


def ordinal_number(c: Column | str) -> Column:
    """The integer part of YYYYDDD text, or NULL when the text is not a decimal number.

    Nearly all values are plain: after trimming spaces, one or more ASCII digits,
    optionally followed by a dot and more digits ("2019001", "2019001.", "2019001.0").
    Their check uses character translation rather than a regular expression:
    the optimizer may copy this expression into filters pushed down to the
    scan, and copies of it stay cheap. Only what fails it is read with sign and
    exponent ("+2019001", "2.019001e6").
    """
    col = F.col(c) if isinstance(c, str) else c
    t = F.trim(col.cast("string"))
    # Digits and at most one dot; an empty integer part ("", ".", ".5") casts to NULL.
    plain = F.translate(t, DIGITS, "").isin("", ".")
    signed = F.when(F.translate(t, DIGITS + "+-.eE", "") == "", t).try_cast("double").try_cast("bigint")
    return F.when(plain, F.substring_index(t, ".", 1).try_cast("bigint")).otherwise(signed)


def date_from_ordinal(n: Column | str) -> Column:
    """Date of an ordinal number: seven digits, day of year 1 to 366, else NULL."""
    n = F.col(n) if isinstance(n, str) else n
    year = (n / 1000).cast("int")
    day = (n % 1000).cast("int")
    valid = n.between(1000000, 9999999) & day.between(1, 366)
    return F.when(valid, F.date_add(F.make_date(year, F.lit(1), F.lit(1)), day - 1))


def ordinal_date(c: Column | str) -> Column:
    """Parse YYYYDDD text into a date.

    The text is trimmed and read as a number; any fraction is dropped. The
    integer part must have exactly seven digits and a day of year from 1 to
    366, otherwise the result is NULL. Day 366 of a common year rolls over to
    January 1 of the next year, as plain date arithmetic does. For whole
    columns prefer `parse_ordinal_dates`, which parses each value once.
    """
    return date_from_ordinal(ordinal_number(c))


def iso_date_text(c: Column | str) -> Column:
    """A date as yyyy-MM-dd text; NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_format(col, "yyyy-MM-dd")


def month_start(c: Column | str) -> Column:
    """First day of the calendar month of a date."""
    col = F.col(c) if isinstance(c, str) else c
    return F.trunc(col, "month")
