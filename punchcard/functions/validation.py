"""Checks and conversions for raw feed text.

A feed delivers every value as text.  A field is first trimmed of leading and
trailing ASCII space, tab, CR and LF.  Then:

* a customer id must be present and non-empty;
* a day must be exactly ``YYYY-MM-DD`` in ASCII digits and name a real
  calendar day (``2024-02-30`` fails);
* a product id must be one or more ASCII digits whose value fits in bigint.

Everything stays a JVM expression (regular expressions and ``try_`` casts), so
validation runs inside whole-stage code generation at scan speed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from both ends of every feed field: space, tab, CR, LF.
EDGE_CHARACTERS = " \t\r\n"

ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DIGITS_PATTERN = r"^[0-9]+$"


def trim_edges(text: Column) -> Column:
    """Text without leading and trailing space, tab, CR and LF."""
    return F.btrim(text, F.lit(EDGE_CHARACTERS))


def valid_customer_id(trimmed: Column) -> Column:
    """True when a trimmed customer id is present and non-empty."""
    return F.coalesce(trimmed.isNotNull() & (F.length(trimmed) > 0), F.lit(False))


def parse_day(trimmed: Column) -> Column:
    """The date written as ``YYYY-MM-DD`` in ASCII digits, or NULL for anything else."""
    return F.when(trimmed.rlike(ISO_DAY_PATTERN), F.try_to_date(trimmed, "yyyy-MM-dd"))


def parse_bigint(trimmed: Column) -> Column:
    """The value of a string of ASCII digits when it fits in bigint, else NULL."""
    return F.when(trimmed.rlike(DIGITS_PATTERN), trimmed.try_cast("bigint"))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
