"""Helpers for the publisher's quarterly calendar and for UTC dates independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# The publisher's period codes: four quarters and the annual average.
QUARTERS = ("Q01", "Q02", "Q03", "Q04")
ANNUAL_AVERAGE = "Q05"

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE


def quarter_number(year: Column, offset: Column) -> Column:
    """Return quarters since year 0, an index that is contiguous across year boundaries. ``offset`` is 0 to 3."""
    return year.cast("bigint") * 4 + offset


def year_of(quarter: Column | str) -> Column:
    """Return the year of a quarter number."""
    return F.shiftright(quarter, 2).cast("int")


def period_of(quarter: Column | str) -> Column:
    """Return the period code of a quarter number."""
    return F.lit(list(QUARTERS))[F.pmod(quarter, 4).cast("int")]


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = F.unix_micros(instant)
    midnight_micros = micros - F.pmod(micros, F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date((midnight_micros / MICROS_PER_DAY).cast("int"))


def utc_midnight(day: date) -> Column:
    """Return the timestamp for the start of ``day`` in UTC."""
    return F.timestamp_micros(F.lit((day - date(1970, 1, 1)).days * MICROS_PER_DAY))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``, unaffected by daylight saving time."""
    return F.unix_micros(end) - F.unix_micros(start)
