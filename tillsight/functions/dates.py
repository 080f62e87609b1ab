"""Business dates: integer ``yyyyMMdd`` keys, the fixed UTC-4 business zone,
request date texts and calendar periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The business day runs on a fixed UTC-4 clock, with no daylight saving.
BUSINESS_OFFSET_HOURS = -4

_MICROS_PER_HOUR = 3_600_000_000
_DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def id_to_date(name: str) -> Column:
    """``yyyyMMdd`` integer column to DATE; NULL when it is not a real calendar date.

    Written as one SQL expression: building it costs one call into the JVM.
    """
    return F.expr(
        f"CASE WHEN `{name}` BETWEEN 10000101 AND 99991231 "
        f"THEN try_to_date(CAST(`{name}` AS STRING), 'yyyyMMdd') END"
    )


def date_to_id(c) -> Column:
    """DATE column (by name, or a Column) to its ``yyyyMMdd`` integer key."""
    if isinstance(c, str):
        return F.expr(f"CAST(year(`{c}`) * 10000 + month(`{c}`) * 100 + dayofmonth(`{c}`) AS INT)")
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def py_date_id(d: dt.date) -> int:
    """The ``yyyyMMdd`` key of a Python date (for literal, pushed-down bounds)."""
    return d.year * 10000 + d.month * 100 + d.day


def local_time(instant, offset_hours: int = BUSINESS_OFFSET_HOURS) -> Column:
    """Wall-clock time (TIMESTAMP_NTZ) of an instant at a fixed UTC offset.

    Computed from epoch microseconds, so it depends neither on the session
    time zone nor on daylight-saving rules.
    """
    micros = F.unix_micros(_col(instant)) + F.lit(offset_hours * _MICROS_PER_HOUR)
    return F.timestamp_add("MICROSECOND", micros, F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))


def parse_date_text(c) -> Column:
    """A request date text as DATE, or NULL.

    Valid texts are year-month-day joined by ``-`` with nothing else around
    them; month and day may be unpadded, and the date must exist.
    """
    c = _col(c)
    return F.when(c.rlike(_DATE_TEXT), F.try_to_date(c, "yyyy-M-d"))


def week_start(d) -> Column:
    """Monday on or before the day."""
    return F.trunc(_col(d), "week")


def month_start(d) -> Column:
    return F.trunc(_col(d), "month")
