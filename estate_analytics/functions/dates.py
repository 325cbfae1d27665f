"""Date rules: strict ISO parsing of delivered text, month labels, day counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
MONTH_FORMAT = "yyyy-MM"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text as a date; anything else (``N/A``, empty, ``dd/MM/yyyy``,
    an impossible day, null) is null. Never raises, with or without ANSI mode."""
    text = _col(c)
    return F.when(text.rlike(ISO_DATE_REGEX), F.try_to_date(text, "yyyy-MM-dd"))


def month_label(c: Column | str) -> Column:
    """Month of a date as ``yyyy-MM`` text, which sorts chronologically."""
    return F.date_format(_col(c), MONTH_FORMAT)


def days_between(end: Column | str, start: Column | str) -> Column:
    """Whole days from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.datediff(_col(end), _col(start))


def utc_midnight_seconds(c: Column | str) -> Column:
    """Seconds since the epoch at 00:00 UTC of a date, whatever the session's
    time zone (casting a date to a timestamp would use the session's zone)."""
    return F.unix_date(_col(c)).cast("long") * F.lit(86400)


def utc_midnight(c: Column | str) -> Column:
    """The instant 00:00 UTC of a date, as a timestamp."""
    return F.timestamp_seconds(utc_midnight_seconds(c))


def utc_date(c: str) -> Column:
    """The day of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(c)) / 86400).cast("int"))


def date_lit(value: dt.date | str) -> Column:
    """A date literal; accepts a ``date`` or ISO text."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)
