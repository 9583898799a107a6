"""Lenient typing of raw trip text.

Every trip field arrives as text. Numbers are read as decimal text with
surrounding blanks ignored; anything else (``n/a``, empty, ``NaN``) becomes
null instead of failing the job, whether or not ANSI mode is on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unix seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z: the span a date can hold.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799

SECONDS_PER_DAY = 86400

DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_number(text: Column | str) -> Column:
    """Decimal text as a double; text that is not a decimal number gives null."""
    plain = F.trim(_col(text))
    value = F.when(plain.rlike(DECIMAL_TEXT), plain.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def epoch_seconds(text: Column | str) -> Column:
    """Unix seconds from decimal text, the fraction dropped; null when not a number or out of range."""
    plain = F.trim(_col(text))
    whole = F.regexp_extract(plain, r"^([+-]?[0-9]+)(\.[0-9]*)?\z", 1)
    secs = F.when(whole != "", whole.try_cast("decimal(38,0)")).otherwise(plain.try_cast("decimal(38,10)")).try_cast("long")
    return F.when(secs.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), secs)


def utc_date(seconds: Column | str) -> Column:
    """Calendar day in UTC of an instant given in Unix seconds (independent of the session time zone)."""
    days = F.floor(_col(seconds) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def local_date(seconds: Column | str, tz: str) -> Column:
    """Calendar day in time zone ``tz`` of an instant given in Unix seconds."""
    utc_wall_clock = F.timestamp_add("SECOND", _col(seconds), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall_clock))
