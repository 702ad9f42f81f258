"""Envelope stamps: whole epoch seconds carried as text.

A stamp is valid when, blanks trimmed, it is an optional sign followed by digits
and fits in 64 bits. Anything else (empty, ``abc``, ``12.7``, overflow) is NULL,
never an error, so one bad row cannot fail a load.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"

# First and last second of years 1 to 9999, UTC.
_FIRST_SECOND = -62135596800
_LAST_SECOND = 253402300799


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(stamp) -> Column:
    """The stamp as a ``bigint``, or NULL when it is not a valid integer text."""
    c = _col(stamp)
    return F.when(c.rlike(_INTEGER_TEXT), c.try_cast("bigint"))


def epoch_text(stamp) -> Column:
    """The valid stamp rewritten as plain decimal text (``' +007'`` gives ``'7'``)."""
    return epoch_seconds(stamp).cast("string")


def within_calendar(epoch) -> Column:
    """True when an epoch second falls in years 1 to 9999, so it has a calendar day."""
    e = _col(epoch)
    return e.between(_FIRST_SECOND, _LAST_SECOND)


def utc_day(epoch) -> Column:
    """UTC calendar day of an epoch second; integer arithmetic, no time zone involved."""
    return F.date_from_unix_date(day_index(epoch).cast("int"))


def day_index(epoch) -> Column:
    """Days since 1970-01-01 (UTC) for any 64-bit epoch second, as ``bigint``."""
    e = _col(epoch)
    # Whole-number division drops the fraction toward zero; a day before 1970 has begun one earlier.
    whole = F.call_function("div", e, F.lit(86400))
    return whole - F.when((e < 0) & (F.pmod(e, F.lit(86400)) != 0), 1).otherwise(0)


def utc_hour_start(epoch) -> Column:
    """Start of the UTC hour holding an epoch second, as a timestamp."""
    e = _col(epoch)
    return F.timestamp_seconds(e - F.pmod(e, F.lit(3600)))
