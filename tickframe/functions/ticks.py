"""Parsing and bucketing expressions for raw tick text.

All parsers are total: text that does not follow the expected format gives null
instead of raising, whatever the session's ANSI setting.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with optional sign, point and exponent, surrounded by
# optional white space. Group 1 is the number without the white space.
_DECIMAL = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"
_NAN = r"^\s*NaN\s*$"
# Day-first calendar date: two-digit day, two-digit month, four-digit year.
_DAY_FIRST_DATE = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"
# Time of day HH:mm:ss with an optional fraction of one to three digits.
_TIME_OF_DAY = r"^\s*((?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,3})?)\s*$"



def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_price(text) -> Column:
    """Raw price text as float32 when it is a plain decimal number, else null.

    One regular-expression pass: the number is cut out of any surrounding white
    space and parsed to the nearest float32 (beyond range: +/- infinity).
    """
    return F.regexp_extract(_col(text), _DECIMAL, 1).try_cast("float")


def cast_price(text) -> Column:
    """Raw price text as float32.

    A decimal number becomes the nearest float32 (out of range: +/- infinity), the
    text ``NaN`` becomes NaN, anything else (empty, letters, null) becomes null.
    """
    t = _col(text)
    return F.coalesce(
        finite_price(t), F.when(t.rlike(_NAN), F.lit(float("nan")).cast("float"))
    )


def is_finite(x) -> Column:
    """True for a number that is neither null, NaN nor infinite (NaN sorts above infinity)."""
    return F.coalesce(F.abs(_col(x)) < F.lit(float("inf")), F.lit(False))


def parse_trading_date(text) -> Column:
    """Day-first ``dd-MM-yyyy`` text as a date; null unless it names a real day.

    The strict shape is checked first; the reordered ISO text then goes through
    Spark's own date cast, which rejects impossible days such as 31-02.
    """
    t = _col(text)
    iso = F.concat(F.substring(t, 7, 4), F.lit("-"), F.substring(t, 4, 2), F.lit("-"), F.substring(t, 1, 2))
    return F.when(t.rlike(_DAY_FIRST_DATE), iso.try_cast("date"))


def time_of_day(text) -> Column:
    """The ``HH:mm:ss[.f{1,3}]`` core of a time-of-day text, or '' when it is not valid."""
    return F.regexp_extract(_col(text), _TIME_OF_DAY, 1)


def valid_time_of_day(text) -> Column:
    """True when the trimmed text is ``HH:mm:ss`` with an optional 1-3 digit fraction."""
    return F.coalesce(time_of_day(text) != F.lit(""), F.lit(False))


def event_time(trading_date, trading_time) -> Column:
    """Date plus time-of-day text as a ``timestamp_ntz`` at millisecond precision.

    Null when the time is not a valid time of day; a blank time never means
    midnight, and a missing date never means today.
    """
    core = time_of_day(trading_time)
    stamp = F.concat(_col(trading_date).cast("string"), F.lit(" "), core)
    return F.when(core != F.lit(""), stamp.try_cast("timestamp_ntz"))


def epoch_micros(ts) -> Column:
    """Microseconds since 1970-01-01 00:00 of a ``timestamp_ntz``, read as UTC wall-clock.

    Built from the calendar day and the time-of-day fields, which for a
    ``timestamp_ntz`` never involve the session time zone.
    """
    t = _col(ts)
    days = F.unix_date(F.to_date(t)).cast("bigint")
    minutes = days * 1440 + F.hour(t) * 60 + F.minute(t)
    seconds = F.date_part(F.lit("SECOND"), t)
    return minutes * 60_000_000 + (seconds * 1_000_000).cast("bigint")


def ntz_literal(value: datetime.datetime) -> Column:
    """A wall-clock ``timestamp_ntz`` literal, independent of any time zone setting."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def time_bucket_start(ts, width_seconds: int = 300) -> Column:
    """Epoch second at which the ``width_seconds`` bucket holding ``ts`` starts.

    Floors (also before 1970) and stays 64-bit; a tick exactly on an edge opens
    the new bucket.
    """
    width_us = F.lit(int(width_seconds) * 1_000_000).cast("bigint")
    us = epoch_micros(ts)
    return ((us - F.pmod(us, width_us)) / F.lit(1_000_000)).cast("bigint")
