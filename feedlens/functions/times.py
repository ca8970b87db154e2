"""Timestamp parsing and bucketing, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROSECONDS_PER_SECOND = 1_000_000

# The weekday is redundant with the date, so any three letters are accepted.
_WEEKDAY = "[A-Za-z]{3}"
_MONTH = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
_YEAR = "(?!0000)[0-9]{4}"
_TIME_OF_DAY = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_OFFSET = "[+-](?:(?:0[0-9]|1[0-7])[0-5][0-9]|1800)"


def parse_feed_time(text: Column | str) -> Column:
    """The instant of a feed time like ``Sat Apr 25 15:30:00 +0530 2020``; null unless real and in that form."""
    pattern = rf"\A{_WEEKDAY} ({_MONTH} [0-9][0-9] {_TIME_OF_DAY} {_OFFSET} {_YEAR})\z"
    return F.try_to_timestamp(
        F.get(F.regexp_extract_all(text, F.lit(pattern)), 0),
        F.lit("MMM dd HH:mm:ss Z yyyy"),
    )


def parse_form_time(text: Column | str) -> Column:
    """The instant of a UTC search bound like ``2020-04-25 10:00:00``; null unless real and in that form."""
    pattern = rf"\A{_YEAR}-[0-9][0-9]-[0-9][0-9] {_TIME_OF_DAY}\z"
    return F.when(
        F.rlike(text, F.lit(pattern)), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )


def floor_divide(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity, without converting to double."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def period_number(time: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and ``time``."""
    return floor_divide(F.unix_seconds(time), period_seconds)


def period_start(time: Column | str, period_seconds: int) -> Column:
    """Truncate ``time`` to the start of its period, such as the start of the hour."""
    return F.timestamp_seconds(period_number(time, period_seconds) * period_seconds)


def utc_day(time: Column | str) -> Column:
    """Return the calendar date of ``time`` in UTC."""
    return F.date_from_unix_date(period_number(time, DAY).cast("int"))


def format_utc(time: Column | str) -> Column:
    """``time`` in UTC as text like ``2020-04-25 10:00:00.25``."""
    since_epoch = F.unix_micros(time) * F.expr("INTERVAL '0.000001' SECOND")
    return (F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch).cast("string")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from ``start`` to ``end``, rounded toward negative infinity."""
    return floor_divide(
        F.unix_micros(end) - F.unix_micros(start), MICROSECONDS_PER_SECOND
    )
