"""Epoch and calendar conversions. All dates are UTC calendar dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(epoch) -> Column:
    """Epoch number in seconds, milliseconds or microseconds, as microseconds.

    Above 1e15 the value is read as microseconds, above 1e12 as milliseconds,
    otherwise as seconds.
    """
    e = _col(epoch).cast("long")
    return (
        F.when(e > 1_000_000_000_000_000, e)
        .when(e > 1_000_000_000_000, e * 1000)
        .otherwise(e * 1_000_000)
    )


def epoch_to_timestamp(epoch) -> Column:
    return F.timestamp_micros(epoch_micros(epoch))


def epoch_to_date(epoch) -> Column:
    """UTC calendar date of an epoch, independent of the session time zone."""
    days = F.floor(epoch_micros(epoch) / F.lit(86_400_000_000))
    return F.date_from_unix_date(days.cast("int"))


def seconds_to_date(seconds) -> Column:
    s = _col(seconds).cast("long")
    return F.date_from_unix_date(F.floor(s / F.lit(86_400)).cast("int"))


def timestamp_to_date(ts) -> Column:
    """UTC date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def week_ending_sunday(d) -> Column:
    """Label of a Monday-to-Sunday week: its closing Sunday."""
    return F.next_day(F.date_sub(_col(d), 1), "Sun")


def week_starting_sunday(d) -> Column:
    """Label of a Sunday-to-Saturday week: its opening Sunday."""
    d = _col(d)
    return F.date_sub(d, F.dayofweek(d) - 1)


def month_end(d) -> Column:
    return F.last_day(_col(d))


def parse_iso_date(c) -> Column:
    """ISO-8601 text (date or timestamp, optional zone) to a date; unparsable is null."""
    c = _col(c)
    return F.coalesce(
        F.to_date(F.try_to_timestamp(c)),
        F.try_to_date(c) if hasattr(F, "try_to_date") else F.lit(None).cast("date"),
    )


def weekday_name(d) -> Column:
    return F.date_format(_col(d), "EEEE")


def duration_text(seconds) -> Column:
    """Seconds as ``<d> days hh:mm:ss`` text."""
    s = _col(seconds).cast("long")
    return F.format_string(
        "%d days %02d:%02d:%02d",
        F.floor(s / 86400), F.floor((s % 86400) / 3600), F.floor((s % 3600) / 60), s % 60,
    )


def epoch_index(d, anchor: str, days: int = 7) -> Column:
    """Whole periods of ``days`` between an anchor date and ``d`` (floor)."""
    return F.floor(F.datediff(_col(d), F.lit(anchor).cast("date")) / F.lit(days)).cast("long")
