"""Parsing of date and time text, and calendar names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltstar import domain


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strict(text: Column, parsed: Column, what: str) -> Column:
    # Present text that does not parse fails the job rather than becoming
    # null, whatever the session's ANSI setting.  ``parsed`` stands here once, so
    # that each text is parsed once.
    malformed = F.raise_error(F.concat(F.lit(f"malformed {what}: "), text))
    return F.coalesce(parsed, F.when(text.isNotNull(), malformed))


def parse_date(c: Column | str, fmt: str = domain.DATE_FORMAT) -> Column:
    """Date text to ``DATE``; null stays null, malformed text fails the job."""
    text = _col(c)
    return _strict(text, F.to_date(text, fmt), "date")


def parse_timestamp(c: Column | str, fmt: str = domain.TIMESTAMP_FORMAT) -> Column:
    """Timestamp text to wall-clock ``TIMESTAMP_NTZ``, free of zone or daylight shifts.

    Null stays null; malformed text fails the job.
    """
    text = _col(c)
    return _strict(text, F.to_timestamp_ntz(text, F.lit(fmt)), "timestamp")


def weekday_name(c: Column | str) -> Column:
    """Full English weekday name (Monday .. Sunday) of a date or timestamp.

    Taken from ``weekday`` (Monday is 0) and a constant array, so neither the
    session zone nor the JVM locale can change it.
    """
    names = F.array(*[F.lit(n) for n in domain.WEEKDAY_NAMES])
    day = F.weekday(F.to_date(_col(c)))
    return F.when(day.isNotNull(), F.element_at(names, day + 1))


def month_name(month: Column | str) -> Column:
    """Full English month name of a month number 1..12; anything else gives null."""
    names = F.array(*[F.lit(n) for n in domain.MONTH_NAMES])
    m = _col(month).cast("int")
    return F.when(m.between(1, 12), F.element_at(names, m))


def wall_seconds(c: Column | str) -> Column:
    """Whole seconds of a wall-clock timestamp since 1970, free of zone or daylight shifts."""
    time = _col(c)
    return F.unix_date(F.to_date(time)).cast("bigint") * 86_400 + F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)


def wall_time(seconds: Column | str) -> Column:
    """The wall-clock timestamp of ``wall_seconds``."""
    s = _col(seconds)
    day = F.floor(s / 86_400).cast("int")
    clock = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (s - day.cast("bigint") * 86_400).cast("decimal(18,6)"))
    return F.date_from_unix_date(day).cast("timestamp_ntz") + clock
