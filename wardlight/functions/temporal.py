"""Dates, clock times and elapsed time.

Dates arrive as day/month/year text with optional zero padding and times as
hour:minute text.  Anything else (ISO dates, ``31/02/2019``, ``24:10``,
``9.30``) is treated as missing.  Elapsed time is naive wall-clock time in
whole minutes, computed from day numbers so that clock changes and session
time zones never shift a gap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlight.functions.text import _col

DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
TIME_PATTERN = r"^([01]?[0-9]|2[0-3]):[0-5][0-9]\z"
MINUTES_PER_DAY = 1440

# Day names in week order, Monday first.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def day_month_year(c) -> Column:
    """Parse ``d/m/yyyy`` text to a date; blank or invalid text gives NULL."""
    col = _col(c)
    return F.when(col.rlike(DATE_PATTERN), F.try_to_date(col, "d/M/yyyy"))


def clock_minutes(c) -> Column:
    """Parse ``H:mm`` text to minutes after midnight (0-1439); else NULL.

    One pattern settles everything, so each part of the text is read only once.
    """
    col = _col(c)
    minutes = F.substring_index(col, ":", 1).cast("int") * 60 + F.right(col, F.lit(2)).cast("int")
    return F.when(col.rlike(TIME_PATTERN), minutes)


def epoch_minutes(day: Column, minute_of_day: Column) -> Column:
    """Whole minutes since 1970-01-01 00:00 wall-clock; NULL if either part is."""
    return F.unix_date(day).cast("long") * MINUTES_PER_DAY + minute_of_day.cast("long")


def event_timestamp(day: Column, minute_of_day: Column) -> Column:
    """A naive timestamp from a date and minutes after midnight."""
    return day.cast("timestamp_ntz") + F.make_dt_interval(mins=minute_of_day)


def calendar_days(start_day: Column, end_day: Column) -> Column:
    """Midnights crossed between two dates (length of stay)."""
    return F.datediff(end_day, start_day)


def weekday_label(day: Column) -> Column:
    """English day name of a date (``Monday`` ... ``Sunday``)."""
    return F.date_format(day, "EEEE")


def time_slot(minute_of_day: Column, hours: int = 2) -> Column:
    """Slot of the day: ``floor(hour / hours)``; 01:59 is 0 and 02:00 is 1."""
    return F.floor(minute_of_day / (60 * hours)).cast("int")


def within_target(minutes: Column, limit: int) -> Column:
    """True when ``-1440 < minutes <= limit``, False when later, else NULL.

    An untimed event is unknown, never late.  Gaps of a day or more before
    arrival are implausible and also give NULL.
    """
    return F.when(minutes > -MINUTES_PER_DAY, minutes <= limit)
