"""Calendar keys used to group events: day, ISO weekday, week and month."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.money import col


def day(ts: Column | str) -> Column:
    """Calendar date of a shop-local timestamp."""
    return F.to_date(col(ts))


def iso_weekday(d: Column | str) -> Column:
    """ISO day of week: Monday = 1 ... Sunday = 7."""
    return (F.weekday(col(d)) + 1).cast("int")


def weekday_label(d: Column | str) -> Column:
    """English day name padded with blanks to nine characters, e.g. 'Friday   '."""
    return F.rpad(F.date_format(col(d), "EEEE"), 9, " ")


def week_start(d: Column | str) -> Column:
    """Monday of the calendar week containing the date."""
    return F.date_sub(col(d), F.weekday(col(d)))


def month_start(d: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(col(d), "month")
