"""Water years and season windows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def water_year(ts_or_date: Column) -> Column:
    """October 1 to September 30, named for the calendar year in which it ends."""
    return (F.year(ts_or_date) + F.when(F.month(ts_or_date) >= 10, 1).otherwise(0)).cast("int")


def month_day_date(year: Column, month_day: Column) -> Column:
    """Date of an ``MM-dd`` text in a given year (null if it does not exist)."""
    parts = F.split(month_day, "-")
    return F.try_make_timestamp_ntz(
        year, F.try_element_at(parts, F.lit(1)).cast("int"),
        F.try_element_at(parts, F.lit(2)).cast("int"), F.lit(0), F.lit(0), F.lit(0)
    ).cast("date")


def season_start(season: Column, season_begin: Column) -> Column:
    """First day of season ``season``: its ``season_begin`` in that year."""
    return month_day_date(season, season_begin)


def season_end(season: Column, season_end_md: Column) -> Column:
    """Last day of season ``season``: its ``season_end`` in the following year."""
    return month_day_date(season + 1, season_end_md)


def day_start(date: Column) -> Column:
    """Midnight at the start of a date, as wall-clock time."""
    return date.cast("timestamp_ntz")
