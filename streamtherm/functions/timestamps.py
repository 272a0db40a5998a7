"""Timestamp formats of logger exports, parsing by format, and hour snapping.

All times are logger wall clock and are kept as ``TIMESTAMP_NTZ``.  A file's
format is told once, from its first record, by regular expressions; every
line is then parsed with that format's Spark datetime pattern
(``try_to_timestamp``), one strict parse per line that returns null for text
of another shape or impossible dates such as February 30.  Two-digit years
69-99 mean 19xx, the others 20xx.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_MDY = r"\d{1,2}/\d{1,2}/(\d{2}|\d{4})"
_ISO = r"\d{4}-\d{2}-\d{2}"
_AMPM = r"\s*[AaPp][Mm]"

# Timestamp formats of logger files, in the order they are tried; the first
# pattern that matches the whole first record decides the file's format.
FORMAT_PATTERNS: list[tuple[str, str]] = [
    ("mdy_12h_sec", rf"^{_MDY}\s+\d{{1,2}}:\d{{2}}:\d{{2}}{_AMPM}$"),
    ("mdy_12h", rf"^{_MDY}\s+\d{{1,2}}:\d{{2}}{_AMPM}$"),
    ("mdy_24h_sec", rf"^{_MDY}\s+\d{{1,2}}:\d{{2}}:\d{{2}}$"),
    ("mdy_24h", rf"^{_MDY}\s+\d{{1,2}}:\d{{2}}$"),
    ("iso_sec", rf"^{_ISO}\s+\d{{2}}:\d{{2}}:\d{{2}}$"),
    ("iso", rf"^{_ISO}\s+\d{{2}}:\d{{2}}$"),
    ("date_only", rf"^({_MDY}|{_ISO})$"),
]

# Spark datetime patterns of the month/day/year formats; ``{y}`` is ``yy`` or ``yyyy``.
MDY_PATTERNS = {
    "mdy_12h_sec": "M/d/{y} h:mm:ss a",
    "mdy_12h": "M/d/{y} h:mm a",
    "mdy_24h_sec": "M/d/{y} H:mm:ss",
    "mdy_24h": "M/d/{y} H:mm",
    "date_only": "M/d/{y}",
}
# Spark datetime patterns of the ISO formats.
ISO_PATTERNS = {
    "iso_sec": "yyyy-MM-dd HH:mm:ss",
    "iso": "yyyy-MM-dd HH:mm",
    "date_only": "yyyy-MM-dd",
}


def classify_format(text: Column) -> Column:
    """Name of the first format whose pattern matches the whole text, else 'unknown'."""
    expr = F.lit("unknown")
    for name, pattern in reversed(FORMAT_PATTERNS):
        expr = F.when(text.rlike(pattern), F.lit(name)).otherwise(expr)
    return F.when(text.isNull(), F.lit("unknown")).otherwise(expr)


def year_digits(text: Column, fmt: Column) -> Column:
    """2 or 4 for a recognised format, null for 'unknown'."""
    mdy_year = F.regexp_extract(text, r"^\d{1,2}/\d{1,2}/(\d+)", 1)
    digits = F.when(mdy_year != "", F.length(mdy_year)).otherwise(F.lit(4))
    return F.when(fmt != "unknown", digits.cast("int"))


def normalize_spacing(text: Column) -> Column:
    """One space between date, time and AM/PM marker, whatever the export wrote."""
    return F.regexp_replace(text, r"\s+|(?<=\d)(?=[AaPp][Mm]$)", " ")


def try_parse(text: Column, pattern: str) -> Column:
    """Wall-clock time of text in a Spark datetime pattern; null when it does not fit.

    Parsing goes through the session zone, which must be UTC so that every wall-clock time exists.
    """
    return F.try_to_timestamp(text, F.lit(pattern)).cast("timestamp_ntz")


def _mdy_any_year(text: Column, pattern: str) -> Column:
    """Month/day/year text with a two- or four-digit year; 69-99 mean 19xx, other two-digit years 20xx.

    The pattern is chosen from the width of the year, so each line is parsed
    once (a failed parse is costly: the parser signals it by an exception).
    """
    year = F.substring_index(F.substring_index(text, " ", 1), "/", -1)
    short = try_parse(text, pattern.format(y="yy"))
    return (F.when(F.length(year) != 2, try_parse(text, pattern.format(y="yyyy")))
            .when(year >= "69", short - F.expr("INTERVAL 100 YEARS")).otherwise(short))


def _spaced_or_not(text: Column, parse: Callable[[Column], Column]) -> Column:
    """The text parsed as it is, which fits nearly always, else with its spacing put right."""
    return F.coalesce(parse(text), parse(normalize_spacing(text)))


def parse_with_format(text: Column, fmt: Column) -> Column:
    """Parse text by a file's format (seconds kept); text of another shape gives null."""
    def parse(t: Column) -> Column:
        dates = F.coalesce(_mdy_any_year(t, MDY_PATTERNS["date_only"]), try_parse(t, ISO_PATTERNS["date_only"]))
        expr = F.when(fmt == "date_only", dates)
        for name, pattern in MDY_PATTERNS.items():
            if name != "date_only":
                expr = expr.when(fmt == name, _mdy_any_year(t, pattern))
        for name, pattern in ISO_PATTERNS.items():
            if name != "date_only":
                expr = expr.when(fmt == name, try_parse(t, pattern))
        return expr

    return _spaced_or_not(text, parse)


def parse_iso_minutes(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` with the seconds dropped; text without seconds gives null."""
    parsed = _spaced_or_not(text, lambda t: try_parse(t, ISO_PATTERNS["iso_sec"]))
    return F.date_trunc("minute", parsed).cast("timestamp_ntz")


def parse_date_and_time(date_text: Column, time_text: Column) -> Column:
    """Separate ``M/d/yy`` or ``M/d/yyyy`` date and ``H:mm`` or ``h:mm:ss AM`` time."""
    def parse(t: Column) -> Column:
        return F.when(F.upper(F.right(t, F.lit(1))) == "M", _mdy_any_year(t, MDY_PATTERNS["mdy_12h_sec"])).otherwise(
            _mdy_any_year(t, MDY_PATTERNS["mdy_24h"]))

    return _spaced_or_not(F.concat_ws(" ", date_text, time_text), parse)


def truncate_to_hour(ts: Column) -> Column:
    """Minutes and seconds set to zero (wall clock; session zone must be UTC)."""
    return F.date_trunc("hour", ts).cast("timestamp_ntz")


def round_to_hour(ts: Column) -> Column:
    """Nearest whole hour, minute 30 and later rounding up."""
    return truncate_to_hour(ts + F.expr("INTERVAL 30 MINUTES"))


def slot_minutes(obs_per_day: Column) -> Column:
    """Minutes between grid slots for a number of observations per day."""
    return (F.lit(1440) / obs_per_day).cast("int")


def minute_of_day(ts: Column) -> Column:
    return F.hour(ts) * 60 + F.minute(ts)


def on_grid(ts: Column, obs_per_day: Column) -> Column:
    """True when ``ts`` is exactly one of the day's regular slots."""
    whole_minute = F.date_trunc("minute", ts).cast("timestamp_ntz") == ts
    return whole_minute & ((minute_of_day(ts) % slot_minutes(obs_per_day)) == 0)
