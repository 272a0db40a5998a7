"""Splitting exported text lines into fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number as loggers write it: optional sign, digits with an optional decimal
# part (or a bare decimal part), optional exponent.  Text such as "NaN", "NA"
# or "Logged" is not a number.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
WHOLE_NUMBER_PATTERN = r"^\d+$"


# White space characters trimmed from field ends (those of the regular-expression class \s).
WHITE_SPACE = " \t\n\u000b\f\r"


def trim_ws(col: Column) -> Column:
    """Trim white space, including carriage returns, from both ends."""
    return F.trim(col, F.lit(WHITE_SPACE))


def split_fields(line: Column) -> Column:
    """Fields of a CSV line, without double quotes; :func:`field` trims the ones that are used."""
    return F.split(F.translate(line, '"', ""), ",")


def header_names(line: Column) -> Column:
    """Column names of a header line with quotes and all white space removed."""
    return F.split(F.regexp_replace(line, r'["\s]', ""), ",")


def field(fields: Column, position: int | Column) -> Column:
    """1-based field of an array without outer white space, null when the line is shorter."""
    pos = position if isinstance(position, Column) else F.lit(position)
    return trim_ws(F.try_element_at(fields, pos))


def to_number(text: Column) -> Column:
    """Parse a numeric field; anything that is not a plain number gives null."""
    return F.when(text.rlike(NUMBER_PATTERN), text.cast("double"))


def is_whole_number(text: Column) -> Column:
    return F.coalesce(text.rlike(WHOLE_NUMBER_PATTERN), F.lit(False))
