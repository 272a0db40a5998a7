"""Site codes from file names and partner station labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def site_from_file_name(file_name: Column) -> Column:
    """Site code of a downloaded file.

    A leading ``AIR_`` (any case) is dropped, then the text before the first
    ``_``, space or ``.`` is the site, upper-cased: ``ab7_2023.csv``,
    ``AB7.csv`` and ``AB7_2022 (1).csv`` all give ``AB7``.
    """
    return F.upper(F.regexp_extract(file_name, r"^(?:[Aa][Ii][Rr]_)?([^_ .]*)", 1))


def normalized_label(label: Column) -> Column:
    """Station label compared without surrounding white space and case."""
    return F.upper(F.regexp_replace(label, r"^\s+|\s+$", ""))


def label_prefix(norm_label: Column) -> Column:
    """Text before the first ``.`` or ``_`` of a normalized label."""
    return F.regexp_extract(norm_label, r"^([^._]*)", 1)
