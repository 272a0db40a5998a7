"""Filters and reviewers' edits: trims, masks and plausibility.

Edits are small control tables (one row per decision or mark) applied to
large series tables with joins on the series key.  Bounds have one row per
series, so the join cannot fan out.  Marks are spans joined on series and
calendar day, so a series with many marks stays cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtherm.operators.decisions import current_bounds
from streamtherm.operators.seasons import SERIES
from streamtherm.session import persist_for_job


def _bounds(deployment_bounds: DataFrame) -> DataFrame:
    return current_bounds(deployment_bounds).select(*SERIES, "first_valid_ts", "last_valid_ts")


def out_of_bounds(ts, first_valid, last_valid, deployment: bool = True, recovery: bool = True):
    """True where a reading lies before deployment or after recovery."""
    cond = F.lit(False)
    if deployment:
        cond = cond | F.coalesce(ts < first_valid, F.lit(False))
    if recovery:
        cond = cond | F.coalesce(ts > last_valid, F.lit(False))
    return cond


def trim_deployment(df: DataFrame, deployment_bounds: DataFrame, deployment: bool = True,
                    recovery: bool = True, keys: Sequence[str] = SERIES) -> DataFrame:
    """Drop readings before the first valid and after the last valid reading.

    Bounds are the current reviewer decisions; the bounds themselves are kept
    and a null bound or a series without a decision removes nothing.
    """
    cols = df.columns
    return (
        df.join(_bounds(deployment_bounds), list(keys), "left")
        .where(~out_of_bounds(F.col("ts"), F.col("first_valid_ts"), F.col("last_valid_ts"),
                              deployment, recovery))
        .select(*cols)
    )


def blank_out_of_bounds(df: DataFrame, deployment_bounds: DataFrame, deployment: bool = True,
                        keys: Sequence[str] = SERIES) -> DataFrame:
    """Like :func:`trim_deployment`, but keep every row and null the value instead."""
    cols = df.columns
    return (
        df.join(_bounds(deployment_bounds), list(keys), "left")
        .withColumn("temp", F.when(~out_of_bounds(F.col("ts"), F.col("first_valid_ts"),
                                                  F.col("last_valid_ts"), deployment), F.col("temp")))
        .select(*cols)
    )


def mark_spans(edit_marks: DataFrame) -> DataFrame:
    """Each mark as a closed span ``lo <= ts <= hi``; ranges may be given end first.

    A point, or a range without an end, covers only its start.
    """
    end = F.when(F.col("kind") == "range", F.col("end_ts"))
    start = F.col("start_ts")
    return edit_marks.where(F.col("kind").isin("range", "point")).select(
        *SERIES,
        F.when(end.isNull(), start).otherwise(F.least(start, end)).alias("lo"),
        F.when(end.isNull(), start).otherwise(F.greatest(start, end)).alias("hi"),
    ).distinct()


def mask_edits(df: DataFrame, edit_marks: DataFrame) -> DataFrame:
    """Null the value of every reading covered by a mark; rows are kept.

    Ranges and points are both closed spans.  Each span is listed once per
    calendar day it covers, and the spans of a day are gathered in one row.  So
    rows find theirs with one equi-join on series and day, which never repeats
    a row, followed by the exact time test.
    """
    cols = df.columns
    spans = mark_spans(edit_marks).select(
        *SERIES, "lo", "hi", F.explode(F.sequence(F.to_date("lo"), F.to_date("hi"))).alias("_day"))
    days = spans.groupBy(*SERIES, "_day").agg(F.collect_list(F.struct("lo", "hi")).alias("_spans"))
    masked = F.exists("_spans", lambda span: F.col("ts").between(span["lo"], span["hi"]))
    return (
        df.withColumn("_day", F.to_date("ts")).join(days, [*SERIES, "_day"], "left")
        .withColumn("temp", F.when(~F.coalesce(masked, F.lit(False)), F.col("temp")))
        .select(*cols)
    )


def trim_to_observed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows strictly between each series' first and last non-null reading.

    The bounds are a partially aggregated one-row-per-series table joined
    back; while it is small enough to broadcast, the series rows are not shuffled.
    """
    keys = list(keys)
    spans = df.groupBy(*keys).agg(
        F.min(F.when(F.col("temp").isNotNull(), F.col("ts"))).alias("_lo"),
        F.max(F.when(F.col("temp").isNotNull(), F.col("ts"))).alias("_hi"))
    return (
        df.join(persist_for_job(spans), keys)
        .where((F.col("ts") > F.col("_lo")) & (F.col("ts") < F.col("_hi")))
        .drop("_lo", "_hi")
    )


def drop_retired_sites(df: DataFrame, site_registry: DataFrame) -> DataFrame:
    """Rows of sites that are not retired in the registry; unknown sites stay."""
    retired = site_registry.where(F.col("retired")).select("site").distinct()
    return df.join(retired, "site", "left_anti").select(*df.columns)


def filter_plausible(partner: DataFrame, lo: float = 0.0, hi: float = 30.0) -> DataFrame:
    """Partner readings with ``lo < temp_c < hi``; null values are dropped."""
    return partner.where((F.col("temp_c") > lo) & (F.col("temp_c") < hi))
