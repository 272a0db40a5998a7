"""Resampling: thinning to hourly, one-step gap fill, exact deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtherm.functions.timestamps import truncate_to_hour
from streamtherm.operators.seasons import SERIES
from streamtherm.session import deal_out


def hourly_first(readings: DataFrame) -> DataFrame:
    """Earliest distinct reading(s) of each clock hour per file, original time kept.

    Readings are hash-partitioned once by ``(file_id, hour)``; the
    deduplication and the per-hour window then both reuse that partitioning,
    so the plan has a single shuffle.
    """
    hour = truncate_to_hour(F.col("ts"))
    w = Window.partitionBy("file_id", "_hour").orderBy("ts")
    return (
        readings.select("file_id", "ts", "temp", hour.alias("_hour"))
        .repartition("file_id", "_hour")
        .dropDuplicates(["file_id", "_hour", "ts", "temp"])
        .withColumn("_rank", F.rank().over(w))
        .where(F.col("_rank") == 1)
        .select("file_id", "ts", "temp")
    )


def fill_from_next(df: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """A null value takes the next slot's original value; one step, never further."""
    w = Window.partitionBy(*keys).orderBy("ts")
    return deal_out(df, keys, df.count()).withColumn("temp", F.coalesce(F.col("temp"), F.lead("temp").over(w)))


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Distinct ``(site, medium, ts, temp)``: copies add nothing, different values stay."""
    return readings.select("site", "medium", "ts", "temp").distinct()
