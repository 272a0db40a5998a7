"""Time normalization of readings: hour snapping, daily slots, water years.

Per-file decisions (whether a file starts off the hour) are computed as a
small per-file aggregate and joined back by its size, rather than
with a window over all readings, so the readings themselves are never
shuffled for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtherm.functions.calendar import water_year
from streamtherm.functions.timestamps import round_to_hour as round_ts
from streamtherm.functions.timestamps import truncate_to_hour as truncate_ts
from streamtherm.session import persist_for_job


def truncate_to_hour(readings: DataFrame) -> DataFrame:
    """Each reading's time snapped down to the start of its hour."""
    return readings.select("file_id", "seq", truncate_ts(F.col("ts")).alias("ts"), "temp")


def file_starts_off_hour(readings: DataFrame) -> DataFrame:
    """``file_id, off_hour``: whether the file's earliest reading has minute above 0."""
    return readings.groupBy("file_id").agg(
        (F.minute(F.min("ts")) > 0).alias("off_hour"))


def round_if_off_hour(readings: DataFrame, whole_files: DataFrame | None = None) -> DataFrame:
    """Replace ``ts`` by the nearest hour in files whose first reading is off the hour.

    The first reading is taken from ``whole_files`` (all readings of the
    files) when ``readings`` holds only part of each file.
    """
    gate = persist_for_job(file_starts_off_hour(readings if whole_files is None else whole_files))
    return readings.join(gate, "file_id", "left").withColumn(
        "ts", F.when(F.col("off_hour"), round_ts(F.col("ts"))).otherwise(F.col("ts"))
    ).drop("off_hour")


def round_to_hour(readings: DataFrame) -> DataFrame:
    """Rounded times with the date and hour of the new time."""
    return round_if_off_hour(readings).select(
        "file_id", "seq", "ts", F.to_date("ts").alias("date"), F.hour("ts").alias("hour"), "temp")


def fixed_time(ts, time_fix, off_hour):
    """A watershed's time fix applied to one reading time.

    ``truncate`` snaps every reading down to its hour; ``round`` rounds to the
    nearest hour, but only in files whose first reading is off the hour;
    anything else keeps the time.
    """
    return (
        F.when(time_fix == "truncate", truncate_ts(ts))
        .when((time_fix == "round") & F.coalesce(off_hour, F.lit(False)), round_ts(ts))
        .otherwise(ts)
    )


def assign_time_slots(readings: DataFrame, study_settings: DataFrame) -> DataFrame:
    """Date and daily slot of each reading, from its clock time.

    Slots are whole hours, plus 0.5 for minute 30 and later where the
    watershed records 48 readings a day.  ``slot_24`` labels midnight 24 on
    the previous date (``date_24``).
    """
    rate = F.broadcast(study_settings.select("watershed", "obs_per_day"))
    half = F.when((F.col("obs_per_day") == 48) & (F.minute("ts") >= 30), 0.5).otherwise(0.0)
    slot = F.hour("ts").cast("double") + half
    date = F.to_date("ts")
    return (
        readings.join(rate, "watershed", "left")
        .select("file_id", "seq", date.alias("date"), slot.alias("slot"))
        .select("file_id", "seq", "date", "slot",
                F.when(F.col("slot") == 0, F.date_sub("date", 1)).otherwise(F.col("date")).alias("date_24"),
                F.when(F.col("slot") == 0, F.lit(24.0)).otherwise(F.col("slot")).alias("slot_24"))
    )


def add_water_year(df: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Water year of each row: October 1 to September 30, named for its end year."""
    return df.withColumn("water_year", water_year(F.col(ts_col)))
