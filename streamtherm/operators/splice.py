"""Splicing successive loggers of a season into one gridded series.

A series' selected files, in position order, are spliced pairwise: the
splice at position ``p`` joins the file at ``p`` (old) to the next selected
file (new).  Reviewers may fix the splice date and the two cut times; open
values get defaults from the files' own readings.

Plan shape.  Splices and cut bounds are small per-file tables, written
once so that Spark broadcasts them by their size.  The grid and the kept readings are put
together with one aggregation — grid rows and reading rows unioned and
grouped by ``(series, ts)`` — which costs a single shuffle of both sides and
no sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtherm.operators.decisions import current_splices
from streamtherm.operators.edits import mask_edits, trim_deployment
from streamtherm.operators.normalize import file_starts_off_hour, fixed_time
from streamtherm.operators.seasons import SERIES, selected_files
from streamtherm.session import deal_out, persist_for_job


def splice_pairs(selection: DataFrame) -> DataFrame:
    """Consecutive selected files of each series: ``position, old_file, new_file``."""
    files = selected_files(selection)
    w = Window.partitionBy(*SERIES).orderBy("position", "file_id")
    return (
        files.withColumn("new_file", F.lead("file_id").over(w))
        .where(F.col("new_file").isNotNull())
        .select(*SERIES, "position", F.col("file_id").alias("old_file"), "new_file")
    )


def resolve_transitions(selection: DataFrame, readings: DataFrame, coverage: DataFrame,
                        splice_points: DataFrame) -> DataFrame:
    """Splice date and cut times of every splice, defaults filled in.

    ``transition_date`` defaults to the date of the old file's last reading;
    ``last_old_ts`` to the old file's last reading on that date, else its last
    reading; ``first_new_ts`` to the new file's first reading on that date,
    else its first reading.
    """
    decided = current_splices(splice_points).select(
        *SERIES, "position", F.col("transition_date").alias("d_date"),
        F.col("last_old_ts").alias("d_last"), F.col("first_new_ts").alias("d_first"))
    cov = coverage.select("file_id", "first_ts", "last_ts", "last_date")
    old_cov = cov.select(F.col("file_id").alias("old_file"), F.col("last_ts").alias("old_last"),
                         F.col("last_date").alias("old_last_date"))
    new_cov = cov.select(F.col("file_id").alias("new_file"), F.col("first_ts").alias("new_first"))
    pairs = (
        splice_pairs(selection)
        .join(decided, [*SERIES, "position"], "left")
        .join(old_cov, "old_file", "left")
        .join(new_cov, "new_file", "left")
        .withColumn("transition_date", F.coalesce("d_date", "old_last_date"))
    )
    # readings of each splice's two files on its date, found with one
    # broadcast join of the (small) list of file-days to the readings
    wanted = persist_for_job(
        pairs.select(F.col("old_file").alias("file_id"), F.col("transition_date").alias("day"))
        .unionByName(pairs.select(F.col("new_file").alias("file_id"),
                                  F.col("transition_date").alias("day")))
        .where(F.col("day").isNotNull()).distinct()
    )
    day_span = (
        readings.select("file_id", "ts").join(wanted, "file_id")
        .where(F.to_date("ts") == F.col("day"))
        .groupBy("file_id", "day").agg(F.min("ts").alias("day_first"), F.max("ts").alias("day_last"))
    )
    old_day = day_span.select(F.col("file_id").alias("old_file"), F.col("day").alias("transition_date"),
                              F.col("day_last").alias("old_day_last"))
    new_day = day_span.select(F.col("file_id").alias("new_file"), F.col("day").alias("transition_date"),
                              F.col("day_first").alias("new_day_first"))
    return (
        pairs.join(old_day, ["old_file", "transition_date"], "left")
        .join(new_day, ["new_file", "transition_date"], "left")
        .select(
            *SERIES, F.col("position").cast("int"), "transition_date",
            F.coalesce("d_last", "old_day_last", "old_last").alias("last_old_ts"),
            F.coalesce("d_first", "new_day_first", "new_first").alias("first_new_ts"),
        )
    )


def file_cuts(selection: DataFrame, transitions: DataFrame) -> DataFrame:
    """Lower and upper cut of every selected file.

    A file keeps readings from the splice just before it (``ts >=
    first_new_ts`` and date ``>= transition_date``) and up to every later
    splice (``ts <=`` the smallest later ``last_old_ts`` and date ``<=`` the
    smallest later ``transition_date``).
    """
    files = selected_files(selection)
    w = Window.partitionBy(*SERIES).orderBy("position", "file_id")
    files = files.withColumn("prev_position", F.lag("position").over(w))
    t = transitions.select(*SERIES, F.col("position").alias("t_position"), "transition_date",
                           "last_old_ts", "first_new_ts")
    lower = t.select(*SERIES, F.col("t_position").alias("prev_position"),
                     F.col("first_new_ts").alias("lo_ts"), F.col("transition_date").alias("lo_date"))
    upper = (
        files.select(*SERIES, "position", "file_id").join(t, SERIES)
        .where(F.col("t_position") >= F.col("position"))
        .groupBy(*SERIES, "position", "file_id")
        .agg(F.min("last_old_ts").alias("hi_ts"), F.min("transition_date").alias("hi_date"))
    )
    return (
        files.join(lower, [*SERIES, "prev_position"], "left")
        .join(upper, [*SERIES, "position", "file_id"], "left")
        .select(*SERIES, "position", "file_id", "lo_ts", "lo_date", "hi_ts", "hi_date")
    )


def kept_readings(selection: DataFrame, readings: DataFrame, transitions: DataFrame,
                  windows: DataFrame) -> DataFrame:
    """Readings of the selected files after the time fix and the splice cuts.

    ``windows`` is the per-series table with ``time_fix``.  Rows: series,
    ``position``, ``file_id``, fixed ``ts`` and ``temp``.
    """
    cuts = file_cuts(selection, transitions).join(
        windows.select(*SERIES, "time_fix"), SERIES)
    gate = file_starts_off_hour(readings)
    cuts = persist_for_job(cuts.join(gate, "file_id", "left"))
    ts = fixed_time(F.col("raw_ts"), F.col("time_fix"), F.col("off_hour"))
    day = F.to_date("ts")
    keep = (
        (F.col("lo_ts").isNull() | (F.col("ts") >= F.col("lo_ts")))
        & (F.col("lo_date").isNull() | (day >= F.col("lo_date")))
        & (F.col("hi_ts").isNull() | (F.col("ts") <= F.col("hi_ts")))
        & (F.col("hi_date").isNull() | (day <= F.col("hi_date")))
    )
    return (
        readings.select("file_id", F.col("ts").alias("raw_ts"), "temp")
        .join(cuts, "file_id")
        .withColumn("ts", ts)
        .where(keep)
        .select(*SERIES, "position", "file_id", "ts", "temp")
    )


def align_to_grid(grid: DataFrame, values: DataFrame, keys: list[str]) -> DataFrame:
    """Grid rows with the value at each slot from the highest-priority row.

    ``values`` has ``keys``, ``ts``, ``priority`` and ``temp``; at each slot
    the non-null value with the greatest ``(priority, temp)`` wins, and its
    ``priority`` is returned with it.  Grid and values are unioned and grouped
    once, so a single shuffle puts them together; values off the grid vanish.
    Slots hardly repeat before the shuffle, so nothing is sorted or combined there.
    """
    g = grid.select(*keys, "ts", F.lit(True).alias("_grid"), F.lit(None).cast(
        "struct<priority:bigint,temp:double>").alias("_v"))
    v = values.where(F.col("temp").isNotNull()).select(
        *keys, "ts", F.lit(False).alias("_grid"),
        F.struct(F.col("priority").cast("bigint").alias("priority"),
                 F.col("temp").cast("double").alias("temp")).alias("_v"))
    return (
        deal_out(g.unionByName(v), [*keys, "ts"], 2 * grid.count())
        .groupBy(*keys, "ts")
        .agg(F.max("_grid").alias("_grid"), F.max("_v").alias("_v"))
        .where(F.col("_grid"))
        .select(*keys, "ts", "_v.temp", "_v.priority")
    )


def stitch(kept: DataFrame, grid: DataFrame, selection: DataFrame) -> DataFrame:
    """One row per grid slot of every series with selected files.

    The value at a slot is the kept reading from the highest position with a
    value there (the newer logger wins); of two values in one file, the larger.
    """
    series = selected_files(selection).select(*SERIES).distinct()
    return align_to_grid(
        grid.join(series, SERIES, "left_semi"),
        kept.select(*SERIES, "ts", F.col("position").alias("priority"), "temp"),
        SERIES,
    ).drop("priority")


def backfill_season(stitched: DataFrame, grid: DataFrame, selection: DataFrame,
                    readings: DataFrame, windows: DataFrame, deployment_bounds: DataFrame,
                    edit_marks: DataFrame) -> DataFrame:
    """Complete the tail of each series whose readings stop before its window ends.

    The donor is the first selected file of the same site and medium in the
    following season.  The series keeps its values up to its last non-null
    reading ``last_ts``; slots after it take the donor's (time-fixed) reading
    at that slot, unless the donor's season trims or masks it.  Rows: the series' grid slots with ``temp`` and ``source``
    (``season``, ``backfill`` or null for a remaining gap).
    """
    last = stitched.groupBy(*SERIES).agg(
        F.max(F.when(F.col("temp").isNotNull(), F.col("ts"))).alias("last_ts"),
        F.max("ts").alias("window_end"))
    short = last.where(F.col("last_ts").isNull() | (F.col("last_ts") < F.col("window_end")))
    files = selected_files(selection)
    first_next = (
        files.groupBy(*SERIES).agg(F.min(F.struct("position", "file_id")).alias("f"))
        .select("site", "medium", (F.col("season") - 1).alias("season"),
                F.col("f.file_id").alias("donor_file"))
    )
    plan = persist_for_job(
        short.join(first_next, SERIES)
        .join(windows.select(*SERIES, "time_fix"), SERIES)
        .join(file_starts_off_hour(readings).withColumnRenamed("file_id", "donor_file"),
              "donor_file", "left")
    )
    donor = (
        readings.select(F.col("file_id").alias("donor_file"), F.col("ts").alias("raw_ts"), "temp")
        .join(plan, "donor_file")
        .withColumn("ts", fixed_time(F.col("raw_ts"), F.col("time_fix"), F.col("off_hour")))
        .where(F.col("last_ts").isNull() | (F.col("ts") > F.col("last_ts")))
        .select("site", "medium", (F.col("season") + 1).alias("season"), "ts", "temp")
    )
    donor = mask_edits(trim_deployment(donor, deployment_bounds), edit_marks).select(
        "site", "medium", (F.col("season") - 1).alias("season"), "ts", F.lit(0).alias("priority"), "temp")
    own = stitched.select(*SERIES, "ts", F.lit(1).alias("priority"), "temp")
    series = persist_for_job(stitched.select(*SERIES).distinct())
    filled = align_to_grid(grid.join(series, SERIES, "left_semi"),
                           own.unionByName(donor), SERIES)
    return filled.select(*SERIES, "ts", "temp",
                         F.when(F.col("priority") == 1, "season").when(F.col("priority") == 0, "backfill").alias("source"))


def review_slices(transitions: DataFrame, selection: DataFrame, readings: DataFrame,
                  windows: DataFrame) -> DataFrame:
    """Rows a reviewer inspects around each splice.

    Old side: the old file's first ``3N`` readings from the day before the
    splice date; new side: the new file's first ``2N`` readings from the
    splice date (``N`` readings a day).  ``rn`` numbers the rows of a side.
    """
    pairs = splice_pairs(selection).join(
        transitions.select(*SERIES, "position", "transition_date"), [*SERIES, "position"])
    pairs = pairs.join(windows.select(*SERIES, "obs_per_day"), SERIES)
    sides = persist_for_job(
        pairs.select(*SERIES, "position", F.lit("old").alias("side"),
                     F.col("old_file").alias("file_id"),
                     F.date_sub("transition_date", 1).alias("from_date"),
                     (F.col("obs_per_day") * 3).alias("n_rows"))
        .unionByName(
            pairs.select(*SERIES, "position", F.lit("new").alias("side"),
                         F.col("new_file").alias("file_id"),
                         F.col("transition_date").alias("from_date"),
                         (F.col("obs_per_day") * 2).alias("n_rows")))
    )
    w = Window.partitionBy(*SERIES, "position", "side").orderBy("ts", "seq")
    return (
        readings.select("file_id", "seq", "ts", "temp").join(sides, "file_id")
        .where(F.to_date("ts") >= F.col("from_date"))
        .withColumn("rn", F.row_number().over(w))
        .where(F.col("rn") <= F.col("n_rows"))
        .select(*SERIES, "position", "side", "file_id", "rn", "seq", "ts", "temp")
    )
