"""Quality reports over series: thresholds, swings, extents and summaries.

Reports are grouped aggregations, which Spark computes partially on each
task before the shuffle, so only one small row per group and task moves.
Windows are partitioned by the series key (one site's season or archive
record, bounded in length); no window is ever unpartitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtherm.operators.normalize import add_water_year
from streamtherm.operators.seasons import SERIES
from streamtherm.session import deal_out, persist_for_job

# Readings below this are taken as a frozen logger (degrees C, strict).
COLD_LIMIT = -1.0
# Readings above this are taken as a dry or sun-heated logger (degrees C, strict).
WARM_LIMIT = 25.0


def _first_date_where(cond) -> F.Column:
    return F.to_date(F.min(F.when(cond, F.col("ts"))))


def threshold_columns(lo: float = COLD_LIMIT, hi: float = WARM_LIMIT) -> list:
    """Aggregates: dates of the first reading below ``lo`` and above ``hi``."""
    return [
        _first_date_where(F.col("temp") < lo).alias("first_below_date"),
        _first_date_where(F.col("temp") > hi).alias("first_above_date"),
    ]


def extent_columns() -> list:
    """Aggregates: first and last time with a non-null value."""
    return [
        F.min(F.when(F.col("temp").isNotNull(), F.col("ts"))).alias("first_ts"),
        F.max(F.when(F.col("temp").isNotNull(), F.col("ts"))).alias("last_ts"),
    ]


def threshold_flags(df: DataFrame, keys: Sequence[str] = SERIES, lo: float = COLD_LIMIT,
                    hi: float = WARM_LIMIT) -> DataFrame:
    """Date of the first reading below ``lo`` and of the first above ``hi``, per series."""
    return df.groupBy(*keys).agg(*threshold_columns(lo, hi))


def threshold_exceedances(archive: DataFrame, hi: float = WARM_LIMIT) -> DataFrame:
    """Every water reading above ``hi``."""
    return archive.where((F.col("medium") == "water") & (F.col("temp") > hi)).select(
        "watershed", "site", "ts", "temp")


def observation_extent(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """First and last non-null observation per series and the years spanned."""
    return (
        df.groupBy(*keys).agg(*extent_columns())
        .where(F.col("first_ts").isNotNull())
        .select(*keys, "first_ts", "last_ts",
                F.year("first_ts").alias("first_year"), F.year("last_ts").alias("last_year"),
                (F.year("last_ts") - F.year("first_ts") + 1).alias("n_years"))
    )


def summary_columns(quartiles: bool = True) -> list:
    """Row, value and null counts, and the distribution of the non-null values.

    Quartiles are exact and interpolate linearly between order statistics.
    """
    cols = [
        F.count(F.lit(1)).alias("n_rows"),
        F.count("temp").alias("n_values"),
        (F.count(F.lit(1)) - F.count("temp")).alias("n_null"),
        F.min("temp").alias("min"),
    ]
    if quartiles:
        cols.append(F.percentile(F.col("temp"), [0.25, 0.5, 0.75]).alias("_q"))
    cols += [F.max("temp").alias("max"), F.avg("temp").alias("mean")]
    return cols


def series_summary(archive: DataFrame) -> DataFrame:
    """Counts and distribution per site, medium and water year."""
    keys = ["site", "medium", "water_year"]
    return (
        add_water_year(archive).groupBy(*keys).agg(*summary_columns())
        .select(*keys, "n_rows", "n_values", "n_null", "min",
                F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                F.col("_q")[2].alias("q3"), "max", "mean")
    )


def transition_summary(stitched: DataFrame, transitions: DataFrame) -> DataFrame:
    """Counts and range of the stitched series on each splice date.

    Every splice gets a row; a splice date without stitched rows (outside
    the window) has zero counts and null statistics.
    """
    t = transitions.select(*SERIES, "position", "transition_date")
    days = t.select(*SERIES, "transition_date").distinct()
    stats = (
        stitched.withColumn("transition_date", F.to_date("ts"))
        .join(days, [*SERIES, "transition_date"])
        .groupBy(*SERIES, "transition_date")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count("temp").alias("n_values"),
             F.min("temp").alias("min"), F.avg("temp").alias("mean"), F.max("temp").alias("max"))
    )
    return t.join(stats, [*SERIES, "transition_date"], "left").select(
        *SERIES, "position", "transition_date",
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.coalesce("n_values", F.lit(0)).alias("n_values"), "min", "mean", "max")


def duplicate_slots(archive: DataFrame) -> DataFrame:
    """Slots holding several different rows after exact duplicates are removed."""
    keys = ["watershed", "medium", "site", "ts"]
    return (
        archive.select(*keys, "temp").distinct()
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_distinct"),
             F.count(F.when(F.col("temp").isNull(), 1)).alias("n_null"))
        .where(F.col("n_distinct") > 1)
    )


def backfill_candidates(stitched: DataFrame) -> DataFrame:
    """Series whose observations stop before the last slot, with the slots missing.

    A first aggregation finds each series' last value and last slot (one
    row per series, broadcast back); the trailing slots are then counted.
    """
    ends = (
        stitched.groupBy(*SERIES)
        .agg(F.max(F.when(F.col("temp").isNotNull(), F.col("ts"))).alias("last_ts"),
             F.max("ts").alias("window_end"))
        .where(F.col("last_ts").isNull() | (F.col("last_ts") < F.col("window_end")))
    )
    return (
        stitched.select(*SERIES, "ts").join(persist_for_job(ends), SERIES)
        .where(F.col("last_ts").isNull() | (F.col("ts") > F.col("last_ts")))
        .groupBy(*SERIES, "last_ts", "window_end")
        .agg(F.count(F.lit(1)).alias("missing_slots"))
    )


def compare_loggers(readings: DataFrame) -> DataFrame:
    """Agreement of two files of one series where both read at the same time.

    Each file's readings are first reduced to one mean per time; files are
    then paired by an equi-join on ``(site, medium, ts)``, so only files that
    actually overlap in time meet.
    """
    per_ts = readings.groupBy("site", "medium", "file_id", "ts").agg(F.avg("temp").alias("t"))
    a = per_ts.select("site", "medium", "ts", F.col("file_id").alias("file_a"), F.col("t").alias("ta"))
    b = per_ts.select("site", "medium", "ts", F.col("file_id").alias("file_b"), F.col("t").alias("tb"))
    return (
        a.join(b, ["site", "medium", "ts"])
        .where(F.col("file_a") < F.col("file_b"))
        .groupBy("site", "medium", "file_a", "file_b")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("ta").alias("mean_a"), F.avg("tb").alias("mean_b"),
             F.avg(F.col("ta") - F.col("tb")).alias("mean_diff"),
             F.max(F.abs(F.col("ta") - F.col("tb"))).alias("max_abs_diff"))
    )


def two_day_swing(df: DataFrame, obs_per_day: DataFrame, keys: Sequence[str] = SERIES,
                  rates: Sequence[int] = (24, 48)) -> DataFrame:
    """Largest swing sustained over two consecutive blocks of a day's readings.

    Nulls are dropped first, so blocks count readings.  For each start ``i``
    with ``2N`` readings from it, the score is the smaller of the ranges of
    readings ``i..i+N-1`` and ``i+N..i+2N-1``.  The swing is the best score,
    ``swing_ts`` the time of the earliest start reaching it (null when the
    swing is 0); under ``2N`` readings both are null.  ``obs_per_day`` maps
    ``keys`` to ``N``, one of ``rates``.

    Sliding row frames over a series-partitioned window; the second block's
    range is the first block's range ``N`` rows later (``lead``).
    """
    keys = list(keys)
    n = F.col("obs_per_day")
    vals = df.where(F.col("temp").isNotNull()).select(*keys, "ts", "temp").join(
        obs_per_day.select(*keys, "obs_per_day"), keys)
    vals = deal_out(vals, keys, df.count())
    w = Window.partitionBy(*keys).orderBy("ts")
    # frame bounds must be literals, so each sampling rate gets its own frames
    range_expr = F.lit(None).cast("double")
    for r in rates:
        wr = w.rowsBetween(0, r - 1)
        range_expr = F.when(n == r, F.max("temp").over(wr) - F.min("temp").over(wr)).otherwise(range_expr)
    counted = vals.withColumn("_r1", range_expr).withColumn("_rn", F.row_number().over(w))
    counted = counted.withColumn("_cnt", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    lead_expr = F.lit(None).cast("double")
    for r in rates:
        lead_expr = F.when(n == r, F.lead("_r1", r).over(w)).otherwise(lead_expr)
    scored = counted.withColumn("_r2", lead_expr).withColumn(
        "_score", F.when(F.col("_rn") + 2 * n - 1 <= F.col("_cnt"), F.least("_r1", "_r2")))
    best = scored.groupBy(*keys).agg(
        F.max("_score").alias("swing"),
        F.min(F.when(F.col("_score").isNotNull(),
                     F.struct((-F.col("_score")).alias("s"), F.col("ts").alias("t")))
              ).alias("_best"))
    swings = best.select(
        *keys, "swing",
        F.when(F.col("swing") > 0, F.col("_best.t")).alias("swing_ts"))
    # series with too few readings (or none) still get a row, with nulls
    return df.select(*keys).distinct().join(swings, keys, "left")


def qc_report(stitched: DataFrame, obs_per_day: DataFrame, deployment_bounds: DataFrame,
              current_bounds_df: DataFrame | None = None) -> DataFrame:
    """One quality row per series: thresholds, field note, swing and extent."""
    from streamtherm.operators.decisions import current_bounds

    flags = stitched.groupBy(*SERIES).agg(*threshold_columns(), *extent_columns())
    swing = two_day_swing(stitched, obs_per_day)
    bounds = current_bounds_df if current_bounds_df is not None else current_bounds(deployment_bounds)
    notes = bounds.select(*SERIES, "out_of_water")
    return (
        flags.join(swing, SERIES, "left")
        .join(notes, SERIES, "left")
        .select(*SERIES, "first_below_date", "first_above_date", "out_of_water", "swing",
                "swing_ts", "first_ts", "last_ts")
    )


def tail_readings(readings: DataFrame, n: int = 6) -> DataFrame:
    """The last ``n`` readings of every file, latest first (``rank`` 1)."""
    w = Window.partitionBy("file_id").orderBy(F.col("ts").desc(), F.col("seq").desc())
    return (
        readings.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("file_id", "rank", "seq", "ts", "temp")
    )


def slice_days(df: DataFrame, starts: DataFrame, keys: Sequence[str], n_days: int = 1) -> DataFrame:
    """The rows of each series on ``first_day`` and the days after it, ``n_days`` in all.

    ``starts`` has ``keys``, ``first_day`` and any labels to carry along; a
    series may have several.  Days are listed and matched by an equi-join, so
    a row meets only the slices that hold it.
    """
    last = F.date_add("first_day", n_days - 1)
    days = starts.withColumn("_day", F.explode(F.sequence("first_day", last)))
    labels = [c for c in starts.columns if c not in keys]
    return df.withColumn("_day", F.to_date("ts")).join(days, [*keys, "_day"]).select(*df.columns, *labels)


def season_completeness(clean: DataFrame) -> DataFrame:
    """Share of grid slots with a value, and the threshold dates, per series."""
    return (
        clean.groupBy(*SERIES)
        .agg(F.count(F.lit(1)).alias("n_slots"), F.count("temp").alias("n_values"),
             *threshold_columns())
        .select(*SERIES, "n_slots", "n_values",
                (F.col("n_values") / F.col("n_slots")).alias("completeness"),
                "first_below_date", "first_above_date")
    )


def align_with_neighbor(archive: DataFrame, site_registry: DataFrame) -> DataFrame:
    """Each site's value beside its registered neighbor's value at the same time."""
    per_slot = archive.groupBy("site", "medium", "ts").agg(F.max("temp").alias("temp"))
    neighbors = site_registry.where(F.col("neighbor_site").isNotNull()).select("site", "neighbor_site")
    mine = per_slot.join(neighbors, "site")
    theirs = per_slot.select(F.col("site").alias("neighbor_site"), "medium", "ts",
                             F.col("temp").alias("neighbor_temp"))
    return mine.join(theirs, ["neighbor_site", "medium", "ts"], "left").select(
        "site", "neighbor_site", "medium", "ts", "temp", "neighbor_temp")


def approx_daily_quantiles(archive: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate daily 10th, 50th and 90th percentiles per watershed and medium.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    aggregation is partial and a hot watershed never gathers its values in one
    task.  With ``accuracy`` 10,000 each returned value's rank is within 0.01%
    of the group size of the exact rank.
    """
    keys = ["watershed", "medium", "date"]
    return (
        archive.where(F.col("temp").isNotNull())
        .withColumn("date", F.to_date("ts"))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"),
             F.percentile_approx("temp", [0.1, 0.5, 0.9], accuracy).alias("_p"))
        .select(*keys, "n", F.col("_p")[0].alias("p10"), F.col("_p")[1].alias("p50"),
                F.col("_p")[2].alias("p90"))
    )


def approx_site_hours(archive: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct site-hours with data per watershed and water year.

    A HyperLogLog++ sketch per group (relative standard deviation ``rsd``)
    merges partial results, so the count never needs the distinct set itself.
    """
    hour = F.date_trunc("hour", F.col("ts")).cast("timestamp_ntz")
    return (
        add_water_year(archive.where(F.col("temp").isNotNull()))
        .groupBy("watershed", "water_year")
        .agg(F.approx_count_distinct(
            F.xxhash64(F.col("site"), F.col("medium"), hour), rsd).alias("site_hours"))
    )
