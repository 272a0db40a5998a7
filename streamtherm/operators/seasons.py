"""Season windows, candidate files, file selection and the season grid.

A season ``Y`` of a site runs from its watershed's ``season_begin`` in year
``Y`` to ``season_end`` in year ``Y + 1``, both days included; some seasons
are longer than a year, so consecutive seasons overlap.  A *series* is one
``(site, medium, season)``.

Everything here works on small per-file or per-series tables (one row per
file, per series or per decision).  Readings only enter in
:func:`clip_to_season`, where the per-file table is joined to them —
broadcast by their size, so the large side is never shuffled for it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtherm.functions.calendar import season_end, season_start
from streamtherm.operators.decisions import current_picks
from streamtherm.session import persist_for_job

SERIES = ["site", "medium", "season"]
# Seasons a catalog is matched against when no list is given.
DEFAULT_SEASONS = (2021, 2022, 2023)
# Grid slots that one task generates.
SLOTS_PER_TASK = 500_000

SETTING_COLUMNS = ["watershed", "season_begin", "season_end", "obs_per_day", "time_fix"]


def settings_table(study_settings: DataFrame) -> DataFrame:
    """Per-watershed settings; one row per watershed, so always broadcast."""
    return F.broadcast(study_settings.select(*SETTING_COLUMNS, "share_since"))


def with_windows(keys: DataFrame, site_registry: DataFrame, study_settings: DataFrame) -> DataFrame:
    """Add each row's season window and watershed settings.

    ``keys`` needs ``site`` and ``season``.  The watershed comes from the site
    registry; rows of unregistered sites are dropped.  Adds ``watershed``,
    ``start_date``, ``end_date``, ``obs_per_day``, ``time_fix``, ``share_since``.
    """
    sites = site_registry.select("site", F.col("watershed"))
    return (
        keys.join(sites, "site")
        .join(settings_table(study_settings), "watershed")
        .withColumn("start_date", season_start(F.col("season"), F.col("season_begin")))
        .withColumn("end_date", season_end(F.col("season"), F.col("season_end")))
        .drop("season_begin", "season_end")
    )


def season_candidates(coverage: DataFrame, site_registry: DataFrame, study_settings: DataFrame,
                      seasons: Sequence[int] = DEFAULT_SEASONS) -> DataFrame:
    """Files whose readings reach into each season window of their site.

    One row per ``(site, medium, season, file_id)`` where the file's first to
    last reading date overlaps the window, with ``n_candidates`` files for
    the series.  Files match sites by equal code, never by substring.
    """
    per_season = coverage.select(
        "file_id", "site", "medium", "first_date", "last_date",
        F.explode(F.array(*[F.lit(int(s)) for s in seasons])).alias("season"),
    )
    w = Window.partitionBy(*SERIES)
    return (
        with_windows(per_season, site_registry, study_settings)
        .where((F.col("first_date") <= F.col("end_date")) & (F.col("last_date") >= F.col("start_date")))
        .select(*SERIES, "file_id")
        .withColumn("n_candidates", F.count(F.lit(1)).over(w).cast("int"))
    )


def select_files(candidates: DataFrame, file_picks: DataFrame) -> DataFrame:
    """Files that make up each series, in splice order.

    A series with any pick takes its current picks (a position whose current
    pick is null holds no file); otherwise a sole candidate is taken at
    position 1; otherwise the series is reported once as unresolved.
    """
    picks = current_picks(file_picks)
    picked = picks.where(F.col("file_id").isNotNull()).select(
        *SERIES, F.col("position").cast("int"), "file_id", F.lit("picked").alias("source"))
    picked_series = picks.select(*SERIES).distinct()
    unpicked = (
        candidates.groupBy(*SERIES)
        .agg(F.count(F.lit(1)).alias("n"), F.min("file_id").alias("only_file"))
        .join(picked_series, SERIES, "left_anti")
    )
    sole = unpicked.where(F.col("n") == 1).select(
        *SERIES, F.lit(1).cast("int").alias("position"), F.col("only_file").alias("file_id"),
        F.lit("sole").alias("source"))
    unresolved = unpicked.where(F.col("n") > 1).select(
        *SERIES, F.lit(None).cast("int").alias("position"), F.lit(None).cast("bigint").alias("file_id"),
        F.lit("unresolved").alias("source"))
    return picked.unionByName(sole).unionByName(unresolved)


def selected_files(selection: DataFrame) -> DataFrame:
    """Selection rows that name a file."""
    return selection.where(F.col("file_id").isNotNull()).select(*SERIES, "position", "file_id")


def series_windows(selection: DataFrame, site_registry: DataFrame,
                   study_settings: DataFrame) -> DataFrame:
    """One row per selected series with its window and watershed settings."""
    return with_windows(selection.select(*SERIES).distinct(), site_registry, study_settings)


def clip_to_season(selection: DataFrame, readings: DataFrame, site_registry: DataFrame,
                   study_settings: DataFrame) -> DataFrame:
    """Readings of each selected file that fall on a date of the season window.

    A file picked for two overlapping seasons appears under both.
    """
    picks = persist_for_job(
        with_windows(selected_files(selection), site_registry, study_settings)
        .select(*SERIES, "position", "file_id", "start_date", "end_date")
    )
    day = F.to_date("ts")
    return (
        readings.select("file_id", "seq", "ts", "temp")
        .join(picks, "file_id")
        .where((day >= F.col("start_date")) & (day <= F.col("end_date")))
        .select(*SERIES, "position", "file_id", "seq", "ts", "temp")
    )


def slot_grid(windows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every regular slot of each window: ``keys`` plus ``ts``.

    ``windows`` needs ``start_date``, ``end_date`` and ``obs_per_day``.  Wall
    clock: every day has all of its slots.  The grid is generated on the
    executors from the one-row-per-window table, so no slot ever passes
    through the driver.  The windows fit in one small file, so they are dealt
    out first, to as many tasks as their slots need; they are read twice for it.
    """
    n_days = F.datediff(F.col("end_date"), F.col("start_date")) + 1
    n_slots = n_days * F.col("obs_per_day")
    step = (F.lit(1440) / F.col("obs_per_day")).cast("int")
    windows = windows.where(F.col("end_date") >= F.col("start_date"))
    total = windows.agg(F.sum(n_slots)).first()[0] or 0
    return (
        windows.repartition(1 + total // SLOTS_PER_TASK)
        .select(*keys, "start_date", step.alias("_step"),
                F.explode(F.sequence(F.lit(0), n_slots - 1)).alias("_i"))
        .select(*keys, F.timestamp_add("MINUTE", F.col("_i") * F.col("_step"),
                                       F.col("start_date").cast("timestamp_ntz")).alias("ts"))
    )


def time_grid(selection: DataFrame, site_registry: DataFrame, study_settings: DataFrame) -> DataFrame:
    """All slots of each selected series' season window."""
    return slot_grid(series_windows(selection, site_registry, study_settings), SERIES)


def fill_time_series(clipped: DataFrame, windows: DataFrame) -> DataFrame:
    """Each clipped file's distinct readings on its series grid, by exact time.

    Gaps are null, off-grid readings vanish, and a slot with two different
    values appears once per value.  Files meet their windows before the slots
    are generated: Spark takes a grid to be as small as its windows, and would
    broadcast it.
    """
    file = [*SERIES, "file_id"]
    files = persist_for_job(clipped.select(*file).distinct().join(windows, SERIES))
    values = clipped.select(*file, "ts", "temp").repartition(*file, "ts").distinct()
    return slot_grid(files, file).join(values, [*file, "ts"], "left").select(*file, "ts", "temp")


def late_file_seasons(candidates: DataFrame, files: DataFrame, file_picks: DataFrame) -> DataFrame:
    """Series with candidate files received after the series' last pick decision."""
    closed = file_picks.groupBy(*SERIES).agg(F.max("decided_at").alias("closed_at"))
    received = files.select("file_id", "received_at")
    return (
        candidates.join(received, "file_id")
        .join(closed, SERIES)
        .where(F.col("received_at") > F.col("closed_at"))
        .groupBy(*SERIES, "closed_at")
        .agg(F.count(F.lit(1)).cast("int").alias("n_late"),
             F.min("received_at").alias("first_late"))
        .select(*SERIES, "closed_at", "n_late", "first_late")
    )


def clip_to_first_season(readings: DataFrame, begin: str = "06-01", end: str = "08-31") -> DataFrame:
    """Each file's readings in the season that starts in the year of its first reading.

    The window runs from ``begin`` (``MM-dd``) of that year to ``end`` of the
    next, both days included; a file left with fewer than two readings is
    skipped.  Hours are labelled 1-24, midnight being 24 of the same date.
    This is the single-file cleaning of sites that have one download a
    season, where no reviewer picks files.  Per-file windows and counts are
    small tables joined back by their size, so readings are not
    shuffled for them.
    """
    first_year = F.year(F.min("ts"))
    windows = persist_for_job(
        readings.groupBy("file_id").agg(first_year.alias("_y")).select(
            "file_id",
            season_start(F.col("_y"), F.lit(begin)).alias("_from"),
            season_end(F.col("_y"), F.lit(end)).alias("_to")))
    day = F.to_date("ts")
    kept = (readings.join(windows, "file_id")
            .where((day >= F.col("_from")) & (day <= F.col("_to")))
            .drop("_from", "_to"))
    enough = persist_for_job(
        kept.groupBy("file_id").count().where(F.col("count") > 1).select("file_id"))
    hour = F.hour("ts")
    return kept.join(enough, "file_id", "left_semi").select(
        "file_id", "site", "medium", "seq", "ts", day.alias("date"),
        F.when(hour == 0, 24).otherwise(hour).alias("hour"), "temp")
