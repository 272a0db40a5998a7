"""The multi-year archive: appending seasons, site changes, upserts and pivots.

The archive is kept long (``watershed, medium, site, ts, temp``) and written
partitioned by ``watershed, medium, water_year``.  A season merge rewrites
only the partitions it touches (dynamic partition overwrite), and its rule —
the latest season wins a slot, else the archive's largest value — does not
depend on the order or number of merges, so reruns are safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtherm.functions.calendar import water_year
from streamtherm.session import deal_out, persist_for_job

ARCHIVE_COLUMNS = ["watershed", "medium", "site", "ts", "temp"]
SLOT = ["watershed", "medium", "site", "ts"]
PARTITIONS = ["watershed", "medium", "water_year"]
# Order the archive is written in: range partitioning on it gives each task a
# contiguous run of slots (few files per partition) and splits hot watersheds.
WRITE_ORDER = [*PARTITIONS, "site", "ts"]


def with_registry_watershed(season_rows: DataFrame, site_registry: DataFrame) -> DataFrame:
    """Season rows (``site, medium, season, ts, temp``) with the site's registry watershed."""
    sites = site_registry.select("site", "watershed")
    return season_rows.join(sites, "site").select("watershed", "medium", "site", "season", "ts", "temp")


def append_season(archive: DataFrame, season_rows: DataFrame) -> DataFrame:
    """Archive rows plus season rows of series the archive already has.

    New sites are dropped, nothing is deduplicated: overlapping times repeat.
    """
    known = persist_for_job(archive.select("site", "medium").distinct())
    return archive.select(*ARCHIVE_COLUMNS).unionByName(
        season_rows.join(known, ["site", "medium"], "left_semi").select(*ARCHIVE_COLUMNS))


def append_season_evolving(archive: DataFrame, season_rows: DataFrame) -> DataFrame:
    """Distinct rows of the archive and the season, new sites admitted.

    Few rows repeat, so they are compared after the shuffle only.
    """
    rows = persist_for_job(archive.select(*ARCHIVE_COLUMNS).unionByName(season_rows.select(*ARCHIVE_COLUMNS)))
    return deal_out(rows, SLOT, rows.count()).distinct()


def site_changes(archive: DataFrame, season_series: DataFrame) -> DataFrame:
    """Series (``site, medium``) that continue, are new, or are absent from a season."""
    a = archive.select("site", "medium").distinct().withColumn("_a", F.lit(True))
    s = season_series.select("site", "medium").distinct().withColumn("_s", F.lit(True))
    return a.join(s, ["site", "medium"], "full").select(
        "site", "medium",
        F.when(F.col("_a") & F.col("_s"), "continuing").when(F.col("_s"), "new")
        .otherwise("absent").alias("status"))


def merge_rows(rows: DataFrame) -> DataFrame:
    """One row per slot: the latest season's value (its null included), a rerun
    of a season winning over the stored copy; else the largest stored value.

    ``rows`` has the slot, ``season`` (null for archive rows), ``incoming``
    and ``temp``.  A slot has few rows, so they are combined after the shuffle only.
    They are put aside first, as an archive's own files may hold any number of rows.
    """
    rows = persist_for_job(rows)
    prio = F.struct(
        F.coalesce(F.col("season"), F.lit(-1)).alias("p"),
        F.col("incoming").cast("int").alias("i"),
        F.col("temp").alias("temp"),
        F.col("season").alias("season"),
    )
    return (
        deal_out(rows, SLOT, rows.count()).groupBy(*SLOT).agg(F.max(prio).alias("_w"))
        .select(*SLOT, F.col("_w.temp").alias("temp"), F.col("_w.season").alias("season"))
        .withColumn("water_year", water_year(F.col("ts")))
    )


def _write_partitions(merged: DataFrame, path: str, touched_only: bool = False) -> None:
    """Write merged slots partitioned by watershed, medium and water year.

    The rows are put aside as files first: the write then reads them from
    there (never from files it replaces), and the range partitioning samples
    them instead of recomputing the merge.
    """
    merged = persist_for_job(merged)
    writer = merged.repartitionByRange(*WRITE_ORDER).write.mode("overwrite")
    if touched_only:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*PARTITIONS).parquet(path)


def write_archive(archive: DataFrame, path: str) -> None:
    """Write an archive as the table at ``path``, one row per slot."""
    rows = archive.select(*SLOT, F.lit(None).cast("int").alias("season"),
                          F.lit(False).alias("incoming"), "temp")
    _write_partitions(merge_rows(rows), path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive table at ``path`` in its long form."""
    return spark.read.parquet(path).select(*ARCHIVE_COLUMNS)


def upsert_seasons(spark: SparkSession, path: str, season_rows: DataFrame) -> None:
    """Merge rows of one or more seasons (``watershed, medium, site, season, ts, temp``) into the table.

    Only the partitions the seasons touch are read and rewritten.
    """
    incoming = season_rows.select(*SLOT, "season", F.lit(True).alias("incoming"), "temp") \
        .withColumn("water_year", water_year(F.col("ts")))
    touched = persist_for_job(incoming.select(*PARTITIONS).distinct())
    stored = (
        spark.read.parquet(path)
        .join(touched, PARTITIONS, "left_semi")
        .select(*SLOT, "season", F.lit(False).alias("incoming"), "temp", "water_year")
    )
    _write_partitions(merge_rows(stored.unionByName(incoming).drop("water_year")), path,
                      touched_only=True)


def with_seasons(archive: DataFrame, season_rows: DataFrame) -> DataFrame:
    """Archive and season rows together, one row per slot, the latest season winning."""
    stored = archive.select(*SLOT, F.lit(None).cast("int").alias("season"), F.lit(False).alias("incoming"), "temp")
    new = season_rows.select(*SLOT, F.col("season").cast("int"), F.lit(True).alias("incoming"), "temp")
    return merge_rows(stored.unionByName(new)).select(*ARCHIVE_COLUMNS)


def select_sites(archive: DataFrame, shortlist: Sequence[str] | None = None) -> DataFrame:
    """All rows of the series that have a value; with a ``shortlist``, of listed sites only."""
    if shortlist is not None:
        archive = archive.where(F.col("site").isin(list(shortlist)))
    series = ["watershed", "medium", "site"]
    known = archive.where(F.col("temp").isNotNull()).select(*series).distinct()
    return archive.join(known, series, "left_semi").select(*ARCHIVE_COLUMNS)


def site_matrix(long_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Wide tables, one for each value of ``keys``: a row per slot with a value per site.

    ``sites`` names the table's sites in order, and ``temps`` has their values
    at the slot, null for gaps.  A table's width follows its own sites, so
    there is no limit on their number.  Of several values the largest counts.
    """
    keys = list(keys)
    tables = persist_for_job(long_rows.groupBy(*keys).agg(F.sort_array(F.collect_set("site")).alias("sites")))
    cells = (long_rows.select(*keys, "ts", "site", "temp")
             .repartition(*keys, "ts").groupBy(*keys, "ts", "site").agg(F.max("temp").alias("temp")))
    rows = cells.groupBy(*keys, "ts").agg(F.collect_list(F.struct("site", "temp")).alias("_cells"))
    # a slot gets a cell for each site of its table that it lacks, so that sorted values line up with ``sites``
    absent = F.transform(F.array_except("sites", "_cells.site"),
                         lambda site: F.struct(site.alias("site"), F.lit(None).cast("double").alias("temp")))
    line = F.sort_array(F.concat("_cells", absent))
    # one row per table, so always broadcast
    return rows.join(F.broadcast(tables), keys).select(*keys, "ts", "sites", line["temp"].alias("temps"))
