"""Jobs over the multi-year archive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtherm.operators import archive, edits, normalize, quality
from streamtherm.operators.seasons import slot_grid
from streamtherm.operators.splice import align_to_grid
from streamtherm.plans.study import Study
from streamtherm.session import persist_for_job

ARCHIVE_SERIES = ["watershed", "medium", "site"]
# The span the archive grid covers: October 1, 2014 through August 31, 2021.
ARCHIVE_START = dt.date(2014, 10, 1)
ARCHIVE_END = dt.date(2021, 8, 31)


def add_water_year(spark: SparkSession, root: str) -> DataFrame:
    """Archive rows labelled with their water year."""
    return normalize.add_water_year(Study(spark, root).tables.archive_hourly)


def select_sites(spark: SparkSession, root: str, shortlist: list[str] | None = None) -> DataFrame:
    """Archive rows of the series that have a value, of all sites or a shortlist."""
    return archive.select_sites(Study(spark, root).tables.archive_hourly, shortlist)


def drop_retired_sites(spark: SparkSession, root: str) -> DataFrame:
    """Archive rows without retired sites."""
    t = Study(spark, root).tables
    return edits.drop_retired_sites(t.archive_hourly, t.site_registry)


def trim_to_observed(spark: SparkSession, root: str) -> DataFrame:
    """Archive series cut strictly inside their first and last non-null reading."""
    return edits.trim_to_observed(Study(spark, root).tables.archive_hourly, ARCHIVE_SERIES)


def threshold_exceedances(spark: SparkSession, root: str) -> DataFrame:
    """Archived water readings above 25 C."""
    return quality.threshold_exceedances(Study(spark, root).tables.archive_hourly)


def first_warm_days(spark: SparkSession, root: str, n_days: int = 1) -> DataFrame:
    """Water readings of the day on which a site first passes 25 C in a water year.

    Reviewers look at these slices to tell a dry logger from a warm stream.
    """
    rows = Study(spark, root).tables.archive_hourly
    starts = (
        normalize.add_water_year(rows.where((F.col("medium") == "water") & (F.col("temp") > quality.WARM_LIMIT)))
        .groupBy(*ARCHIVE_SERIES, "water_year").agg(F.to_date(F.min("ts")).alias("first_day"))
    )
    return quality.slice_days(rows, starts, ARCHIVE_SERIES, n_days)


def first_warm_weeks(spark: SparkSession, root: str) -> DataFrame:
    """Water readings of the seven days from a site's first above 25 C in a water year."""
    return first_warm_days(spark, root, n_days=7)


def observation_extent(spark: SparkSession, root: str) -> DataFrame:
    """First and last observation and years spanned per archive series."""
    return quality.observation_extent(Study(spark, root).tables.archive_hourly, ARCHIVE_SERIES)


def series_summary(spark: SparkSession, root: str) -> DataFrame:
    """Counts and quartiles per site, medium and water year."""
    return quality.series_summary(Study(spark, root).tables.archive_hourly)


def duplicate_slots(spark: SparkSession, root: str) -> DataFrame:
    """Archive slots still holding several different rows."""
    return quality.duplicate_slots(Study(spark, root).tables.archive_hourly)


def align_with_neighbor(spark: SparkSession, root: str) -> DataFrame:
    """Each site's archive value beside its neighbor's."""
    t = Study(spark, root).tables
    return quality.align_with_neighbor(t.archive_hourly, t.site_registry)


def approx_daily_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate daily percentiles per watershed and medium."""
    return quality.approx_daily_quantiles(Study(spark, root).tables.archive_hourly)


def approx_site_hours(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct site-hours with data per watershed and water year."""
    return quality.approx_site_hours(Study(spark, root).tables.archive_hourly)


def regrid_archive(spark: SparkSession, root: str, start: dt.date = ARCHIVE_START,
                   end: dt.date = ARCHIVE_END) -> DataFrame:
    """Every slot of each archive series over the archive span, gaps as nulls.

    The grid is generated per series on the executors and merged with the
    archive rows in one aggregation; repeated rows collapse to the largest
    non-null value.
    """
    t = Study(spark, root).tables
    rate = F.broadcast(t.study_settings.select("watershed", "obs_per_day"))
    series = (
        t.archive_hourly.select(*ARCHIVE_SERIES).distinct().join(rate, "watershed")
        .withColumn("start_date", F.lit(start)).withColumn("end_date", F.lit(end))
    )
    grid = slot_grid(persist_for_job(series), ARCHIVE_SERIES)
    values = t.archive_hourly.select(*ARCHIVE_SERIES, "ts", F.lit(0).alias("priority"), "temp")
    return align_to_grid(grid, values, ARCHIVE_SERIES).drop("priority")

# DuckDB statements of what the archive jobs return, over the tables as views.
WATER_YEAR_SQL = """
SELECT watershed, medium, site, ts, temp,
       CAST(year(ts) + CASE WHEN month(ts) >= 10 THEN 1 ELSE 0 END AS INTEGER) AS water_year
FROM archive_hourly
"""

ACTIVE_SITES_SQL = """
SELECT a.watershed, a.medium, a.site, a.ts, a.temp
FROM archive_hourly a
WHERE NOT EXISTS (SELECT 1 FROM site_registry r WHERE r.site = a.site AND r.retired)
"""

OBSERVED_SPAN_SQL = """
WITH span AS (
  SELECT watershed, medium, site,
         min(ts) FILTER (WHERE temp IS NOT NULL) AS lo,
         max(ts) FILTER (WHERE temp IS NOT NULL) AS hi
  FROM archive_hourly GROUP BY watershed, medium, site)
SELECT a.watershed, a.medium, a.site, a.ts, a.temp
FROM archive_hourly a JOIN span s USING (watershed, medium, site)
WHERE a.ts > s.lo AND a.ts < s.hi
"""

WARM_WATER_SQL = """
SELECT watershed, site, ts, temp FROM archive_hourly WHERE medium = 'water' AND temp > 25
"""

WARM_SLICES_SQL = """
WITH warm AS (
  SELECT watershed, medium, site,
         CAST(year(ts) + CASE WHEN month(ts) >= 10 THEN 1 ELSE 0 END AS INTEGER) AS water_year,
         CAST(min(ts) AS DATE) AS first_day
  FROM archive_hourly WHERE medium = 'water' AND temp > 25 GROUP BY 1, 2, 3, 4)
SELECT a.*, w.water_year, w.first_day
FROM archive_hourly a JOIN warm w USING (watershed, medium, site)
WHERE date_diff('day', w.first_day, CAST(a.ts AS DATE)) BETWEEN 0 AND {last_day}
"""

EXTENT_SQL = """
WITH e AS (
  SELECT watershed, medium, site,
         min(ts) FILTER (WHERE temp IS NOT NULL) AS first_ts,
         max(ts) FILTER (WHERE temp IS NOT NULL) AS last_ts
  FROM archive_hourly GROUP BY watershed, medium, site)
SELECT watershed, medium, site, first_ts, last_ts,
       CAST(year(first_ts) AS INTEGER) AS first_year, CAST(year(last_ts) AS INTEGER) AS last_year,
       CAST(year(last_ts) - year(first_ts) + 1 AS INTEGER) AS n_years
FROM e WHERE first_ts IS NOT NULL
"""

WATER_YEAR_SUMMARY_SQL = """
SELECT site, medium,
       CAST(year(ts) + CASE WHEN month(ts) >= 10 THEN 1 ELSE 0 END AS INTEGER) AS water_year,
       count(*) AS n_rows, count(temp) AS n_values, count(*) - count(temp) AS n_null,
       min(temp) AS min, quantile_cont(temp, 0.25) AS q1, quantile_cont(temp, 0.5) AS median,
       quantile_cont(temp, 0.75) AS q3, max(temp) AS max, avg(temp) AS mean
FROM archive_hourly GROUP BY 1, 2, 3
"""

DUPLICATE_SLOTS_SQL = """
SELECT watershed, medium, site, ts, count(*) AS n_distinct,
       count(*) FILTER (WHERE temp IS NULL) AS n_null
FROM (SELECT DISTINCT watershed, medium, site, ts, temp FROM archive_hourly)
GROUP BY watershed, medium, site, ts HAVING count(*) > 1
"""

NEIGHBOR_SQL = """
WITH s AS (SELECT site, medium, ts, max(temp) AS temp FROM archive_hourly GROUP BY site, medium, ts)
SELECT s.site, r.neighbor_site, s.medium, s.ts, s.temp, n.temp AS neighbor_temp
FROM s JOIN site_registry r ON r.site = s.site AND r.neighbor_site IS NOT NULL
LEFT JOIN s n ON n.site = r.neighbor_site AND n.medium = s.medium AND n.ts = s.ts
"""

ARCHIVE_GRID_SQL = """
WITH series AS (
  SELECT DISTINCT a.watershed, a.medium, a.site, st.obs_per_day
  FROM archive_hourly a JOIN study_settings st USING (watershed)),
grid AS (
  SELECT watershed, medium, site,
         unnest(generate_series(TIMESTAMP '2014-10-01 00:00:00', TIMESTAMP '2021-08-31 23:59:59',
                                to_minutes(CAST(1440 // obs_per_day AS BIGINT)))) AS ts
  FROM series),
vals AS (SELECT watershed, medium, site, ts, max(temp) AS temp
         FROM archive_hourly GROUP BY watershed, medium, site, ts)
SELECT g.watershed, g.medium, g.site, g.ts, v.temp
FROM grid g LEFT JOIN vals v USING (watershed, medium, site, ts)
"""

SELECTED_SITES_SQL = """
SELECT a.* FROM archive_hourly a
WHERE EXISTS (SELECT 1 FROM archive_hourly b WHERE b.watershed = a.watershed AND b.medium = a.medium
              AND b.site = a.site AND b.temp IS NOT NULL)
"""

ARCHIVE_ORACLES: dict[str, str] = {
    "select_sites": SELECTED_SITES_SQL,
    "add_water_year": WATER_YEAR_SQL,
    "drop_retired_sites": ACTIVE_SITES_SQL,
    "trim_to_observed": OBSERVED_SPAN_SQL,
    "threshold_exceedances": WARM_WATER_SQL,
    "first_warm_days": WARM_SLICES_SQL.format(last_day=0),
    "first_warm_weeks": WARM_SLICES_SQL.format(last_day=6),
    "observation_extent": EXTENT_SQL,
    "series_summary": WATER_YEAR_SUMMARY_SQL,
    "duplicate_slots": DUPLICATE_SLOTS_SQL,
    "align_with_neighbor": NEIGHBOR_SQL,
    "regrid_archive": ARCHIVE_GRID_SQL,
}
