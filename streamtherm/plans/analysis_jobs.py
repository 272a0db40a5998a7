"""Jobs for planning, reviews and climate studies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamtherm.operators import analysis, archive
from streamtherm.operators.seasons import DEFAULT_SEASONS
from streamtherm.plans.archive_jobs import ARCHIVE_GRID_SQL, regrid_archive
from streamtherm.plans.partner_jobs import PARTNER_HOURLY_SQL
from streamtherm.plans.season_jobs import REBUILD_SQL, SEASON_CHAIN_SQL
from streamtherm.plans.study import Study
from streamtherm.session import new_work_path, persist_for_job
from streamtherm.sinks import files as sinks


def _whole_record(spark: SparkSession, root: str) -> DataFrame:
    """The archive with every cleaned season merged in, without writing it."""
    s = Study(spark, root)
    return archive.with_seasons(s.tables.archive_hourly, s.season_rows(s.stacked, DEFAULT_SEASONS))


def archive_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Every gap in the archive, its length and how much of it third-party readings could fill."""
    s = Study(spark, root)
    return analysis.archive_gaps(regrid_archive(spark, root), s.tables.study_settings, s.partner_hourly)


def daily_temperatures(spark: SparkSession, root: str) -> DataFrame:
    """Daily water temperatures of each site with the seven-day mean of daily maxima."""
    return analysis.daily_temperatures(_whole_record(spark, root))


def warming_trends(spark: SparkSession, root: str) -> DataFrame:
    """How fast each site's water warms or cools over the years, month by month."""
    return analysis.warming_trends(persist_for_job(daily_temperatures(spark, root)))


def publish_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the shared values that merging the cleaned seasons changes in the archive."""
    t = Study(spark, root).tables
    rows = persist_for_job(analysis.archive_changes(t.archive_hourly, _whole_record(spark, root), t.site_registry, t.study_settings))
    sinks.write_corrections(rows, new_work_path(spark, "corrections"))
    return rows


def air_water_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """How strongly each site's water follows the air, from daily means."""
    return analysis.air_water_sensitivity(_whole_record(spark, root))


def decision_slices(spark: SparkSession, root: str) -> DataFrame:
    """Readings to look at when setting or checking deployment bounds and bad ranges."""
    s = Study(spark, root)
    t = s.tables
    return analysis.decision_slices(s.stitched, s.stacked, s.windows, t.deployment_bounds, t.edit_marks, t.site_registry)


# DuckDB statements of what these jobs return, over the tables as views.
GAPS_SQL = f"""
WITH grid AS ({ARCHIVE_GRID_SQL}), partner AS ({PARTNER_HOURLY_SQL}),
slots AS (
  SELECT *, temp IS NULL AS missing,
         lag(temp IS NULL) OVER (PARTITION BY watershed, medium, site ORDER BY ts) AS missing_before
  FROM grid),
numbered AS (
  SELECT *, count(*) FILTER (WHERE missing IS DISTINCT FROM missing_before)
              OVER (PARTITION BY watershed, medium, site ORDER BY ts) AS run
  FROM slots)
SELECT watershed, medium, site, min(ts) AS gap_start, max(ts) AS gap_end, count(*) AS n_slots,
       count(*) FILTER (WHERE medium = 'water' AND EXISTS (
         SELECT 1 FROM partner p WHERE p.site = numbered.site AND p.ts = numbered.ts)) AS n_fillable
FROM numbered WHERE missing GROUP BY watershed, medium, site, run
"""
DAILY_SQL = f"""
WITH whole AS ({REBUILD_SQL}),
daily AS (
  SELECT watershed, site, CAST(ts AS DATE) AS date, count(*) AS n_values, min(temp) AS min_temp,
         avg(temp) AS mean_temp, max(temp) AS max_temp
  FROM whole WHERE medium = 'water' AND temp IS NOT NULL GROUP BY ALL)
SELECT d.*, (SELECT CASE WHEN count(*) = 7 THEN avg(e.max_temp) END FROM daily e
             WHERE e.watershed = d.watershed AND e.site = d.site AND e.date BETWEEN d.date - 3 AND d.date + 3) AS max_7day
FROM daily d
"""
TRENDS_SQL = f"""
WITH days AS ({DAILY_SQL}),
months AS (
  SELECT watershed, site, CAST(month(date) AS INTEGER) AS month, CAST(year(date) AS INTEGER) AS year, avg(mean_temp) AS value
  FROM days GROUP BY ALL HAVING count(*) = day(last_day(min(date)))),
slopes AS (
  SELECT a.watershed, a.site, a.month, median((b.value - a.value) / (b.year - a.year)) AS trend
  FROM months a JOIN months b ON b.watershed = a.watershed AND b.site = a.site AND b.month = a.month AND b.year > a.year
  GROUP BY ALL)
SELECT m.watershed, m.site, m.month, count(*) AS n_years, min(m.year) AS first_year, max(m.year) AS last_year,
       avg(m.value) AS mean_temp, any_value(s.trend) AS trend
FROM months m JOIN slopes s USING (watershed, site, month) GROUP BY ALL
"""
CORRECTIONS_SQL = f"""
WITH whole AS ({REBUILD_SQL}),
old AS (SELECT watershed, medium, site, ts, max(temp) AS temp FROM archive_hourly GROUP BY ALL),
pairs AS (
  SELECT watershed, medium, site, ts, o.temp AS old_temp, n.temp AS new_temp
  FROM old o FULL JOIN whole n USING (watershed, medium, site, ts))
SELECT watershed, medium, site, ts,
       CASE WHEN old_temp IS NULL THEN 'added' WHEN new_temp IS NULL THEN 'removed' ELSE 'changed' END AS change, old_temp, new_temp
FROM pairs p JOIN study_settings s USING (watershed)
WHERE CAST(ts AS DATE) >= share_since AND NOT EXISTS (SELECT 1 FROM site_registry r WHERE r.site = p.site AND r.retired)
  AND ((old_temp IS NULL) <> (new_temp IS NULL) OR abs(old_temp - new_temp) >= 0.000001)
"""
SENSITIVITY_SQL = f"""
WITH whole AS ({REBUILD_SQL}),
means AS (
  SELECT watershed, site, medium, CAST(ts AS DATE) AS date, avg(temp) AS temp
  FROM whole WHERE temp IS NOT NULL GROUP BY ALL),
days AS (
  SELECT w.watershed, w.site, w.temp AS y, a.temp AS x
  FROM means w JOIN means a USING (watershed, site, date) WHERE w.medium = 'water' AND a.medium = 'air'),
sums AS (
  SELECT watershed, site, count(*) AS n, avg(x) AS mx, avg(y) AS my, covar_pop(y, x) AS xy, var_pop(x) AS xx, var_pop(y) AS yy,
         min(x) < max(x) AS xs, min(y) < max(y) AS ys
  FROM days GROUP BY watershed, site)
SELECT watershed, site, n AS n_days, CASE WHEN xs THEN xy / xx END AS slope,
       CASE WHEN xs THEN my - xy / xx * mx END AS intercept, CASE WHEN xs AND ys THEN xy * xy / xx / yy END AS r2
FROM sums
"""
SLICES_SQL = SEASON_CHAIN_SQL + """,
anchors AS (
  SELECT site, medium, season, 'deployment' AS slice, NULL AS mark_id, first_valid_ts AS at, 1 AS days FROM bounds
  UNION ALL SELECT site, medium, season, 'recovery', NULL, last_valid_ts, 1 FROM bounds
  UNION ALL SELECT site, medium, season, 'range_start', mark_id, least(start_ts, coalesce(end_ts, start_ts)), 7
            FROM edit_marks WHERE kind = 'range'
  UNION ALL SELECT site, medium, season, 'range_end', mark_id, greatest(start_ts, end_ts), 7
            FROM edit_marks WHERE kind = 'range' AND end_ts IS NOT NULL),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY site, medium, season ORDER BY ts) AS rn FROM stitched),
slice_starts AS (
  SELECT a.site, a.medium, a.season, a.slice, a.mark_id, a.days * w.obs_per_day AS n, min(o.rn) AS first_rn
  FROM anchors a JOIN series w USING (site, medium, season)
  JOIN ordered o ON o.site = a.site AND o.medium = a.medium AND o.season = a.season AND CAST(o.ts AS DATE) = CAST(a.at AS DATE)
  GROUP BY ALL),
stacked AS (SELECT * FROM clean_water UNION ALL SELECT * FROM clean_air)
SELECT o.site, o.medium, o.season, f.slice, CAST(f.mark_id AS BIGINT) AS mark_id, o.ts, o.temp, n.temp AS neighbor_temp
FROM slice_starts f
JOIN ordered o ON o.site = f.site AND o.medium = f.medium AND o.season = f.season AND o.rn BETWEEN f.first_rn AND f.first_rn + f.n - 1
LEFT JOIN site_registry r ON r.site = o.site
LEFT JOIN stacked n ON n.site = r.neighbor_site AND n.medium = o.medium AND n.season = o.season AND n.ts = o.ts
"""

ANALYSIS_ORACLES: dict[str, str] = {
    "archive_gaps": GAPS_SQL,
    "daily_temperatures": DAILY_SQL,
    "air_water_sensitivity": SENSITIVITY_SQL,
    "decision_slices": SLICES_SQL,
    "warming_trends": TRENDS_SQL,
    "publish_corrections": CORRECTIONS_SQL,
}
