"""Publication jobs: partner exports of the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamtherm.operators import edits
from streamtherm.plans.study import Study
from streamtherm.session import new_work_path
from streamtherm.sinks import files as sinks


def _active(s: Study) -> DataFrame:
    return edits.drop_retired_sites(s.tables.archive_hourly, s.tables.site_registry)


def export_timestamped(spark: SparkSession, root: str) -> DataFrame:
    """Timestamped export per active site since its watershed's share date."""
    s = Study(spark, root)
    rows = sinks.timestamped_rows(_active(s), s.tables.study_settings)
    sinks.write_timestamped(rows, new_work_path(spark, "export_timestamped"))
    return rows.drop("ts")


def export_water_year(spark: SparkSession, root: str) -> DataFrame:
    """Water-year export per active site, gaps kept as empty fields."""
    s = Study(spark, root)
    rows = sinks.water_year_rows(_active(s))
    sinks.write_water_year(rows, new_work_path(spark, "export_water_year"))
    return rows.drop("ts")


def publish_partner_exports(spark: SparkSession, root: str) -> DataFrame:
    """Writes both partner exports per active site; returns the water-year rows."""
    s = Study(spark, root)
    active = _active(s)
    out = new_work_path(spark, "publish")
    sinks.write_timestamped(sinks.timestamped_rows(active, s.tables.study_settings),
                            out + "/timestamped")
    rows = sinks.water_year_rows(active)
    sinks.write_water_year(rows, out + "/water_year")
    return rows.drop("ts")


# DuckDB statements of the partner exports, over the tables as views.
_ACTIVE_ARCHIVE_SQL = """
WITH active AS (
  SELECT a.* FROM archive_hourly a
  WHERE NOT EXISTS (SELECT 1 FROM site_registry r WHERE r.site = a.site AND r.retired))
"""

TIMESTAMPED_SQL = _ACTIVE_ARCHIVE_SQL + """
SELECT a.site, a.medium,
       strftime(a.ts, '%m/%d/%Y ') || CAST(hour(a.ts) AS VARCHAR) || strftime(a.ts, ':%M') AS Timestamp,
       CAST(round_even(CAST(CAST(a.temp AS VARCHAR) AS DECIMAL(38, 12)), 1) AS DOUBLE) AS Temp_C
FROM active a JOIN study_settings st USING (watershed)
WHERE a.temp IS NOT NULL AND CAST(a.ts AS DATE) >= st.share_since
"""

WATER_YEAR_EXPORT_SQL = _ACTIVE_ARCHIVE_SQL + """
SELECT site, medium,
       CAST(year(ts) + CASE WHEN month(ts) >= 10 THEN 1 ELSE 0 END AS INTEGER) AS WaterYear,
       strftime(ts, '%Y-%m-%d') AS Date, CAST(hour(ts) AS VARCHAR) || strftime(ts, ':%M') AS Time,
       temp AS Temp_C
FROM active
"""

PUBLISH_ORACLES: dict[str, str] = {
    "export_timestamped": TIMESTAMPED_SQL,
    "export_water_year": WATER_YEAR_EXPORT_SQL,
    "publish_partner_exports": WATER_YEAR_EXPORT_SQL,
}
