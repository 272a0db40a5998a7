"""Jobs over third-party readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtherm.operators import edits, partner
from streamtherm.plans.study import Study
from streamtherm.session import new_work_path
from streamtherm.sinks import files as sinks


def normalize_site_ids(spark: SparkSession, root: str) -> DataFrame:
    """Site code of every partner station label."""
    return Study(spark, root).site_ids


def site_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Sites reached by several partner labels."""
    return partner.site_id_collisions(Study(spark, root).site_ids)


def filter_plausible(spark: SparkSession, root: str) -> DataFrame:
    """Partner readings inside the plausible water range."""
    return edits.filter_plausible(Study(spark, root).tables.partner_series)


def partner_hourly_mean(spark: SparkSession, root: str) -> DataFrame:
    """Hourly means of partner readings per site."""
    return Study(spark, root).partner_hourly


def fill_archive_from_partner(spark: SparkSession, root: str) -> DataFrame:
    """Archive water gaps filled from partner hourly means."""
    s = Study(spark, root)
    return partner.fill_archive_from_partner(s.tables.archive_hourly, s.partner_hourly)


def combine_providers(spark: SparkSession, root: str) -> DataFrame:
    """Archive and partner hourly readings in one table, with their source."""
    s = Study(spark, root)
    return partner.combine_providers(s.tables.archive_hourly, s.partner_hourly)


def export_logger_layout(spark: SparkSession, root: str) -> DataFrame:
    """Partner hourly means in the logger-export layout, written per site."""
    rows = partner.logger_layout_rows(Study(spark, root).partner_hourly)
    sinks.write_logger_layout(rows, new_work_path(spark, "partner_logger_layout"))
    return rows


def ingest_partner_data(spark: SparkSession, root: str) -> DataFrame:
    """Whole partner job: quarantine unmapped labels, fill archive gaps, write the archive.

    The written archive keeps its air rows; the returned rows are the water rows.
    """
    s = Study(spark, root)
    out = new_work_path(spark, "partner_ingest")
    partner.unmapped_labels(s.site_ids).write.parquet(out + "/unmapped_labels")
    filled = partner.fill_archive_from_partner(s.tables.archive_hourly, s.partner_hourly)
    others = s.tables.archive_hourly.where("medium <> 'water'").withColumn("filled", F.lit(False))
    filled.unionByName(others.select(filled.columns)).write.partitionBy("watershed", "medium").parquet(out + "/archive")
    return spark.read.parquet(out + "/archive").where("medium = 'water'").select(
        "watershed", "medium", "site", "ts", "temp", "filled")

# DuckDB statements of what the partner jobs return, over the tables as views.
LABEL_SITES_SQL = """
WITH labels AS (
  SELECT DISTINCT station_label,
         upper(regexp_replace(station_label, '^\\s+|\\s+$', '', 'g')) AS norm
  FROM partner_series),
al AS (
  SELECT upper(regexp_replace(alias, '^\\s+|\\s+$', '', 'g')) AS norm, min(site) AS site
  FROM site_aliases GROUP BY 1),
codes AS (SELECT DISTINCT site FROM site_registry)
SELECT l.station_label, coalesce(al.site, c.site, p.site) AS site,
       CASE WHEN al.site IS NOT NULL THEN 'alias' WHEN c.site IS NOT NULL THEN 'code'
            WHEN p.site IS NOT NULL THEN 'prefix' ELSE 'none' END AS rule
FROM labels l
LEFT JOIN al ON al.norm = l.norm
LEFT JOIN codes c ON c.site = l.norm
LEFT JOIN codes p ON p.site = regexp_extract(l.norm, '^([^._]*)', 1)
"""

LABEL_COLLISIONS_SQL = f"""
WITH ids AS ({LABEL_SITES_SQL})
SELECT site, CAST(count(DISTINCT station_label) AS INTEGER) AS n_labels,
       list_sort(list(DISTINCT station_label)) AS labels
FROM ids WHERE site IS NOT NULL GROUP BY site HAVING count(DISTINCT station_label) >= 2
"""

PLAUSIBLE_SQL = """
SELECT provider, station_label, obs_date, obs_time, temp_c
FROM partner_series WHERE temp_c > 0 AND temp_c < 30
"""

PARTNER_HOURLY_SQL = f"""
WITH ids AS ({LABEL_SITES_SQL}),
p AS (
  SELECT i.site, temp_c,
         regexp_extract(obs_date, '^\\s*(\\d{{1,2}})/(\\d{{1,2}})/(\\d{{2}})\\s*$', ['m', 'd', 'y']) AS d,
         regexp_extract(obs_time, '^\\s*(\\d{{1,2}}):(\\d{{2}})\\s*([AaPp][Mm])\\s*$', ['h', 'mi', 'ap']) AS t
  FROM partner_series s JOIN ids i USING (station_label)
  WHERE i.site IS NOT NULL AND temp_c > 0 AND temp_c < 30),
timed AS (
  SELECT site, temp_c,
         TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:00',
             CASE WHEN CAST(d.y AS INTEGER) >= 69 THEN 1900 ELSE 2000 END + CAST(d.y AS INTEGER),
             CAST(d.m AS INTEGER), CAST(d.d AS INTEGER),
             CAST(t.h AS INTEGER) % 12 + CASE WHEN upper(t.ap) = 'PM' THEN 12 ELSE 0 END,
             CAST(t.mi AS INTEGER)) AS TIMESTAMP) AS ts
  FROM p
  WHERE d.y <> '' AND t.h <> '' AND CAST(t.h AS INTEGER) BETWEEN 1 AND 12)
SELECT site, date_trunc('hour', ts) AS ts, avg(temp_c) AS temp, count(*) AS n
FROM timed WHERE ts IS NOT NULL GROUP BY 1, 2
"""

FILL_FROM_PARTNER_SQL = f"""
WITH h AS ({PARTNER_HOURLY_SQL})
SELECT a.watershed, a.medium, a.site, a.ts, coalesce(a.temp, h.temp) AS temp,
       (a.temp IS NULL AND h.temp IS NOT NULL) AS filled
FROM archive_hourly a LEFT JOIN h ON h.site = a.site AND h.ts = a.ts
WHERE a.medium = 'water'
"""

COMBINED_SQL = f"""
WITH h AS ({PARTNER_HOURLY_SQL})
SELECT site, ts, temp, 'archive' AS source FROM archive_hourly WHERE medium = 'water'
UNION ALL
SELECT site, ts, temp, 'partner' AS source FROM h
"""

LOGGER_LAYOUT_SQL = f"""
WITH h AS ({PARTNER_HOURLY_SQL})
SELECT site, row_number() OVER (PARTITION BY site ORDER BY ts) AS n,
       strftime(ts, '%m/%d/%Y %I:%M:%S %p') AS Date, temp AS WT
FROM h
"""

PARTNER_ORACLES: dict[str, str] = {
    "export_logger_layout": LOGGER_LAYOUT_SQL,
    "normalize_site_ids": LABEL_SITES_SQL,
    "site_id_collisions": LABEL_COLLISIONS_SQL,
    "filter_plausible": PLAUSIBLE_SQL,
    "partner_hourly_mean": PARTNER_HOURLY_SQL,
    "fill_archive_from_partner": FILL_FROM_PARTNER_SQL,
    "ingest_partner_data": FILL_FROM_PARTNER_SQL,
    "combine_providers": COMBINED_SQL,
}
