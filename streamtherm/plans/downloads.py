"""Jobs over the downloaded files: catalog, parsing and per-file reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamtherm.operators import catalog as cat
from streamtherm.operators import normalize, quality, resample, seasons
from streamtherm.plans.study import Study
from streamtherm.sources import logger_text


def catalog_logger_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per downloaded file: site, medium, layout, unit and line count."""
    return Study(spark, root).catalog.select(*logger_text.CATALOG_COLUMNS)


def detect_timestamp_formats(spark: SparkSession, root: str) -> DataFrame:
    """Timestamp format of each logger export, from its first record."""
    return logger_text.timestamp_formats(Study(spark, root).catalog)


def raw_readings(spark: SparkSession, root: str) -> DataFrame:
    """Every file, whatever its layout, as timed Celsius readings."""
    return logger_text.readings_from_parsed(Study(spark, root).parsed)


def unparsed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines after each file's preamble that give no reading, with the reason."""
    return logger_text.unparsed_from_parsed(Study(spark, root).parsed)


def file_coverage(spark: SparkSession, root: str) -> DataFrame:
    """First and last reading and reading count of each file."""
    return Study(spark, root).coverage


def unit_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Logger files whose header unit disagrees with the 45-degree rule."""
    return logger_text.unit_mismatches(Study(spark, root).catalog)


def duplicate_files(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of files with identical lines."""
    return cat.duplicate_files(Study(spark, root).tables.logger_lines)


def attach_site_names(spark: SparkSession, root: str) -> DataFrame:
    """Display name and registry watershed of each file's site."""
    s = Study(spark, root)
    return cat.attach_site_names(s.catalog, s.tables.site_registry)


def truncate_to_hour(spark: SparkSession, root: str) -> DataFrame:
    """Readings with times snapped down to their hour."""
    return normalize.truncate_to_hour(raw_readings(spark, root))


def round_to_hour(spark: SparkSession, root: str) -> DataFrame:
    """Readings rounded to the nearest hour in files that start off the hour."""
    return normalize.round_to_hour(Study(spark, root).readings)


def assign_time_slots(spark: SparkSession, root: str) -> DataFrame:
    """Date and daily slot of each reading."""
    s = Study(spark, root)
    return normalize.assign_time_slots(logger_text.readings_from_parsed(s.parsed), s.tables.study_settings)


def hourly_first(spark: SparkSession, root: str) -> DataFrame:
    """Earliest reading of each clock hour per file."""
    return resample.hourly_first(raw_readings(spark, root))


def tail_readings(spark: SparkSession, root: str) -> DataFrame:
    """Last six readings of every file."""
    return quality.tail_readings(raw_readings(spark, root))


def deduplicate_readings(spark: SparkSession, root: str) -> DataFrame:
    """Distinct readings per series across all files."""
    return resample.deduplicate_readings(raw_readings(spark, root))


def clip_to_first_season(spark: SparkSession, root: str) -> DataFrame:
    """Single-file cleaning window: each file from June 1 of its first year to August 31
    of the next, hours labelled 1-24, files with under two readings skipped."""
    return seasons.clip_to_first_season(Study(spark, root).readings)


def compare_loggers(spark: SparkSession, root: str) -> DataFrame:
    """Agreement of overlapping files of one series."""
    return quality.compare_loggers(Study(spark, root).readings)


# DuckDB statements of what the download jobs return, over the tables as views.
# The common part reads every line by plain regular expressions: fields, the
# catalog (site, layout, unit), each logger file's format from its first
# record, and each line's time, temperature and reason for giving no reading.
LINE_READER_SQL = r"""
WITH files AS (
  SELECT file_id, watershed, medium, folder_year, received_at,
         upper(regexp_extract(regexp_replace(file_name, '^[Aa][Ii][Rr]_', ''), '^[^_ .]*')) AS site
  FROM logger_files),
fl AS (
  SELECT file_id, line_no, line,
         list_transform(string_split(replace(line, '"', ''), ','),
                        lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS fs
  FROM logger_lines),
heads AS (
  SELECT file_id, count(*) AS n_lines,
         max(line) FILTER (WHERE line_no = 1) AS line1,
         max(line) FILTER (WHERE line_no = 2) AS line2
  FROM fl GROUP BY file_id),
cat0 AS (
  SELECT f.*, coalesce(h.n_lines, 0) AS n_lines, h.line1, h.line2,
         string_split(regexp_replace(h.line1, '["\s]', '', 'g'), ',') AS names
  FROM files f LEFT JOIN heads h USING (file_id)),
cat AS (
  SELECT *,
    CASE WHEN names = ['Date', 'Time', 'Temp'] THEN 'split'
         WHEN list_bool_and(list_transform(names, lambda x: x IN ('DateTime', 'Date', 'Time', 'Temp')))
           THEN 'cleaned'
         WHEN string_split(replace(line2, '"', ''), ',')[1] IS NOT NULL
              AND regexp_replace(string_split(replace(line2, '"', ''), ',')[1], '^\s+|\s+$', '', 'g') = '#'
           THEN 'logger'
         ELSE 'unknown' END AS layout
  FROM cat0),
catalog AS (
  SELECT *, CASE WHEN layout = 'logger' THEN
              CASE WHEN line2 LIKE '%°F%' THEN 'F' WHEN line2 LIKE '%°C%' THEN 'C' END END AS unit
  FROM cat),
recs AS (
  SELECT fl.*, c.layout FROM fl JOIN catalog c USING (file_id)
  WHERE c.layout = 'logger' AND fl.line_no > 2 AND regexp_full_match(coalesce(fl.fs[1], ''), '[0-9]+')),
firsts AS (
  SELECT file_id, arg_min(fs[2], line_no) AS t,
         max(CASE WHEN regexp_full_match(coalesce(fs[3], ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  THEN CAST(fs[3] AS DOUBLE) END) AS max_raw
  FROM recs GROUP BY file_id),
formats AS (
  SELECT file_id, max_raw,
    CASE
      WHEN regexp_full_match(t, '[0-9]{1,2}/[0-9]{1,2}/([0-9]{2}|[0-9]{4})\s+[0-9]{1,2}:[0-9]{2}:[0-9]{2}\s*[AaPp][Mm]') THEN 'mdy_12h_sec'
      WHEN regexp_full_match(t, '[0-9]{1,2}/[0-9]{1,2}/([0-9]{2}|[0-9]{4})\s+[0-9]{1,2}:[0-9]{2}\s*[AaPp][Mm]') THEN 'mdy_12h'
      WHEN regexp_full_match(t, '[0-9]{1,2}/[0-9]{1,2}/([0-9]{2}|[0-9]{4})\s+[0-9]{1,2}:[0-9]{2}:[0-9]{2}') THEN 'mdy_24h_sec'
      WHEN regexp_full_match(t, '[0-9]{1,2}/[0-9]{1,2}/([0-9]{2}|[0-9]{4})\s+[0-9]{1,2}:[0-9]{2}') THEN 'mdy_24h'
      WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}\s+[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN 'iso_sec'
      WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}\s+[0-9]{2}:[0-9]{2}') THEN 'iso'
      WHEN regexp_full_match(t, '[0-9]{1,2}/[0-9]{1,2}/([0-9]{2}|[0-9]{4})|[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'date_only'
      ELSE 'unknown' END AS ts_format,
    CASE WHEN regexp_matches(t, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}([^0-9]|$)') THEN 4
         WHEN regexp_matches(t, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}([^0-9]|$)') THEN 2
         ELSE 4 END AS digits
  FROM firsts),
-- the time text of every line after the preamble, split into its parts
parts AS (
  SELECT fl.file_id, fl.line_no, fl.line, fl.fs, c.layout, c.site, c.medium, c.watershed,
    f.ts_format, coalesce(f.max_raw > 45, false) AS convert,
    CASE c.layout WHEN 'logger' THEN fl.fs[2]
                  WHEN 'cleaned' THEN fl.fs[list_position(c.names, 'DateTime')]
                  WHEN 'split' THEN fl.fs[1] || ' ' || fl.fs[2] END AS t,
    CASE c.layout WHEN 'cleaned' THEN fl.fs[list_position(c.names, 'Temp')]
                  ELSE fl.fs[3] END AS temp_text,
    CASE c.layout WHEN 'logger' THEN (c.layout = 'logger' AND fl.line_no <= 2) ELSE fl.line_no <= 1 END AS preamble
  FROM fl JOIN catalog c USING (file_id) LEFT JOIN formats f USING (file_id)),
shaped AS (
  SELECT *,
    CASE
      WHEN layout = 'logger' AND ts_format IN ('mdy_12h_sec', 'mdy_12h', 'mdy_24h_sec', 'mdy_24h', 'date_only') THEN
        regexp_extract(t, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}|[0-9]{4})(\s+([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?(\s*([AaPp][Mm]))?)?$',
                       ['mo', 'd', 'y', 'x', 'h', 'mi', 'x2', 's', 'x3', 'ap'])
      WHEN layout = 'logger' AND ts_format IN ('iso_sec', 'iso') OR layout = 'cleaned' THEN
        regexp_extract(t, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(\s+([0-9]{2}):([0-9]{2})(:([0-9]{2}))?)?$',
                       ['y', 'mo', 'd', 'x', 'h', 'mi', 'x2', 's'])
      WHEN layout = 'split' THEN
        regexp_extract(t, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}|[0-9]{4}) ([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?(\s*([AaPp][Mm]))?$',
                       ['mo', 'd', 'y', 'h', 'mi', 'x2', 's', 'x3', 'ap'])
    END AS p
  FROM parts),
-- which parts each format requires: seconds, AM/PM, a time at all
checked AS (
  SELECT *,
    CASE
      WHEN p IS NULL OR p['y'] = '' THEN false
      WHEN layout = 'logger' THEN
        CASE ts_format
          WHEN 'mdy_12h_sec' THEN p['s'] <> '' AND p['ap'] <> ''
          WHEN 'mdy_12h' THEN p['s'] = '' AND p['mi'] <> '' AND p['ap'] <> ''
          WHEN 'mdy_24h_sec' THEN p['s'] <> '' AND p['ap'] = ''
          WHEN 'mdy_24h' THEN p['s'] = '' AND p['mi'] <> '' AND p['ap'] = ''
          WHEN 'iso_sec' THEN p['s'] <> ''
          WHEN 'iso' THEN p['s'] = '' AND p['mi'] <> ''
          WHEN 'date_only' THEN p['h'] = ''
          ELSE false END
      WHEN layout = 'cleaned' THEN p['s'] <> ''
      WHEN layout = 'split' THEN (p['s'] = '' AND p['ap'] = '') OR (p['s'] <> '' AND p['ap'] <> '')
      ELSE false END AS shape_ok
  FROM shaped),
timed AS (
  SELECT *,
    CASE WHEN shape_ok THEN try_strptime(
      printf('%04d-%02d-%02d %02d:%02d:%02d',
        CASE WHEN length(p['y']) = 2
             THEN TRY_CAST(p['y'] AS INTEGER) + CASE WHEN TRY_CAST(p['y'] AS INTEGER) >= 69 THEN 1900 ELSE 2000 END
             ELSE TRY_CAST(p['y'] AS INTEGER) END,
        TRY_CAST(p['mo'] AS INTEGER), TRY_CAST(p['d'] AS INTEGER),
        CASE WHEN coalesce(p['ap'], '') = '' THEN TRY_CAST(nullif(p['h'], '') AS INTEGER)
             WHEN TRY_CAST(p['h'] AS INTEGER) NOT BETWEEN 1 AND 12 THEN 99
             ELSE TRY_CAST(p['h'] AS INTEGER) % 12 + CASE WHEN upper(p['ap']) = 'PM' THEN 12 ELSE 0 END END,
        coalesce(TRY_CAST(nullif(p['mi'], '') AS INTEGER), 0),
        CASE WHEN layout = 'cleaned' THEN 0 ELSE coalesce(TRY_CAST(nullif(p['s'], '') AS INTEGER), 0) END),
      '%Y-%m-%d %H:%M:%S') END AS ts0,
    CASE WHEN regexp_full_match(coalesce(temp_text, ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(temp_text AS DOUBLE) END AS temp_raw
  FROM checked),
judged AS (
  SELECT *,
    CASE
      WHEN layout = 'unknown' THEN 'unknown_layout'
      WHEN preamble THEN 'preamble'
      WHEN regexp_replace(line, '^\s+|\s+$', '', 'g') = '' THEN 'blank'
      WHEN layout = 'logger' AND NOT regexp_full_match(coalesce(fs[1], ''), '[0-9]+') THEN 'not_a_record'
      WHEN layout = 'logger' AND coalesce(fs[3], '') = ''
           AND len(list_filter(fs[4:], lambda x: x <> '')) > 0 THEN 'event'
      WHEN temp_raw IS NULL THEN 'no_temperature'
      WHEN ts0 IS NULL THEN 'bad_time'
    END AS reason
  FROM timed)
"""

CATALOG_SQL = LINE_READER_SQL + """
SELECT file_id, site, medium, watershed, folder_year, layout, unit, n_lines, received_at FROM catalog
"""

FORMATS_SQL = LINE_READER_SQL + """
SELECT file_id, ts_format, CASE WHEN ts_format <> 'unknown' THEN digits END AS year_digits
FROM formats
"""

READINGS_SQL = LINE_READER_SQL + """
SELECT file_id, site, medium, watershed,
       CASE WHEN layout = 'logger' THEN CAST(fs[1] AS BIGINT) ELSE line_no - 1 END AS seq,
       ts0 AS ts,
       CASE WHEN convert THEN (temp_raw - 32) * 5 / 9 ELSE temp_raw END AS temp
FROM judged WHERE reason IS NULL
"""

UNPARSED_SQL = LINE_READER_SQL + """
SELECT file_id, line_no, reason FROM judged WHERE reason IS NOT NULL AND reason <> 'preamble'
"""

COVERAGE_SQL = LINE_READER_SQL + """
SELECT file_id, site, medium, min(ts0) AS first_ts, max(ts0) AS last_ts,
       CAST(min(ts0) AS DATE) AS first_date, CAST(max(ts0) AS DATE) AS last_date,
       count(*) AS n_readings
FROM judged WHERE reason IS NULL GROUP BY file_id, site, medium
"""

UNIT_MISMATCH_SQL = LINE_READER_SQL + """
SELECT c.file_id, c.unit AS header_unit, f.max_raw, coalesce(f.max_raw > 45, false) AS converted
FROM catalog c JOIN formats f USING (file_id)
WHERE (c.unit = 'F' AND NOT coalesce(f.max_raw > 45, false))
   OR (c.unit = 'C' AND coalesce(f.max_raw > 45, false))
   OR c.unit IS NULL
"""

SITE_NAMES_SQL = LINE_READER_SQL + """
SELECT c.file_id, c.site, r.site_name, r.watershed AS registry_watershed
FROM catalog c LEFT JOIN site_registry r ON r.site = c.site
"""

DUPLICATE_FILES_SQL = """
WITH n AS (SELECT file_id, count(*) AS n_lines FROM logger_lines GROUP BY file_id),
pairs AS (
  SELECT a.file_id AS file_a, b.file_id AS file_b, a.n_lines
  FROM n a JOIN n b ON a.n_lines = b.n_lines AND a.file_id < b.file_id),
same AS (
  SELECT x.file_id AS file_a, y.file_id AS file_b, count(*) AS n_same
  FROM logger_lines x JOIN logger_lines y
    ON x.line_no = y.line_no AND x.line = y.line AND x.file_id < y.file_id
  GROUP BY 1, 2)
SELECT p.file_a, p.file_b, p.n_lines
FROM pairs p JOIN same s USING (file_a, file_b)
WHERE s.n_same = p.n_lines AND p.n_lines >= 1
"""

# The reader statement extended by the readings themselves, for statements
# of the jobs built on them.
READINGS_CHAIN_SQL = LINE_READER_SQL + r""",
readings AS (
  SELECT file_id, site, medium, watershed,
         CASE WHEN layout = 'logger' THEN CAST(fs[1] AS BIGINT) ELSE line_no - 1 END AS seq,
         ts0 AS ts, CASE WHEN convert THEN (temp_raw - 32) * 5 / 9 ELSE temp_raw END AS temp
  FROM judged WHERE reason IS NULL),
off_hour AS (SELECT file_id, minute(min(ts)) > 0 AS off FROM readings GROUP BY file_id)
"""

TRUNCATED_SQL = READINGS_CHAIN_SQL + """
SELECT file_id, seq, date_trunc('hour', ts) AS ts, temp FROM readings
"""

ROUNDED_SQL = READINGS_CHAIN_SQL + """
SELECT file_id, seq, ts, CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour, temp
FROM (SELECT r.file_id, r.seq, r.temp,
             CASE WHEN o.off THEN date_trunc('hour', r.ts + INTERVAL 30 MINUTE) ELSE r.ts END AS ts
      FROM readings r JOIN off_hour o USING (file_id))
"""

SLOTS_SQL = READINGS_CHAIN_SQL + """
SELECT file_id, seq, date, slot,
       CASE WHEN slot = 0 THEN date - 1 ELSE date END AS date_24,
       CASE WHEN slot = 0 THEN 24.0 ELSE slot END AS slot_24
FROM (SELECT r.file_id, r.seq, CAST(r.ts AS DATE) AS date,
             CAST(hour(r.ts) AS DOUBLE)
               + CASE WHEN st.obs_per_day = 48 AND minute(r.ts) >= 30 THEN 0.5 ELSE 0 END AS slot
      FROM readings r LEFT JOIN study_settings st USING (watershed))
"""

HOURLY_FIRST_SQL = READINGS_CHAIN_SQL + """
SELECT file_id, ts, temp FROM (
  SELECT *, min(ts) OVER (PARTITION BY file_id, date_trunc('hour', ts)) AS first_in_hour
  FROM (SELECT DISTINCT file_id, ts, temp FROM readings))
WHERE ts = first_in_hour
"""

TAIL_SQL = READINGS_CHAIN_SQL + """
SELECT file_id, rank, seq, ts, temp FROM (
  SELECT file_id, seq, ts, temp,
         CAST(row_number() OVER (PARTITION BY file_id ORDER BY ts DESC, seq DESC) AS INTEGER) AS rank
  FROM readings)
WHERE rank <= 6
"""

DISTINCT_READINGS_SQL = READINGS_CHAIN_SQL + """
SELECT DISTINCT site, medium, ts, temp FROM readings
"""

COMPARE_LOGGERS_SQL = READINGS_CHAIN_SQL + """,
m AS (SELECT site, medium, file_id, ts, avg(temp) AS t FROM readings GROUP BY site, medium, file_id, ts)
SELECT a.site, a.medium, a.file_id AS file_a, b.file_id AS file_b, count(*) AS n,
       avg(a.t) AS mean_a, avg(b.t) AS mean_b, avg(a.t - b.t) AS mean_diff,
       max(abs(a.t - b.t)) AS max_abs_diff
FROM m a JOIN m b ON a.site = b.site AND a.medium = b.medium AND a.ts = b.ts AND a.file_id < b.file_id
GROUP BY a.site, a.medium, a.file_id, b.file_id
"""

FIRST_SEASON_SQL = READINGS_CHAIN_SQL + """,
first_year AS (SELECT file_id, year(min(ts)) AS y FROM readings GROUP BY file_id),
kept AS (
  SELECT r.* FROM readings r JOIN first_year f USING (file_id)
  WHERE CAST(r.ts AS DATE) BETWEEN make_date(f.y, 6, 1) AND make_date(f.y + 1, 8, 31))
SELECT file_id, site, medium, seq, ts, CAST(ts AS DATE) AS date,
       CAST(CASE WHEN hour(ts) = 0 THEN 24 ELSE hour(ts) END AS INTEGER) AS hour, temp
FROM kept WHERE file_id IN (SELECT file_id FROM kept GROUP BY file_id HAVING count(*) > 1)
"""

DOWNLOAD_ORACLES: dict[str, str] = {
    "clip_to_first_season": FIRST_SEASON_SQL,
    "truncate_to_hour": TRUNCATED_SQL,
    "round_to_hour": ROUNDED_SQL,
    "assign_time_slots": SLOTS_SQL,
    "hourly_first": HOURLY_FIRST_SQL,
    "tail_readings": TAIL_SQL,
    "deduplicate_readings": DISTINCT_READINGS_SQL,
    "compare_loggers": COMPARE_LOGGERS_SQL,
    "catalog_logger_files": CATALOG_SQL,
    "detect_timestamp_formats": FORMATS_SQL,
    "raw_readings": READINGS_SQL,
    "unparsed_lines": UNPARSED_SQL,
    "file_coverage": COVERAGE_SQL,
    "unit_mismatches": UNIT_MISMATCH_SQL,
    "attach_site_names": SITE_NAMES_SQL,
    "duplicate_files": DUPLICATE_FILES_SQL,
}
