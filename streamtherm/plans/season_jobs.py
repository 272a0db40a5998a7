"""Season jobs: choose files, splice, trim, mask, regrid and report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtherm.operators import archive, decisions, edits, quality, resample, seasons, splice
from streamtherm.operators import validation
from streamtherm.operators.normalize import round_if_off_hour
from streamtherm.plans.downloads import READINGS_CHAIN_SQL
from streamtherm.plans.refresh import backfilled_seasons
from streamtherm.plans.study import SERIES, Study
from streamtherm.session import new_work_path, persist_for_job
from streamtherm.sinks import files as sinks
from streamtherm.sources.matrix_files import read_site_matrix

# Season whose cleaned series are appended to the archive by the append jobs.
APPEND_SEASON = 2021


def season_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Files reaching into each site's season windows, with the candidate count."""
    return Study(spark, root).candidates


def select_files(spark: SparkSession, root: str) -> DataFrame:
    """Files of each series in splice order: picked, sole candidate or unresolved."""
    return Study(spark, root).selection


def current_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Current deployment bounds per series, kept as a table that takes in new decisions.

    Decisions before the log's last month make up the table, and that month's are merged into it.
    """
    log = Study(spark, root).tables.deployment_bounds
    month = log.agg(F.date_trunc("month", F.max("decided_at")).cast("timestamp_ntz")).first()[0]
    is_new = F.coalesce(F.col("decided_at") >= F.lit(month).cast("timestamp_ntz"), F.lit(False))
    path = new_work_path(spark, "current_bounds")
    rule = (decisions.BOUND_KEYS, decisions.BOUND_FIELDS)
    decisions.store_decisions(log.where(~is_new), path + "/before", *rule)
    return decisions.store_decisions(log.where(is_new), path + "/now", *rule, stored=path + "/before")


def clip_to_season(spark: SparkSession, root: str) -> DataFrame:
    """Readings of the selected files inside their season window."""
    return Study(spark, root).clipped


def time_grid(spark: SparkSession, root: str) -> DataFrame:
    """All slots of every selected series' window."""
    return Study(spark, root).grid


def fill_time_series(spark: SparkSession, root: str) -> DataFrame:
    """Each selected file's in-window readings on its series grid."""
    s = Study(spark, root)
    return seasons.fill_time_series(s.clipped, s.windows)


def resolve_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Splice date and cut times of every splice, defaults applied."""
    return Study(spark, root).transitions


def stitch_season(spark: SparkSession, root: str) -> DataFrame:
    """Each series' files spliced onto its grid, the newer logger winning."""
    return Study(spark, root).stitched


def backfill_season(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned seasons whose tails are completed from the first file of the following season."""
    s = Study(spark, root)
    return backfilled_seasons(s, s.selection)


def trim_deployment(spark: SparkSession, root: str) -> DataFrame:
    """Stitched series without readings before deployment or after recovery."""
    return Study(spark, root).trimmed


def mask_edits(spark: SparkSession, root: str) -> DataFrame:
    """Trimmed series with readings under reviewers' marks blanked."""
    return Study(spark, root).masked


def review_slices(spark: SparkSession, root: str) -> DataFrame:
    """Rows around each splice for a reviewer: old logger's last days, new one's first."""
    s = Study(spark, root)
    return splice.review_slices(s.transitions, s.selection, s.readings, s.windows)


def threshold_flags(spark: SparkSession, root: str) -> DataFrame:
    """First dates below -1 C and above 25 C per stitched series."""
    return quality.threshold_flags(Study(spark, root).stitched)


def transition_summary(spark: SparkSession, root: str) -> DataFrame:
    """Counts and range of each stitched series on its splice dates."""
    s = Study(spark, root)
    return quality.transition_summary(s.stitched, s.transitions)


def backfill_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Stitched series that stop before their window ends."""
    return quality.backfill_candidates(Study(spark, root).stitched)


def two_day_swing(spark: SparkSession, root: str) -> DataFrame:
    """Largest two-day swing per stitched series."""
    s = Study(spark, root)
    return quality.two_day_swing(s.stitched, s.windows)


def qc_report(spark: SparkSession, root: str) -> DataFrame:
    """One quality row per stitched series."""
    s = Study(spark, root)
    return quality.qc_report(s.stitched, s.windows, s.tables.deployment_bounds, s.bounds)


def fill_from_next(spark: SparkSession, root: str) -> DataFrame:
    """Stitched series with each gap slot taking the next slot's value."""
    return resample.fill_from_next(Study(spark, root).stitched)


def clean_water_season(spark: SparkSession, root: str) -> DataFrame:
    """Whole water job: spliced, trimmed, masked and regridded water seasons.

    Also writes the quality report and one sorted CSV per site and season.
    """
    s = Study(spark, root)
    clean = s.clean_water
    out = new_work_path(spark, "clean_water_season")
    quality.qc_report(s.stitched.where(F.col("medium") == "water"), s.windows,
                      s.tables.deployment_bounds, s.bounds).write.parquet(out + "/qc_report")
    sinks.write_site_series(sinks.site_series_rows(clean), out + "/series")
    return clean


def clean_air_season(spark: SparkSession, root: str) -> DataFrame:
    """Whole air job: spliced air seasons cut at recovery, written per site."""
    s = Study(spark, root)
    clean = s.clean_air
    sinks.write_site_series(sinks.site_series_rows(clean),
                            new_work_path(spark, "clean_air_season") + "/series")
    return clean


def clean_single_deployment(spark: SparkSession, root: str) -> DataFrame:
    """One file per series: trimmed and masked on logger times, then rounded."""
    s = Study(spark, root)
    rows = s.clipped
    trimmed = edits.trim_deployment(rows, s.tables.deployment_bounds)
    masked = edits.mask_edits(trimmed, s.tables.edit_marks)
    return round_if_off_hour(masked, s.readings).select(*SERIES, "file_id", "seq", "ts", "temp")


def season_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Share of slots with values and threshold dates per cleaned water season."""
    return quality.season_completeness(Study(spark, root).clean_water)


def stack_sites(spark: SparkSession, root: str) -> DataFrame:
    """All cleaned water and air seasons in one long table."""
    return Study(spark, root).stacked


def late_file_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Series with candidate files received after their last pick decision."""
    s = Study(spark, root)
    return seasons.late_file_seasons(s.candidates, s.tables.logger_files, s.tables.file_picks)


def invalid_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Reviewer decisions that cannot be applied as written."""
    s = Study(spark, root)
    t = s.tables
    return validation.invalid_decisions(t.file_picks, t.splice_points, t.deployment_bounds,
                                        t.edit_marks, s.catalog, s.selection)


def write_site_series(spark: SparkSession, root: str) -> DataFrame:
    """Writes each cleaned season as one sorted CSV per site; returns the rows written."""
    s = Study(spark, root)
    rows = sinks.site_series_rows(s.clean_water.unionByName(s.clean_air))
    sinks.write_site_series(rows, new_work_path(spark, "site_series"))
    return rows.drop("ts")


def _all_slots(s: Study) -> DataFrame:
    """Cleaned seasons on every slot of their grid, with the registry watershed."""
    air = edits.blank_out_of_bounds(s.stitched.where(F.col("medium") == "air"), s.tables.deployment_bounds,
                                    deployment=False)
    return archive.with_registry_watershed(s.clean_water.unionByName(air), s.tables.site_registry)


def site_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Wide table per watershed, medium and season: a row per grid slot, a value per site."""
    return archive.site_matrix(_all_slots(Study(spark, root)), ["watershed", "medium", "season"])


def append_season(spark: SparkSession, root: str) -> DataFrame:
    """Archive plus the appended season under the archive's site list."""
    s = Study(spark, root)
    return archive.append_season(s.tables.archive_hourly, s.season_rows(s.masked, [APPEND_SEASON]))


def append_season_evolving(spark: SparkSession, root: str) -> DataFrame:
    """Archive plus the appended season, new sites admitted, exact repeats dropped."""
    s = Study(spark, root)
    return archive.append_season_evolving(s.tables.archive_hourly,
                                          s.season_rows(s.masked, [APPEND_SEASON]))


def site_changes(spark: SparkSession, root: str) -> DataFrame:
    """Series continuing, new or absent between the archive and the appended season."""
    s = Study(spark, root)
    season = s.stitched.where(F.col("season") == APPEND_SEASON)
    return archive.site_changes(s.tables.archive_hourly, season)


def _merge_seasons(spark: SparkSession, s: Study, frame: DataFrame, name: str) -> str:
    path = new_work_path(spark, name)
    archive.write_archive(s.tables.archive_hourly, path)
    archive.upsert_seasons(spark, path, s.season_rows(frame, seasons.DEFAULT_SEASONS))
    return path


def upsert_archive_season(spark: SparkSession, root: str) -> DataFrame:
    """Archive table with every masked season merged in, latest season winning."""
    s = Study(spark, root)
    return archive.read_archive(spark, _merge_seasons(spark, s, s.masked, "archive"))


def rebuild_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive rebuilt from the stored archive and every cleaned season.

    Also writes the site-change report beside the table.
    """
    s = Study(spark, root)
    path = _merge_seasons(spark, s, s.stacked, "archive")
    archive.site_changes(s.tables.archive_hourly, s.stacked).write.parquet(path + "_site_changes")
    return archive.read_archive(spark, path)


def _write_all_years(s: Study, rows: DataFrame, path: str) -> None:
    """Wide tables per watershed and medium over the archive and every cleaned season."""
    keys = ["watershed", "medium"]
    wide = archive.site_matrix(persist_for_job(archive.with_seasons(s.tables.archive_hourly, rows)), keys)
    sinks.write_matrix(persist_for_job(wide), path, keys)


def write_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Writes annual and all-years wide tables per watershed and medium.

    The all-years tables hold the archive and every cleaned season.  Returns
    the annual tables.
    """
    s = Study(spark, root)
    out = new_work_path(spark, "matrix")
    rows = _all_slots(s)
    annual = persist_for_job(archive.site_matrix(rows, ["watershed", "medium", "season"]))
    sinks.write_matrix(annual, out + "/annual", ["watershed", "medium", "season"])
    _write_all_years(s, rows, out + "/all_years")
    return annual


def reload_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Writes the all-years wide tables and reads every cell back from their files."""
    s = Study(spark, root)
    path = new_work_path(spark, "matrix") + "/all_years"
    _write_all_years(s, _all_slots(s), path)
    return read_site_matrix(spark, path, ["watershed", "medium"])


# DuckDB statement of the current deployment bounds, over the tables as views.
CURRENT_BOUNDS_SQL = """
WITH latest AS (
  SELECT site, medium, season, max(decided_at) AS decided_at
  FROM deployment_bounds GROUP BY site, medium, season)
SELECT b.site, b.medium, b.season, max(b.first_valid_ts) AS first_valid_ts,
       max(b.last_valid_ts) AS last_valid_ts, max(b.out_of_water) AS out_of_water,
       l.decided_at
FROM deployment_bounds b JOIN latest l
  ON b.site = l.site AND b.medium = l.medium AND b.season = l.season AND b.decided_at = l.decided_at
GROUP BY b.site, b.medium, b.season, l.decided_at
"""

DECISION_ORACLES: dict[str, str] = {"current_decisions": CURRENT_BOUNDS_SQL}

# DuckDB statements of the season jobs, built on the reader statement: the
# chain below restates candidates, selection, windows, grid, transitions,
# cuts, splicing, trimming and masking as plain SQL.
SEASON_CHAIN_SQL = READINGS_CHAIN_SQL + r""",
coverage AS (
  SELECT file_id, site, medium, min(ts) AS first_ts, max(ts) AS last_ts,
         CAST(min(ts) AS DATE) AS first_date, CAST(max(ts) AS DATE) AS last_date
  FROM readings GROUP BY file_id, site, medium),
site_windows AS (
  SELECT r.site, y.season, r.watershed, st.obs_per_day, st.time_fix,
         CAST(CAST(y.season AS VARCHAR) || '-' || st.season_begin AS DATE) AS start_date,
         CAST(CAST(y.season + 1 AS VARCHAR) || '-' || st.season_end AS DATE) AS end_date
  FROM site_registry r JOIN study_settings st ON st.watershed = r.watershed
  CROSS JOIN (SELECT unnest(range(2000, 2040)) AS season) y),
candidates AS (
  SELECT c.site, c.medium, w.season, c.file_id,
         CAST(count(*) OVER (PARTITION BY c.site, c.medium, w.season) AS INTEGER) AS n_candidates
  FROM coverage c JOIN site_windows w ON w.site = c.site AND w.season IN (2021, 2022, 2023)
  WHERE c.first_date <= w.end_date AND c.last_date >= w.start_date),
picks AS (
  SELECT site, medium, season, position, max(file_id) AS file_id
  FROM (SELECT *, max(decided_at) OVER (PARTITION BY site, medium, season, position) AS top
        FROM file_picks)
  WHERE decided_at = top GROUP BY site, medium, season, position),
unpicked AS (
  SELECT site, medium, season, count(*) AS n, min(file_id) AS only_file
  FROM candidates c
  WHERE NOT EXISTS (SELECT 1 FROM picks p
                    WHERE p.site = c.site AND p.medium = c.medium AND p.season = c.season)
  GROUP BY site, medium, season),
selection AS (
  SELECT site, medium, season, CAST(position AS INTEGER) AS position, file_id, 'picked' AS source
  FROM picks WHERE file_id IS NOT NULL
  UNION ALL
  SELECT site, medium, season, 1, only_file, 'sole' FROM unpicked WHERE n = 1
  UNION ALL
  SELECT site, medium, season, NULL, NULL, 'unresolved' FROM unpicked WHERE n > 1),
chosen AS (
  SELECT s.site, s.medium, s.season, s.position, s.file_id,
         lag(s.position) OVER (PARTITION BY s.site, s.medium, s.season
                               ORDER BY s.position, s.file_id) AS prev_position,
         lead(s.file_id) OVER (PARTITION BY s.site, s.medium, s.season
                               ORDER BY s.position, s.file_id) AS next_file
  FROM selection s WHERE s.file_id IS NOT NULL),
series AS (
  SELECT DISTINCT s.site, s.medium, s.season, w.watershed, w.obs_per_day, w.time_fix,
         w.start_date, w.end_date
  FROM selection s JOIN site_windows w ON w.site = s.site AND w.season = s.season),
grid AS (
  SELECT site, medium, season,
         unnest(generate_series(CAST(start_date AS TIMESTAMP),
                                CAST(end_date AS TIMESTAMP) + INTERVAL 1 DAY - INTERVAL 1 SECOND,
                                to_minutes(CAST(1440 // obs_per_day AS BIGINT)))) AS ts
  FROM series),
clipped AS (
  SELECT c.site, c.medium, c.season, c.position, c.file_id, r.seq, r.ts, r.temp
  FROM chosen c JOIN site_windows w ON w.site = c.site AND w.season = c.season
  JOIN readings r ON r.file_id = c.file_id
  WHERE CAST(r.ts AS DATE) BETWEEN w.start_date AND w.end_date),
splices AS (
  SELECT site, medium, season, position, max(transition_date) AS transition_date,
         max(last_old_ts) AS last_old_ts, max(first_new_ts) AS first_new_ts
  FROM (SELECT *, max(decided_at) OVER (PARTITION BY site, medium, season, position) AS top
        FROM splice_points)
  WHERE decided_at = top GROUP BY site, medium, season, position),
pairs AS (
  SELECT c.site, c.medium, c.season, c.position, c.file_id AS old_file, c.next_file AS new_file,
         coalesce(sp.transition_date, co.last_date) AS transition_date,
         sp.last_old_ts AS d_last, sp.first_new_ts AS d_first,
         co.last_ts AS old_last, cn.first_ts AS new_first
  FROM chosen c
  LEFT JOIN splices sp ON sp.site = c.site AND sp.medium = c.medium AND sp.season = c.season
                      AND sp.position = c.position
  LEFT JOIN coverage co ON co.file_id = c.file_id
  LEFT JOIN coverage cn ON cn.file_id = c.next_file
  WHERE c.next_file IS NOT NULL),
transitions AS (
  SELECT p.site, p.medium, p.season, CAST(p.position AS INTEGER) AS position, p.transition_date,
         coalesce(d_last, (SELECT max(r.ts) FROM readings r WHERE r.file_id = p.old_file
                           AND CAST(r.ts AS DATE) = p.transition_date), old_last) AS last_old_ts,
         coalesce(d_first, (SELECT min(r.ts) FROM readings r WHERE r.file_id = p.new_file
                            AND CAST(r.ts AS DATE) = p.transition_date), new_first) AS first_new_ts
  FROM pairs p),
fixed AS (
  SELECT c.site, c.medium, c.season, c.position, c.prev_position, c.file_id, r.temp,
         CASE WHEN s.time_fix = 'truncate' THEN date_trunc('hour', r.ts)
              WHEN s.time_fix = 'round' AND o.off THEN date_trunc('hour', r.ts + INTERVAL 30 MINUTE)
              ELSE r.ts END AS ts
  FROM chosen c JOIN series s USING (site, medium, season)
  JOIN readings r ON r.file_id = c.file_id
  LEFT JOIN off_hour o ON o.file_id = c.file_id),
kept AS (
  SELECT f.* FROM fixed f
  LEFT JOIN transitions lo ON lo.site = f.site AND lo.medium = f.medium AND lo.season = f.season
                          AND lo.position = f.prev_position
  WHERE (lo.first_new_ts IS NULL OR f.ts >= lo.first_new_ts)
    AND (lo.transition_date IS NULL OR CAST(f.ts AS DATE) >= lo.transition_date)
    AND NOT EXISTS (
      SELECT 1 FROM transitions hi
      WHERE hi.site = f.site AND hi.medium = f.medium AND hi.season = f.season
        AND hi.position >= f.position
        AND (f.ts > hi.last_old_ts OR CAST(f.ts AS DATE) > hi.transition_date))),
best AS (
  SELECT site, medium, season, ts, temp FROM (
    SELECT site, medium, season, ts, temp,
           row_number() OVER (PARTITION BY site, medium, season, ts
                              ORDER BY position DESC, temp DESC) AS rn
    FROM kept WHERE temp IS NOT NULL) WHERE rn = 1),
stitched AS (
  SELECT g.site, g.medium, g.season, g.ts, b.temp
  FROM grid g
  JOIN (SELECT DISTINCT site, medium, season FROM chosen) k USING (site, medium, season)
  LEFT JOIN best b USING (site, medium, season, ts)),
bounds AS (
  SELECT site, medium, season, max(first_valid_ts) AS first_valid_ts,
         max(last_valid_ts) AS last_valid_ts, max(out_of_water) AS out_of_water
  FROM (SELECT *, max(decided_at) OVER (PARTITION BY site, medium, season) AS top
        FROM deployment_bounds)
  WHERE decided_at = top GROUP BY site, medium, season),
trimmed AS (
  SELECT s.* FROM stitched s LEFT JOIN bounds b USING (site, medium, season)
  WHERE NOT coalesce(s.ts < b.first_valid_ts, false) AND NOT coalesce(s.ts > b.last_valid_ts, false)),
spans AS (
  SELECT site, medium, season,
         CASE WHEN kind = 'range' AND end_ts IS NOT NULL THEN least(start_ts, end_ts) ELSE start_ts END AS lo,
         CASE WHEN kind = 'range' AND end_ts IS NOT NULL THEN greatest(start_ts, end_ts) ELSE start_ts END AS hi
  FROM edit_marks WHERE kind IN ('range', 'point')),
masked AS (
  SELECT t.site, t.medium, t.season, t.ts,
         CASE WHEN EXISTS (SELECT 1 FROM spans m WHERE m.site = t.site AND m.medium = t.medium
                           AND m.season = t.season AND t.ts BETWEEN m.lo AND m.hi)
              THEN NULL ELSE t.temp END AS temp
  FROM trimmed t),
clean_water AS (
  SELECT g.site, g.medium, g.season, g.ts, m.temp
  FROM stitched g LEFT JOIN masked m USING (site, medium, season, ts)
  WHERE g.medium = 'water'),
clean_air AS (
  SELECT s.* FROM stitched s LEFT JOIN bounds b USING (site, medium, season)
  WHERE s.medium = 'air' AND NOT coalesce(s.ts > b.last_valid_ts, false))
"""

CANDIDATES_SQL = SEASON_CHAIN_SQL + "SELECT site, medium, season, file_id, n_candidates FROM candidates"
SELECTION_SQL = SEASON_CHAIN_SQL + "SELECT * FROM selection"
CLIP_SQL = SEASON_CHAIN_SQL + "SELECT * FROM clipped"
GRID_SQL = SEASON_CHAIN_SQL + "SELECT * FROM grid"
FILLED_FILES_SQL = SEASON_CHAIN_SQL + """
SELECT g.site, g.medium, g.season, f.file_id, g.ts, v.temp
FROM grid g JOIN (SELECT DISTINCT site, medium, season, file_id FROM clipped) f
  USING (site, medium, season)
LEFT JOIN (SELECT DISTINCT site, medium, season, file_id, ts, temp FROM clipped) v
  USING (site, medium, season, file_id, ts)
"""
TRANSITIONS_SQL = SEASON_CHAIN_SQL + "SELECT * FROM transitions"
STITCH_SQL = SEASON_CHAIN_SQL + "SELECT * FROM stitched"
TRIM_SQL = SEASON_CHAIN_SQL + "SELECT * FROM trimmed"
MASK_SQL = SEASON_CHAIN_SQL + "SELECT * FROM masked"
CLEAN_WATER_SQL = SEASON_CHAIN_SQL + "SELECT * FROM clean_water"
CLEAN_AIR_SQL = SEASON_CHAIN_SQL + "SELECT * FROM clean_air"
STACK_SQL = SEASON_CHAIN_SQL + """
SELECT * FROM clean_water WHERE ts IS NOT NULL
UNION ALL SELECT * FROM clean_air WHERE ts IS NOT NULL
"""
THRESHOLD_FLAGS_SQL = SEASON_CHAIN_SQL + """
SELECT site, medium, season,
       CAST(min(ts) FILTER (WHERE temp < -1) AS DATE) AS first_below_date,
       CAST(min(ts) FILTER (WHERE temp > 25) AS DATE) AS first_above_date
FROM stitched GROUP BY site, medium, season
"""
COMPLETENESS_SQL = SEASON_CHAIN_SQL + """
SELECT site, medium, season, count(*) AS n_slots, count(temp) AS n_values,
       count(temp) / count(*) AS completeness,
       CAST(min(ts) FILTER (WHERE temp < -1) AS DATE) AS first_below_date,
       CAST(min(ts) FILTER (WHERE temp > 25) AS DATE) AS first_above_date
FROM clean_water GROUP BY site, medium, season
"""
TRANSITION_SUMMARY_SQL = SEASON_CHAIN_SQL + """
SELECT t.site, t.medium, t.season, t.position, t.transition_date,
       count(s.ts) AS n_rows, count(s.temp) AS n_values,
       min(s.temp) AS min, avg(s.temp) AS mean, max(s.temp) AS max
FROM transitions t LEFT JOIN stitched s
  ON s.site = t.site AND s.medium = t.medium AND s.season = t.season
 AND CAST(s.ts AS DATE) = t.transition_date
GROUP BY t.site, t.medium, t.season, t.position, t.transition_date
"""
BACKFILL_CANDIDATES_SQL = SEASON_CHAIN_SQL + """
SELECT site, medium, season, last_ts, window_end, missing_slots FROM (
  SELECT site, medium, season, max(ts) FILTER (WHERE temp IS NOT NULL) AS last_ts,
         max(ts) AS window_end,
         count(*) FILTER (WHERE max_obs IS NULL OR ts > max_obs) AS missing_slots
  FROM (SELECT *, max(ts) FILTER (WHERE temp IS NOT NULL)
                    OVER (PARTITION BY site, medium, season) AS max_obs FROM stitched)
  GROUP BY site, medium, season)
WHERE last_ts IS NULL OR last_ts < window_end
"""
FILL_FROM_NEXT_SQL = SEASON_CHAIN_SQL + """
SELECT site, medium, season, ts,
       coalesce(temp, lead(temp) OVER (PARTITION BY site, medium, season ORDER BY ts)) AS temp
FROM stitched
"""
SWING_CHAIN_SQL = SEASON_CHAIN_SQL + """,
vals AS (
  SELECT s.site, s.medium, s.season, s.ts, s.temp, w.obs_per_day AS n,
         row_number() OVER (PARTITION BY s.site, s.medium, s.season ORDER BY s.ts) AS i,
         count(*) OVER (PARTITION BY s.site, s.medium, s.season) AS total
  FROM stitched s JOIN series w USING (site, medium, season) WHERE s.temp IS NOT NULL),
scores AS (
  SELECT a.site, a.medium, a.season, a.i, a.ts,
         least(max(b.temp) FILTER (WHERE b.i < a.i + a.n) - min(b.temp) FILTER (WHERE b.i < a.i + a.n),
               max(b.temp) FILTER (WHERE b.i >= a.i + a.n) - min(b.temp) FILTER (WHERE b.i >= a.i + a.n))
           AS score
  FROM vals a JOIN vals b
    ON b.site = a.site AND b.medium = a.medium AND b.season = a.season
   AND b.i BETWEEN a.i AND a.i + 2 * a.n - 1
  WHERE a.i + 2 * a.n - 1 <= a.total
  GROUP BY a.site, a.medium, a.season, a.i, a.ts),
best_score AS (
  SELECT site, medium, season, max(score) AS swing, arg_min(ts, (-score, i)) AS at_ts
  FROM scores GROUP BY site, medium, season),
swings AS (
  SELECT k.site, k.medium, k.season, b.swing,
         CASE WHEN b.swing > 0 THEN b.at_ts END AS swing_ts
  FROM (SELECT DISTINCT site, medium, season FROM stitched) k
  LEFT JOIN best_score b USING (site, medium, season))
"""
TWO_DAY_SWING_SQL = SWING_CHAIN_SQL + "SELECT * FROM swings"
QC_REPORT_SQL = SWING_CHAIN_SQL + """
SELECT f.site, f.medium, f.season, f.first_below_date, f.first_above_date, b.out_of_water,
       w.swing, w.swing_ts, f.first_ts, f.last_ts
FROM (SELECT site, medium, season,
             CAST(min(ts) FILTER (WHERE temp < -1) AS DATE) AS first_below_date,
             CAST(min(ts) FILTER (WHERE temp > 25) AS DATE) AS first_above_date,
             min(ts) FILTER (WHERE temp IS NOT NULL) AS first_ts,
             max(ts) FILTER (WHERE temp IS NOT NULL) AS last_ts
      FROM stitched GROUP BY site, medium, season) f
JOIN swings w USING (site, medium, season)
LEFT JOIN bounds b USING (site, medium, season)
"""
SEASON_ROWS_SQL = SEASON_CHAIN_SQL + """,
season_rows AS (
  SELECT r.watershed, m.medium, m.site, m.season, m.ts, m.temp
  FROM masked m JOIN site_registry r USING (site)),
clean_rows AS (
  SELECT r.watershed, c.medium, c.site, c.season, c.ts, c.temp
  FROM (SELECT * FROM clean_water UNION ALL SELECT * FROM clean_air) c
  JOIN site_registry r USING (site))
"""
APPEND_SQL = SEASON_ROWS_SQL + """
SELECT watershed, medium, site, ts, temp FROM archive_hourly
UNION ALL
SELECT watershed, medium, site, ts, temp FROM season_rows s
WHERE season = 2021
  AND EXISTS (SELECT 1 FROM archive_hourly a WHERE a.site = s.site AND a.medium = s.medium)
"""
APPEND_EVOLVING_SQL = SEASON_ROWS_SQL + """
SELECT DISTINCT * FROM (
  SELECT watershed, medium, site, ts, temp FROM archive_hourly
  UNION ALL
  SELECT watershed, medium, site, ts, temp FROM season_rows WHERE season = 2021)
"""
SITE_CHANGES_SQL = SEASON_CHAIN_SQL + """
SELECT site, medium,
       CASE WHEN a.here AND s.here THEN 'continuing' WHEN s.here THEN 'new' ELSE 'absent' END
         AS status
FROM (SELECT DISTINCT site, medium, true AS here FROM archive_hourly) a
FULL JOIN (SELECT DISTINCT site, medium, true AS here FROM stitched WHERE season = 2021) s
  USING (site, medium)
"""
_MERGE_TEMPLATE = """,
latest AS (
  SELECT watershed, medium, site, ts, temp FROM (
    SELECT *, row_number() OVER (PARTITION BY watershed, medium, site, ts
                                 ORDER BY season DESC) AS rn
    FROM {rows} WHERE season IN (2021, 2022, 2023))
  WHERE rn = 1),
stored AS (
  SELECT watershed, medium, site, ts, max(temp) AS temp
  FROM archive_hourly GROUP BY watershed, medium, site, ts)
SELECT watershed, medium, site, ts,
       CASE WHEN l.site IS NOT NULL THEN l.temp ELSE a.temp END AS temp
FROM stored a FULL JOIN latest l USING (watershed, medium, site, ts)
"""
UPSERT_SQL = SEASON_ROWS_SQL + _MERGE_TEMPLATE.format(rows="season_rows")
REBUILD_SQL = SEASON_ROWS_SQL + _MERGE_TEMPLATE.format(rows="clean_rows")
SITE_SERIES_SQL = SEASON_CHAIN_SQL + """
SELECT site, medium, season, strftime(ts, '%Y-%m-%d %H:%M:%S') AS DateTime,
       strftime(ts, '%Y-%m-%d') AS Date,
       CAST(hour(ts) AS VARCHAR) || CASE WHEN minute(ts) >= 30 THEN '.5' ELSE '' END AS Time,
       coalesce(CAST(temp AS VARCHAR), 'NA') AS Temp
FROM (SELECT * FROM clean_water UNION ALL SELECT * FROM clean_air)
"""
LATE_FILES_SQL = SEASON_CHAIN_SQL + """
SELECT c.site, c.medium, c.season, k.closed_at, CAST(count(*) AS INTEGER) AS n_late,
       min(f.received_at) AS first_late
FROM candidates c JOIN (SELECT file_id, received_at FROM logger_files) f USING (file_id)
JOIN (SELECT site, medium, season, max(decided_at) AS closed_at
      FROM file_picks GROUP BY site, medium, season) k USING (site, medium, season)
WHERE f.received_at > k.closed_at
GROUP BY c.site, c.medium, c.season, k.closed_at
"""
SINGLE_DEPLOYMENT_SQL = SEASON_CHAIN_SQL + """
SELECT c.site, c.medium, c.season, c.file_id, c.seq,
       CASE WHEN o.off THEN date_trunc('hour', c.ts + INTERVAL 30 MINUTE) ELSE c.ts END AS ts,
       CASE WHEN EXISTS (SELECT 1 FROM spans m WHERE m.site = c.site AND m.medium = c.medium
                         AND m.season = c.season AND c.ts BETWEEN m.lo AND m.hi)
            THEN NULL ELSE c.temp END AS temp
FROM clipped c
LEFT JOIN bounds b USING (site, medium, season)
LEFT JOIN off_hour o USING (file_id)
WHERE NOT coalesce(c.ts < b.first_valid_ts, false) AND NOT coalesce(c.ts > b.last_valid_ts, false)
"""
INVALID_DECISIONS_SQL = SEASON_CHAIN_SQL + """
SELECT 'file_picks' AS source_table, p.site, p.medium, p.season, p.position, p.file_id AS ref_id,
       'unknown_file' AS problem
FROM picks p WHERE p.file_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM logger_files f WHERE f.file_id = p.file_id)
UNION ALL
SELECT 'file_picks', p.site, p.medium, p.season, p.position, p.file_id, 'wrong_series'
FROM picks p JOIN catalog c ON c.file_id = p.file_id
WHERE c.site IS DISTINCT FROM p.site OR c.medium <> p.medium
UNION ALL
SELECT 'file_picks', site, medium, season, NULL, NULL, 'unresolved_choice'
FROM selection WHERE source = 'unresolved'
UNION ALL
SELECT 'splice_points', s.site, s.medium, s.season, s.position, NULL, 'no_such_splice'
FROM splices s
WHERE NOT EXISTS (SELECT 1 FROM chosen c WHERE c.site = s.site AND c.medium = s.medium
                  AND c.season = s.season AND c.position = s.position)
   OR NOT EXISTS (SELECT 1 FROM chosen c WHERE c.site = s.site AND c.medium = s.medium
                  AND c.season = s.season AND c.position = s.position + 1)
UNION ALL
SELECT 'deployment_bounds', site, medium, season, NULL, NULL, 'reversed_bounds'
FROM bounds WHERE first_valid_ts > last_valid_ts
UNION ALL
SELECT 'edit_marks', site, medium, season, NULL, mark_id, 'reversed_range'
FROM edit_marks WHERE kind = 'range' AND end_ts < start_ts
"""

REVIEW_SLICES_SQL = SEASON_CHAIN_SQL + """,
sides AS (
  SELECT t.site, t.medium, t.season, t.position, 'old' AS side, c.file_id,
         t.transition_date - 1 AS from_date, 3 * s.obs_per_day AS n_rows
  FROM transitions t
  JOIN chosen c ON c.site = t.site AND c.medium = t.medium AND c.season = t.season
               AND c.position = t.position
  JOIN series s ON s.site = t.site AND s.medium = t.medium AND s.season = t.season
  UNION ALL
  SELECT t.site, t.medium, t.season, t.position, 'new', c.next_file,
         t.transition_date, 2 * s.obs_per_day
  FROM transitions t
  JOIN chosen c ON c.site = t.site AND c.medium = t.medium AND c.season = t.season
               AND c.position = t.position
  JOIN series s ON s.site = t.site AND s.medium = t.medium AND s.season = t.season)
SELECT site, medium, season, position, side, file_id, rn, seq, ts, temp FROM (
  SELECT d.site, d.medium, d.season, d.position, d.side, d.file_id, d.n_rows, r.seq, r.ts, r.temp,
         row_number() OVER (PARTITION BY d.site, d.medium, d.season, d.position, d.side
                            ORDER BY r.ts, r.seq) AS rn
  FROM sides d JOIN readings r ON r.file_id = d.file_id AND CAST(r.ts AS DATE) >= d.from_date)
WHERE rn <= n_rows
"""
BACKFILL_SQL = SEASON_CHAIN_SQL + """,
cleaned AS (
  SELECT g.site, g.medium, g.season, g.ts, m.temp
  FROM stitched g LEFT JOIN masked m USING (site, medium, season, ts)),
ends AS (
  SELECT site, medium, season, max(ts) FILTER (WHERE temp IS NOT NULL) AS last_ts,
         max(ts) AS window_end
  FROM cleaned GROUP BY site, medium, season),
donors AS (
  SELECT e.site, e.medium, e.season, e.last_ts, f.file_id AS donor
  FROM ends e
  JOIN (SELECT site, medium, season, arg_min(file_id, (position, file_id)) AS file_id
        FROM chosen GROUP BY site, medium, season) f
    ON f.site = e.site AND f.medium = e.medium AND f.season = e.season + 1
  WHERE e.last_ts IS NULL OR e.last_ts < e.window_end),
donor_times AS (
  SELECT d.site, d.medium, d.season, d.last_ts, r.temp,
         CASE WHEN s.time_fix = 'truncate' THEN date_trunc('hour', r.ts)
              WHEN s.time_fix = 'round' AND o.off THEN date_trunc('hour', r.ts + INTERVAL 30 MINUTE)
              ELSE r.ts END AS ts
  FROM donors d JOIN series s USING (site, medium, season)
  JOIN readings r ON r.file_id = d.donor
  LEFT JOIN off_hour o ON o.file_id = d.donor),
donor_vals AS (
  SELECT d.site, d.medium, d.season, d.ts, max(d.temp) AS temp FROM donor_times d
  LEFT JOIN bounds b ON b.site = d.site AND b.medium = d.medium AND b.season = d.season + 1
  WHERE (d.last_ts IS NULL OR d.ts > d.last_ts)
    AND NOT coalesce(d.ts < b.first_valid_ts, false) AND NOT coalesce(d.ts > b.last_valid_ts, false)
    AND NOT EXISTS (SELECT 1 FROM spans m WHERE m.site = d.site AND m.medium = d.medium
                    AND m.season = d.season + 1 AND d.ts BETWEEN m.lo AND m.hi)
  GROUP BY d.site, d.medium, d.season, d.ts)
SELECT g.site, g.medium, g.season, g.ts, coalesce(g.temp, v.temp) AS temp,
       CASE WHEN g.temp IS NOT NULL THEN 'season' WHEN v.temp IS NOT NULL THEN 'backfill' END
         AS source
FROM cleaned g LEFT JOIN donor_vals v USING (site, medium, season, ts)
"""

SEASON_ORACLES: dict[str, str] = {
    "review_slices": REVIEW_SLICES_SQL,
    "backfill_season": BACKFILL_SQL,
    "season_candidates": CANDIDATES_SQL,
    "select_files": SELECTION_SQL,
    "clip_to_season": CLIP_SQL,
    "time_grid": GRID_SQL,
    "fill_time_series": FILLED_FILES_SQL,
    "resolve_transitions": TRANSITIONS_SQL,
    "stitch_season": STITCH_SQL,
    "trim_deployment": TRIM_SQL,
    "mask_edits": MASK_SQL,
    "clean_water_season": CLEAN_WATER_SQL,
    "clean_air_season": CLEAN_AIR_SQL,
    "stack_sites": STACK_SQL,
    "threshold_flags": THRESHOLD_FLAGS_SQL,
    "season_completeness": COMPLETENESS_SQL,
    "transition_summary": TRANSITION_SUMMARY_SQL,
    "backfill_candidates": BACKFILL_CANDIDATES_SQL,
    "fill_from_next": FILL_FROM_NEXT_SQL,
    "two_day_swing": TWO_DAY_SWING_SQL,
    "qc_report": QC_REPORT_SQL,
    "append_season": APPEND_SQL,
    "append_season_evolving": APPEND_EVOLVING_SQL,
    "site_changes": SITE_CHANGES_SQL,
    "upsert_archive_season": UPSERT_SQL,
    "rebuild_archive": REBUILD_SQL,
    "write_site_series": SITE_SERIES_SQL,
    "late_file_seasons": LATE_FILES_SQL,
    "clean_single_deployment": SINGLE_DEPLOYMENT_SQL,
    "invalid_decisions": INVALID_DECISIONS_SQL,
}
