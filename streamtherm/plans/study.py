"""The frames of one data folder, built lazily and shared within a job.

A :class:`Study` wires the operators together in the order the cleaning
work runs: parse downloads, pick files per season, splice, trim, mask and
regrid.  Each property is a lazy DataFrame; nothing runs until a job asks
for rows, and a job only pays for the frames it uses.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtherm.operators import catalog as cat
from streamtherm.operators import decisions, edits, partner, seasons, splice
from streamtherm.session import persist_for_job, prepare
from streamtherm.sources import logger_text
from streamtherm.sources.tables import Tables

SERIES = seasons.SERIES


class Study:
    """Lazily built frames over the tables in one folder.

    ``frames`` takes the place of the properties that it names, for a job that has them already or works
    on a part of the study.
    """

    def __init__(self, spark: SparkSession, root: str, **frames: DataFrame):
        self.spark = prepare(spark)
        self.tables = Tables(spark, root)
        vars(self).update(frames)

    # downloads --------------------------------------------------------
    @cached_property
    def catalog(self) -> DataFrame:
        """Catalog with the reader's per-file details (layout, first time text, ...)."""
        return logger_text.catalog_files(self.tables.logger_files, self.tables.logger_lines)

    @cached_property
    def parsed(self) -> DataFrame:
        return logger_text.parse_lines(self.tables.logger_lines, self.catalog)

    @cached_property
    def readings(self) -> DataFrame:
        """Parsed readings, persisted: most jobs read them several times."""
        return persist_for_job(logger_text.readings_from_parsed(self.parsed))

    @cached_property
    def coverage(self) -> DataFrame:
        return persist_for_job(cat.file_coverage(self.readings))

    # seasons ----------------------------------------------------------
    @cached_property
    def candidates(self) -> DataFrame:
        t = self.tables
        return seasons.season_candidates(self.coverage, t.site_registry, t.study_settings)

    @cached_property
    def selection(self) -> DataFrame:
        return persist_for_job(seasons.select_files(self.candidates, self.tables.file_picks))

    @cached_property
    def windows(self) -> DataFrame:
        """One row per selected series: watershed, window, sampling rate, time fix."""
        t = self.tables
        return persist_for_job(
            seasons.series_windows(self.selection, t.site_registry, t.study_settings))

    @cached_property
    def grid(self) -> DataFrame:
        return seasons.slot_grid(self.windows, SERIES)

    @cached_property
    def clipped(self) -> DataFrame:
        t = self.tables
        return seasons.clip_to_season(self.selection, self.readings, t.site_registry,
                                      t.study_settings)

    @cached_property
    def bounds(self) -> DataFrame:
        return decisions.current_bounds(self.tables.deployment_bounds)

    # splicing ---------------------------------------------------------
    @cached_property
    def transitions(self) -> DataFrame:
        return persist_for_job(splice.resolve_transitions(
            self.selection, self.readings, self.coverage, self.tables.splice_points))

    @cached_property
    def stitched(self) -> DataFrame:
        kept = splice.kept_readings(self.selection, self.readings, self.transitions, self.windows)
        return persist_for_job(splice.stitch(kept, self.grid, self.selection))

    # edits ------------------------------------------------------------
    @cached_property
    def trimmed(self) -> DataFrame:
        return edits.trim_deployment(self.stitched, self.tables.deployment_bounds)

    @cached_property
    def masked(self) -> DataFrame:
        return edits.mask_edits(self.trimmed, self.tables.edit_marks)

    @cached_property
    def clean_water(self) -> DataFrame:
        """Water seasons on their full grid: trimmed slots and masked readings null."""
        water = self.stitched.where(F.col("medium") == "water")
        blanked = edits.blank_out_of_bounds(water, self.tables.deployment_bounds)
        return edits.mask_edits(blanked, self.tables.edit_marks)

    @cached_property
    def clean_air(self) -> DataFrame:
        """Air seasons spliced and cut at recovery; no masks, no deployment trim."""
        air = self.stitched.where(F.col("medium") == "air")
        return edits.trim_deployment(air, self.tables.deployment_bounds, deployment=False)

    @cached_property
    def stacked(self) -> DataFrame:
        return self.clean_water.unionByName(self.clean_air).where(F.col("ts").isNotNull())

    # partner data -----------------------------------------------------
    @cached_property
    def site_ids(self) -> DataFrame:
        t = self.tables
        return partner.normalize_site_ids(t.partner_series, t.site_aliases, t.site_registry)

    @cached_property
    def partner_hourly(self) -> DataFrame:
        return partner.partner_hourly_mean(self.tables.partner_series, self.site_ids)

    def season_rows(self, frame: DataFrame, seasons_wanted) -> DataFrame:
        """Rows of the given seasons with the registry watershed."""
        from streamtherm.operators.archive import with_registry_watershed

        rows = frame.where(F.col("season").isin(list(seasons_wanted)))
        return with_registry_watershed(rows, self.tables.site_registry)
