"""Measures for studies and planning: gaps, daily temperatures, warming with the air, and rows to review."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtherm.functions.timestamps import slot_minutes
from streamtherm.operators.decisions import current_bounds
from streamtherm.operators.seasons import SERIES
from streamtherm.session import deal_out, persist_for_job

ARCHIVE_SERIES = ["watershed", "medium", "site"]


def archive_gaps(gridded: DataFrame, study_settings: DataFrame, partner_hourly: DataFrame) -> DataFrame:
    """Runs of successive null slots of gridded series, with how many of them partner readings could fill.

    Among the null slots of a series, the slot's number less its place among them stays the same
    within a gap, so only null slots are sorted.
    """
    rate = F.broadcast(study_settings.select("watershed", slot_minutes(F.col("obs_per_day")).alias("_step")))
    donors = partner_hourly.select("site", "ts", F.lit("water").alias("medium"), F.lit(1).alias("_donor")).distinct()
    number = F.floor(F.unix_seconds(F.col("ts").cast("timestamp")) / (60 * F.col("_step")))
    place = F.row_number().over(Window.partitionBy(*ARCHIVE_SERIES).orderBy("ts"))
    missing = persist_for_job(gridded.where(F.col("temp").isNull()).join(donors, ["medium", "site", "ts"], "left"))
    return (
        deal_out(missing, ARCHIVE_SERIES, missing.count()).join(rate, "watershed")
        .withColumn("_gap", number - place)
        .groupBy(*ARCHIVE_SERIES, "_gap")
        .agg(F.min("ts").alias("gap_start"), F.max("ts").alias("gap_end"), F.count(F.lit(1)).alias("n_slots"),
             F.count("_donor").alias("n_fillable"))
        .drop("_gap")
    )


def daily_temperatures(archive: DataFrame) -> DataFrame:
    """Count, least, mean and greatest water temperature per site and date, and the seven-day mean of daily maxima.

    That mean is centred on the date and null unless all seven dates have values.
    """
    site = ["watershed", "site"]
    daily = (
        archive.where((F.col("medium") == "water") & F.col("temp").isNotNull())
        .groupBy(*site, F.to_date("ts").alias("date"))
        .agg(F.count(F.lit(1)).alias("n_values"), F.min("temp").alias("min_temp"), F.avg("temp").alias("mean_temp"),
             F.max("temp").alias("max_temp"))
    )
    week = Window.partitionBy(*site).orderBy(F.unix_date("date")).rangeBetween(-3, 3)
    return daily.withColumn("max_7day", F.when(F.count(F.lit(1)).over(week) == 7, F.avg("max_temp").over(week)))


def warming_trends(daily: DataFrame) -> DataFrame:
    """Yearly change of each site's monthly mean temperature: the median slope between every two years.

    A month counts in the years in which all of its dates have values.  One odd year hardly moves the trend.
    """
    key = ["watershed", "site", "month"]
    months = (
        daily.groupBy("watershed", "site", F.month("date").alias("month"), F.year("date").alias("year"))
        .agg(F.count(F.lit(1)).alias("_dates"), F.day(F.last_day(F.min("date"))).alias("_length"), F.avg("mean_temp").alias("value"))
        .where("_dates = _length").select(*key, "year", "value")
    )
    later = months.select(*key, F.col("year").alias("_year"), F.col("value").alias("_value"))
    slope = (F.col("_value") - F.col("value")) / (F.col("_year") - F.col("year"))
    trends = months.join(later, key).where("_year > year").groupBy(*key).agg(F.median(slope).alias("trend"))
    years = months.groupBy(*key).agg(F.count(F.lit(1)).alias("n_years"), F.min("year").alias("first_year"),
                                     F.max("year").alias("last_year"), F.avg("value").alias("mean_temp"))
    return years.join(trends, key)


def archive_changes(before: DataFrame, after: DataFrame, site_registry: DataFrame, study_settings: DataFrame) -> DataFrame:
    """Shared archive values that were added, changed or removed between two versions of the archive.

    A null value and a missing row both count as no value.  Retired sites and dates before a watershed's
    share date are left out.  Both versions meet in one aggregation, in which repeated rows collapse.
    """
    slot = [*ARCHIVE_SERIES, "ts"]
    value = lambda new: F.max(F.when(F.col("_new") == new, F.col("temp")))
    old, new = F.col("old_temp"), F.col("new_temp")
    change = (F.when(old.isNull() & new.isNotNull(), "added").when(old.isNotNull() & new.isNull(), "removed")
              .when(F.abs(old - new) >= 1e-6, "changed"))
    shared = F.broadcast(study_settings.select("watershed", "share_since"))
    active = lambda rows: (rows.join(shared, "watershed").where(F.to_date("ts") >= F.col("share_since"))
                           .join(site_registry.where("retired").select("site"), "site", "left_anti"))
    both = active(before).select(*slot, "temp", F.lit(False).alias("_new")).unionByName(
        active(after).select(*slot, "temp", F.lit(True).alias("_new")))
    return (both.groupBy(*slot).agg(value(False).alias("old_temp"), value(True).alias("new_temp"))
            .select(*slot, change.alias("change"), "old_temp", "new_temp").where("change is not null"))


def air_water_sensitivity(archive: DataFrame) -> DataFrame:
    """The straight line that a site's daily mean water temperatures follow over its daily mean air temperatures.

    A site whose stream hardly warms with the air has a small ``slope``.
    """
    mean = lambda medium: F.avg(F.when(F.col("medium") == medium, F.col("temp")))
    days = (archive.groupBy("watershed", "site", F.to_date("ts").alias("date"))
            .agg(mean("water").alias("water"), mean("air").alias("air")).where("water is not null and air is not null"))
    varies = lambda name: F.min(name) < F.max(name)
    return days.groupBy("watershed", "site").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.when(varies("air"), F.regr_slope("water", "air")).alias("slope"),
        F.when(varies("air"), F.regr_intercept("water", "air")).alias("intercept"),
        F.when(varies("air") & varies("water"), F.regr_r2("water", "air")).alias("r2"))


def decision_slices(stitched: DataFrame, cleaned: DataFrame, windows: DataFrame, deployment_bounds: DataFrame,
                    edit_marks: DataFrame, site_registry: DataFrame) -> DataFrame:
    """Stitched rows around each decision, beside the cleaned readings of the site's neighbor.

    A bound's slice is its whole date, and a range has one slice of seven dates from its start and one
    from its end.  Every slice is listed once per date, so rows find theirs by an equality join.
    """
    bounds = current_bounds(deployment_bounds)
    ranges = edit_marks.where("kind = 'range'")
    none = F.lit(None).cast("bigint")

    def slices(rows: DataFrame, name: str, mark, ts, days: int) -> DataFrame:
        return rows.select(*SERIES, F.lit(name).alias("slice"), mark.alias("mark_id"), F.to_date(ts).alias("_from"),
                           F.lit(days).alias("_days"))

    start, end = F.col("start_ts"), F.col("end_ts")
    listed = (
        slices(bounds, "deployment", none, F.col("first_valid_ts"), 1)
        .unionByName(slices(bounds, "recovery", none, F.col("last_valid_ts"), 1))
        .unionByName(slices(ranges, "range_start", F.col("mark_id"), F.least(start, end), 7))
        .unionByName(slices(ranges.where(end.isNotNull()), "range_end", F.col("mark_id"), F.greatest(start, end), 7))
        .join(windows.select(*SERIES, "start_date", "end_date"), SERIES)
        .where(F.col("_from").between(F.col("start_date"), F.col("end_date")))
        .withColumn("_day", F.explode(F.sequence("_from", F.date_add("_from", F.col("_days") - 1))))
        .select(*SERIES, "slice", "mark_id", "_day")
    )
    neighbors = site_registry.select("site", "neighbor_site")
    beside = cleaned.select(F.col("site").alias("neighbor_site"), "medium", "season", "ts", F.col("temp").alias("neighbor_temp"))
    return (
        stitched.withColumn("_day", F.to_date("ts")).join(listed, [*SERIES, "_day"]).join(neighbors, "site", "left")
        .join(beside, ["neighbor_site", "medium", "season", "ts"], "left")
        .select(*SERIES, "slice", "mark_id", "ts", "temp", "neighbor_temp")
    )
