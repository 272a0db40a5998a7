"""Third-party (partner) readings: site mapping, hourly means and gap filling.

Partner labels are few compared with readings, so labels are mapped once on
their distinct values and the small mapping is joined back to the readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtherm.functions.sites import label_prefix, normalized_label
from streamtherm.functions.timestamps import truncate_to_hour
from streamtherm.operators.edits import filter_plausible
from streamtherm.session import persist_for_job

# Partner date and time text: M/d/yy (two-digit years 69-99 are 19xx) and h:mm AM/PM.
_DATE = r"^\s*(\d{1,2})/(\d{1,2})/(\d{2})\s*$"
_TIME = r"^\s*(\d{1,2}):(\d{2})\s*([AaPp][Mm])\s*$"


def normalize_site_ids(partner: DataFrame, site_aliases: DataFrame,
                       site_registry: DataFrame) -> DataFrame:
    """Site code of every distinct station label, and the rule that found it.

    Labels compare trimmed and upper-cased.  An alias wins (the smallest site
    if several aliases match), then the label itself if it is a registered
    site, then its text before the first ``.`` or ``_`` if that is a site.
    """
    labels = partner.select("station_label").distinct().withColumn(
        "_norm", normalized_label(F.col("station_label")))
    aliases = (
        site_aliases.groupBy(normalized_label(F.col("alias")).alias("_norm"))
        .agg(F.min("site").alias("alias_site")))
    sites = site_registry.select("site").distinct()
    as_code = sites.select(F.col("site").alias("_norm"), F.col("site").alias("code_site"))
    as_prefix = sites.select(F.col("site").alias("_prefix"), F.col("site").alias("prefix_site"))
    return (
        labels.withColumn("_prefix", label_prefix(F.col("_norm")))
        .join(aliases, "_norm", "left")
        .join(as_code, "_norm", "left")
        .join(as_prefix, "_prefix", "left")
        .select(
            "station_label",
            F.coalesce("alias_site", "code_site", "prefix_site").alias("site"),
            F.when(F.col("alias_site").isNotNull(), "alias")
            .when(F.col("code_site").isNotNull(), "code")
            .when(F.col("prefix_site").isNotNull(), "prefix")
            .otherwise("none").alias("rule"),
        )
    )


def site_id_collisions(site_ids: DataFrame) -> DataFrame:
    """Sites reached by two or more distinct labels, with the labels."""
    return (
        site_ids.where(F.col("site").isNotNull())
        .groupBy("site")
        .agg(F.sort_array(F.collect_set("station_label")).alias("labels"))
        .select("site", F.size("labels").cast("int").alias("n_labels"), "labels")
        .where(F.col("n_labels") >= 2)
    )


def partner_time(obs_date, obs_time):
    """Wall-clock time of a partner reading; null when either text is unreadable."""
    def d(i):
        return F.regexp_extract(obs_date, _DATE, i)

    def t(i):
        return F.regexp_extract(obs_time, _TIME, i)

    yy = d(3).cast("int")
    year = F.when(yy >= 69, yy + 1900).otherwise(yy + 2000)
    hour = t(1).cast("int")
    ampm = F.upper(t(3))
    hour24 = F.when((hour >= 1) & (hour <= 12),
                    F.when(ampm == "AM", hour % 12).otherwise(hour % 12 + 12))
    ok = F.coalesce(obs_date.rlike(_DATE) & obs_time.rlike(_TIME), F.lit(False))
    return F.when(ok, F.try_make_timestamp_ntz(year, d(1).cast("int"), d(2).cast("int"), hour24,
                                               t(2).cast("int"), F.lit(0)))


def mapped_partner_readings(partner: DataFrame, site_ids: DataFrame) -> DataFrame:
    """Plausible partner readings with a site and a parsed time."""
    mapping = persist_for_job(site_ids.where(F.col("site").isNotNull())
                              .select("station_label", "site"))
    return (
        filter_plausible(partner)
        .join(mapping, "station_label")
        .select("provider", "site", partner_time(F.col("obs_date"), F.col("obs_time")).alias("ts"),
                "temp_c")
        .where(F.col("ts").isNotNull())
    )


def partner_hourly_mean(partner: DataFrame, site_ids: DataFrame) -> DataFrame:
    """Mean of each site's partner readings per clock hour, providers pooled."""
    return (
        mapped_partner_readings(partner, site_ids)
        .groupBy("site", truncate_to_hour(F.col("ts")).alias("ts"))
        .agg(F.avg("temp_c").alias("temp"), F.count(F.lit(1)).alias("n"))
    )


def fill_archive_from_partner(archive: DataFrame, hourly: DataFrame) -> DataFrame:
    """Archive water rows with null values filled from partner hourly means.

    The archive always wins and no row is added.  The donor has at most one
    row per ``(site, ts)``, so the join cannot multiply archive rows; it is
    broadcast only if its files are small, else joined with a shuffle.
    """
    donor = persist_for_job(hourly.select("site", "ts", F.col("temp").alias("_donor")))
    water = archive.where(F.col("medium") == "water")
    return (
        water.join(donor, ["site", "ts"], "left")
        .select("watershed", "medium", "site", "ts",
                F.coalesce("temp", "_donor").alias("temp"),
                (F.col("temp").isNull() & F.col("_donor").isNotNull()).alias("filled"))
    )


def unmapped_labels(site_ids: DataFrame) -> DataFrame:
    """Labels no rule maps to a site, for review."""
    return site_ids.where(F.col("site").isNull()).select("station_label", "rule")


def combine_providers(archive: DataFrame, hourly: DataFrame) -> DataFrame:
    """Archive water rows and partner hourly means in one long table with ``source``."""
    return (
        archive.where(F.col("medium") == "water")
        .select("site", "ts", "temp", F.lit("archive").alias("source"))
        .unionByName(hourly.select("site", "ts", "temp", F.lit("partner").alias("source")))
    )


def logger_layout_rows(hourly: DataFrame) -> DataFrame:
    """Partner hourly means in the logger-export layout: record number, time text, value."""
    w = Window.partitionBy("site").orderBy("ts")
    return hourly.select(
        "site", F.row_number().over(w).cast("bigint").alias("n"),
        F.date_format("ts", "MM/dd/yyyy hh:mm:ss a").alias("Date"),
        F.col("temp").alias("WT"))
