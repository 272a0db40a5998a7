"""Per-file facts: coverage, site names and files saved twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtherm.session import persist_for_job


def file_coverage(readings: DataFrame) -> DataFrame:
    """First and last reading and reading count of each file with readings.

    One aggregation with map-side partial results: only one row per file and
    task crosses the shuffle.
    """
    return (
        readings.groupBy("file_id", "site", "medium")
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
             F.count(F.lit(1)).alias("n_readings"))
        .select("file_id", "site", "medium", "first_ts", "last_ts",
                F.to_date("first_ts").alias("first_date"), F.to_date("last_ts").alias("last_date"),
                "n_readings")
    )


def attach_site_names(catalog: DataFrame, site_registry: DataFrame) -> DataFrame:
    """Display name and registry watershed of each file's site (null if unknown)."""
    names = site_registry.select(
        "site", "site_name", F.col("watershed").alias("registry_watershed"))
    return catalog.select("file_id", "site").join(names, "site", "left").select(
        "file_id", "site", "site_name", "registry_watershed")


def duplicate_files(lines: DataFrame) -> DataFrame:
    """Pairs of files whose lines are identical, line for line.

    Each file gets a fingerprint — its line count and two order-aware sums of
    line hashes — from hashes alone: text is shuffled only for files that share
    a fingerprint, and a repeated line number counts once.  Files that share a
    fingerprint form a group; every member is then compared line by line with
    the group's lowest id, which proves equality exactly (equality is
    transitive), at a cost linear in lines rather than in pairs.  Only the
    output itself — the pairs of proven members — grows with the group size.
    """
    lines = lines.select("file_id", "line_no", "line")
    h1 = F.xxhash64(F.col("line_no"), F.col("line"))
    h2 = F.hash(F.col("line"), F.col("line_no")).cast("bigint")
    hashes = lines.groupBy("file_id", "line_no").agg(F.min(h1).alias("h1"), F.min(h2).alias("h2"))
    prints = hashes.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.col("h1") % 1_000_000_007).alias("h1"),
        F.sum("h2").alias("h2"),
    ).where(F.col("n_lines") >= 1)
    groups = prints.groupBy("n_lines", "h1", "h2").agg(
        F.min("file_id").alias("rep"), F.count(F.lit(1)).alias("k")).where(F.col("k") > 1)
    members = prints.join(groups, ["n_lines", "h1", "h2"]).where(F.col("file_id") != F.col("rep")) \
        .select("file_id", "rep", "n_lines")
    members = persist_for_job(members)
    once = ["file_id", "line_no"]
    member_lines = lines.join(members, "file_id").dropDuplicates(once)
    reps = persist_for_job(groups.select(F.col("rep").alias("file_id")))
    rep_lines = lines.join(reps, "file_id").dropDuplicates(once).select(
        F.col("file_id").alias("rep"), "line_no", F.col("line").alias("rep_line"))
    mismatched = (
        member_lines.join(rep_lines, ["rep", "line_no"], "left")
        .where(~F.col("line").eqNullSafe(F.col("rep_line")))
        .select("file_id").distinct()
    )
    proven = members.join(mismatched, "file_id", "left_anti")
    # a group: its representative plus every proven member
    group_rows = proven.select("rep", "file_id", "n_lines").unionByName(
        proven.select("rep", F.col("rep").alias("file_id"), "n_lines").distinct())
    a = group_rows.select("rep", F.col("file_id").alias("file_a"), "n_lines")
    b = group_rows.select("rep", F.col("file_id").alias("file_b"))
    return (
        a.join(b, "rep").where(F.col("file_a") < F.col("file_b"))
        .select("file_a", "file_b", F.col("n_lines").cast("bigint"))
    )
