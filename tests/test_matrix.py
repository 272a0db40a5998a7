"""Wide site matrices: every grid slot is there, and written files give the long rows back."""

from __future__ import annotations

from pyspark.sql import functions as F

from streamtherm.operators import archive
from streamtherm.plans import season_jobs
from streamtherm.plans.study import Study

KEYS = ["watershed", "medium", "season"]


def test_matrix_rows_are_all_grid_slots(spark, odd):
    wide = season_jobs.site_matrix(spark, odd).select(*KEYS, "ts").collect()
    s = Study(spark, odd)
    slots = archive.with_registry_watershed(s.stitched, s.tables.site_registry).select(*KEYS, "ts").distinct()
    assert sorted(map(str, wide)) == sorted(map(str, slots.collect()))


def test_matrix_has_each_tables_own_sites(spark):
    rows = [("A", "a1", 1, 5.0), ("A", "a2", 2, None), ("B", "b1", 1, 7.0), ("A", "a1", 2, 6.0)]
    long = spark.createDataFrame(rows, "watershed string, site string, day int, temp double").withColumn(
        "ts", F.expr("timestamp_ntz '2030-01-01 00:00:00' + make_dt_interval(day)")).drop("day")
    got = archive.site_matrix(long, ["watershed"]).orderBy("watershed", "ts").collect()
    assert [(r.watershed, r.sites, r.temps) for r in got] == [
        ("A", ["a1", "a2"], [5.0, None]), ("A", ["a1", "a2"], [6.0, None]), ("B", ["b1"], [7.0])]


def test_selected_sites_have_values(spark):
    rows = [("A", "water", "a1", 5.0), ("A", "water", "a1", None), ("A", "air", "a1", None), ("A", "water", "b", 1.0)]
    long = spark.createDataFrame(rows, "watershed string, medium string, site string, temp double").withColumn(
        "ts", F.expr("timestamp_ntz '2030-01-01 00:00:00'"))
    found = lambda *a: sorted((r.medium, r.site, r.temp is None) for r in archive.select_sites(long, *a).collect())
    assert found() == [("water", "a1", False), ("water", "a1", True), ("water", "b", False)]
    assert found(["b", "b", "c"]) == [("water", "b", False)]
