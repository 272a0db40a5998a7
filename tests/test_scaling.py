"""Plans that keep each task's share of a large study bounded."""

from __future__ import annotations

from pyspark.sql import functions as F

import pytest

from streamtherm import session
from streamtherm.operators import archive, edits, quality, resample, seasons, splice


def windows(spark, n_sites):
    return spark.range(0, n_sites, 1, 1).selectExpr(
        "concat('S', id) AS site", "'water' AS medium", "2021 AS season", "date'2021-09-01' AS start_date",
        "date'2022-08-31' AS end_date", "24 AS obs_per_day")


def plan(df) -> list[str]:
    """Lines of the physical plan, from the last step to the first."""
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def depth(line: str) -> int:
    return len(line) - len(line.lstrip(" :+-"))


def under(lines: list[str], name: str) -> list[str]:
    """Everything that the first step called ``name`` reads."""
    at = next((i for i, line in enumerate(lines) if name in line), len(lines))
    below = lines[at + 1:]
    end = next((i for i, line in enumerate(below) if depth(line) <= depth(lines[at])), len(below))
    return below[:end]


def test_many_windows_are_generated_by_several_tasks(spark):
    grid = seasons.slot_grid(windows(spark, 120), seasons.SERIES)
    per_task = [r["count"] for r in grid.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 120 * 365 * 24
    assert len(per_task) == 3 and max(per_task) <= seasons.SLOTS_PER_TASK


def test_the_grid_of_files_is_not_broadcast(spark):
    clipped = spark.createDataFrame(
        [("S0", "water", 2021, 1, "2021-09-01 01:00:00", 5.0), ("S0", "water", 2021, 1, "2021-09-01 01:00:00", 5.0),
         ("S0", "water", 2021, 2, "2021-09-01 01:00:00", 6.0), ("S0", "water", 2021, 2, "2021-09-01 01:20:00", 7.0)],
        "site string, medium string, season int, file_id long, ts string, temp double").withColumn(
        "ts", F.col("ts").cast("timestamp_ntz"))
    filled = seasons.fill_time_series(clipped, windows(spark, 2))
    assert not any("Generate" in line for line in under(plan(filled), "BroadcastExchange"))
    found = filled.groupBy("site", "file_id").agg(F.count("*").alias("n"), F.sum("temp").alias("t")).collect()
    assert sorted(map(tuple, found)) == [("S0", 1, 365 * 24, 5.0), ("S0", 2, 365 * 24, 6.0)]


def test_slots_are_combined_after_the_shuffle_only(spark):
    values = spark.range(5).selectExpr("'A' AS watershed", "'water' AS medium", "concat('S', id) AS site", "2021 AS season",
                                       "timestamp_ntz'2021-09-01 01:00:00' AS ts", "1 AS priority", "true AS incoming",
                                       "2.0D AS temp")
    grid = seasons.slot_grid(windows(spark, 5), seasons.SERIES)
    for rows in (splice.align_to_grid(grid, values, seasons.SERIES), archive.merge_rows(values)):
        assert any("Exchange hashpartitioning" in line for line in under(plan(rows), "partial_max"))


def largest_task(rows) -> int:
    return max(r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect())


@pytest.fixture
def year(spark, monkeypatch):
    """A year of 40 sites, of which a task should get about 10,000 rows."""
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10_000)
    grid = seasons.slot_grid(windows(spark, 40), seasons.SERIES)
    return session.persist_for_job(grid.selectExpr("*", "2.0D AS temp", "1 AS priority", "'A' AS watershed", "false AS incoming"))


def test_tasks_get_few_slots_however_well_they_pack(year):
    assert largest_task(splice.align_to_grid(year, year, seasons.SERIES)) < 15_000
    assert largest_task(archive.merge_rows(year)) < 15_000
    assert largest_task(archive.append_season_evolving(year, year)) < 15_000


def test_tasks_read_few_rows_of_a_frame_put_aside(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_FILE", 1_000)
    aside = session.persist_for_job(spark.range(0, 100_000, 1, 1))
    assert aside.count() == 100_000 and largest_task(aside) <= 33_000


def test_an_archive_in_one_file_is_merged_by_tasks_of_few_rows(year, monkeypatch, tmp_path):
    year.limit(20_000).coalesce(1).write.parquet(str(tmp_path / "archive"))
    stored = year.sparkSession.read.parquet(str(tmp_path / "archive"))
    monkeypatch.setattr(session, "ROWS_PER_FILE", 1_000)
    assert len(stored.inputFiles()) == 1
    for rows in (archive.merge_rows(stored), archive.append_season_evolving(stored, stored.limit(0))):
        assert len(rows.inputFiles()) >= 20


def test_tasks_get_few_series(year):
    # a series has 8760 slots, and chance may bring several to one task
    assert largest_task(resample.fill_from_next(year)) <= 6 * 8760
    for rows in (resample.fill_from_next(year), quality.two_day_swing(year, windows(year.sparkSession, 40))):
        assert any("REPARTITION_BY_NUM" in line for line in plan(rows))


def test_marks_take_one_join(spark):
    day = lambda hours: F.expr(f"timestamp_ntz'2021-09-01 00:00:00' + make_dt_interval(0, {hours})")
    series = ["'S' AS site", "'water' AS medium", "2021 AS season"]
    rows = spark.range(8).selectExpr(*series, "CAST(id % 4 AS INT) AS h", "2.0D AS temp").withColumn("ts", day("h")).drop("h")
    # hours 1 and 2 are marked by a point and by two ranges, one of them given end first
    marks = spark.createDataFrame([("point", 1, None), ("range", 1, 2), ("range", 2, 1)], "kind string, a int, b int").selectExpr(
        *series, "kind", "a", "b").withColumn("start_ts", day("a")).withColumn("end_ts", day("b"))
    masked = edits.mask_edits(rows, marks)
    assert sum("Join" in line for line in plan(masked)) == 1
    assert sorted((r.ts.hour, r.temp) for r in masked.collect()) == sorted([(0, 2.0), (3, 2.0)] * 2 + [(1, None), (2, None)] * 2)
