"""Merges that must not depend on reruns, order or batching."""

from __future__ import annotations

from pyspark.sql import functions as F

from streamtherm.functions.calendar import water_year
from streamtherm.operators import archive, decisions
from streamtherm.operators.seasons import DEFAULT_SEASONS
from streamtherm.plans.study import Study
from streamtherm.session import new_work_path
from tests.helpers import same_rows, spark_rows


def _merged(spark, s, order, repeat=()):
    path = new_work_path(spark, "test_archive")
    archive.write_archive(s.tables.archive_hourly, path)
    rows = s.season_rows(s.masked, DEFAULT_SEASONS)
    for season in [*order, *repeat]:
        archive.upsert_seasons(spark, path, rows.where(F.col("season") == season))
    return spark_rows(archive.read_archive(spark, path))


def test_upsert_ignores_order_and_reruns(spark, odd):
    s = Study(spark, odd)
    forward = _merged(spark, s, DEFAULT_SEASONS)
    backward = _merged(spark, s, list(reversed(DEFAULT_SEASONS)), repeat=[DEFAULT_SEASONS[0]])
    assert same_rows(forward, backward)


def test_seasons_merge_at_once_and_leave_other_partitions_alone(spark, odd):
    s = Study(spark, odd)
    path = new_work_path(spark, "test_archive")
    archive.write_archive(s.tables.archive_hourly, path)
    files = lambda: {r.f: r.water_year for r in spark.read.parquet(path).select(
        F.input_file_name().alias("f"), "water_year").distinct().collect()}
    before = files()
    rows = s.season_rows(s.masked, DEFAULT_SEASONS)
    archive.upsert_seasons(spark, path, rows)
    first = min(r.water_year for r in rows.select(water_year(F.col("ts")).alias("water_year")).distinct().collect())
    old = {f for f, year in before.items() if year < first}
    assert old and old <= set(files())
    assert same_rows(spark_rows(archive.read_archive(spark, path)), _merged(spark, s, DEFAULT_SEASONS))


def test_decision_log_merges_in_batches(spark, odd):
    log = Study(spark, odd).tables.deployment_bounds
    keys, fields = decisions.BOUND_KEYS, decisions.BOUND_FIELDS
    whole = decisions.latest_decisions(log, keys, fields)
    tagged = log.withColumn("_batch", F.abs(F.hash("site", "decided_at")) % 3)
    path, stored = new_work_path(spark, "test_decisions"), None
    for batch in (2, 0, 1):
        rows = tagged.where(F.col("_batch") == batch).drop("_batch")
        current = decisions.store_decisions(rows, f"{path}/{batch}", keys, fields, stored)
        stored = f"{path}/{batch}"
    assert same_rows(spark_rows(current), spark_rows(whole))
