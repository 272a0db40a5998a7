"""Studies and reviews on small series whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from streamtherm.operators import analysis

DAY = dt.datetime(2020, 3, 1)


def archive(spark, rows):
    """(medium, day, hour, temp) of site A in watershed W, days counted from March 1, 2020."""
    return spark.createDataFrame([("W", medium, "A", (DAY + dt.timedelta(days=d, hours=h)), t) for medium, d, h, t in rows],
                                 "watershed string, medium string, site string, ts timestamp_ntz, temp double")


def test_a_missing_date_leaves_no_seven_day_mean_around_it(spark):
    days = [d for d in range(20) if d != 9]
    rows = [("water", d, h, d + h / 10) for d in days for h in (0, 10)] + [("water", 9, 0, None), ("air", 9, 0, 5.0)]
    got = {(r.date - DAY.date()).days: r for r in analysis.daily_temperatures(archive(spark, rows)).collect()}
    assert sorted(got) == days
    assert (got[4].n_values, got[4].min_temp, got[4].mean_temp, got[4].max_temp) == (2, 4.0, 4.5, 5.0)
    assert [d for d in days if got[d].max_7day is not None] == [3, 4, 5, 13, 14, 15, 16]
    assert got[4].max_7day == pytest.approx(5.0)  # maxima 2, 3, ... 8


def test_water_follows_air_along_a_line(spark):
    # air means 0, 2, 4; water means 1, 2, 6: slope 5/4, intercept 1/2, r2 = 25/28; day 3 has no water
    rows = [("air", 0, 0, -1.0), ("air", 0, 5, 1.0), ("air", 1, 0, 2.0), ("air", 2, 0, 4.0), ("air", 3, 0, 9.0),
            ("water", 0, 0, 1.0), ("water", 1, 0, 2.0), ("water", 2, 0, 6.0), ("water", 3, 0, None)]
    row = analysis.air_water_sensitivity(archive(spark, rows)).first()
    assert (row.n_days, row.slope, row.intercept, row.r2) == (3, pytest.approx(1.25), pytest.approx(0.5), pytest.approx(25 / 28))
    flat = [(m, d, h, t if m == "water" else 3.3) for m, d, h, t in rows]
    row = analysis.air_water_sensitivity(archive(spark, flat)).first()
    assert (row.n_days, row.slope, row.intercept, row.r2) == (3, None, None, None)
    same = [(m, d, h, t if m == "air" else 3.3) for m, d, h, t in rows]
    row = analysis.air_water_sensitivity(archive(spark, same)).first()
    assert (row.slope, row.intercept, row.r2) == (pytest.approx(0), pytest.approx(3.3), None)


def test_one_odd_year_hardly_moves_a_trend(spark):
    # whole Februaries of 5, 6, 30 and 9 degrees in 2000, 2001, 2003 and 2004, and one of 2002 without its last day
    means = {2000: 5.0, 2001: 6.0, 2002: 99.0, 2003: 30.0, 2004: 9.0}
    rows = [("W", "A", dt.date(y, 2, 1) + dt.timedelta(days=d), t) for y, t in means.items()
            for d in range(29 if y % 4 == 0 else 27 if y == 2002 else 28)] + [("W", "A", dt.date(2000, 3, 1), 1.0)]
    got = analysis.warming_trends(spark.createDataFrame(rows, "watershed string, site string, date date, mean_temp double")).collect()
    # slopes: 1, 25/3, 1, 12, 1, -21
    assert [tuple(r) for r in got] == [("W", "A", 2, 4, 2000, 2004, 12.5, 1.0)]


def test_changes_name_values_added_changed_and_removed(spark):
    before = archive(spark, [("water", 5, h, t) for h, t in enumerate([1.0, 2.0, None, 4.0, 5.0])] + [("water", 5, 0, None), ("air", 1, 0, 1.0)])
    after = archive(spark, [("water", 5, h, t) for h, t in enumerate([1.0, 2.5, 3.0, None])] + [("water", 5, 9, None), ("air", 1, 0, 2.0)])
    sites = spark.createDataFrame([("A", False), ("B", True)], "site string, retired boolean")
    settings = spark.createDataFrame([("W", dt.date(2020, 3, 4))], "watershed string, share_since date")
    got = analysis.archive_changes(before, after, sites, settings).collect()
    assert {(r.ts.hour, r.change, r.old_temp, r.new_temp) for r in got} == {
        (1, "changed", 2.0, 2.5), (2, "added", None, 3.0), (3, "removed", 4.0, None), (4, "removed", 5.0, None)}
    assert analysis.archive_changes(before, after, sites.withColumn("retired", F.lit(True)), settings).count() == 0


def test_gaps_are_as_long_as_possible(spark):
    temps = [None, None, 1.0, None, 2.0, 3.0, None, None, None]
    gridded = archive(spark, [("water", 0, h, t) for h, t in enumerate(temps)] + [("air", 0, h, None) for h in range(3)])
    settings = spark.createDataFrame([("W", 24)], "watershed string, obs_per_day int")
    partner = gridded.where("medium = 'water' and hour(ts) in (1, 2, 6, 7)").select("site", "ts")
    got = {(r.medium, r.gap_start.hour, r.gap_end.hour, r.n_slots, r.n_fillable)
           for r in analysis.archive_gaps(gridded, settings, partner).collect()}
    assert got == {("water", 0, 1, 2, 1), ("water", 3, 3, 1, 0), ("water", 6, 8, 3, 2), ("air", 0, 2, 3, 0)}


def test_slices_start_at_the_decisions_dates(spark):
    series = ("A", "water", 2020)
    at = lambda day, hour=0: DAY + dt.timedelta(days=day, hours=hour)
    key = "site string, medium string, season int"
    stitched = spark.createDataFrame([(*series, at(d, h), float(d)) for d in range(12) for h in (0, 12)],
                                     key + ", ts timestamp_ntz, temp double")
    beside = stitched.where("temp < 5").withColumn("site", F.lit("B")).withColumn("temp", F.col("temp") + 100)
    windows = spark.createDataFrame([(*series, at(0).date(), at(11).date())], key + ", start_date date, end_date date")
    bounds = spark.createDataFrame([(*series, at(1, 7), at(30), None, at(40))],
                                   key + ", first_valid_ts timestamp_ntz, last_valid_ts timestamp_ntz, out_of_water boolean, decided_at timestamp_ntz")
    # a range given end first and entered twice, one without an end, and one from before the season
    marks = spark.createDataFrame([(m, *series, "range", a, b) for m, a, b in [
        (1, at(8, 3), at(2, 5)), (2, at(8, 3), at(2, 5)), (3, at(4), None), (4, at(-2), at(11))]],
        "mark_id bigint, " + key + ", kind string, start_ts timestamp_ntz, end_ts timestamp_ntz")
    sites = spark.createDataFrame([("A", "B"), ("B", None)], "site string, neighbor_site string")
    rows = analysis.decision_slices(stitched, beside, windows, bounds, marks, sites).collect()
    days: dict[tuple, list] = {}
    for r in sorted(rows, key=lambda r: r.ts):
        days.setdefault((r.slice, r.mark_id), []).append(int(r.temp))
        assert r.neighbor_temp == (r.temp + 100 if r.temp < 5 else None)
    twice = lambda a, b: [d for d in range(a, b) for _ in range(2)]
    assert days == {("deployment", None): twice(1, 2), ("range_start", 1): twice(2, 9), ("range_end", 1): twice(8, 12),
                    ("range_start", 2): twice(2, 9), ("range_end", 2): twice(8, 12), ("range_start", 3): twice(4, 11),
                    ("range_end", 4): twice(11, 12)}
