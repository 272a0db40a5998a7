"""Operators on short hourly series whose results were worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from streamtherm.operators import edits, normalize, partner, quality, resample, splice

START = dt.datetime(2022, 9, 1)
KEYS = "site string, medium string, season int"
SERIES = ("A1", "water", 2022)


def at(hour: float) -> dt.datetime:
    return START + dt.timedelta(hours=hour)


def series(spark, temps, key=SERIES):
    return spark.createDataFrame([(*key, at(h), t) for h, t in enumerate(temps)], f"{KEYS}, ts timestamp_ntz, temp double")


def temps(df) -> list:
    return [r.temp for r in df.orderBy("ts").collect()]


@pytest.mark.parametrize(("last_old", "first_new", "expected"), [
    (2, 2, [1, 2, 20, 30, 40, None]),  # both loggers have the hour of the splice: the newer one counts
    (1, 3, [1, 2, None, 30, 40, None]),
])
def test_two_loggers_become_one_series(spark, last_old, first_new, expected):
    selection = spark.createDataFrame([(*SERIES, 1, 1), (*SERIES, 2, 2)], f"{KEYS}, position int, file_id bigint")
    readings = spark.createDataFrame(
        [(1, at(h), t) for h, t in enumerate([1.0, 2.0, 3.0, 4.0])]
        + [(2, at(h), t) for h, t in enumerate([10.0, 20.0, 30.0, 40.0], 1)], "file_id bigint, ts timestamp_ntz, temp double")
    transitions = spark.createDataFrame([(*SERIES, 1, START.date(), at(last_old), at(first_new))],
                                        f"{KEYS}, position int, transition_date date, last_old_ts timestamp_ntz, first_new_ts timestamp_ntz")
    windows = spark.createDataFrame([(*SERIES, "none")], f"{KEYS}, time_fix string")
    kept = splice.kept_readings(selection, readings, transitions, windows)
    assert temps(splice.stitch(kept, series(spark, [None] * 6).drop("temp"), selection)) == expected


def test_readings_after_recovery_give_way_to_the_next_download(spark):
    """The logger was taken out after hour 1 and went on reading warm air."""
    key = ("A1", "water", 2021)
    bounds = spark.createDataFrame([(*key, None, at(1), True, START)],
                                   f"{KEYS}, first_valid_ts timestamp_ntz, last_valid_ts timestamp_ntz, out_of_water boolean, decided_at timestamp_ntz")
    season = edits.blank_out_of_bounds(series(spark, [1.0, 2.0, 30.0, 31.0], key), bounds)
    assert temps(season) == [1, 2, None, None]
    selection = spark.createDataFrame([(*key, 1, 1), (*SERIES, 1, 2)], f"{KEYS}, position int, file_id bigint")
    readings = spark.createDataFrame([(2, at(1), 9.0), (2, at(2), 10.0), (2, at(3), 11.0), (2, at(4), 12.0)],
                                     "file_id bigint, ts timestamp_ntz, temp double")
    windows = spark.createDataFrame([(*key, "none"), (*SERIES, "none")], f"{KEYS}, time_fix string")

    def filled(bounds, marks):
        marks = spark.createDataFrame(marks, f"{KEYS}, kind string, start_ts timestamp_ntz, end_ts timestamp_ntz")
        rows = splice.backfill_season(season, season.drop("temp"), selection, readings, windows, bounds, marks)
        return [(r.temp, r.source) for r in rows.orderBy("ts").collect()]

    assert filled(bounds, []) == [(1, "season"), (2, "season"), (10, "backfill"), (11, "backfill")]
    # the next season's own decisions count for its download: deployed at hour 3, or bad at hour 3
    deployed = bounds.unionByName(spark.createDataFrame([(*SERIES, at(3), None, None, START)], bounds.schema))
    assert filled(deployed, []) == [(1, "season"), (2, "season"), (None, None), (11, "backfill")]
    assert filled(bounds, [(*SERIES, "point", at(3), None)]) == [(1, "season"), (2, "season"), (10, "backfill"), (None, None)]


def test_swing_lasts_two_blocks(spark):
    per_day = spark.createDataFrame([(*SERIES, 2)], f"{KEYS}, obs_per_day int")
    row = quality.two_day_swing(series(spark, [1.0, None, 2.0, 6.0, 3.0, 8.0, 8.0]), per_day, rates=(2,)).first()
    assert (row.swing, row.swing_ts) == (4, at(2))  # the starts score 1, 4 and 0


def test_a_gap_takes_the_next_value_once(spark):
    filled = resample.fill_from_next(series(spark, [1.0, None, 3.0, None, None, 6.0, None]))
    assert temps(filled) == [1, 3, 3, None, 6, 6, None]


def test_limits_themselves_are_in_range(spark):
    rows = [(*SERIES, at(0), -1.0), (*SERIES, at(1), 25.0), (*SERIES, at(24), -1.1), (*SERIES, at(25), 25.1)]
    row = quality.threshold_flags(spark.createDataFrame(rows, f"{KEYS}, ts timestamp_ntz, temp double")).first()
    assert row.first_below_date == row.first_above_date == at(24).date()


def test_quartiles_lie_between_values(spark):
    row = quality.series_summary(series(spark, [1.0, 2.0, None, 4.0, 8.0])).first()
    assert (row.n_rows, row.n_values, row.n_null) == (5, 4, 1)
    assert (row.min, row.q1, row.median, row.q3, row.max, row.mean) == (1, 1.75, 3, 5, 8, 3.75)


def test_hours_are_rounded_only_in_files_that_start_off_the_hour(spark):
    def minutes(*values):
        return [START + dt.timedelta(minutes=m) for m in values]

    off, on = minutes(629.98, 690, 1425), minutes(600, 700)
    rows = [(1, i, t, 1.0) for i, t in enumerate(off)] + [(2, i, t, 1.0) for i, t in enumerate(on)]
    got = normalize.round_to_hour(spark.createDataFrame(rows, "file_id bigint, seq bigint, ts timestamp_ntz, temp double"))
    assert [r.ts for r in got.orderBy("file_id", "seq").collect()] == [at(10), at(12), at(24), *on]


def test_water_years_start_in_october(spark):
    days = [dt.datetime(2017, 9, 30), dt.datetime(2017, 10, 1), dt.datetime(2020, 9, 30), dt.datetime(2020, 10, 1), dt.datetime(2022, 1, 1)]
    got = normalize.add_water_year(spark.createDataFrame([(d,) for d in days], "ts timestamp_ntz")).orderBy("ts").collect()
    assert [r.water_year for r in got] == [2017, 2018, 2020, 2021, 2022]


def test_first_and_last_observation_are_cut_off(spark):
    assert temps(edits.trim_to_observed(series(spark, [None, 1.0, 2.0, None, 3.0, None]), ["site"])) == [2, None]


def test_the_first_reading_of_an_hour_stays(spark):
    rows = [(1, at(10 + 20 / 60), 2.0), (1, at(10 + 5 / 60), 1.0)]
    got = resample.hourly_first(spark.createDataFrame(rows, "file_id bigint, ts timestamp_ntz, temp double")).collect()
    assert [r.temp for r in got] == [1]


def test_partner_data_fill_gaps_only(spark):
    archive = series(spark, [1.0, None, None]).selectExpr("'GRA' as watershed", "medium", "site", "ts", "temp")
    filled = partner.fill_archive_from_partner(archive, series(spark, [9.0, 8.0, None]))
    assert [(r.temp, r.filled) for r in filled.orderBy("ts").collect()] == [(1, False), (8, True), (None, False)]


def test_slices_hold_whole_days(spark):
    starts = spark.createDataFrame([("A1", at(24).date(), "warm")], "site string, first_day date, why string")
    hours = series(spark, [float(h) for h in range(96)])
    assert temps(quality.slice_days(hours, starts, ["site"])) == list(range(24, 48))
    assert temps(quality.slice_days(hours, starts, ["site"], 2)) == list(range(24, 72))
