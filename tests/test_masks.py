"""Masks on small series built here: multi-day ranges, reversed ends, repeats, points."""

from __future__ import annotations

import datetime as dt

from streamtherm.operators import edits

START = dt.datetime(2022, 9, 1)


def test_marks_blank_covered_slots_once(spark):
    slots = [("AB7", "water", 2022, START + dt.timedelta(hours=h), float(h)) for h in range(96)]
    series = spark.createDataFrame(
        slots, "site string, medium string, season int, ts timestamp_ntz, temp double")

    def at(h):
        return START + dt.timedelta(hours=h)

    marks = spark.createDataFrame([
        (1, "AB7", "water", 2022, "range", at(50), at(20), "given end first, spans two days"),
        (2, "AB7", "water", 2022, "range", at(50), at(20), "the same range again"),
        (3, "AB7", "water", 2022, "range", at(70), None, "no end: only its start"),
        (4, "AB7", "water", 2022, "point", at(90), None, "one reading"),
        (5, "AB7", "water", 2021, "point", at(5), None, "another season"),
        (6, "AB8", "water", 2022, "point", at(6), None, "another site"),
    ], "mark_id bigint, site string, medium string, season int, kind string, "
       "start_ts timestamp_ntz, end_ts timestamp_ntz, note string")
    masked = edits.mask_edits(series, marks)
    got = {r.ts: r.temp for r in masked.collect()}
    assert len(got) == masked.count() == 96
    blank = {h for h in range(96) if got[at(h)] is None}
    assert blank == set(range(20, 51)) | {70, 90}
    assert all(got[at(h)] == float(h) for h in range(96) if h not in blank)
    again = edits.mask_edits(masked, marks)
    assert sorted(again.collect()) == sorted(masked.collect())
