"""The line reader on a few small files built here, odd lines included."""

from __future__ import annotations

import datetime as dt

from streamtherm.sources import logger_text

# Made-up downloads for this test: a Celsius export with an event, a blank
# line, carriage returns and an impossible date; a Fahrenheit export whose
# header says Celsius; a split-column file; a file of unknown layout.
FILES = [
    (1, "GRA", "water", 2022, "ab7_2022.csv", dt.datetime(2022, 10, 1)),
    (2, "GRA", "air", 2022, "AIR_AB7_2022_2.csv", dt.datetime(2022, 10, 2)),
    (3, "GRA", "water", 2022, "AB10 (1).csv", dt.datetime(2022, 10, 3)),
    (4, "GRA", "water", 2022, "notes.txt", dt.datetime(2022, 10, 4)),
]
LINES = [
    (1, 1, '"Plot Title: AB7"'),
    (1, 2, '"#","Date Time, GMT-07:00","Temp, °C (LGR S/N: 1)","Coupler Detached"'),
    (1, 3, "1,09/01/22 01:00:00 PM,12.5,,\r"),
    (1, 4, "2,09/01/22 02:00:00 PM,,Logged,"),
    (1, 5, "   "),
    (1, 6, "3,02/30/22 03:00:00 PM,13.0,,"),
    (1, 7, "4,9/1/2022 4:00:00 pm,14.0,,"),
    (1, 8, "Details: battery low"),
    (2, 1, "Plot Title: AB7 "),
    (2, 2, '"#","Date Time, GMT-07:00","Temp, °C (LGR S/N: 2)"'),
    (2, 3, "1,2022-09-01 00:30:00,50.0"),
    (2, 4, "2,2022-09-01 01:30:00,NA"),
    (3, 1, "Date,Time,Temp"),
    (3, 2, "9/1/22,0:00,10.0"),
    (3, 3, "9/1/2022,1:00:00 AM,11.0"),
    (4, 1, "free text"),
]


def _frames(spark):
    files = spark.createDataFrame(
        FILES, "file_id bigint, watershed string, medium string, folder_year int, "
               "file_name string, received_at timestamp_ntz")
    lines = spark.createDataFrame(LINES, "file_id bigint, line_no int, line string")
    return files, lines


def test_catalog_sites_layouts_and_units(spark):
    files, lines = _frames(spark)
    got = {r.file_id: (r.site, r.layout, r.unit, r.n_lines)
           for r in logger_text.catalog_files(files, lines).collect()}
    assert got == {1: ("AB7", "logger", "C", 8), 2: ("AB7", "logger", "C", 4),
                   3: ("AB10", "split", None, 3), 4: ("NOTES", "unknown", None, 1)}


def test_readings_and_quarantine(spark):
    files, lines = _frames(spark)
    catalog, parsed = logger_text.read_logger_lines(files, lines)
    readings = sorted((r.file_id, r.seq, r.ts, round(r.temp, 6))
                      for r in logger_text.readings_from_parsed(parsed).collect())
    assert readings == [
        (1, 1, dt.datetime(2022, 9, 1, 13, 0), 12.5),
        (1, 4, dt.datetime(2022, 9, 1, 16, 0), 14.0),
        # the file's largest reading is above 45, so it is Fahrenheit
        (2, 1, dt.datetime(2022, 9, 1, 0, 30), 10.0),
        (3, 1, dt.datetime(2022, 9, 1, 0, 0), 10.0),
        (3, 2, dt.datetime(2022, 9, 1, 1, 0), 11.0),
    ]
    unparsed = sorted((r.file_id, r.line_no, r.reason)
                      for r in logger_text.unparsed_from_parsed(parsed).collect())
    assert unparsed == [
        (1, 4, "event"), (1, 5, "blank"), (1, 6, "bad_time"), (1, 8, "not_a_record"),
        (2, 4, "no_temperature"), (4, 1, "unknown_layout"),
    ]
    formats = {r.file_id: (r.ts_format, r.year_digits)
               for r in logger_text.timestamp_formats(catalog).collect()}
    assert formats == {1: ("mdy_12h_sec", 2), 2: ("iso_sec", 4)}
