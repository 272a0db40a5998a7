"""Reader for downloaded logger files stored as text lines.

Input is ``logger_lines(file_id, line_no, line)`` — every line of every file,
read under an explicit string schema — plus ``logger_files`` with the folder
attributes of each file.  Three layouts are recognised per file from its
first lines:

* ``logger``  export with a title line, a header whose third field names the
  unit, then records ``n,time,temp,events...``;
* ``cleaned`` an already processed ``DateTime,Date,Time,Temp`` series;
* ``split``   separate ``Date,Time,Temp`` columns.

Plan shape: one aggregation pass over the lines (map-side partial
aggregation, so only one small row per file crosses the shuffle) derives each
file's layout, timestamp format and Fahrenheit decision.  That per-file table
is joined back to the lines — broadcast if its files are small, else with a
shuffle on ``file_id`` — and every line is parsed by narrow, codegen'd
expressions.  No Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtherm.functions.fields import (
    field, header_names, is_whole_number, split_fields, to_number, trim_ws,
)
from streamtherm.functions.sites import site_from_file_name
from streamtherm.functions.timestamps import (
    classify_format, parse_date_and_time, parse_iso_minutes, parse_with_format, year_digits,
)
from streamtherm.session import persist_for_job

# Column names of a processed series file.
CLEANED_NAMES = ["DateTime", "Date", "Time", "Temp"]
# Header of a file with separate date, time and temperature columns.
SPLIT_NAMES = ["Date", "Time", "Temp"]
# A file whose largest reading is above this is taken to be in Fahrenheit.
FAHRENHEIT_THRESHOLD = 45.0

READING_COLUMNS = ["file_id", "site", "medium", "watershed", "seq", "ts", "temp"]


def _is_record(line_no: Column, fields: Column) -> Column:
    return (line_no > 2) & is_whole_number(field(fields, 1))


def file_profiles(lines: DataFrame) -> DataFrame:
    """One row per file that has lines: first two lines, line count, first
    record's time text and the largest raw temperature of its records.

    The numbers come from one hash aggregation over all lines (partial on
    each task, so one row per file and task is shuffled).  The three text
    lines each file needs — lines 1 and 2 and its first record — are then
    fetched with a broadcast join of the small ``(file_id, line_no)`` list,
    so no aggregation ever buffers or sorts line text.
    """
    f = split_fields(F.col("line"))
    is_rec = _is_record(F.col("line_no"), f)
    numbers = (
        lines.select("file_id", "line_no", is_rec.alias("_rec"), to_number(field(f, 3)).alias("_t"))
        .groupBy("file_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.min(F.when(F.col("_rec"), F.col("line_no"))).alias("first_record_no"),
            F.max(F.when(F.col("_rec"), F.col("_t"))).alias("max_raw"),
            F.max(F.when(F.col("_rec"), F.lit(1))).alias("has_record"),
        )
    )
    numbers = persist_for_job(numbers)
    wanted = persist_for_job(
        numbers.select("file_id", F.explode(F.array(
            F.struct(F.lit(1).alias("line_no"), F.lit("line1").alias("role")),
            F.struct(F.lit(2).alias("line_no"), F.lit("line2").alias("role")),
            F.struct(F.col("first_record_no").alias("line_no"), F.lit("record").alias("role")),
        )).alias("w")).select("file_id", "w.line_no", "w.role").where(F.col("line_no").isNotNull())
    )
    heads = (
        lines.select("file_id", "line_no", "line").join(wanted, ["file_id", "line_no"])
        .groupBy("file_id")
        .pivot("role", ["line1", "line2", "record"])
        .agg(F.first("line"))
    )
    return numbers.join(heads, "file_id", "left").select(
        "file_id", "line1", "line2", "n_lines",
        field(split_fields(F.col("record")), 2).alias("first_time_text"),
        "max_raw", "has_record")


def _layout(line1: Column, line2: Column) -> Column:
    names = header_names(line1)
    allowed = F.array(*[F.lit(n) for n in CLEANED_NAMES])
    is_split = F.coalesce(names == F.array(*[F.lit(n) for n in SPLIT_NAMES]), F.lit(False))
    is_cleaned = F.coalesce(F.forall(names, lambda x: F.array_contains(allowed, x)), F.lit(False))
    is_logger = F.coalesce(field(split_fields(line2), 1) == "#", F.lit(False))
    return (
        F.when(is_split, "split").when(is_cleaned, "cleaned").when(is_logger, "logger")
        .otherwise("unknown")
    )


def catalog_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per downloaded file with site, layout, unit and line count."""
    prof = file_profiles(lines)
    layout = _layout(F.col("line1"), F.col("line2"))
    unit = F.when(
        F.col("layout") == "logger",
        F.when(F.col("line2").contains("°F"), "F").when(F.col("line2").contains("°C"), "C"),
    )
    return (
        files.join(prof, "file_id", "left")
        .withColumn("layout", layout)
        .withColumn("unit", unit)
        .select(
            "file_id",
            site_from_file_name(F.col("file_name")).alias("site"),
            "medium", "watershed", "folder_year", "layout", "unit",
            F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
            "received_at",
            # reader details, dropped by callers that only need the catalog
            "line1", "first_time_text", "max_raw", "has_record",
        )
    )


CATALOG_COLUMNS = ["file_id", "site", "medium", "watershed", "folder_year", "layout", "unit",
                   "n_lines", "received_at"]


def timestamp_formats(catalog: DataFrame) -> DataFrame:
    """Timestamp format of each logger-layout file that has a record."""
    text = F.col("first_time_text")
    fmt = classify_format(text)
    return (
        catalog.where((F.col("layout") == "logger") & (F.col("has_record") == 1))
        .select("file_id", fmt.alias("ts_format"), year_digits(text, fmt).alias("year_digits"))
    )


def _file_info(catalog: DataFrame) -> DataFrame:
    names = header_names(F.col("line1"))
    text = F.col("first_time_text")
    return catalog.select(
        "file_id", "site", "medium", "watershed", "layout",
        F.when(F.col("layout") == "logger", classify_format(text)).alias("ts_format"),
        F.coalesce((F.col("layout") == "logger") & (F.col("max_raw") > FAHRENHEIT_THRESHOLD),
                   F.lit(False)).alias("convert"),
        F.array_position(names, "DateTime").cast("int").alias("dt_pos"),
        F.array_position(names, "Temp").cast("int").alias("temp_pos"),
    )


def _pick(fields: Column, pos: Column) -> Column:
    return F.when(pos > 0, field(fields, pos))


def parse_lines(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Parse every line: ``file_id, line_no, seq, ts, temp_raw, convert, reason``.

    ``reason`` is null for a line that gives a reading, ``'preamble'`` for the
    title and header lines, and otherwise why the line gives no reading.
    """
    info = persist_for_job(_file_info(catalog))
    f = F.col("f")
    layout = F.col("layout")
    line_no = F.col("line_no")
    blank = trim_ws(F.col("line")) == ""

    # logger records
    lg_time, lg_temp_txt = field(f, 2), field(f, 3)
    later_nonempty = F.size(F.filter(F.slice(f, 4, F.greatest(F.size(f), F.lit(1))),
                                     lambda x: trim_ws(x) != "")) > 0
    # processed series
    cl_time, cl_temp_txt = _pick(f, F.col("dt_pos")), _pick(f, F.col("temp_pos"))
    # split columns
    sp_date, sp_time, sp_temp_txt = field(f, 1), field(f, 2), field(f, 3)

    temp_txt = (F.when(layout == "logger", lg_temp_txt)
                .when(layout == "cleaned", cl_temp_txt).otherwise(sp_temp_txt))
    ts = (
        F.when(layout == "logger", parse_with_format(lg_time, F.col("ts_format")))
        .when(layout == "cleaned", parse_iso_minutes(cl_time))
        .when(layout == "split", parse_date_and_time(sp_date, sp_time))
    )
    seq = F.when(layout == "logger", field(f, 1).try_cast("bigint")).otherwise(
        (line_no - 1).cast("bigint"))
    preamble = F.when(layout == "logger", line_no <= 2).otherwise(line_no <= 1)
    temp_raw = to_number(temp_txt)
    reason = (
        F.when(layout == "unknown", "unknown_layout")
        .when(preamble, "preamble")
        .when(blank, "blank")
        .when((layout == "logger") & ~is_whole_number(field(f, 1)), "not_a_record")
        .when((layout == "logger") & (F.coalesce(lg_temp_txt, F.lit("")) == "") & later_nonempty,
              "event")
        .when(F.col("temp_raw").isNull(), "no_temperature")
        .when(F.col("ts").isNull(), "bad_time")
    )
    parsed = (
        lines.select("file_id", "line_no", "line", split_fields(F.col("line")).alias("f"))
        .join(info, "file_id")
        .select("file_id", "line_no", "site", "medium", "watershed", "layout", "convert", "line",
                "f", seq.alias("seq"), ts.alias("ts"), temp_raw.alias("temp_raw"))
    )
    return parsed.select(
        "file_id", "line_no", "site", "medium", "watershed", "layout", "convert", "seq", "ts",
        "temp_raw", reason.alias("reason"),
    )


def readings_from_parsed(parsed: DataFrame) -> DataFrame:
    """Timed Celsius readings: lines without a reason, Fahrenheit files converted.

    Each line is turned into one reading or none.  A filter on ``reason`` would be moved below the
    parsing and have every line parsed twice.
    """
    temp = F.when(F.col("convert"), (F.col("temp_raw") - 32) * 5 / 9).otherwise(F.col("temp_raw"))
    reading = F.struct("file_id", "site", "medium", "watershed", "seq", "ts", temp.alias("temp"))
    return parsed.select(F.inline(F.when(F.col("reason").isNull(), F.array(reading))))


def unparsed_from_parsed(parsed: DataFrame) -> DataFrame:
    """Lines after the preamble that give no reading, with the reason."""
    line = F.struct("file_id", "line_no", "reason")
    return parsed.select(F.inline(F.when(F.col("reason") != "preamble", F.array(line))))


def read_logger_lines(files: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Catalog and per-line parse of a set of downloaded files."""
    catalog = catalog_files(files, lines)
    return catalog, parse_lines(lines, catalog)


def raw_readings(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every file, whatever its layout, as one long table of timed Celsius readings."""
    _, parsed = read_logger_lines(files, lines)
    return readings_from_parsed(parsed)


def unit_mismatches(catalog: DataFrame) -> DataFrame:
    """Logger files whose header unit disagrees with the 45-degree rule."""
    converted = F.coalesce(F.col("max_raw") > FAHRENHEIT_THRESHOLD, F.lit(False))
    return (
        catalog.where((F.col("layout") == "logger") & (F.col("has_record") == 1))
        .select("file_id", F.col("unit").alias("header_unit"), "max_raw",
                converted.alias("converted"))
        .where(
            ((F.col("header_unit") == "F") & ~F.col("converted"))
            | ((F.col("header_unit") == "C") & F.col("converted"))
            | F.col("header_unit").isNull()
        )
    )
