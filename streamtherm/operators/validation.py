"""Checks of reviewer decisions before they are applied."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtherm.operators.decisions import current_bounds, current_picks, current_splices
from streamtherm.operators.seasons import SERIES, selected_files
from streamtherm.session import persist_for_job

PROBLEM_COLUMNS = ["source_table", "site", "medium", "season", "position", "ref_id", "problem"]


def _rows(df: DataFrame, table: str, problem: str, position=None, ref_id=None) -> DataFrame:
    return df.select(
        F.lit(table).alias("source_table"), "site", "medium", F.col("season").cast("int"),
        (position if position is not None else F.lit(None)).cast("int").alias("position"),
        (ref_id if ref_id is not None else F.lit(None)).cast("bigint").alias("ref_id"),
        F.lit(problem).alias("problem"))


def invalid_decisions(file_picks: DataFrame, splice_points: DataFrame,
                      deployment_bounds: DataFrame, edit_marks: DataFrame,
                      catalog: DataFrame, selection: DataFrame) -> DataFrame:
    """One row per decision that cannot be applied as written.

    Problems: a picked file that does not exist (``unknown_file``) or belongs
    to another site or medium (``wrong_series``); a series with several
    candidates and no pick (``unresolved_choice``); a splice without selected
    files at its position and the next (``no_such_splice``); bounds entered
    the wrong way round (``reversed_bounds``); a range mark ending before it
    starts (``reversed_range``).
    """
    picks = current_picks(file_picks).where(F.col("file_id").isNotNull())
    files = persist_for_job(catalog.select("file_id", F.col("site").alias("f_site"),
                                           F.col("medium").alias("f_medium")))
    checked = picks.join(files, "file_id", "left")
    unknown = _rows(checked.where(F.col("f_site").isNull() & F.col("f_medium").isNull()),
                    "file_picks", "unknown_file", F.col("position"), F.col("file_id"))
    wrong = _rows(
        checked.where(F.col("f_medium").isNotNull()
                      & (~F.col("f_site").eqNullSafe(F.col("site"))
                         | (F.col("f_medium") != F.col("medium")))),
        "file_picks", "wrong_series", F.col("position"), F.col("file_id"))
    unresolved = _rows(selection.where(F.col("source") == "unresolved"), "file_picks",
                       "unresolved_choice")
    positions = selected_files(selection).select(*SERIES, "position").distinct()
    splices = current_splices(splice_points)
    here = positions.withColumn("_here", F.lit(True))
    nxt = positions.select(*SERIES, (F.col("position") - 1).alias("position"),
                           F.lit(True).alias("_next"))
    no_splice = _rows(
        splices.join(here, [*SERIES, "position"], "left").join(nxt, [*SERIES, "position"], "left")
        .where(F.col("_here").isNull() | F.col("_next").isNull()),
        "splice_points", "no_such_splice", F.col("position"))
    reversed_bounds = _rows(
        current_bounds(deployment_bounds).where(F.col("first_valid_ts") > F.col("last_valid_ts")),
        "deployment_bounds", "reversed_bounds")
    reversed_range = _rows(
        edit_marks.where((F.col("kind") == "range") & (F.col("end_ts") < F.col("start_ts"))),
        "edit_marks", "reversed_range", ref_id=F.col("mark_id"))
    return (unknown.unionByName(wrong).unionByName(unresolved).unionByName(no_splice)
            .unionByName(reversed_bounds).unionByName(reversed_range))
