"""Reader of wide site matrices written as CSV, back into long form.

A matrix folder holds files per key (``watershed=.../medium=.../...``) with
a header of ``DateTime,Date,Time`` and the sites, and ``NA`` for gaps.  Sites
differ from file to file, so each file's rows are joined to its own header.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtherm.sinks.files import MATRIX_TIMES


def read_site_matrix(spark: SparkSession, path: str, key_cols: Sequence[str] = ()) -> DataFrame:
    """Long rows ``key_cols..., site, ts, temp`` of the matrix files under ``path``.

    Every cell gives a row; gaps, which are ``NA`` or empty, have a null ``temp``.  The key columns come from the folder names.
    """
    fields = F.split("value", ",", -1)
    before = len(MATRIX_TIMES.split(","))
    lines = spark.read.text(path).select("*", F.col("_metadata.file_path").alias("file"))
    is_head = F.col("value").startswith(MATRIX_TIMES)
    heads = lines.where(is_head).select("file", fields.alias("names"))
    rows = lines.where(~is_head).select(*key_cols, "file", fields.alias("cells"))
    cells = rows.join(heads, "file").select(
        *key_cols, F.col("cells")[0].alias("time"),
        F.explode(F.slice(F.arrays_zip("names", "cells"), F.lit(before + 1), F.size("names"))).alias("cell"))
    return cells.select(
        *key_cols, F.col("cell.names").alias("site"),
        F.to_timestamp_ntz("time", F.lit("yyyy-MM-dd HH:mm:ss")).alias("ts"),
        F.when(~F.col("cell.cells").isin("NA", ""), F.col("cell.cells").cast("double")).alias("temp"))
