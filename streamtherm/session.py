"""Session settings the library relies on, and the shared work folder."""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Rows that one task sorts or combines.
ROWS_PER_TASK = 1_000_000
# Rows in one file of a frame that is put aside.  Under Spark's default settings a task reads at most 33 such files.
ROWS_PER_FILE = 50_000


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings every job needs.

    Logger times are wall clock (``TIMESTAMP_NTZ``); hour truncation and
    formatting go through the session zone, so it must be UTC for every day to
    keep all of its slots.  Adaptive execution re-plans joins and coalesces
    shuffle partitions from runtime sizes.  Java only interprets methods above
    8000 bytes, which one method for the parsing of a whole line would exceed.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written intermediates.

    Read from ``spark.checkpoint.dir``; the library never invents a local
    folder, so a session without the setting is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return path


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared folder for one run's output."""
    return os.path.join(shared_dir(spark), "streamtherm", f"{name}-{uuid.uuid4().hex[:12]}")


def deal_out(rows: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Bring rows with equal keys to one task, on as many tasks as ``n_rows`` rows need.

    Left to itself, Spark fills tasks by the packed size of their rows.  Series pack so well that
    a task would get many millions of them.  A task also holds in memory the rows that it hands out to
    many others, so ``rows`` should come from frames put aside by :func:`persist_for_job`.
    """
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, 1 + n_rows // ROWS_PER_TASK)
    return rows.repartition(tasks, *keys)


def persist_for_job(df: DataFrame) -> DataFrame:
    """Materialize a frame that is read several times, or a lookup that costs a pass over the data.

    The frame is written once as Parquet to the shared folder and read back:
    later plans start from those files, so they stay short, read only the
    columns they use, and survive the loss of executors.  Spark also knows the
    size of the files then, and broadcasts the frame in joins only below
    ``spark.sql.autoBroadcastJoinThreshold``.

    Spark fills the tasks that read it by the size of the files, counting 4 MB more for each.  Files
    of few rows therefore bound the rows of a task, however well they pack.
    """
    path = new_work_path(df.sparkSession, "frames")
    df.write.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
