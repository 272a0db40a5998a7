"""Production ingest jobs: incremental loads of newly received downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtherm.plans.downloads import READINGS_CHAIN_SQL
from streamtherm.plans.study import Study
from streamtherm.session import new_work_path
from streamtherm.streaming import incremental, line_stream

# Number of incremental runs the catch-up load is split into.
CATCH_UP_RUNS = 4


def ingest_logger_downloads(spark: SparkSession, root: str) -> DataFrame:
    """Load every received file into a fresh readings table in several runs.

    The runs' cutoffs split the span of ``received_at`` evenly, the last one
    at the latest file, as a scheduled job catching up would; the result is
    the table as readers see it.
    """
    s = Study(spark, root)
    files, lines = s.tables.logger_files, s.tables.logger_lines
    table_dir = new_work_path(spark, "readings_table")
    first, last = files.agg(F.min("received_at"), F.max("received_at")).first()
    if first is None:
        return incremental.read_readings(spark, table_dir)
    step = (last - first) / CATCH_UP_RUNS
    for k in range(1, CATCH_UP_RUNS + 1):
        cutoff = last if k == CATCH_UP_RUNS else first + step * k
        incremental.ingest_run(spark, files, lines, table_dir, cutoff)
    return incremental.read_readings(spark, table_dir)


def stream_logger_lines(spark: SparkSession, root: str, source_dir: str) -> DataFrame:
    """Run the streaming ingest over the line files in ``source_dir``.

    ``root`` holds the table of downloaded files.  Returns the readings the
    stream has written.
    """
    s = Study(spark, root)
    out = new_work_path(spark, "line_stream")
    line_stream.run_line_stream(spark, source_dir, s.tables.logger_files, out)
    return line_stream.stream_readings(spark, out)


# DuckDB statement of the loaded readings table: every reading once, with the
# time its file was received.
INGESTED_SQL = READINGS_CHAIN_SQL + """
SELECT r.file_id, r.site, r.medium, r.watershed, r.seq, r.ts, r.temp, f.received_at
FROM readings r JOIN logger_files f USING (file_id)
"""

INGEST_ORACLES: dict[str, str] = {"ingest_logger_downloads": INGESTED_SQL}
