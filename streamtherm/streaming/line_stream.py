"""Structured Streaming ingest of logger lines.

Lines arrive as Parquet files in a source folder.  A download's lines may be spread over several of them and
so over several micro-batches, but its layout, time format and unit follow from all of its records.  So
the lines that have arrived are kept as the stream's state, and a batch that adds to a download parses
all of its lines so far again, with the reader of the batch jobs.  Each batch writes to folders of its own:

* ``lines/batch_id=<n>``     the lines that arrived with the batch;
* ``readings/batch_id=<n>`` and ``unparsed/batch_id=<n>``  the results of all downloads that it adds to;
* ``downloads/batch_id=<n>`` these downloads, written last.

A download's results are those of the last batch that lists it.  A batch replayed after a failure rewrites
exactly its own folders, which makes the sink exactly-once; progress lives in the checkpoint folder, so a
restarted query resumes after the last committed batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtherm.session import persist_for_job, prepare
from streamtherm.sources import logger_text

LINE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])


READING_SCHEMA = ("file_id bigint, site string, medium string, watershed string, seq bigint, ts timestamp_ntz, temp double,"
                  " batch_id bigint")
UNPARSED_SCHEMA = "file_id bigint, line_no int, reason string, batch_id bigint"


def _finished(spark: SparkSession, out_dir: str) -> DataFrame:
    """``file_id, batch_id`` of the downloads that each finished batch adds to."""
    markers = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(out_dir, "downloads", "*", "_SUCCESS"))
    found = markers.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(markers)
    folders = [status.getPath().getParent().toString() for status in found or []]
    schema = "file_id bigint, batch_id bigint"
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", os.path.join(out_dir, "downloads")).parquet(*folders)


def _batch_writer(files: DataFrame, out_dir: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = lambda part, n=batch_id: os.path.join(out_dir, part, f"batch_id={n}")
        batch.write.mode("overwrite").parquet(folder("lines"))
        lines = spark.read.schema(LINE_SCHEMA).parquet(folder("lines"))
        downloads = persist_for_job(lines.select("file_id").distinct())
        earlier = _finished(spark, out_dir).where(F.col("batch_id") < batch_id).join(downloads, "file_id", "left_semi")
        # most downloads arrive whole, so few earlier batches are read again, mostly none
        again = [folder("lines", row.batch_id) for row in earlier.select("batch_id").distinct().collect()]
        if again:
            lines = lines.unionByName(spark.read.schema(LINE_SCHEMA).parquet(*again).join(downloads, "file_id", "left_semi"))
        parsed = persist_for_job(logger_text.parse_lines(lines, logger_text.catalog_files(files, lines)))
        logger_text.readings_from_parsed(parsed).write.mode("overwrite").parquet(folder("readings"))
        logger_text.unparsed_from_parsed(parsed).write.mode("overwrite").parquet(folder("unparsed"))
        downloads.write.mode("overwrite").parquet(folder("downloads"))
    return write_batch


def run_line_stream(spark: SparkSession, source_dir: str, files: DataFrame, out_dir: str,
                    batch_bytes: int = 1 << 30, timeout_s: float | None = None) -> None:
    """Process every line file now in ``source_dir`` and stop (restartable).

    ``files`` is the table of downloaded files (folder attributes of each file); ``out_dir`` receives the
    results, the arrived lines and the streaming checkpoint ``_checkpoint``.  A micro-batch takes files of up
    to ``batch_bytes``, one at least.
    """
    prepare(spark)
    stream = (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(source_dir)
    )
    query = (
        stream.writeStream
        .foreachBatch(_batch_writer(files, out_dir))
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def _current(spark: SparkSession, out_dir: str, part: str, schema: str) -> DataFrame:
    last = _finished(spark, out_dir).groupBy("file_id").agg(F.max("batch_id").alias("batch_id"))
    rows = spark.read.schema(schema).parquet(os.path.join(out_dir, part))
    return rows.join(last, ["file_id", "batch_id"], "left_semi").drop("batch_id")


def stream_readings(spark: SparkSession, out_dir: str) -> DataFrame:
    """Readings of all lines that have arrived."""
    return _current(spark, out_dir, "readings", READING_SCHEMA).select(*logger_text.READING_COLUMNS)


def stream_unparsed(spark: SparkSession, out_dir: str) -> DataFrame:
    """Quarantined lines among those that have arrived."""
    return _current(spark, out_dir, "unparsed", UNPARSED_SCHEMA)
