"""Incremental and streaming loads: every reading exactly once across stops and restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from streamtherm.plans import downloads
from streamtherm.session import new_work_path
from streamtherm.streaming import line_stream
from streamtherm.sources.tables import Tables
from tests.helpers import same_rows, spark_rows


def _expected(spark, root):
    return spark_rows(downloads.raw_readings(spark, root))


def test_downloads_split_over_batches_and_a_restart_give_all_readings(spark, sf0001):
    t = Tables(spark, sf0001)
    source = new_work_path(spark, "test_arriving_lines")
    out = new_work_path(spark, "test_line_stream")
    # every download's header arrives first, and its later lines in two other files
    part = F.least(F.floor(F.col("line_no") / 150), F.lit(2))
    staged = t.logger_lines.withColumn("_part", part)

    def arrive(k: int) -> None:
        staged.where(F.col("_part") == k).drop("_part").coalesce(1).write.parquet(os.path.join(source, f"arrival={k}"))
        line_stream.run_line_stream(spark, source + "/arrival=*", t.logger_files, out, batch_bytes=1)

    arrive(0)
    first = line_stream.stream_readings(spark, out).count()
    arrive(1)
    arrive(2)
    got = line_stream.stream_readings(spark, out)
    assert 0 < first < got.count()
    assert same_rows(spark_rows(got), _expected(spark, sf0001))
    assert spark_rows(line_stream.stream_unparsed(spark, out)) == spark_rows(downloads.unparsed_lines(spark, sf0001))
