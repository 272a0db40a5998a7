"""Intermediate tables kept in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from streamtherm.session import new_work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """The frame, computed once and read back from Parquet files that all executors share.

    Later steps start from these files, so they neither repeat the work nor lose it with an
    executor.
    """
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
