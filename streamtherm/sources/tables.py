"""Loading the program's tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "study_settings",
    "site_registry",
    "site_aliases",
    "logger_files",
    "logger_lines",
    "file_picks",
    "splice_points",
    "deployment_bounds",
    "edit_marks",
    "partner_series",
    "archive_hourly",
)


class Tables:
    """Lazy access to ``<root>/<name>.parquet`` tables by attribute name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(self.path(name))
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_NAMES:
            raise AttributeError(name)
        return self.get(name)
