"""Reviewer decision logs: the current decision per key.

A log holds every decision ever entered.  For each key the row with the
greatest ``decided_at`` wins; among rows tied on it, each field takes its
largest non-null value.  Both rules are expressed as one aggregation,
``max(struct(decided_at, field))`` per field: structs order by their first
member and then by the field, with null below any value.  The aggregation is
associative and commutative, so logs can be merged in any order or in
batches, and Spark combines partial results before the shuffle, which keeps a
key with very many decisions cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PICK_KEYS = ["site", "medium", "season", "position"]
SPLICE_KEYS = ["site", "medium", "season", "position"]
BOUND_KEYS = ["site", "medium", "season"]
BOUND_FIELDS = ["first_valid_ts", "last_valid_ts", "out_of_water"]
SPLICE_FIELDS = ["transition_date", "last_old_ts", "first_new_ts"]


def latest_decisions(log: DataFrame, keys: Sequence[str], fields: Sequence[str],
                     order_col: str = "decided_at") -> DataFrame:
    """Current value of ``fields`` per key of a decision log."""
    aggs = [F.max(order_col).alias(order_col)] + [
        F.max(F.struct(F.col(order_col).alias("o"), F.col(f).alias("v"))).getField("v").alias(f)
        for f in fields
    ]
    return log.groupBy(*keys).agg(*aggs).select(*keys, *fields, order_col)


def merge_decisions(current: DataFrame, new_log: DataFrame, keys: Sequence[str],
                    fields: Sequence[str], order_col: str = "decided_at") -> DataFrame:
    """Upsert a batch of new decisions into a current-decisions table."""
    cols = [*keys, *fields, order_col]
    return latest_decisions(current.select(*cols).unionByName(new_log.select(*cols)),
                            keys, fields, order_col)


def store_decisions(batch: DataFrame, path: str, keys: Sequence[str], fields: Sequence[str],
                    stored: str | None = None) -> DataFrame:
    """Write a current-decisions table: the one at ``stored``, if any, with a batch merged in.

    Each merge writes a new folder, so a merge that stops midway leaves the stored table whole.
    """
    spark = batch.sparkSession
    current = spark.read.parquet(stored) if stored else batch.limit(0)
    merge_decisions(current, batch, keys, fields).write.parquet(path)
    return spark.read.parquet(path)


def current_bounds(deployment_bounds: DataFrame) -> DataFrame:
    """Current deployment bounds and field note per site, medium and season."""
    return latest_decisions(deployment_bounds, BOUND_KEYS, BOUND_FIELDS)


def current_picks(file_picks: DataFrame) -> DataFrame:
    return latest_decisions(file_picks, PICK_KEYS, ["file_id"])


def current_splices(splice_points: DataFrame) -> DataFrame:
    return latest_decisions(splice_points, SPLICE_KEYS, SPLICE_FIELDS)
