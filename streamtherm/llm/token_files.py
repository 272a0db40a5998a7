"""Token ids of a corpus as Parquet files that can be read in part.

``tokens/`` holds one row per document in ascending order of doc_id: its ids as a list of integers
with dictionary encoding, its number of tokens and its place in the file's shard.  Row groups and
pages are small enough that a reader of few documents skips most of a file by the page index, and
readers of counts never touch the ids.  ``shards/`` has the tokens before each shard, so a
document's place in the whole corpus needs no pass over the ids.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtherm.llm.text_arrays import slices
from streamtherm.llm.word_tokens import word_encoder

LAYOUT = {
    "parquet.enable.dictionary": "true",  # vocabularies fit in a dictionary page: two bytes an id
    "parquet.dictionary.page.size": 4 << 20,
    "parquet.block.size": 64 << 20,
    "parquet.page.size": 256 << 10,
    "parquet.page.row.count.limit": 1_000,
}


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Encode every text of ``docs`` (doc_id, text), closed by ``end_id``, into a new folder.

    Null texts count as empty.  Rows with one doc_id stay next to each other, and null ids come first.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before = TaskContext.get().partitionId(), 0
        for batch in slices(batches):
            ids, offsets = word_encoder(tokenizer).encode(batch.column("text"), end_id)
            rows = len(offsets) - 1
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(np.full(rows, shard, np.int64)), pa.array(before + offsets[:-1]),
                 pa.array(np.diff(offsets)), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids.view(np.int32))],
                ["doc_id", "shard", "shard_start", "n_tokens", "ids"])
            before += int(offsets[-1])

    tokens = (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
              .mapInArrow(encode, f"doc_id {kind}, shard long, shard_start long, n_tokens long, ids array<int>"))
    tokens.write.options(**LAYOUT).parquet(os.path.join(path, "tokens"))
    written = docs.sparkSession.read.parquet(os.path.join(path, "tokens"))
    sizes = written.groupBy("shard").agg(F.min("doc_id").alias("first_id"), F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("first_id", "shard").rowsBetween(Window.unboundedPreceding, -1))
    sizes.select("shard", "first_id", "size", F.coalesce(before, F.lit(0)).alias("before")).write.parquet(
        os.path.join(path, "shards"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The corpus back: doc_id, start (tokens of all documents before), n_tokens and ids.

    Filters on doc_id and the choice of columns reach the files.
    """
    shards = spark.read.parquet(os.path.join(path, "shards")).select("shard", "before")
    return spark.read.parquet(os.path.join(path, "tokens")).join(shards, "shard").select(
        "doc_id", (F.col("before") + F.col("shard_start")).alias("start"), "n_tokens", "ids")
