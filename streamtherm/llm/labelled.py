"""Bounded samples of labelled documents for fitting small models on the driver."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 4_000
SAMPLE_BYTES = 200_000  # longest text of a sample; the models still score texts of any length


def held_out(doc_id: str = "doc_id") -> Column:
    """Marks the fifth of all documents whose labels no model sees."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """At most ``rows`` labelled documents (text, label) that aren't held out.

    They are drawn by a hash of their id, and texts over SAMPLE_BYTES are left out.  Only the ids are
    broadcast, and their number is bounded by ``rows``.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out()).select(
        "doc_id", F.col(label).cast("int").alias("label"))
    share = min(1.0, 1.1 * rows / max(known.count(), 1))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 30))
    drawn = known.where(draw < int(share * (1 << 30))).orderBy(draw, "doc_id").limit(rows)
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where(F.octet_length("text") <= SAMPLE_BYTES)
            .join(F.broadcast(drawn), "doc_id").select("text", "label"))


def fetched(sample: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """The sample's texts and labels on the driver, in an order that doesn't depend on the cluster."""
    rows = sample.toArrow().sort_by([("text", "ascending"), ("label", "ascending")])
    return pa.array(rows.column("text").to_pylist(), pa.string()), rows.column("label").to_numpy()
