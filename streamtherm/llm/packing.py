"""Packing documents' tokens into training sequences of one length with little padding.

Documents go to random groups of bounded size and are cut into pieces of at most a sequence.  Each
group is packed on its own by first-fit decreasing: the longest piece first, each into the first
sequence with room for it.  A tournament tree over the sequences' free room finds that sequence in
logarithmic time.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, LongType, StructField, StructType

from streamtherm.llm.text_arrays import slices
from streamtherm.llm.word_tokens import word_encoder

GROUP_PIECES = 8_192  # most pieces that a group expects, taking every byte of text for a token


def first_fit(sizes: list[int], room: int) -> list[int]:
    """The bin of each size, taken in the given order, when each goes to the first bin with room."""
    leaves = 1
    while leaves < len(sizes):
        leaves *= 2
    best = [room] * (2 * leaves)  # best[k]: the most free room below node k
    bins = []
    for size in sizes:
        node = 1
        while node < leaves:
            node *= 2
            if best[node] < size:
                node += 1
        bins.append(node - leaves)
        best[node] -= size
        while node > 1:
            node //= 2
            now = max(best[2 * node], best[2 * node + 1])
            if best[node] == now:
                break
            best[node] = now
    return bins


def placed(lengths: np.ndarray, order: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Each piece's sequence and its offset there; ``order`` lists the pieces from the longest."""
    place = np.zeros(len(lengths), np.int64)
    place[order] = first_fit(lengths[order].tolist(), room)
    by_place = order[np.argsort(place[order], kind="stable")]
    ends = np.cumsum(lengths[by_place])
    begins = ends - lengths[by_place]
    first = np.r_[True, place[by_place][1:] != place[by_place][:-1]] if len(order) else np.zeros(0, bool)
    offset = np.zeros(len(lengths), np.int64)
    offset[by_place] = begins - np.maximum.accumulate(np.where(first, begins, 0))
    return place, offset


def token_pieces(docs: DataFrame, tokenizer: str, length: int, end_id: int) -> DataFrame:
    """``docs`` without its text, a row per piece: start, length, doc_tokens and ids.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, offsets = word_encoder(tokenizer).encode(batch.column("text"), end_id)
            tokens = np.diff(offsets)
            pieces = -(-tokens // length)
            doc = np.repeat(np.arange(len(tokens)), pieces)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * length
            size = np.minimum(tokens[doc] - start, length)
            begin = offsets[doc] + start
            raw = [ids[a:b].tobytes() for a, b in zip(begin.tolist(), (begin + size).tolist())]
            kept = batch.select(names).take(pa.array(doc))
            yield pa.record_batch([*kept.columns, *map(pa.array, (start, size, tokens[doc])), pa.array(raw, pa.binary())],
                                  schema.names)

    names = [c for c in docs.columns if c not in ("text", "start", "length", "doc_tokens", "ids")]
    schema = StructType([*(docs.schema[c] for c in names),
                         *(StructField(c, LongType()) for c in ("start", "length", "doc_tokens")),
                         StructField("ids", BinaryType())])
    return docs.select(*names, "text").mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1, seed: int = 0) -> DataFrame:
    """All tokens of ``docs``, one row per piece, with its place in a sequence.

    ``docs`` needs ``text``; its other columns are repeated for each piece, save those with the
    name of a new one.  ``tokenizer`` is the path of a tokenizer file that the workers can read.
    Every text is closed by ``end_id``, so a null or empty text is a piece of one token.  New
    columns: start (in the document), length, doc_tokens, ids (little-endian unsigned 32-bit),
    sequence_id and offset (in the sequence).  A sequence's pieces follow each other from 0.
    """
    docs = docs.drop("sequence_id", "offset", "_row")
    rows, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    groups = 1 + (rows + size // length) // GROUP_PIECES
    # a task that runs again draws the same groups, in whatever order its rows come; copies have many groups
    content = [f.name for f in docs.schema if isinstance(f.dataType, AtomicType)]
    drawn = F.xxhash64(F.lit(seed), F.spark_partition_id(), *content)
    pieces = token_pieces(docs.withColumn("_row", drawn), tokenizer, length, end_id)

    def pack(group: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        sizes = table.column("length").to_numpy()
        content = np.array([crc32(x.as_buffer()) for x in table.column("ids")], np.int64)
        order = np.lexsort((table.column("_row").to_numpy(), table.column("start").to_numpy(), content, -sizes))  # not the order of arrival
        place, offset = placed(sizes, order, length)
        return table.drop_columns(["_row"]).append_column(
            "sequence_id", pa.array((group[0].as_py() << 32) + place)).append_column("offset", pa.array(offset))

    schema = StructType([*pieces.drop("_row").schema.fields, StructField("sequence_id", LongType()),
                         StructField("offset", LongType())])
    return pieces.groupBy(F.pmod("_row", F.lit(groups))).applyInArrow(pack, schema)

