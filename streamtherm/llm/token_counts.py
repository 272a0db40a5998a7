"""Token counts of the parts of a document, from one encoding of the whole.

A tokenizer gives a text other tokens than its parts, so counts of parts encoded on their own don't
add up.  Here each document is encoded once.  The byte spans of its tokens, which follow from the
tokens' lengths, meet the spans of its fields and lines, and a token that crosses a boundary
belongs to the part that holds its first byte.  So the parts' counts add up to the document's.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtherm.llm.text_arrays import lines, slices, utf8

#: How texts are split before byte pairs are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Runs of white space on which the pattern's look-ahead would run out of memory.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


@lru_cache(2)
def byte_encoding(path: str):
    """The encoding of a rank file and the bytes of each of its tokens."""
    import tiktoken

    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    length = np.zeros(max(ranks.values()) + 1, np.int64)
    length[list(ranks.values())] = [len(token) for token in ranks]
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), length


def token_ids(encoding, text: str) -> list[int]:
    """The text's ids, however long its runs of white space.

    The pattern takes a run as one piece, without its last character if anything follows.
    """
    ids, start = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += encoding.encode_ordinary(text[start: run.start()])
        ids += encoding._encode_single_piece(text[run.start(): end].encode())
        start = end
    return ids + encoding.encode_ordinary(text[start:])


def count_tokens(docs: DataFrame, ranks: str, fields: Sequence[str] = ("text",)) -> DataFrame:
    """Tokens of each line of each field: doc_id, field, line (from 0), n_bytes, n_tokens.

    The document is its fields' values, joined by newlines; a newline belongs to the line that it
    ends.  Nulls count as empty, and an empty field is one line.  ``ranks`` is the path of a
    tokenizer's rank file that the workers can read.
    """
    fields = list(fields)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, length = byte_encoding(ranks)
        for batch in slices(batches, "_whole"):
            whole = batch.column("_whole")
            data, offsets = utf8(whole)
            part = lines(data, offsets)
            sizes = [np.array(token_ids(encoding, text), np.int64) for text in whole.to_pylist()]
            tokens = np.array([len(x) for x in sizes])
            sizes = length[np.concatenate(sizes)] if len(sizes) else np.zeros(0, np.int64)
            first = np.cumsum(sizes) - sizes  # the texts follow each other in ``data`` as well
            assert sizes.sum() == len(data) and len(tokens) == len(whole)
            holder = np.searchsorted(part.start, first, "right") - 1
            begins = np.stack([offsets[:-1] + batch.column(f"_at{k}").to_numpy() for k in range(len(fields))], axis=1)
            field = (part.start[:, None] >= begins[part.text]).sum(axis=1) - 1
            opens = np.r_[True, (part.text[1:] != part.text[:-1]) | (field[1:] != field[:-1])]
            place = np.arange(len(field))
            ends = np.r_[part.start[1:], len(data)]
            yield pa.record_batch([
                batch.column("doc_id").take(pa.array(part.text)), pa.array(fields).take(pa.array(field)),
                pa.array(place - np.maximum.accumulate(np.where(opens, place, 0))), pa.array(ends - part.start),
                pa.array(np.bincount(holder, minlength=len(field)))], ["doc_id", "field", "line", "n_bytes", "n_tokens"])

    values = [F.coalesce(F.col(f).cast("string"), F.lit("")) for f in fields]
    at, starts = F.lit(0).cast("long"), []
    for k, value in enumerate(values):
        starts.append(at.alias(f"_at{k}"))
        at = at + F.octet_length(value) + 1
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.concat_ws("\n", *values).alias("_whole"), *starts).mapInArrow(
        count, f"doc_id {kind}, field string, line long, n_bytes long, n_tokens long")
