"""Word, line and shingle hashes of many texts at once, as numpy arrays.

The functions work on the UTF-8 bytes of an Arrow string column, so a task
handles a slice of texts with a few array operations instead of a Python
loop over words.  A word is a run of bytes other than space and the control
characters 9 to 13; texts keep their bytes, nulls count as empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20  # text handled at once; a longer single text is a slice of its own
CHUNK = 1 << 18  # bytes hashed at once
SHORT = 255  # longer spans could be made up to have equal sums modulo 2**64

WORD_BYTE = np.ones(256, bool)
WORD_BYTE[[32, 9, 10, 11, 12, 13]] = False

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
SHINGLE_FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                   0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB)


class Spans(NamedTuple):
    """Half-open byte ranges, in text order, and the text that each lies in."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about SLICE_BYTES of text."""
    for batch in batches:
        _, offsets = utf8(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its texts in them; nulls are empty."""
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], kind)[column.offset: column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]: offsets[-1]]
    return data, offsets - offsets[0]


def runs(inside: np.ndarray, offsets: np.ndarray, breaks: np.ndarray | None = None) -> Spans:
    """Maximal runs of marked bytes that cross neither from one text to the next nor a break."""
    if not len(inside):
        return Spans(*(np.zeros(0, np.int64) for _ in range(3)))
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    cuts = offsets[1:-1] if breaks is None else np.concatenate([offsets[1:-1], breaks])
    cuts = cuts[(cuts > 0) & (cuts < len(inside))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    start = np.flatnonzero(first)
    return Spans(start, np.flatnonzero(last) + 1, np.searchsorted(offsets, start, "right") - 1)


def words(data: np.ndarray, offsets: np.ndarray) -> Spans:
    return runs(WORD_BYTE[data], offsets)


def lines(data: np.ndarray, offsets: np.ndarray) -> Spans:
    """Every text split at newlines, empty lines and empty texts' single line included."""
    breaks = np.flatnonzero(data == 10)
    end = np.concatenate([breaks, offsets[1:]])
    text = np.concatenate([np.searchsorted(offsets, breaks, "right") - 1, np.arange(len(offsets) - 1)])
    order = np.lexsort((end, text))
    end, text = end[order], text[order]
    start = np.empty_like(end)
    start[1:] = end[:-1] + 1
    opens = np.ones(len(text), bool)
    opens[1:] = text[1:] != text[:-1]
    start[opens] = offsets[text[opens]]
    return Spans(start, end, text)


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    up = np.full(CHUNK + 1, BASE, np.uint64)
    down = np.full(CHUNK + 1, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


@cache
def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    if fold_case:
        values[65:91] = values[97:123]
    return values


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers; different inputs stay different."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def span_hashes(data: np.ndarray, spans: Spans, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each span's bytes, with A-Z read as a-z if asked."""
    out = np.zeros(len(spans.start), np.uint64)
    up, down = _powers()
    values = _byte_values(fold_case)
    long = spans.end - spans.start > SHORT
    for i in np.flatnonzero(long):
        raw = data[spans.start[i]: spans.end[i]].tobytes()
        digest = hashlib.blake2b(raw.lower() if fold_case else raw, digest_size=8).digest()
        out[i] = int.from_bytes(digest, "little")
    short = np.flatnonzero(~long)
    start, end = spans.start[short], spans.end[short]
    i = 0
    while i < len(short):
        j = max(int(np.searchsorted(end, start[i] + CHUNK, "right")), i + 1)
        base = start[i]
        total = np.zeros(end[j - 1] - base + 1, np.uint64)
        np.cumsum(values[data[base: end[j - 1]]] * up[: len(total) - 1], out=total[1:])
        a, b = start[i:j] - base, end[i:j] - base
        out[short[i:j]] = mix((total[b] - total[a]) * down[a] + (b - a).astype(np.uint64))
        i = j
    return out


def windows(hashes: np.ndarray, text: np.ndarray, size: int, whole: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words of one text, and the index of its first word.

    With ``whole``, a text of fewer words gives one window of all its words.
    """
    n = len(hashes)
    factors = np.array(SHINGLE_FACTORS[:size], np.uint64)
    if len(factors) < size:
        raise ValueError(f"windows have at most {len(SHINGLE_FACTORS)} words")
    full = max(n - size + 1, 0)
    first = np.flatnonzero(text[:full] == text[size - 1:]) if full else np.zeros(0, np.int64)
    value = np.zeros(len(first), np.uint64)
    for k in range(size):
        value += hashes[first + k] * factors[k]
    value = mix(value)
    if whole and n:
        opens = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
        count = np.diff(np.r_[opens, n])
        few = opens[count < size]
        if len(few):
            count = count[count < size]
            part = count.astype(np.uint64)
            for k in range(size - 1):
                there = count > k
                part[there] += hashes[few[there] + k] * factors[k]
            first = np.concatenate([first, few])
            value = np.concatenate([value, mix(part)])
            order = np.argsort(first, kind="stable")
            first, value = first[order], value[order]
    return value, first


def repeated(hashes: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash: whether its group holds it more than once, and whether an earlier place does."""
    key = mix(hashes + mix(group))
    order = np.argsort(key)
    key = key[order]
    start = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.zeros(0, np.int64)
    count = np.diff(np.r_[start, len(key)])
    often, later = np.zeros(len(key), bool), np.ones(len(key), bool)
    often[order] = np.repeat(count > 1, count)
    if len(key):
        later[np.minimum.reduceat(order, start)] = False
    return often, later


def in_repeated_windows(hashes: np.ndarray, text: np.ndarray, size: int) -> np.ndarray:
    """Whether each word lies in a run of ``size`` words that its text holds twice or more."""
    value, first = windows(hashes, text, size)
    often, _ = repeated(value, text[first] if len(first) else text[:0])
    out = np.zeros(len(hashes), bool)
    for k in range(size):
        out[first[often] + k] = True
    return out


def counts_in(marked: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """How many marked bytes each range [start, end) holds."""
    total = np.zeros(len(marked) + 1, np.int64)
    np.cumsum(marked, out=total[1:])
    return total[end] - total[start]
