"""Token ids of whole texts from a tokenizer that treats every word on its own.

A text's ids are then its words' ids in a row, so each distinct word goes through the tokenizers
library once and array operations put the texts together.  That holds for tokenizers that lower
the case, drop white space and never join a letter to the punctuation mark after it, and the ids
equal those of encoding the whole text.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from streamtherm.llm.text_arrays import WORD_BYTE, Spans, counts_in, runs, span_hashes, utf8

KEPT_WORDS = 250_000  # distinct words in each of the two halves of a worker's memory
KEPT_BYTES = 256  # ids of longer strings aren't remembered
LETTER, MARK = np.zeros(256, bool), np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123)]] = True
MARK[list(b".,;:!?*$%&#")] = True


class WordEncoder:
    """Remembers the ids of words by their 64-bit hash.

    Words go to ``known``.  When that is full it becomes ``older``, and words that aren't met again
    before it is full once more are forgotten.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[int, bytes] = {}
        self.older: dict[int, bytes] = {}

    def ids_of(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, np.uint32).tobytes() for x in found]

    def encode(self, column: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in a row, and the offsets of the texts in them; ``end_id`` closes each text."""
        data, offsets = utf8(column)
        ends = np.flatnonzero(LETTER[data[:-1]] & MARK[data[1:]]) + 1
        spans = runs(WORD_BYTE[data], offsets, ends)
        keys = span_hashes(data, spans, fold_case=True)
        own = np.flatnonzero(counts_in(data == ord("<"), spans.start, spans.end))  # special tokens have a case
        keys[own] = span_hashes(data, Spans(*(part[own] for part in spans)))
        return self.joined(data, spans, keys, len(column), end_id)

    def joined(self, data: np.ndarray, spans: Spans, keys: np.ndarray, texts: int,
               end_id: int | None) -> tuple[np.ndarray, np.ndarray]:
        distinct, first, which = np.unique(keys, return_index=True, return_inverse=True)
        keys = distinct.tolist()
        if len(self.known) > KEPT_WORDS:
            self.known, self.older = {}, self.known
        parts = [self.known.get(k) for k in keys]
        missing = [i for i, part in enumerate(parts) if part is None]
        for i in missing:
            parts[i] = self.older.get(keys[i])
        new = [i for i in missing if parts[i] is None]
        raw = data.tobytes()
        strings = [raw[a:b].decode() for a, b in zip(spans.start[first[new]].tolist(), spans.end[first[new]].tolist())]
        for i, ids in zip(new, self.ids_of(strings)):
            parts[i] = ids
        self.known.update((keys[i], parts[i]) for i in missing if len(parts[i]) <= KEPT_BYTES)
        pool = np.frombuffer(b"".join(parts), np.uint32)
        size = np.array([len(p) >> 2 for p in parts], np.int64)
        begin = np.cumsum(size) - size
        size, begin, text = size[which], begin[which], spans.text
        if end_id is not None:
            pool = np.append(pool, np.uint32(end_id))
            size = np.append(size, np.ones(texts, np.int64))
            begin = np.append(begin, np.full(texts, len(pool) - 1))
            text = np.append(text, np.arange(texts))
            order = np.argsort(text, kind="stable")
            size, begin, text = size[order], begin[order], text[order]
        ends = np.cumsum(size)
        total = np.concatenate([[0], ends])
        ids = pool[np.repeat(begin - (ends - size), size) + np.arange(total[-1])]
        return ids, total[np.searchsorted(text, np.arange(texts + 1))]


@lru_cache(2)
def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder of a tokenizer file, kept from task to task."""
    return WordEncoder(path)
