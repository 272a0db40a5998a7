"""Document rules: plain limits on word counts, then gradient-boosted trees over text statistics.

The trees are complete and of one depth, so all of them together are three arrays: the feature and
the threshold of every inner node and the value of every leaf.  Scoring walks all documents down a
tree at once.  For chosen statistics a higher value can only lower the score (or only raise it),
so a text never gains by more symbols or repetition.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from streamtherm.llm.labelled import fetched, labelled_sample
from streamtherm.llm.text_arrays import (
    counts_in, in_repeated_windows, lines, repeated, slices, span_hashes, utf8, words,
)

LEAST_WORDS = 50
MOST_REPEATED = 50  # percent of words in repeated three-word windows
KEEP_FROM = 0.3

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
DIRECTION = {  # features of a document, and how the score may follow them: -1 down, 1 up, 0 freely
    "log_words": 0, "word_length": 0, "symbols": -1, "dup_lines": -1, "repeated": -1, "upper": -1,
    "bars": -1, "shouts": -1, "stutter": -1, "stops": 0, "line_words": 0,
}
BINS, DEPTH, TREES, RATE = 64, 3, 40, 0.3


class Trees(NamedTuple):
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray
    leaf: np.ndarray  # trees x leaves
    level: float


def marked(kind: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(kind)] = True
    return out


def statistics(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The COUNTS of each text, and its features in the order of DIRECTION."""
    data, offsets = utf8(column)
    n = len(column)
    word, line = words(data, offsets), lines(data, offsets)
    hashes = span_hashes(data, word)
    begins = (data & 0xC0) != 0x80  # first bytes of characters
    count = np.bincount(word.text, minlength=n)
    chars = np.bincount(word.text, counts_in(begins, word.start, word.end), n)
    share = lambda kind: counts_in(marked(kind)[data], offsets[:-1], offsets[1:])
    symbols = share(b"#*$%&|<>")
    filled = np.searchsorted(word.start, line.end) > np.searchsorted(word.start, line.start)
    full = np.flatnonzero(filled)
    part = type(line)(line.start[full], line.end[full], line.text[full])
    _, seen = repeated(span_hashes(data, part), part.text)
    dup = np.bincount(part.text, seen, n)
    again = np.bincount(word.text, in_repeated_windows(hashes, word.text, 3), n)
    counts = np.column_stack([count, chars, symbols, dup, again]).astype(np.int64)
    per = np.maximum(count, 1)
    letters = np.maximum(chars, 1)
    stutter = np.bincount(word.text[1:], (hashes[1:] == hashes[:-1]) & (word.text[1:] == word.text[:-1]), n)
    in_lines = np.maximum(np.bincount(part.text, minlength=n), 1)
    return counts, np.column_stack([
        np.log1p(count), chars / per, symbols / per, dup / in_lines, again / per,
        share(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ") / letters, share(b"|") / per, share(b"!") / per, stutter / per,
        share(b".,") / per, np.log1p(count / in_lines)])


def grow(x: np.ndarray, y: np.ndarray) -> Trees:
    """Boosted trees for the log odds of ``y``; labels of one kind give no splits."""
    direction = np.array(list(DIRECTION.values()))
    width = x.shape[1]
    rate = np.clip(y.mean() if len(y) else 1.0, 1e-3, 1 - 1e-3)
    level = float(np.log(rate / (1 - rate)))
    inner, leaves = 2**DEPTH - 1, 2**DEPTH
    feature, threshold = np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf)
    leaf = np.zeros((TREES, leaves))
    if not len(y) or y.min() == y.max():
        return Trees(feature, threshold, leaf, level)
    cuts = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.column_stack([np.searchsorted(cuts[:, f], x[:, f], "left") for f in range(width)])
    odds = np.full(len(y), level)
    for t in range(TREES):
        p = 1 / (1 + np.exp(-odds))
        slope, bend = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        low, high = np.full(1, -np.inf), np.full(1, np.inf)
        for depth in range(DEPTH):
            nodes = 2**depth
            best, pick = np.full(nodes, 1e-6), np.zeros((nodes, 2), np.int64)
            middle = np.full(nodes, np.nan)
            for f in range(width):
                cell = node * BINS + binned[:, f]
                g = np.bincount(cell, slope, nodes * BINS).reshape(nodes, BINS).cumsum(axis=1)
                h = np.bincount(cell, bend, nodes * BINS).reshape(nodes, BINS).cumsum(axis=1)
                left, right = g / (h + 1), (g[:, -1:] - g) / (h[:, -1:] - h + 1)
                bound = lambda v: np.clip(v, low[:, None], high[:, None])
                a, b = bound(left), bound(right)
                gain = (2 * g * a - (h + 1) * a**2 + 2 * (g[:, -1:] - g) * b - (h[:, -1:] - h + 1) * b**2
                        - (g[:, -1:] ** 2) / (h[:, -1:] + 1))
                gain[(direction[f] * (b - a) < 0) | (h < 1) | (h[:, -1:] - h < 1)] = -np.inf
                at = gain[:, :-1].argmax(axis=1)
                now = gain[np.arange(nodes), at]
                better = now > best
                best[better], pick[better, 0], pick[better, 1] = now[better], f, at[better]
                middle[better] = ((a + b) / 2)[np.arange(nodes), at][better]
            split = ~np.isnan(middle)
            here = nodes - 1 + np.flatnonzero(split)
            feature[t, here] = pick[split, 0]
            threshold[t, here] = cuts[pick[split, 1], pick[split, 0]]
            way = direction[pick[:, 0]] * split
            low, high = np.repeat(low, 2), np.repeat(high, 2)
            for k in np.flatnonzero(way):  # a bounded feature's two sides stay on their side of the middle
                up, down = (2 * k + 1, 2 * k) if way[k] > 0 else (2 * k, 2 * k + 1)
                low[up], high[down] = max(low[up], middle[k]), min(high[down], middle[k])
            node = 2 * node + (x[np.arange(len(y)), feature[t, nodes - 1 + node]] > threshold[t, nodes - 1 + node])
        value = np.bincount(node, slope, leaves) / (np.bincount(node, bend, leaves) + 1)
        leaf[t] = RATE * np.clip(value, low, high)
        odds += leaf[t, node]
    return Trees(feature, threshold, leaf, level)


def probabilities(x: np.ndarray, trees: Trees) -> np.ndarray:
    """Each row's probability of being good: all rows step down each tree together."""
    rows = np.arange(len(x))
    odds = np.full(len(x), trees.level)
    for feature, threshold, leaf in zip(trees.feature, trees.threshold, trees.leaf):
        node = np.zeros(len(x), np.int64)
        for _ in range(DEPTH):
            node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
        odds += leaf[node - len(feature)]
    return 1 / (1 + np.exp(-odds))


def fit_rules(docs: DataFrame, labels: DataFrame) -> Trees:
    """Trees for a bounded sample of labelled documents (``labels``: doc_id, quality)."""
    texts, label = fetched(labelled_sample(docs, labels, "quality"))
    return grow(statistics(texts)[1], label.astype(float))


def judged(column: pa.Array, trees: Trees) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's COUNTS, whether it fails the plain limits, and its probability of being good."""
    counts, x = statistics(column)
    failed = (counts[:, 0] < LEAST_WORDS) | (100 * counts[:, 4] > MOST_REPEATED * counts[:, 0])
    return counts, failed, probabilities(x, trees)


def apply_rules(docs: DataFrame, trees: Trees, keep_from: float = KEEP_FROM) -> DataFrame:
    """``docs`` with the COUNTS of each text, ``base_failed``, ``rule_score`` and ``kept``.

    ``base_failed`` marks texts of under 50 words and those with over half of their words in
    repeated three-word windows.  The others are kept if the trees' probability reaches
    ``keep_from``.  A null text has no words and fails.  Columns of ``docs`` with one of the new
    names are replaced.
    """
    def ruled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts, failed, score = judged(batch.column("text"), trees)
            new = [*counts.T, failed, score, ~failed & (score >= keep_from)]
            yield pa.record_batch([*batch.columns, *map(pa.array, new)], schema.names)

    kept = docs.drop(*COUNTS, "base_failed", "rule_score", "kept")
    schema = StructType([*kept.schema.fields, *(StructField(name, LongType()) for name in COUNTS),
                         StructField("base_failed", BooleanType()), StructField("rule_score", DoubleType()),
                         StructField("kept", BooleanType())])
    return kept.mapInArrow(ruled, schema)


def keep_by_rules(docs: DataFrame, trees: Trees, keep_from: float = KEEP_FROM) -> DataFrame:
    """The rows of ``docs``, unchanged, that the rules keep."""
    def passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            _, failed, score = judged(batch.column("text"), trees)
            yield batch.filter(pa.array(~failed & (score >= keep_from)))

    return docs.mapInArrow(passed, docs.schema)
