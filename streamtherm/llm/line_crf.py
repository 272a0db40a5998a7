"""Document quality from a conditional random field over lines.

A linear chain labels every line of a text good or bad.  A line's features are shares of kinds
of characters and repeated words in it, and the same of the lines before and after.  Labels exist for
whole documents only, so the lines of a bad document start out bad, and after each fit those that
look good under the model become good.  The marginals of the forward-backward pass, weighted by
the lines' lengths, give the share of good text, and a logistic curve turns it into the
probability that the document is good.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from streamtherm.llm.labelled import fetched, labelled_sample
from streamtherm.llm.text_arrays import (
    counts_in, in_repeated_windows, lines, repeated, slices, span_hashes, utf8, words,
)

KINDS = {  # bytes counted in each line
    "lower": b"abcdefghijklmnopqrstuvwxyz", "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789",
    "stop": b".,;:", "shout": b"!?", "symbol": b"#*$%&<>=+~^@\\", "bar": b"|", "space": b" \t",
    "other": bytes(range(128, 256)),
}
REFITS = 2


class LineModel(NamedTuple):
    """``weights`` and ``bias`` score a line for being good, ``moves[i, j]`` a change from state i to j."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    moves: np.ndarray
    slope: float
    level: float


def line_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line with its neighbours' features, the line's text and its length."""
    data, offsets = utf8(column)
    line = lines(data, offsets)
    length = line.end - line.start
    size = np.maximum(length, 1)
    own = [np.log1p(length)]
    for kind in KINDS.values():
        marked = np.zeros(256, bool)
        marked[list(kind)] = True
        own.append(counts_in(marked[data], line.start, line.end) / size)
    word = words(data, offsets)
    hashes = span_hashes(data, word)
    at = np.searchsorted(line.start, word.start, "right") - 1
    count = np.bincount(at, minlength=len(size)).astype(float)
    per_word = np.maximum(count, 1)
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (word.text[1:] == word.text[:-1])
    own.append(np.bincount(at, again, len(size)) / per_word)
    own.append(np.bincount(at, in_repeated_windows(hashes, word.text, 3), len(size)) / per_word)
    own.append(np.bincount(at, word.end - word.start, len(size)) / per_word / 10)
    own.append((count == 1) * 1.0)
    _, seen = repeated(span_hashes(data, line), line.text)
    own.append((seen & (count > 0)) * 1.0)
    own = np.column_stack(own)
    first = np.r_[True, line.text[1:] != line.text[:-1]]
    last = np.r_[first[1:], True]
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first], after[last] = own[first], own[last]
    return np.column_stack([own, before, after, first, last]), line.text, length


def chain(emission: np.ndarray, text: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and of each pair of states of a line and the next.

    Forward and backward messages are log odds of good against bad.  All texts advance together,
    one line at a time.
    """
    n = len(emission)
    start = np.flatnonzero(np.r_[True, text[1:] != text[:-1]]) if n else np.zeros(0, np.int64)
    count = np.diff(np.r_[start, n])
    order = np.argsort(-count, kind="stable")
    start, count = start[order], count[order]
    ahead, back = emission.copy(), np.zeros(n)
    longest = int(count[0]) if n else 0
    active = np.searchsorted(-count, -np.arange(longest), "left") if n else []
    for t in range(1, longest):
        i = start[: active[t]] + t
        r = ahead[i - 1]
        ahead[i] += np.logaddexp(moves[0, 1], r + moves[1, 1]) - np.logaddexp(moves[0, 0], r + moves[1, 0])
    for t in range(longest - 1, 0, -1):
        i = start[: active[t]] + t
        s = emission[i] + back[i]
        back[i - 1] = np.logaddexp(moves[1, 0], s + moves[1, 1]) - np.logaddexp(moves[0, 0], s + moves[0, 1])
    follows = np.flatnonzero(text[1:] == text[:-1]) if n else np.zeros(0, np.int64)
    s = emission[follows + 1] + back[follows + 1]
    pair = np.stack([np.full(len(s), moves[0, 0]), moves[0, 1] + s, moves[1, 0] + ahead[follows],
                     moves[1, 1] + ahead[follows] + s])
    pair = np.exp(pair - pair.max(axis=0))
    return sigmoid(ahead + back), pair / pair.sum(axis=0)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def good_share(good: np.ndarray, text: np.ndarray, length: np.ndarray, texts: int) -> np.ndarray:
    """Log odds of the length-weighted share of good lines in each text."""
    weight = length + 1.0
    share = np.bincount(text, good * weight, texts) / np.bincount(text, weight, texts)
    share = np.clip(share, 1e-4, 1 - 1e-4)
    return np.log(share / (1 - share))


def fit(texts: pa.Array, labels: np.ndarray, steps: int = 60) -> LineModel:
    """A model of the labelled texts; with labels of one kind only, it gives all texts that label."""
    if len(labels) == 0 or labels.min() == labels.max():
        kind = 1.0 if len(labels) == 0 else float(labels[0])
        width = line_features(pa.array([""]))[0].shape[1]
        return LineModel(np.zeros(width), np.ones(width), np.zeros(width), 0.0, np.zeros((2, 2)), 0.0, 12 * kind - 6)
    raw, text, length = line_features(texts)
    centre, scale = raw.mean(axis=0), raw.std(axis=0) + 1e-3
    x = np.clip((raw - centre) / scale, -8, 8)
    state = labels[text].astype(float)
    follows = np.flatnonzero(text[1:] == text[:-1])
    theta, speed, spread = np.zeros(x.shape[1] + 5), np.zeros(x.shape[1] + 5), np.zeros(x.shape[1] + 5)
    turn = 0
    for refit in range(REFITS):
        pairs = np.bincount((2 * state[follows] + state[follows + 1]).astype(int), minlength=4)
        for _ in range(steps):
            turn += 1
            good, pair = chain(x @ theta[:-5] + theta[-5], text, theta[-4:].reshape(2, 2))
            miss = state - good
            slope = np.r_[x.T @ miss, miss.sum(), pairs - pair.sum(axis=1)] / len(x) - 1e-4 * theta
            speed = 0.9 * speed + 0.1 * slope
            spread = 0.99 * spread + 0.01 * slope**2
            theta = theta + 0.08 * speed / (1 - 0.9**turn) / (np.sqrt(spread / (1 - 0.99**turn)) + 1e-8)
        good, _ = chain(x @ theta[:-5] + theta[-5], text, theta[-4:].reshape(2, 2))
        if refit < REFITS - 1:
            worst = np.full(len(labels), 2.0)
            np.minimum.at(worst, text, good)
            state = np.where(labels[text] == 1, 1.0, (good > 0.5) & (good > worst[text]))
    slope, level = curve(good_share(good, text, length, len(labels)), labels)
    return LineModel(centre, scale, theta[:-5], theta[-5], theta[-4:].reshape(2, 2), slope, level)


def curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and level of the logistic curve through (x, y), by Newton's method."""
    design, theta = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(30):
        p = sigmoid(design @ theta)
        bend = design.T @ (design * (p * (1 - p) + 1e-6)[:, None]) + 1e-3 * np.eye(2)
        theta = theta + np.clip(np.linalg.solve(bend, design.T @ (y - p) - 1e-3 * theta), -2, 2)
    return max(float(theta[0]), 0.0), float(theta[1])


def scores(column: pa.Array, model: LineModel) -> np.ndarray:
    raw, text, length = line_features(column)
    x = np.clip((raw - model.centre) / model.scale, -8, 8)
    good, _ = chain(x @ model.weights + model.bias, text, model.moves)
    return sigmoid(model.slope * good_share(good, text, length, len(column)) + model.level)


def fit_line_model(docs: DataFrame, labels: DataFrame) -> LineModel:
    """The model of a bounded sample of labelled documents (``labels``: doc_id, quality)."""
    return fit(*fetched(labelled_sample(docs, labels, "quality")))


def score_quality(docs: DataFrame, model: LineModel, score: str = "score") -> DataFrame:
    """``docs`` with the probability, from 0 to 1, that each text is good.

    Null and empty texts count as one empty line.  A column that has the score's name already is
    replaced; all other columns and repeated rows stay.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.record_batch([*batch.columns, pa.array(scores(batch.column("text"), model))], schema.names)

    kept = docs.drop(score)
    schema = StructType([*kept.schema.fields, StructField(score, DoubleType())])
    return kept.mapInArrow(scored, schema)


def keep_good_texts(docs: DataFrame, model: LineModel, least: float) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text scores ``least`` or more."""
    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(scores(batch.column("text"), model) >= least))

    return docs.mapInArrow(good, docs.schema)
