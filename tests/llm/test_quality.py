"""Quality models: accuracy on labels they never saw, exact counts, and odd texts."""

from __future__ import annotations

import os
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from streamtherm.llm import boosted_rules, jobs, line_crf
from streamtherm.llm.labelled import held_out

ODD = ["", None, " ", "a", "a a a a", "x\n\nx\nx \n", "é é é\r\né é é", "\x85a b", "#*$ %&|<>", "\n\n"]


def brute_counts(text: str | None) -> list[int]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    places = defaultdict(list)
    for i in range(len(words) - 2):
        places[tuple(words[i:i + 3])].append(i)
    repeated = {i + k for found in places.values() if len(found) > 1 for i in found for k in range(3)}
    seen, duplicates = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            duplicates += line in seen
            seen.add(line)
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), duplicates, len(repeated)]


def test_counts_equal_those_of_a_plain_loop(spark, odd):
    texts = [r.text for r in spark.read.parquet(os.path.join(odd, "documents.parquet")).select("text").limit(300).collect()] + ODD
    assert boosted_rules.statistics(pa.array(texts))[0].tolist() == [brute_counts(t) for t in texts]


@pytest.mark.parametrize(("job", "score"), [(jobs.document_quality, "score"), (jobs.document_rules, "rule_score")])
def test_held_out_accuracy(spark, sf001, job, score):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    rows = job(spark, sf001).where(held_out()).join(labels, "doc_id").select(
        ((F.col(score) >= 0.3) == (F.col("quality") == 1)).alias("right")).collect()
    assert len(rows) > 30
    assert np.mean([r.right for r in rows]) >= 0.95


def test_chain_equals_all_labellings():
    """Marginals of a short text against the sum over every sequence of states."""
    emission, moves = np.array([0.3, -1.2, 0.8, 0.1]), np.array([[0.5, -0.4], [-0.2, 0.9]])
    total, good = 0.0, np.zeros(4)
    for code in range(16):
        state = np.array([code >> k & 1 for k in range(4)])
        weight = np.exp((state * emission).sum() + sum(moves[a, b] for a, b in zip(state, state[1:])))
        total, good = total + weight, good + weight * state
    got, pairs = line_crf.chain(emission, np.zeros(4, int), moves)
    assert np.allclose(got, good / total)
    assert np.allclose(pairs[2] + pairs[3], got[:-1])


def test_trees_follow_their_direction():
    draw = np.random.default_rng(0)
    x = draw.random((3000, len(boosted_rules.DIRECTION)))
    y = (x[:, 2] + 0.3 * draw.random(3000) > 0.6).astype(float)  # would rise with symbols, which isn't allowed
    y[x[:, 5] > 0.7] = 0
    trees = boosted_rules.grow(x, y)
    for k, way in enumerate(boosted_rules.DIRECTION.values()):
        if way:
            more = x[:200].copy()
            more[:, k] += 0.3
            change = boosted_rules.probabilities(more, trees) - boosted_rules.probabilities(x[:200], trees)
            assert (way * change >= -1e-12).all()


def test_odd_texts_and_tables(spark):
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(ODD)] + [(None, "x", 5)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    for sample in (labels, labels.limit(0)):
        model = line_crf.fit_line_model(docs, sample)
        scored = line_crf.score_quality(docs, model).collect()
        assert len(scored) == len(ODD) + 1 and all(0 <= r.score <= 1 for r in scored)
        ruled = boosted_rules.apply_rules(docs, boosted_rules.fit_rules(docs, sample)).collect()
        assert all(r.base_failed and not r.kept and r.score == 5 for r in ruled)
    assert line_crf.keep_good_texts(docs, model, 0.3).columns == docs.columns
    assert line_crf.score_quality(docs.limit(0), model).count() == 0
