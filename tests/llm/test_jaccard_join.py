"""Near duplicates against all pairs compared one by one."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from corpus_pipeline import one_of_each_group
from streamtherm.llm import jaccard_join
from streamtherm.llm.jaccard_join import near_duplicates

ODD = [None, "", " \t\n", "one", "ONE", "one two three", "one two three", "One two\nthree", "\x85a b"]


def shingles(text: str | None, size: int) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(rows: list[tuple], size: int, percent: int) -> list[tuple]:
    sets = {i: shingles(text, size) for i, text in rows}
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return sorted((i, len(sets[i]), group[i]) for i in sets)


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_groups_equal_those_of_all_pairs(spark, size, percent):
    draw = random.Random(3)
    texts = list(ODD)
    for _ in range(12):
        base = [f"w{draw.randrange(900)}" for _ in range(draw.randrange(5, 160))]
        for _ in range(draw.randrange(1, 9)):  # copies with some words changed
            copy = [w if draw.random() > 0.012 else "other" for w in base]
            texts.append(" ".join(copy))
    passage = " ".join(f"p{i}" for i in range(60))  # shared by texts that differ otherwise
    texts += [passage + " " + " ".join(f"u{k}x{i}" for i in range(draw.randrange(4, 90))) for k in range(12)]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, set_id int")
    got = near_duplicates(docs, size, percent)
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, got.collect())) == expected(rows, size, percent)


def test_holders_of_common_ngrams_are_split(spark, monkeypatch):
    for name, value in {"OFTEN": 2, "COMMON_SETS": 5, "PART_SETS": 3, "BUCKET_ITEMS": 400}.items():
        monkeypatch.setattr(jaccard_join, name, value)
    draw = random.Random(5)
    base = [f"w{i}" for i in range(60)]
    texts = [" ".join(w if draw.random() > 0.01 else f"x{draw.randrange(9)}" for w in base) for _ in range(60)]
    passage = " ".join(f"p{i}" for i in range(30))  # in texts that differ otherwise, some of them near copies
    texts += [passage + " " + " ".join(f"u{k // 3}x{i}" for i in range(20 + k % 3)) for k in range(45)] + [" ".join(base)] * 20
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = jaccard_join.text_sets(docs, 5).where("held is not null")
    assert len(jaccard_join.common_ngrams(found).value) > 50
    assert sorted(map(tuple, near_duplicates(docs, 5, 80).collect())) == expected(rows, 5, 80)


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a b c d e f")] * 2 + [(None, "a b c d e f"), (2, None)]
    got = near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [(1, 2, 1), (1, 2, 1), (None, 2, 1), (2, 0, 2)]))


def test_one_row_of_each_group_stays_when_rows_repeat(spark):
    a, b, c = ("a b c d e f g", "h i j k l m n", "o p q r s t u")
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (3, c), (4, c), (4, c), (5, None), (5, None), (None, a), (None, a)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string")
    kept = one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    wanted = [(1, a), (2, b), (3, c), (5, None), (None, a), (None, a)]
    assert sorted(map(str, map(tuple, kept.select("doc_id", "text").collect()))) == sorted(map(str, wanted))
