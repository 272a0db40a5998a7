"""Token operators against the tokenizer libraries on whole texts."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from streamtherm.llm import packing
from streamtherm.llm.jobs import tokenizer_file
from streamtherm.llm.packing import first_fit, pack_documents
from streamtherm.llm.piece_tokens import encode_pieces
from streamtherm.llm.token_counts import byte_encoding, count_tokens, token_ids
from streamtherm.llm.token_files import read_tokens, write_tokens
from streamtherm.llm.word_tokens import word_encoder

ODD = [None, "", " ", "a\x85b \xa0c", "É é K\n\n ǅ", "it's 'tis x'", "ΑΣ ΑΣΑ", "  two  spaces ", "x" * 5000,
       "<|endoftext|> x<|ENDOFTEXT|>y", "tab\tand, punctuation... (yes)!", "日本語のテキスト 🙂", "▁ a▁b"]


@pytest.fixture(scope="module")
def docs(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet")
    texts = [r.text for r in spark.read.parquet(path).orderBy("doc_id").limit(150).collect()] + ODD
    return spark.createDataFrame([(3 * i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int").repartition(5)


@pytest.fixture(scope="module")
def ids(docs):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    return {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1] for r in docs.collect()}


def test_pieces_fill_their_sequences(docs, ids):
    rows = pack_documents(docs, tokenizer_file("word_bpe_49k.json"), length=512).collect()
    found, used = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.length * 4 == len(r.ids) and r.doc_tokens == len(ids[r.doc_id])
        found[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        used[r.sequence_id].append((r.offset, r.length))
    assert {k: sum((part for _, part in sorted(v)), []) for k, v in found.items()} == ids
    for pieces in used.values():
        ends = [0, *np.cumsum([length for _, length in sorted(pieces)]).tolist()]
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 512
    assert len(used) <= 1.02 * sum(map(len, ids.values())) / 512 + 1


def test_groups_do_not_depend_on_the_order_of_rows(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 10)
    docs = spark.range(300).selectExpr("id as doc_id", "repeat('some words ', cast(id % 40 as int)) as text").coalesce(1)
    packed = [sorted(map(str, pack_documents(d, tokenizer_file("word_bpe_49k.json"), length=64).collect()))
              for d in (docs, docs.sortWithinPartitions(F.desc("doc_id")))]
    assert packed[0] == packed[1]


def test_words_made_up_to_collide_keep_their_ids():
    word = "a"
    while len(word) < 2048:  # this word and its complement have equal polynomial sums modulo 2**64
        word += word.translate(str.maketrans("ab", "ba"))
    texts = [word, word.translate(str.maketrans("ab", "ba"))]
    path = tokenizer_file("word_bpe_49k.json")
    ids, offsets = word_encoder(path).encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [
        Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids for t in texts]


def test_first_fit_takes_the_first_bin_with_room():
    draw = np.random.default_rng(1)
    sizes = draw.integers(1, 100, 400).tolist()
    room, wanted = [], []
    for size in sizes:
        place = next((i for i, free in enumerate(room) if free >= size), len(room))
        if place == len(room):
            room.append(100)
        room[place] -= size
        wanted.append(place)
    assert first_fit(sizes, 100) == wanted
    assert first_fit([], 100) == []


def test_files_give_the_tokens_back(spark, docs, ids, tmp_path):
    write_tokens(docs, str(tmp_path / "t"), tokenizer_file("word_bpe_49k.json"))
    rows = read_tokens(spark, str(tmp_path / "t")).orderBy("doc_id").collect()
    before = 0
    for r in rows:
        assert (r.start, r.n_tokens, list(r.ids)) == (before, len(ids[r.doc_id]), ids[r.doc_id])
        before += r.n_tokens
    assert len(rows) == len(ids)
    plan = read_tokens(spark, str(tmp_path / "t")).where("doc_id = 30").select("n_tokens")._jdf.queryExecution().toString()
    assert "EqualTo(doc_id,30)" in plan and "ids:array" not in plan.split("Physical Plan")[1]


def test_empty_tables(spark, docs, tmp_path):
    none, path = docs.limit(0), tokenizer_file("word_bpe_49k.json")
    write_tokens(none, str(tmp_path / "t"), path)
    assert read_tokens(spark, str(tmp_path / "t")).count() == 0
    assert pack_documents(none, path).count() == 0


def test_pieces_equal_those_of_sentencepiece(docs):
    path = tokenizer_file("piece_bpe_32k.model")
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in encode_pieces(docs, path).collect():
        assert r.parity
        assert np.frombuffer(r.ids, "<u4").tolist() == processor.encode(texts[r.doc_id])
        assert r.decoded == texts[r.doc_id].replace("▁", " ")  # the marker stands for a space


def test_parts_add_up_to_whole_documents(docs):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoding, _ = byte_encoding(ranks)
    rows = count_tokens(docs, ranks, ["length", "text"]).collect()
    total, lines = defaultdict(int), defaultdict(int)
    for r in rows:
        total[r.doc_id] += r.n_tokens
        lines[r.doc_id, r.field] += 1
    for r in docs.collect():
        assert total[r.doc_id] == len(encoding.encode_ordinary(f"1\n{r.text or ''}"))
        assert lines[r.doc_id, "text"] == (r.text or "").count("\n") + 1 and lines[r.doc_id, "length"] == 1


def test_a_token_belongs_to_the_line_of_its_first_byte(spark):
    docs = spark.createDataFrame([(1, "a\n\n\nb")], "doc_id long, text string")
    encoding, _ = byte_encoding(tokenizer_file("byte_bpe_50k.tiktoken"))
    parts = [encoding.decode_bytes([t]) for t in encoding.encode_ordinary("a\n\n\nb")]
    at, wanted = 0, [0, 0, 0, 0]
    for part in parts:
        wanted[[0, 0, 1, 2, 3][at]] += 1
        at += len(part)
    assert [r.n_tokens for r in count_tokens(docs, tokenizer_file("byte_bpe_50k.tiktoken")).orderBy("line").collect()] == wanted


def test_very_long_runs_of_white_space(spark):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoding, _ = byte_encoding(ranks)
    for text in ["a" + " " * 150_000 + "b", " \n" * 60_000, "x\u3000" + "\t" * 120_000 + "\n. y" + " " * 130_000 + "\nz"]:
        assert token_ids(encoding, text) == encoding.encode_ordinary(text)
    docs = spark.createDataFrame([(1, "a" + " " * 2_000_000 + "b\nc"), (2, " " * 1_000_000), (3, None)], "doc_id long, text string")
    rows = count_tokens(docs, ranks).collect()
    assert sorted((r.doc_id, r.line, r.n_bytes) for r in rows) == [(1, 0, 2_000_003), (1, 1, 1), (2, 0, 1_000_000), (3, 0, 0)]
    assert {r.doc_id: r.n_tokens for r in rows if r.line == 0}[2] == len(encoding._encode_single_piece(b" " * 1_000_000))
    assert count_tokens(docs.limit(0), ranks).count() == 0
