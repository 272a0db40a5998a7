"""SentencePiece models in the tokenizers library.

The model file is a protocol buffer message.  Its pieces, scores and settings are read here and put
together as a tokenizer with the same normaliser, word marker, scores or merges, and byte fallback.  Each
distinct word is encoded once, and its ids can be compared with those of the sentencepiece library.
"""

from __future__ import annotations

import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers

from streamtherm.llm.text_arrays import Spans, runs, slices, span_hashes, utf8
from streamtherm.llm.word_tokens import WordEncoder

MARKER = "▁"
NORMAL, UNKNOWN, CONTROL, USER, BYTE = 1, 2, 3, 4, 6
UNIGRAM, BPE = 1, 2


class PieceModel(NamedTuple):
    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    algorithm: int
    charsmap: bytes
    dummy_prefix: bool
    trim_spaces: bool


def fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Numbers and values of a protocol buffer message's fields."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = varint()
        kind = key & 7
        if kind == 0:
            yield key >> 3, varint()
            continue
        size = varint() if kind == 2 else {1: 8, 5: 4}[kind]
        yield key >> 3, message[at: at + size]
        at += size


def read_model(path: str) -> PieceModel:
    pieces, scores, kinds = [], [], []
    trainer, normalizer = {}, {}
    with open(path, "rb") as file:
        for number, value in fields(file.read()):
            if number == 1:
                piece = dict(fields(value))
                pieces.append(piece[1].decode())
                scores.append(struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0)
                kinds.append(piece.get(3, NORMAL))
            elif number == 2:
                trainer = dict(fields(value))
            elif number == 3:
                normalizer = dict(fields(value))
    return PieceModel(pieces, scores, kinds, trainer.get(3, UNIGRAM), normalizer.get(2, b""),
                      bool(normalizer.get(3, 1)), bool(normalizer.get(4, 1)))


def merges(model: PieceModel) -> list[tuple[str, str]]:
    """Every way to join two pieces into a third, the best-scored result first."""
    ids = {p: i for i, (p, kind) in enumerate(zip(model.pieces, model.kinds)) if kind in (NORMAL, USER)}
    found = []
    for piece, i in ids.items():
        for cut in range(1, len(piece)):
            left, right = piece[:cut], piece[cut:]
            if left in ids and right in ids:
                found.append((-model.scores[i], ids[left], ids[right], left, right))
    return [(left, right) for *_, left, right in sorted(found)]


def build_tokenizer(model: PieceModel) -> Tokenizer:
    unknown = model.kinds.index(UNKNOWN)
    fallback = BYTE in model.kinds
    if model.algorithm == BPE:
        core = models.BPE(vocab={p: i for i, p in enumerate(model.pieces)}, merges=merges(model),
                          unk_token=model.pieces[unknown], fuse_unk=True, byte_fallback=fallback)
    elif model.algorithm == UNIGRAM:
        core = models.Unigram(list(zip(model.pieces, model.scores)), unknown, fallback)
    else:
        raise ValueError("only unigram and BPE models are supported")
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.trim_spaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if model.dummy_prefix:
        steps.append(normalizers.Prepend(MARKER))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARKER)])
    tokenizer.decoder = decoders.Sequence([
        decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse(),
        *([decoders.Strip(" ", 1, 0)] if model.dummy_prefix else [])])
    own = [AddedToken(p, normalized=False) for p, kind in zip(model.pieces, model.kinds) if kind == USER]
    if own:
        tokenizer.add_tokens(own)
    return tokenizer


class PieceEncoder(WordEncoder):
    """Encodes texts word by word where the model allows it; ``differ`` has words without parity."""

    def __init__(self, path: str):
        import sentencepiece

        model = read_model(path)
        self.tokenizer = build_tokenizer(model)
        self.checker = sentencepiece.SentencePieceProcessor(model_file=path)
        self.known: dict[int, bytes] = {}
        self.older: dict[int, bytes] = {}
        self.differ: set[int] = set()
        inner = any(MARKER in p.lstrip(MARKER) for p in model.pieces)
        self.by_word = model.dummy_prefix and not inner  # else a piece may reach into the next word
        self.dummy_prefix = model.dummy_prefix
        said = [bytes([int(p[3:5], 16)]) if kind == BYTE else p.replace(MARKER, " ").encode()
                for p, kind in zip(model.pieces, model.kinds)]
        self.said, self.sizes = np.frombuffer(b"".join(said), np.uint8), np.array([len(x) for x in said], np.int64)

    def ids_of(self, texts: list[str]) -> list[bytes]:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        wanted = self.checker.encode(texts, num_threads=1)
        wrong = [t for t, ids, own in zip(texts, found, wanted) if ids != own]
        if wrong:
            data, offsets = utf8(pa.array(wrong))
            self.differ.update(span_hashes(data, Spans(offsets[:-1], offsets[1:], offsets[:-1])).tolist())
        return [array("I", ids).tobytes() for ids in found]

    def encode_checked(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids, each text's offsets in them, and whether the sentencepiece library gives the same."""
        data, offsets = utf8(column)
        blank = data == 32
        spans = runs(~blank, offsets)
        # a text is its words' ids in a row if single spaces part the words
        count = np.bincount(spans.text, minlength=len(column))
        gaps = np.concatenate([[0], np.cumsum(blank)])
        whole = (gaps[offsets[1:]] - gaps[offsets[:-1]] != np.maximum(count - 1, 0)) | (not self.by_word)
        whole &= offsets[1:] > offsets[:-1]
        keep, full = ~whole[spans.text], np.flatnonzero(whole)
        parts = [np.concatenate([a[keep], b]) for a, b in zip(spans, (offsets[full], offsets[full + 1], full))]
        order = np.argsort(parts[0], kind="stable")
        spans = Spans(*(part[order] for part in parts))
        keys = span_hashes(data, spans)
        ids, at = self.joined(data, spans, keys, len(column), None)
        wrong = np.isin(keys, np.array(list(self.differ), np.uint64)) if self.differ else np.zeros(len(keys), bool)
        return ids, at, np.bincount(spans.text, wrong, len(column)) == 0

    def decode(self, ids: np.ndarray, at: np.ndarray) -> pa.Array:
        """The texts of ids in a row; a text's ids start at its offset in ``at``."""
        size = self.sizes[ids]
        ends = np.cumsum(size)
        begin = (np.cumsum(self.sizes) - self.sizes)[ids]
        data = self.said[np.repeat(begin - (ends - size), size) + np.arange(size.sum())]
        offsets = np.concatenate([[0], ends])[at]
        if self.dummy_prefix:  # a text's first space is the encoder's
            first = offsets[:-1][offsets[1:] > offsets[:-1]]
            first = first[data[first] == 32]
            data, offsets = np.delete(data, first), offsets - np.searchsorted(first, offsets)
        return pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))


@lru_cache(2)
def piece_encoder(path: str) -> PieceEncoder:
    """The worker's encoder of a model file, kept from task to task."""
    return PieceEncoder(path)


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """Encode every text and decode it again: doc_id, ids, parity, decoded.

    ``model`` is the path of a SentencePiece model that the workers can read.  ``ids`` are
    little-endian unsigned 32-bit integers.  ``parity`` says that the sentencepiece library encodes all
    of the text's words alike.  Null and empty texts have no ids and decode to an empty text.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        for batch in slices(batches):
            ids, at, parity = encoder.encode_checked(batch.column("text"))
            raw = [ids[a:b].tobytes() for a, b in zip(at.tolist(), at[1:].tolist())]
            yield pa.record_batch([batch.column("doc_id"), pa.array(raw, pa.binary()), pa.array(parity),
                                   encoder.decode(ids, at).cast(pa.string())],
                                  ["doc_id", "ids", "parity", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, ids binary, parity boolean, decoded string")
