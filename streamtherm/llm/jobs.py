"""The corpus jobs over one folder of tables, each a function of (spark, folder)."""

from __future__ import annotations

import os
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtherm.llm.boosted_rules import COUNTS, apply_rules, fit_rules
from streamtherm.llm.jaccard_join import near_duplicates
from streamtherm.llm.labelled import held_out
from streamtherm.llm.line_crf import fit_line_model, score_quality
from streamtherm.llm.near_vectors import near_vectors
from streamtherm.llm.packing import pack_documents
from streamtherm.llm.piece_tokens import encode_pieces
from streamtherm.llm.token_counts import count_tokens
from streamtherm.llm.token_files import read_tokens, write_tokens
from streamtherm.llm.topk_search import top_k, whole_numbers
from streamtherm.llm.whitening import fit_whitening, identity_error, whiten
from streamtherm.session import new_work_path

GOOD_FROM = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is good, learned from the labels that aren't held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = score_quality(docs, fit_line_model(docs, table(spark, folder, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (scored.score >= GOOD_FROM).cast("int").alias("predicted"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of each document and whether the rules keep it."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    ruled = apply_rules(docs, fit_rules(docs, table(spark, folder, "labels")))
    return ruled.select("doc_id", *COUNTS, "base_failed", "kept", "rule_score")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return near_duplicates(table(spark, folder, "documents"), size=4, percent=85)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to Parquet files and sum up what is read back."""
    path = new_work_path(spark, "tokens")
    write_tokens(table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            raw, at = memoryview(ids.values.to_numpy()).cast("B"), ids.offsets.to_pylist()
            sums = [crc32(raw[4 * a: 4 * b]) for a, b in zip(at, at[1:])]
            yield pa.record_batch([*batch.columns[:3], pa.array(sums, pa.int64())],
                                  ["doc_id", "start", "n_tokens", "ids_crc32"])

    return read_tokens(spark, path).mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def section_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document's source, language and every line of its text."""
    return count_tokens(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"),
                        ["source", "lang", "text"])


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors of highest inner product with every fiftieth one, in steps of 1/256."""
    vectors = table(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), whole_numbers("embedding", 256).alias("vector"))
    return top_k(vectors.where("id % 50 = 0"), vectors, 5).withColumnRenamed("id", "vec_id")


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with a SentencePiece model and decode it again."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    pieces = encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))
    return pieces.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                         F.crc32("ids").alias("ids_crc32"), "parity", F.sha2("decoded", 256).alias("decoded_sha256"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 strongest uncorrelated components of each vector, taken in steps of 1/64 from -1,000,000.

    ``deviation`` is the vector's squared distance from the mean, times the squared number of vectors.
    """
    steps = F.transform(whole_numbers("embedding", 64), lambda x: x + 1_000_000)
    vectors = table(spark, folder, "embeddings").select("vec_id", steps.alias("vector")).where("vector is not null")
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    n, *sums = vectors.agg(F.count("*"), *(F.sum(F.get("vector", F.lit(i))) for i in range(width))).first()
    apart = F.zip_with("vector", F.array(*map(F.lit, sums)).cast("array<long>"), lambda x, total: n * x - total)
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, x: total + x * x)
    whitening = fit_whitening(vectors, 32)
    shares = F.array(*map(F.lit, whitening.explained.tolist())).cast("array<double>")
    return whiten(vectors.withColumn("deviation", deviation), whitening).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(identity_error(vectors, whitening)).alias("identity_error"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of 0.93 or more; each group's smallest id is kept."""
    vectors = table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), "label", F.col("embedding").alias("vector"))
    return near_vectors(vectors, 0.93).select(
        F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
