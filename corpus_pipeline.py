"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, folder)`` and works on the rows that
the step before it kept; ``folder`` holds the tables ``documents`` and ``labels``, from which the
two quality models learn.  ``run`` writes every step's rows to the session's shared folder, so
a step starts from files and never repeats the steps before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtherm.llm.boosted_rules import fit_rules, keep_by_rules
from streamtherm.llm.jaccard_join import near_duplicates
from streamtherm.llm.jobs import GOOD_FROM, table, tokenizer_file
from streamtherm.llm.line_crf import fit_line_model, keep_good_texts
from streamtherm.llm.packing import pack_documents
from streamtherm.llm.stored import stored


def quality_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose lines look bad to the line model."""
    model = fit_line_model(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return keep_good_texts(docs, model, GOOD_FROM)


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short or repetitive, or whose statistics the trees reject."""
    trees = fit_rules(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return keep_by_rules(docs, trees)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the smallest doc_id of each group of near duplicates, and every row without a doc_id.

    Rows are known by doc_id and text: a row repeated in both is kept once at most, and different texts
    of one doc_id are documents of their own.
    """
    row = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    groups = near_duplicates(docs.select(row.alias("doc_id"), "text"), size=5, percent=80)
    groups = stored(groups.where("doc_id is not null").groupBy(F.col("doc_id").alias("_row"))
                    .agg((F.max("component_id") != F.col("doc_id")).alias("copy"), F.count("*").alias("times")), "groups")
    # mostly few or none, and known to be so once stored: no need to shuffle all texts for them
    repeated = stored(groups.where("times > 1 and not copy").select("_row"), "repeated")
    keyed = docs.withColumn("_row", row)
    single = keyed.join(groups.where("times > 1 or copy").select("_row"), "_row", "left_anti")
    first = keyed.join(repeated, "_row", "left_semi").dropDuplicates(["_row"])
    return single.unionByName(first).select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens as pieces of training sequences of 2048 tokens."""
    return pack_documents(docs.select("doc_id", "text"), tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", quality_classifier),
    ("quality rules", quality_rules),
    ("n-gram Jaccard join", one_of_each_group),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
