"""Exact search for the vectors with the highest inner products.

Queries and candidates are dealt into blocks, and every block of queries meets every block of
candidates in a task of its own.  There a query's score array has a place for each candidate of the
block.  Term by term, the query's non-zero components scatter their products with the candidates'
weights into it.  A partition selection takes the block's best, and the best of all blocks are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CANDIDATE_BLOCK = 20_000
QUERY_BLOCK = 20_000  # every candidate is copied once for each block of queries


def whole_numbers(vector: str, scale: int) -> Column:
    """floor(scale * x) of each component; null for vectors that are null or not finite throughout."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(scale * x.cast("double"))))


def postings(vectors: pa.ChunkedArray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each term, the rows with a weight other than 0 and these weights."""
    flat = vectors.combine_chunks()
    size = np.diff(flat.offsets.to_numpy())
    weight = flat.flatten().to_numpy()
    row = np.repeat(np.arange(len(size)), size)
    term = np.arange(len(weight)) - np.repeat(np.cumsum(size) - size, size)
    row, term, weight = row[weight != 0], term[weight != 0], weight[weight != 0]
    order = np.argsort(term, kind="stable")
    cuts = np.searchsorted(term[order], np.arange(1, size.max(initial=0)))
    return list(zip(np.split(row[order], cuts), np.split(weight[order], cuts)))


def best(score: np.ndarray, ids: np.ndarray, own: int, k: int) -> np.ndarray:
    """Rows of the k highest scores but the query's own; ``ids`` ascend, so ties go to the smaller id."""
    rows = np.flatnonzero(ids != own)
    score = score[rows]
    if len(rows) > k:
        least = np.partition(score, len(rows) - k)[len(rows) - k]
        above, level = np.flatnonzero(score > least), np.flatnonzero(score == least)
        rows = rows[np.concatenate([above, level[: k - len(above)]])]
    return rows


def search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    found = [np.zeros((0, 3), np.int64)]
    if queries.num_rows and candidates.num_rows:
        candidates = candidates.sort_by("id")
        ids, index = candidates.column("id").to_numpy(), postings(candidates.column("vector"))
        for own, vector in zip(queries.column("id").to_numpy(), queries.column("vector")):
            score = np.zeros(len(ids), np.int64)
            for (rows, weights), x in zip(index, vector.values.to_numpy()):
                if x and len(rows) == len(ids):
                    score += x * weights
                elif x:
                    score[rows] += x * weights
            rows = best(score, ids, own, k)
            found.append(np.column_stack([np.full(len(rows), own), ids[rows], score[rows]]))
    return pa.table(list(np.concatenate(found).T), ["query_id", "id", "score"])


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Each query's k candidates of highest inner product: query_id, rank (from 1), id, score.

    Both frames have a whole-numbered ``id`` and ``vector``, an array of whole numbers; shorter
    vectors count as ending in zeros.  Rows with a null id or vector take no part, a candidate with the
    query's id isn't among its results, and ties go to the smaller id.  Products must fit 64 bits.
    Repeated rows count once.  Candidates of one id with different vectors are all searched; of such queries,
    the greatest vector counts.
    """
    known = lambda df: df.select(F.col("id").cast("long"), "vector").where("id is not null and vector is not null").distinct()
    queries, candidates = known(queries).groupBy("id").agg(F.max("vector").alias("vector")), known(candidates)
    query_blocks = 1 + queries.count() // QUERY_BLOCK
    candidate_blocks = 1 + candidates.count() // CANDIDATE_BLOCK
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = queries.withColumn("q", block(query_blocks)).withColumn("c", every(candidate_blocks))
    right = candidates.withColumn("c", block(candidate_blocks)).withColumn("q", every(query_blocks))

    def search(some: pa.Table, others: pa.Table) -> pa.Table:
        return search_block(some, others, k)

    found = left.groupBy("q", "c").cogroup(right.groupBy("q", "c")).applyInArrow(
        search, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
