"""Near-duplicate vectors: all pairs of one label whose cosine reaches a threshold.

*Hashing.*  Fast Hadamard transforms with random signs rotate the vectors, and the closest corner of the
cross-polytope, which is the coordinate of greatest size with its sign, is the hash.  Near vectors mostly
share it.  Each table has rotations of its own, and a vector goes to its own bucket in every table and to the
next likely ones (multiprobe).  The number of tables follows from the share of pairs at the threshold that may
be missed.

*Comparing.*  Each bucket's vectors are compared exactly, in double precision, as matrix products.  A bucket of
many vectors is cut into blocks, and every two blocks meet in a task of their own.  Tasks return each
vector's number of links and what it is connected to, never the pairs, so a large group of near copies gives one
row for each of its vectors.  A pair that meets in several buckets counts in the first.

Equal vectors are one vector from the start, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtherm.llm.components import components
from streamtherm.llm.stored import stored
from streamtherm.llm.text_arrays import mix
from streamtherm.llm.vectors import finite_vector, matrix

BUCKET_VECTORS = 2_000  # expected in a bucket; more vectors get more hash functions per table
BLOCK_VECTORS = 8_000  # a larger bucket is cut into blocks
TASK_ROWS = 20_000  # bucket entries that one task compares
SLICE_VECTORS = 256
TRIALS = 4_000  # random pairs from which the number of tables is worked out


def unit(vectors: np.ndarray) -> np.ndarray:
    """The rows with length 1; none may be all zeros."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each row; the width is a power of two."""
    shape, half = rows.shape, 1
    while half < shape[-1]:
        pairs = rows.reshape(-1, shape[-1] // (2 * half), 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([a + b, a - b], axis=2).reshape(shape)
        half *= 2
    return rows / np.sqrt(shape[-1])


class Buckets:
    """The buckets of vectors in ``tables`` tables: their own one first, then the next likely ``probes - 1``."""

    def __init__(self, width: int, functions: int, tables: int, probes: int, seed: int = 0):
        self.width = 1 << max(width - 1, 1).bit_length()
        self.functions, self.tables, self.probes = functions, tables, probes
        self.signs = np.random.default_rng(seed).choice([-1.0, 1.0], (tables, functions, 3, self.width))

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Bucket numbers as an array of vectors, tables and probes."""
        rows = np.zeros((len(vectors), self.width))
        rows[:, : vectors.shape[1]] = vectors
        ranks = min(self.probes, self.width)
        choices = np.array(list(product(range(ranks), repeat=self.functions)))
        return np.stack([self.table(rows, table, ranks, choices) for table in range(self.tables)], axis=1)

    def table(self, rows: np.ndarray, table: int, ranks: int, choices: np.ndarray) -> np.ndarray:
        code, loss = np.zeros((len(rows), len(choices)), np.int64), np.zeros((len(rows), len(choices)))
        for function, signs in enumerate(self.signs[table]):
            turned = rows
            for sign in signs:
                turned = hadamard(turned * sign)
            size = np.abs(turned)
            top = np.argsort(-size, axis=1, kind="stable")[:, :ranks]
            size = np.take_along_axis(size, top, axis=1)
            corner = 2 * top + (np.take_along_axis(turned, top, axis=1) < 0)
            code = code * (2 * self.width) + corner[:, choices[:, function]]
            loss += (size[:, :1] - size)[:, choices[:, function]] ** 2
        best = np.argsort(loss, axis=1, kind="stable")[:, : self.probes]
        return np.take_along_axis(code, best, axis=1) * self.tables + table


def meet(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether either vector's own bucket of a table is among the other's buckets there."""
    return (some == others[:, :1]).any(axis=1) | (others == some[:, :1]).any(axis=1)


def plan_buckets(width: int, vectors: int, threshold: float, missed: float) -> Buckets:
    """The fewest buckets a vector that miss at most the given share of pairs at the threshold."""
    functions = 1
    while (2 * width) ** functions * BUCKET_VECTORS < vectors:
        functions += 1
    draw = np.random.default_rng(1)
    some = unit(draw.normal(size=(TRIALS, width)))
    apart = draw.normal(size=some.shape)
    apart -= (apart * some).sum(axis=1, keepdims=True) * some
    others = threshold * some + np.sqrt(1 - threshold ** 2) * (unit(apart) if width > 1 else 0)
    plans = []
    for probes in range(1, 7):
        trial = Buckets(width, functions, 1, probes)
        found = min(meet(trial.of(some)[:, 0], trial.of(others)[:, 0]).mean(), 1 - 1 / TRIALS)
        tables = max(ceil(log(missed) / log(1 - found)), 1) if found else TRIALS
        plans.append((tables * trial.of(some[:1]).shape[2], tables, probes))
    _, tables, probes = min(plans)
    return Buckets(width, functions, tables, probes)


class Links:
    """Numbers of links and connections among some vectors."""

    def __init__(self, nodes: np.ndarray, copies: np.ndarray):
        self.nodes, self.copies = nodes, copies
        self.count = np.zeros(len(nodes), np.int64)
        self.root = np.arange(len(nodes))

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        np.add.at(self.count, a, self.copies[b])
        np.add.at(self.count, b, self.copies[a])
        while True:
            x, y = self.root[a], self.root[b]
            if np.array_equal(x, y):
                break
            np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(self.root, up := self.root[self.root]):
                self.root = up


def compare(entries: pa.Table, buckets: Buckets, width: int, threshold: float) -> pa.Table:
    """Links within each bucket of ``entries``: node, links and root, for every vector that has any."""
    column = lambda name: entries.column(name).combine_chunks()
    low, high, bucket, at = (column(name).to_numpy() for name in ("low", "high", "bucket", "at"))
    order = np.lexsort((high, low, bucket))
    cuts = np.flatnonzero(np.any([np.diff(x[order]) != 0 for x in (low, high, bucket)], axis=0)) + 1
    nodes, first, which = np.unique(column("node").to_numpy(), return_index=True, return_inverse=True)
    vectors = unit(matrix(column("vector").take(pa.array(first)), width))
    codes = np.stack(column("buckets").take(pa.array(first)).to_numpy(zero_copy_only=False)).reshape(
        len(nodes), buckets.tables, -1)
    links = Links(nodes, column("copies").to_numpy()[first])
    part = column("part").to_numpy()
    for group in np.split(order, cuts):
        one = group[0]
        within = low[one] == high[one]
        table = at[one] // codes.shape[2]
        left = group if within else group[part[group] == low[one]]
        right = group if within else group[part[group] == high[one]]
        a, b = which[left], which[right]
        own_a, own_b = (codes[x, table, 0] == bucket[one] for x in (a, b))
        for start in range(0, len(a), SLICE_VECTORS):
            rows = slice(start, start + SLICE_VECTORS)
            near = (vectors[a[rows]] @ vectors[b].T >= threshold) & (own_a[rows, None] | own_b)
            if within:
                near &= np.arange(start, start + len(near))[:, None] < np.arange(len(b))
            i, j = np.nonzero(near)
            x, y = a[rows][i], b[j]
            new = np.ones(len(x), bool)
            for earlier in range(table):
                new &= ~meet(codes[x, earlier], codes[y, earlier])
            # where each is in the other's own bucket, the smaller one's counts
            own_x, own_y = codes[x, table, 0], codes[y, table, 0]
            twice = (codes[x, table] == own_y[:, None]).any(axis=1) & (codes[y, table] == own_x[:, None]).any(axis=1)
            new &= ~twice | (np.where(x < y, own_x, own_y) == bucket[one])
            links.add(x[new], y[new])
    linked = links.count > 0
    return pa.table([nodes[linked], links.count[linked], nodes[links.root[linked]]], ["node", "links", "root"])


def near_vectors(vectors: DataFrame, threshold: float = 0.93, missed: float = 0.002) -> DataFrame:
    """Each vector's links and group: id, n_links, component_id.

    ``vectors`` needs ``id``, ``label`` and an array ``vector``; other columns are ignored.  Vectors of one
    label link when their cosine is at least ``threshold``; of the pairs just at it, up to the share
    ``missed`` isn't found, and of closer ones less.  ``component_id`` is the smallest id that links lead to.
    Rows without a label, and vectors that are null, all zeros or hold a null, NaN or infinite entry, link with
    nothing.  Shorter vectors count as ending in zeros.  Repeated rows are vectors of their own.
    """
    rows = vectors.select("id", "label", F.when(finite_vector("vector").isNotNull() & F.exists("vector", lambda x: x != 0),
                                                F.col("vector")).alias("vector"))
    groups = stored(rows.where("vector is not null and label is not null").groupBy("label", "vector")
                    .agg(F.min("id").alias("low_id"), F.count("*").alias("copies"))
                    .withColumn("node", F.monotonically_increasing_id()), "distinct_vectors")
    width = groups.agg(F.max(F.size("vector"))).first()[0] or 1
    largest = groups.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    buckets = plan_buckets(width, largest, threshold, missed)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch.column("label_hash").to_numpy().view(np.uint64)
            codes = buckets.of(unit(matrix(batch.column("vector"), width))).reshape(len(label), -1)
            keys = mix(codes.astype(np.uint64) + mix(label)[:, None]).view(np.int64)
            offsets = pa.array(np.arange(len(label) + 1, dtype=np.int32) * keys.shape[1])
            yield pa.record_batch([*batch.columns[:3], pa.ListArray.from_arrays(offsets, pa.array(keys.ravel()))],
                                  ["node", "copies", "vector", "buckets"])

    kind = groups.schema["vector"].dataType.simpleString()
    entries = stored(groups.select("node", "copies", "vector", F.xxhash64("label").alias("label_hash")).mapInArrow(
        hashed, f"node long, copies long, vector {kind}, buckets array<long>"), "hashed_vectors")
    sizes = entries.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count()
    large = stored(sizes.where(F.col("count") > BLOCK_VECTORS).select(
        "bucket", "count", F.ceil(F.col("count") / BLOCK_VECTORS).alias("blocks")), "large_buckets")
    repeats = large.agg(F.sum(F.col("count") * (F.col("blocks") - 1))).first()[0] or 0
    tasks = 1 + (entries.count() * buckets.tables * buckets.probes + repeats) // TASK_ROWS
    blocks = F.coalesce("blocks", F.lit(1))
    dealt = (entries.select("*", F.posexplode("buckets").alias("at", "bucket")).join(large, "bucket", "left")
             .withColumn("part", F.pmod(F.xxhash64("node"), blocks))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
             .select("node", "copies", "vector", "buckets", "at", "bucket", "part",
                     F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
             .withColumn("task", F.pmod(F.xxhash64("bucket", "low", "high"), F.lit(tasks))))

    def links_of(some: pa.Table) -> pa.Table:
        return compare(some, buckets, width, threshold)

    links = stored(dealt.groupBy("task").applyInArrow(links_of, "node long, links long, root long"), "vector_links")
    joined = components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    count = links.groupBy("node").agg(F.sum("links").alias("links"))
    found = groups.join(count, "node", "left").join(joined, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = found.groupBy("root").agg(F.min("low_id").alias("component_id"))
    found = found.join(lowest, "root").select(
        "label", "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    return rows.join(found, ["label", "vector"], "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
