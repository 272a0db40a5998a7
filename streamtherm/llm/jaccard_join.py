"""Near-duplicate texts: an exact Jaccard self-join on word n-grams.

Every text becomes the set of its distinct n-grams of lower-cased words.  Two
texts link when their sets' intersection is at least a given percentage of
their union.  The join finds every link between different sets:

1. *Rare first.*  N-grams are ordered by the number of different sets that
   hold them.  Only n-grams held twice can link anything, so the others are
   counted and then dropped.
2. *Prefix filter.*  Two linked sets share an n-gram among the first
   ``n - ceil(t * n) + 1`` of each, so only those are joined.
3. *Length, positional and suffix filters* inside the join condition.  The
   suffix filter compares 512 parity bits of both sets: bits that differ are a
   lower bound of the n-grams in which the sets differ.
4. *One verification per pair*, on the exact sets of shared n-grams.

Large groups of near copies would still give a pair for every two members.
So the join first verifies each n-gram's sets against one of them, in a few
rounds with other choices, and from then on skips pairs whose members are
already connected.  The last round covers all pairs that are left, so
the components are exact while the pairs stay few.

Texts with equal sets are one set from the start, so copies cost nothing.

No task meets all holders of a very common n-gram.  The first pass over the texts also finds
the n-grams that very many sets hold.  These need no further count, so their holders are
dealt out by set.  The joins split the holders of an n-gram into parts of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtherm.llm.components import components
from streamtherm.llm.stored import stored
from streamtherm.llm.text_arrays import mix, slices, span_hashes, utf8, windows, words

BUCKET_ITEMS = 2_000_000  # n-grams that one group of tasks counts at once
OFTEN = 8  # sets of one block of BUCKET_ITEMS that hold an n-gram which may be very common
COMMON_SETS = 100_000  # an n-gram that more sets hold is very common
KEPT_SETS = 250_000  # sets that a task remembers to leave out their copies
MOST_COMMON = 1_000_000  # very common n-grams that every task gets to know, at 16 bytes each
PART_SETS = 2_000  # holders of an n-gram that meet as many others in one task
PARITY_WORDS = 8  # 64-bit words of parity bits
STAR_ROUNDS = 3


def ngram_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams of each text, with their text's index; each text's set id and set size."""
    data, offsets = utf8(column)
    spans = words(data, offsets)
    value, first = windows(span_hashes(data, spans, fold_case=True), spans.text, size, whole=True)
    text = spans.text[first] if len(first) else np.zeros(0, np.int64)
    order = np.lexsort((value, text))
    value, text = value[order], text[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
    value, text = value[new], text[new]
    count = np.bincount(text, minlength=len(column)).astype(np.int64)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(value))])
    end = np.cumsum(count)
    return value, text, mix(total[end] - total[end - count] + count.astype(np.uint64)).view(np.int64), count


def first_of_sets(ids: np.ndarray, seen: set[int]) -> np.ndarray:
    """Whether each text is the first of its set, also after those in ``seen``, which it joins."""
    first = np.zeros(len(ids), bool)
    first[np.unique(ids, return_index=True)[1]] = True
    first &= np.array([i not in seen for i in ids.tolist()], bool)
    seen.update(ids[first].tolist())
    return first


def text_sets(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, set_id, n_shingles, held) of every row; set_id is null for texts without words.

    Further rows, the only ones with ``held``, name n-grams that a block of texts holds often: the
    n-gram as set_id and in ``held`` the number of the block's sets that have it.
    """
    names = ["doc_id", "set_id", "n_shingles", "held"]

    def frequent(block: list[np.ndarray], kind: pa.DataType) -> pa.RecordBatch:
        value, held = np.unique(np.concatenate(block), return_counts=True)
        value, held = value[held >= OFTEN], held[held >= OFTEN]
        none = pa.nulls(len(value), kind), pa.array(value.view(np.int64)), pa.nulls(len(value), pa.int64())
        return pa.record_batch([*none, pa.array(held.astype(np.int64))], names)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, seen, items = [], set(), 0
        for batch in slices(batches):
            value, text, ids, count = ngram_sets(batch.column("text"), size)
            kind = batch.column("doc_id").type
            yield pa.record_batch([batch.column("doc_id"), pa.array(ids, mask=count == 0), pa.array(count),
                                   pa.nulls(len(ids), pa.int64())], names)
            block.append(value[first_of_sets(ids, seen)[text]])
            items += len(block[-1])
            if items >= BUCKET_ITEMS:
                yield frequent(block, kind)
                block, seen, items = [], set(), 0
        if block:
            yield frequent(block, kind)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sets, f"doc_id {kind}, set_id long, n_shingles long, held long")


class Common(NamedTuple):
    """The very common n-grams in rising order, and about how many sets hold each."""

    value: np.ndarray
    held: np.ndarray

    def place(self, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each n-gram is very common, and where it then stands."""
        at = np.minimum(np.searchsorted(self.value, value), max(len(self.value) - 1, 0))
        return (self.value[at] == value if len(self.value) else np.zeros(len(value), bool)), at


def common_ngrams(often: DataFrame) -> Common:
    """The n-grams that more than COMMON_SETS sets hold, at most MOST_COMMON, by the blocks' counts.

    A count leaves out blocks where fewer than OFTEN sets hold the n-gram.
    """
    total = often.agg(F.sum("held")).first()[0] or 0
    # fewer than MOST_COMMON n-grams can each have this share of the total
    least = max(COMMON_SETS, total // MOST_COMMON)
    found = often.groupBy("set_id").agg(F.sum("held").alias("held")).where(F.col("held") > least).toArrow()
    value = found.column("set_id").to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(value)
    return Common(value[order], found.column("held").to_numpy().astype(np.int64)[order])


def packed(bucket: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """One row per bucket; each column's values of the bucket as bytes."""
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    start = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if len(bucket) else np.zeros(0, np.int64)
    end = np.r_[start[1:], len(bucket)] if len(bucket) else start
    blobs = [pa.array([part[a:b].tobytes() for a, b in zip(start, end)], pa.binary())
             for part in (c[order] for c in columns)]
    names = ["sets", "sizes", "shingles", "held"][: len(columns)]
    return pa.record_batch([pa.array(bucket[start].astype(np.int64)), *blobs], ["bucket", *names])


def unpacked(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


def shared_ngrams(docs: DataFrame, size: int, percent: int, buckets: int, common: Common) -> DataFrame:
    """Sets that may link: set_id, n, unique (n-grams no other set holds), shared, prefix, parity.

    ``shared`` are the n-grams that other sets hold too, rarest first, and ``prefix`` those of
    them within the set's prefix.  Sets whose prefix holds only unique n-grams are left out:
    they link with nothing.  N-grams meet by value to be counted; those in ``common`` go to
    buckets below 0, by value and set.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in slices(batches):
            value, text, ids, count = ngram_sets(batch.column("text"), size)
            keep = first_of_sets(ids, seen)[text]  # copies in one task
            if len(seen) > KEPT_SETS:
                seen.clear()
            value, text = value[keep], text[keep]
            often, _ = common.place(value)
            spread = mix(value ^ mix(ids[text])) % np.uint64(buckets)
            yield packed(np.where(often, -1 - spread.astype(np.int64), (value % np.uint64(buckets)).astype(np.int64)),
                         ids[text], count[text].astype(np.int32), value)

    def held(table: pa.Table) -> pa.Table:
        ids, sizes, value = (unpacked(table, *c) for c in
                             (("sets", np.int64), ("sizes", np.int32), ("shingles", np.uint64)))
        counted = table.column("bucket")[0].as_py() < 0
        order = np.argsort(value)
        if len(order) and not counted:
            same = value[order][1:] == value[order][:-1]
            order = order[np.r_[False, same] | np.r_[same, False]]
        order = order[np.lexsort((ids[order], value[order]))]
        ids, sizes, value = ids[order], sizes[order], value[order]
        new = np.ones(len(value), bool)
        new[1:] = (value[1:] != value[:-1]) | (ids[1:] != ids[:-1])  # copies in other tasks
        ids, sizes, value = ids[new], sizes[new], value[new]
        if counted:
            times = common.held[common.place(value)[1]]
        else:
            _, which, times = np.unique(value, return_inverse=True, return_counts=True)
            times = times[which] if len(value) else np.zeros(0, np.int64)
        keep = times > 1
        return pa.Table.from_batches([packed((ids[keep].view(np.uint64) % np.uint64(buckets)).astype(np.int64),
                                             ids[keep], sizes[keep], value[keep], times[keep].astype(np.int64))])

    def prefixes(table: pa.Table) -> pa.Table:
        ids, sizes, value, times = (unpacked(table, *c) for c in (
            ("sets", np.int64), ("sizes", np.int32), ("shingles", np.uint64), ("held", np.int64)))
        order = np.lexsort((value, times, ids))
        ids, sizes, value = ids[order], sizes[order].astype(np.int64), value[order]
        start = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]]) if len(ids) else np.zeros(0, np.int64)
        count = np.diff(np.r_[start, len(ids)])
        n = sizes[start]
        unique = n - count
        prefix = n - -(-percent * n // 100) + 1 - unique
        rows = []
        for i in np.flatnonzero(prefix > 0):
            part = value[start[i]: start[i] + count[i]]
            bits = np.bincount((mix(part) >> np.uint64(32)).astype(np.int64) % (64 * PARITY_WORDS),
                               minlength=64 * PARITY_WORDS) % 2
            rows.append((ids[start[i]], n[i], unique[i], part.view(np.int64), part[: prefix[i]].view(np.int64),
                         np.packbits(bits.astype(np.uint8)).view(np.int64)))
        kinds = [pa.int64()] * 3 + [pa.list_(pa.int64())] * 3
        names = ["set_id", "n", "unique", "shared", "prefix", "parity"]
        columns = zip(*rows) if rows else [[]] * 6
        return pa.table([pa.array(list(c), k) for c, k in zip(columns, kinds)], names)

    packs = "bucket long, sets binary, sizes binary, shingles binary"
    return (docs.select("text").mapInArrow(blocks, packs)
            .groupBy("bucket").applyInArrow(held, packs + ", held binary")
            .groupBy("bucket").applyInArrow(prefixes, "set_id long, n long, unique long, shared array<long>, "
                                                      "prefix array<long>, parity array<long>"))


def may_link(percent: int) -> Column:
    """Length, positional and suffix filters on two prefix entries ``x`` and ``y``; none drops a link."""
    need = f"({percent} * (x.n + y.n) / {100 + percent}.0 - 1e-6)"
    differ = " + ".join(f"bit_count(x.parity[{i}] ^ y.parity[{i}])" for i in range(PARITY_WORDS))
    return F.expr(f"100 * least(x.n, y.n) >= {percent} * greatest(x.n, y.n)"
                  f" and least(x.n - x.place, y.n - y.place) >= {need}"
                  f" and (x.n - x.unique + y.n - y.unique - ({differ})) / 2 >= {need}")


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Roots of the pairs (a, b) whose exact overlap reaches the threshold, in both directions."""
    side = lambda k: sets.select(F.col("set_id").alias(k), F.col("n").alias(f"n_{k}"), F.col("shared").alias(f"s_{k}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    links = (both.withColumn("common", F.size(F.array_intersect("s_a", "s_b")))
             .where(f"100 * common >= {percent} * (n_a + n_b - common)"))
    return links.selectExpr("inline(array(struct(root_a as a, root_b as b), struct(root_b as a, root_a as b)))")


def parted(sets: DataFrame) -> DataFrame:
    """A row per set and prefix n-gram, with the n-gram's number of parts and the set's part."""
    entries = (sets.select("set_id", "n", "unique", "parity", F.posexplode("prefix").alias("at", "shingle"))
               .withColumn("place", F.col("unique") + F.col("at")).drop("at"))
    # few n-grams have more than one part; once stored, Spark knows how few
    many = stored(entries.groupBy("shingle").count().where(F.col("count") > PART_SETS)
                  .select("shingle", F.ceil(F.col("count") / PART_SETS).cast("int").alias("parts")), "common")
    return (entries.join(many, "shingle", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
            .withColumn("part", part_of("parts")))


def part_of(parts: str) -> Column:
    return F.pmod(F.xxhash64("set_id", F.lit("part")), F.col(parts)).cast("int")


def every_part(parts: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(parts) - 1))


def linked_sets(sets: DataFrame, percent: int) -> DataFrame:
    """(set_id, root) of every set that shares a prefix n-gram; linked sets have one root."""
    order = lambda column: F.xxhash64(F.col(column))
    entries = parted(sets)
    roots = sets.select("set_id", F.col("set_id").alias("root"))
    for turn in range(STAR_ROUNDS):
        now = entries.select("set_id", "shingle", "parts", "part").join(roots, "set_id")
        draw = F.xxhash64("set_id", "shingle", F.lit(turn)) if turn else order("set_id")
        centre = (now.groupBy("shingle", "parts").agg(F.min(F.struct(draw.alias("draw"), "set_id", "root")).alias("c"))
                  .select("shingle", every_part("parts").alias("part"), F.col("c.set_id").alias("b"), F.col("c.root").alias("root_b")))
        pairs = (now.join(centre, ["shingle", "part"]).where("root <> root_b")
                 .select(F.col("set_id").alias("a"), F.col("root").alias("root_a"), "b", "root_b").distinct())
        up = (verified(pairs, sets, percent).groupBy(F.col("a").alias("root"))
              .agg(F.min(F.struct(order("b").alias("order"), "b")).alias("up")))
        roots = stored(roots.join(up, "root", "left").select(
            "set_id", F.when(F.col("up.order") < order("root"), F.col("up.b")).otherwise(F.col("root")).alias("root")), "roots")
    now = stored(entries.join(roots, "set_id"), "entries")
    # the sets outside an n-gram's largest group meet all its other sets, part by part
    groups = (now.groupBy("shingle", "parts", "root").count().groupBy("shingle", "parts")
              .agg(F.max(F.struct("count", "root")).alias("main"), F.sum("count").alias("all")).where("all > main.count")
              .select("shingle", every_part("parts").alias("part"), F.col("main.root").alias("main"),
                      F.ceil((F.col("all") - F.col("main.count")) / PART_SETS).cast("int").alias("rest_parts")))
    apart = now.join(groups, ["shingle", "part"])
    rest = (apart.where("root <> main").withColumn("rest_part", part_of("rest_parts")).drop("part")
            .withColumn("part", every_part("parts")))
    others = apart.withColumn("rest_part", every_part("rest_parts"))
    met = "x.shingle = y.shingle and x.part = y.part and x.rest_part = y.rest_part and x.root <> y.root"
    pairs = (rest.alias("x").join(others.alias("y"), F.expr(met) & may_link(percent))
             .selectExpr("x.set_id as a", "x.root as root_a", "y.set_id as b", "y.root as root_b").distinct())
    joined = components(verified(pairs, sets, percent)).withColumnRenamed("root", "top")
    return roots.join(joined, F.col("root") == F.col("node"), "left").select(
        "set_id", F.coalesce("top", "root").alias("root"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Each document's group of near duplicates: doc_id, n_shingles, component_id.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``size`` is the words of
    an n-gram (at most 6), ``percent`` the least share, in percent, of common n-grams in the
    union.  A text with fewer words is one n-gram.  ``component_id`` is the smallest doc_id that
    links lead to.  Null, empty and blank texts have no n-grams and link with nothing; repeated
    rows come out as often as they go in.
    """
    found = stored(text_sets(docs, size), "texts")
    texts = found.where("held is null").drop("held")
    total = texts.groupBy("set_id").agg(F.max("n_shingles").alias("n")).agg(F.sum("n")).first()[0] or 0
    common = common_ngrams(found.where("held is not null"))
    sets = stored(shared_ngrams(docs, size, percent, 1 + total // BUCKET_ITEMS, common), "sets")
    roots = linked_sets(sets, percent)
    rooted = texts.join(roots, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "set_id").alias("root"))
    named = rooted.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rooted.join(named, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
