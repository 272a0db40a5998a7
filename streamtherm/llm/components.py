"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtherm.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """One row per linked node with the label of its component: (node, root).

    ``links`` has columns ``a`` and ``b``.  Each step hangs every node's
    larger neighbours, then its smaller ones, under the smallest neighbour, so
    a component turns into a star around its smallest node in a few steps, and
    no node gathers its neighbours in one place.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        down = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = down.groupBy("a").agg(F.min("b").alias("low"))
        edges = stored(down.join(low, "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("low").alias("b")), F.struct("a", F.col("low").alias("b")))).alias("e"))
            .where("e.a <> e.b").select("e.a", "e.b").distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == seen or not now[0]:
            break
        seen = now
    tree = edges.groupBy("a").agg(F.min("b").alias("root")).withColumnRenamed("a", "node")
    tops = edges.select(F.col("b").alias("node")).distinct().join(tree.select("node"), "node", "left_anti")
    return tree.unionByName(tops.select("node", F.col("node").alias("root")))
