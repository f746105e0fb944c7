"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import checkpointed


def to_smallest(edges: DataFrame) -> DataFrame:
    """Connect the neighbours `b` of each `a` to the smallest of them all, `a` included."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).select(
        F.col("a").alias("of"), F.least("a", "least").alias("least"))
    joined = edges.join(least, F.col("a") == F.col("of"))
    return joined.select(F.explode(F.array(
        F.struct(F.col("b").alias("a"), F.col("least").alias("b")),
        F.struct(F.col("a").alias("a"), F.col("least").alias("b")))).alias("edge")) \
        .select("edge.*").where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """node and label (smallest node of its component) for every node of the edges (a, b).

    Each round connects neighbours to the smallest node near them, first above
    and then below each node, until every component is a star. No round gathers
    a node's neighbours in one place.
    """
    edges = checkpointed(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .where("a <> b").distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("label")).union(
                edges.select("b", "b")).distinct()
        before = state
        both = edges.union(edges.select("b", "a"))
        edges = checkpointed(to_smallest(to_smallest(both).select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))))
