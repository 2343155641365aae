"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.staging import staged


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for every node that a
    link of ``links`` joins to another one.

    In each round every node joins the neighbour (or itself) that comes first in a random
    order, and links between the merged nodes go on to the next round. Random orders merge
    a fixed share of the nodes each time, in chains as well as in stars, so rounds grow
    with the logarithm of the graph. A node with very many links is reduced to one
    candidate by each task before anything is shuffled."""
    left = staged(links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b").distinct(), "graph-links")
    merges: list[DataFrame] = []
    while not left.isEmpty():
        rank = lambda c, n=len(merges): F.struct(F.xxhash64(F.col(c), F.lit(n)).alias("order"), F.col(c).alias("node"))
        both = left.select("a", rank("b").alias("to")).union(left.select(F.col("b"), rank("a")))
        merge = both.groupBy("a").agg(F.min("to").alias("to")).select(F.col("a").alias("node"), F.least("to", rank("a"))["node"].alias("into"))
        merge = staged(merge, "graph-merge")
        merges.append(merge)
        left = staged(
            left.join(merge.select(F.col("node").alias("a"), F.col("into").alias("a_into")), "a")
            .join(merge.select(F.col("node").alias("b"), F.col("into").alias("b_into")), "b")
            .where("a_into != b_into")
            .select(F.least("a_into", "b_into").alias("a"), F.greatest("a_into", "b_into").alias("b"))
            .distinct(),
            "graph-links",
        )
    if not merges:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = merges[0]
    for merge in merges[1:]:
        later: Column = F.coalesce(F.col("m.into"), F.col("f.into"))
        found = found.alias("f").join(merge.alias("m"), F.col("f.into") == F.col("m.node"), "left").select("f.node", later.alias("into"))
    found = staged(found, "graph-nodes")
    smallest = found.groupBy("into").agg(F.min("node").alias("component"))
    return found.join(smallest, "into").select("node", "component")
