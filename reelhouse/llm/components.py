"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import ensure_checkpoint_dir


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
    return tuple(row)


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``: the smallest node each node of an edge can reach.

    ``edges`` has two long columns ``a`` and ``b``, in any direction, repeats allowed.
    Nodes that are their own root are left out. Each round hangs all larger neighbours of
    a node on its smallest neighbour, then does the same among the smaller ones, until the
    graph is a set of stars; the number of rounds grows with the logarithm of the longest
    chain. Only counts come to the driver.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = (edges.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                          F.least("a", "b").alias("b")).distinct().checkpoint())
    state = _state(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").where("b <> m")
                 .select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.select("a", F.col("m").alias("b"))).distinct().checkpoint())
        before, state, edges = state, _state(small), small
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
