"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id it can reach) of every linked id.

    ``links`` has the columns ``a`` and ``b``. Each round hangs all neighbours of a node on the smallest of
    them, first the larger and then the smaller neighbours, until every component is a star round its smallest
    id. Rounds grow with the logarithm of the longest path; each is checkpointed. Nodes with very many links
    only add to partial minima and to joins that Spark can split.
    """
    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        edges = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        moved = edges.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = moved.union(lowest).toDF("a", "b").distinct().checkpoint()
    return edges.select("a", "b").union(edges.select("b", "b").distinct()).toDF("id", "component")
