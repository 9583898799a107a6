"""Group the vertices of a directed graph into areas that keep most edges inside.

The quality of a grouping (directed modularity) is the share of edges that stay inside their area, less the share
that would if edges met their ends at random. Work runs on weighted pairs, so it depends on the number of vertex
pairs and not on that of the edges.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _degrees(links: DataFrame) -> DataFrame:
    """Edges leaving and entering each area; ``links`` has ``(a, b, n)``."""
    ends = F.explode(F.array(F.struct(F.col("a").alias("area"), F.col("n").alias("leaving"), F.lit(0).alias("entering")),
                             F.struct(F.col("b").alias("area"), F.lit(0).alias("leaving"), F.col("n").alias("entering"))))
    return links.select(ends.alias("x")).groupBy("x.area").agg(
        F.sum("x.leaving").cast("double").alias("leaving"), F.sum("x.entering").cast("double").alias("entering"))


def _relabel(links: DataFrame, names: DataFrame) -> DataFrame:
    """Links between the areas that ``names`` ``(area, name)`` gives; areas without a new name keep theirs."""
    for end in ("a", "b"):
        links = (links.join(names.withColumnRenamed("area", end), end, "left")
                 .withColumn(end, F.coalesce("name", end)).drop("name"))
    return links.groupBy("a", "b").agg(F.sum("n").alias("n"))


def modularity(links: DataFrame) -> float:
    """Quality of a grouping from the edges within and between its areas ``(a, b, n)``; 0 without edges."""
    total = links.agg(F.sum("n")).first()[0]
    if not total:
        return 0.0
    inside = links.where("a = b").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    chance = _degrees(links).agg(F.sum(F.col("leaving") * F.col("entering"))).first()[0]
    return inside / total - chance / total**2


def _merges(links: DataFrame, total: int) -> DataFrame:
    """``(area, name)``: areas to unite with another, where each is the other's best gain in quality.

    Pairs are apart from each other, so their gains add up.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    pairs = links.where("a <> b").groupBy(low.alias("low"), high.alias("high")).agg(F.sum("n").alias("n"))
    ends = _degrees(links)
    pairs = (pairs.join(ends.toDF("low", "out_low", "in_low"), "low").join(ends.toDF("high", "out_high", "in_high"), "high")
             .withColumn("gain", F.col("n") / total - F.expr("out_low * in_high + out_high * in_low") / float(total) ** 2)
             .where("gain > 0"))
    best = (pairs.select(F.explode(F.array("low", "high")).alias("area"), F.struct("gain", "low", "high").alias("pair"))
            .groupBy("area").agg(F.max("pair").alias("pair")))
    both = best.groupBy("pair").count().where("count = 2")
    return both.select(F.col("pair.high").alias("area"), F.col("pair.low").alias("name"))


def _moves(links: DataFrame, areas: DataFrame, total: int) -> DataFrame:
    """``(id, to)`` for each vertex that would raise the quality by moving to a neighbour's area, with all others staying."""
    own = areas.withColumnRenamed("id", "v")
    both = links.where("a <> b").select(F.explode(F.array(F.struct(F.col("a").alias("v"), F.col("b").alias("w"), "n"),
                                                          F.struct(F.col("b").alias("v"), F.col("a").alias("w"), "n"))).alias("x")).select("x.*")
    near = both.join(areas.toDF("w", "to"), "w").groupBy("v", "to").agg(F.sum("n").alias("n"))
    degrees = _degrees(links).toDF("v", "out_v", "in_v")
    sizes = (degrees.join(own, "v").groupBy("area").agg(F.sum("out_v").alias("out_all"), F.sum("in_v").alias("in_all")))
    here = near.toDF("v", "area", "n_here")

    def tie(n: str, out_all: Column, in_all: Column) -> Column:
        return F.coalesce(F.col(n), F.lit(0)) / total - (F.col("out_v") * in_all + F.col("in_v") * out_all) / float(total) ** 2

    found = (near.join(own, "v").where("to <> area").join(here, ["v", "area"], "left").join(degrees, "v").join(sizes, "area")
             .join(sizes.toDF("to", "out_to", "in_to"), "to"))
    gain = tie("n", F.col("out_to"), F.col("in_to")) - tie("n_here", F.col("out_all") - F.col("out_v"), F.col("in_all") - F.col("in_v"))
    return (found.withColumn("gain", gain).where("gain > 1e-12").groupBy("v").agg(F.max(F.struct("gain", "to")).alias("best"))
            .select(F.col("v").alias("id"), "best.to"))


def communities(ids: DataFrame, edges: DataFrame, folder: str, rounds: int = 10) -> tuple[DataFrame, float]:
    """``(id, area)`` of each distinct vertex id, and the grouping's quality.

    Each vertex starts as its own area. Areas that gain most by each other are united as long as that raises the
    quality; then, for up to ``rounds`` rounds, vertices move to better areas. If moves at the same time spoil each
    other, fewer of them are made. An area is named after one of its vertices; vertices without edges stay alone.
    Each step is written to the new folder ``folder``, from where a lost executor's work is read again.
    """
    numbers = count()

    def kept(df: DataFrame) -> DataFrame:
        path = f"{folder}/{next(numbers)}"
        df.write.parquet(path)
        return df.sparkSession.read.parquet(path)

    links = kept(edges.groupBy(F.col("src").alias("a"), F.col("dst").alias("b")).agg(F.count(F.lit(1)).alias("n")))
    total = links.agg(F.sum("n")).first()[0]
    areas = kept(ids.select("id").distinct().select("id", F.col("id").alias("area")))
    if not total:
        return areas, 0.0
    between = links
    while not (names := kept(_merges(between, total))).isEmpty():
        between = kept(_relabel(between, names))
        areas = kept(areas.join(names, "area", "left").select("id", F.coalesce("name", "area").alias("area")))
    quality = modularity(between)
    for _ in range(rounds):
        moves = kept(_moves(links, areas, total))
        for share in (1, 2, 4, 16):
            some = moves.where(F.pmod(F.xxhash64("id"), F.lit(share)) == 0)
            moved = kept(areas.join(some, "id", "left").select("id", F.coalesce("to", "area").alias("area")))
            better = modularity(kept(_relabel(links, moved.toDF("area", "name"))))
            if better > quality + 1e-9:
                areas, quality = moved, better
                break
        else:
            break
    return areas, quality
