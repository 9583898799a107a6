"""Round trips over three zones: the directed triangles of a weighted zone graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ranked_pairs(routes: DataFrame) -> DataFrame:
    """``(low, high, up, down)``: each pair of linked zones once, from the zone with fewer neighbours to the other.

    ``low`` and ``high`` are structs of neighbour count and id, so they compare by rank; ``up`` and ``down`` are the
    trips from low to high and back, null if there are none.
    """
    a, b, n = F.col("src"), F.col("dst"), F.col("trips")
    pairs = routes.where("src <> dst").groupBy(F.least(a, b).alias("x"), F.greatest(a, b).alias("y")).agg(
        F.sum(F.when(a < b, n)).alias("xy"), F.sum(F.when(a > b, n)).alias("yx")).checkpoint()
    neighbours = pairs.select(F.explode(F.array("x", "y")).alias("id")).groupBy("id").agg(F.count("*").alias("n"))
    for end in ("x", "y"):
        side = neighbours.select(F.col("id").alias(end), F.struct("n", "id").alias(f"{end}_rank"))
        pairs = pairs.join(side, end)
    up = F.col("x_rank") < F.col("y_rank")
    return pairs.select(
        F.least("x_rank", "y_rank").alias("low"), F.greatest("x_rank", "y_rank").alias("high"),
        F.when(up, F.col("xy")).otherwise(F.col("yx")).alias("up"),
        F.when(up, F.col("yx")).otherwise(F.col("xy")).alias("down")).checkpoint()


def _loop(a: str, b: str, c: str, ab: str, bc: str, ca: str) -> Column:
    """The round trip a, b, c from its smallest id on, or null if one of its three legs has no trips."""
    a, b, c = (F.col(f"{zone}.id") for zone in (a, b, c))
    first = F.least(a, b, c)
    start = F.when(first == a, F.array(a, b, c)).when(first == b, F.array(b, c, a)).otherwise(F.array(c, a, b))
    driven = F.col(ab).isNotNull() & F.col(bc).isNotNull() & F.col(ca).isNotNull()
    return F.when(driven, F.struct(start.alias("zones"), F.least(ab, bc, ca).alias("loop_trips")))


def round_trips(routes: DataFrame) -> DataFrame:
    """All round trips over three different zones of ``routes`` (src, dst, trips), with the full rounds they can make.

    A round trip starts at its smallest id, compared as text; the opposite direction is one of its own. Triangles are
    joined at their zone with the fewest neighbours. No zone has more than sqrt(2 * pairs) neighbours of higher rank,
    so an airport linked with every zone adds no more rows than another. Null ids take part in nothing.
    """
    pairs = _ranked_pairs(routes)
    one = pairs.select("low", F.col("high").alias("mid"), F.col("up").alias("low_mid"), F.col("down").alias("mid_low"))
    two = pairs.select("low", "high", F.col("up").alias("low_high"), F.col("down").alias("high_low"))
    closing = pairs.select(F.col("low").alias("mid"), "high", F.col("up").alias("mid_high"), F.col("down").alias("high_mid"))
    triangles = one.join(two, "low").where(F.col("mid") < F.col("high")).join(closing, ["mid", "high"])
    loops = triangles.select(F.explode(F.array(
        _loop("low", "mid", "high", "low_mid", "mid_high", "high_low"),
        _loop("low", "high", "mid", "low_high", "high_mid", "mid_low"))).alias("loop")).where("loop is not null")
    zones = [F.col("loop.zones")[i].alias(name) for i, name in enumerate(("first_zone", "second_zone", "third_zone"))]
    return loops.select(*zones, "loop.loop_trips")
