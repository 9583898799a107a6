"""The zone graph: a vertex per lookup line, a directed edge per enriched trip.

Views (vertices, edges, triplets, one-hop matches, degrees) are plain joins
and aggregates. PageRank never iterates over trip-level edges: the edges are
collapsed once into weighted (src, dst) pairs, whose number is bounded by the
square of the zone count however many trips there are, and each round joins
the active vertices with that small table. Rounds are checkpointed to the
session's checkpoint folder so the plan does not grow with the round count
and a lost executor recomputes one round, not all of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.operators.enrich import fits_broadcast
from tripflow.schema import ZONE_ATTRIBUTES


@dataclass(frozen=True)
class ZoneGraph:
    """``vertices(id, Borough, Zone, service_zone)`` and ``edges(src, dst)``."""

    vertices: DataFrame
    edges: DataFrame


def graph_vertices(zones: DataFrame) -> DataFrame:
    """Every lookup line as a vertex, repeated lines kept."""
    return zones.select(F.col("LocationID").alias("id"), *ZONE_ATTRIBUTES)


def graph_edges(e: DataFrame) -> DataFrame:
    """One edge per enriched trip, from pickup to dropoff id; parallel edges and self-loops kept."""
    return e.select(F.col("pickup_location").alias("src"), F.col("dropoff_location").alias("dst"))


def zone_graph(e: DataFrame, zones: DataFrame) -> ZoneGraph:
    """The zone graph of enriched trips over the lookup."""
    return ZoneGraph(graph_vertices(zones), graph_edges(e))


def _side(vertices: DataFrame, prefix: str, broadcast: bool) -> DataFrame:
    side = vertices.select(*[F.col(c).alias(f"{prefix}_{c}") for c in ("id", *ZONE_ATTRIBUTES)])
    return F.broadcast(side) if broadcast else side


def triplets(g: ZoneGraph, broadcast: bool | None = None) -> DataFrame:
    """Each edge with the attributes of its two end vertices, as ``src_*`` and ``dst_*`` columns.

    A vertex id on two lookup lines multiplies the edge at that end.
    """
    if broadcast is None:
        broadcast = fits_broadcast(g.vertices)
    src, dst = _side(g.vertices, "src", broadcast), _side(g.vertices, "dst", broadcast)
    out = g.edges.join(src, g.edges["src"] == src["src_id"], "inner")
    out = out.join(dst, out["dst"] == dst["dst_id"], "inner")
    return out.select(*src.columns, *dst.columns)


def match_edges(g: ZoneGraph, predicate: Column, broadcast: bool | None = None) -> DataFrame:
    """One-hop pattern ``(a)-[]->(b)``: triplets satisfying ``predicate`` on ``src_*`` / ``dst_*`` columns."""
    return triplets(g, broadcast).where(predicate)


def same_area_edges(g: ZoneGraph, attrs: Sequence[str] = ("Borough", "service_zone")) -> DataFrame:
    """Edges whose ends share every attribute in ``attrs``; a null never matches."""
    cond = F.lit(True)
    for a in attrs:
        cond = cond & (F.col(f"src_{a}") == F.col(f"dst_{a}"))
    return match_edges(g, cond).select(
        F.col("src_id"), F.col("dst_id"), *[F.col(f"src_{a}").alias(a) for a in attrs])


def weighted_edges(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Edges collapsed to ``(keys..., src, dst, n, weight)``; weight is n over all edges leaving src."""
    counts = edges.groupBy(*keys, "src", "dst").agg(F.count(F.lit(1)).alias("n"))
    out_totals = counts.groupBy(*keys, "src").agg(F.sum("n").alias("_out"))
    joined = counts.join(out_totals, [*keys, "src"], "inner")
    return joined.select(*keys, "src", "dst", "n", (F.col("n") / F.col("_out")).alias("weight"))


def degrees(g: ZoneGraph) -> DataFrame:
    """Out-degree, in-degree and self-loops of every distinct vertex id, parallel edges counted."""
    counts = g.edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    cells = counts.select(F.explode(F.array(
        F.struct(F.col("src").alias("id"), F.col("n").alias("out_n"), F.lit(0).cast("long").alias("in_n"),
                 F.lit(0).cast("long").alias("self_n")),
        F.struct(F.col("dst").alias("id"), F.lit(0).cast("long").alias("out_n"), F.col("n").alias("in_n"),
                 F.when(F.col("src") == F.col("dst"), F.col("n")).otherwise(F.lit(0).cast("long")).alias("self_n")),
    )).alias("c")).select("c.*")
    per_id = cells.groupBy("id").agg(F.sum("out_n").alias("out_degree"), F.sum("in_n").alias("in_degree"),
                                     F.sum("self_n").alias("self_loops"))
    ids = g.vertices.select("id").distinct()
    out = ids.join(per_id, "id", "left")
    zero = F.lit(0).cast("long")
    return out.select("id", *[F.coalesce(F.col(c), zero).alias(c) for c in ("out_degree", "in_degree", "self_loops")])


def _pagerank_round(state: DataFrame, out_edges: DataFrame, keys: Sequence[str], tol: float,
                    damping: float) -> DataFrame:
    """One round: senders pass ``delta * weight`` along their edges; each vertex sums what it gets.

    ``out_edges`` holds a self row (``_self``) for every vertex, so the join
    carries each vertex's rank forward and the round reads ``state`` once.
    """
    senders = state.select(*keys, F.col("id").alias("src"), "rank", "delta")
    joined = senders.join(out_edges, [*keys, "src"], "inner").where(F.col("_self") | (F.col("delta") > tol))
    zero = F.lit(0.0)
    parts = joined.select(
        *keys, F.col("dst").alias("id"),
        F.when(F.col("_self"), F.col("rank")).otherwise(zero).alias("_rank"),
        F.when(F.col("_self"), zero).otherwise(F.col("delta") * F.col("weight")).alias("_in"))
    summed = parts.groupBy(*keys, "id").agg(F.sum("_rank").alias("_rank"), F.sum("_in").alias("_in"))
    new_delta = F.col("_in") * F.lit(damping)
    return summed.select(*keys, "id", (F.col("_rank") + new_delta).alias("rank"), new_delta.alias("delta"))


def pagerank(vertex_ids: DataFrame, edges: DataFrame, reset: float = 0.17, tol: float = 0.01,
             keys: Sequence[str] = (), max_rounds: int = 1000, rounds_per_checkpoint: int = 10) -> DataFrame:
    """Delta-propagating PageRank run until no rank change exceeds ``tol``.

    ``vertex_ids`` has ``(keys..., id)``, ``edges`` has ``(keys..., src, dst)``
    with one row per edge; each key value is an independent graph and all of
    them advance together. Every vertex starts with rank = delta = reset. In a
    round, vertices with delta > tol send delta * n(u,v) / out(u) along their
    edges; a vertex's new delta is (1 - reset) times what it received (0 if
    nothing) and is added to its rank. When nothing is sent, ranks are scaled
    to sum to the number of vertices of their graph. Returns ``(keys..., id, pagerank)``.

    Once no delta exceeds ``tol`` a round changes nothing, so rounds are run
    ``rounds_per_checkpoint`` at a time in one plan, and the state is
    checkpointed and tested for convergence between the groups.
    """
    if not 0 < reset < 1:
        raise ValueError("reset must lie strictly between 0 and 1")
    if tol <= 0:
        raise ValueError("tol must be positive")
    if rounds_per_checkpoint < 1:
        raise ValueError("rounds_per_checkpoint must be at least 1")
    keys = list(keys)
    graph_keys = keys or ["_graph"]
    if not keys:
        vertex_ids = vertex_ids.withColumn("_graph", F.lit(0))
        edges = edges.withColumn("_graph", F.lit(0))
    ids = vertex_ids.select(*graph_keys, "id").distinct()
    weighted = (weighted_edges(edges, graph_keys)
                .join(ids.select(*graph_keys, F.col("id").alias("dst")), [*graph_keys, "dst"], "left_semi")
                .select(*graph_keys, "src", "dst", "weight", F.lit(False).alias("_self")))
    selves = ids.select(*graph_keys, F.col("id").alias("src"), F.col("id").alias("dst"),
                        F.lit(0.0).alias("weight"), F.lit(True).alias("_self"))
    out_edges = weighted.unionByName(selves).checkpoint()
    state = ids.select(*graph_keys, "id", F.lit(reset).alias("rank"), F.lit(reset).alias("delta")).checkpoint()
    damping = 1.0 - reset
    rounds = 0
    while not state.where(F.col("delta") > tol).isEmpty():
        if rounds >= max_rounds:
            raise RuntimeError(f"PageRank did not converge within {max_rounds} rounds")
        for _ in range(min(rounds_per_checkpoint, max_rounds - rounds)):
            state = _pagerank_round(state, out_edges, graph_keys, tol, damping)
            rounds += 1
        state = state.checkpoint()
    totals = state.groupBy(*graph_keys).agg(F.sum("rank").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    ranked = state.join(totals, graph_keys, "inner").select(
        *graph_keys, "id", (F.col("rank") * F.col("_n") / F.col("_sum")).alias("pagerank"))
    return ranked.select(*keys, "id", "pagerank")
