"""Zone graph views and delta-propagating PageRank."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.fixtures import raw_trips_df, zones_df
from tripflow.operators import graph
from tripflow.operators.enrich import enrich_trips
from tripflow.sources.tables import type_trips

# Expected ranks of the five-vertex graph below (reset 0.17, tolerance 0.01), from the
# delta-propagating algorithm; running to the fixed point or de-duplicating edges gives other values.
EXPECTED = {
    "1": 0.9166061587005148,
    "2": 0.8937730972665364,
    "3": 1.872468423726326,
    "4": 0.9166061587005148,
    "5": 0.4005461616061076,
}
EDGES = [("1", "2"), ("1", "2"), ("1", "3"), ("2", "3"), ("3", "1"), ("3", "3"), ("3", "4")]


def test_pagerank_matches_the_delta_algorithm(spark):
    vertices = spark.createDataFrame([(v,) for v in EXPECTED], "id string")
    edges = spark.createDataFrame(EDGES, "src string, dst string")
    got = {r["id"]: r["pagerank"] for r in graph.pagerank(vertices, edges).collect()}
    assert got.keys() == EXPECTED.keys()
    for k, v in EXPECTED.items():
        assert got[k] == pytest.approx(v, abs=1e-12)
    assert sum(got.values()) == pytest.approx(len(EXPECTED), abs=1e-9)


def test_pagerank_keys_are_independent_graphs(spark):
    vertices = spark.createDataFrame([(m, v) for m in (1, 2) for v in EXPECTED], "Month int, id string")
    edges = spark.createDataFrame([(1, s, d) for s, d in EDGES] + [(2, "1", "2")], "Month int, src string, dst string")
    got = {(r["Month"], r["id"]): r["pagerank"] for r in graph.pagerank(vertices, edges, keys=["Month"]).collect()}
    for k, v in EXPECTED.items():
        assert got[(1, k)] == pytest.approx(v, abs=1e-12)
    assert sum(v for (m, _), v in got.items() if m == 2) == pytest.approx(5.0)
    assert got[(2, "2")] > got[(2, "1")] > 0


@pytest.mark.parametrize("per_checkpoint", [1, 3, 50])
def test_pagerank_does_not_depend_on_rounds_per_checkpoint(spark, per_checkpoint):
    vertices = spark.createDataFrame([(v,) for v in EXPECTED], "id string")
    # An edge to a vertex that is not listed carries no rank anywhere.
    edges = spark.createDataFrame(EDGES + [("9", "1")], "src string, dst string")
    got = {r["id"]: r["pagerank"]
           for r in graph.pagerank(vertices, edges, rounds_per_checkpoint=per_checkpoint).collect()}
    assert got.keys() == EXPECTED.keys()
    for k, v in EXPECTED.items():
        assert got[k] == pytest.approx(v, abs=1e-12)


def test_pagerank_stops_at_the_round_limit(spark):
    vertices = spark.createDataFrame([(v,) for v in EXPECTED], "id string")
    edges = spark.createDataFrame(EDGES, "src string, dst string")
    with pytest.raises(RuntimeError):
        graph.pagerank(vertices, edges, max_rounds=2).collect()


def test_pagerank_rejects_bad_parameters(spark):
    v = spark.createDataFrame([("1",)], "id string")
    e = spark.createDataFrame([("1", "1")], "src string, dst string")
    with pytest.raises(ValueError):
        graph.pagerank(v, e, reset=1.5)
    with pytest.raises(ValueError):
        graph.pagerank(v, e, tol=0)


@pytest.fixture
def g(spark):
    zones = zones_df(spark)
    return graph.zone_graph(enrich_trips(type_trips(raw_trips_df(spark)), zones), zones)


def test_edges_keep_parallel_edges_and_self_loops(g):
    edges = sorted((r["src"], r["dst"]) for r in g.edges.collect())
    assert edges.count(("1", "2")) == 2 and ("2", "2") in edges and ("5", "5") in edges


def test_triplets_and_same_area_edges(g):
    t = graph.triplets(g)
    assert t.count() == g.edges.count()
    assert set(t.columns) >= {"src_id", "src_Borough", "dst_service_zone"}
    same = sorted((r["src_id"], r["dst_id"]) for r in graph.same_area_edges(g).collect())
    assert same == [("1", "2"), ("1", "2"), ("2", "2")]


def test_degrees_cover_isolated_vertices(g):
    got = {r["id"]: (r["out_degree"], r["in_degree"], r["self_loops"]) for r in graph.degrees(g).collect()}
    assert got["6"] == (0, 0, 0)
    assert got["1"] == (3, 1, 0)
    assert got["2"] == (1, 3, 1)


def test_ranks_of_the_zone_graph_sum_to_the_vertex_count(g):
    ranks = graph.pagerank(g.vertices.select("id"), g.edges)
    total = ranks.agg(F.sum("pagerank")).first()[0]
    assert ranks.count() == 6 and total == pytest.approx(6.0)
