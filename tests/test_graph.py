"""Graph features on the six-row path graph, iterative algorithms against brute force."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from riskloom.operators import graph as g

SIX = [("C001", "M001", 100.0), ("C001", "M002", 200.0), ("C001", "M001", 150.0),
       ("C002", "M001", 300.0), ("C002", "M003", 50.0), ("C003", "M002", 75.0)]


@pytest.fixture(scope="module")
def six(spark):
    rows = [(c, m, a, dt.datetime(2024, 1, 1) + dt.timedelta(days=i)) for i, (c, m, a) in enumerate(SIX)]
    txns = spark.createDataFrame(rows, "customer_id string, merchant_id string, amount double, "
                                       "txn_time timestamp_ntz")
    verts = g.graph_vertices(txns).cache()
    edges = g.weighted_edges(g.edge_aggregates(txns)).cache()
    mscores = spark.createDataFrame([("M001", 0.8), ("M002", 0.3), ("M003", 0.5)],
                                    "merchant_id string, risk double")
    cscores = spark.createDataFrame([("C001", 0.9), ("C002", 0.2), ("C003", 0.6)],
                                    "customer_id string, risk double")
    return verts, edges, mscores, cscores


def _by_customer(df, col):
    return {r["customer_id"]: r[col] for r in df.collect()}


def test_edge_weights(six):
    _, edges, _, _ = six
    w = {(r["customer_id"], r["merchant_id"]): r["weight"] for r in edges.collect()}
    assert math.isclose(w[("C002", "M003")], 2.725334, abs_tol=1e-6)
    assert math.isclose(w[("C001", "M001")], 6.070330, abs_tol=1e-6)


@pytest.mark.parametrize("fn,col,expect", [
    ("degree_centrality", "degree_centrality", {"C001": 0.4, "C002": 0.4, "C003": 0.2}),
    ("weighted_degree", "weighted_degree", {"C001": 9.746301, "C002": 6.681201, "C003": 3.001836}),
    ("num_merchants", "num_merchants", {"C001": 2, "C002": 2, "C003": 1}),
    ("avg_neighbor_degree", "avg_neighbor_degree", {"C001": 2, "C002": 1.592089, "C003": 2}),
    ("clustering_coefficient", "clustering_coefficient", {"C001": 0, "C002": 0, "C003": 0}),
])
def test_one_hop_features(six, fn, col, expect):
    verts, edges, _, _ = six
    got = _by_customer(getattr(g, fn)(verts, edges), col)
    for k, v in expect.items():
        assert math.isclose(got[k], v, abs_tol=1e-6), (k, got[k], v)


def test_merchant_and_peer_risk(six):
    verts, edges, ms, cs = six
    mr = {r["customer_id"]: r for r in g.merchant_risk(verts, edges, ms).collect()}
    assert math.isclose(mr["C001"]["merchant_risk_exposure"], 1.1)
    assert math.isclose(mr["C001"]["weighted_avg_merchant_risk"], 0.611417, abs_tol=1e-6)
    assert math.isclose(mr["C002"]["weighted_avg_merchant_risk"], 0.677627, abs_tol=1e-6)
    assert mr["C003"]["high_risk_merchant_ratio"] == 0
    pr = {r["customer_id"]: r for r in g.peer_risk(verts, edges, cs).collect()}
    assert math.isclose(pr["C001"]["peer_risk_exposure"], 0.4)
    assert math.isclose(pr["C002"]["peer_risk_exposure"], 0.9)
    assert pr["C001"]["num_risky_peers"] == 1 and pr["C003"]["high_risk_peer_ratio"] == 1


def test_pagerank_golden_and_sums_to_one(six):
    verts, edges, _, _ = six
    pr = g.pagerank(verts, edges).collect()
    assert math.isclose(sum(r["pagerank_score"] for r in pr), 1.0, abs_tol=1e-9)
    cust = _by_customer(g.customer_pagerank(verts, edges), "pagerank_score")
    for k, v in {"C001": 0.229439, "C002": 0.177765, "C003": 0.092796}.items():
        assert math.isclose(cust[k], v, abs_tol=1e-5)


def test_betweenness_golden(six):
    verts, edges, _, _ = six
    got = _by_customer(g.customer_betweenness(verts, edges, exact=True), "betweenness_centrality")
    for k, v in {"C001": 0.6, "C002": 0.4, "C003": 0.0}.items():
        assert math.isclose(got[k], v, abs_tol=1e-9)


def test_betweenness_sampled_with_every_source_is_exact(six):
    verts, edges, _, _ = six
    exact = _by_customer(g.customer_betweenness(verts, edges, exact=True), "betweenness_centrality")
    sampled = _by_customer(g.customer_betweenness(verts, edges, exact=False, k=100),
                           "betweenness_centrality")
    for k in exact:
        assert math.isclose(exact[k], sampled[k], abs_tol=1e-9)


def test_ego_network_of_unknown_customer_is_empty(six):
    _, edges, _, _ = six
    assert g.ego_network(edges, "NOBODY").count() == 0
    assert g.ego_network(edges, "C003").count() == 2


def test_decayed_risk_by_hand(six):
    verts, edges, ms, cs = six
    got = _by_customer(g.decayed_risk(verts, edges, ms, cs), "decayed_risk")
    # C003's only neighbour is M002 (risk 0.3); M002's neighbours are C001 (0.9)
    # and C003 (0.6) weighted 3.675971 and 3.001836.
    a2 = (3.675971 * 0.9 + 3.001836 * 0.6) / (3.675971 + 3.001836)
    assert math.isclose(got["C003"], 0.3 + 0.5 * a2, abs_tol=1e-6)


def test_louvain_finds_planted_blocks(spark):
    # Made-up graph: three dense blocks of four customers and three merchants,
    # joined by two weak edges.
    rows = [(f"C{b}{c}", f"M{b}{m}", 5.0) for b in range(3) for c in range(4) for m in range(3)]
    rows += [("C00", "M10", 0.1), ("C10", "M20", 0.1)]
    edges = spark.createDataFrame(rows, "customer_id string, merchant_id string, weight double")
    verts = spark.createDataFrame([("customer", r[0]) for r in rows] + [("merchant", r[1]) for r in rows],
                                  "node_type string, id string").distinct()
    member, q = g.louvain(verts, edges)
    groups = {}
    for r in member.collect():
        groups.setdefault(r["community_id"], set()).add(r["v"])
    assert sorted(len(s) for s in groups.values()) == [7, 7, 7]
    singletons = g.modularity(g.arcs(edges), g.vertex_keys(verts).selectExpr("v", "v AS c"))
    assert q > singletons


def test_louvain_makes_moves_of_small_communities(spark):
    # Made-up graph: one edge holds nearly all weight, so joining the other three vertices gains about 1e-5.
    rows = [("C1", "M1", 1e5), ("C2", "M2", 1.0), ("C2", "M3", 1.0)]
    edges = spark.createDataFrame(rows, "customer_id string, merchant_id string, weight double")
    verts = spark.createDataFrame([("customer", r[0]) for r in rows] + [("merchant", r[1]) for r in rows],
                                  "node_type string, id string").distinct()
    found = {r["v"]: r["community_id"] for r in g.louvain(verts, edges)[0].collect()}
    assert found["C:C2"] == found["M:M2"] == found["M:M3"] != found["C:C1"] == found["M:M1"]


def test_community_stats_of_strongest_merchant(six):
    verts, edges, _, _ = six
    mem = g.strongest_merchant_membership(verts, edges)
    st = {r["customer_id"]: r for r in g.community_stats(verts, edges, mem).collect()}
    assert st["C001"]["community_id"] == "M001" and st["C001"]["community_size"] == 3
    assert math.isclose(st["C001"]["community_density"], 2 * 2 / (3 * 2))
    assert st["C003"]["community_id"] == "M002" and st["C003"]["community_size"] == 2
