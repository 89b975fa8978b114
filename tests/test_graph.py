"""Properties of the graph jobs: symmetric edges, attention that sums to one, stable node features."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from gustline.operators import graph as g
from gustline.plans import graph


def test_edges_are_symmetric_with_self_loops(spark, sf01):
    e = graph.correlation_graph(spark, sf01)
    rows = {(r["src"], r["dst"]): r["weight"] for r in e.collect()}
    for (s, d), w in rows.items():
        assert (d, s) in rows and abs(rows[(d, s)] - w) < 1e-12
    assert all(rows[(c, c)] == 0.15 for c, _ in rows if (c, c) in rows)


def test_attention_sums_to_one(spark, sf01):
    nodes = graph.node_features(spark, sf01).select("province", "time", "node", "x")
    dim = len(nodes.first()["x"])
    w, b, a_s, a_d = graph._identity_params(dim, heads=2)
    shares = g.attention_shares(g.attend_by_hour(nodes, graph.correlation_graph(spark, sf01), w, b, a_s, a_d))
    sums = shares.groupBy("province", "time", "head", "dst").agg(F.sum("alpha").alias("s")).collect()
    assert sums and all(abs(r["s"] - 1.0) < 1e-9 for r in sums)


def test_attention_of_two_cities_by_hand(spark):
    # Made-up cities: at time 1 both have a row, at time 2 only "a"; "c" has no link, so nothing reaches it.
    nodes = spark.createDataFrame([("p", 1, "a", [1.0, 0.0]), ("p", 1, "b", [0.0, 2.0]), ("p", 1, "c", [9.0, 9.0]),
                                   ("p", 2, "a", [3.0, 1.0])], "province string, time int, node string, x array<double>")
    links = spark.createDataFrame([("p", "a", "a", 0.5), ("p", "b", "a", 1.0), ("p", "b", "b", 0.5)],
                                  "province string, src string, dst string, weight double")
    w, b = [[[1.0, 0.0], [0.0, 1.0]], [[2.0, 0.0], [0.0, 0.0]]], [[0.0, 0.0], [1.0, 0.0]]
    to, of = [[0.0, 0.0], [1.0, 0.0]], [[0.0, 0.0], [-1.0, 0.0]]
    done = g.attend_by_hour(nodes, links, w, b, to, of, layer_norm=False)
    got = {(r["time"], r["node"]): r["out"] for r in g.mixed_nodes(done).collect()}
    # Head 0 scores the links into "a" by their weights alone: 0.5 for itself and 1.0 for "b".
    own = math.exp(0.5) / (math.exp(0.5) + math.exp(1.0))
    # Head 1 turns x into (2 x0 + 1, 0): 3 for "a" and 1 for "b"; scores into "a" are 3 - 3 + 0.5 and 3 - 1 + 1.
    second = math.exp(0.5) / (math.exp(0.5) + math.exp(3.0))
    assert set(got) == {(1, "a"), (1, "b"), (2, "a")}
    assert got[(1, "a")] == pytest.approx([own, 2 * (1 - own), 3 * second + (1 - second), 0.0])
    assert got[(1, "b")] == pytest.approx([0.0, 2.0, 1.0, 0.0])
    assert got[(2, "a")] == pytest.approx([3.0, 1.0, 7.0, 0.0])
    shares = {(r["time"], r["head"], r["src"], r["dst"]): r["alpha"] for r in g.attention_shares(done).collect()}
    assert len(shares) == 8 and shares[(1, 1, "b", "a")] == pytest.approx(1 - second)


def test_site_attention_matches_the_softmax_of_edge_weights(spark, sf01):
    """With the default parameters, a pair's attention is the softmax of the edge weights into its target."""
    rows = graph.attention_by_site(spark, sf01).collect()
    into = {}
    for r in rows:
        into.setdefault((r["province"], r["dst"]), []).append(r)
    assert into
    for links in into.values():
        total = sum(math.exp(r["edge_weight"]) for r in links)
        assert [r["attention"] for r in links] == pytest.approx([math.exp(r["edge_weight"]) / total for r in links])


def test_attention_by_site_roles(spark, sf01):
    out = graph.attention_by_site(spark, sf01).collect()
    assert out and {r["source_role"] for r in out} <= {"dominant", "diffuse", "mixed"}


def test_pair_correlation_handles_constant_and_short(spark):
    # Made-up city values: a constant city, a perfectly correlated pair and a city with one hour.
    rows = [("p", "a", t, float(t)) for t in range(5)] + [("p", "b", t, 2.0 * t + 1) for t in range(5)] \
        + [("p", "c", t, 3.0) for t in range(5)] + [("p", "d", 0, 1.0)]
    df = spark.createDataFrame(rows, "province string, city string, date_time int, v double")
    got = {(r["src"], r["dst"]): r["corr"] for r in g.pair_correlation(df, "v").collect()}
    assert abs(got[("a", "b")] - 1.0) < 1e-12
    assert got[("a", "c")] == 0.0 and got[("a", "d")] == 0.0


def test_cities_without_values_still_form_pairs(spark):
    from gustline.operators import graph

    rows = [("east", city, hour, None) for city in ("a", "b", "c") for hour in (1, 2)] + [("west", "d", 1, 2.0), ("west", "e", 1, 3.0)]
    found = graph.pair_correlation(spark.createDataFrame(rows, "province string, city string, date_time int, v double"), "v")
    assert sorted(map(tuple, found.collect())) == [("east", "a", "b", 0.0), ("east", "a", "c", 0.0), ("east", "b", "c", 0.0), ("west", "d", "e", 0.0)]
