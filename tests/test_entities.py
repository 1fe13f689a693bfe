"""Entity resolution and network rank against plain-Python graph algorithms."""

import math

import numpy as np
import pytest

from table_checks import data_dir
from wordimpact.operators.graph import connected_components, weighted_pagerank
from wordimpact.plans import entities as EN


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_entities_match_union_find(spark, scale):
    pairs = [(r.company_id, r.norm) for r in EN.id_name_pairs(spark, data_dir(scale)).collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for cid, name in pairs:
        find(("i", cid))
        if name is not None:
            a, b = find(("i", cid)), find(("n", name))
            if a != b:
                parent[a] = b
    comps = {}
    for node in list(parent):
        comps.setdefault(find(node), []).append(node)
    want = {}
    for members in comps.values():
        ids = sorted((v for k, v in members if k == "i"), key=lambda s: s.encode())
        names = [v for k, v in members if k == "n"]
        for i in ids:
            want[i] = (ids[0], len(ids), len(names))
    got = {r.company_id: (r.entity, r.ids, r.names) for r in EN.company_entity_resolution(spark, data_dir(scale)).collect()}
    assert got == want


def test_components_on_a_chain_and_isolated_nodes(spark):
    nodes = spark.createDataFrame([("a", "a"), ("x", None), ("b", "b"), ("y", None), ("c", "c"), ("z", None)], "node string, seed string")
    edges = spark.createDataFrame([("c", "y"), ("y", "b"), ("b", "x"), ("x", "a")], "src string, dst string")
    got = {r.node: r.label for r in connected_components(nodes, edges).collect()}
    assert got == {"a": "a", "x": "a", "b": "a", "y": "a", "c": "a", "z": None}


def _power_iteration(edges):
    nodes = sorted({s for s, _, _ in edges} | {d for _, d, _ in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, d, x in edges:
        w[idx[s], idx[d]] += x
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        flow = (r[out > 0] / out[out > 0]) @ w[out > 0]
        new = 0.15 / n + 0.85 * (flow + dangling / n)
        if np.abs(new - r).sum() < 1e-14:
            r = new
            break
        r = new
    return {v: (r[idx[v]], int(out[idx[v]]), int(w[:, idx[v]].sum())) for v in nodes}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_flow_rank_matches_power_iteration(spark, scale):
    edges = [(r.src, r.dst, r.w) for r in EN.flow_edges(spark, data_dir(scale)).collect()]
    want = _power_iteration(edges)
    got = {r.name: (r.rank, r.out_weight, r.in_weight) for r in EN.flow_network_rank(spark, data_dir(scale)).collect()}
    assert set(got) == set(want)
    assert math.isclose(sum(v[0] for v in got.values()), 1.0, rel_tol=1e-9)
    for k, (rank, o, i) in want.items():
        assert math.isclose(got[k][0], rank, rel_tol=1e-7, abs_tol=1e-12) and got[k][1:] == (o, i)


def test_pagerank_small_graph_with_dangling_node_and_self_loop(spark):
    rows = [("a", "b", 2), ("b", "a", 1), ("b", "c", 1), ("c", "c", 1), ("a", "d", 1)]
    got = {r.node: r.rank for r in weighted_pagerank(spark.createDataFrame(rows, "src string, dst string, w bigint")).collect()}
    want = _power_iteration(rows)
    for k in want:
        assert math.isclose(got[k], want[k][0], rel_tol=1e-9)


def test_entity_totals_add_up_per_entity(spark):
    d = data_dir("odd")
    entity = {r.company_id: r.entity for r in EN.company_entity_resolution(spark, d).collect()}
    from wordimpact.plans.feeds import GENERATION

    want = {}
    rows = GENERATION.read(spark, d).select("cnpjgerador", "anogeracao", GENERATION.tipo().alias("tipo"), GENERATION.weight().alias("w")).collect()
    for r in rows:
        k = (entity[r.cnpjgerador], r.anogeracao, r.tipo)
        n, t = want.get(k, (0, 0.0))
        want[k] = (n + 1, t + r.w)
    got = {(r.entity, r.anogeracao, r.tipo): (r.rows, r.total) for r in EN.entity_year_totals(spark, d).collect()}
    assert set(got) == set(want)
    for k, (n, t) in want.items():
        assert got[k][0] == n
        assert (math.isnan(t) and math.isnan(got[k][1])) or math.isclose(got[k][1], t, rel_tol=1e-9, abs_tol=1e-6)


def test_long_chain_is_one_component(spark):
    ids = [f"n{(i * 7919) % 300:03d}" for i in range(300)]
    edges = spark.createDataFrame(list(zip(ids, ids[1:])) + [("x", "x"), ("y", "z")], "src string, dst string")
    nodes = spark.createDataFrame([(i, i) for i in ids] + [("x", "x"), ("y", None), ("z", None), ("w", "w")], "node string, seed string")
    labels = dict(tuple(r) for r in connected_components(nodes, edges).collect())
    assert {labels[i] for i in ids} == {"n000"}
    assert (labels["x"], labels["y"], labels["z"], labels["w"]) == ("x", None, None, "w")
