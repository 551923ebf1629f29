"""Tree walking and exact Shapley values against brute force on small random trees."""

from __future__ import annotations

import itertools
import pickle
from math import factorial

import numpy as np

from riskloom.operators.trees import TreeEnsemble


def random_tree(rng, tree_id, n_features, depth):
    nodes = []
    counter = [0]

    def grow(node_id, d, cover):
        if d == depth or (d > 0 and rng.random() < 0.25):
            nodes.append(dict(tree_id=tree_id, node_id=node_id, feature=None, threshold=None, yes_node=None,
                              no_node=None, missing_node=None, gain=None, cover=cover, leaf_value=float(rng.normal())))
            return
        yes = counter[0] + 1
        no = counter[0] + 2
        counter[0] += 2
        share = rng.uniform(0.1, 0.9)
        nodes.append(dict(tree_id=tree_id, node_id=node_id, feature=f"f{rng.integers(n_features)}",
                          threshold=float(rng.normal()), yes_node=yes, no_node=no,
                          missing_node=yes if rng.random() < 0.5 else no, gain=1.0, cover=cover, leaf_value=None))
        grow(yes, d + 1, cover * share)
        grow(no, d + 1, cover * (1 - share))

    grow(0, 0, 100.0)
    return nodes


def expected_value(nodes_by_id, node, x, subset, feat_index):
    n = nodes_by_id[node]
    if n["feature"] is None:
        return n["leaf_value"]
    f = feat_index[n["feature"]]
    if f in subset:
        v = x[f]
        nxt = n["missing_node"] if np.isnan(v) else (n["yes_node"] if v < n["threshold"] else n["no_node"])
        return expected_value(nodes_by_id, nxt, x, subset, feat_index)
    total = 0.0
    for c in (n["yes_node"], n["no_node"]):
        total += nodes_by_id[c]["cover"] / n["cover"] * expected_value(nodes_by_id, c, x, subset, feat_index)
    return total


def brute_shap(trees, x, n_features, base):
    feat_index = {f"f{i}": i for i in range(n_features)}
    by_id = [{n["node_id"]: n for n in t} for t in trees]

    def v(s):
        return base + sum(expected_value(b, 0, x, s, feat_index) for b in by_id)

    phi = np.zeros(n_features)
    players = range(n_features)
    for i in players:
        others = [j for j in players if j != i]
        for k in range(len(others) + 1):
            w = factorial(k) * factorial(n_features - k - 1) / factorial(n_features)
            for s in itertools.combinations(others, k):
                phi[i] += w * (v(set(s) | {i}) - v(set(s)))
    return phi, v(set()), v(set(players))


def test_shap_matches_brute_force_and_sums_to_margin():
    rng = np.random.default_rng(7)
    n_features = 4
    trees = [random_tree(rng, t, n_features, 3) for t in range(5)]
    nodes = [n for t in trees for n in t]
    model = TreeEnsemble(nodes, [f"f{i}" for i in range(n_features)], base_margin=-1.5)
    x = rng.normal(size=(6, n_features))
    x[1, 2] = np.nan
    x[3, 0] = np.nan
    phi = model.shap_values(x)
    margins = model.margin(x)
    for r in range(x.shape[0]):
        expect, base, full = brute_shap(trees, x[r], n_features, -1.5)
        assert np.allclose(phi[r], expect, atol=1e-9)
        assert abs(model.expected - base) < 1e-9
        assert abs(full - margins[r]) < 1e-9
    assert np.allclose(model.expected + phi.sum(axis=1), margins, atol=1e-9)


def test_walk_follows_missing_branch_and_threshold():
    nodes = [
        dict(tree_id=0, node_id=0, feature="a", threshold=1.0, yes_node=1, no_node=2, missing_node=2, cover=10.0,
             leaf_value=None),
        dict(tree_id=0, node_id=1, feature=None, threshold=None, yes_node=None, no_node=None, missing_node=None,
             cover=4.0, leaf_value=-1.0),
        dict(tree_id=0, node_id=2, feature=None, threshold=None, yes_node=None, no_node=None, missing_node=None,
             cover=6.0, leaf_value=2.0),
    ]
    model = TreeEnsemble(nodes, ["a"], base_margin=0.5)
    x = np.array([[0.5], [1.0], [np.nan]])
    assert model.margin(x).tolist() == [-0.5, 2.5, 2.5]
    assert abs(model.expected - (0.5 + 0.4 * -1.0 + 0.6 * 2.0)) < 1e-12


def test_deep_trees_are_explained():
    rng = np.random.default_rng(11)
    tree = random_tree(rng, 0, 9, 9)
    model = TreeEnsemble(tree, [f"f{i}" for i in range(9)])
    x = rng.normal(size=(2, 9))
    x[1, 4] = np.nan
    for row, phi in zip(x, model.shap_values(x)):
        assert np.allclose(phi, brute_shap([tree], row, 9, 0.0)[0], atol=1e-9)

    deep = random_tree(rng, 0, 40, 16)
    model = TreeEnsemble(deep, [f"f{i}" for i in range(40)])
    assert model.max_depth == 16
    x = rng.normal(size=(300, 40))
    assert np.allclose(model.expected + model.shap_values(x).sum(axis=1), model.margin(x), atol=1e-9)


def test_attributions_are_looked_up_by_pattern(monkeypatch):
    rng = np.random.default_rng(3)
    trees = [random_tree(rng, t, 4, 4) for t in range(6)]
    model = TreeEnsemble([n for t in trees for n in t], [f"f{i}" for i in range(4)])
    state = pickle.dumps(model.state(attributions=True))
    assert b"riskloom" not in state

    # Once the lists are made, no path is computed again, however many rows there are.
    monkeypatch.setattr("riskloom.operators.trees._path_gains", None)
    x = rng.normal(size=(8, 4))
    x[:4, 1] = [n["threshold"] for t in trees for n in t if n["feature"] == "f1"][:4]
    x[2, 3] = x[5, 0] = np.nan
    for row, phi in zip(x, TreeEnsemble.from_state(pickle.loads(state)).shap_values(x)):
        assert np.allclose(phi, brute_shap(trees, row, 4, 0.0)[0], atol=1e-9)
