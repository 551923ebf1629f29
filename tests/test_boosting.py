"""Boosted trees grown on Spark against the same trees grown row by row in plain Python."""

from __future__ import annotations

import math

import numpy as np
import pytest
from riskloom.operators.trees import TreeEnsemble

NAMES = ["a", "b", "c"]


def plain_margins(x, y, weight, trees, depth, rate):
    """Exhaustive greedy search over all cuts, without sampling."""
    margin = np.zeros(len(y))
    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        grad, hess = weight * (p - y), weight * p * (1 - p)
        step = np.zeros(len(y))

        def gain_of(rows):
            return grad[rows].sum() ** 2 / (hess[rows].sum() + 1)

        def part(rows, level):
            step[rows] = -rate * grad[rows].sum() / (hess[rows].sum() + 1)
            best = (1e-9, None)
            for f in range(x.shape[1]) if level < depth else []:
                for cut in np.unique(x[rows, f])[1:]:
                    yes, no = rows[x[rows, f] < cut], rows[~(x[rows, f] < cut)]
                    if min(hess[yes].sum(), hess[no].sum()) >= 1:
                        gain = gain_of(yes) + gain_of(no) - gain_of(rows)
                        if gain > best[0] + 1e-9:
                            best = (gain, (yes, no))
            for side in best[1] or ():
                part(side, level + 1)

        part(np.arange(len(y)), 0)
        margin += step
    return margin


def sample(seed=3, n=300):
    rng = np.random.default_rng(seed)
    x = np.stack([rng.integers(0, 12, n), rng.integers(0, 2, n), rng.integers(-5, 5, n) / 4], axis=1).astype(float)
    y = (rng.random(n) < 0.15 + 0.5 * (x[:, 0] > 7) * x[:, 1]).astype(int)
    return x, y, np.where(y == 1, 3.0, 1.0)


def frame(spark, x, y, weight, partitions=3):
    rows = [(i, int(t), float(w), [None if math.isnan(v) else float(v) for v in f]) for i, (f, t, w) in enumerate(zip(x, y, weight))]
    return spark.createDataFrame(rows, "key long, label int, weight double, f array<double>").repartition(partitions)


def test_a_condition_of_many_trees_is_answered_once():
    leaf = dict(feature=None, threshold=None)
    nodes = [node for t in range(5) for node in (
        dict(tree_id=t, node_id=0, feature="a", threshold=2.0, yes_node=1, no_node=2, missing_node=2, cover=4.0),
        dict(leaf, tree_id=t, node_id=1, leaf_value=1.0, cover=2.0), dict(leaf, tree_id=t, node_id=2, leaf_value=-1.0, cover=2.0))]
    model = TreeEnsemble(nodes, ["a"])
    assert len(model.asked_feature) == 1
    assert model.margin(np.array([[1.0], [2.0], [math.nan]])).tolist() == [5.0, -5.0, -5.0]
