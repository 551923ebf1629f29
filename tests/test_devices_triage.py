"""Device history, device bursts and purchase decisions: against DuckDB, and small cases with known answers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, run_sql
from riskloom.operators.trees import TreeEnsemble
from riskloom.plans import devices as D
from riskloom.plans import triage as T

CASES = [
    ("purchase_history_features", D.purchase_history_features, D.PURCHASE_HISTORY_FEATURES_SQL, ["txn_id"]),
    ("device_ring_bursts", D.device_ring_bursts, D.DEVICE_RING_BURSTS_SQL, ["device_id"]),
    ("triage_purchases", T.triage_purchases, T.TRIAGE_PURCHASES_SQL, ["txn_id"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, root, folder, name, job, sql, key):
    path = os.path.join(root, folder)
    assert_same(job(spark, path).toPandas(), run_sql(path, sql), key=key)


def _purchases(spark, rows):
    df = spark.createDataFrame(rows, "txn_id long, user_id long, device_id string, signup string, bought string, class int")
    return df.select("txn_id", "user_id", "device_id", F.col("signup").cast("timestamp_ntz").alias("signup_time"),
                     F.col("bought").cast("timestamp_ntz").alias("purchase_time"), "class")


def test_device_users_in_turn(spark):
    day = "2025-01-01 0{}:00:00"
    users = [1, 2, 1, None, 3]
    rows = [(i, u, "d", day.format(0), day.format(i), 0) for i, u in enumerate(users)]
    got = D.purchase_history(_purchases(spark, rows)).orderBy("txn_id").collect()
    assert [r["device_users"] for r in got] == [1, 2, 2, 2, 3]
    assert [r["device_purchases"] for r in got] == [1, 2, 3, 4, 5]
    assert [r["user_purchases"] for r in got] == [1, 1, 2, None, 1]


def test_burst_window_leaves_out_its_start(spark):
    at = "2025-01-01 {:02d}:00:00"
    rows = [(1, 1, "a", at.format(0), at.format(0), 1), (2, 2, "a", at.format(0), at.format(6), 0),  # six hours apart
            (3, 1, "b", at.format(0), at.format(0), 1), (4, 1, "b", at.format(0), at.format(5), 0),
            (5, 2, "b", at.format(0), at.format(10), 1)]
    got = D.device_bursts(_purchases(spark, rows)).collect()
    assert [(r["device_id"], r["accounts"], r["purchases"], r["frauds"], r["burst_end"].hour) for r in got] == [("b", 2, 2, 1, 10)]


def test_walk_through_a_damaged_tree():
    import numpy as np

    split = {"tree_id": 0, "feature": "x", "threshold": None, "yes_node": 1, "no_node": 2, "missing_node": None, "cover": 10.0}
    leaves = [{"tree_id": 0, "node_id": i, "leaf_value": v, "cover": 5.0} for i, v in ((1, 1.0), (2, 3.0))]
    x = np.array([[0.0], [np.nan]])
    model = TreeEnsemble([{**split, "node_id": 0}, *leaves], ["x"])
    assert model.margin(x).tolist() == [3.0, 0.0]
    assert np.allclose(model.expected + model.shap_values(x).sum(axis=1), [3.0, 0.0])
    only_missing = {**split, "node_id": 0, "threshold": 1.0, "yes_node": None, "missing_node": 1}
    model = TreeEnsemble([only_missing, *leaves], ["x"])
    assert model.margin(x).tolist() == [0.0, 1.0]
    assert np.allclose(model.expected + model.shap_values(x).sum(axis=1), [0.0, 1.0])
