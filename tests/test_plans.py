"""Physical plans: the range lookup is an equi-join, fact-level windows are partitioned, scans are pruned."""

from __future__ import annotations

import os

from riskloom.plans import card
from riskloom.plans import evaluation as E
from riskloom.plans import purchases as P


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_lookup_is_a_broadcast_equi_join(spark, root):
    text = plan_text(P.country_lookup(spark, os.path.join(root, "sf0.001")))
    assert "BroadcastHashJoin" in text
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


def test_velocity_never_uses_a_single_partition(spark, root):
    text = plan_text(P.device_velocity_24h(spark, os.path.join(root, "sf0.001")))
    assert "Window" in text
    assert "SinglePartition" not in text


def test_frequency_and_curves_have_no_global_window(spark, root):
    folder = os.path.join(root, "sf0.001")
    assert "SinglePartition" not in plan_text(P.frequency_features(spark, folder))
    assert "SinglePartition" not in plan_text(E.pr_curve(spark, folder))


def test_scans_read_only_needed_columns(spark, root):
    df = P.country_lookup(spark, os.path.join(root, "sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<txn_id:bigint,ip_address:double>" in text


def test_tree_attributions_are_computed_once(spark, root):
    text = plan_text(card.tree_shap_attributions(spark, os.path.join(root, "sf0.001"))).split("== Initial Plan ==")[-1]
    assert text.count("ArrowEvalPython") == 1
