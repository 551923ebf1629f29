"""Laws of the jobs whose exact rows no SQL states: additivity and seeded sampling."""

from __future__ import annotations

import os

import numpy as np

from riskloom.plans import card as C
from riskloom.plans import explain as X


def test_tree_attributions_add_up_to_the_margin(spark, root):
    folder = os.path.join(root, "odd")
    attr = C.tree_shap_attributions(spark, folder).toPandas()
    margins = C.score_card_trees(spark, folder).toPandas().set_index("card_txn_id")["margin"]
    per_row = attr.groupby("card_txn_id").agg(total=("shap", "sum"), base=("base_value", "first"))
    joined = per_row.join(margins, how="inner")
    assert len(joined) == len(margins) == attr["card_txn_id"].nunique()
    assert np.allclose(joined["base"] + joined["total"], joined["margin"], atol=1e-6)
    assert attr.groupby("card_txn_id").size().eq(30).all()


def test_dependence_points_are_a_repeatable_sample(spark, root):
    folder = os.path.join(root, "sf0.001")
    a = X.dependence_points(spark, folder).toPandas()
    b = X.dependence_points(spark, folder).toPandas()
    attr = X.linear_attributions(spark, folder).toPandas()
    top = sorted(a["feature"].unique())
    assert len(top) == 3
    for f in top:
        rows = attr[attr.feature == f]
        got = a[a.feature == f]
        assert len(got) == min(5000, len(rows))
        assert got["card_txn_id"].is_unique
        merged = got.merge(rows, on=["feature", "card_txn_id"], suffixes=("", "_a"))
        assert len(merged) == len(got)
        assert np.allclose(merged["shap"], merged["shap_a"])
    key = ["feature", "card_txn_id"]
    assert a.sort_values(key).reset_index(drop=True).equals(b.sort_values(key).reset_index(drop=True))
