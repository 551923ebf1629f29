"""Explaining the selected model: its cases against its own scores, its effects against pandas."""

from __future__ import annotations

import os

import numpy as np
import pytest

from riskloom.operators import attribution as A
from riskloom.plans import explain, explanation
from riskloom.plans.evaluation import select_best_model


@pytest.fixture(scope="module")
def explained(spark, root):
    return explanation._selected_purchases(spark, os.path.join(root, "sf0.001"))


def test_selected_model_is_the_best_one(spark, root, explained):
    best = select_best_model(spark, os.path.join(root, "sf0.001")).where("dataset = 'purchases'").first()["model_key"]
    assert explained.model_key == best


def test_logistic_and_tree_attributions_add_up(spark, root):
    folder = os.path.join(root, "odd")
    rows = explain.feature_table(spark, folder)
    for key in ("gbt_weighted_v3", "logit_smote_v1"):
        got = explanation.attribute(spark, folder, key, rows, "txn_id").rows.where("score is not null").toPandas()
        totals = got["base_value"] + got["parts"].map(lambda parts: sum(p["shap"] for p in parts))
        assert len(got) and np.allclose(1 / (1 + np.exp(-totals)), got["score"], atol=1e-6)


def test_cases_and_their_features(explained):
    got = explanation.case_table(explained).toPandas()
    rows = explained.rows.toPandas().set_index("txn_id")
    flagged = rows["score"] >= explained.threshold
    groups = {"true_positive": (flagged & (rows.label == 1), max), "false_positive": (flagged & (rows.label == 0), max),
              "false_negative": (~flagged & (rows.label == 1), min), "true_negative": (~flagged & (rows.label == 0), min)}
    assert set(got["case"]) == {name for name, (chosen, _) in groups.items() if chosen.any()}
    for name, case in got.groupby("case"):
        chosen, pick = groups[name]
        assert np.isclose(case["fraud_score"].iloc[0], pick(rows["score"][chosen]), atol=1e-9)
        parts = sorted(rows["parts"][case["txn_id"].iloc[0]], key=lambda p: (-round(abs(p["shap"]), 9), p["feature"]))
        assert case.sort_values("position")["feature"].tolist() == [p["feature"] for p in parts[:6]]


def test_account_age_falls_into_preset_steps(explained):
    importance = A.attribution_importance(A.by_feature(explained.rows))
    got = explanation.effects(explained, importance).where("feature = 'time_since_signup'").toPandas()
    values = [p["value"] for parts in explained.rows.toPandas()["parts"] for p in parts if p["feature"] == "time_since_signup"]
    edges = explanation.ACCOUNT_AGE_EDGES["time_since_signup"]
    want = {(lo, hi): n for lo, hi in zip(edges, edges[1:]) if (n := sum(lo < v <= hi for v in values))}
    assert {(r.bucket_lo, r.bucket_hi): r.n for r in got.itertuples()} == want


def test_job_writes_every_table(spark, root):
    got = explanation.explain_model_job(spark, os.path.join(root, "sf0.001")).toPandas()
    assert got.groupby("dataset")["table_name"].nunique().to_dict() == {"purchases": 7, "card_txn": 7}
    assert all(spark.read.parquet(r.path).count() == r.rows for r in got.itertuples())
