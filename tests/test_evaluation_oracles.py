"""Score-log evaluation jobs against DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from oracle import assert_same, run_sql
from riskloom.plans import evaluation as E

CASES = [
    ("latest_scores", E.latest_scores, E.LATEST_SCORES_SQL, ["model_key", "txn_id"]),
    ("pr_curve", E.pr_curve, E.PR_CURVE_SQL, ["model_key", "threshold"]),
    ("average_precision", E.average_precision, E.AVERAGE_PRECISION_SQL, ["model_key"]),
    ("roc_auc", E.roc_auc, E.ROC_AUC_SQL, ["model_key"]),
    ("classification_metrics", E.classification_metrics, E.CLASSIFICATION_METRICS_SQL, ["model_key", "threshold"]),
    ("confusion_matrix", E.confusion_matrix, E.CONFUSION_MATRIX_SQL, ["model_key", "actual", "predicted"]),
    ("best_f1_threshold", E.best_f1_threshold, E.BEST_F1_THRESHOLD_SQL, ["model_key"]),
    ("cost_based_threshold", E.cost_based_threshold, E.COST_BASED_THRESHOLD_SQL, ["model_key", "loss_ratio"]),
    ("comparison_table", E.comparison_table, E.COMPARISON_TABLE_SQL, ["model_key", "threshold"]),
    ("cv_summary_format", E.cv_summary_format, E.CV_SUMMARY_FORMAT_SQL, ["model_key"]),
    ("select_best_model", E.select_best_model, E.SELECT_BEST_MODEL_SQL, ["dataset"]),
    ("select_cases", E.select_cases, E.SELECT_CASES_SQL, ["case"]),
    ("case_table", E.case_table, E.CASE_TABLE_SQL, ["case"]),
    ("daily_rule_model_agreement", E.daily_rule_model_agreement, E.DAILY_RULE_MODEL_AGREEMENT_SQL, ["day"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, root, folder, name, job, sql, key):
    path = os.path.join(root, folder)
    actual = job(spark, path).toPandas()
    expected = run_sql(path, sql)
    assert_same(actual, expected, key=key, check_order_of_columns=True)
