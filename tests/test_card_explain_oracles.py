"""Card profiles, saved-model scoring and attribution summaries against DuckDB."""

from __future__ import annotations

import os

import pytest

from oracle import assert_same, run_sql
from riskloom.plans import card as C
from riskloom.plans import explain as X

CASES = [
    ("clean_card_txn", C.clean_card_txn, C.CLEAN_CARD_TXN_SQL, ["card_txn_id"]),
    ("numeric_summary", C.numeric_summary, C.NUMERIC_SUMMARY_SQL, ["column_name"]),
    ("card_target_correlation", C.card_target_correlation, C.CARD_TARGET_CORRELATION_SQL, ["feature"]),
    ("class_distribution", C.class_distribution, C.CLASS_DISTRIBUTION_SQL, ["dataset", "label"]),
    ("value_histogram", C.value_histogram, C.VALUE_HISTOGRAM_SQL, ["column_name", "bin"]),
    ("box_stats_by_class", C.box_stats_by_class, C.BOX_STATS_BY_CLASS_SQL, ["column_name", "class"]),
    ("score_card_linear", C.score_card_linear, C.SCORE_CARD_LINEAR_SQL, ["card_txn_id"]),
    ("score_card_trees", C.score_card_trees, C.SCORE_CARD_TREES_SQL, ["card_txn_id"]),
    ("outcome_amount_cohorts", C.outcome_amount_cohorts, C.OUTCOME_AMOUNT_COHORTS_SQL, ["cohort"]),
    ("linear_attributions", X.linear_attributions, X.LINEAR_ATTRIBUTIONS_SQL, ["card_txn_id", "feature"]),
    ("attribution_importance", X.attribution_importance, X.ATTRIBUTION_IMPORTANCE_SQL, ["feature"]),
    ("top_contributors", X.top_contributors, X.TOP_CONTRIBUTORS_SQL, ["card_txn_id", "position"]),
    ("waterfall_breakdown", X.waterfall_breakdown, X.WATERFALL_BREAKDOWN_SQL, ["card_txn_id", "step"]),
    ("effect_bins", X.effect_bins, X.EFFECT_BINS_SQL, ["feature", "edge_index"]),
    ("effect_shape", X.effect_shape, X.EFFECT_SHAPE_SQL, ["feature", "bucket_lo", "bucket_hi"]),
    ("gain_importance", X.gain_importance, X.GAIN_IMPORTANCE_SQL, ["model_key", "feature"]),
    ("importance_comparison", X.importance_comparison, X.IMPORTANCE_COMPARISON_SQL, ["feature"]),
    ("importance_rank_correlation", X.importance_rank_correlation, X.IMPORTANCE_RANK_CORRELATION_SQL, None),
    ("top_linear_coefficients", X.top_linear_coefficients, X.TOP_LINEAR_COEFFICIENTS_SQL, ["model_key", "rank"]),
    ("score_purchases_trees", X.score_purchases_trees, X.SCORE_PURCHASES_TREES_SQL, ["txn_id"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, root, folder, name, job, sql, key):
    path = os.path.join(root, folder)
    actual = job(spark, path).toPandas()
    expected = run_sql(path, sql)
    assert_same(actual, expected, key=key)
