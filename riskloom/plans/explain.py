"""Explanation jobs: attributions of the saved card models and what is read from them.

The logistic card model's exact additive attributions form the explanation
table that the importance, contributor, waterfall, effect and dependence jobs
summarise; the tree model's built-in gain importance is compared with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import attribution as A
from riskloom.operators import scoring
from riskloom.plans.card import _CARD_NAMES, _CARD_VALUES, LINEAR_MODEL, TREE_MODEL, distinct_card
from riskloom.plans.purchases import feature_table
from riskloom.sources.tables import read_table

CHAMPION = "gbt_weighted_v3"
KEY = "card_txn_id"


def _attributions(spark: SparkSession, folder: str) -> DataFrame:
    intercept, terms = scoring.linear_terms_of(read_table(spark, folder, "linear_terms"), LINEAR_MODEL)
    return A.linear_attributions(distinct_card(spark, folder), KEY, intercept, terms, "class")


def _parts(spark: SparkSession, folder: str) -> DataFrame:
    intercept, terms = scoring.linear_terms_of(read_table(spark, folder, "linear_terms"), LINEAR_MODEL)
    return A.linear_parts(distinct_card(spark, folder), [F.col(KEY)], intercept, terms)


def linear_attributions(spark: SparkSession, folder: str) -> DataFrame:
    """Per row and feature: raw value, coefficient × (value − mean), base value and label."""
    return _attributions(spark, folder)


def attribution_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Mean |attribution| and mean attribution per feature, ranked."""
    return A.attribution_importance(_attributions(spark, folder))


def _top3(spark: SparkSession, folder: str) -> list[str]:
    return A.top_features(A.attribution_importance(_attributions(spark, folder)), 3)


def top_contributors(spark: SparkSession, folder: str) -> DataFrame:
    """Six largest attributions of every explained row."""
    return A.top_contributors(_parts(spark, folder), KEY, 6)


def waterfall_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Running log-odds per explained row, nine largest steps then the pooled rest."""
    return A.waterfall(_parts(spark, folder), KEY, 9)


def effect_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket edges of the three most important features."""
    return A.effect_bins(_attributions(spark, folder), _top3(spark, folder))


def effect_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Mean attribution and fraud rate per value or right-closed bin of the top three features."""
    attr = _attributions(spark, folder)
    bins = A.effect_bins(attr, _top3(spark, folder))
    return A.effect_shape(attr, bins)


def dependence_points(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 5,000 seeded (value, attribution) points for each of the top three features."""
    return A.dependence_points(_attributions(spark, folder), KEY, _top3(spark, folder), 5000, 42)


def gain_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised mean split gain and split share per feature of each tree model."""
    return A.gain_importance(read_table(spark, folder, "tree_nodes"), read_table(spark, folder, "model_registry"))


def importance_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Gain versus attribution importance of the card models, top 15 by attribution rank."""
    gain = gain_importance(spark, folder).filter(F.col("model_key") == TREE_MODEL)
    return A.importance_comparison(gain, attribution_importance(spark, folder), 15)


def importance_rank_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Spearman correlation of gain and attribution importance over shared features."""
    gain = gain_importance(spark, folder).filter(F.col("model_key") == TREE_MODEL)
    return A.rank_correlation(gain, attribution_importance(spark, folder))


def top_linear_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Twelve largest coefficients by magnitude of each logistic model."""
    return A.top_coefficients(read_table(spark, folder, "linear_terms"), read_table(spark, folder, "model_registry"), 12)


def score_purchases_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Champion tree scores of every cleaned purchase, flagged at the registry threshold."""
    reg = read_table(spark, folder, "model_registry")
    model = scoring.load_ensemble(read_table(spark, folder, "tree_nodes"), reg, CHAMPION)
    thr = scoring.model_row(reg, CHAMPION)["threshold"]
    scored = scoring.score_with_trees(feature_table(spark, folder), model, ["txn_id"])
    return scored.withColumn("flagged", F.col("score") >= F.lit(thr))


# ---- the same results stated in DuckDB SQL (checked by the tests) ------------------------------

_ATTR_CTE = f"""
cd AS (SELECT DISTINCT * FROM card_txn),
cl AS (SELECT card_txn_id, unnest([{_CARD_NAMES}]) AS feature, unnest([{_CARD_VALUES}]) AS value FROM cd),
lt AS (SELECT * FROM linear_terms WHERE model_key = '{LINEAR_MODEL}' AND term <> '(intercept)'),
mu AS (SELECT cl.feature, avg(cl.value) FILTER (WHERE NOT isnan(cl.value)) AS mean FROM cl GROUP BY 1),
base AS (SELECT (SELECT sum(coefficient) FROM linear_terms WHERE model_key = '{LINEAR_MODEL}' AND term = '(intercept)')
                + sum(lt.coefficient * coalesce(mu.mean, 0)) AS base_value
         FROM lt JOIN mu ON lt.term = mu.feature),
attr AS (SELECT cl.card_txn_id, cl.feature, cl.value,
                CASE WHEN cl.value IS NULL OR isnan(cl.value) THEN 0.0 ELSE lt.coefficient * (cl.value - mu.mean) END AS shap,
                base.base_value, cd.class AS label
         FROM cl JOIN lt ON cl.feature = lt.term JOIN mu ON mu.feature = cl.feature
         JOIN cd ON cd.card_txn_id = cl.card_txn_id, base),
imp AS (SELECT feature, avg(abs(shap)) AS mean_abs_shap, avg(shap) AS mean_signed_shap FROM attr GROUP BY 1),
impr AS (SELECT *, CAST(rank() OVER (ORDER BY mean_abs_shap DESC) AS INTEGER) AS shap_rank FROM imp),
top3 AS (SELECT feature FROM impr ORDER BY shap_rank, feature LIMIT 3)
"""

LINEAR_ATTRIBUTIONS_SQL = f"WITH {_ATTR_CTE} SELECT * FROM attr"

ATTRIBUTION_IMPORTANCE_SQL = f"WITH {_ATTR_CTE} SELECT * FROM impr"

TOP_CONTRIBUTORS_SQL = f"""
WITH {_ATTR_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY card_txn_id ORDER BY abs(shap) DESC, feature) AS position FROM attr)
SELECT card_txn_id, CAST(position AS INTEGER) AS position, feature, value, shap,
       CASE WHEN shap > 0 THEN 'toward fraud' ELSE 'toward legit' END AS direction
FROM r WHERE position <= 6
"""

WATERFALL_BREAKDOWN_SQL = f"""
WITH {_ATTR_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY card_txn_id ORDER BY abs(shap) DESC, feature) AS pos FROM attr),
s AS (SELECT card_txn_id, pos AS step, feature, shap, base_value FROM r WHERE pos <= 9
      UNION ALL
      SELECT card_txn_id, 10, 'other features', sum(shap), any_value(base_value) FROM r WHERE pos > 9 GROUP BY 1)
SELECT card_txn_id, CAST(step AS INTEGER) AS step, feature, shap,
       base_value + sum(shap) OVER (PARTITION BY card_txn_id ORDER BY step) AS running
FROM s
"""

_BINS_CTE = f"""
{_ATTR_CTE},
st AS (SELECT a.feature, count(DISTINCT a.value) AS nd,
              list_sort(list_distinct([quantile_cont(a.value, 0.0), quantile_cont(a.value, 0.1),
                   quantile_cont(a.value, 0.25), quantile_cont(a.value, 0.5), quantile_cont(a.value, 0.75),
                   quantile_cont(a.value, 0.9), quantile_cont(a.value, 1.0)])) AS edges
       FROM attr a JOIN top3 USING (feature) WHERE a.value IS NOT NULL GROUP BY 1),
bins AS (SELECT feature, 'exact' AS mode, 0 AS edge_index, CAST(NULL AS DOUBLE) AS edge FROM st WHERE nd <= 20
         UNION ALL
         SELECT feature, 'quantile', CAST(generate_subscripts(edges, 1) - 1 AS INTEGER), unnest(edges) FROM st WHERE nd > 20)
"""

EFFECT_BINS_SQL = f"WITH {_BINS_CTE} SELECT feature, mode, CAST(edge_index AS INTEGER) AS edge_index, edge FROM bins"

EFFECT_SHAPE_SQL = f"""
WITH {_BINS_CTE},
iv AS (SELECT feature, lag(edge) OVER (PARTITION BY feature ORDER BY edge_index) AS lo, edge AS hi
       FROM bins WHERE mode = 'quantile'),
ex AS (SELECT a.feature, a.value AS bucket_lo, a.value AS bucket_hi, count(*) AS n, avg(a.shap) AS mean_shap,
              avg(a.label) AS fraud_rate
       FROM attr a JOIN bins b ON a.feature = b.feature AND b.mode = 'exact' WHERE a.value IS NOT NULL GROUP BY 1, 2),
qb AS (SELECT a.feature, iv.lo AS bucket_lo, iv.hi AS bucket_hi, count(*) AS n, avg(a.shap) AS mean_shap,
              avg(a.label) AS fraud_rate
       FROM attr a JOIN iv ON a.feature = iv.feature AND iv.lo IS NOT NULL AND a.value > iv.lo AND a.value <= iv.hi
       GROUP BY 1, 2, 3),
u AS (SELECT * FROM ex UNION ALL SELECT * FROM qb)
SELECT feature, bucket_lo, bucket_hi, n, mean_shap,
       CASE WHEN mean_shap > 0 THEN 'toward fraud' ELSE 'toward legit' END AS direction, fraud_rate
FROM u
"""

_GAIN_CTE = """
gm AS (SELECT model_key, unnest(list_distinct(features)) AS feature FROM model_registry WHERE family = 'boosted_trees'),
gs AS (SELECT model_key, feature, avg(gain) AS mg, count(*) AS ns FROM tree_nodes WHERE feature IS NOT NULL GROUP BY 1, 2),
gj AS (SELECT gm.model_key, gm.feature, coalesce(gs.mg, 0) AS mg, coalesce(gs.ns, 0) AS ns
       FROM gm LEFT JOIN gs ON gm.model_key = gs.model_key AND gm.feature = gs.feature),
gain AS (SELECT model_key, feature,
                coalesce(mg / nullif(sum(mg) OVER (PARTITION BY model_key), 0), 0) AS gain,
                coalesce(ns / nullif(sum(ns) OVER (PARTITION BY model_key), 0), 0) AS weight
         FROM gj)
"""

GAIN_IMPORTANCE_SQL = f"WITH {_GAIN_CTE} SELECT * FROM gain"

IMPORTANCE_COMPARISON_SQL = f"""
WITH {_ATTR_CTE}, {_GAIN_CTE},
j AS (SELECT coalesce(g.feature, i.feature) AS feature, coalesce(g.gain, 0) AS gain,
             coalesce(i.mean_abs_shap, 0) AS mean_abs_shap
      FROM (SELECT * FROM gain WHERE model_key = '{TREE_MODEL}') g FULL JOIN imp i ON g.feature = i.feature),
r AS (SELECT *, CAST(rank() OVER (ORDER BY gain DESC) AS INTEGER) AS gain_rank,
                CAST(rank() OVER (ORDER BY mean_abs_shap DESC) AS INTEGER) AS shap_rank FROM j)
SELECT feature, gain, mean_abs_shap, gain_rank, shap_rank, gain_rank - shap_rank AS rank_gap
FROM r ORDER BY shap_rank, feature LIMIT 15
"""

IMPORTANCE_RANK_CORRELATION_SQL = f"""
WITH {_ATTR_CTE}, {_GAIN_CTE},
j AS (SELECT g.gain, i.mean_abs_shap FROM (SELECT * FROM gain WHERE model_key = '{TREE_MODEL}') g
      JOIN imp i ON g.feature = i.feature),
r AS (SELECT rank() OVER (ORDER BY gain) + (count(*) OVER (PARTITION BY gain) - 1) / 2.0 AS rg,
             rank() OVER (ORDER BY mean_abs_shap) + (count(*) OVER (PARTITION BY mean_abs_shap) - 1) / 2.0 AS rs FROM j)
SELECT count(*) AS n_features,
       CASE WHEN count(*) >= 3 AND stddev_pop(rg) > 0 AND stddev_pop(rs) > 0
            THEN covar_pop(rg, rs) / (stddev_pop(rg) * stddev_pop(rs)) END AS rho
FROM r
"""

TOP_LINEAR_COEFFICIENTS_SQL = """
WITH t AS (SELECT lt.* FROM linear_terms lt JOIN model_registry r ON lt.model_key = r.model_key
           WHERE r.family = 'logistic' AND lt.term <> '(intercept)'),
k AS (SELECT *, row_number() OVER (PARTITION BY model_key ORDER BY abs(coefficient) DESC, term) AS rank FROM t)
SELECT model_key, CAST(rank AS INTEGER) AS rank, term, coefficient,
       CASE WHEN coefficient > 0 THEN 'positive' WHEN coefficient < 0 THEN 'negative' ELSE 'zero' END AS sign
FROM k WHERE rank <= 12
"""


def _score_purchases_sql() -> str:
    from riskloom.plans.card import TREE_WALK_TEMPLATE
    from riskloom.plans.purchases import PURCHASE_FEATURES_SQL

    return f"""
WITH RECURSIVE f AS ({PURCHASE_FEATURES_SQL}),
names AS (SELECT unnest(features) AS feature FROM model_registry WHERE model_key = '{CHAMPION}'),
fl AS (SELECT f.txn_id AS row_key, n.feature,
              CASE n.feature
                WHEN 'purchase_value' THEN f.purchase_value WHEN 'age' THEN f.age
                WHEN 'hour_of_day' THEN f.hour_of_day WHEN 'day_of_week' THEN f.day_of_week
                WHEN 'time_since_signup' THEN f.time_since_signup
                WHEN 'user_transaction_count' THEN f.user_transaction_count
                WHEN 'device_transaction_count' THEN f.device_transaction_count
                WHEN 'device_user_count' THEN f.device_user_count
                WHEN 'device_velocity_24h' THEN f.device_velocity_24h
                ELSE CASE WHEN (CASE split_part(n.feature, '=', 1) WHEN 'source' THEN f.source
                                  WHEN 'browser' THEN f.browser WHEN 'sex' THEN f.sex WHEN 'country' THEN f.country END)
                               = substr(n.feature, strpos(n.feature, '=') + 1) THEN 1.0 ELSE 0.0 END
              END::DOUBLE AS value
       FROM f, names n),
{TREE_WALK_TEMPLATE.format(model=CHAMPION)}
SELECT row_key AS txn_id, margin, score,
       score >= (SELECT threshold FROM model_registry WHERE model_key = '{CHAMPION}') AS flagged
FROM tm
"""


SCORE_PURCHASES_TREES_SQL = _score_purchases_sql()
