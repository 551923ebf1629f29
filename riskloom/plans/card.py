"""Card-transaction jobs: cleaning, profiles and scoring with the saved card models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.quantiles import quantile_columns
from riskloom.operators import attribution, cleaning, profiling, scoring
from riskloom.plans.purchases import CLEAN_PURCHASES_SQL, reuse, cleaned_purchases
from riskloom.session import work_path
from riskloom.sources.sinks import write_table
from riskloom.sources.tables import CARD_FEATURES, read_table

TREE_MODEL = "gbt_card_v1"
LINEAR_MODEL = "logit_card_v1"
QUANTILE_PROBS = [0.01, 0.25, 0.5, 0.75, 0.99]


def card_txn(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "card_txn")


def distinct_card(spark: SparkSession, folder: str) -> DataFrame:
    """One row per card transaction (repeated rows are exact copies)."""
    return cleaning.drop_duplicates(card_txn(spark, folder))


def cleaned_card(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned card table (written once per application, then reused)."""
    return reuse(spark, folder, "clean_card_txn", lambda: cleaning.clean_creditcard(card_txn(spark, folder)))


def clean_card_txn(spark: SparkSession, folder: str) -> DataFrame:
    """Drop exact repeats and too-sparse columns, fill numeric gaps with medians; write the table."""
    return write_table(cleaning.clean_creditcard(card_txn(spark, folder)), work_path(spark, "clean_card_txn"))


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each cleaned card column."""
    return profiling.numeric_summary(cleaned_card(spark, folder), CARD_FEATURES)


def approx_numeric_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate percentiles of every cleaned card column in one pass."""
    return profiling.approx_quantile_table(cleaned_card(spark, folder), CARD_FEATURES, QUANTILE_PROBS)


def card_target_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of each cleaned card column with the label, extremes marked."""
    return profiling.target_correlation(cleaned_card(spark, folder), CARD_FEATURES, "class")


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Label counts and shares of cleaned purchases and cleaned card transactions."""
    a = profiling.class_distribution(cleaned_purchases(spark, folder), "class", "purchases")
    b = profiling.class_distribution(cleaned_card(spark, folder), "class", "card_txn")
    return a.unionByName(b).select("dataset", F.col("label").cast("int"), "count", "pct")


def value_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """50-bin histograms of purchase values and card amounts."""
    a = profiling.histogram(cleaned_purchases(spark, folder), "purchase_value", 50)
    b = profiling.histogram(cleaned_card(spark, folder), "amount", 50)
    return a.unionByName(b)


def box_stats_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Box statistics of purchase value and card amount per class."""
    a = profiling.box_stats(cleaned_purchases(spark, folder), "purchase_value", "class")
    b = profiling.box_stats(cleaned_card(spark, folder), "amount", "class")
    return a.unionByName(b)


def _registry(spark, folder):
    return read_table(spark, folder, "model_registry")


def card_tree_model(spark: SparkSession, folder: str):
    return scoring.load_ensemble(read_table(spark, folder, "tree_nodes"), _registry(spark, folder), TREE_MODEL)


def score_card_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Margin and score of every distinct card transaction under the saved tree model."""
    model = card_tree_model(spark, folder)
    return scoring.score_with_trees(distinct_card(spark, folder), model, ["card_txn_id"])


def score_card_linear(spark: SparkSession, folder: str) -> DataFrame:
    """Margin and score of every distinct card transaction under the saved logistic model."""
    intercept, terms = scoring.linear_terms_of(read_table(spark, folder, "linear_terms"), LINEAR_MODEL)
    return scoring.score_with_linear(distinct_card(spark, folder), intercept, terms, ["card_txn_id"])


def tree_shap_attributions(spark: SparkSession, folder: str) -> DataFrame:
    """Exact Shapley attributions of the tree model's margin for every distinct card transaction."""
    model = card_tree_model(spark, folder)
    rows = scoring.spread(distinct_card(spark, folder), ["card_txn_id"])
    return attribution.by_feature(attribution.tree_parts(rows, [F.col("card_txn_id")], model)).select(
        "card_txn_id", "feature", "value", "shap", "base_value")


def outcome_amount_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Amount profile of missed fraud, caught fraud and legitimate card rows at the model's threshold."""
    thr = scoring.model_row(_registry(spark, folder), TREE_MODEL)["threshold"]
    scored = score_card_trees(spark, folder).select("card_txn_id", "score")
    rows = distinct_card(spark, folder).select("card_txn_id", "class", "amount").join(scored, "card_txn_id", "inner")
    cohort = (
        F.when(F.col("class") == 1, F.when(F.col("score") >= F.lit(thr), "caught fraud").otherwise("missed fraud"))
        .otherwise("legitimate")
    )
    amount = F.when(~F.isnan("amount"), F.col("amount"))
    tagged = rows.select(cohort.alias("cohort"), amount.alias("amount"))
    stats = tagged.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("amount").alias("mean_amount"),
        F.try_divide(F.count_if(F.col("amount") <= 1).cast("double"), F.count("amount")).alias("share_le_1"),
    )
    medians = quantile_columns(tagged, ["cohort"], "amount", {"median_amount": 0.5})
    return stats.join(medians, "cohort", "left").select("cohort", "n", "median_amount", "mean_amount", "share_le_1")


# ---- the same results stated in DuckDB SQL (checked by the tests) ------------------------------

_CARD_FILL = ",\n  ".join(
    f"CASE WHEN d.{c} IS NULL OR isnan(d.{c}) THEN st.{c} ELSE d.{c} END AS {c}" for c in CARD_FEATURES
)
_CARD_MEDIANS = ",\n  ".join(f"quantile_cont({c}, 0.5) FILTER (WHERE NOT isnan({c})) AS {c}" for c in CARD_FEATURES)

CLEAN_CARD_TXN_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM card_txn),
st AS (SELECT {_CARD_MEDIANS} FROM d)
SELECT d.card_txn_id,
  {_CARD_FILL},
  d.class
FROM d, st
"""

NUMERIC_SUMMARY_SQL = f"WITH c AS ({CLEAN_CARD_TXN_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS std, min({c}) AS min, "
    f"quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median, quantile_cont({c}, 0.75) AS q3, "
    f"max({c}) AS max FROM c"
    for c in CARD_FEATURES
)

CARD_TARGET_CORRELATION_SQL = f"""
WITH c AS ({CLEAN_CARD_TXN_SQL}),
r AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS feature, CASE WHEN stddev_pop({c}) > 0 AND stddev_pop(class) > 0 "
    f"THEN covar_pop({c}, class) / (stddev_pop({c}) * stddev_pop(class)) END AS r FROM c"
    for c in CARD_FEATURES)}),
k AS (SELECT feature, r,
             CAST(row_number() OVER (ORDER BY r DESC NULLS LAST, feature) AS INTEGER) AS rank_desc,
             CAST(row_number() OVER (ORDER BY r ASC NULLS LAST, feature) AS INTEGER) AS rank_asc FROM r)
SELECT feature, r, rank_desc, rank_asc, (r IS NOT NULL AND (rank_desc <= 4 OR rank_asc <= 4)) AS extreme FROM k
"""


CLASS_DISTRIBUTION_SQL = f"""
WITH p AS ({CLEAN_PURCHASES_SQL}), c AS ({CLEAN_CARD_TXN_SQL}),
g AS (SELECT 'purchases' AS dataset, class AS label, count(*) AS count FROM p GROUP BY 2
      UNION ALL SELECT 'card_txn', class, count(*) FROM c GROUP BY 2),
t AS (SELECT dataset, sum(count) AS n FROM g GROUP BY 1)
SELECT g.dataset, g.label, g.count, round_even(100.0 * g.count / t.n, 3) AS pct FROM g JOIN t USING (dataset)
"""

_HISTOGRAM = """
{name}_s AS (SELECT min({col}) AS lo, max({col}) AS hi FROM {src}),
{name}_b AS (SELECT CASE WHEN s.hi = s.lo THEN 1
                         ELSE least(CAST(floor((x.{col} - s.lo) / (s.hi - s.lo) * 50.0) AS BIGINT) + 1, 50) END AS bin,
                    s.lo, s.hi
             FROM {src} x, {name}_s s WHERE x.{col} IS NOT NULL),
{name}_h AS (SELECT '{col}' AS column_name, CAST(bin AS INTEGER) AS bin,
                    lo + (bin - 1) * ((hi - lo) / 50.0) AS lo,
                    CASE WHEN hi = lo THEN lo WHEN bin = 50 THEN hi ELSE lo + bin * ((hi - lo) / 50.0) END AS hi,
                    count(*) AS n
             FROM {name}_b GROUP BY bin, lo, hi)
"""

VALUE_HISTOGRAM_SQL = f"""
WITH p AS ({CLEAN_PURCHASES_SQL}), c AS ({CLEAN_CARD_TXN_SQL}),
{_HISTOGRAM.format(name="hp", col="purchase_value", src="p")},
{_HISTOGRAM.format(name="hc", col="amount", src="c")}
SELECT * FROM hp_h UNION ALL SELECT * FROM hc_h
"""

_BOX = """
{name}_q AS (SELECT class, count(*) AS n, quantile_cont({col}, 0.25) AS q1, quantile_cont({col}, 0.5) AS median,
                    quantile_cont({col}, 0.75) AS q3 FROM {src} GROUP BY class),
{name}_f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM {name}_q),
{name}_o AS (SELECT '{col}' AS column_name, f.class, f.n, f.q1, f.median, f.q3,
                    min(x.{col}) FILTER (WHERE x.{col} >= f.lf) AS lower_whisker,
                    max(x.{col}) FILTER (WHERE x.{col} <= f.uf) AS upper_whisker,
                    count(*) FILTER (WHERE x.{col} < f.lf OR x.{col} > f.uf) AS outliers
             FROM {src} x JOIN {name}_f f ON x.class = f.class
             GROUP BY f.class, f.n, f.q1, f.median, f.q3)
"""

BOX_STATS_BY_CLASS_SQL = f"""
WITH p AS ({CLEAN_PURCHASES_SQL}), c AS ({CLEAN_CARD_TXN_SQL}),
{_BOX.format(name="bp", col="purchase_value", src="p")},
{_BOX.format(name="bc", col="amount", src="c")}
SELECT * FROM bp_o UNION ALL SELECT * FROM bc_o
"""

_CARD_NAMES = ", ".join(f"'{c}'" for c in CARD_FEATURES)
_CARD_VALUES = ", ".join(f"CAST({c} AS DOUBLE)" for c in CARD_FEATURES)

_CARD_LONG = f"""
cd AS (SELECT DISTINCT * FROM card_txn),
cl AS (SELECT card_txn_id, unnest([{_CARD_NAMES}]) AS feature, unnest([{_CARD_VALUES}]) AS value FROM cd)
"""

SCORE_CARD_LINEAR_SQL = f"""
WITH {_CARD_LONG},
lt AS (SELECT * FROM linear_terms WHERE model_key = '{LINEAR_MODEL}'),
m AS (SELECT cl.card_txn_id,
             CASE WHEN count(*) FILTER (WHERE cl.value IS NULL) = 0 THEN sum(lt.coefficient * cl.value) END AS s
      FROM cl JOIN lt ON cl.feature = lt.term GROUP BY 1)
SELECT m.card_txn_id, m.s + (SELECT sum(coefficient) FROM lt WHERE term = '(intercept)') AS margin,
       1.0 / (1.0 + exp(-(m.s + (SELECT sum(coefficient) FROM lt WHERE term = '(intercept)')))) AS score
FROM m
"""

TREE_WALK_TEMPLATE = """
nd AS (SELECT * FROM tree_nodes WHERE model_key = '{model}'),
ns AS (SELECT nd.*, nd.feature IS NOT NULL AS is_split FROM nd),
walk(row_key, tree_id, node_id) AS (
  SELECT k.row_key, t.tree_id, 0 FROM (SELECT DISTINCT row_key FROM fl) k, (SELECT DISTINCT tree_id FROM ns) t
  UNION ALL
  SELECT w.row_key, w.tree_id,
         CASE WHEN fl.value IS NULL OR isnan(fl.value) THEN ns.missing_node
              WHEN fl.value < ns.threshold AND NOT isnan(ns.threshold) THEN ns.yes_node ELSE ns.no_node END
  FROM walk w JOIN ns ON ns.tree_id = w.tree_id AND ns.node_id = w.node_id AND ns.is_split
  JOIN fl ON fl.row_key = w.row_key AND fl.feature = ns.feature),
leaves AS (SELECT w.row_key, sum(coalesce(CASE WHEN isnan(ns.leaf_value) THEN 0 ELSE ns.leaf_value END, 0)) AS s
           FROM walk w JOIN ns ON ns.tree_id = w.tree_id AND ns.node_id = w.node_id AND NOT ns.is_split
           GROUP BY 1),
tm AS (SELECT l.row_key, l.s + coalesce(r.base_margin, 0) AS margin, 1.0 / (1.0 + exp(-(l.s + coalesce(r.base_margin, 0)))) AS score
       FROM leaves l, (SELECT base_margin FROM model_registry WHERE model_key = '{model}') r)
"""

SCORE_CARD_TREES_SQL = f"""
WITH RECURSIVE {_CARD_LONG},
fl AS (SELECT card_txn_id AS row_key, feature, value FROM cl),
{TREE_WALK_TEMPLATE.format(model=TREE_MODEL)}
SELECT row_key AS card_txn_id, margin, score FROM tm
"""

OUTCOME_AMOUNT_COHORTS_SQL = f"""
WITH RECURSIVE {_CARD_LONG},
fl AS (SELECT card_txn_id AS row_key, feature, value FROM cl),
{TREE_WALK_TEMPLATE.format(model=TREE_MODEL)},
j AS (SELECT cd.class, CASE WHEN isnan(cd.amount) THEN NULL ELSE cd.amount END AS amount, tm.score,
             (SELECT threshold FROM model_registry WHERE model_key = '{TREE_MODEL}') AS thr
      FROM cd JOIN tm ON cd.card_txn_id = tm.row_key),
k AS (SELECT CASE WHEN class = 1 AND score >= thr THEN 'caught fraud' WHEN class = 1 THEN 'missed fraud'
                  ELSE 'legitimate' END AS cohort, amount FROM j)
SELECT cohort, count(*) AS n, quantile_cont(amount, 0.5) AS median_amount, avg(amount) AS mean_amount,
       CASE WHEN count(amount) > 0 THEN count(*) FILTER (WHERE amount <= 1) / count(amount) END AS share_le_1
FROM k GROUP BY 1
"""
