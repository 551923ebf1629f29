"""Evaluation jobs over the production score log.

The score log holds every score a deployed model produced; a purchase scored
again later is replaced by its latest non-null score. Scores are labelled with
the purchase's class and then summarised per model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import metrics as M
from riskloom.plans.purchases import PURCHASE_FEATURES_SQL, feature_table
from riskloom.session import work_path
from riskloom.sources.sinks import write_table
from riskloom.sources.tables import read_table

CHAMPION = "gbt_weighted_v3"
BY = ["model_key"]
#: Average loss of a missed fraud, in costs of declining a legitimate purchase.
LOSS_RATIOS = [1, 2, 5, 10, 20, 50]


def registry(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_registry")


def latest_score_rows(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Latest non-null score per (model_key, txn_id), labelled; unknown purchases dropped.

    ``labels`` has txn_id and class with copies allowed (repeated rows are equal).
    """
    latest = (
        scores.filter(F.col("score").isNotNull())
        .groupBy("model_key", "txn_id")
        .agg(
            F.max_by(F.struct("score_id", "scored_at", "score"), F.struct("scored_at", "score_id")).alias("s")
        )
        .select("model_key", "txn_id", "s.score_id", "s.scored_at", "s.score")
    )
    classes = labels.select("txn_id", "class").dropDuplicates(["txn_id"])
    return latest.join(classes, "txn_id", "inner").select(
        "model_key", "txn_id", "score_id", "scored_at", "score", "class"
    )


def latest_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Latest non-null score per model and purchase, with the purchase's class."""
    return latest_score_rows(read_table(spark, folder, "score_log"), read_table(spark, folder, "purchases"))


def _curve(spark: SparkSession, folder: str) -> DataFrame:
    return M.curve(M.score_counts(latest_scores(spark, folder), BY), BY)


def pr_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Precision and recall at each distinct score of each model."""
    return M.pr_curve(_curve(spark, folder), BY)


def average_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Average precision of each model's latest scores."""
    return M.average_precision(_curve(spark, folder), BY)


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """ROC area of each model's latest scores."""
    return M.roc_auc(_curve(spark, folder), BY)


def _thresholds(spark: SparkSession, folder: str, with_default: bool) -> DataFrame:
    reg = registry(spark, folder).select("model_key", "threshold")
    if not with_default:
        return reg
    default = reg.select("model_key", F.lit(0.5).alias("threshold"))
    return reg.unionByName(default).distinct()


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics per model at cut-off 0.5 and at its registry threshold."""
    return M.classification_metrics(latest_scores(spark, folder), _thresholds(spark, folder, True), BY)


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled confusion cells per model at its registry threshold."""
    counts = M.score_counts(latest_scores(spark, folder), BY)
    conf = M.confusion_counts(counts, _thresholds(spark, folder, False), BY)
    return M.confusion_frame(conf, BY)


def best_f1_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Best-F1 observed score per model."""
    return M.best_f1_threshold(_curve(spark, folder), BY)


def cost_based_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """The least costly threshold of each model, for several costs of a missed fraud against a declined purchase.

    ``registry_cost`` is what the model's operating threshold costs at the same ratio; null without one.
    """
    counts = M.score_counts(latest_scores(spark, folder), BY)
    best = M.least_cost_thresholds(M.curve(counts, BY), BY, LOSS_RATIOS)
    used = M.confusion_counts(counts, _thresholds(spark, folder, False), BY).select("model_key", "fn", "fp")
    return best.join(used, BY, "left").select(
        "model_key", "loss_ratio", "threshold", F.col("missed").alias("missed_frauds"), F.col("declined").alias("declined_legit"),
        "cost", (F.col("loss_ratio") * F.col("fn") + F.col("fp")).alias("registry_cost"))


def comparison_table(spark: SparkSession, folder: str) -> DataFrame:
    """Metric rows ranked by average precision."""
    return M.ranked_comparison(classification_metrics(spark, folder))


def cv_summary_format(spark: SparkSession, folder: str) -> DataFrame:
    """'mean ± std' per metric over five stand-in folds (txn_id mod 5) of each model's scores."""
    scored = latest_scores(spark, folder).withColumn("fold", F.pmod(F.col("txn_id"), F.lit(5)))
    by = ["model_key", "fold"]
    thresholds = scored.select(*by).distinct().withColumn("threshold", F.lit(0.5))
    per_fold = M.classification_metrics(scored, thresholds, by)
    names = ["auc_pr", "f1", "precision", "recall", "roc_auc"]
    return per_fold.groupBy("model_key").agg(*[M.mean_std_text(c).alias(c) for c in names])


def select_best_model(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset, the model with the highest average precision; its bundle is saved."""
    ap = average_precision(spark, folder)
    reg = registry(spark, folder)
    rows = ap.join(reg.select("model_key", "dataset"), "model_key", "inner")
    best = rows.filter(F.col("auc_pr").isNotNull()).groupBy("dataset").agg(
        F.min_by(F.struct("model_key", "auc_pr"), F.struct((-F.col("auc_pr")).alias("n"), F.col("model_key").alias("k"))).alias("b")
    ).select("dataset", "b.model_key", "b.auc_pr")
    best = write_table(best, work_path(spark, "selected_model"))
    chosen = best.select("model_key")
    bundle = work_path(spark, "selected_bundle")
    write_table(reg.join(chosen, "model_key", "left_semi"), f"{bundle}/registry")
    write_table(read_table(spark, folder, "tree_nodes").join(chosen, "model_key", "left_semi"), f"{bundle}/tree_nodes")
    write_table(read_table(spark, folder, "linear_terms").join(chosen, "model_key", "left_semi"), f"{bundle}/linear_terms")
    return best


def _champion_rows(spark: SparkSession, folder: str) -> DataFrame:
    thr = registry(spark, folder).filter(F.col("model_key") == CHAMPION).select("model_key", "threshold")
    rows = latest_scores(spark, folder).filter(F.col("model_key") == CHAMPION)
    return rows.join(F.broadcast(thr), "model_key", "inner")


def select_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Highest-scoring true and false positive, lowest-scoring false and true negative."""
    rows = _champion_rows(spark, folder)
    return M.select_cases(rows, "txn_id", F.col("threshold"))


def case_table(spark: SparkSession, folder: str) -> DataFrame:
    """Each selected case with label, score, prediction and raw purchase features."""
    cases = select_cases(spark, folder)
    rows = _champion_rows(spark, folder)
    feats = feature_table(spark, folder).select(
        "txn_id", "time_since_signup", "device_transaction_count", "device_velocity_24h", "purchase_value"
    )
    return (
        cases.join(rows, "txn_id", "inner")
        .join(feats, "txn_id", "left")
        .select(
            "case",
            "txn_id",
            F.col("class").alias("actual"),
            F.col("score").alias("fraud_score"),
            (F.col("score") >= F.col("threshold")).cast("int").alias("predicted"),
            "time_since_signup",
            "device_transaction_count",
            "device_velocity_24h",
            "purchase_value",
        )
    )


def daily_rule_model_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Per purchase day: champion flags versus the signup-or-velocity rule and the labels."""
    rows = _champion_rows(spark, folder).select("txn_id", "score", "threshold")
    feats = feature_table(spark, folder).select(
        "txn_id", "purchase_time", "time_since_signup", "device_velocity_24h", "class"
    )
    j = rows.join(feats, "txn_id", "inner")
    model_flag = F.col("score") >= F.col("threshold")
    rule_flag = F.coalesce((F.col("time_since_signup") <= 1) | (F.col("device_velocity_24h") >= 2), F.lit(False))
    return (
        j.withColumns({"day": F.to_date("purchase_time"), "_m": model_flag, "_r": rule_flag})
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("scored"),
            F.count_if("_m").alias("model_flagged"),
            F.count_if("_r").alias("rule_flagged"),
            F.count_if(F.col("_m") & F.col("_r")).alias("both_flagged"),
            F.count_if(F.col("class") == 1).alias("frauds"),
            (F.count_if(F.col("_m") == F.col("_r")) / F.count(F.lit(1))).alias("agreement"),
        )
    )


# ---- the same results stated in DuckDB SQL (checked by the tests) ------------------------------

LATEST_SCORES_SQL = """
SELECT l.model_key, l.txn_id, l.score_id, l.scored_at, l.score, c.class
FROM (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY model_key, txn_id ORDER BY scored_at DESC, score_id DESC) AS rn
        FROM score_log WHERE score IS NOT NULL) WHERE rn = 1) l
JOIN (SELECT txn_id, any_value(class) AS class FROM purchases GROUP BY txn_id) c ON l.txn_id = c.txn_id
"""

_CURVE_CTE = f"""
ls AS ({LATEST_SCORES_SQL}),
g AS (SELECT model_key, score, count(*) FILTER (WHERE class = 1) AS pos, count(*) FILTER (WHERE class <> 1) AS neg
      FROM ls GROUP BY 1, 2),
t AS (SELECT model_key, sum(pos) AS positives, sum(neg) AS negatives FROM g GROUP BY 1),
cv AS (SELECT g.model_key, g.score AS threshold, g.pos, g.neg,
              sum(g.pos) OVER (PARTITION BY g.model_key ORDER BY g.score DESC) AS tp,
              sum(g.neg) OVER (PARTITION BY g.model_key ORDER BY g.score DESC) AS fp,
              t.positives, t.negatives
       FROM g JOIN t USING (model_key))
"""

PR_CURVE_SQL = f"""
WITH {_CURVE_CTE}
SELECT model_key, threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, tp / (tp + fp) AS precision,
       CASE WHEN positives > 0 THEN tp / positives END AS recall, positives / (positives + negatives) AS baseline
FROM cv
"""

AVERAGE_PRECISION_SQL = f"""
WITH {_CURVE_CTE}
SELECT model_key, CASE WHEN max(positives) > 0 THEN sum(pos * tp / (tp + fp)) / max(positives) END AS auc_pr
FROM cv GROUP BY 1
"""

ROC_AUC_SQL = f"""
WITH {_CURVE_CTE}
SELECT model_key, CASE WHEN max(positives) > 0 AND max(negatives) > 0
                       THEN sum(pos * ((negatives - fp) + 0.5 * neg)) / (max(positives) * max(negatives)) END AS roc_auc
FROM cv GROUP BY 1
"""

_METRICS_CTE = f"""
{_CURVE_CTE},
ap AS (SELECT model_key, CASE WHEN max(positives) > 0 THEN sum(pos * tp / (tp + fp)) / max(positives) END AS auc_pr,
              CASE WHEN max(positives) > 0 AND max(negatives) > 0
                   THEN sum(pos * ((negatives - fp) + 0.5 * neg)) / (max(positives) * max(negatives)) END AS roc_auc
       FROM cv GROUP BY 1),
th AS (SELECT DISTINCT model_key, threshold FROM (
         SELECT model_key, threshold FROM model_registry UNION ALL SELECT model_key, 0.5 FROM model_registry)),
cc AS (SELECT th.model_key, th.threshold,
              CAST(count(*) FILTER (WHERE ls.score >= th.threshold AND ls.class = 1) AS BIGINT) AS tp,
              CAST(count(*) FILTER (WHERE ls.score >= th.threshold AND ls.class <> 1) AS BIGINT) AS fp,
              CAST(count(*) FILTER (WHERE ls.score < th.threshold AND ls.class = 1) AS BIGINT) AS fn,
              CAST(count(*) FILTER (WHERE ls.score < th.threshold AND ls.class <> 1) AS BIGINT) AS tn
       FROM th JOIN ls ON th.model_key = ls.model_key GROUP BY 1, 2),
cm AS (SELECT cc.model_key, cc.threshold, ap.auc_pr,
              CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1,
              CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
              CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
              ap.roc_auc, tn, fp, fn, tp
       FROM cc JOIN ap USING (model_key))
"""

CLASSIFICATION_METRICS_SQL = f"WITH {_METRICS_CTE} SELECT * FROM cm"

COMPARISON_TABLE_SQL = f"""
WITH {_METRICS_CTE}
SELECT model_key || ' @' || printf('%.2f', threshold) AS label, model_key, threshold, auc_pr, f1,
       CAST(row_number() OVER (ORDER BY auc_pr DESC NULLS LAST, model_key, threshold) AS INTEGER) AS rank
FROM cm
"""

CONFUSION_MATRIX_SQL = f"""
WITH ls AS ({LATEST_SCORES_SQL}),
j AS (SELECT ls.*, r.threshold FROM ls JOIN model_registry r USING (model_key)),
cells AS (SELECT DISTINCT j.model_key, a.actual, p.predicted
          FROM j, (VALUES ('legit'), ('fraud')) a(actual), (VALUES ('legit'), ('fraud')) p(predicted))
SELECT cells.model_key, cells.actual, cells.predicted,
       count(j.txn_id) FILTER (WHERE (CASE WHEN j.class = 1 THEN 'fraud' ELSE 'legit' END) = cells.actual
                         AND (CASE WHEN j.score >= j.threshold THEN 'fraud' ELSE 'legit' END) = cells.predicted) AS count
FROM cells JOIN j ON cells.model_key = j.model_key
GROUP BY 1, 2, 3
"""

BEST_F1_THRESHOLD_SQL = f"""
WITH {_CURVE_CTE},
f AS (SELECT model_key, threshold, positives,
             CASE WHEN tp + fp + positives > 0 THEN 2.0 * tp / (tp + fp + positives) ELSE 0.0 END AS f1 FROM cv)
SELECT model_key,
       CASE WHEN max(positives) > 0 THEN arg_min(threshold, (-f1, threshold)) ELSE 0.5 END AS threshold,
       CASE WHEN max(positives) > 0 THEN max(f1) ELSE 0.0 END AS f1
FROM f GROUP BY 1
"""

COST_BASED_THRESHOLD_SQL = f"""
WITH ls AS ({LATEST_SCORES_SQL}),
candidates AS (SELECT DISTINCT model_key, score AS threshold FROM ls UNION ALL SELECT DISTINCT model_key, NULL FROM ls
               UNION SELECT model_key, threshold FROM model_registry),
counts AS (SELECT c.model_key, c.threshold,
                  count(*) FILTER (WHERE class = 1 AND (c.threshold IS NULL OR score < c.threshold)) AS missed_frauds,
                  count(*) FILTER (WHERE class <> 1 AND score >= c.threshold) AS declined_legit
           FROM candidates c JOIN ls USING (model_key) GROUP BY 1, 2),
costs AS (SELECT *, loss_ratio * missed_frauds + declined_legit AS cost
          FROM counts CROSS JOIN (SELECT unnest([1, 2, 5, 10, 20, 50])::INT AS loss_ratio)),
observed AS (SELECT * FROM costs c WHERE threshold IS NULL OR EXISTS (
                 SELECT 1 FROM ls WHERE ls.model_key = c.model_key AND ls.score = c.threshold)),
best AS (SELECT * FROM observed QUALIFY row_number() OVER (
             PARTITION BY model_key, loss_ratio ORDER BY cost, threshold NULLS LAST) = 1)
SELECT b.model_key, b.loss_ratio, b.threshold, b.missed_frauds, b.declined_legit, b.cost, c.cost AS registry_cost
FROM best b LEFT JOIN model_registry r USING (model_key)
LEFT JOIN costs c ON c.model_key = r.model_key AND c.threshold = r.threshold AND c.loss_ratio = b.loss_ratio
"""

CV_SUMMARY_FORMAT_SQL = f"""
WITH ls AS (SELECT *, txn_id % 5 AS fold FROM ({LATEST_SCORES_SQL})),
g AS (SELECT model_key, fold, score, count(*) FILTER (WHERE class = 1) AS pos, count(*) FILTER (WHERE class <> 1) AS neg
      FROM ls GROUP BY 1, 2, 3),
t AS (SELECT model_key, fold, sum(pos) AS positives, sum(neg) AS negatives FROM g GROUP BY 1, 2),
cv AS (SELECT g.*, sum(g.pos) OVER (PARTITION BY g.model_key, g.fold ORDER BY g.score DESC) AS tp,
              sum(g.neg) OVER (PARTITION BY g.model_key, g.fold ORDER BY g.score DESC) AS fp, t.positives, t.negatives
       FROM g JOIN t USING (model_key, fold)),
ap AS (SELECT model_key, fold, CASE WHEN max(positives) > 0 THEN sum(pos * tp / (tp + fp)) / max(positives) END AS auc_pr,
              CASE WHEN max(positives) > 0 AND max(negatives) > 0
                   THEN sum(pos * ((negatives - fp) + 0.5 * neg)) / (max(positives) * max(negatives)) END AS roc_auc
       FROM cv GROUP BY 1, 2),
cc AS (SELECT model_key, fold, count(*) FILTER (WHERE score >= 0.5 AND class = 1) AS tp,
              count(*) FILTER (WHERE score >= 0.5 AND class <> 1) AS fp,
              count(*) FILTER (WHERE score < 0.5 AND class = 1) AS fn FROM ls GROUP BY 1, 2),
m AS (SELECT cc.model_key, cc.fold, ap.auc_pr, ap.roc_auc,
             CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1,
             CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall
      FROM cc JOIN ap USING (model_key, fold))
SELECT model_key,
  CASE WHEN count(*) FILTER (WHERE auc_pr IS NULL) = 0 THEN printf('%.4f ± %.4f', round_even(avg(auc_pr), 4), round_even(stddev_pop(auc_pr), 4)) END AS auc_pr,
  CASE WHEN count(*) FILTER (WHERE f1 IS NULL) = 0 THEN printf('%.4f ± %.4f', round_even(avg(f1), 4), round_even(stddev_pop(f1), 4)) END AS f1,
  CASE WHEN count(*) FILTER (WHERE precision IS NULL) = 0 THEN printf('%.4f ± %.4f', round_even(avg(precision), 4), round_even(stddev_pop(precision), 4)) END AS precision,
  CASE WHEN count(*) FILTER (WHERE recall IS NULL) = 0 THEN printf('%.4f ± %.4f', round_even(avg(recall), 4), round_even(stddev_pop(recall), 4)) END AS recall,
  CASE WHEN count(*) FILTER (WHERE roc_auc IS NULL) = 0 THEN printf('%.4f ± %.4f', round_even(avg(roc_auc), 4), round_even(stddev_pop(roc_auc), 4)) END AS roc_auc
FROM m GROUP BY 1
"""

SELECT_BEST_MODEL_SQL = f"""
WITH {_CURVE_CTE},
ap AS (SELECT model_key, CASE WHEN max(positives) > 0 THEN sum(pos * tp / (tp + fp)) / max(positives) END AS auc_pr
       FROM cv GROUP BY 1)
SELECT r.dataset, arg_min(ap.model_key, (-ap.auc_pr, ap.model_key)) AS model_key, max(ap.auc_pr) AS auc_pr
FROM ap JOIN model_registry r USING (model_key) GROUP BY 1
"""

SELECT_CASES_SQL = f"""
WITH ls AS ({LATEST_SCORES_SQL}),
j AS (SELECT ls.*, r.threshold, ls.score >= r.threshold AS pred FROM ls JOIN model_registry r USING (model_key)
      WHERE ls.model_key = '{CHAMPION}'),
c AS (SELECT *, CASE WHEN pred AND class = 1 THEN 'true_positive' WHEN pred THEN 'false_positive'
                     WHEN class = 1 THEN 'false_negative' ELSE 'true_negative' END AS "case" FROM j)
SELECT "case", arg_min(txn_id, (CASE WHEN pred THEN -score ELSE score END, txn_id)) AS txn_id FROM c GROUP BY 1
"""

CASE_TABLE_SQL = f"""
WITH f AS ({PURCHASE_FEATURES_SQL}), ls AS ({LATEST_SCORES_SQL}),
j AS (SELECT ls.*, r.threshold FROM ls JOIN model_registry r USING (model_key) WHERE ls.model_key = '{CHAMPION}'),
sc AS ({SELECT_CASES_SQL})
SELECT sc."case", sc.txn_id, j.class AS actual, j.score AS fraud_score,
       CAST(j.score >= j.threshold AS INTEGER) AS predicted,
       f.time_since_signup, f.device_transaction_count, f.device_velocity_24h, f.purchase_value
FROM sc JOIN j ON sc.txn_id = j.txn_id LEFT JOIN f ON sc.txn_id = f.txn_id
"""

DAILY_RULE_MODEL_AGREEMENT_SQL = f"""
WITH f AS ({PURCHASE_FEATURES_SQL}), ls AS ({LATEST_SCORES_SQL}),
j AS (SELECT ls.score, r.threshold, f.* FROM ls JOIN model_registry r USING (model_key) JOIN f ON ls.txn_id = f.txn_id
      WHERE ls.model_key = '{CHAMPION}'),
k AS (SELECT CAST(purchase_time AS DATE) AS day, score >= threshold AS m,
             coalesce(time_since_signup <= 1 OR device_velocity_24h >= 2, false) AS r, class FROM j)
SELECT day, count(*) AS scored, count(*) FILTER (WHERE m) AS model_flagged, count(*) FILTER (WHERE r) AS rule_flagged,
       count(*) FILTER (WHERE m AND r) AS both_flagged, count(*) FILTER (WHERE class = 1) AS frauds,
       count(*) FILTER (WHERE m = r) / count(*) AS agreement
FROM k GROUP BY 1
"""
