"""Decide every purchase: hard rules first, the champion model for the rest, with a ranked review queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.prefix import running_totals
from riskloom.functions.quantiles import value_block
from riskloom.operators import scoring
from riskloom.plans.explain import CHAMPION, SCORE_PURCHASES_TREES_SQL
from riskloom.plans.purchases import PURCHASE_FEATURES_SQL, feature_table
from riskloom.session import work_path
from riskloom.sources.sinks import write_table
from riskloom.sources.tables import read_table

FAST_SIGNUP_SECONDS = 60


def rule_action():
    """The action of the first hard rule that a purchase meets, or null."""
    gap = F.timestamp_diff("MICROSECOND", F.col("signup_time"), F.col("purchase_time"))
    return (F.when(gap <= FAST_SIGNUP_SECONDS * 1_000_000, "decline")
            .when((F.col("time_since_signup") <= 1) | (F.col("device_velocity_24h") >= 2), "step_up")
            .when(F.col("device_user_count") >= 5, "freeze_device"))


def score_ranks(scored: DataFrame, score: str, out_col: str) -> DataFrame:
    """Add one plus the number of rows with a greater score; only distinct scores are sorted."""
    counts = scored.groupBy(score).agg(F.count("*").alias("_n"))
    upto = running_totals(counts, [], [F.desc(score)], -value_block(F.col(score)), ["_n"])
    ranks = upto.select(score, (F.col("cum__n") - F.col("_n") + 1).alias(out_col))
    return scored.join(ranks, score).select(*scored.columns, out_col)


def triage_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """One action per purchase; those left to the model carry its score and their rank in the queue."""
    registry = read_table(spark, folder, "model_registry")
    model = scoring.load_ensemble(read_table(spark, folder, "tree_nodes"), registry, CHAMPION)
    threshold = scoring.model_row(registry, CHAMPION)["threshold"]
    rows = feature_table(spark, folder).withColumn("action", rule_action())
    scored = scoring.score_with_trees(rows.where("action is null"), model, ["txn_id"])
    action = F.when(F.col("score") >= F.lit(threshold), "review").otherwise("approve")
    scored = write_table(scored.select("txn_id", action.alias("action"), F.bround("score", 6).alias("score")),
                         work_path(spark, "triage_scores"))
    ruled = rows.where("action is not null").select(
        "txn_id", "action", F.lit(None).cast("double").alias("score"), F.lit(None).cast("long").alias("model_rank"))
    return score_ranks(scored, "score", "model_rank").unionByName(ruled)


# ---- the same result stated in DuckDB SQL (checked by the tests) --------------------------------

TRIAGE_PURCHASES_SQL = f"""
WITH f AS ({PURCHASE_FEATURES_SQL}), s AS ({SCORE_PURCHASES_TREES_SQL}),
a AS (SELECT f.txn_id, s.score,
             CASE WHEN epoch_us(purchase_time) - epoch_us(signup_time) <= 60000000 THEN 'decline'
                  WHEN time_since_signup <= 1 OR device_velocity_24h >= 2 THEN 'step_up'
                  WHEN device_user_count >= 5 THEN 'freeze_device'
                  WHEN s.flagged THEN 'review' ELSE 'approve' END AS action
      FROM f JOIN s USING (txn_id)),
r AS (SELECT txn_id, action, CASE WHEN action IN ('review', 'approve') THEN round_even(score, 6) END AS score FROM a)
SELECT txn_id, action, score,
       CASE WHEN score IS NOT NULL THEN rank() OVER (ORDER BY score DESC NULLS LAST) END AS model_rank
FROM r
"""
