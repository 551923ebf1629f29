"""Explain the selected model of a dataset: attributions, importance, cases and effects.

The model with the best average precision on the score log is explained; a
dataset without logged scores has its latest trained model explained. Every row is attributed
once, in one map-only pass that is written to the shared folder; all tables are derived from it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.numbers import sigmoid
from riskloom.operators import attribution as A
from riskloom.operators import metrics as M
from riskloom.operators import sampling as S
from riskloom.operators import scoring
from riskloom.plans.card import cleaned_card
from riskloom.plans.evaluation import select_best_model
from riskloom.plans.purchases import feature_table
from riskloom.session import work_path
from riskloom.sources.sinks import write_table
from riskloom.sources.tables import read_table

#: Hours between signup and purchase at which a reader expects the effect to change.
ACCOUNT_AGE_EDGES = {"time_since_signup": [-1, 1, 6, 24, 168, 720, 1440, 3000]}
#: Scores and attributions compare to this many decimals.
DIGITS = 9


@dataclass
class Explained:
    """A model and the rows it was applied to: key, label, score, base value and parts."""

    model_key: str
    features: list[str]
    threshold: float
    key: str
    rows: DataFrame


def selected_model(spark: SparkSession, folder: str, dataset: str) -> str:
    """Key of the dataset's best model on the score log, or of its latest trained one if none was logged."""
    best = select_best_model(spark, folder).where(F.col("dataset") == dataset).first()
    if best:
        return best["model_key"]
    known = read_table(spark, folder, "model_registry").where(F.col("dataset") == dataset)
    return known.orderBy(F.desc_nulls_last("trained_at"), "model_key").first()["model_key"]


def attribute(spark: SparkSession, folder: str, model_key: str, rows: DataFrame, key: str) -> Explained:
    """Score and attribute ``rows`` with a saved model, trees or logistic."""
    registry = read_table(spark, folder, "model_registry")
    known = scoring.model_row(registry, model_key)
    keep = [F.col(key), F.col("class").cast("int").alias("label")]
    if known["family"] == "boosted_trees":
        model = scoring.load_ensemble(read_table(spark, folder, "tree_nodes"), registry, model_key)
        names, rows = model.features, scoring.spread(rows, [key])
        parts = A.tree_parts(rows, [*keep, scoring.tree_margin(spark, model).alias("margin")], model)
    else:
        intercept, terms = scoring.linear_terms_of(read_table(spark, folder, "linear_terms"), model_key)
        names = [t for t, _ in terms]
        parts = A.linear_parts(rows, [*keep, scoring.linear_margin(intercept, terms).alias("margin")], intercept, terms)
    parts = parts.withColumn("score", sigmoid(F.col("margin"))).drop("margin")
    return Explained(model_key, names, float(known["threshold"]), key, write_table(parts, work_path(spark, "attributed_rows")))


def built_in_importance(spark: SparkSession, folder: str, model_key: str) -> DataFrame:
    """Share of split gain per feature of a tree model, or of |coefficient| per term of a logistic one."""
    registry = read_table(spark, folder, "model_registry").where(F.col("model_key") == model_key)
    if registry.first()["family"] == "boosted_trees":
        return A.gain_importance(read_table(spark, folder, "tree_nodes").where(F.col("model_key") == model_key), registry)
    _, terms = scoring.linear_terms_of(read_table(spark, folder, "linear_terms"), model_key)
    total = sum(abs(c) for _, c in terms) or 1.0
    return spark.createDataFrame([(model_key, t, abs(c) / total) for t, c in terms], "model_key string, feature string, gain double")


def case_table(explained: Explained, n: int = 6) -> DataFrame:
    """Representative cases with label, score, prediction and the ``n`` features that drove each."""
    key, threshold = explained.key, F.lit(explained.threshold)
    rows = explained.rows.where("score is not null").withColumn("rounded", F.round("score", DIGITS))
    cases = M.select_cases(rows, key, threshold, "label", "rounded")
    # Four cases at most.
    rows = write_table(rows.join(F.broadcast(cases), key), work_path(rows.sparkSession, "cases"))
    about = rows.select("case", key, F.col("label").alias("actual"), F.col("score").alias("fraud_score"),
                        (F.col("rounded") >= threshold).cast("int").alias("predicted"))
    return about.join(A.top_contributors(rows, key, n, DIGITS), key).select(
        "case", key, "actual", "fraud_score", "predicted", "position", "feature", "value", "shap", "direction")


def effects(explained: Explained, importance: DataFrame) -> DataFrame:
    """Mean attribution and fraud rate along the three main features and, in preset steps, along account age."""
    spark = explained.rows.sparkSession
    preset = {f: e for f, e in ACCOUNT_AGE_EDGES.items() if f in explained.features}
    top = [f for f in A.top_features(importance, 3) if f not in preset]
    attr = A.by_feature(explained.rows).where(F.col("feature").isin([*top, *preset]))
    bins = A.effect_bins(attr, top)
    bins = bins.unionByName(A.preset_bins(spark, preset)) if preset else bins
    return A.effect_shape(attr, write_table(bins, work_path(spark, "effect_bins")), 10.0**-DIGITS)


def explanation_tables(spark: SparkSession, folder: str, explained: Explained, out: str) -> dict[str, DataFrame]:
    """Write every table of the explanation under ``out``."""
    importance = write_table(A.attribution_importance(A.by_feature(explained.rows)), f"{out}/attribution_importance")
    built_in = write_table(built_in_importance(spark, folder, explained.model_key), f"{out}/built_in_importance")
    tables = {
        "importance_comparison": A.importance_comparison(built_in, importance, 15),
        "importance_rank_correlation": A.rank_correlation(built_in, importance),
        "cases": case_table(explained),
        "effect_shape": effects(explained, importance),
    }
    return {"attributed_rows": explained.rows, "attribution_importance": importance, "built_in_importance": built_in,
            **{name: write_table(df, f"{out}/{name}") for name, df in tables.items()}}


def _selected_purchases(spark: SparkSession, folder: str) -> Explained:
    return attribute(spark, folder, selected_model(spark, folder, "purchases"), feature_table(spark, folder), "txn_id")


def explain_selected_model(spark: SparkSession, folder: str) -> DataFrame:
    """Representative purchases under the selected model, and what drove each; all tables are written."""
    tables = explanation_tables(spark, folder, _selected_purchases(spark, folder), work_path(spark, "explanations"))
    return tables["cases"]


def selected_model_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Where the main features of the selected purchase model turn toward fraud."""
    explained = _selected_purchases(spark, folder)
    return effects(explained, A.attribution_importance(A.by_feature(explained.rows)))


def explain_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Explain the selected model of each dataset on its test split; one row per written table."""
    written = []
    for dataset, rows, key in (("purchases", feature_table(spark, folder), "txn_id"),
                               ("card_txn", cleaned_card(spark, folder), "card_txn_id")):
        test = S.stratified_split(rows, key, "class", 0.2, S.SEED).where("split = 'test'")
        explained = attribute(spark, folder, selected_model(spark, folder, dataset), test, key)
        out = work_path(spark, "explanations", dataset)
        for name, table in explanation_tables(spark, folder, explained, out).items():
            written.append((dataset, explained.model_key, name, table.count(), table.inputFiles()[0].rsplit("/", 1)[0]))
    return spark.createDataFrame(written, "dataset string, model_key string, table_name string, rows bigint, path string")
