"""Scoring rows with saved models.

Logistic models become one JVM-side expression (intercept + Σ coefficient × value).
Boosted trees are packed from the node table into a ``TreeEnsemble`` (bounded by
the model size, checked before it is broadcast) and evaluated by an Arrow-batched
pandas UDF; no row-at-a-time Python runs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.numbers import sigmoid
from riskloom.functions.shipping import ship_by_value
from riskloom.operators.trees import MAX_NODES, TreeEnsemble

INTERCEPT = "(intercept)"


def feature_column(name: str) -> Column:
    """A model input: a column as double, or ``column=level`` as a 0/1 indicator of exact equality."""
    if "=" in name:
        col, level = name.split("=", 1)
        return F.when(F.col(col) == F.lit(level), F.lit(1.0)).otherwise(F.lit(0.0))
    return F.col(name).cast("double")


def model_row(registry: DataFrame, model_key: str):
    rows = registry.filter(F.col("model_key") == model_key).collect()
    if not rows:
        raise KeyError(model_key)
    return rows[0]


def load_ensemble(tree_nodes: DataFrame, registry: DataFrame, model_key: str) -> TreeEnsemble:
    """Collect one model's node table (size-checked) and pack it."""
    reg = model_row(registry, model_key)
    nodes = tree_nodes.filter(F.col("model_key") == model_key)
    n = nodes.count()
    if n > MAX_NODES:
        raise ValueError(f"{model_key} has {n} nodes; too large to ship to executors")
    rows = [r.asDict() for r in nodes.collect()]
    return TreeEnsemble(rows, list(reg["features"] or []), reg["base_margin"] or 0.0)


def _matrix(batch: pd.DataFrame) -> np.ndarray:
    return batch.astype("float64").to_numpy(dtype=float, na_value=np.nan)


def tree_margin(spark, ensemble: TreeEnsemble) -> Column:
    """Margin column of the ensemble over its features (names resolved by ``feature_column``)."""
    ship_by_value(__name__, "riskloom.operators.trees")
    bc = spark.sparkContext.broadcast(ensemble.state())

    @F.pandas_udf(T.DoubleType())
    def _margin(batch: pd.DataFrame) -> pd.Series:
        return pd.Series(TreeEnsemble.from_state(bc.value).margin(_matrix(batch)))

    return _margin(F.struct(*[feature_column(f).alias(f"x{i}") for i, f in enumerate(ensemble.all_features)]))


def tree_shap(spark, ensemble: TreeEnsemble) -> Column:
    """Array of exact Shapley values (one per model feature, in order) of the margin."""
    ship_by_value(__name__, "riskloom.operators.trees")
    bc = spark.sparkContext.broadcast(ensemble.state(attributions=True))

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def _shap(batch: pd.DataFrame) -> pd.Series:
        values = TreeEnsemble.from_state(bc.value).shap_values(_matrix(batch))
        return pd.Series(list(values))

    return _shap(F.struct(*[feature_column(f).alias(f"x{i}") for i, f in enumerate(ensemble.all_features)]))


def spread(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Hash-spread rows over the session's shuffle partitions, at least one per core, before CPU-heavy Python work.

    Small inputs would otherwise reach the UDF in a single coalesced partition.
    """
    spark = df.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return df.repartition(n, *key_cols)


def score_with_trees(df: DataFrame, ensemble: TreeEnsemble, key_cols: list[str]) -> DataFrame:
    """key columns, margin and score of every row."""
    margin = tree_margin(df.sparkSession, ensemble)
    out = spread(df, key_cols).select(*key_cols, margin.alias("margin"))
    return out.withColumn("score", sigmoid(F.col("margin")))


def linear_terms_of(linear_terms: DataFrame, model_key: str) -> tuple[float, list[tuple[str, float]]]:
    """Intercept and (term, coefficient) pairs of one logistic model (bounded by its width)."""
    rows = linear_terms.filter(F.col("model_key") == model_key).select("term", "coefficient").collect()
    if not rows:
        raise KeyError(model_key)
    intercept = sum(r["coefficient"] for r in rows if r["term"] == INTERCEPT)
    terms = [(r["term"], float(r["coefficient"])) for r in rows if r["term"] != INTERCEPT]
    return float(intercept), sorted(terms)


def linear_margin(intercept: float, terms: list[tuple[str, float]]) -> Column:
    """Intercept + Σ coefficient × value; null when any used value is null."""
    expr = F.lit(float(intercept))
    for term, coef in terms:
        expr = expr + F.lit(coef) * feature_column(term)
    return expr


def score_with_linear(df: DataFrame, intercept: float, terms: list[tuple[str, float]], key_cols: list[str]) -> DataFrame:
    out = df.select(*key_cols, linear_margin(intercept, terms).alias("margin"))
    return out.withColumn("score", sigmoid(F.col("margin")))


def tree_margin_of_array(spark, ensemble: TreeEnsemble, features: Column) -> Column:
    """Margin of the ensemble over an array column holding its features in order."""
    ship_by_value(__name__, "riskloom.operators.trees")
    bc = spark.sparkContext.broadcast(ensemble.state())

    @F.pandas_udf(T.DoubleType())
    def _margin(arrays: pd.Series) -> pd.Series:
        x = np.array([np.asarray(a, dtype=float) for a in arrays]).reshape(len(arrays), -1)
        return pd.Series(TreeEnsemble.from_state(bc.value).margin(x))

    return _margin(features)
