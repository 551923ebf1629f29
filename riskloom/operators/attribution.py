"""Feature attributions and what is summarised from them.

Attributions are first held by row: the row's columns, its ``base_value`` and ``parts``, an
array with one (feature, value, shap) per model feature. Reports on single rows (top
contributors, waterfall) sort that array in place, so no row is shuffled. ``by_feature``
gives the long layout, one row per (row key, feature), which global summaries aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.prefix import exact_rank
from riskloom.functions.quantiles import exact_quantiles
from riskloom.operators.scoring import INTERCEPT, feature_column, tree_shap
from riskloom.operators.trees import TreeEnsemble

QUANTILE_EDGES = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
OTHER = "other features"


def _present(col: Column) -> Column:
    return col.isNotNull() & ~F.isnan(col)


def linear_parts(df: DataFrame, keep: list[Column], intercept: float, terms: list[tuple[str, float]]) -> DataFrame:
    """coefficient × (value − mean) per term; 0 for a missing value; base = intercept + Σ coefficient × mean."""
    means_row = df.agg(*[F.avg(F.when(_present(feature_column(t)), feature_column(t))).alias(f"m{i}")
                         for i, (t, _) in enumerate(terms)]).first()
    means = [float(means_row[f"m{i}"]) if means_row[f"m{i}"] is not None else 0.0 for i in range(len(terms))]
    base = float(intercept) + sum(c * m for (_, c), m in zip(terms, means))
    structs = []
    for (term, coef), mean in zip(terms, means):
        v = feature_column(term)
        shap = F.when(_present(v), F.lit(coef) * (v - F.lit(mean))).otherwise(F.lit(0.0))
        structs.append(F.struct(F.lit(term).alias("feature"), v.alias("value"), shap.alias("shap")))
    return df.select(*keep, F.lit(base).alias("base_value"), F.array(*structs).alias("parts"))


def tree_parts(df: DataFrame, keep: list[Column], model: TreeEnsemble) -> DataFrame:
    """Exact Shapley values of the trees' margin for each feature; base = the margin expected of no row in particular."""
    names = F.array(*[F.lit(f) for f in model.features])
    values = F.array(*[feature_column(f) for f in model.features])
    # The values are computed in a projection of their own, once per row.
    wide = df.select(*keep, values.alias("_v"), tree_shap(df.sparkSession, model).alias("_s"))
    parts = F.arrays_zip(names.alias("feature"), F.col("_v").alias("value"), F.col("_s").alias("shap"))
    return wide.select("*", F.lit(float(model.expected)).alias("base_value"), parts.alias("parts")).drop("_v", "_s")


def by_feature(rows: DataFrame) -> DataFrame:
    """One row per feature of each attributed row.

    Every row has features. An inner expansion would first look for rows without any, and so compute all attributions twice.
    """
    return rows.select(*[c for c in rows.columns if c != "parts"], F.inline_outer("parts"))


def linear_attributions(
    df: DataFrame, key: str, intercept: float, terms: list[tuple[str, float]], label: str = "class"
) -> DataFrame:
    """The attributions of a logistic model in long layout."""
    rows = linear_parts(df, [F.col(key), F.col(label).cast("int").alias("label")], intercept, terms)
    return by_feature(rows).select(key, "feature", "value", "shap", "base_value", "label")


def attribution_importance(attr: DataFrame) -> DataFrame:
    """Mean |shap| and mean shap per feature, with the rank by mean |shap| (ties share the smallest)."""
    imp = attr.groupBy("feature").agg(
        F.avg(F.abs("shap")).alias("mean_abs_shap"), F.avg("shap").alias("mean_signed_shap")
    )
    return imp.withColumn("shap_rank", F.rank().over(Window.orderBy(F.desc("mean_abs_shap"))).cast("int"))


def top_features(importance: DataFrame, n: int = 3) -> list[str]:
    """Names of the ``n`` best-ranked features (ties by name); a bounded list for the driver."""
    rows = importance.orderBy("shap_rank", "feature").limit(n).collect()
    return [r["feature"] for r in rows]


def _largest_first(digits: int | None) -> Column:
    """The parts of a row, largest |shap| first, ties by name; sizes compare to ``digits`` decimals if given."""
    size = F.abs if digits is None else lambda x: F.round(F.abs(x), digits)
    return F.array_sort(F.transform("parts", lambda p: F.struct(
        (-size(p["shap"])).alias("order"), p["feature"].alias("feature"), p["value"].alias("value"), p["shap"].alias("shap"))))


def top_contributors(rows: DataFrame, key: str, n: int = 6, digits: int | None = None) -> DataFrame:
    """Per attributed row, its ``n`` largest |shap| features (ties by name) with their direction."""
    top = rows.select(key, F.posexplode(F.slice(_largest_first(digits), 1, n)).alias("place", "part"))
    return top.select(
        key,
        (F.col("place") + 1).cast("int").alias("position"),
        "part.feature",
        "part.value",
        "part.shap",
        F.when(F.col("part.shap") > 0, "toward fraud").otherwise("toward legit").alias("direction"),
    )


def waterfall(rows: DataFrame, key: str, steps: int = 9) -> DataFrame:
    """Running log-odds from the base value, largest |shap| first, the rest pooled as one last step."""
    def total(parts: Column) -> Column:
        return F.aggregate(parts, F.lit(0.0), lambda a, x: a + x["shap"])

    def step(feature: Column, shap: Column) -> Column:
        return F.struct(feature.alias("feature"), shap.alias("shap"))

    ordered = rows.select(key, "base_value", _largest_first(None).alias("parts"))
    head = F.transform(F.slice("parts", 1, steps), lambda p: step(p["feature"], p["shap"]))
    rest = F.array(step(F.lit(OTHER), total(F.slice("parts", steps + 1, F.greatest(F.size("parts"), F.lit(1))))))
    taken = F.when(F.size("parts") > steps, F.concat(head, rest)).otherwise(head)
    taken = ordered.select(key, "base_value", taken.alias("taken"))
    runs = F.transform("taken", lambda p, i: F.struct(
        (i + 1).cast("int").alias("step"), p["feature"].alias("feature"), p["shap"].alias("shap"),
        (F.col("base_value") + total(F.slice("taken", F.lit(1), i + 1))).alias("running")))
    return taken.select(key, F.inline(runs))


def preset_bins(spark: SparkSession, edges: dict[str, list[float]]) -> DataFrame:
    """Given edges in the layout of ``effect_bins``."""
    rows = [(f, "preset", i, float(e)) for f, given in edges.items() for i, e in enumerate(given)]
    return spark.createDataFrame(rows, "feature string, mode string, edge_index int, edge double")


def effect_bins(attr: DataFrame, feature_names: list[str], max_exact: int = 20) -> DataFrame:
    """Edges per feature: none ('exact') if at most ``max_exact`` distinct values, else distinct quantiles."""
    sub = attr.filter(F.col("feature").isin(feature_names) & F.col("value").isNotNull())
    nd = sub.select("feature", "value").distinct().groupBy("feature").agg(F.count(F.lit(1)).alias("_nd"))
    q = exact_quantiles(sub, ["feature"], "value", QUANTILE_EDGES).groupBy("feature").agg(
        F.collect_set("value").alias("_q")
    )
    stats = nd.join(q, "feature", "inner")
    edges = F.array_sort(F.col("_q"))
    exact = stats.filter(F.col("_nd") <= max_exact).select(
        "feature", F.lit("exact").alias("mode"), F.lit(0).alias("edge_index"), F.lit(None).cast("double").alias("edge")
    )
    quant = stats.filter(F.col("_nd") > max_exact).select(
        "feature", F.lit("quantile").alias("mode"), F.posexplode(edges).alias("edge_index", "edge")
    )
    return exact.unionByName(quant).withColumn("edge_index", F.col("edge_index").cast("int"))


def effect_shape(attr: DataFrame, bins: DataFrame, tolerance: float = 0.0) -> DataFrame:
    """n, mean shap, direction and label rate per exact value or right-closed bin ``(lo, hi]``.

    A value within ``tolerance`` of an edge counts as on it.
    """
    modes = bins.select("feature", "mode").distinct()
    rows = attr.filter(F.col("value").isNotNull()).join(F.broadcast(modes), "feature", "inner")
    exact = (
        rows.filter(F.col("mode") == "exact")
        .groupBy("feature", F.col("value").alias("bucket_lo"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg("shap").alias("mean_shap"), F.avg("label").alias("fraud_rate"))
        .withColumn("bucket_hi", F.col("bucket_lo"))
    )
    w = Window.partitionBy("feature").orderBy("edge_index")
    intervals = (
        bins.filter(F.col("mode") != "exact")
        .withColumn("bucket_lo", F.lag("edge").over(w))
        .select("feature", "bucket_lo", F.col("edge").alias("bucket_hi"))
        .filter(F.col("bucket_lo").isNotNull())
    )
    quant_rows = rows.filter(F.col("mode") != "exact").withColumnRenamed("feature", "_f")
    cond = (
        (F.col("_f") == F.col("feature"))
        & (F.col("value") > F.col("bucket_lo") + tolerance)
        & (F.col("value") <= F.col("bucket_hi") + tolerance)
    )
    binned = (
        quant_rows.join(F.broadcast(intervals), cond, "inner")
        .groupBy("feature", "bucket_lo", "bucket_hi")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("shap").alias("mean_shap"), F.avg("label").alias("fraud_rate"))
    )
    both = exact.select("feature", "bucket_lo", "bucket_hi", "n", "mean_shap", "fraud_rate").unionByName(
        binned.select("feature", "bucket_lo", "bucket_hi", "n", "mean_shap", "fraud_rate")
    )
    return both.select(
        "feature", "bucket_lo", "bucket_hi", "n", "mean_shap",
        F.when(F.col("mean_shap") > 0, "toward fraud").otherwise("toward legit").alias("direction"),
        "fraud_rate",
    )


def dependence_points(attr: DataFrame, key: str, feature_names: list[str], n: int = 5000, seed: int = 42) -> DataFrame:
    """At most ``n`` rows per feature, chosen by a seeded hash of the row key (repeatable)."""
    sub = attr.filter(F.col("feature").isin(feature_names)).withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
    ranked = exact_rank(sub, ["feature"], "_h", key, out_col="_r")
    return ranked.filter(F.col("_r") <= n).select("feature", key, "value", "shap")


def gain_importance(tree_nodes: DataFrame, registry: DataFrame) -> DataFrame:
    """Per boosted-tree model and listed feature: normalised mean split gain and split share."""
    models = registry.filter(F.col("family") == "boosted_trees").select(
        "model_key", F.explode(F.array_distinct("features")).alias("feature")
    )
    splits = tree_nodes.filter(F.col("feature").isNotNull()).groupBy("model_key", "feature").agg(
        F.avg("gain").alias("_mean_gain"), F.count(F.lit(1)).alias("_splits")
    )
    j = models.join(splits, ["model_key", "feature"], "left").fillna(0.0, ["_mean_gain"]).fillna(0, ["_splits"])
    per_model = Window.partitionBy("model_key")
    return j.select(
        "model_key",
        "feature",
        F.coalesce(F.try_divide(F.col("_mean_gain"), F.sum("_mean_gain").over(per_model)), F.lit(0.0)).alias("gain"),
        F.coalesce(F.try_divide(F.col("_splits").cast("double"), F.sum("_splits").over(per_model)), F.lit(0.0)).alias("weight"),
    )


def _min_rank(col: str) -> Column:
    return F.rank().over(Window.orderBy(F.desc(col))).cast("int")


def importance_comparison(gain: DataFrame, shap_imp: DataFrame, top_n: int = 15) -> DataFrame:
    """Outer-aligned gain and mean |shap| (missing → 0), their ranks and the rank gap, top by shap rank."""
    j = gain.select("feature", "gain").join(shap_imp.select("feature", "mean_abs_shap"), "feature", "full")
    j = j.fillna(0.0, ["gain", "mean_abs_shap"])
    ranked = j.select(
        "feature", "gain", "mean_abs_shap", _min_rank("gain").alias("gain_rank"), _min_rank("mean_abs_shap").alias("shap_rank")
    ).withColumn("rank_gap", F.col("gain_rank") - F.col("shap_rank"))
    w = Window.orderBy("shap_rank", "feature")
    return ranked.withColumn("_k", F.row_number().over(w)).filter(F.col("_k") <= top_n).drop("_k")


def _average_rank(col: str) -> Column:
    lo = F.rank().over(Window.orderBy(F.col(col)))
    ties = F.count(F.lit(1)).over(Window.partitionBy(F.col(col)))
    return lo + (ties - 1) / 2.0


def rank_correlation(gain: DataFrame, shap_imp: DataFrame) -> DataFrame:
    """Spearman correlation over shared features; null under 3 features or a constant side."""
    j = gain.select("feature", "gain").join(shap_imp.select("feature", "mean_abs_shap"), "feature", "inner")
    ranked = j.select(_average_rank("gain").alias("rg"), _average_rank("mean_abs_shap").alias("rs"))
    rho = F.try_divide(F.covar_pop("rg", "rs"), F.stddev_pop("rg") * F.stddev_pop("rs"))
    out = ranked.agg(F.count(F.lit(1)).alias("n_features"), rho.alias("rho"))
    return out.select("n_features", F.when(F.col("n_features") >= 3, F.col("rho")).alias("rho"))


def top_coefficients(linear_terms: DataFrame, registry: DataFrame, n: int = 12) -> DataFrame:
    """Per logistic model, the ``n`` largest |coefficient| terms (ties by term) with their sign."""
    models = registry.filter(F.col("family") == "logistic").select("model_key")
    terms = linear_terms.filter(F.col("term") != INTERCEPT).join(models, "model_key", "left_semi")
    w = Window.partitionBy("model_key").orderBy(F.desc(F.abs("coefficient")), F.asc("term"))
    ranked = terms.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)
    sign = F.when(F.col("coefficient") > 0, "positive").when(F.col("coefficient") < 0, "negative").otherwise("zero")
    return ranked.select("model_key", "rank", "term", "coefficient", sign.alias("sign"))
