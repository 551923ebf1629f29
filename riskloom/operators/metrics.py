"""Threshold metrics, precision-recall and ROC areas of scored rows.

Every metric starts from one distributed aggregation of the scored rows to
``(group, score) -> positives, negatives``. That table has one row per distinct
score, so the curve, both areas, confusion counts at any threshold and the best
F1 cut-off are all computed from it instead of from the rows. The cumulative
counts along the curve use block-wise running totals (``functions.prefix``), so
no group is handled by a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.prefix import running_totals
from riskloom.functions.quantiles import value_block


def score_counts(scored: DataFrame, by: list[str], label: str = "class", score: str = "score") -> DataFrame:
    """(by..., score) -> pos, neg over rows with a non-null score."""
    return (
        scored.filter(F.col(score).isNotNull())
        .groupBy(*by, F.col(score).alias("score"))
        .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
    )


def _score_block(score: Column) -> Column:
    """Blocks in descending score order, finer toward 0 and 1, where the scores of rare events crowd."""
    upper = F.lit(1 << 20) - value_block(1 - score)
    return -F.when(F.isnan(score), F.lit(1 << 22)).when(score < 0.5, value_block(score)).otherwise(upper)


def curve(counts: DataFrame, by: list[str]) -> DataFrame:
    """Cumulative counts at every distinct score, from the highest down.

    Columns: by..., threshold, pos, neg, tp, fp, positives, rows.
    """
    cum = running_totals(counts, by, [F.col("score").desc()], _score_block(F.col("score")), ["pos", "neg"])
    totals = counts.groupBy(*by).agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"))
    return cum.join(totals, by, "inner").select(
        *by,
        F.col("score").alias("threshold"),
        "pos",
        "neg",
        F.col("cum_pos").alias("tp"),
        F.col("cum_neg").alias("fp"),
        "positives",
        (F.col("positives") + F.col("negatives")).alias("rows"),
    )


def pr_curve(curve_df: DataFrame, by: list[str]) -> DataFrame:
    """Precision, recall and the positive-rate baseline at each threshold."""
    return curve_df.select(
        *by,
        "threshold",
        "tp",
        "fp",
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), F.col("positives")).alias("recall"),
        (F.col("positives") / F.col("rows")).alias("baseline"),
    )


def average_precision(curve_df: DataFrame, by: list[str]) -> DataFrame:
    """Step area under the precision-recall curve; tied scores form one step. Null without positives."""
    step = F.col("pos") * F.col("tp") / (F.col("tp") + F.col("fp"))
    return curve_df.groupBy(*by).agg(
        F.try_divide(F.sum(step), F.first("positives").cast("double")).alias("auc_pr")
    )


def roc_auc(curve_df: DataFrame, by: list[str]) -> DataFrame:
    """Share of (positive, negative) pairs ranked correctly, ties counting half. Null if a class is absent."""
    negatives = F.col("rows") - F.col("positives")
    below = negatives - F.col("fp")
    pairs = F.col("pos") * (below + F.lit(0.5) * F.col("neg"))
    agg = curve_df.groupBy(*by).agg(
        F.sum(pairs).alias("_good"), F.first("positives").alias("_p"), F.first(negatives).alias("_n")
    )
    return agg.select(*by, F.try_divide(F.col("_good"), (F.col("_p") * F.col("_n")).cast("double")).alias("roc_auc"))


def confusion_counts(counts: DataFrame, thresholds: DataFrame, by: list[str]) -> DataFrame:
    """tp, fp, fn, tn at each (by..., threshold) row of ``thresholds``; positive when score >= threshold."""
    j = counts.join(F.broadcast(thresholds), by, "inner")
    hit = F.col("score") >= F.col("threshold")
    return j.groupBy(*by, "threshold").agg(
        F.coalesce(F.sum(F.when(hit, F.col("neg"))), F.lit(0)).cast("long").alias("fp"),
        F.coalesce(F.sum(F.when(hit, F.col("pos"))), F.lit(0)).cast("long").alias("tp"),
        F.coalesce(F.sum(F.when(~hit, F.col("neg"))), F.lit(0)).cast("long").alias("tn"),
        F.coalesce(F.sum(F.when(~hit, F.col("pos"))), F.lit(0)).cast("long").alias("fn"),
    )


def with_rates(df: DataFrame) -> DataFrame:
    """precision, recall and F1 from confusion counts; each 0 when its denominator is 0."""
    p = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn")), F.lit(0.0))
    f1 = F.coalesce(F.try_divide(F.lit(2.0) * F.col("tp"), F.lit(2) * F.col("tp") + F.col("fp") + F.col("fn")), F.lit(0.0))
    return df.withColumns({"precision": p, "recall": r, "f1": f1})


def classification_metrics(scored: DataFrame, thresholds: DataFrame, by: list[str], label: str = "class",
                           score: str = "score") -> DataFrame:
    """One row per (by..., threshold): auc_pr, f1, precision, recall, roc_auc and the four counts."""
    counts = score_counts(scored, by, label, score)
    cur = curve(counts, by)
    areas = average_precision(cur, by).join(roc_auc(cur, by), by, "inner")
    conf = with_rates(confusion_counts(counts, thresholds, by))
    return conf.join(areas, by, "inner").select(
        *by, "threshold", "auc_pr", "f1", "precision", "recall", "roc_auc", "tn", "fp", "fn", "tp"
    )


def least_cost_thresholds(curve_df: DataFrame, by: list[str], loss_ratios: list[int]) -> DataFrame:
    """For each group and loss ratio, the threshold of least total cost: by..., loss_ratio, threshold, missed, declined, cost.

    A missed positive costs ``loss_ratio``, a declined negative 1. The lowest threshold wins ties; a null one
    declines nothing and is chosen only where it costs less than every score.
    """
    counts = [(F.col("positives") - F.col("tp")).alias("missed"), F.col("fp").alias("declined")]
    # One pass finds the best score for all ratios, so the curve isn't repeated for each of them.
    best = [F.min(F.struct((n * counts[0] + counts[1]).alias("cost"), F.col("threshold"), *counts)) for n in loss_ratios]
    per = curve_df.groupBy(*by).agg(F.max("positives").alias("all"), F.array(*best).alias("best"))
    nothing = F.struct((F.col("loss_ratio") * F.col("all")).alias("cost"), F.lit(None).cast("double").alias("threshold"),
                       F.col("all").alias("missed"), F.lit(0).cast("long").alias("declined"))
    ratios = F.array(*[F.lit(n) for n in loss_ratios])
    rows = per.select(*by, "all", F.inline(F.arrays_zip(ratios.alias("loss_ratio"), F.col("best"))).alias("loss_ratio", "found"))
    chosen = F.when(nothing["cost"] < F.col("found.cost"), nothing).otherwise(F.col("found"))
    return rows.select(*by, "loss_ratio", chosen.alias("c")).select(*by, "loss_ratio", "c.threshold", "c.missed", "c.declined", "c.cost")


def best_f1_threshold(curve_df: DataFrame, by: list[str], groups: DataFrame | None = None) -> DataFrame:
    """Observed score with the greatest F1 (lowest threshold on ties); (0.5, 0.0) without positives."""
    f1 = F.coalesce(F.try_divide(F.lit(2.0) * F.col("tp"), F.col("tp") + F.col("fp") + F.col("positives")), F.lit(0.0))
    scored = curve_df.filter(F.col("positives") > 0).withColumn("f1", f1)
    best = scored.groupBy(*by).agg(
        F.min_by(F.struct("threshold", "f1"), F.struct((-F.col("f1")).alias("nf"), F.col("threshold").alias("t"))).alias("b")
    ).select(*by, "b.threshold", "b.f1")
    keys = groups if groups is not None else curve_df.select(*by).distinct()
    return keys.join(best, by, "left").select(
        *by, F.coalesce("threshold", F.lit(0.5)).alias("threshold"), F.coalesce("f1", F.lit(0.0)).alias("f1")
    )


def confusion_frame(conf: DataFrame, by: list[str]) -> DataFrame:
    """Labelled two-by-two cells (always four rows per group)."""
    return conf.select(
        *by,
        F.inline(
            F.array(
                F.struct(F.lit("legit").alias("actual"), F.lit("legit").alias("predicted"), F.col("tn").alias("count")),
                F.struct(F.lit("legit").alias("actual"), F.lit("fraud").alias("predicted"), F.col("fp").alias("count")),
                F.struct(F.lit("fraud").alias("actual"), F.lit("legit").alias("predicted"), F.col("fn").alias("count")),
                F.struct(F.lit("fraud").alias("actual"), F.lit("fraud").alias("predicted"), F.col("tp").alias("count")),
            )
        ),
    )


def mean_std_text(col: str, digits: int = 4) -> Column:
    """'mean ± std' over a group, each rounded half to even; null if any value is null."""
    fmt = f"%.{digits}f ± %.{digits}f"
    text = F.format_string(fmt, F.bround(F.avg(col), digits), F.bround(F.stddev_pop(col), digits))
    return F.when(F.count_if(F.col(col).isNull()) == 0, text)


def ranked_comparison(metrics: DataFrame) -> DataFrame:
    """Metric rows labelled '<model> @<threshold>' and ranked by auc_pr (best first).

    The metric table has one row per (model, threshold), so the ranking window
    runs over a table bounded by the number of models.
    """
    w = Window.orderBy(F.desc_nulls_last("auc_pr"), F.asc("model_key"), F.asc("threshold"))
    return metrics.select(
        F.concat(F.col("model_key"), F.lit(" @"), F.format_string("%.2f", F.col("threshold"))).alias("label"),
        "model_key",
        "threshold",
        "auc_pr",
        "f1",
        F.row_number().over(w).alias("rank"),
    )


def select_cases(scored: DataFrame, key: str, threshold: Column, label: str = "class", score: str = "score") -> DataFrame:
    """Highest-scoring true and false positive, lowest-scoring false and true negative (ties by smaller key)."""
    pred = F.col(score) >= threshold
    case = (
        F.when(pred & (F.col(label) == 1), "true_positive")
        .when(pred, "false_positive")
        .when(F.col(label) == 1, "false_negative")
        .otherwise("true_negative")
    )
    order = F.when(pred, -F.col(score)).otherwise(F.col(score))
    return (
        scored.withColumn("case", case)
        .groupBy("case")
        .agg(F.min_by(key, F.struct(order.alias("o"), F.col(key).alias("k"))).alias(key))
    )
