"""Profiling aggregations: label shares, level rates, summaries, histograms, boxes, audits.

Each profile is one wide aggregation over the rows (partial aggregation before
any shuffle), reshaped to a long table afterwards. Only per-column statistics,
never rows, come back to the driver (histogram bounds, box fences).
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.quantiles import approx_quantiles, long_values, quantile_columns


def _long(df: DataFrame, columns: list[str], value_type: str = "double", name: str = "column_name") -> DataFrame:
    return df.select(
        "*",
        F.inline(F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast(value_type).alias("value")) for c in columns])),
    )


def class_distribution(df: DataFrame, label: str = "class", dataset: str | None = None) -> DataFrame:
    """Count and share (3 decimals, half to even) of each label value."""
    counts = df.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    out = counts.select("label", "count", F.bround(F.lit(100.0) * F.col("count") / total, 3).alias("pct"))
    if dataset is not None:
        out = out.select(F.lit(dataset).alias("dataset"), "*")
    return out


def level_rates(df: DataFrame, columns: list[str], target: str = "class") -> DataFrame:
    """Rows, frauds and fraud rate per (column, level); null is a level of its own."""
    pairs = df.select(
        F.col(target).alias("_y"),
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level")) for c in columns])),
    )
    return pairs.groupBy("column_name", "level").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_y") == 1).alias("frauds"),
        (F.count_if(F.col("_y") == 1) / F.count(F.lit(1))).alias("fraud_rate"),
    )


def numeric_summary(df: DataFrame, columns: list[str]) -> DataFrame:
    """n, mean, sample std, min, quartiles (linear interpolation) and max per column."""
    aggs = []
    for i, c in enumerate(columns):
        col = F.col(c).cast("double")
        aggs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.count(col).alias("n"),
                F.avg(col).alias("mean"),
                F.stddev_samp(col).alias("std"),
                F.min(col).alias("min"),
                F.max(col).alias("max"),
            ).alias(f"s{i}")
        )
    long = df.agg(*aggs).select(F.inline(F.array(*[F.col(f"s{i}") for i in range(len(columns))])))
    quart = quantile_columns(long_values(df, [], columns), ["column_name"], "_value", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    return long.join(quart, "column_name", "left").select(
        "column_name", "n", "mean", "std", "min", "q1", "median", "q3", "max"
    )


def approx_quantile_table(df: DataFrame, columns: list[str], probs: list[float], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of every column in one pass (rank error about n / accuracy)."""
    wide = df.agg(*[approx_quantiles(F.col(c).cast("double"), probs, accuracy).alias(f"q{i}") for i, c in enumerate(columns)])
    structs = []
    for i, c in enumerate(columns):
        for j, p in enumerate(probs):
            structs.append(F.struct(F.lit(c).alias("column_name"), F.lit(float(p)).alias("p"), F.col(f"q{i}")[j].alias("value")))
    return wide.select(F.inline(F.array(*structs)))


def histogram(df: DataFrame, col: str, bins: int = 50, name: str | None = None) -> DataFrame:
    """Equal-width bins over [min, max]; bin b covers [lo, hi) and the last also holds max. Empty bins absent."""
    x = F.col(col).cast("double")
    lo_v, hi_v = df.agg(F.min(x), F.max(x)).first()
    if lo_v is None:
        return df.sparkSession.createDataFrame([], "column_name string, bin int, lo double, hi double, n bigint")
    binned = df.filter(x.isNotNull()).withColumns({"_lo": F.lit(float(lo_v)), "_hi": F.lit(float(hi_v))})
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    raw = F.floor((x - F.col("_lo")) / (F.col("_hi") - F.col("_lo")) * F.lit(float(bins))) + 1
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(F.least(raw, F.lit(bins))).cast("int")
    counts = binned.withColumn("bin", b).groupBy("bin", "_lo", "_hi").agg(F.count(F.lit(1)).alias("n"))
    lo = F.col("_lo") + (F.col("bin") - 1) * width
    hi = F.when(F.col("bin") == bins, F.col("_hi")).otherwise(F.col("_lo") + F.col("bin") * width)
    out = counts.select(
        "bin",
        lo.alias("lo"),
        F.when(F.col("_hi") == F.col("_lo"), F.col("_lo")).otherwise(hi).alias("hi"),
        "n",
    )
    return out.select(F.lit(name or col).alias("column_name"), "*")


def box_stats(df: DataFrame, col: str, by: str = "class", name: str | None = None) -> DataFrame:
    """Quartiles, 1.5 × IQR whiskers and outlier count per group."""
    x = F.col(col).cast("double")
    n = df.groupBy(by).agg(F.count(F.lit(1)).alias("n"))
    q = quantile_columns(df, [by], col, {"q1": 0.25, "median": 0.5, "q3": 0.75}).join(n, by, "inner")
    q = q.withColumn("_iqr", F.col("q3") - F.col("q1")).withColumns(
        {"_lf": F.col("q1") - 1.5 * F.col("_iqr"), "_uf": F.col("q3") + 1.5 * F.col("_iqr")}
    )
    j = df.select(by, x.alias("_x")).join(F.broadcast(q.select(by, "_lf", "_uf")), by, "inner")
    fences = j.groupBy(by).agg(
        F.min(F.when(F.col("_x") >= F.col("_lf"), F.col("_x"))).alias("lower_whisker"),
        F.max(F.when(F.col("_x") <= F.col("_uf"), F.col("_x"))).alias("upper_whisker"),
        F.count_if((F.col("_x") < F.col("_lf")) | (F.col("_x") > F.col("_uf"))).alias("outliers"),
    )
    out = q.join(fences, by, "inner").select(
        F.lit(name or col).alias("column_name"), F.col(by).cast("int").alias(by), "n", "q1", "median", "q3",
        "lower_whisker", "upper_whisker", "outliers",
    )
    return out


def feature_profile(df: DataFrame, features: list[str], label: str = "class") -> DataFrame:
    """Mean and median of each feature per label value."""
    long = long_values(df, [label], features, "feature")
    means = long.groupBy("feature", label).agg(F.avg("_value").alias("mean"))
    medians = quantile_columns(long, ["feature", label], "_value", {"median": 0.5})
    return means.join(medians, ["feature", label], "left").select("feature", label, "mean", "median")


def target_correlation(df: DataFrame, features: list[str], label: str = "class", extremes: int = 4) -> DataFrame:
    """Pearson r of each feature with the label (null for zero variance) and the strongest on each side."""
    y = F.col(label).cast("double")
    aggs = []
    for i, c in enumerate(features):
        x = F.col(c).cast("double")
        r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
        aggs.append(F.struct(F.lit(c).alias("feature"), r.alias("r")).alias(f"c{i}"))
    long = df.agg(*aggs).select(F.inline(F.array(*[F.col(f"c{i}") for i in range(len(features))])))
    desc = Window.orderBy(F.desc_nulls_last("r"), F.asc("feature"))
    asc = Window.orderBy(F.asc_nulls_last("r"), F.asc("feature"))
    ranked = long.select("feature", "r", F.row_number().over(desc).alias("rank_desc"), F.row_number().over(asc).alias("rank_asc"))
    extreme = F.col("r").isNotNull() & ((F.col("rank_desc") <= extremes) | (F.col("rank_asc") <= extremes))
    return ranked.select(
        "feature", "r", F.col("rank_desc").cast("int"), F.col("rank_asc").cast("int"), extreme.alias("extreme")
    )


def duplicate_audit(df: DataFrame, device_col: str = "device_id") -> DataFrame:
    """Repeated rows, devices on two or more distinct rows, and the largest device's distinct rows."""
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies")).persist()
    rows, distinct = copies.agg(F.sum("_copies"), F.count(F.lit(1))).first()
    per_device = copies.filter(F.col(device_col).isNotNull()).groupBy(device_col).agg(F.count(F.lit(1)).alias("_n"))
    shared, biggest = per_device.agg(F.count_if(F.col("_n") >= 2), F.max("_n")).first()
    copies.unpersist()
    return df.sparkSession.createDataFrame(
        [((rows or 0) - distinct, shared or 0, biggest or 0)],
        "duplicate_rows bigint, shared_devices bigint, max_device_rows bigint",
    )


def redundant_features(df: DataFrame, features: list[str]) -> DataFrame:
    """Pairs equal on every row (nulls equal) with their Pearson r, and constant features.

    Equal features have equal sums of hashed values, whatever the order of rows. Only pairs
    with equal sums are compared row by row. A feature that is null throughout is constant.
    """
    value = {c: F.col(c).cast("double") + F.lit(0.0) for c in features}  # one zero, not two
    every = F.count(F.lit(1))
    sums = df.agg(*[F.struct(
        F.sum(F.xxhash64(x).cast("decimal(20,0)")).alias("hashed"),
        ((every > 0) & ((F.count(x) == 0) | ((F.count(x) == every) & (F.min(x) == F.max(x))))).alias("constant")).alias(f"f{i}")
        for i, x in enumerate(value.values())]).first()
    found = dict(zip(features, sums))
    pairs = [(a, b) for a, b in itertools.combinations(sorted(features), 2) if found[a]["hashed"] == found[b]["hashed"]]
    same = df.agg(F.lit(0), *[F.struct(
        F.bool_and(value[a].eqNullSafe(value[b])).alias("same"),
        F.try_divide(F.covar_pop(value[a], value[b]), F.stddev_pop(value[a]) * F.stddev_pop(value[b])).alias("r")) for a, b in pairs]).first()[1:]
    rows = [("identical", a, b, row["r"]) for (a, b), row in zip(pairs, same) if row["same"]]
    rows += [("constant", c, None, None) for c in features if found[c]["constant"]]
    return df.sparkSession.createDataFrame(rows, "kind string, feature_a string, feature_b string, r double")
