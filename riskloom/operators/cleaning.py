"""Cleaning: de-duplication, missing-value report and imputation.

Statistics that decide the output schema (null shares, medians, modes) are
computed in one aggregation job each and reach the driver as a single small
row; the rows themselves stay distributed.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numbers import is_missing
from riskloom.functions.quantiles import exact_percentiles_wide
from riskloom.session import work_path
from riskloom.sources.sinks import write_table

NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")
INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def drop_duplicates(df: DataFrame, subset: list[str] | None = None, order_by: str | None = None) -> DataFrame:
    """Distinct rows (nulls equal, NaN equal NaN), or the first row per key subset.

    With a subset, ``order_by`` names the unique column deciding which row is first;
    without it the subset key must already identify copies.
    """
    if subset is None:
        return df.dropDuplicates()
    if order_by is None:
        return df.dropDuplicates(subset)
    w = Window.partitionBy(*subset).orderBy(F.col(order_by))
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def missing_value_report(df: DataFrame) -> DataFrame:
    """Per column with a missing value: count and share (3 decimals, half to even)."""
    types = dict(df.dtypes)
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.count_if(is_missing(F.col(c), types[c])).alias(c) for c in df.columns]
    wide = df.agg(*aggs)
    long = wide.select(
        "_n",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing")) for c in df.columns])
        ).alias("m"),
    )
    return (
        long.select("m.column_name", "m.missing", "_n")
        .filter(F.col("missing") > 0)
        .withColumn("missing_pct", F.bround(F.lit(100.0) * F.col("missing") / F.col("_n"), 3))
        .select("column_name", "missing", "missing_pct")
    )


def null_shares(df: DataFrame) -> dict[str, float]:
    """Share of missing values per column, from one aggregation."""
    types = dict(df.dtypes)
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.count_if(is_missing(F.col(c), types[c])).alias(c) for c in df.columns]
    row = df.agg(*aggs).first()
    n = row["_n"]
    return {c: (row[c] / n if n else 0.0) for c in df.columns}


def column_modes(df: DataFrame, columns: list[str]) -> dict[str, str]:
    """Most frequent non-null value per column as text, the smallest on ties.

    Text keeps zone-free timestamps as they are; Spark casts it back to the column's type.

    Counts come from one distributed group-by over (column, value); only one
    value per column reaches the driver.
    """
    if not columns:
        return {}
    pairs = df.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
            )
        ).alias("p")
    ).select("p.*")
    counts = pairs.filter(F.col("value").isNotNull()).groupBy("column_name", "value").count()
    best = counts.groupBy("column_name").agg(
        F.min_by("value", F.struct((-F.col("count")).alias("neg"), F.col("value").alias("v"))).alias("value")
    )
    return {r["column_name"]: r["value"] for r in best.collect()}


def column_medians(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Median over non-null, non-NaN values per column (mean of the two middle values)."""
    if not columns:
        return {}
    types = dict(df.dtypes)
    clean = df.select(
        *[F.when(~is_missing(F.col(c), types[c]), F.col(c).cast("double")).alias(c) for c in columns]
    )
    return exact_percentiles_wide(clean, columns, 0.5)


def impute_missing(
    df: DataFrame,
    threshold: float = 0.5,
    numeric_cols: list[str] | None = None,
    other_cols: list[str] | None = None,
) -> DataFrame:
    """Drop columns whose missing share is strictly above ``threshold``; fill the rest.

    Numeric columns get their median (integer columns keep their type, the median
    truncated toward zero); the others get their mode, the smallest on ties.
    """
    types = dict(df.dtypes)
    shares = null_shares(df)
    dropped = [c for c, s in shares.items() if s > threshold]
    kept = [c for c in df.columns if c not in dropped]
    if numeric_cols is None:
        numeric_cols = [c for c in kept if types[c] in NUMERIC_TYPES]
    if other_cols is None:
        other_cols = [c for c in kept if types[c] not in NUMERIC_TYPES]
    numeric_cols = [c for c in numeric_cols if c in kept and shares[c] > 0]
    other_cols = [c for c in other_cols if c in kept and shares[c] > 0]
    medians = column_medians(df, numeric_cols)
    modes = column_modes(df, other_cols)
    exprs = []
    for c in kept:
        col = F.col(c)
        if c in medians and medians[c] is not None:
            fill = medians[c]
            if types[c] in INTEGER_TYPES:
                fill = math.trunc(fill)
            col = F.when(is_missing(col, types[c]), F.lit(fill).cast(types[c])).otherwise(col)
        elif c in modes and modes[c] is not None:
            col = F.coalesce(col, F.lit(modes[c]).cast(types[c]))
        exprs.append(col.alias(c))
    return df.select(*exprs)


def clean_fraud_data(df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """De-duplicate exact rows, then apply the missing-value policy to the distinct rows.

    The distinct rows are written once, so the statistics jobs and the fill
    read the columns they need instead of repeating the de-duplication shuffle.
    """
    return impute_missing(_distinct_rows(df), threshold=threshold)


def _distinct_rows(df: DataFrame) -> DataFrame:
    return write_table(drop_duplicates(df), work_path(df.sparkSession, "distinct_rows"))


def clean_creditcard(df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """De-duplicate exact rows, then fill numeric gaps with medians (the label is untouched)."""
    distinct = _distinct_rows(df)
    features = [c for c in distinct.columns if c not in ("card_txn_id", "class")]
    return impute_missing(distinct, threshold=threshold, numeric_cols=features, other_cols=[])


def split_features_target(
    df: DataFrame, target: str, feature_cols: list[str] | None = None, key: str | None = None
) -> DataFrame:
    """Project ``key``, the features (default: all other columns) and the label."""
    if target not in df.columns:
        raise KeyError(target)
    if feature_cols is None:
        feature_cols = [c for c in df.columns if c not in (target, key)]
    cols = ([key] if key else []) + feature_cols + [target]
    return df.select(*cols)
