"""Exact and approximate quantiles.

Exact quantiles use linear interpolation between order statistics at position
p × (n − 1), the convention of every median and quartile in this library.

``exact_quantiles`` never gathers a group's values in one place. It first counts
distinct values per group (partial aggregation, so repeated values collapse
before the shuffle), then ranks the distinct values with block-wise running
totals: a value's block is a monotone function of the value itself (sign,
binary exponent and 64 slices of the mantissa), so each window partition holds
one narrow value range of one group. Finally the two order statistics around
each target position are picked with a join against the (small) table of
target ranks and interpolated.

``approx_quantiles`` (Greenwald-Khanna sketch) is the one-pass alternative when
a bounded rank error is acceptable.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.prefix import running_totals

MANTISSA_SLICES = 64
#: Share of the rows on each side of a quantile that a sketch's bracket holds, several times the sketch's error.
BRACKET = 0.0005


def value_block(x: Column) -> Column:
    """A long that never decreases as the double ``x`` grows (blocks of 1/64 of a binary order of magnitude)."""
    ax = F.least(F.greatest(F.abs(x), F.lit(4.9e-324)), F.lit(1.7976931348623157e308))
    e = F.floor(F.log2(ax))
    frac = F.floor((ax / F.pow(F.lit(2.0), e) - 1.0) * MANTISSA_SLICES)
    mag = (e + 1100) * MANTISSA_SLICES + frac
    return F.when(x == 0, F.lit(0)).when(x > 0, mag + 1).otherwise(-(mag + 1)).cast("long")


def exact_quantiles(df: DataFrame, group_cols: list[str], value_col: str, probs: list[float]) -> DataFrame:
    """(group..., p, value): exact interpolated quantiles of non-null, non-NaN values per group.

    Groups are columns or classes: few, whatever the number of rows. The table of target ranks, two for each group
    and quantile, is therefore sent to all tasks.
    """
    x = F.col(value_col).cast("double")
    values = df.select(*group_cols, x.alias("_v")).filter(F.col("_v").isNotNull() & ~F.isnan("_v"))
    distinct = values.groupBy(*group_cols, "_v").agg(F.count(F.lit(1)).alias("_c"))
    ranked = running_totals(distinct, group_cols, [F.col("_v")], value_block(F.col("_v")), ["_c"])
    totals = distinct.groupBy(*group_cols).agg(F.sum("_c").alias("_n"))
    targets = totals.select(
        *group_cols, "_n", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p")
    ).withColumn("_pos", F.col("p") * (F.col("_n") - 1))
    ends = targets.select(
        *[F.col(c).alias(f"_g_{c}") for c in group_cols], "p", "_pos",
        F.explode(F.array(F.floor("_pos").cast("long"), F.ceil("_pos").cast("long"))).alias("_r"),
    ).distinct()
    inside = (F.col("cum__c") - F.col("_c") <= F.col("_r")) & (F.col("_r") < F.col("cum__c"))
    for c in group_cols:
        inside &= F.col(c).eqNullSafe(F.col(f"_g_{c}"))
    picked = ranked.join(F.broadcast(ends), inside, "inner")
    per = picked.groupBy(*group_cols, "p").agg(
        F.min_by("_v", "_r").alias("_lo"), F.max_by("_v", "_r").alias("_hi"), F.first("_pos").alias("_pos")
    )
    frac = F.col("_pos") - F.floor("_pos")
    return per.select(*group_cols, "p", (F.col("_lo") + frac * (F.col("_hi") - F.col("_lo"))).alias("value"))


def quantile_columns(df: DataFrame, group_cols: list[str], value_col: str, probs: dict[str, float]) -> DataFrame:
    """Exact quantiles as named columns: ``probs`` maps output column -> p."""
    q = exact_quantiles(df, group_cols, value_col, sorted(set(probs.values())))
    wide = q.groupBy(*group_cols).agg(
        *[F.max(F.when(F.col("p") == F.lit(float(p)), F.col("value"))).alias(name) for name, p in probs.items()]
    )
    return wide


def long_values(df: DataFrame, group_cols: list[str], columns: list[str], name: str = "column_name") -> DataFrame:
    """One row per (group..., column, value): the layout ``exact_quantiles`` works on for many columns."""
    return df.select(
        *group_cols,
        F.inline(F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias("_value")) for c in columns])),
    )


def exact_percentiles_wide(df: DataFrame, columns: list[str], p: float) -> dict[str, float | None]:
    """The p-quantile of each column (exact), as a small dict for the driver.

    A sketch brackets the quantile first. Values below the bracket are only counted, and those inside it,
    about a thousandth of the rows, are sorted. A column whose bracket misses the quantile is sorted whole.
    """
    if not columns:
        return {}
    x = {c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")) for c in columns}
    ends = [max(p - BRACKET, 0.0), min(p + BRACKET, 1.0)]
    sketched = df.agg(*[f(x[c]).alias(f"{k}{i}") for i, c in enumerate(columns)
                        for k, f in (("n", F.count), ("q", lambda v: approx_quantiles(v, ends)))]).first()
    found: dict[str, float | None] = {c: None for c in columns}
    known = {c: (sketched[f"n{i}"], *sketched[f"q{i}"]) for i, c in enumerate(columns) if sketched[f"n{i}"]}
    if not known:
        return found
    below = df.agg(*[F.count_if(x[c] < F.lit(lo)).alias(f"b{i}") for i, (c, (_, lo, _)) in enumerate(known.items())]).first()
    inside = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.when(x[c].between(lo, hi), x[c]).alias("_v")) for c, (_, lo, hi) in known.items()
    ]))).filter(F.col("_v").isNotNull()).groupBy("column_name", "_v").agg(F.count(F.lit(1)).alias("_c"))
    ranked = running_totals(inside, ["column_name"], [F.col("_v")], value_block(F.col("_v")), ["_c"])
    position = {c: p * (n - 1) for c, (n, _, _) in known.items()}
    wanted = [(c, end, int(end(position[c])) - below[f"b{i}"]) for i, c in enumerate(known) for end in (math.floor, math.ceil)]
    hit = F.lit(False)
    for c, _, rank in wanted:
        hit |= (F.col("column_name") == c) & (F.col("cum__c") - F.col("_c") <= rank) & (F.col("cum__c") > rank)
    picked = ranked.filter(hit).collect()
    for c in known:
        pair = [r["_v"] for _, _, rank in (w for w in wanted if w[0] == c) for r in picked
                if r["column_name"] == c and r["cum__c"] - r["_c"] <= rank < r["cum__c"]]
        if len(pair) == 2:
            found[c] = pair[0] + (position[c] - math.floor(position[c])) * (pair[1] - pair[0])
        else:
            found[c] = exact_quantiles(df, [], c, [p]).first()["value"]
    return found


def approx_quantiles(col: Column, probs: list[float], accuracy: int = 10000) -> Column:
    """Approximate quantiles with rank error at most about n / accuracy."""
    return F.percentile_approx(col, F.array(*[F.lit(float(x)) for x in probs]), accuracy)
