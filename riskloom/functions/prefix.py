"""Distributed running totals and exact ranks without a one-task window.

A plain ``Window.partitionBy(g).orderBy(x)`` sends every row of a group to one
task. Here rows are first cut into blocks by a monotone block expression; a
window runs inside each ``(group, block)`` partition, and the totals of earlier
blocks come from a per-block summary, which holds one row per block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    block: Column,
    value_cols: list[str],
    prefix: str = "cum_",
) -> DataFrame:
    """Add ``cum_<v>``: the sum of ``v`` over rows of the group up to and including this row.

    ``block`` must be non-decreasing in the order given by ``order_cols``; the
    order must be total within a group for the running sum to be deterministic.
    """
    blocked = df.withColumn("_blk", block)
    parts = group_cols + ["_blk"]
    inner = Window.partitionBy(*parts).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = blocked.select("*", *[F.sum(v).over(inner).alias(f"_in_{v}") for v in value_cols])
    totals = blocked.groupBy(*parts).agg(*[F.sum(v).alias(f"_tot_{v}") for v in value_cols])
    earlier = Window.partitionBy(*group_cols).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *parts, *[F.coalesce(F.sum(f"_tot_{v}").over(earlier), F.lit(0)).alias(f"_off_{v}") for v in value_cols]
    )
    offsets = offsets.select(*[F.col(c).alias(f"_k_{c}") for c in parts], *[f"_off_{v}" for v in value_cols])
    cond = [within[c].eqNullSafe(offsets[f"_k_{c}"]) for c in parts]
    joined = within.join(offsets, cond, "inner")
    return joined.select(
        *[within[c] for c in df.columns],
        *[(F.col(f"_off_{v}") + F.col(f"_in_{v}")).alias(f"{prefix}{v}") for v in value_cols],
    )


def hash_block(hash_col: Column, bits: int = 12) -> Column:
    """Top ``bits`` bits of a signed 64-bit hash, monotone in the hash value."""
    return F.shiftright(hash_col, 64 - bits)


def exact_rank(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    tie_col: str,
    bits: int = 12,
    out_col: str = "rank",
) -> DataFrame:
    """1-based rank within each group by (``order_col``, ``tie_col``), where ``order_col`` is a 64-bit hash.

    Blocks are hash prefixes, so every block holds about 1 / 2**bits of a group
    whatever the group sizes are.
    """
    ones = df.withColumn("_one", F.lit(1))
    ranked = running_totals(
        ones, group_cols, [F.col(order_col), F.col(tie_col)], hash_block(F.col(order_col), bits), ["_one"]
    )
    return ranked.withColumnRenamed("cum__one", out_col).drop("_one")
