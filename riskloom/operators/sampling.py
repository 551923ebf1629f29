"""Exact, repeatable sampling: stratified split, folds, seeded samples, undersampling, class weight.

Randomness is a 64-bit hash of ``(seed, row key)``, so every choice depends only
on the seed and the key, never on partitioning or row order. Exact quotas are
met by finding the hash at which a group's quota is reached: rows are counted by
hash prefix, and only the prefix in which the quota runs out is looked at again.
Rows are then marked where they lie, without a shuffle. Folds need every row's rank,
which is computed block-wise (``functions.prefix.exact_rank``).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.prefix import exact_rank

SEED = 42
#: Hash bits resolved by one count, and the number of rows that may be sorted to find the last one of a quota.
PREFIX_BITS, SORTED_ROWS = 12, 100_000


def seeded_hash(key: str, seed: int = SEED):
    return F.xxhash64(F.lit(int(seed)), F.col(key))


def class_counts(df: DataFrame, label: str) -> dict[int, int]:
    """Rows per label value (one small aggregation; bounded by the number of classes)."""
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def split_quotas(counts: dict, test_size: float = 0.2) -> dict:
    """ceil(n × test_size) test rows shared by largest remainder; ties to the larger class, then the smaller label."""
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    n_test = math.ceil(n * test_size - 1e-12)
    base = {c: (nc * n_test) // n for c, nc in counts.items()}
    rem = {c: (nc * n_test) % n for c, nc in counts.items()}
    left = n_test - sum(base.values())
    order = sorted(counts, key=lambda c: (-rem[c], -counts[c], c))
    for c in order[:left]:
        base[c] += 1
    return base


def _ranked(df: DataFrame, key: str, groups: list[str], seed: int) -> DataFrame:
    return exact_rank(df.withColumn("_h", seeded_hash(key, seed)), groups, "_h", key, out_col="_rank").drop("_h")


def first_by_hash(df: DataFrame, key: str, quota: int, seed: int = SEED) -> Column:
    """True for exactly the ``quota`` rows of ``df`` with the smallest seeded hash; ``key`` is unique and never null."""
    own = seeded_hash(key, seed)
    rows, left, bits = df.select(own.alias("h"), F.col(key).alias("k")), quota, 0
    if quota <= 0:
        return F.lit(False)
    while True:
        bits += PREFIX_BITS
        prefix = F.shiftright("h", 64 - bits)
        for edge, n in sorted(rows.groupBy(prefix).count().collect()):
            if n >= left:
                break
            left -= n
        else:
            return F.lit(True)
        rows = rows.where(prefix == edge)
        if n <= SORTED_ROWS or bits + PREFIX_BITS > 64:
            last = rows.orderBy("h", "k").offset(left - 1).first()
            return (own < last["h"]) | ((own == last["h"]) & (F.col(key) <= last["k"]))


def _within_quotas(df: DataFrame, key: str, label: str, quotas: dict, seed: int) -> Column:
    """True for the first rows of each class, as many as its quota."""
    chosen = F.lit(False)
    for value, quota in quotas.items():
        own = F.col(label).eqNullSafe(F.lit(value))
        chosen = F.when(own, first_by_hash(df.where(own), key, quota, seed)).otherwise(chosen)
    return chosen


def stratified_split(df: DataFrame, key: str, label: str, test_size: float = 0.2, seed: int = SEED) -> DataFrame:
    """Add ``split`` ('train' / 'test') with exact per-class test quotas."""
    quotas = split_quotas(class_counts(df, label), test_size)
    test = _within_quotas(df, key, label, quotas, seed)
    return df.withColumn("split", F.when(test, F.lit("test")).otherwise(F.lit("train")))


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 5, seed: int = SEED) -> DataFrame:
    """Add ``fold`` in 0..k-1: per class, fold sizes differ by at most one; classes are staggered."""
    counts = class_counts(df, label)
    offsets, running = {}, 0
    for c in sorted(counts):
        offsets[c] = running % k
        running += counts[c]
    offset = F.lit(0)
    for c, o in offsets.items():
        offset = F.when(F.col(label) == F.lit(c), F.lit(o)).otherwise(offset)
    ranked = _ranked(df, key, [label], seed)
    return ranked.withColumn("fold", F.pmod(F.col("_rank") - 1 + offset, F.lit(k)).cast("int")).drop("_rank")


def seeded_sample(df: DataFrame, key: str, fraction: float = 0.1, seed: int = SEED) -> DataFrame:
    """Exactly round(fraction × n) rows (half to even), chosen by the seeded hash of the key."""
    return df.where(first_by_hash(df, key, round(fraction * df.count()), seed))


def undersample(df: DataFrame, key: str, label: str, seed: int = SEED) -> DataFrame:
    """Keep every minority row and an equal number of majority rows chosen without replacement."""
    counts = class_counts(df, label)
    if len(counts) < 2:
        return df
    minority = min(counts, key=lambda c: (counts[c], c))
    return df.where(_within_quotas(df, key, label, dict.fromkeys(counts, counts[minority]), seed))


def positive_class_weight(df: DataFrame, label: str) -> tuple[int, int, float]:
    """(negatives, positives, negatives / positives); no positive row is an error."""
    counts = class_counts(df, label)
    pos = counts.get(1, 0)
    neg = sum(v for c, v in counts.items() if c != 1)
    if pos == 0:
        raise ValueError("no positive rows: the class weight is undefined")
    return neg, pos, neg / pos
