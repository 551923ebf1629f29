"""IP range enrichment: an as-of range join written as a bucketed equi-join.

A purchase takes the range with the greatest lower bound at or below its
address (ties on the lower bound: greatest upper bound, then smallest country)
and keeps that range's country only if the address is also at or below the
range's upper bound. The ranges are therefore first turned into disjoint
effective intervals ``[lower, min(upper, next_lower - 1)]``; every address
falls in at most one of them.

Each interval is exploded over the 65,536-address blocks it touches. Because the
intervals are disjoint, that adds at most one row per block to the lookup, so
the lookup stays bounded by (ranges + blocks). Facts join on the block number
plus a residual ``BETWEEN``: an equi-join that never plans a nested loop. The
lookup is persisted, its row count is checked against a limit and it is then
broadcast; above the limit the same join runs as a shuffle join on the block
number (AQE splits a hot block if one address range draws most rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.ipv4 import ip_to_int, truncate_to_long

BLOCK_BITS = 16
UNKNOWN = "Unknown"
BROADCAST_ROW_LIMIT = 5_000_000


def load_ip_ranges(ranges: DataFrame) -> DataFrame:
    """Integer bounds: the lower bound truncated toward zero; country kept as stored."""
    return ranges.select(
        truncate_to_long(F.col("lower_bound_ip_address")).alias("lower_ip"),
        F.col("upper_bound_ip_address").cast("long").alias("upper_ip"),
        F.col("country"),
    )


def effective_intervals(ranges: DataFrame) -> DataFrame:
    """Disjoint ``[lo, hi]`` intervals with the country each address would receive.

    ``ranges`` has lower_ip, upper_ip, country. The next greater lower bound is
    found inside each block, and across blocks from a per-block minimum whose
    window runs over at most one row per block.
    """
    r = ranges.filter(F.col("lower_ip").isNotNull() & F.col("upper_ip").isNotNull())
    per_lower = r.groupBy("lower_ip").agg(
        F.min_by(
            F.struct("upper_ip", "country"),
            F.struct((-F.col("upper_ip")).alias("neg_upper"), F.col("country").alias("c")),
        ).alias("best")
    ).select("lower_ip", "best.upper_ip", "best.country")
    per_lower = per_lower.withColumn("block", F.shiftright("lower_ip", BLOCK_BITS))
    in_block = Window.partitionBy("block").orderBy("lower_ip")
    with_next = per_lower.withColumn("next_in_block", F.lead("lower_ip").over(in_block))
    block_min = per_lower.groupBy("block").agg(F.min("lower_ip").alias("block_min"))
    following = block_min.withColumn(
        "next_block_min", F.lead("block_min").over(Window.orderBy("block"))
    ).select("block", "next_block_min")
    joined = with_next.join(following, "block", "left")
    next_lower = F.coalesce(F.col("next_in_block"), F.col("next_block_min"))
    hi = F.when(next_lower.isNull(), F.col("upper_ip")).otherwise(F.least(F.col("upper_ip"), next_lower - 1))
    return joined.select(F.col("lower_ip").alias("lo"), hi.alias("hi"), "country").filter(F.col("hi") >= F.col("lo"))


def block_lookup(intervals: DataFrame) -> DataFrame:
    """Explode each interval over the address blocks it touches."""
    return intervals.select(
        F.explode(F.sequence(F.shiftright("lo", BLOCK_BITS), F.shiftright("hi", BLOCK_BITS))).alias("ip_block"),
        "lo",
        "hi",
        "country",
    )


def merge_country(
    facts: DataFrame,
    ranges: DataFrame,
    ip_int_col: str = "ip_int",
    out_col: str = "country",
    broadcast_row_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Attach a country to every fact row; 'Unknown' where no range holds the address.

    ``ranges`` has lower_ip, upper_ip, country (see ``load_ip_ranges``). One
    output row per input row.
    """
    lookup = block_lookup(effective_intervals(ranges)).persist()
    if lookup.count() <= broadcast_row_limit:
        lookup = F.broadcast(lookup)
    f = facts.withColumn("_ip_block", F.shiftright(F.col(ip_int_col), BLOCK_BITS))
    cond = (
        (f["_ip_block"] == lookup["ip_block"])
        & (f[ip_int_col] >= lookup["lo"])
        & (f[ip_int_col] <= lookup["hi"])
    )
    joined = f.join(lookup, cond, "left")
    return joined.select(
        *[f[c] for c in facts.columns if c != out_col],
        F.coalesce(lookup["country"], F.lit(UNKNOWN)).alias(out_col),
    )


def add_ip_integer(df: DataFrame, ip_col: str = "ip_address", out_col: str = "ip_int") -> DataFrame:
    """Add the IPv4 integer of a numeric or text address column."""
    return df.withColumn(out_col, ip_to_int(F.col(ip_col), dict(df.dtypes)[ip_col]))


def add_geolocation(df: DataFrame, ranges: DataFrame | None, ip_col: str = "ip_address") -> DataFrame:
    """Address integer, then country; with no lookup table every row is 'Unknown'."""
    with_int = add_ip_integer(df, ip_col, "ip_int")
    if ranges is None:
        return with_int.withColumn("country", F.lit(UNKNOWN))
    return merge_country(with_int, ranges, "ip_int", "country")


def match_rate(df: DataFrame, country_col: str = "country") -> DataFrame:
    """Rows, rows whose lookup found a country, and their share."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(country_col) != UNKNOWN).alias("matched"),
    ).withColumn("match_rate", F.try_divide(F.col("matched").cast("double"), F.col("rows")))


def fraud_rate_by_group(df: DataFrame, group_col: str = "country", target: str = "class", min_count: int = 50) -> DataFrame:
    """Volume, frauds and fraud rate (4 decimals, half to even) per group with enough rows."""
    return (
        df.groupBy(group_col)
        .agg(F.count(F.lit(1)).alias("transactions"), F.count_if(F.col(target) == 1).alias("frauds"))
        .filter(F.col("transactions") >= min_count)
        .withColumn("fraud_rate", F.bround(F.col("frauds") / F.col("transactions"), 4))
    )


def top_fraud_countries(df: DataFrame, n: int = 10, **kw) -> DataFrame:
    """The ``n`` highest fraud rates (ties by volume, then name): the report view."""
    return fraud_rate_by_group(df, **kw).orderBy(
        F.desc("fraud_rate"), F.desc("transactions"), F.asc(kw.get("group_col", "country"))
    ).limit(n)
