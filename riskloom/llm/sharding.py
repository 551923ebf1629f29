"""Deal documents to shards of near equal bytes on a consistent-hash ring with bounded loads.

Every shard has many places on a ring. A text goes to the shard whose place comes
next clockwise; if that shard is full, it goes on to the next one with room. Texts
come in the order of a second hash, so a shard is described by its places and by the
hash at which it was full. Equal texts are one key and stay together
unless their bytes together are too many for any shard.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.tables import corpus_table, partitions_for, saved

PLACES = 32
#: Steps in which shards fill up. Counts by place and step, 512 thousand at most for 8 shards, reach the driver.
STEPS = 2048
#: Room of a shard beyond an equal share, and the size from which a key is placed before all others,
#: both as parts of that share. At most shards / HEAVY keys are that large.
SLACK, HEAVY = 0.002, 0.001


@dataclass
class Ring:
    """Places of the shards, the step at which each was full, and the shards of the largest keys."""

    shards: int
    order: np.ndarray = field(init=False)
    places: np.ndarray = field(init=False)
    full_at: np.ndarray = field(init=False)
    heavy: dict[int, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        spots = sorted((xxhash.xxh64_intdigest(f"{s}:{k}"), s) for s in range(self.shards) for k in range(PLACES))
        self.places = np.array([p for p, _ in spots], np.uint64)
        owners = [s for _, s in spots]
        # For each place, the shards in the order in which they follow clockwise.
        self.order = np.array([list(dict.fromkeys(owners[i:] + owners[:i])) for i in range(len(owners))])
        self.full_at = np.full(self.shards, STEPS)

    def cells(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place that follows each key, and the step in which the key comes."""
        place = np.searchsorted(self.places, keys.view(np.uint64)) % len(self.places)
        mixed = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return place, ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(STEPS)).astype(np.int64)

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        place, step = self.cells(keys)
        room = step[:, None] < self.full_at[self.order[place]]
        found = self.order[place, room.argmax(axis=1)]
        if self.heavy:
            known = np.array(sorted(self.heavy), np.int64)
            at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            found = np.where(known[at] == keys, np.array([self.heavy[k] for k in known.tolist()])[at], found)
        return found

    def fill(self, heavy: pd.DataFrame, counts: pd.DataFrame, total: int) -> list[int]:
        """Place the largest keys, then the others step by step; returns keys too large for any shard."""
        share = total / self.shards
        load, limit, apart = np.zeros(self.shards), share * (1 + SLACK), []
        ordered = heavy.sort_values(["size", "key"], ascending=[False, True])
        for key, size, rows in ordered[["key", "size", "rows"]].itertuples(index=False):
            choice = self.order[self.cells(np.array([key], np.int64))[0][0]]
            fits = [s for s in choice if load[s] + size <= limit]
            if not fits and rows > 1:
                apart.append(key)
                continue
            shard = fits[0] if fits else int(load.argmin())
            self.heavy[key] = int(shard)
            load[shard] += size
        if apart:
            return apart
        sizes = np.zeros((STEPS, len(self.places)))
        sizes[counts["step"], counts["place"]] = counts["size"]
        for step in range(STEPS):
            room = load < limit
            if not room.any():
                break  # rounding only: the total is below the sum of the limits
            self.full_at[~room & (self.full_at == STEPS)] = step
            owners = self.order[np.arange(len(self.places)), room[self.order].argmax(axis=1)]
            load += np.bincount(owners, weights=sizes[step], minlength=self.shards)
        return []


def build_ring(rows: DataFrame, shards: int) -> tuple[Ring, DataFrame]:
    """The filled ring for a table of ``row``, ``size`` and ``key``, and the table with too large keys split by row."""
    ring = Ring(shards)
    total = rows.agg(F.sum("size")).first()[0] or 0
    while True:
        least = max(1.0, HEAVY * total / shards)
        keys = rows.groupBy("key").agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
        heavy = keys.where(F.col("size") >= least).toPandas()
        places = F.pandas_udf(lambda k: pd.DataFrame(dict(zip(("place", "step"), ring.cells(k.to_numpy()), strict=True))),
                              "place int, step int")
        light = keys.where(F.col("size") < least).select("size", places("key").alias("cell"))
        counts = light.groupBy("cell").agg(F.sum("size").alias("size")).select("cell.*", "size").toPandas()
        apart = ring.fill(heavy, counts, total)
        if not apart:
            return ring, rows
        # Each row of such a key becomes a key of its own. At most one key for each shard's share is that large.
        rows = rows.withColumn("key", F.when(F.col("key").isin(apart), F.xxhash64("key", "row")).otherwise(F.col("key")))
        ring = Ring(shards)


def assign_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = 8) -> DataFrame:
    """``id``, ``size`` in bytes and one, ``text_crc32``, ``shard`` and ``slot`` of every document.

    Slots number the rows of a shard from 0 without gaps. Null texts have size
    1 and count as empty. Rows with equal or null ids are dealt one by one. An
    empty table gives an empty table.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
                       (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                       F.xxhash64(text).alias("key"))
    rows = saved(rows, "shard_sizes")
    ring, rows = build_ring(rows, shards)
    shard_of = F.pandas_udf(lambda k: pd.Series(ring.shard_of(k.to_numpy())), "int")
    blocks = partitions_for(rows.sparkSession, rows.count(), 50_000)
    dealt = saved(rows.select("id", "row", "size", "text_crc32", shard_of("key").alias("shard"),
                              F.pmod(F.xxhash64("row"), F.lit(blocks)).alias("block")), "shard_rows")
    # Slots of a block follow those of the blocks before it.
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "block").agg(F.count("*").alias("n")).select(
        "shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    inside = F.row_number().over(Window.partitionBy("shard", "block").orderBy("row"))
    numbered = dealt.withColumn("place", inside - 1).join(starts, ["shard", "block"])
    return numbered.select("id", "size", "text_crc32", "shard", (F.col("start") + F.col("place")).alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of near equal bytes that hold every document."""
    dealt = assign_shards(corpus_table(spark, folder, "documents"))
    return dealt.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
