"""Mix sources to target weights by hash thresholds, without sorting documents.

Every document has a fixed hash. A source gives whole passes over its documents
and then those whose hash lies below a threshold. Word counts by source and hash
prefix show the bucket in which the budget runs out; only that bucket is counted
again by the next bits of the hash, until it holds a single document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.tables import corpus_table, saved, word_count

#: Hash bits that each count resolves, and the number of counts.
BITS, LEVELS = 12, 4


def source_targets(sources: DataFrame, weights: tuple[float, ...], max_repeats: int, share: float = 1.0) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    Sources in code point order, null last, take the weights in turn. They
    share ``share`` of all sizes by weight; a target stops at ``max_repeats``
    times the source's size and its excess is shared again by weight.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(ordered) - 1) % len(weights)
    table = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    table = table.withColumn("limit", F.col("source_size") * float(max_repeats))
    # The first to reach their limit are those with the lowest limit for their weight. What they leave goes to the rest.
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everyone = Window.partitionBy()
    table = table.withColumn("level", (F.sum("source_size").over(everyone) * share - full) / open_weight)
    table = table.withColumn("level", F.min(
        F.when(F.col("level") <= F.col("limit") / F.col("weight"), F.struct(F.col("limit") / F.col("weight"), "level"))
    ).over(everyone)["level"])
    target = F.least(F.col("limit"), F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))
    return table.select("source", "source_size", target.alias("target"))


def _prefix(level: int):
    return F.shiftrightunsigned("hash", 64 - BITS * level)


def hash_thresholds(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Add ``threshold`` to ``source`` and ``budget``: documents with a smaller hash prefix come nearest to the budget.

    ``sizes`` holds ``source``, ``size`` and ``hash``.
    """
    edge = budgets.select("source", F.col("budget").cast("double").alias("left"), F.lit(0).cast("long").alias("bucket"))
    for level in range(1, LEVELS + 1):
        ends = edge.select(F.col("source").alias("_source"), "left", F.col("bucket").alias("_bucket"))
        inside = F.col("source").eqNullSafe(F.col("_source"))
        if level > 1:
            inside &= _prefix(level - 1) == F.col("_bucket")
        counts = sizes.join(ends, inside).groupBy("source", "left", _prefix(level).alias("bucket")).agg(
            F.sum("size").alias("size"))
        upto = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
        counts = counts.withColumn("over", upto - F.col("left"))
        # The bucket where the budget runs out, or the last one.
        pick = F.coalesce(F.min(F.when(F.col("over") > 0, F.struct("bucket", "size", "over"))),
                          F.max(F.struct("bucket", "size", "over")))
        edge = counts.groupBy("source", "left").agg(pick.alias("edge")).select(
            "source", F.col("edge.bucket").alias("bucket"), F.col("edge.size").alias("size"),
            F.col("edge.over").alias("over"), (F.col("edge.size") - F.col("edge.over")).alias("left"))
        edge = saved(edge, "mixing_edges")
    # What is left in the last bucket is one document: it is taken if the sum then comes nearer to the budget.
    return edge.select("source", (F.col("bucket") + F.when(F.col("over") <= F.col("left"), 1).otherwise(0)).alias("threshold"))


def mixing_plan(docs: DataFrame, id_col: str, text_col: str, source_col: str, weights: tuple[float, ...],
                max_repeats: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """Sizes of the documents, and for each source its whole passes and the hash threshold of the part pass."""
    sizes = saved(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                              word_count(F.col(text_col)).alias("size"), _hash(id_col, seed).alias("hash")), "mixing_sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = saved(source_targets(sources, weights, max_repeats), "mixing_targets")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(1))
    targets = targets.withColumn("passes", passes.cast("int"))
    budgets = targets.select("source", (F.col("target") - F.col("passes") * F.col("source_size")).alias("budget"))
    thresholds = hash_thresholds(sizes, budgets).withColumnRenamed("source", "_source")
    plan = targets.join(thresholds, F.col("source").eqNullSafe(F.col("_source"))).select(
        "_source", F.col("source_size").alias("_source_size"), F.col("target").alias("_target"),
        F.col("passes").alias("_passes"), F.col("threshold").alias("_threshold"))
    return sizes, saved(plan, "mixing_plan")


def _hash(id_col: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col(id_col))


def _copies(hashed: Column, max_repeats: int) -> Column:
    part = F.shiftrightunsigned(hashed, 64 - BITS * LEVELS) < F.col("_threshold")
    return F.least(F.col("_passes") + F.when(part, 1).otherwise(0), F.lit(max_repeats))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = (1.0, 2.0, 3.0), max_repeats: int = 3, seed: int = 0) -> DataFrame:
    """``id``, ``size`` in words, ``source_size``, ``target`` and ``copies`` of every document in the mix.

    ``copies`` runs from 0 to ``max_repeats``. The same ids, sources and texts give the
    same mix on every run. Null texts have size 0. Null is a source of its own, the last; documents of a
    source without words all stay once. Rows with equal ids
    share one hash and stay or go together. An empty table gives an empty table.
    """
    sizes, plan = mixing_plan(docs, id_col, text_col, source_col, weights, max_repeats, seed)
    return sizes.join(plan, F.col("source").eqNullSafe(F.col("_source"))).select(
        "id", "size", F.col("_source_size").alias("source_size"), F.col("_target").alias("target"),
        _copies(F.col("hash"), max_repeats).alias("copies"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    weights: tuple[float, ...] = (1.0, 2.0, 3.0), max_repeats: int = 3, seed: int = 0) -> DataFrame:
    """``docs`` with each row as often as the mix takes it. Texts don't move: only the plan of the sources is joined."""
    plan = mixing_plan(docs, id_col, text_col, source_col, weights, max_repeats, seed)[1]
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    rows = docs.select(row, F.col(source_col).alias("_own"), _hash(id_col, seed).alias("_hash"))
    times = F.array_repeat(F.lit(0), _copies(F.col("_hash"), max_repeats))
    return rows.join(plan, F.col("_own").eqNullSafe(F.col("_source"))).select("_row", F.explode(times)).select("_row.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document, its source's target, and the words that the mix takes from it."""
    mix = mix_sources(corpus_table(spark, folder, "documents"))
    return mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                      (F.col("size") * F.col("copies")).alias("taken"))
