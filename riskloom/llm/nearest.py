"""Approximate nearest neighbours by NN-descent and greedy graph search.

Each vector first gets neighbours from a few random cuts of the space. Then, in
rounds of Spark joins, the neighbours of each vector are compared with each
other, since a neighbour of a neighbour is likely a neighbour. A search starts at
the query's own place in that graph and follows the nearest vectors
found so far until none of them leads to a nearer one. Equal vectors are one node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.tables import corpus_table, partitions_for, saved

#: Links of a node, links to it that a round looks at, random cuts to start from, and the most vectors of a cell.
DEGREE, REVERSE, CUTS, CELL = 32, 24, 4, 2048
#: Rounds of descent at most; they end earlier once under this share of links is new.
ROUNDS, STILL = 12, 0.2
#: Nodes that a search keeps and follows.
BEAM = 192
VECTORS_PER_TASK = 20_000


def usable(vector: Column) -> Column:
    """True for vectors that have a direction: not null, not zero, all components finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _decoded(codes: pa.Array) -> np.ndarray:
    """Vectors from their codes, with which the graph is built: a factor, and single-precision components to multiply by it."""
    joined = b"".join(codes.to_pylist())
    width = (len(joined) // len(codes) - 8) // 4
    table = np.frombuffer(joined, [("factor", np.float64), ("parts", np.float32, (width,))])
    return table["factor"][:, None] * table["parts"]


def _squared(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    gaps = (left**2).sum(1)[:, None] + (right**2).sum(1) - 2 * left @ right.T
    return np.maximum(gaps, 0)


def _links(a: np.ndarray, b: np.ndarray, gap: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(gap, pa.float64())], ["a", "b", "gap"])


def _cell_neighbours(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[pa.RecordBatch]:
    """Cut a task's vectors by random directions into small cells, and link each vector to the nearest in its cell."""
    table = [(b.column(0).to_numpy(), _decoded(b.column(1))) for b in batches if b.num_rows]
    if not table:
        return
    nodes, vectors = (np.concatenate([t[i] for t in table]) for i in (0, 1))
    random, cells = np.random.default_rng(seed), [np.arange(len(nodes))]
    while cells:
        cell = cells.pop()
        if len(cell) > CELL:
            one, two = vectors[random.choice(cell, 2, replace=False)]
            order = np.argsort(vectors[cell] @ (one - two), kind="stable")
            half = len(cell) // 2
            cells += [cell[order[:half]], cell[order[half:]]]
        elif len(cell) > 1:
            gaps = _squared(vectors[cell], vectors[cell])
            np.fill_diagonal(gaps, np.inf)
            most = min(DEGREE, len(cell) - 1)
            near = np.argpartition(gaps, most - 1, axis=1)[:, :most]
            yield _links(np.repeat(nodes[cell], most), nodes[cell][near].ravel(), np.take_along_axis(gaps, near, 1).ravel())


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the members of each neighbourhood; keep pairs that are nearer than what either side has."""
    for batch in batches:
        lists = batch.column(0)
        members, starts = lists.flatten(), lists.offsets.to_numpy()
        starts = starts - starts[0]
        nodes, limits, fresh = (members.field(i).to_numpy(zero_copy_only=False) for i in (0, 1, 2))
        vectors, found = _decoded(members.field(3)), []
        for k, end in zip(starts[:-1], starts[1:], strict=True):
            gaps = _squared(vectors[k:end], vectors[k:end])
            here = nodes[k:end]
            new = (gaps < limits[k:end, None]) & (fresh[k:end, None] | fresh[k:end]) & (here[:, None] != here)
            i, j = np.nonzero(new)
            found.append((nodes[k + i], nodes[k + j], gaps[i, j]))
        if found:
            a, b, gap = (np.concatenate([f[i] for f in found]) for i in range(3))
            order = np.lexsort((b, a))
            a, b, gap = a[order], b[order], gap[order]
            first = np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])]) if len(a) else order
            yield _links(a[first], b[first], gap[first])


def _nearest_links(links: DataFrame) -> DataFrame:
    """The ``DEGREE`` nearest distinct links of each node; a link is fresh if no round has used it."""
    once = links.repartition("a").groupBy("a", "b").agg(F.min("gap").alias("gap"), F.min("fresh").alias("fresh"))
    rank = F.row_number().over(Window.partitionBy("a").orderBy("gap", "b"))
    return once.withColumn("rank", rank).where(F.col("rank") <= DEGREE)


def _encode(batches: Iterator[pa.RecordBatch], centre: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Seen from their centre, vectors that lie close together keep their differences.
        vectors = _matrix(batch.column(1)) - centre
        # Each vector has its own factor, so that a very long one takes no precision from the others.
        factors = np.maximum(np.abs(vectors).max(axis=1), np.finfo(float).tiny)
        parts = (vectors / factors[:, None]).astype(np.float32)
        direction = np.random.default_rng(0).normal(size=(vectors.shape[1], CUTS))
        codes = pa.array([f.tobytes() + p.tobytes() for f, p in zip(factors, parts, strict=True)], pa.binary())
        along = pa.FixedSizeListArray.from_arrays(pa.array((vectors @ direction).ravel()), CUTS).cast(pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([batch.column(0), codes, along], ["node", "code", "along"])


def neighbour_graph(nodes: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` from each of ``node``, ``vector`` to its nearest others.

    A round looks at ``REVERSE`` of the links to a node; the others are seen from their other end.
    """
    spark = nodes.sparkSession
    count = nodes.count()
    # The median of each component, which a few very long vectors don't move.
    middle = nodes.select(F.posexplode("vector")).groupBy("pos").agg(F.percentile_approx("col", 0.5, 1000).alias("middle"))
    centre = np.array([r["middle"] for r in sorted(middle.collect())])
    coded = saved(nodes.select("node", "vector").mapInArrow(
        lambda it: _encode(it, centre), "node bigint, code binary, along array<double>"), "vector_codes")
    parts, links = partitions_for(spark, count, VECTORS_PER_TASK), None
    for k in range(CUTS):
        some = coded.select("node", "code", F.col("along")[k].alias("along")).repartitionByRange(parts, "along").select(
            "node", "code").mapInArrow(lambda it, k=k: _cell_neighbours(it, k), "a bigint, b bigint, gap double")
        links = some if links is None else links.unionByName(some)
    graph = saved(_nearest_links(links.withColumn("fresh", F.lit(True))), "neighbours")
    for turn in range(ROUNDS):
        # A node's farthest link bounds what may still join its neighbourhood.
        farthest = F.when(F.count("*") == DEGREE, F.max("gap")).otherwise(F.lit(float("inf")))
        limits = graph.groupBy("a").agg(farthest.alias("limit"))
        known = coded.join(limits, coded["node"] == limits["a"]).select("node", "code", "limit")
        draw = F.row_number().over(Window.partitionBy("b").orderBy(F.xxhash64("a", "b", F.lit(turn)), "a"))
        back = graph.select("a", "b", "fresh", draw.alias("draw")).where(F.col("draw") <= REVERSE)
        around = graph.select("a", "b", "fresh").unionByName(
            back.select(F.col("b").alias("a"), F.col("a").alias("b"), "fresh"))
        groups = around.join(known, around["b"] == known["node"]).groupBy("a").agg(
            F.collect_list(F.struct("node", "limit", "fresh", "code")).alias("members"))
        found = groups.select("members").mapInArrow(_compare, "a bigint, b bigint, gap double")
        graph = saved(_nearest_links(found.withColumn("fresh", F.lit(True)).unionByName(
            graph.select("a", "b", "gap", F.lit(False).alias("fresh")))), "neighbours")
        if graph.where("fresh").count() <= STILL * DEGREE * count:
            break
    return graph.select("a", "b")


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        gaps = np.sqrt(((_matrix(batch.column(2)) - _matrix(batch.column(3))) ** 2).sum(axis=1))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(gaps)], ["query", "node", "score"])


def search_graph(graph: DataFrame, nodes: DataFrame, queries: DataFrame) -> DataFrame:
    """``query``, ``node`` and ``score``, the distance, of the ``BEAM`` nearest nodes found for each query node."""
    ways = graph.select("a", "b")
    starts = queries.join(nodes, queries["query"] == nodes["node"]).select("query", F.col("vector").alias("target"))
    starts = saved(starts, "search_queries")

    def measured(pairs: DataFrame) -> DataFrame:
        rows = pairs.join(nodes, "node").join(starts, "query").select("query", "node", "vector", "target")
        return rows.mapInArrow(_measure, "query bigint, node bigint, score double").withColumn("seen", F.lit(False))

    pool = saved(measured(starts.select("query", F.col("query").alias("node"))), "search_pool")
    nearest = Window.partitionBy("query").orderBy("score", "node")
    while True:
        front = pool.where(~F.col("seen"))
        if front.isEmpty():
            return pool.select("query", "node", "score")
        ahead = front.select("query", F.col("node").alias("a")).join(ways, "a").select("query", F.col("b").alias("node"))
        ahead = ahead.distinct().join(pool.select("query", "node"), ["query", "node"], "left_anti")
        every = pool.withColumn("seen", F.lit(True)).unionByName(measured(ahead))
        pool = saved(every.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= BEAM).drop("place"),
                     "search_pool")


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: the ``k`` nearest other rows found for each query row.

    Nearness is Euclidean distance in double precision, ties go to the smaller id. Vectors that
    are null, zero, not finite throughout, or not of the commonest length take
    no part, nor do null ids. Equal vectors are all found. Repeated rows with equal ids count once. An
    empty table gives an empty table.
    """
    rows = vectors.where(F.col(id_col).isNotNull() & usable(F.col(vector_col))).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.withColumn("vector", F.transform("vector", lambda x: x + F.lit(0.0)))  # one zero, not two
    common = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    rows = rows.where(F.size("vector") == (common["width"] if common else 0)).select(
        "*", F.xxhash64("vector").alias("key"), F.xxhash64(F.lit(1), "vector").alias("key2")).dropDuplicates(["id"])
    rows = saved(rows, "vectors")
    # The smallest ids of each class of equal vectors are all that any result can hold.
    by_id = Window.partitionBy("key", "key2").orderBy("id")
    members = rows.withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= k + 1)
    members = saved(members.withColumn("node", F.min("id").over(Window.partitionBy("key", "key2"))), "vector_classes")
    nodes = members.where("place = 1").select("node", "vector")
    asking = saved(rows.where("asks").join(members.where("place = 1").select("key", "key2", "node"), ["key", "key2"]).select(
        F.col("id").alias("query_id"), F.col("node").alias("query")), "query_classes")
    found = search_graph(neighbour_graph(nodes), nodes, asking.select("query").distinct())
    found = found.join(members.select("node", F.col("id").alias("vec_id")), "node")
    # One more than asked for, as the query itself is among them.
    order = F.row_number().over(Window.partitionBy("query").orderBy("score", "vec_id"))
    found = found.withColumn("place", order).where(F.col("place") <= k + 1)
    answers = asking.join(found, "query").where("query_id <> vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return answers.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest_neighbours(corpus_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
