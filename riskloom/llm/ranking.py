"""Rank documents for search items by the weight of the terms that they share, with a dual-tree search.

Similar items are gathered into a tree, and so are the documents of a task. Every node
holds the largest value of each term among its members, so the product of two nodes is no
less than the score of any item and document below them. Where it falls short of the
weakest of the best scores found so far for all those items, the whole
batch is passed over. What remains is scored exactly, in integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.tables import corpus_table, saved

#: Letters, digits and all characters beyond ASCII make up terms; A-Z are lower-cased.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
#: Items and item terms that one search takes; more of them are searched for in turns.
ITEMS, ITEM_TERMS = 512, 16_384
#: Documents of a leaf and of a tree, and children of a node.
LEAF, DOCS, CHILDREN = 16, 4096, 8
#: One document in so many is searched first, to know scores that others must reach.
FIRST_LOOK = 32
NO_ID = 2**63 - 1


def _terms(text: pa.Scalar) -> list[bytes]:
    return text.as_buffer().to_pybytes().translate(_PLAIN).split() if text.is_valid else []


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([_terms(t) for t in batch.column(1)], pa.list_(pa.binary()))], ["item", "terms"])


def _vectors(batches: Iterator[pa.RecordBatch], vocabulary: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Number of terms of each document, and how often it has those of the vocabulary."""
    width = len(vocabulary) + 1
    for batch in batches:
        sizes, found = np.zeros(batch.num_rows, np.int64), []
        for k, text in enumerate(batch.column(1)):
            terms = _terms(text)
            sizes[k] = len(terms)
            found.append(np.fromiter(map(vocabulary.get, terms, repeat(0)), np.int64, len(terms)) + k * width)
        cells, times = np.unique(np.concatenate([np.zeros(0, np.int64), *found]), return_counts=True)
        cells, times = cells[cells % width > 0], times[cells % width > 0]
        ends = pa.array(np.searchsorted(cells, np.arange(batch.num_rows + 1) * width), pa.int32())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes), pa.ListArray.from_arrays(ends, pa.array(cells % width - 1, pa.int32())),
             pa.ListArray.from_arrays(ends, pa.array(times, pa.int32()))], ["id", "n", "terms", "times"])


def _levels(leaves: np.ndarray) -> list[np.ndarray]:
    """The tree over some rows: level by level the largest values among ``CHILDREN`` nodes, the root last."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), CHILDREN)))
    return levels


@dataclass
class ItemTree:
    """Items with the weights of their terms, each times its number in the item; similar items stand side by side."""

    weights: np.ndarray
    documents: int
    length: int

    def shares(self, n: np.ndarray, times: np.ndarray) -> np.ndarray:
        """What a term adds to a score for each unit of weight, by a document's length and how often it has the term."""
        return 1_000_000_000 * times // (1000 * times + 8 * (25 + 75 * n * self.documents // self.length))


class _Best:
    """The ``k`` best documents of every item so far; equal scores go by id."""

    def __init__(self, floor: np.ndarray, k: int):
        self.floor, self.k = floor, k
        self.scores, self.ids = np.zeros((len(floor), k), np.int64), np.full((len(floor), k), NO_ID)

    def weakest(self) -> np.ndarray:
        """What a document must reach to matter to each item."""
        return np.maximum(np.maximum(self.floor, self.scores[:, -1]), 1)

    def add(self, items: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        scores = np.concatenate([self.scores[items], scores], axis=1)
        ids = np.concatenate([self.ids[items], np.broadcast_to(ids, (len(items), len(ids)))], axis=1)
        order = np.lexsort((ids, -scores), axis=1)[:, : self.k]
        self.scores[items], self.ids[items] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _search_tree(tree: ItemTree, item_levels: list[np.ndarray], best: _Best, ids: np.ndarray, starts: np.ndarray, terms: np.ndarray,
                 shares: np.ndarray) -> None:
    """Add the documents of one tree to the best ones of every item."""
    # Documents whose weightiest term is the same stand side by side.
    owner = np.repeat(np.arange(len(ids)), np.diff(starts))
    heaviest = np.lexsort((terms, shares * tree.weights.max(axis=0)[terms], owner))[starts[1:] - 1]
    place = np.empty(len(ids), np.int64)
    place[np.argsort(terms[heaviest], kind="stable")] = np.arange(len(ids))
    ids, order = ids[np.argsort(place)], np.argsort(place[owner], kind="stable")
    owner, terms, shares = place[owner][order], terms[order], shares[order]
    leaves = np.zeros((-(-len(ids) // LEAF), tree.weights.shape[1]))
    np.maximum.at(leaves, (owner // LEAF, terms), shares)
    levels = _levels(leaves)
    reached = np.ones((1, 1), bool)  # document nodes by item nodes that may hold a good pair
    for depth in range(max(len(levels), len(item_levels)) - 1, -1, -1):
        docs, items = levels[min(depth, len(levels) - 1)], item_levels[min(depth, len(item_levels) - 1)]
        for axis, nodes in enumerate((docs, items)):
            if reached.shape[axis] < len(nodes):
                reached = np.repeat(reached, CHILDREN, axis=axis).take(np.arange(len(nodes)), axis=axis)
        weakest = best.weakest()
        for _ in range(min(depth, len(item_levels) - 1)):
            weakest = np.minimum.reduceat(weakest, np.arange(0, len(weakest), CHILDREN))
        rows, columns = np.flatnonzero(reached.any(axis=1)), np.flatnonzero(reached.any(axis=0))
        bounds = np.zeros(reached.shape)
        bounds[np.ix_(rows, columns)] = docs[rows] @ items[columns].T
        # The margin covers the rounding of the products.
        reached &= bounds * (1 + 1e-9) >= weakest
    for leaf in np.argsort(-(bounds * reached).max(axis=1), kind="stable"):
        items = np.flatnonzero(reached[leaf] & (bounds[leaf] * (1 + 1e-9) >= best.weakest()))
        if len(items):
            here = slice(*np.searchsorted(owner, (leaf * LEAF, (leaf + 1) * LEAF)))
            used, column = np.unique(terms[here], return_inverse=True)
            members = ids[leaf * LEAF : (leaf + 1) * LEAF]
            values = np.zeros((len(used), len(members)), np.int64)
            values[column, owner[here] - leaf * LEAF] = shares[here]
            best.add(items, tree.weights[np.ix_(items, used)] @ values, members)


def _search(batches: Iterator[pa.RecordBatch], tree: ItemTree, floor: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    best, item_levels = _Best(floor, k), _levels(tree.weights.astype(float))
    for batch in batches:
        for first in range(0, batch.num_rows, DOCS):
            part = batch.slice(first, DOCS)
            ids, n = (part.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            starts = part.column(2).offsets.to_numpy()
            terms, times = (part.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
            starts = starts - starts[0]
            _search_tree(tree, item_levels, best, ids, starts, terms, tree.shares(np.repeat(n, np.diff(starts)), times))
    item, place = np.nonzero(best.scores)
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (item, best.ids[item, place], best.scores[item, place])], ["place", "id", "score"])


def _best_of(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("place").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def _rank_turn(texts: DataFrame, items: list[tuple[int, list[bytes]]], k: int) -> DataFrame:
    """``item``, ``rank``, ``id`` and ``score`` for items that one search takes."""
    spark = texts.sparkSession
    vocabulary = {t: i for i, t in enumerate(sorted({bytes(t) for _, terms in items for t in terms}), 1)}
    shared = spark.sparkContext.broadcast(vocabulary)
    vectors = saved(texts.mapInArrow(lambda it: _vectors(it, shared.value), "id bigint, n bigint, terms array<int>, times array<int>"), "term_vectors")
    documents, length = vectors.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    held = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.zeros((len(items), len(vocabulary)), np.int64)
    weight = [math.floor(1000 * math.log((2 * documents + 2) / (2 * held.get(t, 0) + 1))) for t in range(len(vocabulary))]
    for row, (_, terms) in enumerate(items):
        np.add.at(weights[row], [vocabulary[bytes(t)] - 1 for t in terms], 1)
    weights *= np.array(weight, np.int64)
    order = np.argsort(weights.argmax(axis=1), kind="stable")
    tree = spark.sparkContext.broadcast(ItemTree(weights[order], documents, length))

    def searched(rows: DataFrame, floor: np.ndarray) -> DataFrame:
        found = rows.where(F.size("terms") > 0).mapInArrow(lambda it: _search(it, tree.value, floor, k), "place bigint, id bigint, score bigint")
        return _best_of(found, k)

    floor = np.zeros(len(items), np.int64)
    for row in searched(vectors.where(F.pmod(F.xxhash64("id"), F.lit(FIRST_LOOK)) == 0), floor).where(F.col("rank") == k).collect():
        floor[row["place"]] = row["score"]
    numbers = F.array(*[F.lit(items[i][0]) for i in order])
    return saved(searched(vectors, floor).select(numbers[F.col("place").cast("int")].alias("item"), "rank", "id", "score"), "ranked")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for every item: the item's id, ``rank``, the document's id and ``score``.

    A term counts by how rare it is among documents, how often the document has it, and how long the
    document is against the mean. Equal scores go by document id, null last. Null and empty texts have no terms and
    find nothing. Every row is an item or a document of its own, also where ids repeat. Without items or
    documents the result is empty.
    """
    asked = saved(items.select(F.monotonically_increasing_id().alias("item"), F.col(item_col).alias("_name"), F.col(item_text_col).alias("_text")), "search_items")
    terms = saved(asked.select("item", "_text").mapInArrow(_item_terms, "item bigint, terms array<binary>").where(F.size("terms") > 0), "item_terms")
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text_col).alias("text"))
    count, size = terms.agg(F.count("*"), F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()
    turns = max(math.ceil(count / ITEMS), math.ceil(size / ITEM_TERMS))
    found = [asked.select("item", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("id"), F.lit(0).cast("long").alias("score")).where("false")]
    for turn in range(turns):
        some = sorted((r["item"], r["terms"]) for r in terms.where(F.pmod(F.xxhash64("item"), F.lit(turns)) == turn).collect())
        if some:
            found.append(_rank_turn(texts, some, k))
    ranked = reduce(DataFrame.unionByName, found).join(asked, "item")
    return ranked.select(F.col("_name").alias(item_col), "rank", F.nullif("id", F.lit(NO_ID)).alias(id_col), "score")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return rank_documents(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"))
