"""Near-duplicate documents by SimHash and meet-in-the-middle ball hashing.

Two fingerprints within r bits of each other agree to within r / 2 bits on one
of their halves. If both emit every variant of that half within r / 4 bits, they
meet on a common variant. Fingerprints are therefore shuffled by variant, and
those that meet are verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.components import connected_components
from riskloom.llm.tables import corpus_table, partitions_for, saved

SEED = 42
#: Variant rows that one task sorts in memory, 16 bytes each.
ROWS_PER_TASK = 4_000_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a text's word shingles: a bit is set if more than half of their hashes have it."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    size = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - size + 1].tolist(), (ends[size - 1 :] - 1).tolist()
    counts, hash64 = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for k in range(0, len(starts), 1 << 16):
        spans = zip(starts[k : k + (1 << 16)], ends[k : k + (1 << 16)], strict=True)
        hashes = np.array([hash64(joined[a:b], SEED) for a, b in spans], np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(starts), bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """``id`` and ``fingerprint`` of every document; null and blank texts have fingerprint zero."""
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(x.as_buffer().to_pybytes(), shingle_words) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["id", "fingerprint"])

    return texts.mapInArrow(hashed, f"id {texts.schema['id'].dataType.simpleString()}, fingerprint bigint")


def ball(bits: int, radius: int) -> np.ndarray:
    """All masks of ``bits`` bits with up to ``radius`` set."""
    return np.array([sum(1 << i for i in c) for r in range(radius + 1) for c in combinations(range(bits), r)],
                    np.uint64)


def _variants(batches: Iterator[pa.RecordBatch], masks: np.ndarray) -> Iterator[pa.RecordBatch]:
    low = np.uint64(0xFFFFFFFF)
    for batch in batches:
        values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
        for k in range(0, len(values), 4096):
            some = values[k : k + 4096]
            keys = [((some & low)[:, None] ^ masks).ravel(),
                    (((some >> np.uint64(32))[:, None] ^ masks) | np.uint64(1 << 32)).ravel()]
            prints = np.repeat(some, len(masks)).view(np.int64)
            for key in keys:
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(prints)],
                                                 ["variant", "fingerprint"])


def spanning_links(prints: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links that join the same fingerprints as all pairs within ``max_distance`` bits would.

    Each reached fingerprint looks only at those not reached yet, so a dense
    group costs a few passes and gives one link less than it has members.
    """
    rest, links = prints, []
    while len(rest):
        todo, rest = [rest[0]], rest[1:]
        while todo and len(rest):
            here = todo.pop()
            near = np.bitwise_count(rest ^ here) <= max_distance
            if near.any():
                found, rest = rest[near], rest[~near]
                links.extend((here, x) for x in found)
                todo.extend(found)
    return links


def _verified_links(batches: Iterator[pa.RecordBatch], max_distance: int) -> Iterator[pa.RecordBatch]:
    parts = [[b.column(i).to_numpy(zero_copy_only=False) for i in (0, 1)] for b in batches]
    if not parts:
        return
    keys, prints = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
    del parts
    order = np.argsort(keys, kind="stable")
    keys, prints = keys[order], prints[order].view(np.uint64)
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(starts, len(keys)))
    pairs = starts[sizes == 2]
    pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= max_distance]
    links = [np.stack([prints[pairs], prints[pairs + 1]], axis=1)]
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
        if found := spanning_links(prints[start : start + size], max_distance):
            links.append(np.array(found, np.uint64))
    both = np.sort(np.concatenate(links).view(np.int64), axis=1)
    both = np.unique(both, axis=0)
    yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(both[:, i])) for i in (0, 1)], ["a", "b"])


def fingerprint_links(prints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that connect all those within ``max_distance`` bits."""
    masks = ball(32, (max_distance // 2 + 1) // 2)
    spark = prints.sparkSession
    parts = partitions_for(spark, prints.count() * 2 * len(masks), ROWS_PER_TASK)
    rows = prints.select("fingerprint").mapInArrow(lambda it: _variants(it, masks), "variant bigint, fingerprint bigint")
    return (rows.repartition(parts, "variant")
            .mapInArrow(lambda it: _verified_links(it, max_distance), "a bigint, b bigint").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                    max_distance: int = 4) -> DataFrame:
    """``id``, ``fingerprint`` and ``component``, the smallest id reachable over links, for every document.

    Documents link if their fingerprints differ in ``max_distance`` bits or
    fewer. Null, empty and blank texts have fingerprint zero and link like any
    other. Rows with a null id are returned with their fingerprint and the
    component of their text, which is null if no other row shares it. Repeated
    rows are returned as often as given; an empty table gives an empty table.
    """
    hashed = saved(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    classes = saved(hashed.groupBy("fingerprint").agg(F.min("id").alias("first")), "fingerprint_classes")
    reached = connected_components(fingerprint_links(classes, max_distance))
    labelled = classes.join(reached, classes["fingerprint"] == reached["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("group"))
    smallest = labelled.groupBy("group").agg(F.min("first").alias("component"))
    owners = labelled.join(smallest, "group").select("fingerprint", "component")
    return hashed.join(owners, "fingerprint").select("id", "fingerprint", "component")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(corpus_table(spark, folder, "documents"), shingle_words=4, max_distance=4)
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        F.col("component").alias("component_id"))
