"""Pack documents into training sequences of several permitted lengths.

Documents, longest first, go into the open sequence that they fill best. Where
none has room, a new sequence is opened. Its length is the one that costs least
for each token that the documents still to come can put into it. In the end each
sequence shrinks to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.tables import corpus_table, saved, word_count

LENGTHS = (512, 1024, 2048, 4096)
#: Documents that one task packs. Each task leaves a few part-filled sequences, one in thousands.
DOCS_PER_TASK = 50_000
#: Cost of a sequence beside its tokens, in tokens; and the length at which attention costs as much as all else.
SEQUENCE_COST, ATTENTION_LENGTH = 64, 8192


def sequence_cost(length: int) -> float:
    """Cost of training on one sequence of that length, padding included, in tokens of a short sequence."""
    return SEQUENCE_COST + length * (1 + length / ATTENTION_LENGTH)


class _Unplanned:
    """Documents to come that no open sequence counts on: how many there are of each size."""

    def __init__(self, sizes: np.ndarray):
        self.counts = np.bincount(sizes).tolist()
        self.present = sum(1 << size for size in np.unique(sizes).tolist())

    def take(self, size: int, count: int = 1) -> None:
        self.counts[size] = max(0, self.counts[size] - count)
        if not self.counts[size]:
            self.present &= ~(1 << size)

    def filling(self, room: int) -> list[tuple[int, int]]:
        """Sizes and counts that fill ``room``, each time the largest that fits."""
        found, below = [], room
        while fitting := self.present & ((1 << (min(room, below) + 1)) - 1):
            size = fitting.bit_length() - 1
            count = min(self.counts[size], room // size)
            found.append((size, count))
            room -= size * count
            below = size - 1
        return found

    def open(self, size: int, lengths: tuple[int, ...]) -> int:
        """Length of the sequence to open for a document of that size; what will fill it is planned for it."""
        self.take(size)
        plans = []
        for length in lengths[bisect_left(lengths, size):]:
            filling = self.filling(length - size)
            held = size + sum(s * n for s, n in filling)
            plans.append((sequence_cost(lengths[bisect_left(lengths, held)]) / held, length, filling))
        _, length, filling = min(plans)
        for s, n in filling:
            self.take(s, n)
        return length


def best_fit(sizes: np.ndarray, lengths: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence number and offset for each size, and the permitted length of each sequence.

    Sizes are positive and at most the longest permitted length. Opening sequences of one length only is
    tried too, for each length that holds all documents, and the cheapest packing is taken.
    """
    if not len(sizes):
        return (np.zeros(0, np.int64),) * 3
    permitted = np.array(lengths)
    packings = []
    for openings in dict.fromkeys([lengths, *((n,) for n in lengths if n >= sizes.max())]):
        bins, offsets, used = _fill(sizes, openings)
        shrunk = permitted[np.searchsorted(permitted, used)]
        packings.append((sum(map(sequence_cost, shrunk.tolist())), len(packings), (bins, offsets, shrunk)))
    return min(packings)[2]


def _fill(sizes: np.ndarray, lengths: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Sequence number and offset for each size, and what each sequence holds, where ``lengths`` may be opened."""
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    room_of, used = [[] for _ in range(lengths[-1] + 1)], []
    open_rooms = 0  # a bit for each free room that some open sequence has
    unplanned = _Unplanned(sizes)
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = open_rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            k = room_of[room].pop()
            if not room_of[room]:
                open_rooms ^= 1 << room
        else:
            k = len(used)
            room = unplanned.open(size, lengths)
            used.append(0)
        bins[i], offsets[i] = k, used[k]
        used[k] += size
        if room > size:
            room_of[room - size].append(k)
            open_rooms |= 1 << (room - size)
    return bins, offsets, used


def _pack(batches: Iterator[pa.RecordBatch], lengths: tuple[int, ...]) -> Iterator[pa.RecordBatch]:
    table = list(batches)
    if not table:
        return
    table = pa.Table.from_batches(table).combine_chunks()
    tokens, most = table.column("tokens").to_numpy(), lengths[-1]
    pieces = -(-tokens // most)
    doc = np.repeat(np.arange(len(tokens)), pieces)
    piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    sizes = np.minimum(most, tokens[doc] - piece * most)
    bins, offsets, capacity = best_fit(sizes, lengths)
    order = np.lexsort((offsets, bins))
    ids = table.column("id").combine_chunks().take(pa.array(doc[order]))
    first = TaskContext.get().partitionId() << 32
    columns = [bins[order] + first, capacity[bins[order]], offsets[order]]
    for k in range(0, len(order), 10_000):
        end = min(k + 10_000, len(order))
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(c[k:end].astype(np.int64)) for c in columns), ids[k:end] if isinstance(ids, pa.Array) else ids.slice(k, end - k).combine_chunks(),
             pa.array((piece[order][k:end] * most).astype(np.int64)), pa.array(sizes[order][k:end].astype(np.int64))],
            ["sequence", "length", "position", "id", "start", "tokens"])


def pack_sequences(docs: DataFrame, id_col: str, tokens_col: str, lengths: tuple[int, ...] = LENGTHS,
                   docs_per_task: int = DOCS_PER_TASK) -> DataFrame:
    """One row for each document, or for each piece of one longer than the longest permitted length.

    ``sequence`` and its ``length``; ``position`` in the sequence; ``id``;
    ``start`` and ``tokens``: which tokens of the document lie there. Only ids
    and token counts move, never texts. Documents of null or no tokens
    take no room and are left out. Rows with equal or null ids are packed one by one.
    An empty table gives an empty table.
    """
    lengths = tuple(sorted(lengths))
    rows = docs.select(F.col(id_col).alias("id"), F.col(tokens_col).cast("long").alias("tokens")).where("tokens > 0")
    rows = saved(rows, "packing_sizes")
    parts = max(1, -(-rows.count() // docs_per_task))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.repartition(parts).mapInArrow(
        lambda it: _pack(it, lengths),
        f"sequence bigint, length bigint, position bigint, id {kind}, start bigint, tokens bigint")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack a table of documents, measured in words and one end mark each."""
    sized = docs.select("doc_id", (word_count(F.col("text")) + 1).alias("tokens"))
    return pack_sequences(sized, "doc_id", "tokens").withColumnRenamed("id", "doc_id")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences that hold every word of every document."""
    return pack_documents(corpus_table(spark, folder, "documents"))
