"""Drop lines that repeat across documents, keeping them in the first document that has them.

Two Bloom filters, one for line hashes seen once and one for those seen twice,
are built inside each task and merged. Only lines found in the second filter
are suspected repeats; they alone are shuffled, confirmed by a 128-bit hash and
traced to the smallest document id that holds them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.tables import corpus_table, saved

#: Bits of a filter for each line, and the most bits a filter may have (32 MB). Beyond that more lines are
#: suspected and shuffled, and the result stays the same.
BITS_PER_LINE = 16
MAX_FILTER_BITS = 1 << 28
SEGMENT_BITS = 1 << 19


def line_key(line: bytes) -> bytes:
    """What makes two lines equal: the line without outer ASCII white space, A-Z lower-cased."""
    return line.strip().lower()


def _digest(line: bytes, min_chars: int) -> bytes | None:
    key = line_key(line)
    if len(key) < min_chars or (len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars):
        return None
    return xxhash.xxh3_128_digest(key)


def _hash_lines(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests, ends = [], [0]
        for text in batch.column(1):
            found = {_digest(x, min_chars) for x in text.as_buffer().to_pybytes().split(b"\n")} - {None}
            digests.extend(sorted(found))
            ends.append(len(digests))
        halves = np.frombuffer(b"".join(digests), dtype=np.int64).reshape(-1, 2)
        offsets = pa.array(ends, pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(np.ascontiguousarray(halves[:, i]))) for i in (0, 1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), *lists], ["id", "high", "low"])


def _positions(high: np.ndarray, low: np.ndarray, bits: int) -> np.ndarray:
    """Two bit positions for each hash."""
    mask = np.uint64(bits - 1)
    return np.stack([high.view(np.uint64) & mask, low.view(np.uint64) & mask])


def _bit_test(bitmap: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return ((bitmap[positions >> np.uint64(3)] >> (positions & np.uint64(7)).astype(np.uint8)) & 1).all(axis=0)


def _bit_set(bitmap: np.ndarray, positions: np.ndarray) -> None:
    flat = positions.ravel()
    np.bitwise_or.at(bitmap, flat >> np.uint64(3), np.uint8(1) << (flat & np.uint64(7)).astype(np.uint8))


def _partial_filters(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """The once-seen and twice-seen filters of one task, cut into segments; empty segments are left out."""
    once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
    for batch in batches:
        high, low = (batch.column(i).flatten().to_numpy(zero_copy_only=False) for i in (0, 1))
        pairs, counts = np.unique(np.stack([high, low], axis=1), axis=0, return_counts=True)
        if not len(pairs):
            continue
        at = _positions(np.ascontiguousarray(pairs[:, 0]), np.ascontiguousarray(pairs[:, 1]), bits)
        _bit_set(twice, at[:, (counts > 1) | _bit_test(once, at)])
        _bit_set(once, at)
    size = min(bits, SEGMENT_BITS) // 8
    for k in range(0, bits // 8, size):
        if once[k : k + size].any():
            yield pa.RecordBatch.from_arrays(
                [pa.array([k // size], pa.int32()), pa.array([once[k : k + size].tobytes()]),
                 pa.array([twice[k : k + size].tobytes()])],
                ["segment", "once", "twice"],
            )


def _merge_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge segments as they stream in: what two tasks have seen once has been seen twice."""
    state: dict[int, list[np.ndarray]] = {}
    for batch in batches:
        for k, one, two in zip(*(batch.column(i) for i in range(3)), strict=True):
            one, two = (np.frombuffer(x.as_buffer(), np.uint8) for x in (one, two))
            if (k := k.as_py()) in state:
                once, twice = state[k]
                twice |= two | (once & one)
                once |= one
            else:
                state[k] = [one.copy(), two.copy()]
    for k, (_, twice) in state.items():
        if twice.any():
            yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([twice.tobytes()])],
                                             ["segment", "twice"])


def twice_seen_filter(hashes: DataFrame, max_bits: int = MAX_FILTER_BITS) -> np.ndarray:
    """Bitmap of the hashes that at least two rows of (``high``, ``low``) lists hold, and a few others by chance."""
    lines = hashes.agg(F.sum(F.size("high"))).first()[0] or 0
    bits = 1 << max(12, min(max_bits.bit_length() - 1, int(lines * BITS_PER_LINE).bit_length()))
    parts = hashes.select("high", "low").mapInArrow(
        lambda it: _partial_filters(it, bits), "segment int, once binary, twice binary")
    merged = parts.repartition("segment").mapInArrow(_merge_filters, "segment int, twice binary")
    size = min(bits, SEGMENT_BITS) // 8
    bitmap = np.zeros(bits // 8, np.uint8)
    for row in merged.toLocalIterator():
        bitmap[row.segment * size : (row.segment + 1) * size] = np.frombuffer(row.twice, np.uint8)
    return bitmap


def _suspects(batches: Iterator[pa.RecordBatch], bitmap: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column(1)
        high, low = (batch.column(i).flatten() for i in (1, 2))
        at = _positions(high.to_numpy(zero_copy_only=False), low.to_numpy(zero_copy_only=False), len(bitmap) * 8)
        keep = pa.array(np.flatnonzero(_bit_test(bitmap, at)))
        owner = pa.array(np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy())))
        yield pa.RecordBatch.from_arrays([batch.column(0).take(owner.take(keep)), high.take(keep), low.take(keep)],
                                         ["id", "high", "low"])


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10) -> DataFrame:
    """The lines each document loses: ``id`` and ``dropped``, a list of 128-bit line hashes as (high, low)."""
    spark = docs.sparkSession
    texts = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    hashes = saved(texts.mapInArrow(lambda it: _hash_lines(it, min_chars),
                                    f"id {kind}, high array<bigint>, low array<bigint>"), "line_hashes")
    bitmap = spark.sparkContext.broadcast(twice_seen_filter(hashes))
    suspects = saved(hashes.mapInArrow(lambda it: _suspects(it, bitmap.value), f"id {kind}, high bigint, low bigint"),
                     "line_suspects")
    firsts = suspects.groupBy("high", "low").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    # Both sides of the join come from files, so Spark can split a line that most documents have among tasks.
    firsts = saved(firsts.where(F.col("first") != F.col("last")).drop("last"), "line_firsts")
    later = suspects.join(firsts, ["high", "low"]).where(F.col("id") != F.col("first"))
    return later.groupBy("id").agg(F.collect_set(F.struct("high", "low")).alias("dropped"))


def _keep_lines(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, lines, losses = [], [], []
        for text, dropped in zip(batch.column("_text"), batch.column("_dropped"), strict=True):
            if not text.is_valid:
                kept.append(None)
                lines.append(1)
                losses.append(0)
                continue
            parts = text.as_buffer().to_pybytes().split(b"\n")
            stay = parts
            if dropped.is_valid:
                pairs = dropped.values
                gone = np.stack([pairs.field(i).to_numpy() for i in (0, 1)], axis=1).tobytes()
                gone = {gone[i : i + 16] for i in range(0, len(gone), 16)}
                stay = [x for x in parts if _digest(x, min_chars) not in gone]
            kept.append(b"\n".join(stay))
            lines.append(len(parts))
            losses.append(len(parts) - len(stay))
        yield pa.RecordBatch.from_arrays(
            [batch.column("_row"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(lines, pa.int64()),
             pa.array(losses, pa.int64())],
            ["_row", "_kept", "_lines", "_losses"],
        )


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10,
                        lines_col: str | None = None, dropped_col: str | None = None) -> DataFrame:
    """``docs`` without the lines that an earlier document has too; all other columns stay as they are.

    Lines are equal if they differ in outer ASCII white space and the case of
    A-Z only; those under ``min_chars`` code points always stay. The smallest
    id that holds a repeated line keeps it, every time it has it. Line counts
    before dropping and of dropped lines are added under the names given.
    A null text stays null and counts as one empty line. Rows with a null id
    stay unchanged and have no effect on others; rows with equal ids are parts
    of one document. An empty table gives an empty table.
    """
    dropped = repeated_lines(docs, id_col, text_col, min_chars)
    others = [c for c in docs.columns if c != text_col]
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"),
                       F.struct(*[F.col(f"`{c}`") for c in others]).alias("_row"))
    rows = rows.join(dropped, rows["_id"] == dropped["id"], "left").select(
        "_row", "_text", F.col("dropped").alias("_dropped"))
    row_type = rows.schema["_row"].dataType.simpleString()
    out = rows.mapInArrow(lambda it: _keep_lines(it, min_chars),
                          f"_row {row_type}, _kept string, _lines bigint, _losses bigint")
    columns = [F.col("_kept").alias(c) if c == text_col else F.col(f"_row.`{c}`") for c in docs.columns]
    counts = [F.col(a).alias(b) for a, b in (("_lines", lines_col), ("_losses", dropped_col)) if b]
    return out.select(*columns, *counts)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts before dropping, dropped lines and the digest of the kept text of every document."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    kept = drop_repeated_lines(docs, lines_col="n_lines", dropped_col="n_dropped")
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
