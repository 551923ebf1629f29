"""Find phrases whose words keep together, by set-oriented mining over relations of occurrences.

Words are numbered in the order in which they occur and kept in blocks, written
once. Phrases grow by a word at a time: the occurrences of the frequent phrases of
one length are joined with those of the frequent words that follow them in the same
piece of text. The distinct pairs of every block are dealt out by their hash, packed as columns of
numbers, and counted over all blocks. Only occurrences of frequent pairs take part in the next length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.tables import corpus_table, saved

#: Characters that end a piece of text; a phrase never goes past one.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes(10 if c in PIECE_ENDS else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Words of a block; one text is never parted.
BLOCK_WORDS = 4_000_000
#: Words of a block that are joined at once.
WORDS_AT_ONCE = 500_000


def _packed(numbers: np.ndarray, kind: type = np.uint32) -> bytes:
    """Numbers compressed with their first bytes first, then their second, and so on."""
    return zstandard.compress(numbers.ravel().astype(kind).view(np.uint8).reshape(-1, np.dtype(kind).itemsize).T.tobytes())


def _unpacked(packed: bytes, kind: type = np.uint32) -> np.ndarray:
    columns = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(columns.T).view(kind).ravel()


def _together(packed: list[bytes]) -> np.ndarray:
    """Three columns of numbers from parts that were packed one by one."""
    return np.concatenate([_unpacked(part, np.int64).reshape(3, -1) for part in packed], axis=1)


def _occurrences(batches: Iterator[pa.RecordBatch], block_words: int) -> Iterator[pa.RecordBatch]:
    """The words of each language in order, as numbers into the block's list of words; 0 stands between pieces."""
    first, number = TaskContext.get().partitionId() << 32, count()

    def block(lang: str, known: dict[bytes, int], parts: list[np.ndarray]) -> pa.RecordBatch:
        codes = np.concatenate(parts)
        words = pa.array(list(known)[2:], pa.binary()).cast(pa.string())
        # Numbers 0 and 1 are the end of a piece and the gap between two blanks.
        codes = np.maximum(codes[codes != 1] - 1, 0)
        counts = np.bincount(codes, minlength=len(words) + 1)[1:]
        columns = [pa.array([first + next(number)]), pa.array([lang], pa.string()), pa.array([counts.sum()], pa.int64())]
        columns += [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x)
                    for x in (words, pa.array(counts, pa.int64()))]
        columns.append(pa.array([_packed(codes)]))
        return pa.RecordBatch.from_arrays(columns, ["block", "lang", "n", "words", "counts", "codes"])

    def opened() -> tuple[dict[bytes, int], list[np.ndarray]]:
        known: dict[bytes, int] = defaultdict(count().__next__)
        return known, [np.array([known[b"\n"], known[b""]], np.int32)]

    held, size = defaultdict(opened), 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = text.as_buffer().to_pybytes().translate(_PLAIN).replace(b"\n", b" \n ").split(b" ")
            known, parts = held[lang]
            parts.append(np.fromiter(map(known.__getitem__, words), np.int32, len(words)))
            parts.append(np.zeros(1, np.int32))
            size += len(words)
            if size >= block_words:
                yield from (block(k, *v) for k, v in held.items())
                held.clear()
                size = 0
    yield from (block(k, *v) for k, v in held.items())


def _numbers(ids: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each of the wanted ids stands in ``ids``."""
    order = np.argsort(ids)
    return order[np.searchsorted(ids, wanted, sorter=order)]


def _fields(column: pa.Array, row: int) -> list[np.ndarray]:
    structs = column[row].values
    return [structs.field(i).to_numpy(zero_copy_only=False) for i in range(structs.type.num_fields)]


def _extend(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Pairs of a frequent phrase and the frequent word after it: their ids and how often they occur in the block, packed by bucket.

    The columns are a block, its words in order, its frequent words, and its frequent phrases of two words, of three, and so on.
    """
    for batch in batches:
        for row in range(batch.num_rows):
            codes = _unpacked(batch.column(1)[row].as_py())
            numbers, ids = _fields(batch.column(2), row)
            word_ids = np.append(0, ids)
            renumbered = np.zeros(max(codes.max(), numbers.max()) + 1, np.int64)
            renumbered[numbers] = np.arange(1, len(word_ids))
            phrase_ids, width, known = word_ids, len(word_ids), []
            for column in batch.columns[3:]:
                before, after, ids = _together(column[row].as_py())
                keys = _numbers(phrase_ids, before) * width + _numbers(word_ids, after)
                order = np.argsort(keys)
                known.append(keys[order])
                phrase_ids = np.append(0, ids[order])
            stretches = [_pairs(renumbered[codes[s : s + WORDS_AT_ONCE + len(known) + 1]], known, width)
                         for s in range(0, len(codes), WORDS_AT_ONCE)]
            pairs, at = np.unique(np.concatenate([x for x, _ in stretches]), return_inverse=True)
            if not len(pairs):
                continue
            counts = np.bincount(at, np.concatenate([n for _, n in stretches])).astype(np.int64)
            columns = np.stack([phrase_ids[pairs // width], word_ids[pairs % width], counts])
            mixed = columns[:2].astype(np.uint64) * np.array([[0x9E3779B97F4A7C15], [0xC2B2AE3D27D4EB4F]], np.uint64)
            bucket = ((mixed[0] ^ (mixed[1] >> np.uint64(7))) * np.uint64(0x94D049BB133111EB) >> np.uint64(33)).astype(np.int64) % buckets
            order = np.argsort(bucket, kind="stable")
            used, starts = np.unique(bucket[order], return_index=True)
            parts = [_packed(part, np.int64) for part in np.split(columns[:, order], starts[1:], axis=1)]
            block = np.full(len(used), batch.column(0)[row].as_py())
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(block), pa.array(parts, pa.binary())], ["bucket", "block", "pairs"])


def _pairs(words: np.ndarray, known: list[np.ndarray], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs in a stretch of words and how often they occur; ``known`` has the frequent pairs of each shorter length."""
    phrases = words
    for length, keys in enumerate(known, 1):
        pairs = _joined(phrases, words, length, width)
        at = np.minimum(np.searchsorted(keys, pairs), len(keys) - 1)
        phrases = np.where(keys[at] == pairs, at + 1, 0)
    pairs = _joined(phrases, words, len(known) + 1, width)
    return np.unique(pairs[pairs > 0], return_counts=True)


def _frequent_pairs(bucket: pa.Table, least: int) -> pa.Table:
    """The pairs of a bucket that occur ``least`` times or more, with a new id: one row for each pair, and one for each block with its pairs packed."""
    parts = [_together([part]) for part in bucket["pairs"].to_pylist()]
    before, after, n = np.concatenate(parts, axis=1)
    block = np.repeat(bucket["block"].to_numpy(), [part.shape[1] for part in parts])
    order = np.lexsort((after, before))
    before, after, n, block = before[order], after[order], n[order], block[order]
    first = np.append(True, (before[1:] != before[:-1]) | (after[1:] != after[:-1]))
    totals = np.add.reduceat(n, np.flatnonzero(first))
    ids = np.where(totals >= least, (bucket["bucket"][0].as_py() << 32) + np.arange(1, len(totals) + 1), 0)
    frequent, own = totals >= least, ids[first.cumsum() - 1]
    named = [x[first][frequent] for x in (before, after)] + [ids[frequent], totals[frequent]]
    order = np.flatnonzero(own)[np.argsort(block[own > 0], kind="stable")]
    blocks, starts = np.unique(block[order], return_index=True)
    packed = [_packed(part, np.int64) for part in np.split(np.stack([before, after, own])[:, order], starts[1:], axis=1)] if len(blocks) else []
    columns = [pa.concat_arrays([pa.array(x, pa.int64()), pa.nulls(len(blocks), pa.int64())]) for x in named]
    columns.append(pa.concat_arrays([pa.nulls(len(named[0]), pa.int64()), pa.array(blocks, pa.int64())]))
    columns.append(pa.concat_arrays([pa.nulls(len(named[0]), pa.binary()), pa.array(packed, pa.binary())]))
    return pa.Table.from_arrays(columns, ["before", "after", "id", "a", "block", "pairs"])


def _joined(phrases: np.ndarray, words: np.ndarray, length: int, width: int) -> np.ndarray:
    """One number for the phrase that starts at each position and the word after it.

    It is 0 where the phrase isn't frequent or the one that starts a word later and ends with that word isn't.
    """
    left, right = phrases[: max(0, len(words) - length)], words[length:]
    return np.where((left > 0) & (phrases[1:] > 0), left * width + right, 0)


def _frequent_words(words: DataFrame, least: int) -> DataFrame:
    """The words of blocks that occur ``least`` times or more: ``block``, ``number`` and the ``id`` of the word.

    One row of each word has ``a``, how often it occurs, and ``name``, its language and text. A word has
    at most one row for each block, however often it occurs.
    """
    dealt = words.repartition("lang", "word").withColumn("own", F.monotonically_increasing_id() + 1)
    group = Window.partitionBy("lang", "word")
    counted = dealt.select("*", F.sum("n").over(group).alias("a"), F.min("own").over(group).alias("id")).where(F.col("a") >= least)
    first = F.col("own") == F.col("id")
    return saved(counted.select("block", "number", "id", F.when(first, F.col("a")).alias("a"), F.when(first, F.struct("lang", "word")).alias("name")), "frequent_words")


def frequent_phrases(docs: DataFrame, longest: int = 4, least: int = 30, lang_col: str = "lang", text_col: str = "text",
                     block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words that occur ``least`` times or more in a language, and the languages' word counts.

    The first table has ``lang``, ``size``, ``phrase`` and ``a``, the second ``lang`` and ``n``.
    """
    texts = docs.where(F.col(text_col).isNotNull()).select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    blocks = saved(texts.mapInArrow(lambda it: _occurrences(it, block_words), "block bigint, lang string, n bigint, words array<string>, counts array<bigint>, codes binary"),
                   "word_occurrences")
    words = blocks.select("lang", "block", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "word")).select(
        "lang", F.col("word.words").alias("word"), F.col("word.counts").alias("n"), "block", (F.col("at") + 1).cast("long").alias("number"))
    totals = blocks.groupBy("lang").agg(F.sum("n").alias("n"))
    # A bucket has the distinct pairs of about a quarter of a block's words.
    buckets = ceil((totals.agg(F.sum("n")).first()[0] or 1) / max(1000, block_words // 4))
    frequent = _frequent_words(words, least)
    names = [frequent.where("a is not null").select("id", "name.lang", F.col("name.word").alias("phrase"), "a")]
    by_block = frequent.groupBy("block").agg(F.collect_list(F.struct("number", "id")).alias("words"))
    state = blocks.select("block", "codes").join(by_block, "block")
    for size in range(2, longest + 1):
        pairs = state.mapInArrow(partial(_extend, buckets=buckets), "bucket bigint, block bigint, pairs binary")
        frequent = saved(pairs.groupBy("bucket").applyInArrow(
            lambda bucket: _frequent_pairs(bucket, least), "before bigint, after bigint, id bigint, a bigint, block bigint, pairs binary"), "frequent_pairs")
        head = names[-1].select(F.col("id").alias("before"), "lang", F.col("phrase").alias("head"))
        tail = names[0].select(F.col("id").alias("after"), F.col("phrase").alias("tail"))
        named = frequent.where("a is not null").drop("block", "pairs").join(head, "before").join(tail, "after")
        names.append(saved(named.select("id", "lang", F.concat_ws(" ", "head", "tail").alias("phrase"), "a"), "phrase_names"))
        state = state.join(frequent.where("block is not null").groupBy("block").agg(F.collect_list("pairs").alias(f"phrases{size}")), "block")
    every = [x.select("lang", F.lit(size).alias("size"), "phrase", "a") for size, x in enumerate(names, 1)]
    return reduce(DataFrame.unionByName, every), totals


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, top: int = 2000, lang_col: str = "lang",
                 text_col: str = "text", block_words: int = BLOCK_WORDS) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    A phrase of two words or more is cut in two wherever it can be; ``l`` and ``r`` are the counts of the two parts
    at the cut with the lowest ``score``, 2,000,000 times the phrase's count ``a`` over their sum. A phrase that
    four fifths of its occurrences or more share with one longer phrase is left out. Words are parted by blanks
    and compared with A-Z lower-cased; a null language is ``und``. Null and empty texts
    have no words. Repeated rows count each time. An empty table gives an empty table.
    """
    frequent, totals = frequent_phrases(docs, longest, least, lang_col, text_col, block_words)
    frequent = saved(frequent, "frequent_phrases")
    candidates = frequent.where("size > 1").withColumn("words", F.split("phrase", " "))

    def part(first: Column | int, length: Column) -> Column:
        return F.array_join(F.slice("words", first, length), " ")

    cuts = candidates.select("lang", "phrase", "size", "a", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(1, F.col("k")).alias("head"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    left = frequent.select("lang", F.col("phrase").alias("head"), F.col("a").alias("l"))
    right = frequent.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r"))
    score = F.expr("2000000 * cast(a as decimal(20, 0)) div (cast(l as decimal(20, 0)) + r)").alias("score")
    scored = cuts.join(left, ["lang", "head"]).join(right, ["lang", "rest"]).select("lang", "phrase", "a", score, "k", "l", "r")
    scored = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("worst"))
    # Every shorter phrase inside a longer one, with the count of the commonest that holds it.
    inner = candidates.where("size > 2").select("lang", "a", "words", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("k"))
    inner = inner.select("lang", "a", "words", "k", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("k") + 1)).alias("first"))
    inner = inner.groupBy("lang", part(F.col("first"), F.col("k")).alias("phrase")).agg(F.max("a").alias("within"))
    kept = scored.join(inner, ["lang", "phrase"], "left").where("within is null or 100 * within < 80 * a")
    order = Window.partitionBy("lang").orderBy(F.desc("worst.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "worst.l", "worst.r", "n", "worst.score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of every language of a folder's documents."""
    return collocations(corpus_table(spark, folder, "documents").select("lang", "text"))
