"""Toxicity scores from subword embeddings, averaged and classified by a linear softmax.

A word is the bag of its character n-grams, so misspellings share most of a known
word's vectors. Embeddings and classifier are trained together in NumPy on a
bounded sample of labelled texts. A text is scored by its most toxic short
passage, so a single insult counts in a text of any length.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.tables import corpus_table, saved

BUCKETS, DIMENSIONS, NGRAMS = 1 << 16, 12, (3, 4, 5)
MARKS = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum())
#: Words of a passage.
PASSAGE = 8
#: Bounds of the training sample: texts of each label, and characters of a text. Longer texts are searched whole
#: for the passages that most likely make them toxic; these are learned from, and random others.
SAMPLE, SAMPLE_CHARS, SUSPECTS = 2500, 12_000, 8
#: Random passages of each label in a round of training.
PASSAGES = 6000
#: Words whose sums a task keeps at a time.
CACHE = 400_000


def subwords(word: str) -> list[int]:
    """Buckets of a word's n-grams and of the word itself, without punctuation around it; very long words are taken in parts."""
    if len(word) > 64:
        return [b for k in range(0, len(word), 64) for b in subwords(word[k : k + 64])]
    marked = f"<{word.strip(MARKS)}>"
    grams = [marked[i : i + n] for n in NGRAMS for i in range(len(marked) - n + 1)]
    return [zlib.crc32(g.encode()) % BUCKETS for g in (marked, *grams)]


@dataclass
class ToxicityModel:
    """What each bucket adds to the log-odds of a passage, and the line that turns log-odds into a score."""

    gain: np.ndarray
    slope: float
    offset: float

    def score(self, odds: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (odds - self.offset), -40, 40)))


@dataclass
class _Bags:
    """Words of the sample's texts as numbers, their subwords, and where passages and texts start."""

    words: np.ndarray
    first_sub: np.ndarray
    subs: np.ndarray
    passages: np.ndarray
    texts: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> _Bags:
        known: dict[str, int] = {}
        words, passages, starts = [], [], []
        for text in texts:
            found = text.lower().split() or [""]
            starts.append(len(passages))
            passages.extend(range(len(words), len(words) + len(found), PASSAGE))
            words.extend([known.setdefault(w, len(known)) for w in found])
        bags = [subwords(w) for w in known]
        ends = np.cumsum([0, *map(len, bags)])
        return cls(np.array(words), ends, np.fromiter((b for bag in bags for b in bag), np.int64, ends[-1]),
                   np.array(passages), np.array(starts))

    def odds(self, gain: np.ndarray) -> np.ndarray:
        """Mean gain of each passage."""
        sums, sizes = np.add.reduceat(gain[self.subs], self.first_sub[:-1]), np.diff(self.first_sub)
        return np.add.reduceat(sums[self.words], self.passages) / np.add.reduceat(sizes[self.words], self.passages)

    def members(self, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Subword buckets of some passages, and the number of the passage for each."""
        ends = np.append(self.passages, len(self.words))
        counts = ends[passages + 1] - ends[passages]
        words = self.words[_ranges(ends[passages], counts)]
        sizes = self.first_sub[words + 1] - self.first_sub[words]
        return self.subs[_ranges(self.first_sub[words], sizes)], np.repeat(np.repeat(np.arange(len(passages)), counts), sizes)


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def train(texts: list[str], labels: np.ndarray, rounds: int = 10, opening: int = 4, seed: int = 7) -> ToxicityModel:
    """Learn from labelled texts.

    In the ``opening`` rounds random passages stand for a text; later its most toxic one does, beside random clean ones.
    """
    random, bags = np.random.default_rng(seed), _Bags.of(texts)
    last = np.append(bags.texts[1:], len(bags.passages))
    embeddings = random.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    weights = random.normal(0, 0.1, (DIMENSIONS, 2))
    state = [[np.zeros_like(x), np.zeros_like(x)] for x in (embeddings, weights)]
    step = 0
    for turn in range(rounds):
        drawn = [random.choice(np.flatnonzero(labels == k), PASSAGES) for k in (0, 1) if (labels == k).any()]
        drawn = np.concatenate(drawn[: 1 if turn >= opening else 2])
        chosen = (bags.texts[drawn] + random.random(len(drawn)) * (last - bags.texts)[drawn]).astype(np.int64)
        goal = labels[drawn]
        if turn >= opening:
            odds = bags.odds(embeddings @ (weights[:, 1] - weights[:, 0]))
            top = np.lexsort((odds, np.repeat(np.arange(len(texts)), last - bags.texts)))[last - 1]
            again = np.tile(top, max(1, PASSAGES // (2 * len(top))))
            chosen, goal = np.append(chosen, again), np.append(goal, np.tile(labels, len(again) // len(top)))
        order = random.permutation(len(chosen))
        for k in range(0, len(order), 256):
            part = order[k : k + 256]
            buckets, owner = bags.members(chosen[part])
            sizes = np.bincount(owner, minlength=len(part))[:, None]
            used, where = np.unique(buckets, return_inverse=True)
            rows = embeddings[buckets]
            mean = np.add.reduceat(rows, np.flatnonzero(np.diff(owner, prepend=-1))) / sizes
            logits = mean @ weights
            error = np.exp(logits - logits.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(part)), goal[part]] -= 1
            back = (error @ weights.T / sizes)[owner]
            slopes = np.stack([np.bincount(where, back[:, j], len(used)) for j in range(DIMENSIONS)], axis=1)
            step += 1
            for (first, second), values, at, slope in ((state[0], embeddings, used, slopes),
                                                       (state[1], weights, slice(None), mean.T @ error)):
                first[at] = 0.9 * first[at] + 0.1 * slope
                second[at] = 0.99 * second[at] + 0.01 * slope**2
                values[at] -= 0.03 * first[at] / (np.sqrt(second[at]) + 1e-8)
    gain = embeddings @ (weights[:, 1] - weights[:, 0])
    most = np.maximum.reduceat(bags.odds(gain), bags.texts)
    return ToxicityModel(gain.astype(np.float32), *_calibrate(most, labels))


def _calibrate(odds: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset so that 0.5 lies midway between the bulk of clean and of toxic texts."""
    if labels.min() == labels.max():
        return 1.0, float(odds.max() + 1 if labels.max() == 0 else odds.min() - 1)
    order = np.argsort(odds)
    sorted_labels = labels[order]
    # Errors of a cut below each text: toxic texts under it and clean ones over it, clean ones counting three times.
    wrong = np.cumsum(np.append(0, sorted_labels)) + 3 * np.append(np.cumsum((1 - sorted_labels)[::-1])[::-1], 0)
    best = np.flatnonzero(wrong == wrong.min())
    edges = np.concatenate([[odds.min() - 1], odds[order], [odds.max() + 1]])
    offset = (edges[best[0]] + edges[best[-1] + 1]) / 2
    spread = np.median(odds[labels == 1]) - np.median(odds[labels == 0])
    return float(8 / max(spread, 1e-6)), float(offset)


def _parts(text: str) -> list[str]:
    """Lower-cased words; very long ones are parted as for their subwords, so every passage is short."""
    return [w[i : i + 64] for w in text.lower().split() for i in range(0, len(w), 64)] or [""]


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each bucket, how many clean and how many toxic texts of the task have it."""
    counts = np.zeros((2, BUCKETS), np.int64)
    known: dict[str, list[int]] = {}
    for batch in batches:
        for label, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            words = set(_parts(text))
            if len(known) > CACHE:
                known.clear()
            known.update((w, subwords(w)) for w in words.difference(known))
            counts[label, list({b for w in words for b in known[w]})] += 1
    found = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(found), *map(pa.array, counts[:, found])], ["bucket", "clean", "toxic"])


def label_odds(texts: DataFrame, prior: float = 5.0) -> np.ndarray:
    """Log-odds of each bucket by how many toxic and clean texts (``_label``, ``_text``) have it."""
    rows = texts.select(F.col("_label").cast("int"), "_text").mapInArrow(_count_buckets, "bucket long, clean long, toxic long")
    counts = np.zeros((BUCKETS, 2))
    for bucket, *seen in rows.groupBy("bucket").agg(F.sum("clean"), F.sum("toxic")).collect():
        counts[bucket] = seen
    # The most frequent bucket is in nearly all texts, so it tells how many there are of each label.
    sizes = np.maximum(counts.max(axis=0), 1)
    rates = counts * (sizes.min() / sizes) + prior
    return np.log(rates[:, 1] / rates[:, 0]).astype(np.float32)


def _draw_passages(batches: Iterator[pa.RecordBatch], gain: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Replace each long text by passages of it, in their order, of ``SAMPLE_CHARS`` characters at most.

    All passages are weighed by ``gain``. Of toxic texts the ``SUSPECTS`` heaviest stay and as many random ones, as most
    of their passages are clean; of clean texts, random ones fill the room.
    """
    for batch in batches:
        texts, labels = batch.column(2).to_pylist(), batch.column(1).to_pylist()
        for k, text in enumerate(texts):
            if len(text) > SAMPLE_CHARS:
                words = _parts(text)
                passages = [" ".join(words[i : i + PASSAGE]) for i in range(0, len(words), PASSAGE)]
                odds = _passage_odds(words, gain, {})
                heavy = np.argsort(-odds, kind="stable")[:SUSPECTS]
                order = np.random.default_rng(len(text)).permutation(len(passages))
                order = np.concatenate([heavy, order[~np.isin(order, heavy)]])[: 2 * SUSPECTS if labels[k] else None]
                sizes = np.array([len(passages[i]) + 1 for i in order])
                texts[k] = " ".join(passages[i] for i in np.sort(order[np.cumsum(sizes) <= SAMPLE_CHARS]))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], batch.schema.names)


def _passage_odds(words: list[str], gain: np.ndarray, known: dict[str, complex]) -> np.ndarray:
    """Mean gain of each passage; ``known`` keeps the sums of words met before."""
    if len(known) > CACHE:
        known.clear()
    for word in set(words).difference(known):
        bag = subwords(word)
        known[word] = complex(gain[bag].sum(), len(bag))
    sums = np.fromiter(map(known.__getitem__, words), np.complex128, len(words))
    sums = np.add.reduceat(sums, np.arange(0, len(words), PASSAGE))
    return sums.real / sums.imag


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", sample: int = SAMPLE) -> ToxicityModel:
    """Train on up to ``sample`` texts of each label, the same ones on every run.

    Rows with a null id or label are not learned from. Without labelled texts every text scores under 0.5.
    Long texts are searched whole and learned from by the passages found; the line between clean and toxic is
    set by the scores of whole texts.
    """
    spark = docs.sparkSession
    known = labels.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label"))
    drawn = [known.where(F.col("_label") == k).orderBy(F.xxhash64("_id"), "_id").limit(sample).collect() for k in (0, 1)]
    ids = spark.createDataFrame([tuple(r) for part in drawn for r in part], known.schema)
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    texts = saved(texts.join(F.broadcast(ids), "_id").select("_id", "_label", "_text"), "labelled_texts")
    odds = spark.sparkContext.broadcast(label_odds(texts))
    drawn = texts.mapInArrow(lambda it: _draw_passages(it, odds.value), texts.schema)
    rows = sorted((r["_id"], r["_label"], r["_text"]) for r in drawn.collect())
    if not rows:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 1.0, 1.0)
    model = train([r[2] for r in rows], np.array([r[1] for r in rows], np.int64))
    if not texts.where(F.length("_text") > SAMPLE_CHARS).isEmpty():
        gain = spark.sparkContext.broadcast(model.gain)
        kind = texts.schema["_label"].dataType.simpleString()
        odds = sorted(tuple(r) for r in texts.select("_label", "_text").mapInArrow(
            lambda it: _score_texts(it, gain.value, lambda x: x), f"_row {kind}, _score double").collect())
        model.slope, model.offset = _calibrate(np.array([x for _, x in odds]), np.array([k for k, _ in odds], np.int64))
    return model


def _score_texts(batches: Iterator[pa.RecordBatch], gain: np.ndarray,
                 score: Callable[[np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
    known: dict[str, complex] = {}
    for batch in batches:
        odds = np.zeros(batch.num_rows)
        for k, text in enumerate(batch.column(1).to_pylist()):
            odds[k] = _passage_odds(text.lower().split() or [""], gain, known).max()
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score(odds))], ["_row", "_score"])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` without the text, and ``score`` from 0 to 1, which replaces a column of that name.

    Only the text counts. Null and empty texts have the score of no words.
    """
    return _scored(docs, model, F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in (text_col, score_col)]),
                   text_col, score_col)


def _scored(docs: DataFrame, model: ToxicityModel, carried: Column, text_col: str, score_col: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(carried.alias("_row"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    kind = rows.schema["_row"].dataType.simpleString()
    return rows.mapInArrow(lambda it: _score_texts(it, shared.value.gain, shared.value.score), f"_row {kind}, _score double").select(
        "_row.*", F.col("_score").alias(score_col))


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score under ``threshold``, with all their columns."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    scored = _scored(docs.select(row.alias("_all"), F.col(text_col).alias("_body")), model, F.struct("_all"), "_body", "_s")
    return scored.where(F.col("_s") < threshold).select("_all.*")


def training_labels(labels: DataFrame) -> DataFrame:
    """Labels to learn from; one id in five is held out."""
    return labels.where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, training_labels(corpus_table(spark, folder, "labels")))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                              (F.col("score") >= 0.5).cast("int").alias("predicted"))
