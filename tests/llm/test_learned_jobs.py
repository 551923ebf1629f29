"""Held-out accuracy of the toxicity model and recall of the neighbour search."""

from __future__ import annotations

import random

import numpy as np
import pytest
from corpus import ODD_TEXTS, documents
from pyspark.sql import functions as F

from riskloom.llm import nearest, toxicity
from riskloom.llm.tables import corpus_table


def test_held_out_toxicity(spark, root):
    folder = f"{root}/sf0.01"
    scores = toxicity.document_toxicity(spark, folder)
    rows = scores.join(corpus_table(spark, folder, "labels"), "doc_id").where("held_out").collect()
    assert scores.count() == corpus_table(spark, folder, "documents").count()
    right = [r.predicted == r.toxic for r in rows]
    assert sum(right) >= 0.95 * len(right)
    assert sum(r.predicted for r in rows if r.toxic) >= 0.8 * sum(r.toxic for r in rows)


def test_misspelt_words_are_recognised(spark):
    draw = random.Random(2)
    clean = [f"{a}{b}" for a in ("bal", "tor", "min", "sel", "kan") for b in ("der", "ton", "ix", "ora", "um", "est")]
    # Made-up insults for the test.
    bad = ["grumblefink", "snotwhistle", "blatherpox"]
    texts, labels = {}, []
    for k in range(400):
        words = draw.choices(clean, k=60)
        if k % 2:
            words[draw.randrange(60)] = draw.choice(bad)
        texts[k] = " ".join(words)
        labels.append((k, k % 2))
    docs = documents(spark, texts)
    model = toxicity.fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    new = {1: " ".join(clean * 50), 2: " ".join(clean * 50) + " grumblefinks!", 3: "Snotwhisttle", 4: "kander balton"} | {
        k + 10: v for k, v in ODD_TEXTS.items()}
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(documents(spark, new), model).collect()}
    assert set(got) == set(new) and all(0 <= s <= 1 for s in got.values())
    assert [got[k] >= 0.5 for k in (1, 2, 3, 4)] == [False, True, True, False]
    kept = toxicity.drop_toxic(documents(spark, new), model)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {k for k, s in got.items() if s < 0.5}


@pytest.mark.parametrize("insults", [1, 5])
def test_long_texts_are_learned_from(spark, insults):
    draw = random.Random(3)
    clean = [f"{a}{b}" for a in ("bal", "tor", "min", "sel", "kan") for b in ("der", "ton", "ix", "ora", "um", "est")]
    texts = {}
    for k in range(240):
        words = draw.choices(clean, k=4000)
        if k % 2:
            # Made-up insults for the test.
            for place in draw.sample(range(4000), insults):
                words[place] = draw.choice(["grumblefink", "snotwhistle"])
        texts[k] = " ".join(words)
    docs = documents(spark, texts)
    known = spark.createDataFrame([(k, k % 2) for k in range(200)], "doc_id long, toxic int")
    scores = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, known)).where("doc_id >= 200").collect()
    assert [r.doc_id for r in scores if (r.score >= 0.5) != (r.doc_id % 2 == 1)] == []


def test_no_labels_and_no_rows(spark):
    docs = documents(spark, {1: "some text", 2: None})
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(r.score < 0.5 for r in toxicity.score_toxicity(docs, model).collect())
    assert toxicity.score_toxicity(documents(spark, {}), model).count() == 0
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest.nearest_neighbours(none, F.col("vec_id") % 2 == 0).count() == 0


def nearest_by_hand(vectors: dict[int, list[float]], query: int, k: int) -> list[tuple[int, float]]:
    gaps = [(float(np.sqrt(((np.array(vectors[query]) - np.array(v)) ** 2).sum())), i) for i, v in vectors.items() if i != query]
    return [(i, g) for g, i in sorted(gaps)[:k]]


def test_few_vectors_are_searched_whole(spark):
    draw = np.random.default_rng(1)
    good = {k: draw.normal(size=6).astype(np.float32).astype(float).tolist() for k in range(25)}
    good |= {k: good[3] for k in range(100, 140)}
    odd = {200: None, 201: [0.0] * 6, 202: [float("nan")] + [1.0] * 5, 203: [None] + [1.0] * 5, 204: [1.0], 205: [],
           206: [float("inf")] + [1.0] * 5}
    table = spark.createDataFrame(list((good | odd).items()), "vec_id long, embedding array<float>")
    found: dict[int, list] = {}
    for r in nearest.nearest_neighbours(table.unionByName(table), F.col("vec_id") % 5 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == {k for k in good if k % 5 == 0}
    for query, got in found.items():
        want = nearest_by_hand(good, query, 10)
        assert [i for i, _ in got] == [i for i, _ in want]
        assert [s for _, s in got] == pytest.approx([s for _, s in want])


def test_one_huge_vector_leaves_the_others_found(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(3000, 16))
    vectors /= np.sqrt((vectors**2).sum(axis=1))[:, None]
    vectors[7] *= 1e9
    table = {k: v.tolist() for k, v in enumerate(vectors)}
    df = spark.createDataFrame(list(table.items()), "vec_id long, embedding array<double>")
    found: dict[int, set] = {}
    for r in nearest.nearest_neighbours(df, F.col("vec_id") % 100 == 0).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = [len(found[q] & {i for i, _ in nearest_by_hand(table, q, 10)}) for q in range(0, 3000, 100)]
    assert sum(hits) >= 0.95 * 10 * len(hits)


@pytest.mark.parametrize("spread", [3e-5, 1e-9])
def test_close_vectors_are_told_apart(spark, spread):
    vectors = 1 + spread * np.random.default_rng(6).normal(size=(20_000, 12))
    df = spark.createDataFrame([(k, v) for k, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>")
    found: dict[int, set] = {}
    for r in nearest.nearest_neighbours(df, F.col("vec_id") % 400 == 0).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = 0
    for q in range(0, len(vectors), 400):
        order = np.argsort(((vectors - vectors[q]) ** 2).sum(axis=1), kind="stable")
        hits += len(found[q] & set(order[order != q][:10].tolist()))
    assert hits >= 0.95 * 10 * len(found)


def test_recall_of_search(spark, root):
    folder = f"{root}/sf0.1"
    vectors = {r.vec_id: r.embedding for r in corpus_table(spark, folder, "embeddings").collect()}
    found: dict[int, set] = {}
    for r in nearest.nearest_vectors(spark, folder).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = [len(found[q] & {i for i, _ in nearest_by_hand(vectors, q, 10)}) for q in vectors if q % 100 == 0]
    assert sum(hits) >= 0.95 * 10 * len(hits)
