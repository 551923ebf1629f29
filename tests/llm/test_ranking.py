"""Dual-tree search against scoring every document for every item."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from corpus import ODD_TEXTS, documents

from riskloom.llm import ranking

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, items, k=10):
    vectors = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    vectors = [(doc_id, c, sum(c.values())) for doc_id, c in vectors if c]
    count, length = len(vectors), sum(n for *_, n in vectors)
    df = Counter(t for _, c, _ in vectors for t in c)
    out = []
    for item_id, text in items:
        scored = []
        for doc_id, c, n in vectors:
            m = 25 + 75 * n * count // length
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms_of(text) if t in c)
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        out += [(item_id, rank, doc_id, -s) for rank, (s, _, _, doc_id) in enumerate(sorted(scored, key=lambda x: x[:3])[:k], 1)]
    return sorted(out, key=str)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("limit", [None, 6])
def test_equals_plain_scoring(spark, monkeypatch, limit):
    if limit:  # several searches, and trees of many levels
        monkeypatch.setattr(ranking, "ITEMS", limit)
        monkeypatch.setattr(ranking, "LEAF", 2)
        monkeypatch.setattr(ranking, "DOCS", 100)
    random = np.random.default_rng(3)
    words = np.array([f"w{i}" for i in range(80)] + ["Ünï", "x-y", "A", "a"])
    chance = 1 / np.arange(1, 85)
    draw = lambda most: " ".join(random.choice(words, random.integers(0, most), p=chance / chance.sum()))
    docs = [(k, draw(60)) for k in range(700)]
    docs += [(900 + k, docs[5][1]) for k in range(40)] + [(None, docs[5][1]), (3, "w7 w7"), (3, "w7 w7")] + [(2000 + k, t) for k, t in ODD_TEXTS.items()]
    items = [(k, draw(12)) for k in range(20)] + [(50, docs[5][1]), (51, None), (52, ""), (53, "none of these"), (54, "word one two"), (None, "w7 w7 w70")]
    left = spark.createDataFrame([(*r, 1, 2) for r in docs], "doc_id long, text string, item long, score int").repartition(3)
    right = spark.createDataFrame([(*r, 1, 2) for r in items], "item_id long, text string, id long, rank int")
    got = ranking.rank_documents(left, right)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert rows(got) == plain_ranking(docs, items)


def test_without_items_or_documents(spark):
    docs = documents(spark, ODD_TEXTS)
    items = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    assert ranking.rank_documents(docs, items.where("false")).count() == 0
    assert ranking.rank_documents(docs.where("false"), items).count() == 0


def test_registered_job_equals_plain_scoring(spark, root):
    folder = os.path.join(root, "odd")
    read = lambda name, *columns: [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(*columns).collect()]
    want = plain_ranking(read("documents", "doc_id", "text"), read("benchmark", "item_id", "text"))
    assert rows(ranking.ranked_documents(spark, folder)) == want
