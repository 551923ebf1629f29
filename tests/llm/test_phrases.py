"""Phrase mining against plain counting of every phrase."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from corpus import ODD_TEXTS, documents

from riskloom.llm.phrases import _extend, _packed, _together, collocations, document_collocations


def plain_collocations(rows, least, top, longest=4):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for n in range(1, longest + 1):
                counts.setdefault(lang, Counter()).update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {p[i : i + n] for p, a in found.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
                   if 100 * a >= 80 * f[p[i : i + n]]}
        kept = []
        for p, a in found.items():
            if p not in covered:
                score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(kept)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_words", [7, 300, 10**6])
def test_equals_plain_counting(spark, block_words):
    random = np.random.default_rng(5)
    vocabulary = np.array(["of", "the", "Of", "é", "再见", "x1", "a\tb", "a.b", "end!", "one  two", "\n", "nb sp", "\x00"])
    texts = [" ".join(random.choice(vocabulary, random.integers(0, 40), p=random.dirichlet(np.ones(13)))) for _ in range(300)]
    rows = [("en" if k % 3 else None, t) for k, t in enumerate(texts)] + [("en", t) for t in ODD_TEXTS.values() if t != ODD_TEXTS[10]]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, text string, block long, n int").repartition(3)
    got = collocations(docs, least=4, top=60, block_words=block_words)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows, 4, 60)


def test_tables_without_phrases(spark):
    docs = documents(spark, ODD_TEXTS)
    assert collocations(docs.where("false")).count() == 0
    assert collocations(docs.where("text is null or text = ''")).count() == 0
    assert [r.phrase for r in collocations(docs.where("doc_id in (3, 10)")).collect()] == ["word word word word"]


def test_registered_job_equals_plain_counting(spark, root):
    folder = os.path.join(root, "odd")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("lang", "text").collect()]
    assert sorted(map(tuple, document_collocations(spark, folder).collect())) == plain_collocations(rows, 30, 2000)


def test_pairs_of_a_block_are_packed_by_bucket():
    words = np.arange(1, 1001)
    frequent = pa.array([[{"number": int(w), "id": int(w) + 7} for w in words]], pa.list_(pa.struct({"number": pa.int64(), "id": pa.int64()})))
    block = pa.RecordBatch.from_arrays([pa.array([5]), pa.array([_packed(words)]), frequent], ["block", "codes", "words"])
    rows = [row for batch in _extend(iter([block]), 3) for row in batch.to_pylist()]
    assert [(r["bucket"], r["block"]) for r in rows] == [(0, 5), (1, 5), (2, 5)]
    pairs = _together([r["pairs"] for r in rows])
    assert sorted(map(tuple, pairs.T.tolist())) == [(w + 7, w + 8, 1) for w in range(1, 1000)]
