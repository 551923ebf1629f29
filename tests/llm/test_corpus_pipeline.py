"""Stages of the corpus pipeline on rows whose ids don't tell them apart."""

from __future__ import annotations

import random

import corpus_pipeline
from corpus import DOC_SCHEMA


def test_one_row_of_each_near_duplicate_group_stays(spark):
    draw = random.Random(5)
    one, two, three = (" ".join(f"{name}{draw.randrange(1000)}" for _ in range(80)) for name in ("a", "b", "c"))
    # Repeated rows, null ids, and an id that two texts share.
    rows = [(4, one), (1, one), (1, one), (None, two), (2, three), (2, one), (None, three), (None, one)]
    docs = spark.createDataFrame([(k, t, "en", "web", len(t), "x", None, "y") for k, t in rows], DOC_SCHEMA)
    kept = corpus_pipeline.remove_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(1, one), (None, two), (2, three)}
    assert kept.count() == 3
