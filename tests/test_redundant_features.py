"""Redundant features of a hand-made table."""

from __future__ import annotations

import pytest

from riskloom.operators.profiling import redundant_features


def test_equal_constant_and_shuffled_columns(spark):
    # b equals a; c has the same values in another order; k is constant, n always null, m constant but for one null.
    rows = [(1.0, 1, 3.0, 7, None, 5), (2.0, 2, 1.0, 7, None, 5), (3.0, 3, 2.0, 7, None, None), (None, None, None, 7, None, 5)]
    df = spark.createDataFrame(rows, "a double, b int, c double, k int, n double, m int")
    got = {(r.kind, r.feature_a, r.feature_b): r.r for r in redundant_features(df, ["a", "b", "c", "k", "n", "m"]).collect()}
    assert set(got) == {("identical", "a", "b"), ("constant", "k", None), ("constant", "n", None)}
    assert got["identical", "a", "b"] == pytest.approx(1)
    assert redundant_features(df.where("false"), ["a", "c"]).where("kind = 'constant'").count() == 0
