"""Training layer: the logistic optimum, tree export and truncation, fit-only resampling, grids."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(11)
    n = 400
    y = (rng.random(n) < 0.1).astype(int)
    num1 = rng.normal(size=n) + 3 * y
    num2 = rng.normal(50, 10, size=n)
    cat = rng.choice(["a", "b", "c"], size=n)
    rows = [(i, float(a), float(b), str(c), int(t)) for i, (a, b, c, t) in enumerate(zip(num1, num2, cat, y))]
    df = spark.createDataFrame(rows, "txn_id long, num1 double, num2 double, cat string, class int")
    return df.withColumn("split", F.when(F.col("txn_id") % 4 == 0, "test").otherwise("train")).persist()


def newton_logistic(x, y, c, iters=100):
    """Minimise sum log(1 + exp(-y'(b + w.x))) + ||w||^2 / (2C) with Newton steps (intercept unpenalised)."""
    xa = np.hstack([np.ones((x.shape[0], 1)), x])
    beta = np.zeros(xa.shape[1])
    pen = np.eye(xa.shape[1]) / c
    pen[0, 0] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-(xa @ beta)))
        grad = xa.T @ (p - y) + pen @ beta
        hess = xa.T @ (xa * (p * (1 - p))[:, None]) + pen
        beta -= np.linalg.solve(hess, grad)
    return beta


def test_crowded_scores_spread_over_blocks(spark):
    from riskloom.operators.metrics import _score_block

    scores = spark.range(10_000).select((F.pow(F.lit(10.0), -3 - F.col("id") / 2000)).alias("s"))
    scores = scores.unionByName(scores.select((1 - F.col("s")).alias("s"))).withColumn("b", _score_block(F.col("s")))
    assert scores.groupBy("b").count().agg(F.max("count")).first()[0] < 200
    rows = scores.orderBy(F.desc("s")).toPandas()["b"]
    assert rows.is_monotonic_increasing
