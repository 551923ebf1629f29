"""Jobs whose plan, memory or data movement must not grow with the levels, devices or rows that a table holds."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from riskloom.functions.quantiles import exact_percentiles_wide
from riskloom.operators import features, preprocess
from riskloom.plans import modeling, profiles


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_one_hot_plan_does_not_grow_with_levels(spark):
    def encoded(levels: int):
        train = spark.range(levels).select(F.concat(F.lit("v"), "id").alias("c"))
        rows = spark.createDataFrame([(1, "v0"), (2, "unseen"), (3, None)], "k long, c string")
        return preprocess.one_hot_long(rows, train, ["k"], ["c"])

    assert len(_plan(encoded(500))) < len(_plan(encoded(2))) + 10
    found = {(r["k"], r["level"]): r["value"] for r in encoded(500).collect()}
    assert len(found) == 1500 and {k for k, v in found.items() if v} == {(1, "v0")}


def test_display_frame_has_raw_values_without_a_join(spark, root):
    frame = modeling.display_frame(spark, f"{root}/sf0.001")
    assert "Join" not in _plan(frame)
    rows = modeling.feature_table(spark, f"{root}/sf0.001").select("txn_id", F.col("age").cast("double").alias("age"))
    shown = frame.where("feature = 'num__age'").select("txn_id", "raw_value")
    assert shown.exceptAll(rows).isEmpty() and rows.exceptAll(shown).isEmpty()


def test_device_accounts_need_no_full_sketch(spark, tmp_path):
    rows = spark.range(20_000).select(F.lit("busy").alias("device_id"), F.col("id").alias("user_id"))
    rows = rows.unionByName(spark.createDataFrame([("few", 1), ("few", 1), ("few", 2), ("none", None), (None, 3)], "device_id string, user_id long"))
    rows.write.parquet(f"{tmp_path}/purchases.parquet")
    counts = profiles.device_accounts(spark.read.parquet(f"{tmp_path}/purchases.parquet"))
    found = {r["device_id"]: (r["rows"], r["users_est"]) for r in counts.collect()}
    assert found.keys() == {"busy", "few", "none"} and found["few"] == (3, 2) and found["none"] == (1, 0)
    assert found["busy"][0] == 20_000 and abs(found["busy"][1] / 20_000 - 1) < 0.05
    assert "ObjectHashAggregate" in counts._jdf.queryExecution().executedPlan().toString()


def test_features_are_the_same_for_busy_devices(spark):
    start, rng = dt.datetime(2025, 1, 1), np.random.default_rng(1)
    rows = [(i, None if i % 9 == 0 else int(rng.integers(20)), start, start + dt.timedelta(hours=int(rng.integers(90))),
             None if i % 11 == 0 else f"d{int(rng.integers(12) ** 2 // 20)}") for i in range(400)]
    df = spark.createDataFrame(rows, "txn_id long, user_id long, signup_time timestamp_ntz, purchase_time timestamp_ntz, device_id string")
    expected = features.add_velocity_features(features.add_frequency_features(features.add_time_features(df)))
    for busy_rows in (0, 30, 1000):
        found = features.engineer_fraud_features(df, busy_rows=busy_rows)
        assert found.columns == expected.columns
        assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_bracketed_medians_are_exact(spark):
    rng = np.random.default_rng(2)
    x = np.column_stack([rng.normal(size=4001), rng.integers(0, 3, 4001), np.full(4001, np.nan), -np.exp(rng.normal(size=4001) * 9)])
    x[::7, 0] = np.nan
    df = spark.createDataFrame(x.tolist(), "a double, b double, c double, d double")
    for p in (0.0, 0.25, 0.5, 1.0):
        found = exact_percentiles_wide(df, ["a", "b", "c", "d"], p)
        assert found["c"] is None
        for i, c in ((0, "a"), (1, "b"), (3, "d")):
            assert np.isclose(found[c], np.nanquantile(x[:, i], p), rtol=1e-12)
