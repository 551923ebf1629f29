"""Small hand-built inputs with known answers, one per operator (edge cases included)."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from riskloom.functions.ipv4 import ip_text_to_int, truncate_to_long
from riskloom.operators import attribution as A
from riskloom.operators import cleaning, features, geo, metrics, preprocess, profiling, sampling
from riskloom.plans.profiles import rule_table


def rows(df, *cols):
    return [tuple(r) for r in df.select(*cols).collect()]


def test_duplicates_missing_report_and_imputation(spark):
    df = spark.createDataFrame([(1, "x"), (1, "x"), (2, "y")], "a long, b string")
    assert cleaning.drop_duplicates(df).count() == 2
    m = spark.createDataFrame([(1.0, 1), (None, 2), (3.0, 3)], "a double, b long")
    rep = rows(cleaning.missing_value_report(m), "column_name", "missing", "missing_pct")
    assert rep == [("a", 1, 33.333)]
    filled = cleaning.impute_missing(m)
    assert sorted(r[0] for r in rows(filled, "a")) == [1.0, 2.0, 3.0]
    sparse = spark.createDataFrame([(1.0, None), (2.0, None), (3.0, None), (4.0, 5.0)], "full double, sparse double")
    assert cleaning.impute_missing(sparse).columns == ["full"]
    half = spark.createDataFrame([(1.0, "b"), (None, "a"), (3.0, None), (None, "a"), (5.0, "b"), (6.0, None)],
                                 "h double, t string")
    out = cleaning.impute_missing(half)
    assert out.columns == ["h", "t"]
    assert sorted(r[0] for r in rows(out, "t")) == ["a", "a", "a", "a", "b", "b"]


def test_ip_text_and_number_forms(spark):
    df = spark.createDataFrame(
        [("1.2.3.4",), (" 1.2.3.4 ",), ("not-an-ip",), ("256.1.1.1",), ("01.2.3.4",), ("inf",), ("NaN",),
         ("1.2.3",), ("",), (None,), ("3179817446.9",), ("-5.5",)], "s string")
    got = [r[0] for r in df.select(ip_text_to_int(F.col("s"))).collect()]
    assert got == [16909060, 16909060, None, None, None, None, None, None, None, None, 3179817446, -5]
    nums = spark.createDataFrame([(732758368.79972,), (float("nan"),), (float("inf"),), (None,)], "x double")
    assert [r[0] for r in nums.select(truncate_to_long(F.col("x"))).collect()] == [732758368, None, None, None]


def _ranges(spark, data):
    return spark.createDataFrame(data, "lower_ip long, upper_ip long, country string")


def test_range_lookup_hits_gaps_and_nesting(spark):
    facts = spark.createDataFrame([(1, 50), (2, 150), (3, 250), (4, 9999)], "k long, ip_int long")
    ranges = _ranges(spark, [(0, 99, "Alpha"), (100, 199, "Beta"), (200, 299, "Gamma")])
    got = dict(rows(geo.merge_country(facts, ranges), "k", "country"))
    assert got == {1: "Alpha", 2: "Beta", 3: "Gamma", 4: "Unknown"}
    no_beta = _ranges(spark, [(0, 99, "Alpha"), (200, 299, "Gamma")])
    assert dict(rows(geo.merge_country(facts, no_beta), "k", "country"))[2] == "Unknown"
    nested = _ranges(spark, [(0, 100, "A"), (10, 20, "B")])
    probe = spark.createDataFrame([(1, 0), (2, 20), (3, 50), (4, None)], "k long, ip_int long")
    assert dict(rows(geo.merge_country(probe, nested), "k", "country")) == {1: "A", 2: "B", 3: "Unknown", 4: "Unknown"}
    tie = _ranges(spark, [(0, 10, "Short"), (0, 99, "Long"), (50, 40, "Reversed")])
    probe2 = spark.createDataFrame([(1, 30), (2, 55), (3, 45)], "k long, ip_int long")
    assert dict(rows(geo.merge_country(probe2, tie), "k", "country")) == {1: "Long", 2: "Unknown", 3: "Long"}


def test_class_distribution_and_fraud_rate(spark):
    labels = spark.createDataFrame([(0,), (0,), (0,), (1,)], "class int")
    assert sorted(rows(profiling.class_distribution(labels), "label", "count", "pct")) == [(0, 3, 75.0), (1, 1, 25.0)]
    data = [("A", 1)] * 30 + [("A", 0)] * 30 + [("B", 0)] * 60
    df = spark.createDataFrame(data, "country string, class int")
    got = dict(rows(geo.fraud_rate_by_group(df, "country", "class", 50), "country", "fraud_rate"))
    assert got == {"A": 0.5, "B": 0.0}


def test_time_frequency_and_velocity_features(spark):
    s = dt.datetime(2015, 1, 1)
    df = spark.createDataFrame(
        [(1, 1, "D1", s, dt.datetime(2015, 1, 1, 5)), (2, 2, "D1", s, dt.datetime(2015, 1, 1, 6)),
         (3, 2, "D2", s, dt.datetime(2015, 1, 3))],
        "txn_id long, user_id long, device_id string, signup_time timestamp_ntz, purchase_time timestamp_ntz")
    out = features.engineer_fraud_features(df).orderBy("txn_id")
    got = rows(out, "hour_of_day", "day_of_week", "time_since_signup", "device_transaction_count",
               "device_user_count", "device_velocity_24h")
    assert got[0] == (5, 3, 5.0, 2, 2, 1)
    assert [g[0] for g in got] == [5, 6, 0]
    assert [g[5] for g in got] == [1, 2, 1]


def test_velocity_window_is_open_on_the_left_and_counts_ties_in_key_order(spark):
    base = dt.datetime(2025, 1, 1)
    hours = [0, 0, 1, 24, 25, 25]
    df = spark.createDataFrame([(i, 7, "D", base + dt.timedelta(hours=h)) for i, h in enumerate(hours)],
                               "txn_id long, user_id long, device_id string, purchase_time timestamp_ntz")
    got = rows(features.add_velocity_features(df, 24.0, block_seconds=3600).orderBy("txn_id"), "device_velocity_24h")
    assert [g[0] for g in got] == [1, 2, 3, 2, 2, 3]
    narrow = rows(features.add_velocity_features(df, 24.0, block_seconds=60).orderBy("txn_id"), "device_velocity_24h")
    assert narrow == got
    mixed = spark.createDataFrame(
        [(1, None, "D", base), (2, 5, "D", base), (3, 5, None, base)],
        "txn_id long, user_id long, device_id string, purchase_time timestamp_ntz")
    assert rows(features.add_velocity_features(mixed, 24.0).orderBy("txn_id"), "device_velocity_24h") == [(0,), (1,), (None,)]


def test_scaling_and_encoding(spark):
    df = spark.createDataFrame([(1.0, 10.0, "a", 5.0), (2.0, 20.0, "b", 5.0), (3.0, 30.0, "a", 5.0), (4.0, 40.0, "b", 5.0)],
                               "num1 double, num2 double, cat string, k double")
    model = preprocess.Preprocessor(["num1", "num2", "k"], ["cat"], "standard").fit(df)
    out = model.transform(df)
    assert abs(out.agg(F.avg("num__num1")).first()[0]) < 1e-12
    assert [r[0] for r in out.select("num__k").collect()] == [0.0] * 4
    assert [c for c in out.columns if c.startswith("cat__")] == ["cat__cat_a", "cat__cat_b"]
    unseen = spark.createDataFrame([(1.0, 1.0, "z", 5.0)], df.schema)
    row = model.transform(unseen).first()
    assert (row["cat__cat_a"], row["cat__cat_b"]) == (0.0, 0.0)
    mm = preprocess.Preprocessor(["num1", "k"], [], "minmax").fit(df).transform(df)
    assert [r[0] for r in mm.select("num__num1").collect()] == [0.0, 1 / 3, 2 / 3, 1.0]
    assert [r[0] for r in mm.select("num__k").collect()] == [0.0] * 4
    with pytest.raises(ValueError):
        preprocess.Preprocessor(["num1"], [], "robust")


def test_rare_levels_fold(spark):
    data = [("a",)] * 60 + [("b",)] * 37 + [("c",)] * 3
    df = spark.createDataFrame(data, "cat string")
    vocab = preprocess.fit_vocabulary(df, ["cat"], 0.05)
    assert vocab["cat"] == ["a", "b", "infrequent"]
    probe = spark.createDataFrame([("a",), ("c",), ("zz",)], "cat string")
    assert [r[0] for r in probe.select(preprocess.folded("cat", vocab["cat"])).collect()] == ["a", "infrequent", "infrequent"]


def test_class_weight(spark):
    df = spark.createDataFrame([(0,)] * 90 + [(1,)] * 10, "class int")
    assert sampling.positive_class_weight(df, "class") == (90, 10, 9.0)
    with pytest.raises(ValueError):
        sampling.positive_class_weight(spark.createDataFrame([(0,)] * 5, "class int"), "class")


def _scored(spark, labels, scores):
    return spark.createDataFrame([(i, "m", y, s) for i, (y, s) in enumerate(zip(labels, scores))],
                                 "k long, model_key string, class int, score double")


def _metrics(spark, scored, thresholds):
    th = spark.createDataFrame([("m", float(t)) for t in thresholds], "model_key string, threshold double")
    return {r["threshold"]: r for r in metrics.classification_metrics(scored, th, ["model_key"]).collect()}


def test_threshold_metrics_and_zero_division(spark):
    sc = _scored(spark, [0, 0, 0, 0, 1, 1], [0.05, 0.1, 0.2, 0.6, 0.7, 0.9])
    m = _metrics(spark, sc, [0.5, 0.65, 0.99])
    assert (m[0.5]["tp"], m[0.5]["fp"], m[0.5]["fn"], m[0.5]["tn"]) == (2, 1, 0, 3)
    assert abs(m[0.5]["f1"] - 0.8) < 1e-12
    assert m[0.65]["precision"] == 1.0
    assert m[0.99]["precision"] == 0.0 and m[0.99]["f1"] == 0.0
    counts = metrics.score_counts(sc, ["model_key"])
    th = spark.createDataFrame([("m", 0.5)], "model_key string, threshold double")
    cells = rows(metrics.confusion_frame(metrics.confusion_counts(counts, th, ["model_key"]), ["model_key"]),
                 "actual", "predicted", "count")
    assert sorted(cells) == [("fraud", "fraud", 2), ("fraud", "legit", 0), ("legit", "fraud", 1), ("legit", "legit", 3)]


def test_areas_use_steps_and_half_ties(spark):
    perfect = _metrics(spark, _scored(spark, [0, 0, 1, 1], [0.1, 0.2, 0.8, 0.9]), [0.5])[0.5]
    assert perfect["auc_pr"] == 1.0 and perfect["roc_auc"] == 1.0
    mixed = _metrics(spark, _scored(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8]), [0.5])[0.5]
    assert abs(mixed["auc_pr"] - 0.8333333333333333) < 1e-12
    assert abs(mixed["roc_auc"] - 0.75) < 1e-12
    ties = _metrics(spark, _scored(spark, [0, 1, 0, 1], [0.5, 0.5, 0.2, 0.9]), [0.5])[0.5]
    assert abs(ties["roc_auc"] - (1 + 1 + 0.5 + 1) / 4) < 1e-12


def test_best_f1_threshold(spark):
    sc = _scored(spark, [0, 0, 0, 1, 1], [0.1, 0.2, 0.3, 0.8, 0.9])
    cur = metrics.curve(metrics.score_counts(sc, ["model_key"]), ["model_key"])
    best = metrics.best_f1_threshold(cur, ["model_key"]).first()
    assert (best["threshold"], best["f1"]) == (0.8, 1.0)
    none = _scored(spark, [0, 0], [0.1, 0.2])
    cur0 = metrics.curve(metrics.score_counts(none, ["model_key"]), ["model_key"])
    b0 = metrics.best_f1_threshold(cur0, ["model_key"]).first()
    assert (b0["threshold"], b0["f1"]) == (0.5, 0.0)


def test_rank_correlation_cases(spark):
    def imp(pairs, col):
        return spark.createDataFrame(pairs, f"feature string, {col} double")

    a = [("x", 3.0), ("y", 2.0), ("z", 1.0)]
    same = A.rank_correlation(imp(a, "gain"), imp(a, "mean_abs_shap")).first()
    assert abs(same["rho"] - 1.0) < 1e-12
    rev = A.rank_correlation(imp(a, "gain"), imp([("x", 1.0), ("y", 2.0), ("z", 3.0)], "mean_abs_shap")).first()
    assert abs(rev["rho"] + 1.0) < 1e-12
    disjoint = A.rank_correlation(imp(a, "gain"), imp([("p", 1.0), ("q", 2.0)], "mean_abs_shap")).first()
    assert disjoint["n_features"] == 0 and disjoint["rho"] is None


def test_select_cases(spark):
    sc = _scored(spark, [1, 1, 0, 0, 1, 0], [0.9, 0.2, 0.8, 0.1, 0.95, 0.05])
    got = dict(rows(metrics.select_cases(sc, "k", F.lit(0.5)), "case", "k"))
    assert got == {"true_positive": 4, "false_positive": 2, "false_negative": 1, "true_negative": 5}


def test_rule_performance(spark):
    df = spark.createDataFrame([(1, 1, 1), (1, 1, 1), (1, 1, 1), (0, 0, 1), (0, 0, 1), (0, 0, 0), (0, 0, 0), (0, 0, 0)],
                               "class int, a int, b int")
    out = {r["rule"]: r for r in rule_table(df, [("A", F.col("a") == 1), ("B", F.col("b") == 1)]).collect()}
    assert out["A"]["precision"] == 1.0 and out["A"]["recall"] == 1.0
    assert abs(out["B"]["precision"] - 0.6) < 1e-12 and out["B"]["recall"] == 1.0
    none = rule_table(df, [("never", F.lit(False))]).first()
    assert none["flagged"] == 0 and none["precision"] == 0.0


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0, 0), (1.0, 3.0, 1), (1.0, 4.0, 1)], "c double, x double, class int")
    got = dict(rows(profiling.target_correlation(df, ["c", "x"], "class"), "feature", "r"))
    assert got["c"] is None and got["x"] is not None and not math.isnan(got["x"])


def test_effect_shape_drops_the_lowest_edge(spark):
    vals = list(range(30))
    attr = spark.createDataFrame([(i, "f", float(v), float(v) - 10, 0.0, v % 2) for i, v in enumerate(vals)],
                                 "k long, feature string, value double, shap double, base_value double, label int")
    bins = A.effect_bins(attr, ["f"])
    edges = [r["edge"] for r in bins.orderBy("edge_index").collect()]
    assert edges[0] == 0.0 and edges[-1] == 29.0
    shape = A.effect_shape(attr, bins)
    assert shape.agg(F.sum("n")).first()[0] == 29
    assert shape.agg(F.min("bucket_lo")).first()[0] == 0.0
