"""Laws of the seeded sampling and fitted preprocessing jobs (the exact rows chosen are open)."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from riskloom.operators import sampling as S
from riskloom.plans import modeling as MD
from riskloom.plans.card import cleaned_card
from riskloom.plans.purchases import feature_table


def expected_quotas(counts: dict, test_size=0.2):
    n = sum(counts.values())
    n_test = math.ceil(n * test_size)
    exact = {c: v * n_test / n for c, v in counts.items()}
    base = {c: int(math.floor(x)) for c, x in exact.items()}
    left = n_test - sum(base.values())
    order = sorted(counts, key=lambda c: (-(exact[c] - base[c]), -counts[c], c))
    for c in order[:left]:
        base[c] += 1
    return base


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, root):
    return os.path.join(root, request.param)


def test_split_meets_quotas_and_ignores_partitioning(spark, folder):
    out = MD.stratified_split(spark, folder).toPandas()
    for dataset, grp in out.groupby("dataset"):
        counts = grp["class"].value_counts().to_dict()
        got = grp[grp.split == "test"]["class"].value_counts().to_dict()
        want = expected_quotas(counts)
        assert {c: got.get(c, 0) for c in want} == want
        assert grp["row_key"].is_unique
    feats = feature_table(spark, folder)
    a = S.stratified_split(feats, "txn_id", "class").select("txn_id", "split").toPandas()
    b = S.stratified_split(feats.repartition(7, "device_id"), "txn_id", "class").select("txn_id", "split").toPandas()
    assert a.sort_values("txn_id").reset_index(drop=True).equals(b.sort_values("txn_id").reset_index(drop=True))


def test_quota_rule_on_small_counts():
    assert S.split_quotas({0: 90, 1: 10}, 0.25) == {0: 23, 1: 2}
    assert S.split_quotas({0: 3, 1: 1}, 0.25) == {0: 1, 1: 0}
    assert sum(S.split_quotas({0: 7, 1: 5, 2: 1}, 0.2).values()) == 3


def test_folds_are_balanced(spark, folder):
    out = MD.stratified_kfold_assign(spark, folder).toPandas()
    train = MD.purchase_train(spark, folder).count()
    assert len(out) == train and out["txn_id"].is_unique
    per_class = out.groupby(["class", "fold"]).size().unstack(fill_value=0)
    assert (per_class.max(axis=1) - per_class.min(axis=1)).max() <= 1
    sizes = out.groupby("fold").size()
    assert sizes.max() - sizes.min() <= out["class"].nunique()


def test_seeded_sample_is_exact_and_repeatable(spark, folder):
    n = feature_table(spark, folder).count()
    a = MD.seeded_sample(spark, folder).toPandas()
    b = MD.seeded_sample(spark, folder).toPandas()
    assert len(a) == round(0.1 * n)
    assert set(a.txn_id) == set(b.txn_id)


def test_weight_and_undersample_follow_the_split(spark, folder):
    w = MD.positive_class_weight(spark, folder).toPandas().set_index("dataset")
    train = MD.card_train(spark, folder).toPandas()
    pos = int((train["class"] == 1).sum())
    neg = int((train["class"] != 1).sum())
    assert (w.loc["card_txn", "positives"], w.loc["card_txn", "negatives"]) == (pos, neg)
    assert abs(w.loc["card_txn", "weight"] - neg / pos) < 1e-12
    under = MD.undersample_majority(spark, folder).toPandas()
    assert under["card_txn_id"].is_unique
    assert set(under.card_txn_id) <= set(train.card_txn_id)
    counts = under["class"].value_counts()
    assert counts.get(0) == counts.get(1) == pos


@pytest.mark.parametrize("job", ["standard_scaling", "minmax_scaling"])
def test_scaling_uses_training_rows(spark, folder, job):
    out = getattr(MD, job)(spark, folder).toPandas()
    raw = cleaned_card(spark, folder).toPandas().set_index("card_txn_id")
    train = out[out.split == "train"]
    for feat, grp in out.groupby("feature"):
        col = feat[len("num__"):]
        x = raw.loc[grp.card_txn_id, col].to_numpy()
        tr = raw.loc[train[train.feature == feat].card_txn_id, col].to_numpy()
        if job == "standard_scaling":
            mu, sd = tr.mean(), tr.std()
            want = (x - mu) / sd if sd > 0 else np.zeros_like(x)
        else:
            lo, hi = tr.min(), tr.max()
            want = (x - lo) / (hi - lo) if hi > lo else np.zeros_like(x)
        assert np.allclose(grp.value.to_numpy(), want, rtol=1e-9, atol=1e-9)


def test_one_hot_and_folding_follow_training_vocabulary(spark, folder):
    split = MD.purchase_split(spark, folder).select("txn_id", "split", "source", "browser", "sex", "country").toPandas()
    oh = MD.one_hot_encoding(spark, folder).toPandas()
    sums = oh.groupby(["txn_id", "column_name"]).value.sum()
    assert set(sums.unique()) <= {0.0, 1.0}
    train = split[split.split == "train"]
    for c in ["source", "browser", "sex", "country"]:
        assert set(oh[oh.column_name == c].level) == set(train[c].dropna())
    folded = MD.rare_level_folding(spark, folder).toPandas()
    assert len(folded) == 4 * len(split)
    for c in ["source", "browser", "sex", "country"]:
        counts = train[c].value_counts()
        frequent = set(counts[counts >= 0.01 * len(train)].index)
        got = folded[folded.column_name == c].merge(split, on="txn_id")
        ok = got[c].isin(frequent)
        assert (got.loc[ok, "encoded"] == got.loc[ok, c]).all()
        rest = got.loc[~ok, "encoded"]
        assert rest.isin(["infrequent"]).all() or (rest.isna().all() and len(frequent) == counts.size)


def test_design_matrix_and_display_frame(spark, folder):
    dm = MD.design_matrix(spark, folder).toPandas()
    train = dm[(dm.split == "train") & dm.feature.str.startswith("num__")]
    stats = train.groupby("feature").value.agg(["mean", lambda s: s.std(ddof=0)])
    assert np.allclose(stats["mean"], 0, atol=1e-9)
    assert ((np.abs(stats.iloc[:, 1] - 1) < 1e-9) | (np.abs(stats.iloc[:, 1]) < 1e-12)).all()
    cats = dm[dm.feature.str.startswith("cat__")]
    assert set(cats.value.unique()) <= {0.0, 1.0}
    disp = MD.display_frame(spark, folder).toPandas()
    assert len(disp) == len(dm)
    feats = feature_table(spark, folder).toPandas().set_index("txn_id")
    num = disp[disp.feature == "num__purchase_value"].set_index("txn_id")
    assert np.allclose(num.raw_value, feats.loc[num.index, "purchase_value"])
    assert (disp[disp.feature == "num__age"].display_name == "age").all()


def test_quotas_are_exact_when_a_prefix_must_be_refined(spark, monkeypatch):
    monkeypatch.setattr(S, "SORTED_ROWS", 0)
    monkeypatch.setattr(S, "PREFIX_BITS", 4)
    rows = spark.range(1000)
    ranked = [r["id"] for r in rows.orderBy(S.seeded_hash("id"), "id").collect()]
    for quota in (0, 1, 137, 1000, 2000):
        got = {r["id"] for r in rows.where(S.first_by_hash(rows, "id", quota)).collect()}
        assert got == set(ranked[:quota])
    assert "Exchange" not in rows.where(S.first_by_hash(rows, "id", 137))._jdf.queryExecution().executedPlan().toString()
