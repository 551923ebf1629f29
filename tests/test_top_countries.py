"""The ranked country report agrees with the full one."""

from __future__ import annotations

import os

from riskloom.plans import purchases


def test_top_countries_follow_full_report(spark, root):
    folder = os.path.join(root, "sf0.01")
    full = [tuple(r) for r in purchases.fraud_rate_by_country(spark, folder).collect() if r.transactions >= 100]
    want = sorted(full, key=lambda r: (-r[3], -r[1], r[0].encode()))[:10]
    got = sorted(tuple(r) for r in purchases.top_fraud_countries(spark, folder).collect())
    assert got == [(k + 1, *r) for k, r in enumerate(want)]
