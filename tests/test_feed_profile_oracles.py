"""Feed ingestion and purchase profiles against DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from oracle import assert_same, run_sql
from riskloom.plans import feed as FD
from riskloom.plans import profiles as PR

CASES = [
    ("ip_to_integer", FD.ip_to_integer, FD.IP_TO_INTEGER_SQL, ["feed_row_id"]),
    ("ingest_purchase_feed", FD.ingest_purchase_feed, FD.INGEST_PURCHASE_FEED_SQL, ["feed_row_id"]),
    ("feed_validation_summary", FD.feed_validation_summary, FD.FEED_VALIDATION_SUMMARY_SQL, ["file_name"]),
    ("feed_country_fraud_rates", FD.feed_country_fraud_rates, FD.FEED_COUNTRY_FRAUD_RATES_SQL, ["country"]),
    ("level_fraud_rates", PR.level_fraud_rates, PR.LEVEL_FRAUD_RATES_SQL, ["column_name", "level"]),
    ("duplicate_device_audit", PR.duplicate_device_audit, PR.DUPLICATE_DEVICE_AUDIT_SQL, None),
    ("feature_profile_by_class", PR.feature_profile_by_class, PR.FEATURE_PROFILE_BY_CLASS_SQL, ["feature", "class"]),
    ("rule_performance", PR.rule_performance, PR.RULE_PERFORMANCE_SQL, ["rule"]),
    ("uncovered_fraud_profile", PR.uncovered_fraud_profile, PR.UNCOVERED_FRAUD_PROFILE_SQL, ["class", "feature"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, root, folder, name, job, sql, key):
    path = os.path.join(root, folder)
    actual = job(spark, path).toPandas()
    expected = run_sql(path, sql)
    assert_same(actual, expected, key=key)
