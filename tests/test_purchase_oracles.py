"""Purchase cleaning, lookup and feature jobs against DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from oracle import assert_same, run_sql
from riskloom.plans import purchases as P

CASES = [
    ("dedupe_purchases", P.dedupe_purchases, P.DEDUPE_PURCHASES_SQL, None),
    ("missing_value_report", P.missing_value_report, P.MISSING_VALUE_REPORT_SQL, ["column_name"]),
    ("clean_purchases", P.clean_purchases, P.CLEAN_PURCHASES_SQL, ["txn_id"]),
    ("impute_missing_values", P.impute_missing_values, P.IMPUTE_MISSING_VALUES_SQL, None),
    ("load_ip_ranges", P.load_ip_ranges, P.LOAD_IP_RANGES_SQL, None),
    ("country_lookup", P.country_lookup, P.COUNTRY_LOOKUP_SQL, None),
    ("ip_match_rate", P.ip_match_rate, P.IP_MATCH_RATE_SQL, None),
    ("time_features", P.time_features, P.TIME_FEATURES_SQL, None),
    ("frequency_features", P.frequency_features, P.FREQUENCY_FEATURES_SQL, ["txn_id"]),
    ("device_velocity_24h", P.device_velocity_24h, P.DEVICE_VELOCITY_24H_SQL, ["txn_id"]),
    ("purchase_features", P.purchase_features, P.PURCHASE_FEATURES_SQL, ["txn_id"]),
    ("fraud_rate_by_country", P.fraud_rate_by_country, P.FRAUD_RATE_BY_COUNTRY_SQL, ["country"]),
    ("purchase_label_split", P.purchase_label_split, P.PURCHASE_LABEL_SPLIT_SQL, ["txn_id"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, root, folder, name, job, sql, key):
    path = os.path.join(root, folder)
    actual = job(spark, path).toPandas()
    expected = run_sql(path, sql)
    assert_same(actual, expected, key=key)
