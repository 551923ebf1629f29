"""Purchase profiles and hand-written rule checks over the raw and engineered purchase tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.quantiles import long_values, quantile_columns
from riskloom.operators import cleaning, profiling
from riskloom.plans.purchases import NUMERIC_FEATURES, PURCHASE_FEATURES_SQL, feature_table, purchases

def _rules() -> list[tuple[str, Column]]:
    """The six hand-written rules: name and flag expression over the feature table."""
    tsu = F.col("time_since_signup") <= 1
    vel = F.col("device_velocity_24h") >= 2
    dc2 = F.col("device_transaction_count") >= 2
    dc5 = F.col("device_transaction_count") >= 5
    return [
        ("time_since_signup <= 1h", tsu),
        ("device_velocity_24h >= 2", vel),
        ("device_transaction_count >= 2", dc2),
        ("device_transaction_count >= 5", dc5),
        ("tsu<=1h OR velocity>=2", tsu | vel),
        ("tsu<=1h OR device_count>=2", tsu | dc2),
    ]


def rule_table(df: DataFrame, rules: list[tuple[str, Column]], label: str = "class") -> DataFrame:
    """Per rule: flagged, frauds caught, legitimate flagged, recall (null without fraud), precision (0 if none flagged)."""
    y = F.col(label) == 1
    aggs = [F.count_if(y).alias("_pos")]
    for i, (_, flag) in enumerate(rules):
        f = F.coalesce(flag, F.lit(False))
        aggs += [F.count_if(f).alias(f"f{i}"), F.count_if(f & y).alias(f"c{i}"), F.count_if(f & ~y).alias(f"l{i}")]
    wide = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(name).alias("rule"), F.col(f"f{i}").alias("flagged"), F.col(f"c{i}").alias("frauds_caught"),
            F.col(f"l{i}").alias("legit_flagged"),
            F.try_divide(F.col(f"c{i}").cast("double"), F.col("_pos")).alias("recall"),
            F.coalesce(F.try_divide(F.col(f"c{i}").cast("double"), F.col(f"f{i}")), F.lit(0.0)).alias("precision"),
        )
        for i, (name, _) in enumerate(rules)
    ]
    return wide.select(F.inline(F.array(*structs)))


def uncovered_profile(df: DataFrame, covered: Column, features: list[str], label: str = "class") -> DataFrame:
    """Among rows no rule covers: rows and feature medians per class, and their share of all fraud."""
    flag = F.coalesce(covered, F.lit(False))
    share = df.agg(
        F.try_divide(F.count_if(~flag & (F.col(label) == 1)).cast("double"), F.count_if(F.col(label) == 1))
    ).first()[0]
    long = long_values(df.filter(~flag), [label], features, "feature")
    counts = long.groupBy(label, "feature").agg(F.count(F.lit(1)).alias("rows"))
    medians = quantile_columns(long, [label, "feature"], "_value", {"median": 0.5})
    prof = counts.join(medians, [label, "feature"], "left")
    return prof.select(
        F.col(label).cast("int").alias(label), "feature", "rows", "median",
        F.lit(share).cast("double").alias("uncovered_fraud_share"),
    )


def level_fraud_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Volume and fraud rate per level of source, browser and sex over distinct purchase rows."""
    distinct = cleaning.drop_duplicates(purchases(spark, folder))
    return profiling.level_rates(distinct, ["source", "browser", "sex"], "class")


def duplicate_device_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated purchase rows and devices shared by several purchases."""
    return profiling.duplicate_audit(purchases(spark, folder), "device_id")


def feature_profile_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and median of each engineered numeric feature per class."""
    return profiling.feature_profile(feature_table(spark, folder), NUMERIC_FEATURES, "class")


def redundant_feature_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Engineered features identical to another, or constant."""
    return profiling.redundant_features(feature_table(spark, folder), NUMERIC_FEATURES)


def rule_performance(spark: SparkSession, folder: str) -> DataFrame:
    """The six hand-written rules scored against the labels of the feature table."""
    return rule_table(feature_table(spark, folder), _rules(), "class")


def uncovered_fraud_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that neither the signup nor the device-count rule reaches."""
    covered = (F.col("time_since_signup") <= 1) | (F.col("device_transaction_count") >= 2)
    feats = ["time_since_signup", "device_transaction_count", "device_velocity_24h", "purchase_value", "age"]
    return uncovered_profile(feature_table(spark, folder), covered, feats, "class")


def device_accounts(purchase_rows: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Purchases and estimated distinct accounts per device.

    The sketch of a device lists its accounts while they are few, and grows to 2^``sketch_bits`` registers at most
    (relative error about 0.8% at 14). So most devices need a few bytes, not a full set of registers.
    """
    return purchase_rows.filter(F.col("device_id").isNotNull()).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("rows"), F.hll_sketch_estimate(F.hll_sketch_agg("user_id", sketch_bits)).alias("users_est")
    )


def approx_device_user_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases and estimated distinct accounts of every device."""
    return device_accounts(purchases(spark, folder))


# ---- the same results stated in DuckDB SQL (checked by the tests) ------------------------------

LEVEL_FRAUD_RATES_SQL = """
WITH d AS (SELECT DISTINCT * FROM purchases),
l AS (SELECT 'source' AS column_name, source AS level, class FROM d
      UNION ALL SELECT 'browser', browser, class FROM d UNION ALL SELECT 'sex', sex, class FROM d)
SELECT column_name, level, count(*) AS rows, count(*) FILTER (WHERE class = 1) AS frauds,
       count(*) FILTER (WHERE class = 1) / count(*) AS fraud_rate
FROM l GROUP BY 1, 2
"""

DUPLICATE_DEVICE_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT * FROM purchases),
dv AS (SELECT device_id, count(*) AS n FROM d WHERE device_id IS NOT NULL GROUP BY 1)
SELECT (SELECT count(*) FROM purchases) - (SELECT count(*) FROM d) AS duplicate_rows,
       (SELECT count(*) FROM dv WHERE n >= 2) AS shared_devices,
       (SELECT coalesce(max(n), 0) FROM dv) AS max_device_rows
"""

_FEATURE_UNION = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, class, CAST({c} AS DOUBLE) AS v FROM f" for c in NUMERIC_FEATURES
)

FEATURE_PROFILE_BY_CLASS_SQL = f"""
WITH f AS ({PURCHASE_FEATURES_SQL}), l AS ({_FEATURE_UNION})
SELECT feature, class, avg(v) AS mean, quantile_cont(v, 0.5) AS median FROM l GROUP BY 1, 2
"""

RULE_PERFORMANCE_SQL = f"""
WITH f AS ({PURCHASE_FEATURES_SQL}),
r AS (SELECT class,
             coalesce(time_since_signup <= 1, false) AS r1, coalesce(device_velocity_24h >= 2, false) AS r2,
             coalesce(device_transaction_count >= 2, false) AS r3, coalesce(device_transaction_count >= 5, false) AS r4
      FROM f),
l AS (SELECT 'time_since_signup <= 1h' AS rule, r1 AS flag, class FROM r
      UNION ALL SELECT 'device_velocity_24h >= 2', r2, class FROM r
      UNION ALL SELECT 'device_transaction_count >= 2', r3, class FROM r
      UNION ALL SELECT 'device_transaction_count >= 5', r4, class FROM r
      UNION ALL SELECT 'tsu<=1h OR velocity>=2', r1 OR r2, class FROM r
      UNION ALL SELECT 'tsu<=1h OR device_count>=2', r1 OR r3, class FROM r)
SELECT rule, count(*) FILTER (WHERE flag) AS flagged, count(*) FILTER (WHERE flag AND class = 1) AS frauds_caught,
       count(*) FILTER (WHERE flag AND class <> 1) AS legit_flagged,
       CASE WHEN count(*) FILTER (WHERE class = 1) > 0
            THEN count(*) FILTER (WHERE flag AND class = 1) / count(*) FILTER (WHERE class = 1) END AS recall,
       CASE WHEN count(*) FILTER (WHERE flag) > 0
            THEN count(*) FILTER (WHERE flag AND class = 1) / count(*) FILTER (WHERE flag) ELSE 0.0 END AS precision
FROM l GROUP BY 1
"""

_UNCOVERED_FEATURES = ["time_since_signup", "device_transaction_count", "device_velocity_24h", "purchase_value", "age"]

UNCOVERED_FRAUD_PROFILE_SQL = f"""
WITH f AS ({PURCHASE_FEATURES_SQL}),
k AS (SELECT *, coalesce(time_since_signup <= 1 OR device_transaction_count >= 2, false) AS covered FROM f),
s AS (SELECT CASE WHEN count(*) FILTER (WHERE class = 1) > 0
                  THEN count(*) FILTER (WHERE class = 1 AND NOT covered) / count(*) FILTER (WHERE class = 1) END AS share
      FROM k),
u AS (SELECT * FROM k WHERE NOT covered),
l AS ({" UNION ALL ".join(f"SELECT '{c}' AS feature, class, CAST({c} AS DOUBLE) AS v FROM u" for c in _UNCOVERED_FEATURES)})
SELECT l.class, l.feature, count(*) AS rows, quantile_cont(l.v, 0.5) AS median, any_value(s.share) AS uncovered_fraud_share
FROM l, s GROUP BY 1, 2
"""
