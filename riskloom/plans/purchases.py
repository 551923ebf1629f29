"""Purchase jobs: cleaning, IP enrichment and the engineered feature table.

Each public function takes ``(spark, folder)`` where ``folder`` holds the raw
tables, and returns a DataFrame. Jobs that must persist a table write it under
the shared checkpoint folder and return it read back. Within one application
the cleaned and feature tables are written once and reused by later jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.operators import cleaning, features, geo
from riskloom.session import work_path
from riskloom.sources.sinks import write_table, written_table
from riskloom.sources.tables import read_table

FEATURE_COLUMNS = [
    "txn_id", "user_id", "signup_time", "purchase_time", "purchase_value", "device_id", "source",
    "browser", "sex", "age", "ip_address", "received_at", "class", "ip_int", "country", "hour_of_day",
    "day_of_week", "time_since_signup", "user_transaction_count", "device_transaction_count",
    "device_user_count", "device_velocity_24h",
]
NUMERIC_FEATURES = [
    "purchase_value", "age", "hour_of_day", "day_of_week", "time_since_signup",
    "user_transaction_count", "device_transaction_count", "device_user_count", "device_velocity_24h",
]
CATEGORICAL_FEATURES = ["source", "browser", "sex", "country"]

_written: dict[tuple, str] = {}


def _input_files(spark: SparkSession, folder: str) -> int:
    """A digest of the names, sizes and times of a folder's files; it changes when a table does."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return hash(tuple(sorted(map(tuple, files.select("path", "length", "modificationTime").collect()))))


def reuse(spark: SparkSession, folder: str, name: str, build) -> DataFrame:
    """Write the table built by ``build`` once per application and state of the folder, then reuse it."""
    key = (spark.sparkContext.applicationId, folder, _input_files(spark, folder), name)
    known = written_table(spark, _written[key]) if key in _written else None
    if known is not None:
        return known
    _written[key] = work_path(spark, name)
    return write_table(build(), _written[key])


def purchases(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "purchases")


def ip_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return geo.load_ip_ranges(read_table(spark, folder, "ip_ranges"))


def cleaned_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned purchase table (written once, then reused)."""
    return reuse(spark, folder, "clean_purchases", lambda: cleaning.clean_fraud_data(purchases(spark, folder)))


def build_features(clean: DataFrame, ranges: DataFrame) -> DataFrame:
    """Country, time, frequency and velocity features over cleaned purchases."""
    return geo.add_geolocation(features.engineer_fraud_features(clean, 24.0), ranges, "ip_address").select(*FEATURE_COLUMNS)


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The engineered feature table keyed by txn_id (written once, then reused)."""
    return reuse(
        spark, folder, "purchase_features",
        lambda: build_features(cleaned_purchases(spark, folder), ip_ranges(spark, folder)),
    )


# ---- registered jobs -------------------------------------------------------------------------


def clean_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Drop exact repeats, drop too-sparse columns, fill gaps with median or mode; write the table."""
    clean = cleaning.clean_fraud_data(purchases(spark, folder))
    return write_table(clean, work_path(spark, "clean_purchases"))


def dedupe_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct purchase row (nulls equal, NaN equal)."""
    return cleaning.drop_duplicates(purchases(spark, folder))


def missing_value_report(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column of the raw purchases."""
    return cleaning.missing_value_report(purchases(spark, folder))


def impute_missing_values(spark: SparkSession, folder: str) -> DataFrame:
    """The missing-value policy alone, on all raw rows (repeats kept)."""
    return cleaning.impute_missing(purchases(spark, folder), threshold=0.5)


def load_ip_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """The range lookup with integer bounds."""
    return ip_ranges(spark, folder)


def country_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Country of every raw purchase row by IP range lookup."""
    raw = purchases(spark, folder).select("txn_id", "ip_address")
    return geo.add_geolocation(raw, ip_ranges(spark, folder), "ip_address").select("txn_id", "ip_int", "country")


def ip_match_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of raw purchase rows whose lookup finds a country."""
    return geo.match_rate(country_lookup(spark, folder))


def fraud_rate_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud rate per country with at least 50 cleaned purchases."""
    feats = feature_table(spark, folder).select("country", "class")
    return geo.fraud_rate_by_group(feats, "country", "class", 50).select(
        "country", "transactions", "frauds", "fraud_rate"
    )


def top_fraud_countries(spark: SparkSession, folder: str) -> DataFrame:
    """The ten countries with the highest fraud rate among those with at least 100 cleaned purchases, ranked."""
    feats = feature_table(spark, folder).select("country", "class")
    top = geo.top_fraud_countries(feats, 10, group_col="country", min_count=100)
    order = Window.orderBy(F.desc("fraud_rate"), F.desc("transactions"), "country")
    return top.select(F.row_number().over(order).alias("rank"), "country", "transactions", "frauds", "fraud_rate")


def fraud_rate_by_country_fresh(spark: SparkSession, folder: str) -> DataFrame:
    """The same report computed from the raw tables in one plan (no reused tables)."""
    feats = build_features(cleaning.clean_fraud_data(purchases(spark, folder)), ip_ranges(spark, folder))
    return geo.fraud_rate_by_group(feats.select("country", "class"), "country", "class", 50).select(
        "country", "transactions", "frauds", "fraud_rate"
    )


def time_features(spark: SparkSession, folder: str) -> DataFrame:
    """Hour, weekday and signup gap of every raw purchase row."""
    df = features.add_time_features(purchases(spark, folder))
    return df.select("txn_id", "hour_of_day", "day_of_week", "time_since_signup")


def frequency_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user and per-device counts over distinct purchase rows."""
    distinct = cleaning.drop_duplicates(purchases(spark, folder)).select("txn_id", "user_id", "device_id")
    return features.add_frequency_features(distinct).select(
        "txn_id", "user_transaction_count", "device_transaction_count", "device_user_count"
    )


def device_velocity_24h(spark: SparkSession, folder: str) -> DataFrame:
    """24-hour device velocity of every distinct purchase with a device."""
    distinct = cleaning.drop_duplicates(purchases(spark, folder)).select(
        "txn_id", "user_id", "device_id", "purchase_time"
    )
    out = features.add_velocity_features(distinct, 24.0)
    return out.filter(F.col("device_id").isNotNull()).select("txn_id", "device_id", "device_velocity_24h")


def purchase_features(spark: SparkSession, folder: str) -> DataFrame:
    """Whole feature job: clean, enrich, engineer; write the table keyed by txn_id."""
    clean = clean_purchases(spark, folder)
    feats = build_features(clean, ip_ranges(spark, folder))
    return write_table(feats, work_path(spark, "purchase_features"))


def purchase_label_split(spark: SparkSession, folder: str) -> DataFrame:
    """Model features and label of the feature table, keyed by txn_id."""
    feats = feature_table(spark, folder)
    return cleaning.split_features_target(
        feats.withColumnRenamed("class", "label"), "label", NUMERIC_FEATURES + CATEGORICAL_FEATURES, key="txn_id"
    )


# ---- the same results stated in DuckDB SQL over the raw tables (checked by the tests) ---------

CLEAN_PURCHASES_SQL = """
WITH d AS (SELECT DISTINCT * FROM purchases),
st AS (
  SELECT quantile_cont(user_id, 0.5) AS m_user,
         quantile_cont(purchase_value, 0.5) FILTER (WHERE NOT isnan(purchase_value)) AS m_value,
         quantile_cont(age, 0.5) AS m_age,
         quantile_cont(ip_address, 0.5) FILTER (WHERE NOT isnan(ip_address)) AS m_ip
  FROM d),
mo AS (
  SELECT
    (SELECT signup_time FROM d WHERE signup_time IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS signup_time,
    (SELECT device_id FROM d WHERE device_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS device_id,
    (SELECT source FROM d WHERE source IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS source,
    (SELECT browser FROM d WHERE browser IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS browser,
    (SELECT sex FROM d WHERE sex IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS sex)
SELECT d.txn_id,
  coalesce(d.user_id, CAST(trunc(st.m_user) AS BIGINT)) AS user_id,
  coalesce(d.signup_time, mo.signup_time) AS signup_time,
  d.purchase_time,
  CASE WHEN d.purchase_value IS NULL OR isnan(d.purchase_value) THEN st.m_value ELSE d.purchase_value END AS purchase_value,
  coalesce(d.device_id, mo.device_id) AS device_id,
  coalesce(d.source, mo.source) AS source,
  coalesce(d.browser, mo.browser) AS browser,
  coalesce(d.sex, mo.sex) AS sex,
  coalesce(d.age, CAST(trunc(st.m_age) AS INTEGER)) AS age,
  CASE WHEN d.ip_address IS NULL OR isnan(d.ip_address) THEN st.m_ip ELSE d.ip_address END AS ip_address,
  d.received_at, d.class
FROM d, st, mo
"""

IMPUTE_MISSING_VALUES_SQL = CLEAN_PURCHASES_SQL.replace(
    "WITH d AS (SELECT DISTINCT * FROM purchases)", "WITH d AS (SELECT * FROM purchases)"
)

DEDUPE_PURCHASES_SQL = "SELECT DISTINCT * FROM purchases"

MISSING_VALUE_REPORT_SQL = """
WITH n AS (SELECT count(*) AS n FROM purchases),
m AS (
  SELECT 'txn_id' AS column_name, count(*) FILTER (WHERE txn_id IS NULL) AS missing FROM purchases
  UNION ALL SELECT 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM purchases
  UNION ALL SELECT 'signup_time', count(*) FILTER (WHERE signup_time IS NULL) FROM purchases
  UNION ALL SELECT 'purchase_time', count(*) FILTER (WHERE purchase_time IS NULL) FROM purchases
  UNION ALL SELECT 'purchase_value', count(*) FILTER (WHERE purchase_value IS NULL OR isnan(purchase_value)) FROM purchases
  UNION ALL SELECT 'device_id', count(*) FILTER (WHERE device_id IS NULL) FROM purchases
  UNION ALL SELECT 'source', count(*) FILTER (WHERE source IS NULL) FROM purchases
  UNION ALL SELECT 'browser', count(*) FILTER (WHERE browser IS NULL) FROM purchases
  UNION ALL SELECT 'sex', count(*) FILTER (WHERE sex IS NULL) FROM purchases
  UNION ALL SELECT 'age', count(*) FILTER (WHERE age IS NULL) FROM purchases
  UNION ALL SELECT 'ip_address', count(*) FILTER (WHERE ip_address IS NULL OR isnan(ip_address)) FROM purchases
  UNION ALL SELECT 'received_at', count(*) FILTER (WHERE received_at IS NULL) FROM purchases
  UNION ALL SELECT 'class', count(*) FILTER (WHERE class IS NULL) FROM purchases)
SELECT column_name, missing, round_even(100.0 * missing / n, 3) AS missing_pct FROM m, n WHERE missing > 0
"""

LOAD_IP_RANGES_SQL = """
SELECT CAST(trunc(lower_bound_ip_address) AS BIGINT) AS lower_ip, upper_bound_ip_address AS upper_ip, country
FROM ip_ranges
"""

_RANGES_CTE = """
rr AS (SELECT CAST(trunc(lower_bound_ip_address) AS BIGINT) AS lo, upper_bound_ip_address AS up, country FROM ip_ranges),
rb AS (SELECT lo, up, country FROM (
         SELECT *, row_number() OVER (PARTITION BY lo ORDER BY up DESC, country) AS rn FROM rr) WHERE rn = 1)
"""

COUNTRY_LOOKUP_SQL = f"""
WITH {_RANGES_CTE},
p AS (SELECT txn_id, CASE WHEN ip_address IS NULL OR isnan(ip_address) OR isinf(ip_address) THEN NULL
                          ELSE CAST(trunc(ip_address) AS BIGINT) END AS ip_int FROM purchases)
SELECT p.txn_id, p.ip_int,
       CASE WHEN rb.lo IS NOT NULL AND p.ip_int <= rb.up THEN rb.country ELSE 'Unknown' END AS country
FROM p ASOF LEFT JOIN rb ON p.ip_int >= rb.lo
"""

IP_MATCH_RATE_SQL = f"""
WITH l AS ({COUNTRY_LOOKUP_SQL})
SELECT count(*) AS rows, count(*) FILTER (WHERE country <> 'Unknown') AS matched,
       count(*) FILTER (WHERE country <> 'Unknown') / count(*) AS match_rate
FROM l
"""

TIME_FEATURES_SQL = """
SELECT txn_id, CAST(hour(purchase_time) AS INTEGER) AS hour_of_day,
       CAST(isodow(purchase_time) - 1 AS INTEGER) AS day_of_week,
       (epoch_us(purchase_time) - epoch_us(signup_time)) / 3600000000.0 AS time_since_signup
FROM purchases
"""

_FREQ_VEL_BODY = """
u AS (SELECT user_id, count(*) AS n FROM base WHERE user_id IS NOT NULL GROUP BY 1),
dv AS (SELECT device_id, count(*) AS n, count(DISTINCT user_id) AS nu FROM base WHERE device_id IS NOT NULL GROUP BY 1),
v AS (SELECT a.txn_id, count(b.txn_id) AS vel
      FROM base a LEFT JOIN base b
        ON a.device_id = b.device_id AND b.user_id IS NOT NULL
       AND b.purchase_time > a.purchase_time - INTERVAL 24 HOUR
       AND (b.purchase_time < a.purchase_time OR (b.purchase_time = a.purchase_time AND b.txn_id <= a.txn_id))
      WHERE a.device_id IS NOT NULL
      GROUP BY 1)
"""

FREQUENCY_FEATURES_SQL = f"""
WITH base AS (SELECT DISTINCT * FROM purchases), {_FREQ_VEL_BODY}
SELECT base.txn_id, u.n AS user_transaction_count, dv.n AS device_transaction_count, dv.nu AS device_user_count
FROM base LEFT JOIN u ON base.user_id = u.user_id LEFT JOIN dv ON base.device_id = dv.device_id
"""

DEVICE_VELOCITY_24H_SQL = f"""
WITH base AS (SELECT DISTINCT * FROM purchases), {_FREQ_VEL_BODY}
SELECT base.txn_id, base.device_id, v.vel AS device_velocity_24h
FROM base JOIN v ON base.txn_id = v.txn_id
"""

PURCHASE_FEATURES_SQL = f"""
WITH base AS ({CLEAN_PURCHASES_SQL}), {_RANGES_CTE},
g AS (SELECT b.txn_id, CASE WHEN isnan(b.ip_address) OR isinf(b.ip_address) THEN NULL
                            ELSE CAST(trunc(b.ip_address) AS BIGINT) END AS ip_int FROM base b),
gc AS (SELECT g.txn_id, g.ip_int,
              CASE WHEN rb.lo IS NOT NULL AND g.ip_int <= rb.up THEN rb.country ELSE 'Unknown' END AS country
       FROM g ASOF LEFT JOIN rb ON g.ip_int >= rb.lo),
{_FREQ_VEL_BODY}
SELECT base.*, gc.ip_int, gc.country,
       CAST(hour(base.purchase_time) AS INTEGER) AS hour_of_day,
       CAST(isodow(base.purchase_time) - 1 AS INTEGER) AS day_of_week,
       (epoch_us(base.purchase_time) - epoch_us(base.signup_time)) / 3600000000.0 AS time_since_signup,
       u.n AS user_transaction_count, dv.n AS device_transaction_count, dv.nu AS device_user_count,
       v.vel AS device_velocity_24h
FROM base JOIN gc ON base.txn_id = gc.txn_id
LEFT JOIN u ON base.user_id = u.user_id LEFT JOIN dv ON base.device_id = dv.device_id
LEFT JOIN v ON base.txn_id = v.txn_id
"""

FRAUD_RATE_BY_COUNTRY_SQL = f"""
WITH f AS ({PURCHASE_FEATURES_SQL})
SELECT country, count(*) AS transactions, count(*) FILTER (WHERE class = 1) AS frauds,
       round_even(count(*) FILTER (WHERE class = 1) / count(*), 4) AS fraud_rate
FROM f GROUP BY country HAVING count(*) >= 50
"""

PURCHASE_LABEL_SPLIT_SQL = f"""
WITH f AS ({PURCHASE_FEATURES_SQL})
SELECT txn_id, purchase_value, age, hour_of_day, day_of_week, time_since_signup, user_transaction_count,
       device_transaction_count, device_user_count, device_velocity_24h, source, browser, sex, country,
       class AS label
FROM f
"""
