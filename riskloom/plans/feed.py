"""Jobs over the second purchase channel, landed as raw text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.ipv4 import ip_text_to_int
from riskloom.operators import geo
from riskloom.plans.purchases import ip_ranges
from riskloom.session import work_path
from riskloom.sources import feed as landed
from riskloom.sources.sinks import write_table
from riskloom.sources.tables import PURCHASE_FEED_SCHEMA, table_path


def raw_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines read with an explicit all-text schema."""
    return spark.read.schema(PURCHASE_FEED_SCHEMA).parquet(table_path(folder, "purchase_feed"))


def ip_to_integer(spark: SparkSession, folder: str) -> DataFrame:
    """IPv4 integer of the address text of every landed line."""
    feed = raw_feed(spark, folder)
    return feed.select("feed_row_id", "ip_address", ip_text_to_int(F.col("ip_address")).alias("ip_int"))


def ingest_purchase_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, validated, de-duplicated purchase rows; invalid lines are written to a quarantine table."""
    parsed = landed.parse_lines(raw_feed(spark, folder))
    out = work_path(spark, "purchase_feed_ingest")
    write_table(landed.quarantine(parsed), f"{out}/quarantine")
    return write_table(landed.typed_rows(parsed), f"{out}/typed")


def feed_validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: line counts by validation outcome."""
    return landed.validation_summary(landed.parse_lines(raw_feed(spark, folder)))


def feed_country_fraud_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud rate per IP country of the valid, de-duplicated feed rows (countries with 50 or more rows)."""
    rows = landed.typed_rows(landed.parse_lines(raw_feed(spark, folder)))
    enriched = geo.add_geolocation(rows.select("feed_row_id", "ip_address", "class"), ip_ranges(spark, folder))
    return geo.fraud_rate_by_group(enriched, "country", "class", 50).select(
        "country", "transactions", "frauds", "fraud_rate"
    )


# ---- the same results stated in DuckDB SQL (checked by the tests) ------------------------------

_TRIM = "nullif(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '')"

_IP_CASE = """
  CASE
    WHEN s IS NULL THEN NULL
    WHEN length(s) - length(replace(s, '.', '')) = 3 THEN
      CASE WHEN regexp_full_match(s, '(0|[1-9][0-9]{0,2})\\.(0|[1-9][0-9]{0,2})\\.(0|[1-9][0-9]{0,2})\\.(0|[1-9][0-9]{0,2})')
                AND TRY_CAST(split_part(s, '.', 1) AS BIGINT) <= 255 AND TRY_CAST(split_part(s, '.', 2) AS BIGINT) <= 255
                AND TRY_CAST(split_part(s, '.', 3) AS BIGINT) <= 255 AND TRY_CAST(split_part(s, '.', 4) AS BIGINT) <= 255
           THEN TRY_CAST(split_part(s, '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part(s, '.', 2) AS BIGINT) * 65536
                + TRY_CAST(split_part(s, '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part(s, '.', 4) AS BIGINT) END
    WHEN regexp_full_match(s, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN
      TRY_CAST(CASE WHEN regexp_extract(s, '^([+-]?[0-9]*)', 1) IN ('', '+', '-') THEN '0'
                    ELSE regexp_extract(s, '^([+-]?[0-9]*)', 1) END AS BIGINT)
  END
"""

IP_TO_INTEGER_SQL = f"""
WITH t AS (SELECT feed_row_id, ip_address, {_TRIM.format(c="ip_address")} AS s FROM purchase_feed)
SELECT feed_row_id, ip_address,
{_IP_CASE} AS ip_int
FROM t
"""

_PARSED_CTE = f"""
t AS (SELECT feed_row_id, file_name, line_no,
             {_TRIM.format(c="user_id")} AS t_user_id, {_TRIM.format(c="signup_time")} AS t_signup_time,
             {_TRIM.format(c="purchase_time")} AS t_purchase_time, {_TRIM.format(c="purchase_value")} AS t_purchase_value,
             {_TRIM.format(c="device_id")} AS t_device_id, {_TRIM.format(c="source")} AS t_source,
             {_TRIM.format(c="browser")} AS t_browser, {_TRIM.format(c="sex")} AS t_sex,
             {_TRIM.format(c="age")} AS t_age, {_TRIM.format(c="ip_address")} AS t_ip_address,
             {_TRIM.format(c="class")} AS t_class
      FROM purchase_feed),
p AS (SELECT t.*,
        CASE WHEN regexp_full_match(t_user_id, '[+-]?[0-9]+') THEN TRY_CAST(t_user_id AS BIGINT) END AS user_id,
        CASE WHEN regexp_full_match(t_signup_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?')
             THEN TRY_CAST(replace(t_signup_time, 'T', ' ') AS TIMESTAMP) END AS signup_time,
        CASE WHEN regexp_full_match(t_purchase_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?')
             THEN TRY_CAST(replace(t_purchase_time, 'T', ' ') AS TIMESTAMP) END AS purchase_time,
        CASE WHEN regexp_full_match(t_purchase_value, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(t_purchase_value AS DOUBLE) END AS purchase_value,
        t_device_id AS device_id, t_source AS source, t_browser AS browser, t_sex AS sex,
        CASE WHEN regexp_full_match(t_age, '[+-]?[0-9]+(\\.0+)?') THEN TRY_CAST(regexp_extract(t_age, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS age,
        t_ip_address AS ip_address,
        CASE WHEN t_class IN ('0', '1') THEN CAST(t_class AS INTEGER) END AS class
      FROM t),
v AS (SELECT *, purchase_time IS NULL AS bad_purchase_time, class IS NULL AS bad_class, user_id IS NULL AS bad_user_id,
             NOT (purchase_time IS NULL OR class IS NULL OR user_id IS NULL) AS valid FROM p),
firsts AS (SELECT min(feed_row_id) AS feed_row_id FROM v WHERE valid
           GROUP BY t_user_id, t_signup_time, t_purchase_time, t_purchase_value, t_device_id, t_source, t_browser,
                    t_sex, t_age, t_ip_address, t_class),
typed AS (SELECT feed_row_id, user_id, signup_time, purchase_time, purchase_value, device_id, source, browser, sex,
                 age, ip_address, class FROM v WHERE valid AND feed_row_id IN (SELECT feed_row_id FROM firsts))
"""

INGEST_PURCHASE_FEED_SQL = f"WITH {_PARSED_CTE} SELECT * FROM typed"

FEED_VALIDATION_SUMMARY_SQL = f"""
WITH {_PARSED_CTE}
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE valid) AS valid,
       count(*) FILTER (WHERE NOT valid) AS quarantined,
       count(*) FILTER (WHERE valid AND feed_row_id NOT IN (SELECT feed_row_id FROM firsts)) AS redelivered,
       count(*) FILTER (WHERE bad_purchase_time) AS bad_purchase_time, count(*) FILTER (WHERE bad_class) AS bad_class,
       count(*) FILTER (WHERE bad_user_id) AS bad_user_id
FROM v GROUP BY 1
"""

FEED_COUNTRY_FRAUD_RATES_SQL = f"""
WITH {_PARSED_CTE},
rr AS (SELECT CAST(trunc(lower_bound_ip_address) AS BIGINT) AS lo, upper_bound_ip_address AS up, country FROM ip_ranges),
rb AS (SELECT lo, up, country FROM (
         SELECT *, row_number() OVER (PARTITION BY lo ORDER BY up DESC, country) AS rn FROM rr) WHERE rn = 1),
g AS (SELECT feed_row_id, class, {_IP_CASE} AS ip_int FROM (SELECT *, ip_address AS s FROM typed)),
c AS (SELECT g.class, CASE WHEN rb.lo IS NOT NULL AND g.ip_int <= rb.up THEN rb.country ELSE 'Unknown' END AS country
      FROM g ASOF LEFT JOIN rb ON g.ip_int >= rb.lo)
SELECT country, count(*) AS transactions, count(*) FILTER (WHERE class = 1) AS frauds,
       round_even(count(*) FILTER (WHERE class = 1) / count(*), 4) AS fraud_rate
FROM c GROUP BY 1 HAVING count(*) >= 50
"""
