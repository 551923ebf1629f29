"""Device and account jobs: history as known at each purchase, and bursts of fresh accounts on one device."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.numbers import MICROS_PER_HOUR, micros_since_epoch
from riskloom.functions.prefix import running_totals
from riskloom.operators.cleaning import drop_duplicates
from riskloom.plans.purchases import purchases
from riskloom.session import work_path
from riskloom.sources.sinks import write_table

BURST_HOURS = 6
FRESH_HOURS = 24


def _hour(micros: str) -> Column:
    """The hour of a time; running totals split a busy device or account by it."""
    return F.floor(F.col(micros) / MICROS_PER_HOUR)


def purchase_history(rows: DataFrame) -> DataFrame:
    """Purchases of the account, and purchases and accounts of the device, up to and with each purchase.

    ``rows`` holds one row per ``txn_id`` with ``user_id``, ``device_id`` and
    ``purchase_time``; rows at the same time count in the order of their ids. A
    missing key gives missing counts.
    """
    spark = rows.sparkSession
    timed = rows.select("txn_id", "user_id", "device_id", micros_since_epoch(F.col("purchase_time")).alias("at"))
    timed = write_table(timed, work_path(spark, "purchase_times"))
    order = [F.col("at"), F.col("txn_id")]
    firsts = timed.where("user_id is not null and device_id is not null").groupBy("device_id", "user_id").agg(
        F.min(F.struct("at", "txn_id")).alias("first")).select(F.col("first.txn_id").alias("txn_id"), F.lit(1).alias("new_user"))
    marked = timed.withColumn("user_purchases", F.lit(1)).withColumn("device_purchases", F.lit(1))
    users = running_totals(marked.where("user_id is not null"), ["user_id"], order, _hour("at"), ["user_purchases"])
    devices = running_totals(
        marked.where("device_id is not null").join(firsts, "txn_id", "left").fillna(0, ["new_user"]),
        ["device_id"], order, _hour("at"), ["device_purchases", "new_user"])
    return (timed.select("txn_id")
            .join(users.select("txn_id", F.col("cum_user_purchases").alias("user_purchases")), "txn_id", "left")
            .join(devices.select("txn_id", F.col("cum_device_purchases").alias("device_purchases"),
                                 F.col("cum_new_user").alias("device_users")), "txn_id", "left"))


def device_bursts(rows: DataFrame, burst_hours: int = BURST_HOURS, fresh_hours: int = FRESH_HOURS) -> DataFrame:
    """Devices on which at least two fresh accounts bought within ``burst_hours``, ranked by the most accounts at once.

    An account is in a device's window from its purchase until ``burst_hours``
    later, longer if it buys again by then. Accounts at once are a running sum of those who come and go.
    """
    spark, width = rows.sparkSession, burst_hours * MICROS_PER_HOUR
    age = F.timestamp_diff("MICROSECOND", F.col("signup_time"), F.col("purchase_time"))
    fresh = rows.where(F.col("user_id").isNotNull() & F.col("device_id").isNotNull() & (age <= fresh_hours * MICROS_PER_HOUR))
    fresh = write_table(fresh.select("device_id", "user_id", "purchase_time", "class",
                                     micros_since_epoch(F.col("purchase_time")).alias("at")), work_path(spark, "fresh_purchases"))
    own = Window.partitionBy("device_id", "user_id").orderBy("at")
    visits = fresh.select("device_id", "user_id", "at").distinct().select(
        "device_id", "at", (F.col("at") - F.lag("at").over(own)).alias("since"), (F.lead("at").over(own) - F.col("at")).alias("until"))
    comes = visits.where(F.col("since").isNull() | (F.col("since") >= width)).select("device_id", "at", F.lit(1).alias("accounts"))
    goes = visits.where(F.col("until").isNull() | (F.col("until") >= width)).select(
        "device_id", (F.col("at") + width).alias("at"), F.lit(-1).alias("accounts"))
    changes = comes.unionByName(goes).groupBy("device_id", "at").agg(F.sum("accounts").alias("accounts"))
    present = running_totals(changes, ["device_id"], [F.col("at")], _hour("at"), ["accounts"])
    peak = present.groupBy("device_id").agg(F.min(F.struct((-F.col("cum_accounts")).alias("n"), "at")).alias("peak")).select(
        "device_id", (-F.col("peak.n")).alias("accounts"), F.col("peak.at").alias("end")).where("accounts >= 2")
    peak = write_table(peak, work_path(spark, "device_peaks"))
    bursts = fresh.join(peak, "device_id").where((F.col("at") > F.col("end") - width) & (F.col("at") <= F.col("end"))).groupBy(
        "device_id", "accounts").agg(
        F.min("purchase_time").alias("burst_start"), F.max("purchase_time").alias("burst_end"),
        F.count("*").alias("purchases"), F.count_if(F.col("class") == 1).alias("frauds"))
    # Ranks come from the few distinct numbers of accounts, not from a sort of all devices.
    more = Window.orderBy(F.desc("accounts")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = peak.groupBy("accounts").agg(F.count("*").alias("n")).select(
        "accounts", (F.coalesce(F.sum("n").over(more), F.lit(0)) + 1).alias("ring_rank"))
    return bursts.join(ranks, "accounts").select(
        "device_id", "ring_rank", "accounts", "burst_start", "burst_end", "purchases", "frauds")


def purchase_history_features(spark: SparkSession, folder: str) -> DataFrame:
    """Account and device history of every distinct purchase, with nothing from after it."""
    return purchase_history(drop_duplicates(purchases(spark, folder)))


def device_ring_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Suspected device rings: several fresh accounts buying on one device within six hours."""
    return device_bursts(drop_duplicates(purchases(spark, folder)))


# ---- the same results stated in DuckDB SQL (checked by the tests) ------------------------------

PURCHASE_HISTORY_FEATURES_SQL = """
WITH d AS (SELECT DISTINCT * FROM purchases),
f AS (SELECT *, row_number() OVER (PARTITION BY device_id, user_id ORDER BY purchase_time, txn_id) = 1 AND user_id IS NOT NULL AS new_user
      FROM d)
SELECT txn_id,
       CASE WHEN user_id IS NOT NULL THEN row_number() OVER (PARTITION BY user_id ORDER BY purchase_time, txn_id) END AS user_purchases,
       CASE WHEN device_id IS NOT NULL THEN row_number() OVER (PARTITION BY device_id ORDER BY purchase_time, txn_id) END AS device_purchases,
       CASE WHEN device_id IS NOT NULL THEN CAST(sum(CAST(new_user AS INTEGER)) OVER (
            PARTITION BY device_id ORDER BY purchase_time, txn_id ROWS UNBOUNDED PRECEDING) AS BIGINT) END AS device_users
FROM f
"""

DEVICE_RING_BURSTS_SQL = """
WITH f AS (SELECT DISTINCT * FROM purchases
           WHERE user_id IS NOT NULL AND device_id IS NOT NULL AND purchase_time - signup_time <= INTERVAL 24 HOUR),
w AS (SELECT a.device_id, a.purchase_time AS burst_end, count(DISTINCT b.user_id) AS accounts, min(b.purchase_time) AS burst_start,
             count(DISTINCT b.txn_id) AS purchases, count(DISTINCT b.txn_id) FILTER (WHERE b.class = 1) AS frauds
      FROM f a JOIN f b ON a.device_id = b.device_id AND b.purchase_time <= a.purchase_time
                       AND b.purchase_time > a.purchase_time - INTERVAL 6 HOUR
      GROUP BY 1, 2),
p AS (SELECT * FROM w WHERE accounts >= 2
      QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY accounts DESC, burst_end) = 1)
SELECT device_id, rank() OVER (ORDER BY accounts DESC) AS ring_rank, accounts, burst_start, burst_end, purchases, frauds FROM p
"""
