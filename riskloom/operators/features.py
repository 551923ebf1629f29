"""Time, frequency and velocity features of purchases.

Frequency counts are group-by aggregates joined back to the rows (partial
aggregation before the shuffle; AQE splits a hot device's join partition).

Velocity is the number of purchases of the same device in the half-open window
``(t - W, t]``, counting rows at exactly ``t`` only up to the current one in key
order. It is computed as a running sum over a per-device event stream: each
purchase enters the window at its own time (+1 if it has a user) and leaves it
at ``t + W`` (-1), and exits at an instant sort before entries at that instant.
The running sum is split in two levels so no device is ever handled by a
single task: a window inside ``(device, time block)`` partitions, plus the
running total of earlier blocks of the device taken from a small per-block
summary. A device holding a third of all rows is spread over all of its blocks.

``engineer_fraud_features`` does that for busy devices only. The rows of every other device meet in
one task anyway, for its counts, and window frames over them give the velocity without further events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numbers import MICROS_PER_HOUR, micros_since_epoch

DEFAULT_BLOCK_SECONDS = 3600
#: Purchases above which a device is busy: its rows aren't brought together.
BUSY_DEVICE_ROWS = 2000


def add_time_features(
    df: DataFrame, time_col: str = "purchase_time", signup_col: str = "signup_time"
) -> DataFrame:
    """hour_of_day, day_of_week (Monday 0 .. Sunday 6), time_since_signup in fractional hours."""
    gap = F.timestamp_diff("MICROSECOND", F.col(signup_col), F.col(time_col))
    return df.withColumns(
        {
            "hour_of_day": F.hour(time_col),
            "day_of_week": F.weekday(time_col),
            "time_since_signup": gap.cast("double") / F.lit(float(MICROS_PER_HOUR)),
        }
    )


def add_frequency_features(df: DataFrame, user_col: str = "user_id", device_col: str = "device_id") -> DataFrame:
    """Whole-table purchases per user and per device, and distinct users per device.

    A null key gives null counts; distinct users count non-null users only.
    """
    return df.join(_user_counts(df, user_col), user_col, "left").join(_device_counts(df, user_col, device_col), device_col, "left").select(
        *df.columns, "user_transaction_count", "device_transaction_count", "device_user_count"
    )


def _user_counts(df: DataFrame, user_col: str) -> DataFrame:
    return (
        df.filter(F.col(user_col).isNotNull())
        .groupBy(user_col)
        .agg(F.count(F.lit(1)).alias("user_transaction_count"))
    )


def _device_counts(df: DataFrame, user_col: str, device_col: str) -> DataFrame:
    device_users = (
        df.filter(F.col(device_col).isNotNull())
        .groupBy(device_col, user_col)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return device_users.groupBy(device_col).agg(
        F.sum("_n").alias("device_transaction_count"),
        F.count(user_col).alias("device_user_count"),
    )


def add_velocity_features(
    df: DataFrame,
    window_hours: float = 24.0,
    key_col: str = "txn_id",
    device_col: str = "device_id",
    time_col: str = "purchase_time",
    user_col: str = "user_id",
    out_col: str | None = None,
    block_seconds: int = DEFAULT_BLOCK_SECONDS,
) -> DataFrame:
    """Add ``device_velocity_{int(W)}h``: purchases of the device in ``(t - W, t]``.

    Only rows with a user count; rows without a device get null. ``key_col`` must
    be unique and breaks ties between rows at the same instant.
    """
    out_col = out_col or f"device_velocity_{int(window_hours)}h"
    width = int(round(window_hours * MICROS_PER_HOUR))
    block = int(block_seconds) * 1_000_000
    cols = df.columns
    rows = df.withColumn("_t", micros_since_epoch(F.col(time_col)))
    has_device = rows.filter(F.col(device_col).isNotNull() & F.col("_t").isNotNull())
    no_device = rows.filter(F.col(device_col).isNull() | F.col("_t").isNull())
    entries = has_device.select(
        *[F.col(c) for c in cols],
        F.col(device_col).alias("_dev"),
        F.col("_t").alias("_et"),
        F.lit(1).alias("_kind"),
        F.col(key_col).alias("_key"),
        F.when(F.col(user_col).isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("_w"),
    )
    exits = has_device.filter(F.col(user_col).isNotNull()).select(
        *[F.lit(None).cast(t).alias(c) for c, t in df.dtypes],
        F.col(device_col).alias("_dev"),
        (F.col("_t") + F.lit(width)).alias("_et"),
        F.lit(0).alias("_kind"),
        F.col(key_col).alias("_key"),
        F.lit(-1).alias("_w"),
    )
    events = entries.unionByName(exits).withColumn("_blk", F.floor(F.col("_et") / F.lit(block)))
    in_block = Window.partitionBy("_dev", "_blk").orderBy("_et", "_kind", "_key").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    events = events.withColumn("_run", F.sum("_w").over(in_block))
    totals = events.groupBy("_dev", "_blk").agg(F.sum("_w").alias("_tot"))
    earlier = Window.partitionBy("_dev").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_dev", "_blk", F.coalesce(F.sum("_tot").over(earlier), F.lit(0)).alias("_off"))
    scored = (
        events.filter(F.col("_kind") == 1)
        .join(offsets, ["_dev", "_blk"], "inner")
        .select(*[F.col(c) for c in cols], (F.col("_off") + F.col("_run")).cast("long").alias(out_col))
    )
    missing = no_device.select(*[F.col(c) for c in cols], F.lit(None).cast("long").alias(out_col))
    return scored.unionByName(missing)


def engineer_fraud_features(
    df: DataFrame,
    velocity_window_hours: float = 24.0,
    key_col: str = "txn_id",
    device_col: str = "device_id",
    time_col: str = "purchase_time",
    user_col: str = "user_id",
    busy_rows: int = BUSY_DEVICE_ROWS,
    **kw,
) -> DataFrame:
    """Time, frequency and velocity features; rows move once to their device and once to their user.

    Devices of more than ``busy_rows`` purchases are few (at most rows / ``busy_rows``), so their counts are sent to all tasks.
    """
    out_col = f"device_velocity_{int(velocity_window_hours)}h"
    counts = ["device_transaction_count", "device_user_count"]
    timed = add_time_features(df, time_col)
    devices = _device_counts(df, user_col, device_col)
    busy = devices.filter(F.col("device_transaction_count") > busy_rows)
    marked = timed.join(F.broadcast(busy), device_col, "left")
    by_device = F.col(device_col).isNotNull() & F.col("device_transaction_count").isNull()
    apart = add_velocity_features(marked.filter(~by_device), velocity_window_hours, key_col, device_col, time_col, user_col, out_col, **kw)

    together = marked.filter(by_device).drop(*counts).join(devices.hint("shuffle_hash"), device_col, "left")
    together = together.withColumn("_t", micros_since_epoch(F.col(time_col)))
    width = int(round(velocity_window_hours * MICROS_PER_HOUR))
    same_time = Window.partitionBy(device_col, "_t").orderBy(key_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(device_col).orderBy("_t").rangeBetween(1 - width, -1)
    together = together.withColumn("_now", F.count(user_col).over(same_time)).withColumn("_before", F.count(user_col).over(before))
    together = together.withColumn(out_col, F.when(F.col("_t").isNotNull(), F.col("_now") + F.col("_before")))

    columns = [*timed.columns, *counts, out_col]
    rows = together.select(*columns).unionByName(apart.select(*columns))
    return rows.join(_user_counts(df, user_col).hint("shuffle_hash"), user_col, "left").select(
        *timed.columns, "user_transaction_count", *counts, out_col)
