"""Live 24-hour device velocity and rule alerts with Structured Streaming.

A row is late when it arrives more than six hours after its purchase time; late
rows go to a side table and count nowhere. Every micro-batch (``foreachBatch``)
appends its accepted rows to a table partitioned by purchase day, then counts the
rows up to the *cutoff*: the greatest arrival time seen so far minus the lateness
limit. Files may come in any order. If a batch brings accepted rows from before
the last cutoff, the later rows of their devices are counted again, and readers see the
latest count of each purchase. Every batch writes to folders named by its batch
id with overwrite, so a batch replayed after a failure or restart replaces its
own output. When the input is exhausted, ``flush`` counts the rows left after
the last cutoff.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.features import add_velocity_features
from riskloom.sources.sinks import written_table

LATE_AFTER = dt.timedelta(hours=6)
WINDOW = dt.timedelta(hours=24)
SLACK = dt.timedelta(minutes=1)
END_OF_TIME = dt.datetime(9999, 12, 31, 23, 59, 59)
RESULT_COLUMNS = ["txn_id", "device_id", "purchase_time", "device_velocity_24h"]
ALERT_COLUMNS = ["txn_id", "device_id", "fast_signup", "high_velocity"]


def ts(value: dt.datetime) -> F.Column:
    """A zone-free timestamp literal (independent of the Python and session time zones)."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def is_late(received: str = "received_at", event: str = "purchase_time") -> F.Column:
    return F.col(received) > F.col(event) + F.expr("INTERVAL 6 HOURS")


def alert_flags(df: DataFrame) -> DataFrame:
    """fast_signup: within an hour of signup (negative gaps included); high_velocity: velocity >= 2."""
    gap = F.timestamp_diff("MICROSECOND", F.col("signup_time"), F.col("purchase_time"))
    fast = F.col("signup_time").isNotNull() & (gap <= 3_600_000_000)
    return df.withColumns({"fast_signup": F.coalesce(fast, F.lit(False)),
                           "high_velocity": F.coalesce(F.col("device_velocity_24h") >= 2, F.lit(False))})


class VelocityStream:
    """State lives in the output folder: accepted rows, progress, results, alerts and late rows."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out = out_dir.rstrip("/")

    # folders -----------------------------------------------------------------------------
    def _path(self, table: str, batch_id: int | None = None) -> str:
        base = f"{self.out}/{table}"
        return base if batch_id is None else f"{base}/batch_id={batch_id}"

    def _read(self, table: str) -> DataFrame | None:
        return written_table(self.spark, self._path(table))

    def _previous_progress(self, batch_id: int):
        prog = self._read("progress")
        if prog is None:
            return None, None
        rows = prog.filter(F.col("batch_id") < batch_id).orderBy(F.desc("batch_id")).limit(1).collect()
        if not rows:
            return None, None
        return rows[0]["max_received"], rows[0]["cutoff"]

    # the per-batch step --------------------------------------------------------------------
    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        late = batch.filter(is_late())
        late.write.mode("overwrite").parquet(self._path("late", batch_id))
        accepted = batch.filter(~is_late()).dropDuplicates(["txn_id"]).withColumn("day", F.to_date("purchase_time"))
        accepted.write.mode("overwrite").partitionBy("day").parquet(self._path("accepted", batch_id))
        prev_max, prev_cut = self._previous_progress(batch_id)
        batch_max = batch.agg(F.max("received_at")).first()[0]
        maxima = [m for m in (prev_max, batch_max) if m is not None]
        max_received = max(maxima) if maxima else None
        cutoff = max_received - LATE_AFTER - SLACK if max_received is not None else None
        progress = self.spark.createDataFrame(
            [(batch_id, max_received, cutoff)], "batch_id long, max_received timestamp_ntz, cutoff timestamp_ntz"
        )
        earliest = None
        if prev_cut is not None:
            earliest = accepted.filter(F.col("purchase_time") <= ts(prev_cut)).agg(F.min("purchase_time")).first()[0]
        batch.unpersist()
        if cutoff is not None and (prev_cut is None or cutoff > prev_cut or earliest is not None):
            self._finalise(batch_id, prev_cut, cutoff, earliest)
        progress.write.mode("overwrite").parquet(self._path("progress", batch_id))

    def _finalise(self, batch_id: int, after, upto, earliest=None) -> None:
        """Count the rows in (after, upto], and again those since ``earliest`` of devices with older rows in this batch."""
        accepted = self._read("accepted")
        if accepted is None:
            return
        rows = accepted.filter(F.col("day") <= F.lit(upto.date())).filter(F.col("batch_id") <= batch_id)
        if after is not None:
            since = (after if earliest is None else earliest) - WINDOW
            rows = rows.filter(F.col("day") >= F.lit(since.date())).filter(F.col("purchase_time") > ts(since))
        rows = rows.filter(F.col("purchase_time") <= ts(upto))
        older = None
        if earliest is not None:
            older = rows.filter(F.col("batch_id") == batch_id).filter(F.col("purchase_time") <= ts(after))
            older = older.select("txn_id", "device_id").persist()
        due = add_velocity_features(rows.drop("day", "batch_id").dropDuplicates(["txn_id"]), 24.0)
        if after is not None:
            new = due.filter(F.col("purchase_time") > ts(after))
            if older is not None:
                past = due.filter(F.col("purchase_time") <= ts(after)).filter(F.col("purchase_time") >= ts(earliest))
                again = past.join(older.select("device_id").distinct(), "device_id", "left_semi")
                nameless = past.filter(F.col("device_id").isNull()).join(older.select("txn_id").distinct(), "txn_id", "left_semi")
                new = new.unionByName(again).unionByName(nameless)
            due = new
        due = due.persist()
        results = due.filter(F.col("device_id").isNotNull()).select(*RESULT_COLUMNS)
        results.write.mode("overwrite").parquet(self._path("results", batch_id))
        alerts = alert_flags(due).filter(F.col("fast_signup") | F.col("high_velocity")).select(*ALERT_COLUMNS)
        alerts.write.mode("overwrite").parquet(self._path("alerts", batch_id))
        due.unpersist()
        if older is not None:
            older.unpersist()

    def flush(self) -> None:
        """Finalise every accepted row after the last cutoff (call once the input is exhausted)."""
        prog = self._read("progress")
        if prog is None:
            return
        last = prog.orderBy(F.desc("batch_id")).limit(1).collect()[0]
        final_id = last["batch_id"] + 1
        self._finalise(final_id, last["cutoff"], END_OF_TIME)
        self.spark.createDataFrame(
            [(final_id, last["max_received"], END_OF_TIME)],
            "batch_id long, max_received timestamp_ntz, cutoff timestamp_ntz",
        ).write.mode("overwrite").parquet(self._path("progress", final_id))

    # running ---------------------------------------------------------------------------------
    def start(self, source: DataFrame, checkpoint: str, available_now: bool = True):
        writer = source.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start()

    def _latest(self, table: str, columns: list[str]) -> DataFrame:
        """The last version of each purchase's row. A count only grows, so an alert never has to be taken back."""
        rows = self.spark.read.parquet(self._path(table))
        last = rows.groupBy("txn_id").agg(F.max_by(F.struct(*columns), "batch_id").alias("row"))
        return last.select("row.*")

    def results(self) -> DataFrame:
        return self._latest("results", RESULT_COLUMNS)

    def alerts(self) -> DataFrame:
        return self._latest("alerts", ALERT_COLUMNS)

    def late_rows(self) -> DataFrame:
        return self.spark.read.parquet(self._path("late"))
