"""Streaming jobs run to completion over the tables of a folder (file sources, available-now trigger)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import work_path
from riskloom.sources.tables import PURCHASES_SCHEMA, SCORE_LOG_SCHEMA, read_table
from riskloom.streaming.monitor import ScoreMonitor
from riskloom.streaming.velocity import VelocityStream


def stream_table(spark: SparkSession, folder: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    """One landed table read as a file stream with an explicit schema."""
    reader = spark.readStream.schema(schema).option("basePath", folder)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def run_velocity_stream(spark: SparkSession, source: DataFrame, out_dir: str, checkpoint: str) -> VelocityStream:
    """Run the velocity stream over everything available, then finalise the remaining rows."""
    job = VelocityStream(spark, out_dir)
    job.start(source, checkpoint).awaitTermination()
    job.flush()
    return job


def _velocity(spark: SparkSession, folder: str) -> VelocityStream:
    base = work_path(spark, "streams", "device_velocity")
    source = stream_table(spark, folder, "purchases", PURCHASES_SCHEMA)
    return run_velocity_stream(spark, source, f"{base}/out", f"{base}/checkpoint")


def streaming_device_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """24-hour device velocity maintained as purchases arrive (late rows excluded)."""
    return _velocity(spark, folder).results()


def streaming_rule_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Live alerts for fast signups and busy devices."""
    return _velocity(spark, folder).alerts()


def streaming_score_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Per model and day: scored rows, flagged rows and mean score, maintained from the score log stream."""
    base = work_path(spark, "streams", "score_monitor")
    monitor = ScoreMonitor(spark, f"{base}/out")
    scores = stream_table(spark, folder, "score_log", SCORE_LOG_SCHEMA)
    monitor.start(scores, read_table(spark, folder, "model_registry"), f"{base}/checkpoint").awaitTermination()
    return monitor.current()


# ---- the same results stated in DuckDB SQL (checked by the tests) ------------------------------

_ACCEPTED = """
acc AS (SELECT DISTINCT * FROM purchases WHERE NOT (received_at > purchase_time + INTERVAL 6 HOUR)),
vel AS (SELECT a.txn_id, count(b.txn_id) AS v
        FROM acc a LEFT JOIN acc b
          ON a.device_id = b.device_id AND b.user_id IS NOT NULL
         AND b.purchase_time > a.purchase_time - INTERVAL 24 HOUR
         AND (b.purchase_time < a.purchase_time OR (b.purchase_time = a.purchase_time AND b.txn_id <= a.txn_id))
        WHERE a.device_id IS NOT NULL GROUP BY 1)
"""

STREAMING_DEVICE_VELOCITY_SQL = f"""
WITH {_ACCEPTED}
SELECT acc.txn_id, acc.device_id, acc.purchase_time, vel.v AS device_velocity_24h FROM acc JOIN vel USING (txn_id)
"""

STREAMING_RULE_ALERTS_SQL = f"""
WITH {_ACCEPTED},
f AS (SELECT acc.txn_id, acc.device_id,
             coalesce(acc.signup_time IS NOT NULL
                      AND epoch_us(acc.purchase_time) - epoch_us(acc.signup_time) <= 3600000000, false) AS fast_signup,
             coalesce(vel.v >= 2, false) AS high_velocity
      FROM acc LEFT JOIN vel USING (txn_id))
SELECT * FROM f WHERE fast_signup OR high_velocity
"""

STREAMING_SCORE_MONITOR_SQL = """
SELECT s.model_key, CAST(s.scored_at AS DATE) AS day, count(*) AS scored,
       count(*) FILTER (WHERE s.score >= r.threshold) AS flagged, avg(s.score) AS mean_score
FROM score_log s LEFT JOIN model_registry r USING (model_key)
WHERE s.score IS NOT NULL GROUP BY 1, 2
"""
