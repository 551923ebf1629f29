"""Streaming jobs: same final result as a batch query, whatever the batching, across a restart."""

from __future__ import annotations

import os

import pandas as pd
import pyarrow.parquet as pq
import pytest

from oracle import assert_same, run_sql
from riskloom.plans import streams as ST
from riskloom.sources.tables import PURCHASES_SCHEMA, SCORE_LOG_SCHEMA, read_table
from riskloom.streaming.monitor import ScoreMonitor
from riskloom.streaming.velocity import VelocityStream


def land_in_parts(src: str, dest: str, order: str, parts: int) -> list[str]:
    """Copy a table into ``parts`` files named in arrival order (types kept as stored)."""
    table = pq.read_table(src).sort_by(order)
    os.makedirs(dest, exist_ok=True)
    size = -(-table.num_rows // parts)
    paths = []
    for i, start in enumerate(range(0, table.num_rows, size)):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(start, size), path)
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def odd(root):
    return os.path.join(root, "odd")


def test_velocity_stream_matches_batch_sql(spark, odd):
    got = ST.streaming_device_velocity(spark, odd).toPandas()
    assert_same(got, run_sql(odd, ST.STREAMING_DEVICE_VELOCITY_SQL), key=["txn_id"])
    alerts = ST.streaming_rule_alerts(spark, odd).toPandas()
    assert_same(alerts, run_sql(odd, ST.STREAMING_RULE_ALERTS_SQL), key=["txn_id"])


def test_velocity_stream_survives_restart_in_small_batches(spark, odd, tmp_path):
    landing = str(tmp_path / "landing")
    files = land_in_parts(os.path.join(odd, "purchases.parquet"), str(tmp_path / "all"), "received_at", 6)
    os.makedirs(landing)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def source():
        return spark.readStream.schema(PURCHASES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)

    for f in files[:3]:
        os.link(f, os.path.join(landing, os.path.basename(f)))
    VelocityStream(spark, out).start(source(), ckpt).awaitTermination()
    for f in files[3:]:
        os.link(f, os.path.join(landing, os.path.basename(f)))
    job = VelocityStream(spark, out)
    job.start(source(), ckpt).awaitTermination()
    job.flush()
    assert_same(job.results().toPandas(), run_sql(odd, ST.STREAMING_DEVICE_VELOCITY_SQL), key=["txn_id"])
    assert_same(job.alerts().toPandas(), run_sql(odd, ST.STREAMING_RULE_ALERTS_SQL), key=["txn_id"])
    late = job.late_rows().toPandas()
    assert ((late.received_at - late.purchase_time) > pd.Timedelta(hours=6)).all()


def test_velocity_stream_ignores_arrival_order_of_files(spark, odd, tmp_path):
    landing = tmp_path / "landing"
    files = land_in_parts(os.path.join(odd, "purchases.parquet"), str(tmp_path / "all"), "received_at", 4)
    landing.mkdir()
    job = VelocityStream(spark, str(tmp_path / "out"))
    for k in (2, 0, 3, 1):
        os.link(files[k], landing / os.path.basename(files[k]))
        job.start(spark.readStream.schema(PURCHASES_SCHEMA).parquet(str(landing)), str(tmp_path / "ckpt")).awaitTermination()
    job.flush()
    assert_same(job.results().toPandas(), run_sql(odd, ST.STREAMING_DEVICE_VELOCITY_SQL), key=["txn_id"])
    assert_same(job.alerts().toPandas(), run_sql(odd, ST.STREAMING_RULE_ALERTS_SQL), key=["txn_id"])


def test_velocity_stream_stops_on_a_broken_table(spark, tmp_path):
    broken = tmp_path / "progress" / "batch_id=0"
    broken.mkdir(parents=True)
    (broken / "part-0.parquet").write_text("this is not a Parquet file")
    with pytest.raises(Exception):
        VelocityStream(spark, str(tmp_path))._previous_progress(1)


def test_score_monitor_updates_open_days_across_batches(spark, odd, tmp_path):
    landing = str(tmp_path / "scores")
    land_in_parts(os.path.join(odd, "score_log.parquet"), landing, "scored_at", 5)
    monitor = ScoreMonitor(spark, str(tmp_path / "out"))
    scores = spark.readStream.schema(SCORE_LOG_SCHEMA).option("maxFilesPerTrigger", 2).parquet(landing)
    monitor.start(scores, read_table(spark, odd, "model_registry"), str(tmp_path / "ckpt")).awaitTermination()
    assert_same(monitor.current().toPandas(), run_sql(odd, ST.STREAMING_SCORE_MONITOR_SQL), key=["model_key", "day"])
