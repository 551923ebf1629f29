"""Running per-day volume, flag rate and mean score of each deployed model, from the score log as a stream.

A streaming aggregation keeps (model, day) -> count, flagged count and score sum
in the checkpointed state store; each micro-batch emits only the groups it
changed (update mode). ``foreachBatch`` writes those rows to a folder named by
the batch id (overwrite, so a replayed batch replaces itself), and the current
table is the latest version of each (model, day). Open days are therefore
updated in place as later scores arrive, and a restart resumes from the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

OUTPUT_COLUMNS = ["model_key", "day", "scored", "flagged", "mean_score"]


def daily_model_aggregates(scores: DataFrame, registry: DataFrame) -> DataFrame:
    """Streaming (or batch) per (model_key, day of scored_at) aggregates of non-null scores."""
    thresholds = F.broadcast(registry.select("model_key", "threshold"))
    rows = scores.filter(F.col("score").isNotNull()).join(thresholds, "model_key", "left")
    return rows.groupBy("model_key", F.to_date("scored_at").alias("day")).agg(
        F.count(F.lit(1)).alias("scored"),
        F.count_if(F.col("score") >= F.col("threshold")).alias("flagged"),
        F.avg("score").alias("mean_score"),
    )


class ScoreMonitor:
    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out = out_dir.rstrip("/")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.out}/updates/batch_id={batch_id}")

    def start(self, scores: DataFrame, registry: DataFrame, checkpoint: str, available_now: bool = True):
        agg = daily_model_aggregates(scores, registry)
        writer = agg.writeStream.outputMode("update").foreachBatch(self.process).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        return writer.start()

    def current(self) -> DataFrame:
        """The latest version of every (model_key, day)."""
        updates = self.spark.read.parquet(f"{self.out}/updates")
        w = Window.partitionBy("model_key", "day").orderBy(F.desc("batch_id"))
        latest = updates.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
        return latest.select(*OUTPUT_COLUMNS)
