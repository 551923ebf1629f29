"""Small hand-built cases: values that a wrong default would change without an error."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from riskloom.operators import cleaning, preprocess
from riskloom.plans import purchases


def test_most_frequent_time_is_filled_in_any_zone(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        rows = [(1, "2025-01-01 05:00:00"), (2, "2025-01-01 05:00:00"), (3, None), (4, "2025-02-01 00:00:00")]
        df = spark.createDataFrame(rows, "k int, t string").withColumn("t", F.col("t").cast("timestamp_ntz"))
        filled = cleaning.impute_missing(df).filter("k = 3").select(F.col("t").cast("string")).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert filled == "2025-01-01 05:00:00"


def test_real_level_called_infrequent(spark):
    seen = spark.createDataFrame([("a",), ("infrequent",)], "c string")
    new = spark.createDataFrame([("a",), ("infrequent",), ("unseen",)], "c string")
    model = preprocess.Preprocessor(categoricalCols=["c"]).fit(seen)
    rows = {r["c"]: (r["cat__c_a"], r["cat__c_infrequent"]) for r in model.transform(new).collect()}
    assert rows == {"a": (1.0, 0.0), "infrequent": (0.0, 1.0), "unseen": (0.0, 0.0)}


def test_written_table_follows_its_input(spark, tmp_path):
    folder = str(tmp_path / "in")

    def count(rows: int) -> int:
        spark.range(rows).write.mode("overwrite").parquet(f"{folder}/some.parquet")
        return purchases.reuse(spark, folder, "copy", lambda: spark.read.parquet(f"{folder}/some.parquet")).count()

    assert [count(3), count(5)] == [3, 5]
    assert os.path.isdir(folder)
