"""Reading corpus tables and keeping intermediate results in the shared work folder."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import work_path
from riskloom.sources.sinks import write_table

WORD = r"[^\x20\x09-\x0D]+"


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a corpus folder, which may lie in any store that Spark reads."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return it read back, so a lost executor repeats no earlier step."""
    return write_table(df, work_path(df.sparkSession, "llm", name))


def word_count(text: Column) -> Column:
    """Number of words of a text, where words are parted by ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def partitions_for(spark: SparkSession, rows: int, rows_each: int) -> int:
    """Partitions that hold ``rows_each`` rows at most on average, and no fewer than the session's shuffles use."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(rows / rows_each))
