"""Table sinks: write a result as Parquet (or CSV / JSON) and read it back.

Reading the written table back cuts the lineage, so later steps start from
files on the shared folder instead of recomputing the whole plan, and a lost
executor only costs the tasks of the step it was running.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` to ``path`` and return the written table read back with the same schema."""
    spark = df.sparkSession
    writer = df.write.mode(mode)
    if fmt == "parquet":
        writer.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    if fmt == "csv":
        writer.option("header", True).csv(path)
        return spark.read.schema(df.schema).option("header", True).csv(path)
    if fmt == "json":
        writer.json(path)
        return spark.read.schema(df.schema).json(path)
    raise ValueError(f"unknown format {fmt!r}")


def written_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing has been written there yet; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
