"""Import of landed CSV files: read every field as text, repair its type, write typed tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.sources.sinks import write_table
from riskloom.sources.tables import CARD_TXN_SCHEMA, IP_RANGES_SCHEMA, PURCHASES_SCHEMA

#: Quotes are doubled inside quoted fields, which may hold commas and line breaks.
CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"', "multiLine": True}
IMPORTED = {"purchases": PURCHASES_SCHEMA, "ip_ranges": IP_RANGES_SCHEMA, "card_txn": CARD_TXN_SCHEMA}


def _typed(field: T.StructField) -> Column:
    """The field's value; empty text, NaN and text that is no value of its type give null."""
    text = F.nullif(F.col(f"`{field.name}`"), F.lit(""))
    if isinstance(field.dataType, T.StringType):
        return text
    value = text.try_cast(field.dataType)
    return F.when(~F.isnan(value), value) if isinstance(field.dataType, T.DoubleType) else value


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A CSV file or folder with a header line and the columns of ``schema``, in that order."""
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema])
    return spark.read.schema(text).options(**CSV_OPTIONS).csv(path).select(*[_typed(f).alias(f.name) for f in schema])


def import_csv(spark: SparkSession, folder: str, out: str) -> dict[str, DataFrame]:
    """Import purchases, IP ranges and card transactions from ``<name>.csv`` in ``folder`` to Parquet under ``out``.

    Bounds of IP ranges become whole numbers, cut toward zero. A missing file is an error.
    """
    tables = {name: read_csv(spark, f"{folder.rstrip('/')}/{name}.csv", schema) for name, schema in IMPORTED.items()}
    whole = F.col("lower_bound_ip_address").try_cast("bigint")
    tables["ip_ranges"] = tables["ip_ranges"].withColumn("lower_bound_ip_address", whole)
    return {name: write_table(df, f"{out}/{name}.parquet") for name, df in tables.items()}
