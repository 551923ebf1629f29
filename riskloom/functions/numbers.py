"""Small numeric column helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def is_missing(col: Column, data_type: str) -> Column:
    """Null, or NaN for floating columns."""
    if data_type in ("double", "float"):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def micros_since_epoch(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-free timestamp, independent of the session zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, ts.cast("timestamp_ntz"))


def sigmoid(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
