"""Landed text purchase lines: strict parsing, validation, quarantine and re-delivery removal.

Every field is trimmed and empty text becomes null. Parsing is done with
JVM-side regular expressions and ``try_cast``, so a bad value becomes null
instead of failing the job. A line is valid when its purchase time, class and
user id parse. Valid lines repeating all purchase fields of an earlier
(smaller ``feed_row_id``) valid line are re-deliveries: the earliest line of
each group is found with a grouped ``min`` (combined map-side, so a group of
thousands of copies costs one row per task) and kept with a semi-join on the
unique row id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.ipv4 import strip_space
from riskloom.sources.tables import FEED_TEXT_FIELDS

TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
WHOLE_NUMBER = r"^[+-]?[0-9]+(\.0+)?$"
INTEGER_TEXT = r"^[+-]?[0-9]+$"

TYPED_COLUMNS = [
    "feed_row_id", "user_id", "signup_time", "purchase_time", "purchase_value", "device_id", "source",
    "browser", "sex", "age", "ip_address", "class",
]


def clean_text(col: Column) -> Column:
    """Trimmed text; empty becomes null."""
    t = strip_space(col)
    return F.when(F.length(t) > 0, t)


def parse_timestamp(text: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' (or with 'T'), optional fraction of up to 6 digits; impossible dates give null."""
    return F.when(text.rlike(TIMESTAMP_TEXT), F.regexp_replace(text, "T", " ").try_cast("timestamp_ntz"))


def parse_decimal(text: Column) -> Column:
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def parse_whole(text: Column, to: str = "int") -> Column:
    """An integer, also written as a decimal with a zero fraction ('34.0')."""
    return F.when(text.rlike(WHOLE_NUMBER), F.regexp_extract(text, r"^([+-]?[0-9]+)", 1).try_cast(to))


def parse_long(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def parse_class(text: Column) -> Column:
    return F.when(text.isin("0", "1"), text.cast("int"))


def parse_lines(feed: DataFrame) -> DataFrame:
    """Trimmed text fields (``t_*``), typed fields and the three validity flags of every line."""
    t = {f: clean_text(F.col(f)) for f in FEED_TEXT_FIELDS}
    typed = {
        "user_id": parse_long(t["user_id"]),
        "signup_time": parse_timestamp(t["signup_time"]),
        "purchase_time": parse_timestamp(t["purchase_time"]),
        "purchase_value": parse_decimal(t["purchase_value"]),
        "device_id": t["device_id"],
        "source": t["source"],
        "browser": t["browser"],
        "sex": t["sex"],
        "age": parse_whole(t["age"], "int"),
        "ip_address": t["ip_address"],
        "class": parse_class(t["class"]),
    }
    out = feed.select(
        "feed_row_id",
        "file_name",
        "line_no",
        *[v.alias(f"t_{k}") for k, v in t.items()],
        *[v.alias(k) for k, v in typed.items()],
    )
    return out.withColumns(
        {
            "bad_purchase_time": F.col("purchase_time").isNull(),
            "bad_class": F.col("class").isNull(),
            "bad_user_id": F.col("user_id").isNull(),
        }
    ).withColumn("valid", ~(F.col("bad_purchase_time") | F.col("bad_class") | F.col("bad_user_id")))


def quarantine(parsed: DataFrame) -> DataFrame:
    """Invalid lines with their landing position and the reasons they failed."""
    reason = F.concat_ws(
        "; ",
        F.when(F.col("bad_purchase_time"), F.lit("purchase_time does not parse")),
        F.when(F.col("bad_class"), F.lit("class is not 0 or 1")),
        F.when(F.col("bad_user_id"), F.lit("user_id does not parse")),
    )
    return parsed.filter(~F.col("valid")).select("feed_row_id", "file_name", "line_no", reason.alias("reason"))


def first_deliveries(parsed: DataFrame) -> DataFrame:
    """feed_row_id of the earliest valid line of each group of identical purchase fields."""
    fields = [f"t_{f}" for f in FEED_TEXT_FIELDS]
    return parsed.filter("valid").groupBy(*fields).agg(F.min("feed_row_id").alias("feed_row_id")).select("feed_row_id")


def typed_rows(parsed: DataFrame) -> DataFrame:
    """Valid, de-duplicated lines as typed purchase rows."""
    valid = parsed.filter("valid")
    kept = valid.join(first_deliveries(parsed), "feed_row_id", "left_semi")
    return kept.select(*TYPED_COLUMNS)


def validation_summary(parsed: DataFrame) -> DataFrame:
    """Per landed file: lines, valid, quarantined, re-delivered and per-field parse failures."""
    firsts = first_deliveries(parsed).withColumn("_first", F.lit(True))
    flagged = parsed.join(firsts, "feed_row_id", "left")
    redelivered = F.col("valid") & F.col("_first").isNull()
    return flagged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("valid").alias("valid"),
        F.count_if(~F.col("valid")).alias("quarantined"),
        F.count_if(redelivered).alias("redelivered"),
        F.count_if("bad_purchase_time").alias("bad_purchase_time"),
        F.count_if("bad_class").alias("bad_class"),
        F.count_if("bad_user_id").alias("bad_user_id"),
    )
