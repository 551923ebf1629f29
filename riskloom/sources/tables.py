"""Scans of the raw fraud tables with explicit schemas.

Tables are Parquet, so column pruning and predicate pushdown reach the scan;
``csv_files`` imports those that arrive as CSV. A missing path raises before any job runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CARD_FEATURES = ["elapsed_s"] + [f"v{i}" for i in range(1, 29)] + ["amount"]

PURCHASES_SCHEMA = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("signup_time", T.TimestampNTZType()),
        T.StructField("purchase_time", T.TimestampNTZType()),
        T.StructField("purchase_value", T.DoubleType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("browser", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("ip_address", T.DoubleType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("class", T.IntegerType()),
    ]
)

FEED_TEXT_FIELDS = [
    "user_id",
    "signup_time",
    "purchase_time",
    "purchase_value",
    "device_id",
    "source",
    "browser",
    "sex",
    "age",
    "ip_address",
    "class",
]

PURCHASE_FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_row_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
    ]
    + [T.StructField(name, T.StringType()) for name in FEED_TEXT_FIELDS]
)

IP_RANGES_SCHEMA = T.StructType(
    [
        T.StructField("lower_bound_ip_address", T.DoubleType()),
        T.StructField("upper_bound_ip_address", T.LongType()),
        T.StructField("country", T.StringType()),
    ]
)

CARD_TXN_SCHEMA = T.StructType(
    [T.StructField("card_txn_id", T.LongType())]
    + [T.StructField(name, T.DoubleType()) for name in CARD_FEATURES]
    + [T.StructField("class", T.IntegerType())]
)

SCORE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("score_id", T.LongType()),
        T.StructField("txn_id", T.LongType()),
        T.StructField("model_key", T.StringType()),
        T.StructField("scored_at", T.TimestampNTZType()),
        T.StructField("score", T.DoubleType()),
    ]
)

MODEL_REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("model_key", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("trained_at", T.TimestampNTZType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("base_margin", T.DoubleType()),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField(
            "params",
            T.StructType(
                [
                    T.StructField("n_estimators", T.IntegerType()),
                    T.StructField("max_depth", T.IntegerType()),
                    T.StructField("learning_rate", T.DoubleType()),
                    T.StructField("reg_c", T.DoubleType()),
                    T.StructField("sampler", T.StringType()),
                ]
            ),
        ),
    ]
)

TREE_NODES_SCHEMA = T.StructType(
    [
        T.StructField("model_key", T.StringType()),
        T.StructField("tree_id", T.IntegerType()),
        T.StructField("node_id", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("yes_node", T.IntegerType()),
        T.StructField("no_node", T.IntegerType()),
        T.StructField("missing_node", T.IntegerType()),
        T.StructField("gain", T.DoubleType()),
        T.StructField("cover", T.DoubleType()),
        T.StructField("leaf_value", T.DoubleType()),
    ]
)

LINEAR_TERMS_SCHEMA = T.StructType(
    [
        T.StructField("model_key", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("coefficient", T.DoubleType()),
    ]
)

SCHEMAS = {
    "purchases": PURCHASES_SCHEMA,
    "purchase_feed": PURCHASE_FEED_SCHEMA,
    "ip_ranges": IP_RANGES_SCHEMA,
    "card_txn": CARD_TXN_SCHEMA,
    "score_log": SCORE_LOG_SCHEMA,
    "model_registry": MODEL_REGISTRY_SCHEMA,
    "tree_nodes": TREE_NODES_SCHEMA,
    "linear_terms": LINEAR_TERMS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named table from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
