"""Splits, folds, samples and fitted preprocessing of the purchase and card tables.

Train/test membership comes from the exact stratified split (seed 42); every
fitted statistic or vocabulary is computed on the rows marked 'train' only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import preprocess as PP
from riskloom.operators import sampling as S
from riskloom.plans.card import cleaned_card
from riskloom.plans.purchases import CATEGORICAL_FEATURES, NUMERIC_FEATURES, feature_table
from riskloom.sources.tables import CARD_FEATURES


def purchase_split(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table with its 'train' / 'test' split column."""
    return S.stratified_split(feature_table(spark, folder), "txn_id", "class", 0.2, S.SEED)


def card_split(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned card table with its 'train' / 'test' split column."""
    return S.stratified_split(cleaned_card(spark, folder), "card_txn_id", "class", 0.2, S.SEED)


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """80/20 stratified split of the purchase features and of the cleaned card table."""
    a = purchase_split(spark, folder).select(F.lit("purchases").alias("dataset"), F.col("txn_id").alias("row_key"), "class", "split")
    b = card_split(spark, folder).select(F.lit("card_txn").alias("dataset"), F.col("card_txn_id").alias("row_key"), "class", "split")
    return a.unionByName(b)


def purchase_train(spark: SparkSession, folder: str) -> DataFrame:
    return purchase_split(spark, folder).filter(F.col("split") == "train")


def card_train(spark: SparkSession, folder: str) -> DataFrame:
    return card_split(spark, folder).filter(F.col("split") == "train")


def stratified_kfold_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Five class-balanced shuffled folds of the purchase training rows."""
    return S.stratified_folds(purchase_train(spark, folder), "txn_id", "class", 5, S.SEED).select("txn_id", "class", "fold")


def seeded_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A repeatable 10% sample of the purchase feature table."""
    return S.seeded_sample(feature_table(spark, folder), "txn_id", 0.1, S.SEED).select(
        "txn_id", "class", "device_id", "purchase_value"
    )


def positive_class_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Legitimate-to-fraud ratio of each dataset's training rows."""
    rows = []
    for name, train in (("purchases", purchase_train(spark, folder)), ("card_txn", card_train(spark, folder))):
        neg, pos, w = S.positive_class_weight(train, "class")
        rows.append((name, neg, pos, w))
    return spark.createDataFrame(rows, "dataset string, negatives bigint, positives bigint, weight double")


def undersample_majority(spark: SparkSession, folder: str) -> DataFrame:
    """Every fraud card training row plus as many legitimate ones, chosen by seeded hash."""
    return S.undersample(card_train(spark, folder), "card_txn_id", "class", S.SEED).select("card_txn_id", "class")


def _card_scaled(spark: SparkSession, folder: str, scaler: str) -> DataFrame:
    rows = card_split(spark, folder)
    model = PP.Preprocessor(CARD_FEATURES, [], scaler).fit(rows.filter(F.col("split") == "train"))
    return model.design_long(rows, ["card_txn_id", "split"]).drop("raw_value")


def standard_scaling(spark: SparkSession, folder: str) -> DataFrame:
    """Card features scaled by training mean and population standard deviation, long layout."""
    return _card_scaled(spark, folder, "standard")


def minmax_scaling(spark: SparkSession, folder: str) -> DataFrame:
    """Card features rescaled by training minimum and range (unclipped), long layout."""
    return _card_scaled(spark, folder, "minmax")


def one_hot_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """0/1 indicators of every training level of the purchase categoricals, long layout."""
    rows = purchase_split(spark, folder)
    return PP.one_hot_long(rows, rows.filter(F.col("split") == "train"), ["txn_id"], CATEGORICAL_FEATURES)


def rare_level_folding(spark: SparkSession, folder: str) -> DataFrame:
    """Each categorical value, or 'infrequent' when seen on under 1% of training rows."""
    rows = purchase_split(spark, folder)
    vocab = PP.fit_vocabulary(rows.filter(F.col("split") == "train"), CATEGORICAL_FEATURES, 0.01)
    structs = [F.struct(F.lit(c).alias("column_name"), PP.folded(c, vocab[c]).alias("encoded")) for c in CATEGORICAL_FEATURES]
    return rows.select("txn_id", F.inline(F.array(*structs)))


def purchase_preprocessor(train: DataFrame) -> PP.PreprocessorModel:
    """Standard scaling of the numeric features and folded one-hot encoding, fitted on ``train``."""
    return PP.Preprocessor(NUMERIC_FEATURES, CATEGORICAL_FEATURES, "standard", 0.01).fit(train)


def _design_rows(spark: SparkSession, folder: str) -> DataFrame:
    rows = purchase_split(spark, folder)
    model = purchase_preprocessor(rows.filter(F.col("split") == "train"))
    return model.design_long(rows, ["txn_id", "split", "class"])


def design_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Scaled, encoded design rows of training and test purchases, long layout."""
    return _design_rows(spark, folder).drop("raw_value")


def display_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Design features with readable names and raw-unit values."""
    name = F.regexp_replace(F.col("feature"), r"^.*?__", "")
    return _design_rows(spark, folder).select("txn_id", "feature", name.alias("display_name"), "raw_value")
