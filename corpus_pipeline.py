"""Prepare a text corpus for training: from raw documents to packed sequences.

Toxic documents go, lines that repeat across documents stay in the first of
them only, one document of each group of near-duplicates stays, sources are mixed to their target
weights, and the rest is packed into training sequences. Each stage reads
what the one before it has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.line_dedup import drop_repeated_lines
from riskloom.llm.mixing import mixed_documents
from riskloom.llm.packing import pack_documents
from riskloom.llm.simhash import near_duplicates
from riskloom.llm.tables import corpus_table, saved
from riskloom.llm.toxicity import drop_toxic, fit_toxicity, training_labels


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that a model of the folder's labels doesn't find toxic."""
    return drop_toxic(docs, fit_toxicity(docs, training_labels(corpus_table(spark, sf_dir, "labels"))))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier one has; ``n_chars`` follows the text."""
    kept = drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast(kept.schema["n_chars"].dataType))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each near-duplicate group: the one with the smallest id, where null comes last.

    Rows are told apart by a number of their own, as ids may be null or shared.
    """
    rows = saved(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered_documents")
    groups = near_duplicates(rows.select("row", "doc.text"), "row", shingle_words=4, max_distance=4)
    ids = rows.select(F.col("row").alias("id"), F.col("doc.doc_id").alias("doc_id"))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "id")
    first = groups.join(ids, "id").groupBy("component").agg(F.min(order)["id"].alias("row"))
    return rows.join(first, "row", "left_semi").select("doc.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's target weight asks for."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences: which document lies where in which."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("near-duplicates", remove_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
