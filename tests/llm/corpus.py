"""Small made-up tables for the tests of corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _row string, size string, id string"


def documents(spark: SparkSession, texts: dict[int, str | None], sources: dict[int, str | None] | None = None) -> DataFrame:
    """Documents with extra columns whose names the jobs also use inside."""
    rows = [(k, t, "en", (sources or {}).get(k, "web"), len(t or ""), "x", None, "y") for k, t in texts.items()]
    return spark.createDataFrame(rows, DOC_SCHEMA)


ODD_TEXTS = {
    0: None, 1: "", 2: " \t\n\r", 3: "one", 4: "one two three", 5: "ab\n\n\nab", 6: "x" * 200_000, 7: "one two three",
    8: "Ünïcode wörds ärе hëre, 再见 再见 and more of them\nline two of this text is long enough",
    9: "ünïcode\n  LINE two of this text is long enough \t", 10: "word " * 30_000, 11: "\x0b\x0c", 12: " nbsp   em",
}
