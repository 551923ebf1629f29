"""Document fingerprints by winnowing the hashes of word sequences.

Every run of ``WORDS`` words is hashed. Of each ``WINDOW`` neighbouring hashes the
smallest is kept, the rightmost of equal ones. Two texts that share a passage of
``WORDS + WINDOW - 1`` words therefore share a hash, and its position in both
texts is known. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.tables import corpus_table, partitions_for, saved

WORDS, WINDOW = 5, 8
SPACE = r"\x20\x09-\x0D"
#: Most documents of a block of neighbouring ids.
BLOCK = 256
#: Documents whose texts meet their followers in one task, on average.
DOCS_PER_TASK = 10_000


def _paired(left: str, right: str, distance: int, rule) -> Column:
    """Combine each element with the one ``distance`` places later; past the end that one is null."""
    return F.zip_with(left, F.slice(right, distance + 1, F.greatest(F.size(right), F.lit(1))), lambda x, y: rule(x, y))


def with_fingerprint(df: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """Add the fingerprint of a text: packed hashes and positions, see ``hashes`` and ``positions``.

    Words are parted by ASCII white space and lower-cased. A text of fewer
    words than a sequence needs has one hash of all its words; null and blank
    texts have none. Intermediate columns start with ``_w_``.
    """
    clean = F.regexp_replace(F.lower(F.coalesce(F.col(text_col), F.lit(""))), f"^[{SPACE}]+", "")
    rest = [F.col(f"`{c}`") for c in df.columns]
    step = df.select(*rest, F.split(clean, f"[{SPACE}]+").alias("_w_words"))
    step = step.select(*rest, F.transform(F.filter("_w_words", lambda w: w != ""), lambda w: F.xxhash64(w)).alias("_w_one"))
    # Hashes of 2, 4 and 5 words from those of fewer; then minima of 2, 4 and 8 hashes likewise.
    step = step.select(*rest, "_w_one", _paired("_w_one", "_w_one", 1, F.xxhash64).alias("_w_run"))
    step = step.select(*rest, "_w_one", _paired("_w_run", "_w_run", 2, F.xxhash64).alias("_w_run"))
    step = step.select(*rest, _paired("_w_run", "_w_one", 4, F.xxhash64).alias("_w_run"))
    runs = F.slice("_w_run", 1, F.greatest(F.size("_w_run") - (WORDS - 1), F.lit(1)))
    high, last = F.lit(-(1 << 32)), F.lit((1 << 32) - 1)
    step = step.select(*rest, F.transform(runs, lambda x, i: x.bitwiseAND(high).bitwiseOR(last - i)).alias("_w_min"))
    step = step.select(*rest, F.size("_w_min").alias("_w_n"), _paired("_w_min", "_w_min", 1, F.least).alias("_w_min"))
    step = step.select(*rest, "_w_n", _paired("_w_min", "_w_min", 2, F.least).alias("_w_min"))
    step = step.select(*rest, "_w_n", _paired("_w_min", "_w_min", 4, F.least).alias("_w_min"))
    windows = F.slice("_w_min", 1, F.greatest(F.col("_w_n") - (WINDOW - 1), F.lit(1)))
    return step.select(*rest, F.array_distinct(windows).alias(out_col))


def hashes(fingerprint: Column) -> Column:
    """The 32-bit hashes of a fingerprint in text order."""
    return F.transform(fingerprint, lambda x: F.shiftright(x, 32).cast("int"))


def positions(fingerprint: Column) -> Column:
    """The word position, from 0, at which each hash of a fingerprint starts."""
    return F.transform(fingerprint, lambda x: (F.lit((1 << 32) - 1) - x.bitwiseAND(F.lit((1 << 32) - 1))).cast("int"))


def likeness(left: Column, right: Column) -> Column:
    """Share of the hashes of either text that both have; 1 if neither has any."""
    both, either = F.size(F.array_intersect(left, right)), F.size(F.array_union(left, right))
    return F.when(either == 0, F.lit(1.0)).otherwise(both / F.greatest(either, F.lit(1)))


def _block_bits(ids: DataFrame) -> int:
    """Low bits to drop from ids so that a block of neighbours holds ``BLOCK`` documents at most."""
    least = BLOCK.bit_length() - 1
    counts = ids.groupBy(F.shiftright("id", least).alias("block")).agg(F.count("*").alias("n"))
    wider = F.explode(F.sequence(F.lit(0), F.lit(63 - least)))
    sums = counts.select("n", "block", wider.alias("more")).groupBy(
        "more", F.expr("shiftright(block, more)")).agg(F.sum("n").alias("n"))
    fits = sums.groupBy("more").agg(F.max("n").alias("n")).where(F.col("n") <= BLOCK).agg(F.max("more")).first()[0]
    return least + (fits or 0)


def _block_heads(ids: DataFrame, bits: int) -> DataFrame:
    """``head``, the smallest id of each block, and the block before it; the first block follows the last."""
    heads = ids.groupBy(F.shiftright("id", bits).alias("block")).agg(F.min("id").alias("head"))
    # Blocks are looked up in groups of neighbours, so that no task sorts them all.
    far = F.shiftright("block", 12)
    heads = heads.withColumn("group", far)
    inside = Window.partitionBy("group").orderBy("block")
    groups = heads.groupBy("group").agg(F.max("block").alias("last"))
    order = Window.orderBy("group")
    groups = groups.select("group", F.coalesce(F.lag("last").over(order), F.max("last").over(Window.partitionBy())).alias("last"))
    return heads.withColumn("before", F.lag("block").over(inside)).join(groups, "group").select(
        "head", F.coalesce("before", "last").alias("before"))


def with_next_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``text``, ``fingerprint`` and the ``next_text`` and ``next_fingerprint`` of the document with the next id.

    The last document is followed by the first. Ids are whole numbers; rows
    with a null id are left out, and those with equal ids follow each other. Texts move once, to
    blocks of neighbouring ids; the first text of each block also goes to the block before it.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ids = texts.select("id")
    bits = _block_bits(ids)
    heads = saved(_block_heads(ids, bits), "block_heads")
    parts = partitions_for(docs.sparkSession, ids.count(), DOCS_PER_TASK)
    rows = texts.join(heads, texts["id"] == heads["head"], "left")
    places = F.array(F.struct(F.lit(False).alias("guest"), F.shiftright("id", bits).alias("block")),
                     F.struct(F.lit(True).alias("guest"), F.col("before").alias("block")))
    places = F.when(F.col("before").isNull(), F.slice(places, 1, 1)).otherwise(places)
    rows = rows.select("id", "text", F.inline(places)).repartition(parts, "block")
    rows = with_fingerprint(rows, "text", "fingerprint")
    follow = Window.partitionBy("block").orderBy("guest", "id")
    rows = rows.select("*", F.lead(F.struct("text", "fingerprint")).over(follow).alias("next"))
    return rows.where(~F.col("guest")).select("id", "text", "fingerprint", F.col("next.text").alias("next_text"),
                                              F.col("next.fingerprint").alias("next_fingerprint"))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of a version whose second half comes from the next document."""
    rows = with_next_text(corpus_table(spark, folder, "documents"))
    rows = rows.withColumn("n_chars", F.length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.col("n_chars").cast("int") - half),
                      F.substring(F.col("next_text"), F.lit(1), half))
    rows = rows.select("id", "n_chars", hashes(F.col("fingerprint")).alias("own"), hashes(F.col("next_fingerprint")).alias("next"),
                       "fingerprint", edited.alias("edited"))
    rows = with_fingerprint(rows, "edited", "edited_fingerprint")
    changed = hashes(F.col("edited_fingerprint"))

    def listed(packed):
        return F.concat_ws(" ", packed.cast("array<string>"))

    return rows.select(
        F.col("id").alias("doc_id"), "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        listed(F.col("fingerprint")).alias("fingerprint"), listed(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        likeness(F.col("own"), changed).alias("near_edited"), likeness(F.col("own"), F.col("next")).alias("near_next"))
