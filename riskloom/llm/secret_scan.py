"""Find secrets in texts: known forms, and strings that look random.

Known forms are assignments to names like ``password``, cloud access keys and long
hexadecimal strings. Other long tokens are put to a battery of randomness tests
for the alphabet they seem to be written in. Those that pass are reported if they
are also too even for written language, with the share of false reports among
all documents held at a set level. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.tables import corpus_table, saved

ASSIGN = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = (("assign", ASSIGN), ("access", ACCESS), ("hex", HEX), ("random", TOKEN))

ALPHANUMERIC = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
#: Encodings by name: letters, and how often two letters of a plain text or number written in them are equal.
#: Long random strings use every letter of their encoding, so each has exactly its own.
ENCODINGS = {
    "hex": ("0123456789abcdef", 0.100),
    "base32": ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 0.066),
    "base62": (ALPHANUMERIC, 0.060),
    "base64": (ALPHANUMERIC + "+/", 0.060),
    "base64url": (ALPHANUMERIC + "-_", 0.060),
    "mixed": (ALPHANUMERIC + "+/-_", 0.060),
}
#: A test rejects randomness beyond this many standard deviations.
REJECT = 3.3


def _matches(text: Column, pattern: str) -> Column:
    """Characters before each match since the last one, and the match; the last entry has no match."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), lambda x: F.length(x))
    none = F.array().cast("array<struct<gap:int,match:string>>")
    pairs = F.zip_with(gaps, found, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    return F.when(text.rlike(pattern), pairs).otherwise(none)


def _numbered(matches: Column, order: int) -> Column:
    return F.transform(matches, lambda x, i: F.struct(
        F.lit(order).alias("order"), i.alias("i"), x["gap"].alias("gap"), x["match"].alias("match")))


def _upper_tail(z: Column) -> Column:
    """Chance of a standard normal value above ``z``; accurate to a tenth for all positive ``z``."""
    a = F.abs(z)
    tail = F.exp(-a * a / 2) / (1.64 * a + F.sqrt(0.76 * a * a + 4))
    return F.when(z >= 0, tail).otherwise(1 - tail)


def randomness(tokens: DataFrame, token_col: str = "match") -> DataFrame:
    """Add ``encoding``, ``passes`` (no test rejects randomness) and ``chance`` (that plain writing is so even).

    Tests: chi-squared on the counts of each letter, the number of runs above
    and below the middle of the alphabet, and the correlation of neighbouring
    letters. ``chance`` falls with length, so short tokens are never reported. Tokens with fewer than
    two letters before their padding of ``=``, such as separator lines, fail the tests and have chance 1.
    """
    rest = [F.col(f"`{c}`") for c in tokens.columns]
    body = F.regexp_replace(F.col(token_col), "=+$", "")
    name = (F.when(body.rlike("^([0-9a-f]+|[0-9A-F]+)$"), "hex").when(body.rlike("^[A-Z2-7]+$"), "base32")
            .when(body.rlike("^[A-Za-z0-9]*$"), "base62").when(~body.rlike("[-_]"), "base64")
            .when(~body.rlike("[+/]"), "base64url").otherwise("mixed"))
    step = tokens.select(*rest, name.alias("encoding"), body.alias("_body"))
    letters = F.create_map(*[F.lit(x) for k, v in ENCODINGS.items() for x in (k, v[0])])
    plain = F.create_map(*[F.lit(x) for k, v in ENCODINGS.items() for x in (k, v[1])])
    body = F.when(F.col("encoding") == "hex", F.lower("_body")).otherwise(F.col("_body"))
    step = step.select(*rest, "encoding", F.element_at(letters, F.col("encoding")).alias("_letters"),
                       F.element_at(plain, F.col("encoding")).alias("_plain"), F.split(body, "").alias("_chars"))
    step = step.select(*rest, "encoding", "_plain", F.length("_letters").cast("double").alias("_k"),
                       F.expr("transform(_chars, c -> cast(instr(_letters, c) - 1 as double))").alias("_v"))
    n = F.size("_v").cast("double")
    counts = F.expr("transform(array_distinct(_v), x -> cast(size(filter(_v, y -> y = x)) as double))")
    mean = F.expr("aggregate(_v, 0D, (a, x) -> a + x) / size(_v)")
    step = step.select(*rest, "encoding", "_plain", "_k", "_v", n.alias("_n"), mean.alias("_mean"),
                       F.aggregate(counts, F.lit(0.0), lambda a, x: a + x * x).alias("_squares"))
    pairs = "zip_with(slice(_v, 1, size(_v) - 1), slice(_v, 2, size(_v) - 1), (x, y) -> {})"
    step = step.select(
        *rest, "encoding", "_plain", "_k", "_n", "_squares",
        F.expr(f"aggregate({pairs.format('(x - _mean) * (y - _mean)')}, 0D, (a, x) -> a + x)").alias("_lagged"),
        F.expr("aggregate(_v, 0D, (a, x) -> a + (x - _mean) * (x - _mean))").alias("_spread"),
        F.expr(f"aggregate({pairs.format('if((x < _k / 2) = (y < _k / 2), 0D, 1D)')}, 1D, (a, x) -> a + x)").alias("_runs"),
        F.expr("cast(size(filter(_v, x -> x < _k / 2)) as double)").alias("_low"))
    testable, k, low = F.col("_n") >= 2, F.col("_k"), F.col("_low")
    n = F.greatest("_n", F.lit(2.0))  # the tests divide by n - 1
    free = k - 1
    # Chi-squared, brought to a standard normal value by its cube root.
    chi = (F.cbrt((F.col("_squares") * k / n - n) / free) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
    expected = 1 + 2 * low * (n - low) / n
    deviation = F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(1e-9)))
    runs = (F.col("_runs") - expected) / deviation
    serial = F.when(F.col("_spread") > 0, F.col("_lagged") / F.col("_spread") * F.sqrt(n)).otherwise(F.sqrt(n))
    equal = (F.col("_squares") - n) / (n * (n - 1))
    plain = F.col("_plain")
    evenness = (plain - equal) / F.sqrt(2 * plain * (1 - plain) / (n * (n - 1)))
    passes = testable & (chi < REJECT) & (F.abs(runs) < REJECT) & (F.abs(serial) < REJECT)
    chance = F.when(testable, _upper_tail(evenness)).otherwise(1.0)
    return step.select(*rest, "encoding", passes.alias("passes"), chance.alias("chance"))


def false_discovery_cutoff(chances: DataFrame, share: float) -> float:
    """Largest chance to accept so that about ``share`` of the accepted are false, by Benjamini and Hochberg.

    Chances are counted in steps of a hundredth of their decimal logarithm, so no task sorts them.
    """
    step = F.least(F.floor(-100 * F.log10(F.greatest("chance", F.lit(1e-30)))), F.lit(3000)).cast("int")
    counts = chances.groupBy(step.alias("step")).agg(F.count("*").alias("n"))
    upto = F.sum("n").over(Window.orderBy(F.desc("step")))
    total = F.sum("n").over(Window.partitionBy())
    largest = F.pow(F.lit(10.0), -F.col("step") / 100)
    ranked = counts.select(largest.alias("largest"), (upto / total * share).alias("allowed"))
    return ranked.where("largest <= allowed").agg(F.max("largest")).first()[0] or 0.0


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", false_share: float = 0.01) -> DataFrame:
    """``id`` and ``found`` for every row: spans as (start, order, kind, end), sorted, in code points, end exclusive.

    Spans of one known form never overlap. Random strings are reported where no known form lies. Null
    and empty texts have none. Repeated rows, and rows with equal or null ids, are scanned
    one by one. An empty table gives an empty table.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), text.alias("text"))
    parts = [_numbered(_matches(F.col("text"), pattern), k) for k, (_, pattern) in enumerate(KINDS)]
    hits = saved(texts.select("id", "row", F.inline_outer(F.concat(*parts))), "secret_matches")
    inside = Window.partitionBy("row", "order").orderBy("i")
    end = F.sum(F.col("gap") + F.length("match")).over(inside)
    spans = hits.where("match is not null").select("row", "order", "match", end.cast("long").alias("end"))
    spans = spans.withColumn("start", F.col("end") - F.length("match"))
    base = spans.where(F.col("order") < 3).where(
        (F.col("order") > 0) | (F.length(F.regexp_extract("match", ASSIGN, 2)) >= 6))
    tokens = saved(randomness(spans.where("order = 3")).select("row", "order", "start", "end", "passes", "chance"),
                   "secret_tokens")
    cutoff = false_discovery_cutoff(tokens, false_share)
    random = tokens.where(F.col("passes") & (F.col("chance") <= cutoff))
    every = base.select("row", "order", "start", "end").unionByName(random.select("row", "order", "start", "end"))
    # A random string stays only if no known form overlaps it.
    along = Window.partitionBy("row").orderBy("start", "order")
    known = F.when(F.col("order") < 3, F.struct("start", "end"))
    before = F.max(known["end"]).over(along.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min(known["start"]).over(along.rowsBetween(1, Window.unboundedFollowing))
    every = every.select("*", before.alias("before"), after.alias("after")).where(
        (F.col("order") < 3) | ((F.coalesce("before", F.lit(0)) <= F.col("start"))
                                & (F.coalesce("after", F.col("end")) >= F.col("end"))))
    name = F.element_at(F.array(*[F.lit(k) for k, _ in KINDS]), F.col("order") + 1)
    found = every.groupBy("row").agg(F.sort_array(F.collect_list(
        F.struct("start", "order", name.alias("kind"), "end"))).alias("found"))
    rows = hits.select("id", "row").distinct()
    none = F.array().cast(found.schema["found"].dataType)
    return rows.join(found, "row", "left").select("id", F.coalesce("found", none).alias("found"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, their digest, and all spans."""
    found = find_secrets(corpus_table(spark, folder, "documents"))

    def count(order: int) -> Column:
        return F.size(F.filter("found", lambda x: x["order"] == order)).cast("long")

    def listed(spans) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])))

    return found.select(
        F.col("id").alias("doc_id"), count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(listed(F.filter("found", lambda x: x["order"] < 3)), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"))
