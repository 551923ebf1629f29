"""Write pages to WARC archives and read them back as a table of chunks.

A response is stored as it would come over the wire in chunked transfer encoding.
Each chunk is one row for Spark's text writer, whose line end closes the chunk, so
archives can be written to and read from any store that Spark knows, and no
task holds a whole payload beside the row it came from. Reading streams
chunks in order and carries a running digest from one to the next.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.tables import corpus_table, saved
from riskloom.session import work_path

CHUNK = 1 << 16
END = b"\r\n"
READ_SCHEMA = ("record_id string, record_type string, refers_to string, target string, chunk bigint, data binary, "
               "payload_bytes bigint, payload_digest string, last boolean")


def _record_head(row_id: str, url: str | None, digest: str, size: int, refers_to: str | None, date: str) -> bytes:
    """Headers of a record and of the HTTP message in it, up to the last line end."""
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to is None:
        http += "Transfer-Encoding: chunked\r\n\r\n"
        chunks = [min(CHUNK, size - k) for k in range(0, size, CHUNK)]
        length = len(http) + sum(len(f"{n:x}") + n + 4 for n in chunks) + len("0\r\n\r\n")
    else:
        http += f"Content-Length: {size}\r\n\r\n"
        length = len(http)
    kind = "response" if refers_to is None else "revisit"
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{row_id}>", f"WARC-Date: {date}",
             "Content-Type: application/http;msgtype=response", f"WARC-Payload-Digest: sha1:{digest}"]
    if url:
        lines.append("WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines.append(f"Content-Length: {length}")
    return ("\r\n".join(lines) + "\r\n\r\n" + http).encode()


def _record_rows(batches: Iterator[pa.RecordBatch], date: str) -> Iterator[pa.RecordBatch]:
    """The rows of each record; the writer adds a line end to each."""
    for batch in batches:
        rows, held = [], 0
        for row_id, url, payload, digest, refers_to in zip(*(batch.column(i) for i in range(5)), strict=True):
            body = memoryview(payload.as_buffer())
            digest = base64.b32encode(bytes.fromhex(digest.as_py())).decode()
            refers_to = refers_to.as_py()
            head = _record_head(row_id.as_py(), url.as_py(), digest, len(body), refers_to, date)
            rows.append(head[:-2])
            if refers_to is None:
                for k in range(0, len(body), CHUNK):
                    part = body[k : k + CHUNK]
                    rows.append(b"%x\r\n%b" % (len(part), part))
                    held += len(part)
                    if held > 32 * CHUNK:
                        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["value"])
                        rows, held = [], 0
                rows.append(b"0\r\n\r\n\r\n")
            else:
                rows.append(b"")
                rows.append(b"")
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["value"])


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record for each row to gzipped archives under ``path``.

    Of the records with equal payloads of at least ``min_revisit_bytes`` bytes, the
    one with the largest id is a response and the others refer to it. A null
    payload is empty; a null address is left out. Rows with a null id are left out, as a record needs
    a name; of repeated ids with equal payloads each becomes a record of the same kind.
    """
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    rows = pages.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    digests = saved(rows.select("id", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("size")),
                    "page_digests")
    shared = digests.where(F.col("size") >= min_revisit_bytes).groupBy("digest").agg(
        F.max("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = digests.join(shared, "digest").where("id <> refers_to").select(
        F.col("id").alias("_id"), F.col("digest").alias("_digest"), "refers_to").distinct()
    rows = rows.withColumn("digest", F.sha1("payload"))
    rows = rows.join(revisits, (F.col("id") == F.col("_id")) & (F.col("digest") == F.col("_digest")), "left").select(
        F.col("id").cast("string"), "url", "payload", "digest", F.col("refers_to").cast("string"))
    lines = rows.mapInArrow(lambda it: _record_rows(it, date), "value binary").select(F.col("value").cast("string"))
    lines.write.option("lineSep", "\r\n").option("compression", "gzip").text(path)


class _Lines:
    """The lines of an archive as they stream in, without their ends."""

    def __init__(self, batches: Iterator[pa.RecordBatch]):
        self.lines = (x.as_buffer().to_pybytes() for b in batches for x in b.column(0))

    def headers(self) -> dict[str, str]:
        found = {}
        while line := next(self.lines):
            name, _, value = line.decode().partition(":")
            found[name.lower()] = value.strip()
        return found

    def take(self, size: int) -> bytes:
        """The next ``size`` bytes, which end where a line ends."""
        parts, held = [], -2
        while held < size:
            parts.append(next(self.lines))
            held += len(parts[-1]) + 2
        return END.join(parts)


def _urn(value: str | None) -> str | None:
    return value and value.removeprefix("<urn:page:").removesuffix(">")


def _read_chunks(batches: Iterator[pa.RecordBatch], keep_data: bool) -> Iterator[pa.RecordBatch]:
    source, schema = _Lines(batches), pa.schema([
        ("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("target", pa.string()),
        ("chunk", pa.int64()), ("data", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
        ("last", pa.bool_())])
    rows: list[tuple] = []
    for line in source.lines:
        if not line.startswith(b"WARC/"):
            continue  # the empty lines between records
        warc, _, http = source.headers(), next(source.lines), source.headers()
        head = (_urn(warc["warc-record-id"]), warc["warc-type"], _urn(warc.get("warc-refers-to")),
                warc.get("warc-target-uri"))
        if http.get("transfer-encoding") != "chunked":
            rows.append((*head, 0, None, int(http["content-length"]), warc["warc-payload-digest"][5:], True))
        else:
            running, size, chunk = hashlib.sha1(), 0, 0
            while length := int(next(source.lines), 16):
                data = source.take(length)
                running.update(data)
                size, chunk = size + length, chunk + 1
                if keep_data:
                    digest = base64.b32encode(running.copy().digest()).decode()
                    rows.append((*head, chunk - 1, data, size, digest, False))
                    if len(rows) >= 64:
                        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)
                        rows = []
            rows.append((*head, chunk, None, size, base64.b32encode(running.digest()).decode(), True))
        if len(rows) >= 1024:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)
            rows = []
    if rows:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)


def read_archives(spark: SparkSession, path: str, keep_data: bool = True) -> DataFrame:
    """The records of archives written here, a row for each chunk and one more that ends each record.

    ``payload_bytes`` and ``payload_digest`` (SHA-1 in base 32) cover the payload up to and with the row's
    chunk; where ``last`` is true they cover all of it. A revisit has only its
    last row, with what its headers say of the payload. Without ``keep_data`` only last rows come.
    """
    lines = spark.read.option("lineSep", "\r\n").text(path).select(F.col("value").cast("binary"))
    return lines.mapInArrow(lambda it: _read_chunks(it, keep_data), READ_SCHEMA)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to archives, read them back, and report each record's payload and kind."""
    path = work_path(spark, "llm", "archives")
    write_archives(corpus_table(spark, folder, "pages"), path)
    # Every chunk comes as a row; the last row of a record speaks for the whole.
    records = read_archives(spark, path).where("last")
    return records.select(F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", F.col("refers_to").cast("long").alias("refers_to"))
