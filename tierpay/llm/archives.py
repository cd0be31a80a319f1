"""WARC archives without repeated payloads.

Headers meet by payload digest: of the pages with one payload, the one with
the largest id keeps it as a ``response`` record, and the others become
``revisit`` records that refer to it. Records get fresh headers and are
written by Spark's text writer, whose line end is the blank lines that end a
WARC record; so archives can go to any file system that Spark writes to.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierpay.functions.matching import joinable

END = "\r\n\r\n"
PAGE = "urn:page:"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILE_RECORDS = 20_000
#: Payloads of more than one page in this many are resolved where the pages are read; there are fewer of them than this.
COMMON_ONE_IN = 1_000

HEADERS = "page_id bigint, url string, record_type string, payload_digest string, refers_to bigint, payload_bytes bigint"


def payload_digest(payload: F.Column) -> F.Column:
    """SHA-1 in upper-case base32: ten hex digits at a time become eight digits in base 32."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Pages with ``payload_digest``, ``record_type`` and ``refers_to``.

    Payloads of at least ``least_bytes`` are stored once; shorter ones are all
    responses. A NULL payload is an empty one. Rows that repeat the largest id
    of a payload are all responses. ``html`` is NULL for revisits.

    A payload that very many pages share would bring them all to one task.
    Such payloads are few, so their originals go to the pages instead, and the
    copies leave their text behind before any shuffle.
    """
    html = F.coalesce("html", F.lit(""))
    full = pages.select(F.col("page_id").cast("bigint"), "url", html.alias("html"), payload_digest(html).alias("payload_digest"))
    originals = full.where(F.octet_length("html") >= least_bytes).groupBy("payload_digest") \
        .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("pages")).checkpoint()
    total = originals.agg(F.sum("pages")).first()[0] or 0
    common = F.col("pages") * COMMON_ONE_IN > total
    ahead = full.join(F.broadcast(originals.where(common).select("payload_digest", F.col("original").alias("common"), F.lit(True).alias("met"))),
                      "payload_digest", "left")
    # Pages that met their original already take a key of their own, which spreads them over all tasks.
    key = F.when(F.col("met"), F.concat(F.lit("page "), F.xxhash64("page_id", "url").cast("string"))).otherwise(F.col("payload_digest"))
    ahead = ahead.withColumn("html", F.when(F.col("page_id") < F.col("common"), F.lit(None)).otherwise(F.col("html"))).withColumn("key", key)
    rest = originals.where(~common).select(F.col("payload_digest").alias("key"), "original")
    original = F.coalesce("common", "original")
    return ahead.join(rest, "key", "left").select(
        "page_id", "url", "html", "payload_digest", F.when(F.col("page_id") < original, original).alias("refers_to")) \
        .withColumn("record_type", F.when(F.col("refers_to").isNull(), "response").otherwise("revisit")) \
        .withColumn("html", F.when(F.col("refers_to").isNull(), F.col("html")))


def _line(name: str, value: F.Column) -> F.Column:
    """One header line; a NULL value leaves it out."""
    return F.coalesce(F.concat(F.lit(f"\r\n{name}: "), value), F.lit(""))


def write_archives(resolved: DataFrame, path: str, date: str) -> None:
    """Write one WARC record per row of ``resolve_revisits`` as gzipped archives under ``path``.

    ``date`` is the capture time for the headers, like ``2024-01-31T00:00:00Z``.
    Blanks and control characters in an address are percent-encoded.
    """
    revisit = F.col("record_type") == "revisit"
    block = F.when(revisit, F.lit(HTTP)).otherwise(F.concat(F.lit(HTTP), "html"))
    address = F.regexp_replace(F.regexp_replace("url", "[\\r\\n]", "%0A"), "[\\x00-\\x20]", "%20")
    record = F.concat(
        F.lit("WARC/1.1"), _line("WARC-Type", F.col("record_type")),
        _line("WARC-Record-ID", F.concat(F.lit(f"<{PAGE}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        _line("WARC-Date", F.lit(date)), _line("WARC-Target-URI", address),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        F.when(revisit, _line("WARC-Refers-To", F.concat(F.lit(f"<{PAGE}"), F.col("refers_to").cast("string"), F.lit(">"))))
        .otherwise(F.lit("")),
        F.when(revisit, _line("WARC-Profile", F.lit(REVISIT_PROFILE))).otherwise(F.lit("")),
        _line("Content-Type", F.lit("application/http; msgtype=response")),
        _line("Content-Length", F.octet_length(block).cast("string")), F.lit(END), block)
    resolved.select(record.alias("value")).write.option("lineSep", END).option("compression", "gzip") \
        .option("maxRecordsPerFile", FILE_RECORDS).text(path)


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of a gzipped archive, unpacked as it is read."""
    unpack, data, at = zlib.decompressobj(31), bytearray(), 0

    def fill(size: int) -> bool:
        """Have at least ``size`` bytes at hand, if the archive holds as many."""
        nonlocal at
        while len(data) < size and at < len(archive):
            data.extend(unpack.decompress(archive[at:at + (1 << 16)]))
            at += 1 << 16
        return len(data) >= size

    while fill(1):
        while (end := data.find(END.encode())) < 0 and fill(len(data) + 1):
            pass
        lines = bytes(data[:end]).decode().split("\r\n")[1:]
        headers = dict(line.split(": ", 1) for line in lines)
        stop = end + len(END) + int(headers["Content-Length"])
        fill(stop + len(END))
        yield headers, bytes(data[end + len(END):stop])
        del data[:stop + len(END)]


def read_headers(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives under ``path``; revisits get their original's payload size.

    Size and digest of a response are taken from its payload, not its headers.
    """
    def page(value: str | None) -> int | None:
        number = (value or "").removeprefix(f"<{PAGE}").removesuffix(">")
        return int(number) if number else None

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in HEADERS.split(", ")]
        types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()]
        for batch in batches:
            for archive in batch.column(0):
                rows = []
                for headers, block in parse_records(archive.as_py()):
                    payload = block[len(HTTP):]
                    full = headers["WARC-Type"] == "response"
                    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode() if full \
                        else headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    rows.append((page(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"), headers["WARC-Type"],
                                 digest, page(headers.get("WARC-Refers-To")), len(payload) if full else None))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names) \
                    if rows else pa.RecordBatch.from_arrays([pa.array([], t) for t in types], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    records = files.mapInArrow(parse, HEADERS).checkpoint()
    originals = records.where("record_type = 'response'").groupBy("payload_digest") \
        .agg(F.max("payload_bytes").alias("original_bytes")) \
        .select(joinable(F.col("payload_digest")).alias("digest"), "original_bytes")
    return records.join(originals, F.col("payload_digest") == F.col("digest"), "left") \
        .withColumn("payload_bytes", F.coalesce("payload_bytes", "original_bytes")).drop("digest", "original_bytes")
