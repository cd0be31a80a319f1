"""Pages survive a round trip through archives, each payload stored once."""

import base64
import gzip
import hashlib
from collections import Counter
from statistics import median

from pyspark.sql import functions as F

from tierpay.llm.archives import parse_records, read_headers, resolve_revisits, write_archives

# Made up for the test, with payloads that look like record ends and headers.
PAGES = [(1, "http://a/ x\ny", "same"), (7, None, "same"), (7, None, "same"), (3, "http://b/", None), (4, "u", ""),
         (5, "u", "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"), (6, "ü", "é" * 90000), (None, "v", "lone")]


def run(spark, path, pages, least=0):
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "1 AS original")
    write_archives(resolve_revisits(frame, least), path, "2024-01-31T00:00:00Z")
    return read_headers(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()


def test_round_trip(spark, tmp_path):
    got = sorted(map(tuple, run(spark, str(tmp_path / "w"), PAGES)), key=str)
    want = []
    for page, _, html in PAGES:
        body = (html or "").encode()
        top = max((p for p, _, h in PAGES if (h or "") == (html or "") and p is not None), default=None)
        older = page is not None and page < top
        want.append((page, len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(),
                     "revisit" if older else "response", top if older else None))
    assert got == sorted(want, key=str)
    records = [r for f in (tmp_path / "w").glob("*.gz") for r in parse_records(f.read_bytes())]
    assert sum(b"same" in block for _, block in records) == 2
    assert all(gzip.decompress(f.read_bytes()).startswith(b"WARC/1.1\r\n") for f in (tmp_path / "w").glob("*.gz"))


def test_short_payloads_are_all_responses(spark, tmp_path):
    assert {r.record_type for r in run(spark, str(tmp_path / "w"), PAGES[:2], least=5)} == {"response"}


def test_no_pages(spark, tmp_path):
    assert run(spark, str(tmp_path / "w"), []) == []


def test_a_payload_of_half_the_pages_is_spread_over_all_tasks(spark):
    pages = spark.range(0, 20_000, 1, 8).selectExpr(
        "IF(id % 10 = 0, NULL, id) AS page_id", "concat('http://a/', id) AS url",
        "IF(id % 2 = 0, 'same', IF(id % 3 = 0, concat('pair ', id DIV 6), concat('lone ', id))) AS html")
    name = "spark.sql.autoBroadcastJoinThreshold"
    old = spark.conf.get(name)
    spark.conf.set(name, "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = resolve_revisits(pages).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set(name, old)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    tasks = Counter(r.task for r in rows)
    assert len(rows) == 20_000 and max(tasks.values()) < 2 * median(tasks.values())
    same = base64.b32encode(hashlib.sha1(b"same").digest()).decode()
    copies = [r for r in rows if r.payload_digest == same]
    assert Counter((r.record_type, r.refers_to, r.html) for r in copies) == {
        ("revisit", 19_998, None): 7_999, ("response", None, "same"): 2_001}
