"""Streams give the batch answer however the landed files are split and restarted."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import normalized, same_value, sql_rows
from tierpay.sources.schemas import ALL_SCHEMAS
from tierpay.sources.tables import read_table
from tierpay.streaming import bookings
from tierpay.streaming.streams_sql import BOOKINGS_STREAM_SQL as BOOKINGS_SQL

def land(spark, src_root, name, folder, parts):
    """Split a landed table into ``parts`` files by fetch time, as a landing folder would hold them."""
    df = read_table(spark, src_root, name).orderBy("fetched_at").toPandas()
    os.makedirs(folder, exist_ok=True)
    size = max(1, -(-len(df) // parts))
    files = []
    for i in range(0, len(df), size):
        path = os.path.join(folder, f"part-{i // size:03d}")
        spark.createDataFrame(df.iloc[i:i + size], ALL_SCHEMAS[name]).coalesce(1).write.parquet(path)
        files.append(path)
    return files


def staged(spark, files, landing):
    """Move the first files into the landing folder (new files arrive over time)."""
    os.makedirs(landing, exist_ok=True)
    for f in files:
        target = os.path.join(landing, os.path.basename(f) + ".parquet")
        part = [p for p in os.listdir(f) if p.endswith(".parquet")][0]
        os.link(os.path.join(f, part), target)


def compare(got_rows, want_rows):
    got, want = normalized(got_rows), normalized(want_rows)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert same_value(g, w), (g, w)


def test_bookings_stream_with_restart(spark, sf0001, tmp_path):
    files = land(spark, sf0001, "deal_pages", str(tmp_path / "src"), 4)
    landing, dst, cp = str(tmp_path / "landing"), str(tmp_path / "dst"), str(tmp_path / "cp")
    staged(spark, files[:2], landing)
    bookings.bookings_stream(spark, landing, dst, cp, max_files=1)
    staged(spark, files[2:], landing)
    bookings.bookings_stream(spark, landing, dst, cp, max_files=1)
    got = [tuple(r) for r in bookings.read_bookings(spark, dst).collect()]
    compare(got, sql_rows(sf0001, BOOKINGS_SQL))


def test_bookings_stream_moves_deals_between_periods(spark, tmp_path):
    # Made-up CRM records: the same deal is later moved to another quarter, then lost.
    def page(stage, close, at):
        rec = {"id": "X", "properties": {"dealname": "n", "amount": "100", "closedate": close, "dealstage": stage,
                                         "hubspot_owner_id": "o", "hs_analytics_source": "s",
                                         "deal_currency_code": "EUR"}}
        return [([rec], None, at)]
    landing, dst, cp = str(tmp_path / "landing"), str(tmp_path / "dst"), str(tmp_path / "cp")
    steps = [page("closedwon", "2025-03-30T00:00:00Z", dt.datetime(2025, 4, 1)),
             page("closedwon", "2025-04-02T00:00:00Z", dt.datetime(2025, 4, 2)),
             page("closedlost", "2025-04-02T00:00:00Z", dt.datetime(2025, 4, 3))]
    expected = [[(2025, 1, 1, 100.0)], [(2025, 2, 1, 100.0)], []]
    for i, (rows, want) in enumerate(zip(steps, expected)):
        src = str(tmp_path / f"p{i}")
        spark.createDataFrame(rows, ALL_SCHEMAS["deal_pages"]).coalesce(1).write.parquet(src)
        staged(spark, [src], landing)
        bookings.bookings_stream(spark, landing, dst, cp)
        assert [tuple(r) for r in bookings.read_bookings(spark, dst).collect()] == want
