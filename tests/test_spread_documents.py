"""Landed documents of one file are unpacked by all tasks, not only by the one that reads the file."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tierpay.plans import ingest
from tierpay.sources.tables import tables

FEEDS = {
    "deals": lambda t: ingest.latest_deals(t.deal_pages),
    "entries of a window": lambda t: ingest.time_entries_in_window(t.time_entry_pages, 0, 2_000_000_000_000),
    "entries": lambda t: ingest.latest_time_entries(t.time_entry_pages),
    "surveys": lambda t: ingest.survey_values(t.survey_responses, t.survey_forms),
}


@pytest.mark.parametrize("feed", FEEDS)
def test_documents_are_dealt_out_before_they_are_unpacked(spark, sf0001, feed):
    plan = FEEDS[feed](tables(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    assert "RoundRobinPartitioning" in plan
    assert plan.index("Generate explode") < plan.index("RoundRobinPartitioning")  # a plan lists later steps first


def test_spread_keeps_every_document(spark):
    from tierpay.sources.payloads import spread
    pages = spark.range(0, 400, 1, 1)
    dealt = spread(pages).withColumn("task", F.spark_partition_id())
    assert dealt.select("id").distinct().count() == dealt.count() == 400
    assert dealt.groupBy("task").count().agg(F.max("count")).first()[0] < 200
