"""Bonus runs write one period at a time, idempotently, and leave other periods alone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import normalized
from tests.seed import seed_rows, write_tables
from tierpay.plans import queries

AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def rows(df):
    return normalized([tuple(r) for r in df.collect()])


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    base = rows(queries.quarterly_bonuses(spark, sf0001, as_of=AS_OF))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert rows(queries.quarterly_bonuses(spark, sf0001, as_of=AS_OF)) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_adding_a_collaborator_leaves_company_booking_unchanged(spark, tmp_path):
    data = seed_rows()
    base = {r["consultant_id"]: r for r in queries.quarterly_bonuses(
        spark, write_tables(spark, str(tmp_path / "a"), data), as_of=AS_OF).collect()}
    extra = [d for d in data["deals_report"] if d[0] == "DEAL09"][0]
    data["deals_report"] = data["deals_report"] + [(extra[0], "CONS002", *extra[2:7], "Collaborator", *extra[8:])]
    more = {r["consultant_id"]: r for r in queries.quarterly_bonuses(
        spark, write_tables(spark, str(tmp_path / "b"), data), as_of=AS_OF).collect()}
    for c in base:
        assert more[c]["company_booking_total"] == base[c]["company_booking_total"]
    assert more["CONS002"]["individual_tcv"] == base["CONS002"]["individual_tcv"] + 110000
