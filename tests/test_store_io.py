"""Store primitives: creating tables, loading literal rows by position, appends and replacements."""

from __future__ import annotations

import datetime as dt

import pytest

from tierpay.sources import store
from tierpay.sources.schemas import ALL_SCHEMAS, TYPED_TABLES
from tierpay.sources.tables import read_table, scan_table


def test_create_tables_gives_empty_typed_tables(spark, tmp_path):
    root = str(tmp_path)
    store.create_tables(spark, root)
    for name in TYPED_TABLES:
        df = read_table(spark, root, name)
        assert df.count() == 0 and df.schema == ALL_SCHEMAS[name]


def test_literal_rows_round_trip_by_position(spark, tmp_path):
    rows = [
        ("Q1_2025", 1, 2025, "2025-01-01", "2025-03-31", 600000.0, 0.2, True),
        ("Q2_2025", "2", "2025", "2025-04-01", "2025-06-30", None, None, "false"),
        ("Q3_2025", 3, 2025, None, "2025-09-30", "1500000", "0.25", None),
    ]
    df = store.load_rows(spark, "time_master", rows)
    store.replace_table(df, str(tmp_path), "time_master")
    back = {r["time_id"]: r for r in read_table(spark, str(tmp_path), "time_master").collect()}
    assert back["Q1_2025"]["start_quarter_date"] == dt.date(2025, 1, 1)
    assert (back["Q2_2025"]["quarter"], back["Q2_2025"]["company_booking_target"], back["Q2_2025"]["active"]) \
        == (2, None, False)
    assert (back["Q3_2025"]["start_quarter_date"], back["Q3_2025"]["recurring_target_pct"]) == (None, 0.25)


def test_malformed_date_text_fails_the_load(spark):
    with pytest.raises(Exception):
        store.load_rows(spark, "time_master", [("X", 1, 2025, "31/01/2025", None, None, None, True)]).collect()


def test_append_keeps_column_order_and_replace_period_touches_one_period(spark, tmp_path):
    root = str(tmp_path)
    row = ("RPT-1", "C1", "P1", dt.date(2025, 1, 6), dt.date(2025, 1, 10), 8.0, 1, 2025, 2)
    first = spark.createDataFrame([row], ALL_SCHEMAS["consultant_report"])
    store.append_table(first, root, "consultant_report")
    other = spark.createDataFrame([("RPT-2", "C1", "P1", dt.date(2025, 4, 7), dt.date(2025, 4, 11), 4.0, 2, 2025, 15)],
                                  ALL_SCHEMAS["consultant_report"])
    store.append_table(other.select(*reversed(other.columns)), root, "consultant_report")
    df = read_table(spark, root, "consultant_report")
    assert df.columns == ALL_SCHEMAS["consultant_report"].fieldNames() and df.count() == 2
    assert scan_table(spark, root, "consultant_report", (2025, 2)).first()["report_id"] == "RPT-2"
    store.replace_period(spark.createDataFrame([], ALL_SCHEMAS["consultant_report"]), root, "consultant_report", 2025, 2)
    assert [r["report_id"] for r in read_table(spark, root, "consultant_report").collect()] == ["RPT-1"]


def test_rejects_are_stored_once(spark, tmp_path):
    rejects = spark.createDataFrame([("deal", "A", "bad_amount"), ("deal", "A", "bad_amount")],
                                    "source string, record_id string, reason string")
    store.append_rejects(rejects, str(tmp_path))
    store.append_rejects(rejects, str(tmp_path))
    assert read_table(spark, str(tmp_path), "ingestion_rejects").count() == 1
