"""Tables gain columns; several tables change together or not at all; backfills and quarter closes can be repeated."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tierpay.sources import publish as publishing
from tierpay.sources import store
from tierpay.sources.schemas import ALL_SCHEMAS
from tierpay.sources.tables import read_table

UTC = dt.timezone.utc


def hours(spark, *rows):
    """Made-up time rows ``(id, hours, month)`` of 2025."""
    full = [(i, "C1", "P1", dt.date(2025, m, 3), dt.date(2025, m, 7), float(h), (m + 2) // 3, 2025, 1) for i, h, m in rows]
    return spark.createDataFrame(full, ALL_SCHEMAS["consultant_report"])


def test_added_columns_survive_append_replace_and_read(spark, tmp_path):
    root, name = str(tmp_path), "consultant_report"
    store.replace_table(hours(spark, ("A", 1, 2), ("B", 2, 5)), root, name)
    store.append_table(hours(spark, ("C", 3, 2)).withColumn("start_time", F.lit("2025-02-03 08:00:00").cast("timestamp")), root, name)
    store.append_table(hours(spark, ("D", 4, 2)), root, name)
    table = read_table(spark, root, name)
    assert table.columns == ALL_SCHEMAS[name].fieldNames() + ["start_time"]
    assert {r.report_id for r in table.where("start_time IS NOT NULL").collect()} == {"C"} and table.count() == 4
    store.replace_period(table.where("quarter = 1").withColumn("note", F.lit("seen")).checkpoint(), root, name, 2025, 1)
    table = read_table(spark, root, name)
    assert {r.report_id: (r.start_time is not None, r.note) for r in table.collect()} == {
        "A": (False, "seen"), "B": (False, None), "C": (True, "seen"), "D": (False, "seen")}
    store.replace_table(hours(spark, ("E", 5, 2)), root, name)
    assert read_table(spark, root, name).select("report_id", "start_time", "note").collect() == [("E", None, None)]


def land_entries(spark, root, fetches):
    """Made-up time entries ``(id, milliseconds, start, e-mail)``, one fetch a day."""
    rows = [([{"id": i, "time": t, "start": s, "user": {"email": e}, "task": {"name": None}} for i, t, s, e in entries],
             dt.datetime(2025, 6, 1 + day, tzinfo=UTC)) for day, entries in enumerate(fetches)]
    spark.createDataFrame(rows, ALL_SCHEMAS["time_entry_pages"]).write.parquet(f"{root}/time_entry_pages.parquet")
    spark.createDataFrame([("email", None, "a@x", "C1")], ALL_SCHEMAS["lookup_rules"]).write.parquet(f"{root}/lookup_rules.parquet")


@pytest.mark.parametrize("failing", [0, 1, 2, 3, 4])
def test_a_stopped_change_leaves_all_tables_old_or_new(spark, tmp_path, monkeypatch, failing):
    """The job dies at its n-th write to a table; the next job completes the change, or finds the old tables."""
    root = str(tmp_path)
    deals = spark.createDataFrame([("D1", "C1", 1, 2025) + (None,) * 8], ALL_SCHEMAS["deals_report"])
    store.replace_table(hours(spark, ("old", 1, 2), ("other", 1, 5)), root, "consultant_report")
    store.replace_table(deals, root, "deals_report")
    writes = iter(range(100))

    def dying(real):
        def write(*args):
            if next(writes) == failing:
                raise OSError("executor lost")
            return real(*args)
        return write

    with monkeypatch.context() as patched:
        patched.setattr(store, "replace_table", dying(store.replace_table))
        patched.setattr(store, "replace_periods", dying(store.replace_periods))
        change = {"consultant_report": (hours(spark, ("new", 2, 2)), [(2025, 1)]), "deals_report": (deals.limit(0), None)}
        if failing < 4:
            with pytest.raises(OSError):
                publishing.publish(spark, root, change)
        else:
            publishing.publish(spark, root, change)
    assert publishing.finish_publishing(spark, root) == (failing in (2, 3))
    new = failing > 1
    assert {r.report_id for r in read_table(spark, root, "consultant_report").collect()} == {"other", "new" if new else "old"}
    assert read_table(spark, root, "deals_report").count() == (0 if new else 1)
    assert publishing.finish_publishing(spark, root) == 0
