"""Writing tables by period without sorting every task's rows."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from tierpay.sources import store
from tierpay.sources.tables import read_table

SETTING = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.mark.parametrize("write", [
    store.append_table, store.replace_table, lambda df, root, name: store.replace_periods(df, root, name, [(2025, 1), (2025, 2)])])
def test_periods_are_written_side_by_side(spark, tmp_path, monkeypatch, write):
    rows = store.load_rows(spark, "consultant_report", [
        (f"r{i}", "C1", "P1", "2025-01-06", "2025-01-10", i, 1 + i % 2, 2025, 2) for i in range(20)])
    open_files, parquet, before = [], DataFrameWriter.parquet, spark.conf.get(SETTING)

    def recorded(writer, path, *args, **kwargs):
        open_files.append(int(spark.conf.get(SETTING)))
        return parquet(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", recorded)
    write(rows, str(tmp_path), "consultant_report")
    assert open_files[0] >= 2
    assert spark.conf.get(SETTING) == before
    assert sorted(read_table(spark, str(tmp_path), "consultant_report").collect()) == sorted(rows.collect())
