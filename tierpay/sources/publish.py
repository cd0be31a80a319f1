"""Changing several stored tables together, so that a stopped job leaves no mixture behind.

Plain Parquet tables cannot be swapped at one instant. New contents are
therefore written beside the tables first. Once all of them are complete, a
record of what they replace is written; from then on the change counts as made,
and putting the contents in place can be repeated until it succeeds. Jobs call
``finish_publishing`` before they read a store: it completes a change whose job
was stopped half-way, and ignores what was staged only in part.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierpay.sources import store
from tierpay.sources.schemas import PERIOD_PARTITIONED
from tierpay.sources.tables import path_exists, read_table

Period = tuple[int, int]


def _staging(root: str) -> str:
    return f"{root.rstrip('/')}/_staged"


def publish(spark: SparkSession, root: str, tables: dict[str, tuple[DataFrame, list[Period] | None]]) -> None:
    """Replace the given periods of each table, or the whole table (``None``), by new rows: all tables or none.

    A period without rows is cleared. The rows may come from the tables they replace.
    """
    folder = f"{_staging(root)}/{uuid.uuid4().hex}"
    record = []
    for name, (rows, periods) in tables.items():
        store.replace_table(rows if periods is None else rows.where(store.in_periods(periods)), folder, name)
        record += [(name, None, None)] if periods is None else [(name, *map(int, period)) for period in periods]
    spark.createDataFrame(record, "name string, year bigint, quarter bigint").coalesce(1).write.parquet(f"{folder}/changes")
    _put_in_place(spark, root, folder)


def _put_in_place(spark: SparkSession, root: str, folder: str) -> None:
    changes = spark.read.parquet(f"{folder}/changes").groupBy("name").agg(
        F.collect_list(F.struct("year", "quarter")).alias("periods")).orderBy("name").collect()  # bounded by tables and calendar
    for name, periods in changes:
        rows = read_table(spark, folder, name)
        listed = [(p["year"], p["quarter"]) for p in periods if p["year"] is not None]
        if name in PERIOD_PARTITIONED and listed:
            store.replace_periods(rows, root, name, listed)
        else:
            store.replace_table(rows, root, name)
    spark.range(1).coalesce(1).write.mode("overwrite").parquet(f"{folder}/in_place")


def finish_publishing(spark: SparkSession, root: str) -> int:
    """Complete changes that were staged completely but not put in place; returns their number."""
    if not path_exists(spark, _staging(root)):
        return 0
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_staging(root))
    found = sorted(path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path), key=lambda s: s.getModificationTime())
    open_changes = [folder for folder in (s.getPath().toString() for s in found)
                    if path_exists(spark, f"{folder}/changes/_SUCCESS") and not path_exists(spark, f"{folder}/in_place/_SUCCESS")]
    for folder in open_changes:
        _put_in_place(spark, root, folder)
    return len(open_changes)
