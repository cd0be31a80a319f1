"""Writers for the bonus store: a folder of Parquet tables, facts partitioned by period.

Plain Parquet has no transactions, so each write protocol is made safe by
construction instead:

* ``append_table`` adds files; callers remove already-stored keys first.
* ``replace_period`` overwrites exactly one ``year=/quarter=`` directory,
  even with an empty frame, so a period with no result is cleared.
* ``replace_rows`` swaps single rows by rewriting only the periods that hold them.
* ``replace_table`` overwrites the whole table.

A table can gain columns: whatever a written frame has beyond the table's
columns is added to it, and stays when later frames lack it (NULL there).

Callers materialise the frame (``checkpoint``) before writing whenever it
was computed from the table being written.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierpay.sources.schemas import ALL_SCHEMAS, PERIOD_PARTITIONED, REJECTS
from tierpay.sources.tables import added_columns_path, read_table, table_exists, table_path, table_schema

#: So many periods' files a task keeps open; if its rows have more periods, it sorts the remaining rows.
OPEN_PERIODS = 40
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def open_periods(spark: SparkSession) -> Iterator[None]:
    """Within this block tasks write rows to their periods as they come, instead of sorting them by period in memory first."""
    before = spark.conf.get(OPEN_FILES_SETTING)
    spark.conf.set(OPEN_FILES_SETTING, str(max(OPEN_PERIODS, int(before))))
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES_SETTING, before)


def add_columns(spark: SparkSession, root: str, name: str, fields: list[T.StructField]) -> None:
    """Add columns to a stored table; those it has already stay as they are. Stored rows are NULL there."""
    known = table_schema(spark, root, name)
    new = [f for f in fields if f.name not in known.fieldNames()]
    if new:
        added = T.StructType([T.StructField(f.name, f.dataType) for f in known.fields[len(ALL_SCHEMAS[name].fields):] + new])
        spark.createDataFrame([(None,) * len(added)], added).coalesce(1).write.mode("overwrite").parquet(added_columns_path(root, name))


def _ordered(df: DataFrame, root: str, name: str) -> DataFrame:
    """The frame with the table's columns in their order, after the table has gained the frame's further ones."""
    add_columns(df.sparkSession, root, name, [f for f in df.schema.fields if f.name not in ALL_SCHEMAS[name].fieldNames()])
    declared, columns = ALL_SCHEMAS[name].fieldNames(), []
    for field in table_schema(df.sparkSession, root, name).fields:
        own = F.col(field.name) if field.name in df.columns or field.name in declared else F.lit(None)
        columns.append(own if field.name in declared else own.cast(field.dataType).alias(field.name))
    return df.select(*columns)


def _writer(df: DataFrame, root: str, name: str):
    w = _ordered(df, root, name).write
    return w.partitionBy("year", "quarter") if name in PERIOD_PARTITIONED else w


def create_table(spark: SparkSession, root: str, name: str) -> None:
    """Create (or reset to empty) one typed table."""
    empty = spark.createDataFrame([], ALL_SCHEMAS[name])
    _writer(empty, root, name).mode("overwrite").parquet(table_path(root, name))


def create_tables(spark: SparkSession, root: str, names=None) -> None:
    for name in names or [n for n in ALL_SCHEMAS if n in PERIOD_PARTITIONED or n in (
            "consultant_master", "time_master")]:
        create_table(spark, root, name)


def append_table(df: DataFrame, root: str, name: str) -> None:
    """Append rows; columns are matched by name."""
    with open_periods(df.sparkSession):
        _writer(df, root, name).mode("append").parquet(table_path(root, name))


def replace_table(df: DataFrame, root: str, name: str) -> None:
    """Replace the whole table with ``df``."""
    with open_periods(df.sparkSession):
        _writer(df, root, name).mode("overwrite").parquet(table_path(root, name))


def replace_period(df: DataFrame, root: str, name: str, year: int, quarter: int) -> None:
    """Replace one period of a period-partitioned table; an empty ``df`` clears it."""
    rows = _ordered(df, root, name).where((F.col("year") == F.lit(year)) & (F.col("quarter") == F.lit(quarter)))
    path = f"{table_path(root, name)}/year={int(year)}/quarter={int(quarter)}"
    rows.drop("year", "quarter").write.mode("overwrite").parquet(path)


def in_periods(periods) -> Column:
    cond = F.lit(False)
    for y, q in periods:
        cond = cond | ((F.col("year") == F.lit(y)) & (F.col("quarter") == F.lit(q)))
    return cond


def replace_periods(df: DataFrame, root: str, name: str, periods) -> None:
    """Replace the listed periods of a period-partitioned table in one write.

    The frame is checkpointed once; periods present in it are overwritten by
    a dynamic partition overwrite, and listed periods without rows are
    cleared explicitly, so an empty result still empties its period.
    Periods not listed are untouched.
    """
    wanted = {(int(y), int(q)) for y, q in periods}
    rows = _ordered(df, root, name).where(in_periods(wanted)).checkpoint()
    present = {(r[0], r[1]) for r in rows.select("year", "quarter").distinct().collect()}
    with open_periods(df.sparkSession):
        (rows.write.partitionBy("year", "quarter").mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").parquet(table_path(root, name)))
    spark = df.sparkSession
    for y, q in sorted(wanted - present):
        replace_period(spark.createDataFrame([], ALL_SCHEMAS[name]), root, name, y, q)


def replace_rows(rows: DataFrame, keys: DataFrame, root: str, name: str, periods=None) -> None:
    """Store ``rows`` in place of all stored rows that have one of ``keys``.

    ``keys`` has the table's key column only and covers the keys of ``rows``;
    a key without a row is removed. Only ``periods`` are searched for stored
    rows, if given. Rows stored already are left alone; periods that hold other
    rows with the keys are rewritten, and the rest is appended. Repeating the
    call changes nothing.
    """
    spark, key = rows.sparkSession, keys.columns[0]
    rows = _ordered(rows, root, name)
    stored = read_table(spark, root, name)
    stored = stored if periods is None else stored.where(in_periods(periods))
    found = stored.join(keys, key, "left_semi").checkpoint()
    if found.isEmpty():
        return append_table(rows, root, name)
    rows = rows.checkpoint()
    same = found.intersect(rows).select(key)
    rows, found = rows.join(same, key, "left_anti").checkpoint(), found.join(same, key, "left_anti")
    held = found.select("year", "quarter").distinct().collect()  # bounded by the calendar
    rewritten = in_periods(held)
    append_table(rows.where(~rewritten), root, name)
    if held:
        kept = stored.where(rewritten).join(found.select(key), key, "left_anti")
        replace_periods(_ordered(kept, root, name).unionByName(rows.where(rewritten)), root, name, held)


def append_rejects(rejects: DataFrame, root: str, name: str = "ingestion_rejects") -> None:
    """Add quarantined records (``source, record_id, reason``) not already stored."""
    path = table_path(root, name)
    spark = rejects.sparkSession
    new = rejects.select(*REJECTS.fieldNames()).distinct()
    if table_exists(spark, root, name):
        stored = spark.read.schema(REJECTS).parquet(path)
        new = new.join(stored, REJECTS.fieldNames(), "left_anti").checkpoint()
    new.write.mode("append").parquet(path)


def load_rows(spark: SparkSession, name: str, rows: list) -> DataFrame:
    """Typed frame from literal rows given by position; date and timestamp text is parsed.

    Each row lists the table's columns in declared order. Text in a date or
    timestamp column is cast with ANSI rules, so a malformed date fails the load.
    """
    schema = ALL_SCHEMAS[name]
    as_text = ", ".join(f"`{f.name}` string" for f in schema.fields)
    raw = spark.createDataFrame([tuple(None if v is None else str(v) for v in r) for r in rows], as_text)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
