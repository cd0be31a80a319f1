"""Readers for the typed warehouse tables and landed payloads.

A table lives at ``<root>/<name>.parquet``: a single Parquet file as
delivered, or a directory written by this library (partitioned by
``year``/``quarter`` for fact tables). Every read applies the explicit schema
and restores the declared column order, so positional contracts hold no
matter how the files were laid out. Columns that a stored table gained later
follow the declared ones; rows written before are NULL there.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierpay.sources.schemas import ALL_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    """Whether ``<root>/<name>.parquet`` exists."""
    return path_exists(spark, table_path(root, name))


def added_columns_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/_added_columns/{name}"


def table_schema(spark: SparkSession, root: str, name: str) -> T.StructType:
    """The table's declared columns and those it gained since (see ``store.add_columns``)."""
    path, declared = added_columns_path(root, name), ALL_SCHEMAS[name]
    return T.StructType(declared.fields + spark.read.parquet(path).schema.fields) if path_exists(spark, path) else declared


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table by name with its explicit schema, columns in declared order."""
    schema = table_schema(spark, root, name)
    df = spark.read.schema(schema).parquet(table_path(root, name))
    return df.select(*schema.fieldNames())


def scan_table(spark: SparkSession, root: str, name: str, period=None) -> DataFrame:
    """Read a table, optionally restricted to one ``(year, quarter)`` period.

    The period predicate is pushed to the Parquet scan (row-group statistics,
    or directory pruning for partitioned tables).
    """
    df = read_table(spark, root, name)
    if period is not None:
        year, quarter = period
        df = df.where((F.col("year") == F.lit(year)) & (F.col("quarter") == F.lit(quarter)))
    return df


@dataclass(frozen=True)
class Tables:
    """Lazy bundle of the bonus store's input tables under one root folder."""

    spark: SparkSession
    root: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in ALL_SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


def tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)
