"""Reading landing folders as file streams, and running a stream until it has caught up."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tierpay.sources.tables import table_path

ADAPTIVE_SETTING = "spark.sql.adaptive.enabled"


def landing_stream(spark: SparkSession, schema, folder: str, pattern: str | None = None,
                   max_files: int | None = None) -> DataFrame:
    """File stream over a landing folder of Parquet documents with an explicit schema.

    ``pattern`` restricts the stream to file names matching a glob (for a
    folder shared by several feeds); ``max_files`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def table_landing(spark: SparkSession, root: str, name: str) -> tuple[str, str | None]:
    """Folder and file-name pattern for streaming the table ``name`` under ``root``.

    A table stored as a folder of part files is its own landing folder; a
    single file is picked out of ``root`` by its name.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return (table_path(root, name), None) if system.getFileStatus(path).isDirectory() else (root, f"{name}.parquet")


@contextmanager
def planned_like(spark: SparkSession, batch: DataFrame) -> Iterator[None]:
    """Within this block queries on a micro-batch are planned adaptively if those of ``spark`` are.

    A stream runs in a session of its own without adaptive execution, which its
    state does not allow. The work on a finished batch has no state, and needs
    small tables broadcast and hot keys split like any other job.
    """
    conf = batch.sparkSession.conf
    before = conf.get(ADAPTIVE_SETTING)
    conf.set(ADAPTIVE_SETTING, spark.conf.get(ADAPTIVE_SETTING))
    try:
        yield
    finally:
        conf.set(ADAPTIVE_SETTING, before)


def run_until_caught_up(query, trigger_once: bool):
    """Start a configured stream writer; with ``trigger_once``, process everything landed and stop."""
    q = query.trigger(availableNow=True).start() if trigger_once else query.start()
    if trigger_once:
        q.awaitTermination()
        if q.exception():
            raise q.exception()
    return q
