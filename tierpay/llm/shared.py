"""Objects of this package sent to Spark's workers once per executor."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import SparkSession


class Shared:
    """A broadcast value whose class workers need not have installed.

    A worker process unpacks it once and keeps it for all its tasks, with
    whatever the value itself remembers between calls.
    """

    def __init__(self, spark: SparkSession, value: object):
        self._holder = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    @property
    def value(self):
        holder = self._holder.value
        if "value" not in holder:
            holder["value"] = cloudpickle.loads(holder.pop("packed"))
        return holder["value"]
