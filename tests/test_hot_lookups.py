"""Lookups stay even when half of all rows share a key and the rules are too large to broadcast."""

from __future__ import annotations

from collections import Counter
from statistics import median

import pytest
from pyspark.sql import functions as F

from tierpay.functions.matching import map_by_keyword, map_ids

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


@pytest.fixture
def no_broadcasts(spark):
    old = {name: spark.conf.get(name, None) for name in SETTINGS}
    for name, value in SETTINGS.items():
        spark.conf.set(name, value)
    yield
    for name, value in old.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def largest_share(df) -> float:
    """Rows of the largest task that returns ``df``, as a multiple of the median task's."""
    rows = df.select(F.spark_partition_id(), F.xxhash64(*df.columns))  # every column is read, as a real job would
    sizes = Counter(r[0] for r in rows.collect())
    return max(sizes.values()) / median(sizes.values())


@pytest.fixture
def rules(spark):
    return spark.range(200).selectExpr(
        "'email' AS rule_set", "concat('user', lpad(id, 3, '0')) AS key", "concat('C', id) AS value", "id AS position")


@pytest.mark.parametrize("hot", ["CAST(NULL AS STRING)", "'user007'", "'nobody'"])
@pytest.mark.parametrize("lookup", [map_ids, map_by_keyword])
def test_lookup_splits_a_hot_key(spark, no_broadcasts, rules, lookup, hot):
    rows = spark.range(0, 40_000, 1, 16).selectExpr(
        "id", "sha2(string(id), 512) AS padding",
        f"IF(id % 2 = 0, {hot}, concat('user', lpad(pmod(hash(id), 200), 3, '0'))) AS who")
    found = lookup(rows, F.col("who"), rules, "email", "consultant", "UNKNOWN")
    assert largest_share(found) < 4
    want = F.when(F.col("who").startswith("user"), F.concat(F.lit("C"), F.substring("who", 5, 3).cast("int").cast("string"))) \
        .otherwise("UNKNOWN")
    assert found.count() == 40_000
    assert found.where(~F.coalesce(want, F.lit("UNKNOWN")).eqNullSafe(F.col("consultant"))).isEmpty()
