"""Collaboration groups: connected components of consultants linked by shared deals.

A deal with many participants is not expanded into all consultant pairs: each
participant is linked to the deal's smallest consultant id, which connects the
same people with one row per participant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierpay.operators.components import connected_components

UNKNOWN_CONSULTANT = "UNKNOWN"


def collaboration_groups(deals: DataFrame) -> DataFrame:
    """One row per consultant: smallest id of its group, group size and the group's deals.

    Requires a checkpoint directory (``spark.checkpoint.dir``).
    """
    members = deals.where(F.col("consultant_id") != UNKNOWN_CONSULTANT).select("deal_id", "consultant_id").distinct()
    first = members.groupBy("deal_id").agg(F.min("consultant_id").alias("first_id"))
    labels = connected_components(members.join(first, "deal_id"), "consultant_id", "first_id") \
        .select(F.col("node").alias("consultant_id"), F.col("component").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    member_deals = deals.select("deal_id", "consultant_id").join(labels, "consultant_id") \
        .select("label", "deal_id").distinct().groupBy("label").agg(F.count(F.lit(1)).alias("deals"))
    return labels.join(sizes, "label").join(member_deals, "label", "left").select(
        "consultant_id", F.col("label").alias("group_id"), "group_size",
        F.coalesce(F.col("deals"), F.lit(0)).alias("deals"))
