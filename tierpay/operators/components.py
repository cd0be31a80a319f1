"""Connected components of a graph given as an edge table.

Every node takes the smallest label among itself and its neighbours until no
label changes. Each round also lets a node take its label's own label
(pointer jumping), so long chains collapse in a logarithmic number of rounds.
Labels and edges stay distributed; every round is two aggregations and three
joins, cut with a reliable checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierpay.session import checkpoint_root


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """One row ``(node, component)`` per node that has an edge; a component is named by its smallest node.

    ``left`` and ``right`` are columns of one orderable type. Rows with a NULL
    end are ignored; a self-loop makes its node a component of its own. An
    empty edge table gives an empty result.
    """
    checkpoint_root(edges.sparkSession)
    ends = edges.select(F.col(left).alias("node"), F.col(right).alias("other")).where("node IS NOT NULL AND other IS NOT NULL")
    links = ends.union(ends.select(F.col("other").alias("node"), F.col("node").alias("other"))).distinct().checkpoint()
    labels = links.groupBy("node").agg(F.min("other").alias("m")) \
        .select("node", F.least("node", "m").alias("component")).checkpoint()
    changed = True
    while changed:
        around = links.join(labels.withColumnRenamed("node", "other"), "other") \
            .groupBy("node").agg(F.min("component").alias("near"))
        stepped = labels.join(around, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        hops = stepped.select(F.col("node").alias("component"), F.col("component").alias("jump"))
        updated = stepped.join(hops, "component").select(
            "node", F.col("jump").alias("component"), (F.col("jump") != F.col("old")).alias("moved")).checkpoint()
        changed = not updated.where("moved").isEmpty()
        labels = updated.drop("moved")
    return labels
