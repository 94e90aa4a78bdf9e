"""Connected transit networks of carriers.

Carriers are nodes; a call entering from one carrier and leaving to another
links them. Components are found by iterated minimum-label propagation over
the distinct edge list: each round a node takes the smallest label among
itself and its neighbours, until no label changes. Every round is one join
and one aggregation over the node labels (one row per carrier), written
with ``checkpoint()`` so lineage stays one round deep and a lost executor
costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def carrier_edges(calls: DataFrame, a: str = "intrunk_carrier_id", b: str = "outtrunk_carrier_id") -> DataFrame:
    """Distinct undirected links between two different carriers, both directions."""
    links = (
        calls.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .select(F.least(a, b).alias("src"), F.greatest(a, b).alias("dst"))
        .distinct()
    )
    return links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def carrier_nodes(calls: DataFrame, a: str = "intrunk_carrier_id", b: str = "outtrunk_carrier_id") -> DataFrame:
    return (
        calls.select(F.col(a).alias("node"))
        .unionByName(calls.select(F.col(b).alias("node")))
        .where(F.col("node").isNotNull())
        .distinct()
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) with the component named by its smallest node."""
    labels = nodes.select("node", F.col("node").alias("label"))
    edges = edges.cache()
    while True:
        offered = edges.join(labels, edges.src == labels.node).select(
            F.col("dst").alias("node"), F.col("label").alias("offer")
        )
        # Each node keeps its previous label beside the new one, so the
        # stop test reads the checkpointed round alone, with no second join.
        updated = (
            labels.join(offered, "node", "left")
            .groupBy("node")
            .agg(
                F.min(F.least("label", F.coalesce("offer", "label"))).alias("label"),
                F.min("label").alias("_previous"),
            )
        ).checkpoint()
        changed = updated.where(F.col("label") != F.col("_previous")).limit(1).count()
        labels = updated.drop("_previous")
        if changed == 0:
            break
    edges.unpersist()
    return labels


def transit_components(calls: DataFrame) -> DataFrame:
    """Per carrier: its component (smallest carrier id in it) and the component's size."""
    labels = connected_components(carrier_nodes(calls), carrier_edges(calls))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").cast("int").alias("carrier_id"),
        F.col("label").cast("int").alias("component_id"),
        F.col("component_size").cast("bigint"),
    )
