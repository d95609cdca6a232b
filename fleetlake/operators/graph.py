"""Connected components over a bipartite graph, by iterative min-label propagation.

Vehicles that pass the same camera in the same minute are linked. Expanding every
(camera, minute) into all vehicle pairs would grow quadratically with a busy camera,
so links are never materialised: each vehicle and each meeting (camera, minute) is a
node, edges join a vehicle to the meetings it attended, and labels flow through the
meetings. Every round is two joins and two aggregations (partial aggregates, so a busy
meeting or vehicle is pre-reduced per task); it stops when no label changes. Each
round's labels are checkpointed to the shared checkpoint folder, so the lineage stays
short and a lost executor never forces recomputing earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, node: str = "node", group: str = "group") -> DataFrame:
    """``node, component`` for every node with an edge; the component is the least node
    label reachable through shared groups. ``edges`` holds (node, group) pairs.

    Each round offers every node the least label among its groups, then jumps pointers:
    a node also takes the label its label holds, which halves long chains each round.
    """
    edges = edges.select(node, group).distinct().checkpoint()
    labels = edges.select(node).distinct().withColumn("label", F.col(node)).checkpoint()
    while True:
        per_group = edges.join(labels, node).groupBy(group).agg(F.min("label").alias("glabel"))
        offered = edges.join(per_group, group).groupBy(node).agg(F.min("glabel").alias("nlabel"))
        step = labels.join(offered, node, "left").select(
            node, "label", F.least("label", F.coalesce("nlabel", "label")).alias("new"))
        hop = step.select(F.col(node).alias("_via"), F.col("new").alias("_hop"))
        jumped = (step.join(hop, step["new"] == hop["_via"], "left")
                  .select(node, "label", F.least("new", F.coalesce("_hop", "new")).alias("new")))
        step = jumped.select(node, F.col("new").alias("label"), (F.col("new") < F.col("label")).alias("_changed")
                             ).checkpoint()
        labels = step.drop("_changed")
        if step.where("_changed").isEmpty():
            return labels.withColumnRenamed("label", "component")
