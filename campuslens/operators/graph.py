"""Connected components of an edge list, as iterated DataFrame joins.

First every node joins the smallest of itself and its neighbours, and only
edges between the nodes joined so are followed further: where many nodes hang
on few, as addresses on persons, hardly any are left.

There, min-label propagation with pointer jumping: each round a node takes the
smallest label among itself and its neighbours, then jumps to its label's
label.  A label is always a node of the same component with a smaller key, so
labels only decrease and end at the component's smallest node; the jump roughly
halves the remaining distance each round, so long chains need about
logarithmically many rounds instead of one per hop.  Each round is a join of
the edges with the labels, a min aggregate (partial on the map side, so a node
with a huge number of edges is cheap) and a join of labels with themselves; the
labels are checkpointed to the shared checkpoint folder every round so the plan
does not grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


def _both_ways(edges: DataFrame) -> DataFrame:
    return (edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
            .filter(F.col("a") != F.col("b")).distinct().checkpoint())


def _smallest_near(both: DataFrame) -> DataFrame:
    """(node, label): the smallest of a node and its neighbours."""
    return (both.groupBy("a").agg(F.min("b").alias("b"))
            .select(F.col("a").alias("node"), F.least("a", "b").alias("label")).checkpoint())


def _spread_labels(both: DataFrame) -> DataFrame:
    """(node, label): the smallest node that edges lead to."""
    labels = _smallest_near(both)
    while True:
        offers = (both.join(labels.withColumnRenamed("node", "b"), "b")
                  .groupBy("a").agg(F.min("label").alias("offer")))
        stepped = (labels.join(offers.withColumnRenamed("a", "node"), "node", "left")
                   .select("node", F.col("label").alias("old"),
                           F.least("label", F.coalesce("offer", "label")).alias("label")))
        parents = labels.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        updated = (stepped.join(parents, "label", "left")
                   .select("node", F.least("label", F.coalesce("grand", "label")).alias("label"), "old")
                   .withColumn("changed", F.col("label") < F.col("old")).drop("old")
                   .checkpoint())
        labels = updated.select("node", "label")
        if updated.filter("changed").isEmpty():
            return labels


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component): component = smallest node key reachable from the node.

    ``nodes`` has a ``node`` column, ``edges`` columns ``a`` and ``b`` (both
    node keys, either direction). Nodes of edges need not be in ``nodes``.
    """
    checkpoint_root(nodes.sparkSession)
    both = _both_ways(edges)
    near = _smallest_near(both)
    joined = (both.filter("a < b").join(near.toDF("a", "near_a"), "a").join(near.toDF("b", "near_b"), "b")
              .select(F.col("near_a").alias("a"), F.col("near_b").alias("b")))
    further = _spread_labels(_both_ways(joined)).toDF("near", "component")
    return (nodes.select("node").distinct().join(near, "node", "full")
            .select("node", F.coalesce("label", "node").alias("near")).join(further, "near", "left")
            .select("node", F.coalesce("component", "near").alias("component")))
