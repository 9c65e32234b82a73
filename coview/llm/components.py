"""Connected components of a large graph by spreading the smallest label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coview.llm.stored import Work


def components(edges: DataFrame, work: Work) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b), ``root`` being the component's smallest node.

    Each round takes the smallest label among a node and its neighbours, then
    that label's own label, so chains shrink by half.  Rounds are stored, so
    a lost executor costs one round at most.
    """
    both = work.store("edges", edges.where("a <> b").select("a", "b").unionAll(
        edges.where("a <> b").select("b", "a")).distinct())
    labels = work.store("labels-0", both.groupBy("a").agg(F.min("b").alias("b"))
                        .select(F.col("a").alias("node"), F.least("a", "b").alias("root")))
    k = 0
    while True:
        k += 1
        near = (both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("root").alias("near")))
        stepped = work.store(f"stepped-{k}", labels.join(near, labels.node == near.a)
                             .select("node", F.least("root", "near").alias("next"), "root"))
        jump = stepped.select(F.col("node").alias("_node"), F.col("next").alias("_far"))
        new = work.store(f"labels-{k}", stepped.join(jump, stepped.next == jump["_node"])
                         .select("node", F.least("next", "_far").alias("root"), (F.col("next") != F.col("root")).alias("moved")))
        labels = new.select("node", "root")
        if new.where("moved").isEmpty():
            return labels
