"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankscope.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """`node` and `component`, the smallest node reachable, for every node with an edge.

    `edges` has the columns `a` and `b`. Each step gives every node the smallest of itself and
    its neighbours, then contracts the graph to these labels. Paths at least halve and stars
    vanish, so the steps grow with the logarithm of the longest path. Every step's tables are
    written, and nothing is collected.
    """
    edges = stored(edges.filter("a <> b").select("a", "b").distinct(), "edges")
    labels = None
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        step = stored(both.groupBy(F.col("a").alias("node"))
                      .agg(F.least("node", F.min("b")).alias("component")), "labels")
        if labels is None:
            labels = step
        else:
            later = step.select(F.col("node").alias("component"), F.col("component").alias("next"))
            labels = stored(labels.join(later, "component", "left").select(
                "node", F.coalesce("next", "component").alias("component")), "labels")
        edges = stored(
            edges.join(step.toDF("a", "label_a"), "a").join(step.toDF("b", "label_b"), "b")
            .filter("label_a <> label_b")
            .select(F.col("label_a").alias("a"), F.col("label_b").alias("b")).distinct(), "edges")
    return labels if labels is not None else edges.toDF("node", "component")
