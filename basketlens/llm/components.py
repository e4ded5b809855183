"""Connected components of a graph whose edges are a DataFrame.

Each round sends every node to the smallest node around it, in an order that a
hash fixes, and maps the edges along. A path through the graph stays a path,
and about half of the nodes disappear per round, so the number of rounds grows
with the logarithm of the longest path. Nothing is gathered on the driver but
the count of edges left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.storage import discard, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b: long).

    ``component`` is one node of the component, the same for all its nodes,
    not always the smallest. Nulls and self-loops are ignored; an empty table
    gives an empty result.
    """
    rank = lambda name: F.struct(F.xxhash64(name).alias("h"), F.col(name).alias("id"))
    edges = stored(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    labels = None
    while not edges.isEmpty():
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = both.groupBy("a").agg(F.min(rank("b")).alias("low")).select(
            F.col("a").alias("node"), F.least("low", rank("a")).getField("id").alias("to"))
        step = stored(step, "step")
        if labels is None:
            labels = step.select("node", F.col("to").alias("component"))
        else:
            moved = step.select(F.col("node").alias("component"), "to")
            labels = stored(labels.join(moved, "component", "left").select("node", F.coalesce("to", "component").alias("component")), "labels")
        to_a, to_b = (step.select(F.col("node").alias(x), F.col("to").alias(f"to_{x}")) for x in "ab")
        before, edges = edges, stored(
            edges.join(to_a, "a").join(to_b, "b").where("to_a <> to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "edges")
        discard(before)
    return labels if labels is not None else edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
