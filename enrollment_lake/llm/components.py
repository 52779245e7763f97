"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrollment_lake.llm.words import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (a node that stands for all it is connected with) for every node of ``links`` (``a``, ``b``).

    Each round every node follows the neighbour that comes first in a random order
    drawn anew, and the graph shrinks to the nodes that were followed. The number of
    rounds grows with the logarithm of the largest component. Neighbours are reduced
    before they are shuffled, so a node may have any number of them.
    """
    edges = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    steps = []
    while not edges.isEmpty():
        turn = len(steps)
        first = F.least(*(F.struct(F.xxhash64(F.lit(turn), c), F.col(c).alias("to")) for c in ("a", "b")))
        both = edges.select(F.col("a").alias("node"), first.alias("best"))
        both = both.union(edges.select("b", first))
        step = stored(both.groupBy("node").agg(F.min("best").alias("best")).select("node", F.col("best.to").alias("to")), "component_steps")
        steps.append(step)
        moved = edges.join(step.toDF("a", "new_a"), "a").join(step.toDF("b", "new_b"), "b")
        edges = stored(moved.select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).where("a <> b").distinct(), "links")
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component")).limit(0)
    found = steps[0].toDF("node", "component")
    for step in steps[1:]:
        found = found.join(step.toDF("component", "next"), "component", "left").select("node", F.coalesce("next", "component").alias("component"))
    return found
