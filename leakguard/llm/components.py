"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakguard.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable vertex of every vertex that has an edge (columns a, b).

    Each round merges every vertex into its first neighbour in that round's order and keeps
    the edges between merged vertices. The order is by number at first, then random, so the
    number of rounds grows with the logarithm of the longest path. Returns vertex, component.
    """
    edges = stored(edges.where("a <> b").distinct(), "edges")
    labels = edges.select(F.explode(F.array("a", "b")).alias("vertex")).distinct() \
        .withColumn("label", F.col("vertex"))
    turn = 0   # labels only chains the joins of all rounds; they run once, at the end
    while not edges.isEmpty():
        order = (lambda c: F.col(c)) if turn == 0 else (lambda c: F.xxhash64(F.lit(turn), c))
        both = edges.union(edges.select("b", "a")).select(
            F.col("a").alias("label"), F.struct(order("b").alias("at"), F.col("b").alias("to")).alias("next"))
        own = both.groupBy("label").agg(F.min("next").alias("next")).select(
            "label", F.least("next", F.struct(order("label").alias("at"), F.col("label").alias("to")))
            ["to"].alias("to"))
        merged = stored(own, "merged")
        labels = labels.join(merged, "label", "left").select("vertex", F.coalesce("to", "label").alias("label"))
        edges = stored(edges.join(merged.select(F.col("label").alias("a"), F.col("to").alias("x")), "a")
                       .join(merged.select(F.col("label").alias("b"), F.col("to").alias("y")), "b")
                       .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
                       .where("a <> b").distinct(), "edges")
        turn += 1
    labels = stored(labels, "labels")
    first = labels.groupBy("label").agg(F.min("vertex").alias("component"))
    return labels.join(first, "label").select("vertex", "component")
