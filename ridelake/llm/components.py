"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Links that one task handles.  Every task leaves files for each exchange, so a small
#: graph is kept in few of them.
LINKS_PER_TASK = 50_000


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of ``links``; a component is its smallest node.

    Large-star and small-star steps alternate: each node's larger, then its
    smaller neighbours are linked to the smallest neighbour instead, until only
    stars are left.  The graph stays as large as it was, a node with very many
    neighbours is only joined with its minimum, and the number of steps grows
    with the logarithm of the longest path.  Each step is checkpointed.
    """
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).where("node != component")
    count = edges.count()
    edges = edges.coalesce(count // LINKS_PER_TASK + 1).distinct()
    before = None
    while True:
        tasks = count // LINKS_PER_TASK + 1
        edges = edges.coalesce(tasks)
        both = edges.union(edges.select("component", "node"))
        lowest = both.groupBy("node").agg(F.min("component").alias("low"))
        large = (
            both.join(lowest, "node")
            .where(F.col("component") > F.col("node"))
            .select(F.col("component").alias("node"), F.least("low", "node").alias("component"))
            .coalesce(tasks)
            .distinct()
            .coalesce(tasks)
        )
        lowest = large.groupBy("node").agg(F.min("component").alias("low"))
        small = large.join(lowest, "node").coalesce(tasks)
        edges = (
            small.select("node", F.col("low").alias("component"))
            .union(small.select(F.col("component").alias("node"), F.col("low").alias("component")))
            .where("node != component")
            .distinct()
            .coalesce(tasks)
            .checkpoint()
        )
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before, count = now, now[0]
    return edges.union(edges.select("component", "component").distinct())
