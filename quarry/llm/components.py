"""Connected components of a graph of links, as repeated joins and aggregates on its edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Every linked node with the smallest node it can reach: columns ``node`` and ``root``.

    Alternates two star operations until the edge table no longer changes: the first
    hangs each node's larger neighbours on the smallest one, the second does so for the
    smaller neighbours. Each round at least halves long chains, and no round gathers a
    component in one task: the minimum per node is a partial aggregate, and the join that
    spreads it can be split where a node has very many links. A node without links is not
    returned, nor is one whose only links lead to itself; null ends are ignored.
    """
    high, low = F.greatest(a, b).alias("node"), F.least(a, b).alias("root")
    edges = links.where(F.col(a) != F.col(b)).select(high, low).distinct()
    edges = cut_lineage(edges, "links")
    before = _digest(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        large = (
            both.join(least, "node")
            .where(F.col("root") > F.col("node"))
            .select(F.col("root").alias("node"), F.least("node", "least").alias("root"))
            .distinct()
        )
        # Both star operations read the first one's result, so it is written once.
        large = cut_lineage(large, "links")
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        edges = least.select("node", F.col("least").alias("root")).union(small.where("node != root")).distinct()
        edges = cut_lineage(edges, "links")
        after = _digest(edges)
        if after == before:
            break
        before = after
    return edges
