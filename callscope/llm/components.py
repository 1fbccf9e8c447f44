"""Connected components of an undirected graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.runtime import write_and_read


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (a long, b long) to the smallest node it can reach.

    Rounds of the large-star / small-star scheme: each round links all
    neighbours of a node to its smallest neighbour, so long chains shorten
    quickly and a node with very many edges is only ever aggregated, never
    gathered. Every round is written to the shared folder, which keeps the
    lineage short and survives lost executors. Returns (node, component) for
    nodes with at least one edge; no edges give no rows.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
                 .where("a <> b").distinct())
        edges = write_and_read(small, "components")
        # Both sums shrink or stay equal each round; equal twice means every node hangs on its smallest one.
        after = edges.agg(F.count("*"), F.sum(F.col("a").cast("decimal(38,0)")),
                          F.sum(F.col("b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
