"""Connected components of a link table, as Spark joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.staging import staged


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them and the node itself."""
    if larger:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    joined = edges.join(least, "a")
    if larger:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    linked = joined.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return linked.unionByName(least.select("a", F.col("low").alias("b"))).where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """node, component: the smallest node reachable over `links` (columns `a` and `b`).

    Alternates two star steps until the links stop changing, a number of rounds that grows
    with the logarithm of the longest chain. Nodes without a link are not listed.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges, before = staged(edges), None
    while True:
        edges = staged(_star(_star(edges, larger=True), larger=False))
        state = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(edges.select("b", F.col("b").alias("c")).distinct().toDF("node", "component"))
