"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixframe.llm.storage import stored


def _linked_to_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of every node ``a`` to the least node around it.

    ``larger_only``: only neighbours above ``a`` are linked anew; otherwise ``a``
    and its neighbours below it.
    """
    least = edges.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    linked = edges.join(least, "a")
    if larger_only:
        return linked.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    own = least.select("a", F.col("m").alias("b"))
    return linked.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(own).filter("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node with an edge; a component is named by its least node.

    ``edges`` has two integer columns. Stars are grown over the least known node
    until nothing changes, which takes a number of rounds that grows with the
    logarithm of the longest chain. Every round aggregates before it shuffles and
    joins on single nodes, so a node with very many links can be split.
    """
    a, b = edges.columns
    now = stored(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a <> b").distinct(), "links")
    state = None
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        grown = _linked_to_least(both, larger_only=True).distinct()
        now = stored(_linked_to_least(grown.filter("a > b"), larger_only=False), "links")
        found = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
    roots = now.select(F.col("b").alias("node")).distinct()
    return now.toDF("node", "component").unionByName(roots.withColumn("component", F.col("node")))
