"""Connected components of graphs of any size, by joins and minima only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.shared import written


#: A node with more than this part of all links is joined apart from the rest; there are few of them at any size.
SHARE = 1000


def _to_smallest(edges: DataFrame, larger: bool, total: int) -> DataFrame:
    """Link each node's larger (or other) neighbours to the smallest node next to it.

    ``edges`` are (``a``, ``b``) with a > b, and ``total`` is about their number.  At most
    a few thousand nodes can have over a thousandth of all links.  Their minima are sent
    to the links, so that the links of one node are never gathered in one task.
    """
    if larger:
        edges = edges.union(edges.select("b", "a"))
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n"))
    hot = smallest.where(F.col("n") > total / SHARE).select("a", F.col("m").alias("hot"))
    links = edges.join(F.broadcast(hot), "a", "left")
    # Links that have their minimum are spread by their other end.
    links = links.withColumn("key", F.when(F.col("hot").isNull(), F.col("a")).otherwise(F.col("b")))
    links = links.join(smallest.select(F.col("a").alias("key"), "m"), "key", "left")
    links = links.select("a", "b", F.coalesce("hot", "m").alias("m"))
    if larger:
        return links.where("b > a").select(F.col("b").alias("a"), F.least("m", "a").alias("b"))
    return links.select("b", "m").union(smallest.select("a", "m")).toDF("a", "b").where("a > b")


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for each node of the edges (``a``, ``b``).

    The two steps alternate until every node is linked to the smallest of its
    component alone, which takes about as many rounds as the logarithm of the
    nodes.  Each round is written, so a lost executor costs one round at most.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    edges, before = written(edges.distinct(), "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        edges = _to_smallest(edges, True, state[0]).distinct()
        edges = written(_to_smallest(edges, False, state[0]).distinct(), "links")
    return edges.toDF("node", "component").union(edges.select("b", "b").distinct())
