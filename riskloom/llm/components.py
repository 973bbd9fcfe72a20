"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from riskloom.llm.tables import stored


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each node's smallest neighbour, itself included: (node, least)."""
    return links.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest id that each linked node reaches.

    ``links`` has the columns ``a`` and ``b``. In every round, each node links its
    larger neighbours to its smallest one, then its smaller ones likewise. The links
    shrink to stars around the smallest ids in a number of rounds that grows with the
    logarithm of the longest path. Links to itself or with a null are ignored.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "component_links")
    mark = None
    while True:
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(
            edges.select(F.col("b").alias("node"), F.col("a").alias("other")))
        larger = (both.join(_to_smallest(both), "node").where("other > node")
                  .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        smallest = _to_smallest(larger)
        smaller = (larger.join(smallest, "node").select(F.col("other").alias("a"), F.col("least").alias("b"))
                   .unionByName(smallest.select(F.col("node").alias("a"), F.col("least").alias("b")))
                   .where("a != b").distinct())
        edges = stored(smaller, "component_links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == mark:
            break
        mark = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
