"""Connected components of an edge table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipledger.llm.text import keep


def _lowest(edges: DataFrame) -> DataFrame:
    """Every node with its lowest neighbour or itself; a partial minimum per task, then one row a node."""
    return edges.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("low"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """The lowest node reachable from each node, as (node, component).

    ``edges`` holds pairs (a, b) of LONG nodes in any direction.  Large-star
    steps link a node's higher neighbours to its lowest one, small-star steps
    its lower ones; edges shrink to one star per component in a number of
    steps logarithmic in its size.  Each step is a grouped minimum and a join,
    so no neighbourhood is ever gathered in one place.  Nodes without an edge
    are not in the result.
    """
    edges = keep(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .distinct(), "components")
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(_lowest(both), "a").where("b > a AND b != low")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")))
        large = keep(large.distinct(), "components")
        lowest = _lowest(large)
        small = (large.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(lowest.select("a", F.col("low").alias("b"))))
        edges = keep(small.distinct(), "components")
        before, state = state, _state(edges)
        if state == before:
            break
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
