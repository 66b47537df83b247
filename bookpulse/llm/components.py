"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookpulse.llm.staging import Staging


def connected_components(links: DataFrame, staging: Staging) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two columns of node numbers; nulls and links of a node to
    itself count for nothing. Alternating large-star and small-star steps
    hang every node directly below the smallest of its component in a few
    rounds, whatever the shape of the graph. Minima are aggregated where the
    links lie and joined back, so a node with very many links is split like
    any skewed join key; each round is written and cuts the lineage. Joins
    merge, so no table of nodes has to fit into memory.

    Returns a row for each node that has a link, but for the smallest of a
    component: node, component.
    """
    a, b = links.columns
    edges = staging.write(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct()
    )
    state = _state(edges)
    while True:
        shrunk = staging.write(_small_star(_large_star(edges)))
        staging.drop(edges)
        edges, before, state = shrunk, state, _state(shrunk)
        if state == before:
            return edges.withColumnRenamed("low", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
    lowest = both.groupBy("node").agg(F.min("low").alias("lowest"))
    return (
        both.join(lowest.hint("merge"), "node")
        .where("low > node")
        .select(F.col("low").alias("node"), F.least("node", "lowest").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("node").agg(F.min("low").alias("lowest"))
    neighbours = edges.join(lowest.hint("merge"), "node").where("low > lowest").select(F.col("low").alias("node"), "lowest")
    return neighbours.unionByName(lowest).select("node", F.col("lowest").alias("low")).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first())
