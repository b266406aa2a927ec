"""Connected components with DataFrame joins.

Links are re-hung by alternating star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond"): the large-star step links every greater
neighbour of a node to the node's smallest neighbour, the small-star step does
so for the smaller neighbours. The number of links never grows, every step is
an aggregation and an equality join, and the rounds grow with a power of the
logarithm of the graph's size, also for long chains. Each round is
checkpointed, so a lost executor costs no earlier round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitat.sources.storage import ensure_checkpoint_dir


def star_round(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step over links (``hi``, ``lo``) with ``lo`` < ``hi``."""
    ends = links.select(F.col("hi").alias("node"), F.col("lo").alias("near")).unionByName(
        links.select(F.col("lo").alias("node"), F.col("lo").alias("near"))
    )
    nearest = ends.groupBy("node").agg(F.min("near").alias("least"))
    large = (
        links.join(nearest, links.lo == nearest.node)
        .select("hi", F.col("least").alias("lo"))
        .distinct()
    )
    roots = large.groupBy("hi").agg(F.min("lo").alias("least"))
    hung = large.join(roots.withColumnRenamed("hi", "node"), F.col("hi") == F.col("node"))
    return (
        hung.select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
        .where("hi != lo")
        .unionByName(roots.select("hi", F.col("least").alias("lo")))
        .distinct()
    )


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(``node``, ``component``) for every node with a link; the component is its smallest node.

    ``edges`` holds undirected links; links with a NULL end or from a node to
    itself are ignored, so a node without other links has no row.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = (
        edges.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("hi"), F.least(left, right).alias("lo"))
        .distinct()
        .checkpoint()
    )
    state = None
    while True:
        found = links.agg(F.count("hi"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if found == state:
            return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
                links.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
            )
        state = found
        links = star_round(links).checkpoint()


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Label every left node with the smallest left node reachable through shared right nodes.

    ``edges`` holds (left, right) pairs; pairs with a NULL end are ignored.
    Each right node links its left nodes to the smallest of them, one link per
    pair. Returns columns ``left`` and ``label``.
    """
    links = edges.select(left, right).where(F.col(left).isNotNull() & F.col(right).isNotNull()).distinct()
    hubs = links.groupBy(right).agg(F.min(left).alias("_hub"))
    stars = links.join(hubs, right).select(F.col(left).alias("_node"), "_hub")
    found = connected_components(stars, "_node", "_hub")
    nodes = links.select(left).distinct()
    return nodes.join(found, nodes[left] == found["node"], "left").select(
        left, F.coalesce("component", left).alias("label")
    )
