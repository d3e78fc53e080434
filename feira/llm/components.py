"""Connected components of a link table, computed with joins.

Alternates two steps until nothing changes: every node links its larger
neighbours to the smallest node it knows, then its smaller neighbours to the
smallest of them.  The links shrink to stars around each component's smallest
node.  The step count grows with the logarithm of the longest chain, no step
gathers a node's neighbours in one task, and every step is checkpointed so a
lost executor costs one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.session import freeze


def _stars(edges: DataFrame) -> DataFrame:
    """One round over edges (u, v) with u > v."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    edges = (
        both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    )
    low = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(low.select("u", F.col("m").alias("v"))).distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Return (node, component) for every node that has a link to another node.

    ``component`` is the smallest node reachable.  Links with a null end and
    links of a node to itself are ignored; repeated links count once.
    """
    a, b = F.col(left), F.col(right)
    edges = freeze(links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    before = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        before = now
        edges = freeze(_stars(edges))
