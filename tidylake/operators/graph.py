"""Connected components of an undirected graph held as DataFrames.

Edges are rewired in two steps until every component is a star around its smallest
vertex. The first step links each vertex's larger neighbours to its smallest
neighbour, the second its smaller ones. A path of n vertices takes about log n
rounds. Both steps are a map-side-combined minimum per vertex joined back to the
edges, so adaptive execution can split a vertex with very many edges. Every round is
checkpointed to the session's reliable checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidylake.session import workspace


def _rewired(edges: DataFrame) -> DataFrame:
    """One round over edges (``hi`` > ``lo``)."""
    both = edges.select(F.col("hi").alias("at"), F.col("lo").alias("to")).unionByName(
        edges.select(F.col("lo").alias("at"), F.col("hi").alias("to")))
    least = both.groupBy("at").agg(F.min("to").alias("least")).select("at", F.least("at", "least").alias("least"))
    large = (both.where(F.col("to") > F.col("at")).join(least, "at")
             .select(F.col("to").alias("hi"), F.col("least").alias("lo")).distinct())
    least = large.groupBy("hi").agg(F.min("lo").alias("least"))
    small = large.join(least, "hi").where(F.col("lo") != F.col("least")).select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
    return small.unionByName(least.select("hi", F.col("least").alias("lo"))).distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Whether each vertex either has one smaller neighbour or is the smallest of its component."""
    ends = edges.select(F.col("hi").alias("id"), F.lit(1).alias("below"), F.lit(0).alias("above")).unionByName(
        edges.select(F.col("lo").alias("id"), F.lit(0).alias("below"), F.lit(1).alias("above")))
    return ends.groupBy("id").agg((F.sum("below") + F.max("above")).alias("roles")).where("roles > 1").isEmpty()


def component_links(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every vertex of ``edges``
    (``src``, ``dst``) that is not the smallest of its component."""
    workspace(spark)  # makes sure a reliable checkpoint folder is set
    links = (edges.where(F.col("src") != F.col("dst"))
             .select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")).distinct().checkpoint())
    while not _are_stars(links):
        links = _rewired(links).checkpoint()
    return links.select(F.col("hi").alias("id"), F.col("lo").alias("component"))


def connected_components(spark: SparkSession, vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Component of every vertex: ``id``, ``component`` (smallest id reachable)
    and ``size`` (vertices in the component).

    ``vertices`` has column ``id``; ``edges`` has ``src`` and ``dst``. Edge end
    points missing from ``vertices`` are added.
    """
    links = component_links(spark, edges)
    ids = (vertices.select("id").unionByName(edges.select(F.col("src").alias("id")))
           .unionByName(edges.select(F.col("dst").alias("id"))).distinct())
    found = ids.join(links, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return found.join(sizes, "component").select("id", "component", "size")
