"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..session import shared_root


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, root``: for each linked node the smallest node it is connected with.

    Large-star and small-star steps in turn: each node hands its neighbours to the smallest of
    them, until every component is a star around its smallest node.  A step is an aggregation and
    a join on the node, so a node with very many neighbours is never gathered in one row.  Each
    round is checkpointed to the shared folder.  Links with a null end are ignored.
    """
    shared_root(links.sparkSession)
    edges = (links.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
             .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint())
    state = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = small.where("u != v").union(least).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now
