"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketscope.sources.workspace import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of ``edges`` (``a``, ``b``) that is not the least of its component.

    ``root`` is the component's least node.  Alternates two steps until nothing changes: link every
    larger neighbour of a node to the node's least neighbour, then every smaller one.  The number of
    edges never grows, minima are pre-aggregated, and each round is checkpointed, so a node with very
    many edges is neither gathered in one task nor recomputed.
    """
    checkpoint_root(edges.sparkSession)
    pairs = edges.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    pairs, before = pairs.distinct().checkpoint(), None
    while True:
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = now
        both = pairs.union(pairs.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").filter("v <> m").select("v", "m")
        pairs = smaller.union(least).toDF("u", "v").distinct().checkpoint()
