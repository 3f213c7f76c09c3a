"""Connected components of a large graph by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.corpus import written


def _with_least(arrows: DataFrame) -> DataFrame:
    """Edges (node, other) with the least of the node and all its others."""
    least = arrows.groupBy("node").agg(F.min("other").alias("least"))
    return arrows.join(least, "node").withColumn("least", F.least("node", "least"))


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (columns ``a`` and ``b``, of one type) to the least node it reaches.

    Returns ``node`` and ``component``; a component's least node maps to itself.
    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its least neighbour, then its smaller ones. Only minima are
    aggregated, so a node with very many links is never gathered in one task.
    """
    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
                    .distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _with_least(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        small = _with_least(large.distinct())
        edges = written(small.select("node", F.col("least").alias("other"))
                        .unionByName(small.where("other <> least").select(F.col("other").alias("node"), F.col("least").alias("other")))
                        .distinct(), "stars")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return (edges.select("node", F.col("other").alias("component"))
            .unionByName(edges.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()))
