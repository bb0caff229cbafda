"""Connected components of an edge table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.llm.stored import release, stored


def component_labels(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of `edges` (a, b): the smallest node connected to it.

    Each step points every node's neighbours at the smallest of them, first the
    larger neighbours, then the smaller ones; the number of steps grows with the
    logarithm of the longest path. A node's edges are only ever reduced to
    their minimum and joined, never gathered.
    """
    def stars(links: DataFrame) -> DataFrame:
        """Edges (a, b), a > b, with every a hanging on the smallest node near it."""
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        return small.unionByName(least.select("a", F.col("m").alias("b"))).where("a != b").distinct()

    links = stored(edges.select("a", "b").where("a != b").distinct(), "components-edges")
    seen = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen or not now[0]:
            break
        before, seen, links = links, now, stored(stars(links), "components-edges")
        release(before)
    return links.select(F.col("a").alias("node"), F.col("b").alias("label"))
